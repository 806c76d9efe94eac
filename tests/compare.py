"""Order-insensitive comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", float(f"{v:.9g}"))
    if isinstance(v, Decimal):
        return ("num", float(f"{float(v):.15g}")) if v != v.to_integral_value() else ("int", int(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("int", v)
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_value(x) for x in v))
    if v is None:
        return ("null",)
    return ("str", str(v))


def normalise(rows) -> list:
    return sorted((tuple(_value(v) for v in row) for row in rows), key=repr)


def spark_rows(df) -> list:
    return normalise([tuple(r) for r in df.collect()])


TABLES = ("chain_tx", "chain_blocks", "tx_lines", "block_lines", "series_lines", "coin_outputs",
          "coin_inputs")


def duckdb_rows(sql: str, folder: str, tables=TABLES) -> list:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return normalise(con.execute(sql).fetchall())
