"""Reading small results on the driver, with a stated bound.

Model weights, filter bits and totals are needed by every task, so the driver
has to read them before it can hand them out. This is the one place that does
so, and it refuses a result that is larger than its caller says it can be.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame


def read_bounded(df: DataFrame, at_most: int) -> pa.Table:
    """All rows of ``df``, of which there must be no more than ``at_most``."""
    rows = df.limit(at_most + 1).toArrow()
    if rows.num_rows > at_most:
        raise ValueError(f"expected at most {at_most} rows")
    return rows
