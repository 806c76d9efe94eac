"""Web archives: writing pages as WARC records, and giving each record its own gzip member.

``write_archives`` lets Spark's text writer produce the archives: a record is
one string, records are separated by the two line breaks that end a WARC
record, and the writer compresses each file as one gzip stream. Such a file can
only be read from its start.

``normalise`` makes it seekable. It inflates each stream once, writes every
record again as a gzip member of its own, and puts an index of offsets beside
the archive. ``read_records`` then reads any set of records by offset. Archives
are streamed, so a task holds one record at a time, however large the file.
"""

from __future__ import annotations

import gzip
import io
import json
import os
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.session import scratch_path, ship_package

END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SUFFIX = ".index.json"
INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_id string, record_type string, uri string"
RECORD_SCHEMA = ("record_id string, record_type string, uri string, refers_to string, "
                 "payload_digest string, payload_bytes bigint, payload binary")
# Bytes of an archive that one task reads back at least.
READ_BYTES = 64 << 20


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of binary data in upper-case base32, as WARC writes it.

    Five hex digits are twenty bits, which are four base32 digits.
    """
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_first_copies(pages: DataFrame, id_col: str, payload: Column, revisit_from: int) -> DataFrame:
    """``pages`` with payload_digest, payload_bytes and refers_to.

    ``refers_to`` is the smallest id among pages with the same payload, or null
    for that page itself and for payloads under ``revisit_from`` bytes. Only
    payloads that occur more than once take part in the join. They are read
    from a table: a small one is sent to the pages, and with a large one Spark
    can split a payload that very many pages share.
    """
    spark = pages.sparkSession
    marked = pages.withColumns({"payload_digest": base32_sha1(payload.cast("binary")),
                                "payload_bytes": F.octet_length(payload).cast("bigint")})
    copied = (marked.filter(F.col("payload_bytes") >= revisit_from)
              .groupBy(F.col("payload_digest").alias("_digest"))
              .agg(F.min(id_col).alias("_first"), F.count(F.lit(1)).alias("_copies"))
              .filter(F.col("_copies") > 1).select("_digest", "_first"))
    path = scratch_path(spark, "copied-payloads")
    copied.write.parquet(path)
    return (marked.join(spark.read.parquet(path), F.col("payload_digest") == F.col("_digest"), "left")
            .withColumn("refers_to", F.when(F.col(id_col).isNull() | (F.col("_first") < F.col(id_col)), F.col("_first")))
            .drop("_digest", "_first"))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", revisit_from: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC record per page into gzip files in the new folder ``folder``.

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one
    with the smallest id is a response and the others are revisits of it, which
    hold headers only. Null html is an empty payload; null urls have no target
    header. Rows that repeat the smallest id are all responses. Line breaks in
    urls are percent-encoded.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    url = F.replace(F.replace(F.col(url_col), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    marked = with_first_copies(pages.select(id_col, url_col, html_col), id_col, html, revisit_from)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(END))
    block = F.when(F.col("refers_to").isNull(), F.concat(http, html)).otherwise(http)

    def name(value: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), value.cast("string"), F.lit(">"))

    fields = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.when(F.col("refers_to").isNull(), "WARC-Type: response").otherwise("WARC-Type: revisit"),
        F.concat(F.lit("WARC-Record-ID: "), F.coalesce(name(F.col(id_col)), F.lit("<urn:page:>"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Refers-To: "), name(F.col("refers_to"))),
        F.when(F.col("refers_to").isNotNull(), f"WARC-Profile: {REVISIT_PROFILE}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("_block").cast("string")))
    (marked.withColumn("_block", block).select(F.concat(fields, F.lit(END), F.col("_block")))
     .write.option("lineSep", END).option("compression", "gzip").text(folder))


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path in it."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        uri = "file:///" + rest.lstrip("/")
    elif scheme in ("s3a", "s3n"):
        uri = f"s3:{rest}"
    return fs.FileSystem.from_uri(uri)


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """(fields, head, block) of each record of an inflated archive; fields have lower-case names."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:60]!r}")
        head, fields = [line], {}
        while (line := stream.readline()).strip():
            head.append(line)
            key, _, value = line.decode("utf-8").partition(":")
            fields[key.strip().lower()] = value.strip()
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError(f"archive ends within record {fields.get('warc-record-id')}")
        yield fields, b"".join(head) + b"\r\n", block


def _rewrite(source: str, folder: str) -> int:
    """Write the archive ``source`` into ``folder`` with a member per record, and its index; returns the records.

    Both files get their names only when they are whole. A task that is run
    again writes the same bytes, so a file that has its name already stays.
    """
    store, path = _store(source)
    target, base = _store(folder)
    name = os.path.basename(source).removesuffix(".gz").removesuffix(".txt") + ".warc.gz"
    own = f"{base}/_{uuid.uuid4().hex}"
    offset, lines = 0, []
    with store.open_input_stream(path, compression=None) as packed, \
            target.open_output_stream(f"{own}.warc", compression=None) as out:
        for fields, head, block in records(io.BufferedReader(gzip.GzipFile(fileobj=packed), 1 << 16)):
            member = gzip.compress(head + block + END.encode(), compresslevel=6, mtime=0)
            out.write(member)
            lines.append(json.dumps({
                "archive": f"{folder}/{name}", "offset": offset, "length": len(member),
                "record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
                "uri": fields.get("warc-target-uri")}))
            offset += len(member)
    with target.open_output_stream(f"{own}.index", compression=None) as out:
        out.write("".join(f"{line}\n" for line in lines).encode())
    for written, final in ((f"{own}.warc", f"{base}/{name}"), (f"{own}.index", f"{base}/{name}{INDEX_SUFFIX}")):
        if target.get_file_info(final).type == fs.FileType.NotFound:
            target.move(written, final)
        else:
            target.delete_file(written)
    return len(lines)


def normalise(spark: SparkSession, archives: str, folder: str) -> DataFrame:
    """Rewrite the gzip archives in ``archives`` into ``folder`` with a member per record; returns the offset index.

    ``folder`` must be new or empty, and one that all tasks can write to. The index has a row per
    record: (archive, offset, length, record_id, record_type, uri). An empty
    folder of archives gives an empty index.
    """
    ship_package(spark)
    target, base = _store(folder)
    target.create_dir(base, recursive=True)
    if target.get_file_info(fs.FileSelector(base)):
        raise ValueError(f"{folder} is not empty")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [_rewrite(path.as_py(), folder) for path in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(done, pa.int64())], ["records"])

    found = (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(archives)
             .select("path").mapInArrow(rewrite, "records bigint"))
    found.agg(F.sum("records")).write.format("noop").mode("overwrite").save()
    return spark.read.schema(INDEX_SCHEMA).option("pathGlobFilter", f"*{INDEX_SUFFIX}").json(folder)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    name, file = None, None
    for batch in batches:
        rows, held = [], 0
        for row in batch.to_pylist():
            if row["archive"] != name:
                if file is not None:
                    file.close()
                store, path = _store(row["archive"])
                name, file = row["archive"], store.open_input_file(path)
            file.seek(row["offset"])
            member = gzip.decompress(file.read(row["length"]))
            fields, _, block = next(records(io.BytesIO(member)))
            http, _, payload = block.partition(END.encode())
            size = next((int(line[15:]) for line in http.split(b"\r\n")
                         if line.lower().startswith(b"content-length:")), len(payload))
            rows.append({
                "record_id": row["record_id"], "record_type": row["record_type"], "uri": row["uri"],
                "refers_to": fields.get("warc-refers-to"),
                "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:"),
                "payload_bytes": size, "payload": None if row["record_type"] == "revisit" else payload})
            held += len(payload)
            if held > 8 << 20:
                yield _batch(rows)
                rows, held = [], 0
        yield _batch(rows)


def _batch(rows: list[dict]) -> pa.RecordBatch:
    text = ["record_id", "record_type", "uri", "refers_to", "payload_digest"]
    return pa.RecordBatch.from_pylist(rows, pa.schema(
        [(name, pa.string()) for name in text] + [("payload_bytes", pa.int64()), ("payload", pa.binary())]))


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` names, each read by its offset.

    Columns: record_id, record_type, uri, refers_to, payload_digest,
    payload_bytes and payload. The sizes and digests of revisits are those of
    the payload they refer to; their own payload is null.
    """
    ship_package(index.sparkSession)
    part = F.floor(F.col("offset") / READ_BYTES)
    return (index.repartition("archive", part).sortWithinPartitions("archive", "offset")
            .mapInArrow(_read, RECORD_SCHEMA))
