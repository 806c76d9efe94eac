"""Session settings and shared scratch locations.

All ledger times are UTC; month boundaries and text time formats depend on
the session time zone, so jobs pin it to UTC.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs rely on: UTC months, adaptive execution with skew
# splitting, and Arrow batches bounded so a whole block file never forms one batch.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    # Iterative jobs checkpoint every round; remove files of rounds no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "chainlens",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, which every month key assumes."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Only a local-mode session without one gets a fresh
    folder of its own, so tests and single-machine runs work unchanged.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="chainlens-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return base.rstrip("/") + f"/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder path under the shared checkpoint folder, removed with its files at the end."""
    path = scratch_path(spark, name)
    try:
        yield path
    finally:
        made = spark._jvm.org.apache.hadoop.fs.Path(path)
        made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably in the checkpoint folder and drop its lineage.

    Iterative jobs call this each round so plans stay small and a lost
    executor recomputes one round, not the whole history.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_round(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder as a table and return it read back, without its lineage.

    For jobs that join the results of many rounds. Spark estimates the size of a join as the
    product of both sides, and a checkpoint keeps that estimate, which grows to a
    number of millions of digits. A table has its true size, which also
    tells Spark when it is small enough to send to every task.
    """
    path = scratch_path(df.sparkSession, "round")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Jobs that run Python on executors call this first, so they work in any
    session, whether or not the package is installed on the workers.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import shutil
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="chainlens-pkg-")
    archive = shutil.make_archive(os.path.join(folder, "chainlens"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="chainlens")
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
