"""Writing results: complete snapshots, quarantine tables and JSON export.

Parquet tables have no transactions, so a job that changes several tables
writes each as a full new snapshot below one folder and writes the
``_COMPLETE`` marker last. Readers trust a folder only once the marker exists.
A rerun writes a new folder. Jobs that should go on after a stop instead
publish named runs (``releases``).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir

MARKER = "_COMPLETE"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish_snapshot(spark: SparkSession, dest: str, tables: dict[str, DataFrame],
                     partition_by: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
    """Write every table below ``dest``, then the completion marker.

    Returns the written tables read back, so later steps start from the
    stored snapshot instead of recomputing the lineage.
    """
    partition_by = partition_by or {}
    dest = dest.rstrip("/")
    for name, df in tables.items():
        write_table(df, f"{dest}/{name}", partition_by.get(name))
    (spark.range(1).select(F.lit(",".join(sorted(tables))).alias("tables"))
     .coalesce(1).write.mode("overwrite").json(f"{dest}/{MARKER}"))
    return {name: spark.read.schema(df.schema).parquet(f"{dest}/{name}")
            for name, df in tables.items()}


def is_complete(spark: SparkSession, dest: str) -> bool:
    """Whether a snapshot folder carries its completion marker."""
    try:
        return spark.read.json(f"{dest.rstrip('/')}/{MARKER}").limit(1).count() == 1
    except Exception:  # the marker folder does not exist yet
        return False


def export_json(df: DataFrame, path: str) -> None:
    """One JSON object per row; NULL fields are written as ``null``."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once for a plan that reads it along several branches.

    Writes it as a Parquet table below the session's checkpoint folder and
    reads it back: one computation, a columnar write, and reads that prune
    columns -- and the lineage is cut there. (An eager ``checkpoint()`` would
    compute the rows twice, once to count and once to write.) Without a
    checkpoint folder it falls back to a memory-and-disk persist.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        path = new_run_dir(spark, f"stages/{name}")
        df.write.parquet(path)
        stored = spark.read.schema(df.schema).parquet(path)
        stored.stage_path = path
        return stored
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def discard(*stages: DataFrame) -> None:
    """Delete the tables that ``materialize`` wrote for ``stages``.

    Call it once everything that reads them has been stored; a plan that still refers to them fails.
    """
    for stage in stages:
        path = getattr(stage, "stage_path", None)
        if path is None:
            stage.unpersist()
        else:
            jvm = stage.sparkSession._jvm
            where = jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(stage.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(where, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete what a query shuffled as soon as it has run, not when the JVM next collects garbage.

    For jobs of many steps that each store their result: nothing reads an earlier step's shuffle again.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
