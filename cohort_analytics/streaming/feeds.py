"""Running a feed folder through a micro-batch handler, and the tables it keeps.

State lives in ordinary Parquet tables below the job's folder, partitioned
by micro-batch id (and by a student-hash bucket). A replayed micro-batch
overwrites exactly its own partitions, so replays and restarts from the
checkpoint change nothing; deduplication across batches is an anti-join
against earlier batches, not an ever-growing state store, and nothing is
dropped for arriving late (there is no watermark).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_or_empty as read_or_empty


Shape = Callable[[DataFrame], DataFrame]


def _writer(spark: SparkSession, feed_dir: str, schema: T.StructType, state_dir: str,
            handler: Callable[[DataFrame, int], None], keyed: Shape | None):
    """A writer of the feed's rows, or of the keyed state that ``keyed`` aggregates them
    into; Spark keeps that state and hands over only the keys that a batch touched."""
    stream = spark.readStream.schema(schema).parquet(feed_dir)
    writer = stream.writeStream if keyed is None else keyed(stream).writeStream.outputMode("update")
    return writer.foreachBatch(handler).option("checkpointLocation", f"{state_dir}/_checkpoint")


def run_available(spark: SparkSession, feed_dir: str, schema: T.StructType, state_dir: str,
                  handler: Callable[[DataFrame, int], None], keyed: Shape | None = None) -> None:
    """Process every file now in ``feed_dir`` with ``handler`` and stop.

    Restart-safe: the checkpoint under ``state_dir`` remembers which files are
    done, so a later run picks up only new files.
    """
    (_writer(spark, feed_dir, schema, state_dir, handler, keyed)
     .trigger(availableNow=True).start().awaitTermination())


def start_continuous(spark: SparkSession, feed_dir: str, schema: T.StructType, state_dir: str,
                     handler: Callable[[DataFrame, int], None], every: str = "1 minute",
                     keyed: Shape | None = None) -> StreamingQuery:
    """Keep processing new files every ``every``; returns the running query."""
    return (_writer(spark, feed_dir, schema, state_dir, handler, keyed)
            .trigger(processingTime=every).start())


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
