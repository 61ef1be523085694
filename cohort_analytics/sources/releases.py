"""Named runs of a job that publishes several tables, with a record of what is done.

Below one target folder, ``runs/<name>`` holds the tables of a run. ``steps`` gains a row once a table is
complete and ``commits`` one once the whole run is, so readers see all tables of a run or none, and a run that
was stopped goes on after its last complete table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .sinks import write_table
from .tables import read_or_empty


class Release:
    """One run, named so that later runs sort after earlier ones (a date, say)."""

    def __init__(self, spark: SparkSession, target: str, name: str):
        self.spark, self.target, self.name = spark, target.rstrip("/"), name

    @classmethod
    def latest(cls, spark: SparkSession, target: str) -> Release | None:
        """The last committed run, or None before the first."""
        commits = read_or_empty(spark, f"{target.rstrip('/')}/commits", "run string")
        name = commits.agg(F.max("run")).first()[0]
        return None if name is None else cls(spark, target, name)

    def _path(self, table: str) -> str:
        return f"{self.target}/runs/{self.name}/{table}"

    def _record(self, log: str, **values: str) -> None:
        row = self.spark.range(1).select(*[F.lit(v).alias(k) for k, v in values.items()])
        row.coalesce(1).write.mode("append").parquet(f"{self.target}/{log}")

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self._path(table))

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The stored table; it is built and written only if no earlier attempt completed it."""
        done = read_or_empty(self.spark, f"{self.target}/steps", "run string, table string")
        if done.where((F.col("run") == self.name) & (F.col("table") == name)).isEmpty():
            write_table(build(), self._path(name))
            self._record("steps", run=self.name, table=name)
        return self.read(name)

    def is_committed(self) -> bool:
        commits = read_or_empty(self.spark, f"{self.target}/commits", "run string")
        return not commits.where(F.col("run") == self.name).isEmpty()

    def commit(self) -> None:
        """Publish all tables of the run together."""
        if not self.is_committed():
            self._record("commits", run=self.name)
