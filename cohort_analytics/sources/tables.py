"""Reading the school tables from a folder of Parquet files."""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .schemas import SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table with its declared schema (projection and filters push down)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A stored table, or an empty one with ``schema`` before anything was written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


class SchoolTables:
    """Lazy handles on every table of one school folder.

    Each attribute is a DataFrame over ``<base>/<table>.parquet``. Nothing is
    read until an action runs; Catalyst prunes the columns each job uses.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def classes(self) -> DataFrame:
        return self._read("classes")

    @cached_property
    def subjects(self) -> DataFrame:
        return self._read("subjects")

    @cached_property
    def structures(self) -> DataFrame:
        return self._read("fee_structures")

    @cached_property
    def users(self) -> DataFrame:
        return self._read("staff_users")

    @cached_property
    def profiles(self) -> DataFrame:
        return self._read("staff_profiles")

    @cached_property
    def assignments(self) -> DataFrame:
        return self._read("class_assignments")

    @cached_property
    def students(self) -> DataFrame:
        return self._read("students")

    @cached_property
    def accounts(self) -> DataFrame:
        return self._read("fee_accounts")

    @cached_property
    def payments(self) -> DataFrame:
        return self._read("fee_payments")

    @cached_property
    def marks(self) -> DataFrame:
        return self._read("marks")

    @cached_property
    def transitions(self) -> DataFrame:
        return self._read("student_transitions")

    @cached_property
    def changes(self) -> DataFrame:
        return self._read("student_changes")


def scan_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None,
               filters: dict | None = None) -> DataFrame:
    """Read a table with a projection and equality / IN filters.

    ``filters`` maps a column to a value (equality) or to a list (IN); an
    empty list matches nothing. Filters and the projection reach the Parquet
    scan.
    """
    df = read_table(spark, base, name)
    for col, value in (filters or {}).items():
        if isinstance(value, (list, tuple, set)):
            values = list(value)
            df = df.where(F.col(col).isin(values) if values else F.lit(False))
        else:
            df = df.where(F.col(col) == F.lit(value))
    return df.select(*columns) if columns else df
