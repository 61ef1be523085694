"""Roster jobs: directory, search, paging, class counts and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators import access, ledger, roster
from ..session import new_run_dir
from ..sources.sinks import export_json, publish_snapshot
from .context import School

SEARCH_COLUMNS = ("id", "full_name", "admission_number", "class_name", "status", "balance")
EXPORT_COLUMNS = ("id", "full_name", "admission_number", "class_name", "status", "parent_name",
                  "parent_phone", "balance", "payment_status")


def _directory(school: School) -> DataFrame:
    return roster.student_directory(school.students, school.classes, school.student_balances)


def student_directory(spark: SparkSession, base: str) -> DataFrame:
    """The whole directory, published as a table."""
    result = _directory(School(spark, base))
    out = publish_snapshot(spark, new_run_dir(spark, "student_directory"),
                           {"student_directory": result})
    return out["student_directory"]


def _matches(spark: SparkSession, base: str, query: str | None, class_id=None, status=None,
             role: str = "OWNER") -> DataFrame:
    return roster.search_students(_directory(School(spark, base)), query, class_id, status, role)


def search_students(spark: SparkSession, base: str, query: str | None, class_id=None,
                    status=None, role: str = "OWNER") -> DataFrame:
    return _matches(spark, base, query, class_id, status, role).select(*SEARCH_COLUMNS)


def search_readable_students(spark: SparkSession, base: str, user_id: int, query: str | None,
                             class_id=None, status=None) -> DataFrame:
    """Search as one staff member sees it, without fee columns.

    A teacher finds students of assigned classes, an owner all, anyone else none. Only active
    students match unless a status is given.
    """
    school = School(spark, base)
    grants = access.read_grants(school.profiles, school.assignments)
    readable = access.readable_by(school.students, grants, user_id)
    found = roster.search_students(roster.class_roster(readable, school.classes), query, class_id,
                                   status, role="TEACHER")
    return found.select("id", "full_name", "admission_number", "class_id", "class_name", "status")


def _names(spark: SparkSession, base: str, query: str | None, class_id, status,
           role: str) -> DataFrame:
    """Matches without their fee position, so no payment is read."""
    school = School(spark, base)
    return roster.search_students(roster.class_roster(school.students, school.classes), query,
                                  class_id, status, role)


def student_count(spark: SparkSession, base: str, query: str | None, class_id=None,
                  status=None, role: str = "OWNER", page_size: int = 12) -> DataFrame:
    return roster.student_count(_names(spark, base, query, class_id, status, role), page_size)


def student_page(spark: SparkSession, base: str, query: str | None, page: int = 1,
                 size: int = 12, class_id=None, status=None, role: str = "OWNER") -> DataFrame:
    return roster.student_page(_names(spark, base, query, class_id, status, role), page, size)


def lookup_students(spark: SparkSession, base: str, ids: DataFrame) -> DataFrame:
    found = roster.lookup_students(_directory(School(spark, base)), ids)
    return found.select("id", "full_name", "class_name", "status", "balance", "payment_status")


def export_search_results(spark: SparkSession, base: str, query: str | None, dest: str,
                          class_id=None, status=None, role: str = "OWNER") -> DataFrame:
    """Write the matches as JSON objects (NULLs kept) and return what was written."""
    rows = _matches(spark, base, query, class_id, status, role).select(*EXPORT_COLUMNS)
    export_json(rows, dest)
    schema = T.StructType([rows.schema[c] for c in EXPORT_COLUMNS])
    return spark.read.schema(schema).json(dest)


def recent_students(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    school = School(spark, base)
    return roster.recent_students(school.students, school.classes, k)


def class_distribution(spark: SparkSession, base: str) -> DataFrame:
    school = School(spark, base)
    return roster.class_distribution(school.classes, school.students)


def class_overview(spark: SparkSession, base: str) -> DataFrame:
    school = School(spark, base)
    return roster.class_overview(school.classes, school.students, school.assignments)


def owner_dashboard(spark: SparkSession, base: str) -> DataFrame:
    school = School(spark, base)
    return roster.owner_dashboard(school.students, school.classes, school.profiles)


def list_fee_structures(spark: SparkSession, base: str) -> DataFrame:
    school = School(spark, base)
    overview = ledger.fee_structure_overview(school.structures, school.classes, school.positions)
    return roster.list_fee_structures(overview)
