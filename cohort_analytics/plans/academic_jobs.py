"""Academic jobs: term totals, merit lists, subject averages and report records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import academics
from ..session import new_run_dir
from ..sources.sinks import publish_snapshot
from ..sources.tables import SchoolTables


def _totals(t: SchoolTables) -> DataFrame:
    return academics.student_term_totals(t.marks, t.students)


def academic_marks(spark: SparkSession, base: str) -> DataFrame:
    t = SchoolTables(spark, base)
    return academics.academic_marks(t.marks, t.subjects)


def student_term_totals(spark: SparkSession, base: str) -> DataFrame:
    return _totals(SchoolTables(spark, base))


def term_merit_list(spark: SparkSession, base: str) -> DataFrame:
    """Class merit lists, published as a table partitioned by term."""
    t = SchoolTables(spark, base)
    merit = academics.term_merit_list(_totals(t), t.students, t.classes)
    out = publish_snapshot(spark, new_run_dir(spark, "term_merit_list"),
                           {"term_merit_list": merit}, {"term_merit_list": ["term"]})
    return out["term_merit_list"].select(*merit.columns)


def overall_position(spark: SparkSession, base: str) -> DataFrame:
    return academics.overall_position(_totals(SchoolTables(spark, base)))


def overall_merit_list(spark: SparkSession, base: str) -> DataFrame:
    t = SchoolTables(spark, base)
    return academics.overall_merit_list(_totals(t), t.students, t.classes)


def subject_performance(spark: SparkSession, base: str) -> DataFrame:
    t = SchoolTables(spark, base)
    return academics.subject_performance(t.marks, t.subjects, t.students)


def report_card(spark: SparkSession, base: str) -> DataFrame:
    t = SchoolTables(spark, base)
    return academics.report_card(_totals(t), t.marks, t.subjects, t.students, t.classes)


def class_report(spark: SparkSession, base: str) -> DataFrame:
    t = SchoolTables(spark, base)
    merit = academics.term_merit_list(_totals(t), t.students, t.classes)
    perf = academics.subject_performance(t.marks, t.subjects, t.students)
    return academics.class_report(merit, perf)
