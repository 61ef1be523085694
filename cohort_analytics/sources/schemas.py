"""Declared schemas of the school tables.

Every table is read with its declared schema, never inferred. Ids are
``bigint``, money ``decimal(12,2)``, scores ``decimal(5,2)`` and times UTC
timestamps.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
TEXT = T.StringType()
TS = T.TimestampType()
MONEY = T.DecimalType(12, 2)
TOTAL = T.DecimalType(18, 2)
SCORE = T.DecimalType(5, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STUDENT_ROW = _schema(
    ("full_name", TEXT), ("admission_number", TEXT), ("class_id", ID),
    ("status", TEXT), ("parent_phone", TEXT), ("notes", TEXT),
)

SCHEMAS: dict[str, T.StructType] = {
    "classes": _schema(
        ("id", ID), ("name", TEXT), ("section", TEXT), ("capacity", T.IntegerType()),
        ("level_order", T.IntegerType()), ("created_at", TS), ("updated_at", TS)),
    "subjects": _schema(("id", ID), ("name", TEXT), ("created_at", TS)),
    "fee_structures": _schema(
        ("id", ID), ("class_id", ID), ("academic_year", TEXT), ("term", TEXT),
        ("expected_amount", MONEY), ("archived", T.BooleanType()),
        ("created_at", TS), ("updated_at", TS)),
    "staff_users": _schema(
        ("id", ID), ("email", TEXT), ("raw_user_meta_data", TEXT), ("created_at", TS)),
    "staff_profiles": _schema(
        ("id", ID), ("full_name", TEXT), ("role", TEXT), ("is_active", T.BooleanType()),
        ("created_at", TS), ("updated_at", TS)),
    "class_assignments": _schema(
        ("id", ID), ("teacher_id", ID), ("class_id", ID), ("created_at", TS)),
    "students": _schema(
        ("id", ID), ("full_name", TEXT), ("admission_number", TEXT), ("class_id", ID),
        ("status", TEXT), ("gender", TEXT), ("date_of_birth", T.DateType()),
        ("date_joined", T.DateType()), ("parent_contact", TEXT), ("parent_name", TEXT),
        ("parent_phone", TEXT), ("alt_phone", TEXT), ("home_address", TEXT),
        ("profile_photo_url", TEXT), ("notes", TEXT), ("transferred_to_school", TEXT),
        ("transfer_date", TS), ("transfer_reason", TEXT), ("deletion_requested_at", TS),
        ("deleted_by", ID), ("created_by", ID), ("created_at", TS), ("updated_at", TS)),
    "fee_accounts": _schema(
        ("id", ID), ("student_id", ID), ("fee_structure_id", ID),
        ("expected_amount", MONEY), ("created_at", TS), ("updated_at", TS)),
    "fee_payments": _schema(
        ("id", ID), ("student_fee_account_id", ID), ("amount", MONEY),
        ("receipt_number", TEXT), ("payment_date", TS), ("recorded_by", ID),
        ("payment_method", TEXT), ("fee_ledger_id", TEXT),
        ("created_at", TS), ("updated_at", TS)),
    "marks": _schema(
        ("id", ID), ("student_id", ID), ("subject_id", ID), ("term", TEXT),
        ("score", SCORE), ("max_score", SCORE), ("updated_by", ID),
        ("created_at", TS), ("updated_at", TS)),
    "student_transitions": _schema(
        ("id", ID), ("student_id", ID), ("old_status", TEXT), ("new_status", TEXT),
        ("transition_reason", TEXT), ("transition_data", TEXT), ("created_by", ID),
        ("created_at", TS)),
    "student_changes": _schema(
        ("change_id", ID), ("op", TEXT), ("student_id", ID),
        ("before", STUDENT_ROW), ("after", STUDENT_ROW),
        ("changed_at", TS), ("changed_by", ID), ("ingested_at", TS)),
    "audit_logs": _schema(
        ("id", ID), ("table_name", TEXT), ("record_id", ID), ("action", TEXT),
        ("changed_by", ID), ("before_data", TEXT), ("after_data", TEXT),
        ("created_at", TS)),
}

# Enumerations of the schema.
STUDENT_STATUSES = ("active", "transferred", "graduated", "inactive")
ROLES = ("OWNER", "TEACHER")
GENDERS = ("male", "female", "other")
TERMS = ("TERM_1", "TERM_2", "TERM_3")
