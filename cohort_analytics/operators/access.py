"""Staff, roles and row scoping.

Read rules: an active OWNER reads every student; an active TEACHER reads the
students of the classes assigned to them. Deactivated staff (``is_active``
false; NULL means active) and users without a profile read nothing.

Scoping is expressed as equi-joins: a user's role joins the rows that role
grants (every class for OWNER), and a teacher's assignments join students on
the class. There is no cross join; the grant tables are small and the
optimizer broadcasts them when their size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.jsontext import get_string, get_text, parse_object
from ..functions.sequence import global_ordinal
from .changes import DISTINCT_CHANGES_SQL, distinct_changes
from ..functions.times import instant

VALID_ROLES = ("OWNER", "TEACHER")


def active_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.where(F.coalesce(F.col("is_active"), F.lit(True)))


def _metadata(users: DataFrame) -> DataFrame:
    return users.withColumn("_meta", parse_object("raw_user_meta_data"))


def resolve_roles(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each sign-in account's effective role and display name.

    Role: the profile's, else the metadata's; anything but exactly OWNER or
    TEACHER becomes TEACHER. Name: the profile's if not NULL, else the
    metadata full_name when it is a JSON string, else NULL.
    """
    p = profiles.select(F.col("id").alias("_pid"), F.col("role").alias("_prole"),
                        F.col("full_name").alias("_pname"))
    u = _metadata(users).join(p, F.col("id") == p["_pid"], "left")
    has_profile = F.col("_pid").isNotNull()
    source = F.when(has_profile, F.col("_prole")).otherwise(get_text(F.col("_meta"), "role"))
    role = F.when(source.isin(*VALID_ROLES), source).otherwise(F.lit("TEACHER"))
    name = F.when(has_profile & F.col("_pname").isNotNull(), F.col("_pname")) \
        .otherwise(get_string(F.col("_meta"), "full_name"))
    return u.select("id", "email", role.alias("role"), name.alias("full_name"),
                    has_profile.alias("has_profile"))


def derive_profiles(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """A profile for each sign-in account lacking one, from its metadata.

    Outcome 'exists' (the stored profile is returned unchanged), 'rejected'
    (metadata role present but not exactly OWNER or TEACHER) or 'created'
    (role from metadata, TEACHER when missing or null; name from metadata,
    else the email's local part; active).
    """
    p = profiles.select(F.col("id").alias("_pid"), F.col("role").alias("_prole"),
                        F.col("full_name").alias("_pname"), F.col("is_active").alias("_pact"))
    u = _metadata(users).join(p, F.col("id") == p["_pid"], "left")
    meta_role = get_text(F.col("_meta"), "role")
    meta_name = get_text(F.col("_meta"), "full_name")
    exists = F.col("_pid").isNotNull()
    rejected = meta_role.isNotNull() & ~meta_role.isin(*VALID_ROLES)
    outcome = F.when(exists, F.lit("exists")).when(rejected, F.lit("rejected")) \
        .otherwise(F.lit("created"))
    local_part = F.substring_index(F.col("email"), "@", 1)
    return u.select(
        "id", outcome.alias("outcome"),
        F.when(exists, F.col("_pname")).when(rejected, F.lit(None))
        .otherwise(F.coalesce(meta_name, local_part)).alias("full_name"),
        F.when(exists, F.col("_prole")).when(rejected, F.lit(None))
        .otherwise(F.coalesce(meta_role, F.lit("TEACHER"))).alias("role"),
        F.when(exists, F.col("_pact")).when(rejected, F.lit(None).cast("boolean"))
        .otherwise(F.lit(True)).alias("is_active"))


def created_profiles(derived: DataFrame, as_of) -> DataFrame:
    """Profile rows to append for the 'created' outcomes."""
    ts = instant(as_of)
    return derived.where(F.col("outcome") == "created").select(
        "id", "full_name", "role", "is_active", ts.alias("created_at"), ts.alias("updated_at"))


def _teacher_pairs(profiles: DataFrame, assignments: DataFrame) -> DataFrame:
    """(user_id, class_id) for active TEACHER profiles, each pair once."""
    t = active_profiles(profiles).where(F.col("role") == "TEACHER").select(
        F.col("id").alias("user_id"))
    a = assignments.select(F.col("teacher_id").alias("user_id"), "class_id").dropDuplicates()
    return a.join(t, "user_id", "left_semi")


def grant_to_all(rows: DataFrame, grantees: DataFrame, salts: int) -> DataFrame:
    """Pair every row with every grantee without a hot key or a cross join.

    Grantees are replicated once per salt; each row takes the salt of its
    hashed key, so the work spreads over ``salts`` tasks and the pairs are
    exactly the full product.
    """
    g = grantees.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    r = rows.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(salts)).cast("int"))
    return r.join(g, "_salt", "inner").drop("_salt")


def teacher_visible_students(profiles: DataFrame, assignments: DataFrame,
                             students: DataFrame, salts: int | None = None) -> DataFrame:
    """For every active staff member, the students they may read."""
    salts = salts or int(students.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    owners = active_profiles(profiles).where(F.col("role") == "OWNER").select(
        F.col("id").alias("user_id"))
    st = students.select(F.col("id").alias("student_id"), "class_id")
    by_owner = (grant_to_all(st.select("student_id"), owners, salts)
                .select("user_id", "student_id", F.lit(True).alias("via_owner")))
    by_teacher = (_teacher_pairs(profiles, assignments)
                  .join(st.where(F.col("class_id").isNotNull()), "class_id", "inner")
                  .select("user_id", "student_id", F.lit(False).alias("via_owner")))
    return by_owner.unionByName(by_teacher)


def read_grants(profiles: DataFrame, assignments: DataFrame) -> DataFrame:
    """Who may read which students: one row per active owner (class_id NULL: all of them) and one per active
    teacher and assigned class. It grows with the staff, not with the students; apply it with ``readable_by``."""
    owners = active_profiles(profiles).where(F.col("role") == "OWNER").select(F.col("id").alias("user_id"))
    return (owners.select("user_id", F.lit("OWNER").alias("role"), F.lit(None).cast("bigint").alias("class_id"))
            .unionByName(_teacher_pairs(profiles, assignments).select("user_id", F.lit("TEACHER").alias("role"), "class_id")))


def readable_by(students: DataFrame, grants: DataFrame, user_id: int) -> DataFrame:
    """The students that one user's grants open."""
    mine = grants.where(F.col("user_id") == F.lit(user_id))
    everything = mine.where(F.col("role") == "OWNER").select(F.count("*") > 0).scalar()
    assigned = students.join(mine.where(F.col("role") == "TEACHER").select("class_id"), "class_id", "left_semi")
    return students.where(everything).unionByName(assigned.select(*students.columns).where(~everything))


def access_review(tables: dict[str, DataFrame], grants: DataFrame) -> DataFrame:
    """For every staff profile and table: the scope of its read grant and how many rows (distinct ids) that opens.

    Scopes are 'all', 'own' (the teacher's own rows), 'assigned' (rows of students in assigned classes) and
    'none'. Students and marks are counted once per class before they meet the teachers of that class.
    """
    profiles, students = tables["staff_profiles"], tables["students"]
    count = F.count_distinct("id").alias("n")
    totals, in_class = None, None
    for name, df in tables.items():
        part = df.agg(F.lit(name).alias("table_name"), count)
        totals = part if totals is None else totals.unionByName(part)
    homes = students.select(F.col("id").alias("student_id"), "class_id")
    for name, df in (("students", students), ("marks", tables["marks"].join(homes, "student_id"))):
        part = df.groupBy("class_id").agg(count).withColumn("table_name", F.lit(name))
        in_class = part if in_class is None else in_class.unionByName(part)
    assigned = (grants.where(F.col("role") == "TEACHER").join(in_class, "class_id")
                .groupBy("user_id", "table_name").agg(F.sum("n").alias("assigned")))
    own = (tables["class_assignments"].groupBy(F.col("teacher_id").alias("user_id")).agg(F.count_distinct("id").alias("own"))
           .withColumn("table_name", F.lit("class_assignments")))
    scopes = {"class": "assigned", "student": "assigned"}
    reads = F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(scopes.get(TEACHER_READS[t], TEACHER_READS[t])).alias("teacher"))
                      for t in tables])
    active, role = F.coalesce("is_active", F.lit(True)), F.col("role")
    rows = profiles.select(F.col("id").alias("user_id"), "role", "is_active", F.inline(reads))
    rows = (rows.join(totals, "table_name").join(assigned, ["user_id", "table_name"], "left")
            .join(own, ["user_id", "table_name"], "left"))
    scope = (F.when(active & (role == "OWNER"), "all").when(active & (role == "TEACHER"), F.col("teacher")).otherwise("none"))
    opened = (F.when(scope == "all", F.col("n")).when(scope == "assigned", F.col("assigned"))
              .when(scope == "own", F.when(F.col("table_name") == "staff_profiles", F.lit(1)).otherwise(F.col("own"))))
    return rows.select("user_id", "table_name", scope.alias("scope"),
                       F.coalesce(opened, F.lit(0)).cast("bigint").alias("readable_rows"))


def scope_students(df: DataFrame, profiles: DataFrame, assignments: DataFrame,
                   user_id: int, class_key: str = "class_id") -> DataFrame:
    """Rows of ``df`` (keyed by a student's class) that one user may read.

    Whether the user is an active OWNER is a scalar subquery, so owner access
    is a filter, not a join on a constant key.
    """
    is_owner = (active_profiles(profiles)
                .where((F.col("id") == F.lit(user_id)) & (F.col("role") == "OWNER"))
                .select(F.count("*") > 0).scalar())
    mine = (_teacher_pairs(profiles, assignments).where(F.col("user_id") == F.lit(user_id))
            .select(F.col("class_id").alias("_cls")))
    teacher_rows = df.join(mine, df[class_key] == mine["_cls"], "left_semi")
    return df.where(is_owner).unionByName(teacher_rows.where(~is_owner))


# What a TEACHER may read, per table (an active OWNER reads everything, a
# deactivated or unknown user nothing): "all" rows, their "own" rows, rows of
# students in their assigned classes ("class" via class_id, "student" via
# student_id), or "none".
TEACHER_READS = {
    "classes": "all", "subjects": "all",
    "staff_profiles": "own", "class_assignments": "own",
    "students": "class", "marks": "student", "student_transitions": "student",
    "fee_structures": "none", "fee_accounts": "none", "fee_payments": "none",
    "audit_logs": "none",
}
_OWN_KEY = {"staff_profiles": "id", "class_assignments": "teacher_id"}


def scope_rows(df: DataFrame, table: str, user_id: int, profiles: DataFrame,
               assignments: DataFrame, students: DataFrame | None = None) -> DataFrame:
    """Rows of ``table`` that one user may read (audit rows: nobody but owners)."""
    me = active_profiles(profiles).where(F.col("id") == F.lit(user_id))
    is_owner = me.where(F.col("role") == "OWNER").select(F.count("*") > 0).scalar()
    is_teacher = me.where(F.col("role") == "TEACHER").select(F.count("*") > 0).scalar()
    rule = TEACHER_READS[table]
    if rule == "all":
        teacher_rows = df
    elif rule == "own":
        teacher_rows = df.where(F.col(_OWN_KEY[table]) == F.lit(user_id))
    elif rule == "none":
        teacher_rows = df.limit(0)
    else:
        mine = (_teacher_pairs(profiles, assignments).where(F.col("user_id") == F.lit(user_id))
                .select(F.col("class_id").alias("_cls")))
        if rule == "class":
            teacher_rows = df.join(mine, df["class_id"] == mine["_cls"], "left_semi")
        else:
            visible = (students.join(mine, students["class_id"] == mine["_cls"], "left_semi")
                       .select(F.col("id").alias("_sid")))
            teacher_rows = df.join(visible, df["student_id"] == visible["_sid"], "left_semi")
    return df.where(is_owner).unionByName(teacher_rows.where(is_teacher & ~is_owner))


def authorize_changes(changes: DataFrame, profiles: DataFrame, assignments: DataFrame) -> DataFrame:
    """Label each requested student change allowed or denied by the write rules.

    Reasons, first that applies: no_profile, inactive, owner, delete_denied,
    out_of_scope, teacher_scope. A teacher may insert into an assigned class
    and update a student only when both the old and the new class are assigned.
    """
    req = (distinct_changes(changes)
           .select("change_id", "op", F.col("changed_by").alias("actor_id"),
                   F.col("before.class_id").alias("old_class"),
                   F.col("after.class_id").alias("new_class")))
    p = profiles.select(F.col("id").alias("_pid"), F.col("role").alias("_role"),
                        F.col("is_active").alias("_act"))
    a = assignments.select(F.col("teacher_id").alias("_t"), F.col("class_id").alias("_c")) \
        .dropDuplicates()
    a_new = a.select(F.col("_t").alias("_tn"), F.col("_c").alias("_cn"),
                     F.lit(True).alias("_has_new"))
    a_old = a.select(F.col("_t").alias("_to"), F.col("_c").alias("_co"),
                     F.lit(True).alias("_has_old"))
    j = (req.join(p, req["actor_id"] == p["_pid"], "left")
         .join(a_new, (F.col("actor_id") == F.col("_tn"))
               & (F.col("new_class") == F.col("_cn")), "left")
         .join(a_old, (F.col("actor_id") == F.col("_to"))
               & (F.col("old_class") == F.col("_co")), "left"))
    has_new = F.coalesce(F.col("_has_new"), F.lit(False))
    has_old = F.coalesce(F.col("_has_old"), F.lit(False))
    in_scope = (F.when(F.col("op") == "INSERT", has_new)
                .when(F.col("op") == "UPDATE", has_new & has_old)
                .otherwise(F.lit(False)))
    reason = (F.when(F.col("_pid").isNull(), F.lit("no_profile"))
              .when(F.col("_act") == F.lit(False), F.lit("inactive"))
              .when(F.col("_role") == "OWNER", F.lit("owner"))
              .when(F.col("op") == "DELETE", F.lit("delete_denied"))
              .when(~in_scope | (F.col("_role") != "TEACHER"), F.lit("out_of_scope"))
              .otherwise(F.lit("teacher_scope")))
    return (j.withColumn("reason", reason)
            .select("change_id", "op", "actor_id",
                    F.col("reason").isin("owner", "teacher_scope").alias("allowed"), "reason"))


def authorize_writes(requests: DataFrame, table: str, profiles: DataFrame,
                     assignments: DataFrame, students: DataFrame | None = None) -> DataFrame:
    """Label write requests to any table allowed or denied.

    ``requests`` has request_id, actor_id, op (INSERT, UPDATE, DELETE) and, as
    the table needs, old_class_id / new_class_id (students), student_id
    (marks), target_id and role_change (profiles). Rules: nobody inserts or
    deletes profiles or writes audit rows; an active OWNER may write
    everything else, but may only insert promotion logs; an active TEACHER may
    update their own profile without changing its role, insert or update
    students of assigned classes (an update needs the old and the new class
    assigned), and write marks of students in assigned classes.
    Reason: no_profile, inactive, forbidden, owner, out_of_scope or teacher_scope.
    """
    p = profiles.select(F.col("id").alias("_pid"), F.col("role").alias("_role"),
                        F.col("is_active").alias("_act"))
    pairs = assignments.select(F.col("teacher_id").alias("_t"), F.col("class_id").alias("_c"),
                               F.lit(True).alias("_ok")).dropDuplicates(["_t", "_c"])
    j = requests.join(p, requests["actor_id"] == p["_pid"], "left")
    op = F.col("op")
    if table == "students":
        new = pairs.select(F.col("_t").alias("_tn"), F.col("_c").alias("_cn"),
                           F.col("_ok").alias("_has_new"))
        old = pairs.select(F.col("_t").alias("_to"), F.col("_c").alias("_co"),
                           F.col("_ok").alias("_has_old"))
        j = (j.join(new, (F.col("actor_id") == F.col("_tn"))
                    & (F.col("new_class_id") == F.col("_cn")), "left")
             .join(old, (F.col("actor_id") == F.col("_to"))
                   & (F.col("old_class_id") == F.col("_co")), "left"))
        has_new = F.coalesce(F.col("_has_new"), F.lit(False))
        has_old = F.coalesce(F.col("_has_old"), F.lit(False))
        teacher_ok = F.when(op == "INSERT", has_new).when(op == "UPDATE", has_new & has_old) \
            .otherwise(F.lit(False))
    elif table == "marks":
        st = students.select(F.col("id").alias("_sid"), F.col("class_id").alias("_scls"))
        j = (j.join(st, F.col("student_id") == F.col("_sid"), "left")
             .join(pairs, (F.col("actor_id") == F.col("_t")) & (F.col("_scls") == F.col("_c")),
                   "left"))
        teacher_ok = F.coalesce(F.col("_ok"), F.lit(False))
    elif table == "staff_profiles":
        teacher_ok = ((op == "UPDATE") & (F.col("target_id") == F.col("actor_id"))
                      & ~F.coalesce(F.col("role_change"), F.lit(False)))
    else:
        teacher_ok = F.lit(False)
    if table == "audit_logs":
        forbidden = F.lit(True)
    elif table == "staff_profiles":
        forbidden = op.isin("INSERT", "DELETE")
    elif table == "promotion_logs":
        forbidden = op != "INSERT"
    else:
        forbidden = F.lit(False)
    reason = (F.when(F.col("_pid").isNull(), F.lit("no_profile"))
              .when(F.col("_act") == F.lit(False), F.lit("inactive"))
              .when(forbidden & (F.col("_role") == "OWNER"), F.lit("forbidden"))
              .when(F.col("_role") == "OWNER", F.lit("owner"))
              .when((F.col("_role") == "TEACHER") & F.coalesce(teacher_ok, F.lit(False)) & ~forbidden,
                    F.lit("teacher_scope"))
              .otherwise(F.lit("out_of_scope")))
    out = j.withColumn("reason", reason)
    return out.select("request_id", "actor_id", "op",
                      F.col("reason").isin("owner", "teacher_scope").alias("allowed"), "reason")


def teacher_dashboard(profiles: DataFrame, assignments: DataFrame,
                      class_distribution: DataFrame) -> DataFrame:
    """Per TEACHER profile (deactivated included): assigned classes and their
    active students."""
    per = (assignments.select(F.col("teacher_id").alias("_t"), "class_id").dropDuplicates()
           .join(class_distribution.select("class_id", "student_count"), "class_id", "inner")
           .groupBy("_t")
           .agg(F.count("*").alias("class_count"), F.sum("student_count").alias("active_students")))
    teachers = profiles.where(F.col("role") == "TEACHER")
    return (teachers.join(per, teachers["id"] == per["_t"], "left")
            .select(F.col("id").alias("teacher_id"), "full_name",
                    F.coalesce(F.col("class_count"), F.lit(0)).cast("bigint").alias("class_count"),
                    F.coalesce(F.col("active_students"), F.lit(0)).cast("bigint")
                    .alias("active_students")))


def staff_directory(profiles: DataFrame, assignments: DataFrame, classes: DataFrame) -> DataFrame:
    """Staff with role, active flag and their class names joined by ', ' in
    ladder order; 'None' when there are none."""
    c = classes.select(F.col("id").alias("class_id"), "level_order", F.col("name").alias("_name"))
    named = (assignments.select(F.col("teacher_id").alias("_t"), "class_id").dropDuplicates()
             .join(c, "class_id", "inner")
             .groupBy("_t")
             .agg(F.sort_array(F.collect_list(F.struct("level_order", "_name", "class_id")))
                  .alias("_cls")))
    names = F.array_join(F.transform(F.col("_cls"), lambda x: x["_name"]), ", ")
    staff = profiles.where(F.col("role").isin(*VALID_ROLES))
    return (staff.join(named, staff["id"] == named["_t"], "left")
            .select("id", "full_name", "role",
                    F.coalesce(F.col("is_active"), F.lit(True)).alias("is_active"),
                    F.coalesce(names, F.lit("None")).alias("assigned_classes")))


def teacher_assignments(assignments: DataFrame, classes: DataFrame) -> DataFrame:
    """All assignments with class names ('Unknown' if missing), numbered oldest first."""
    c = classes.select(F.col("id").alias("_cid"), F.col("name").alias("_name"))
    named = (assignments.join(c, assignments["class_id"] == c["_cid"], "left")
             .withColumn("class_name", F.coalesce(F.col("_name"), F.lit("Unknown"))))
    ordered = global_ordinal(named, [F.col("created_at").asc_nulls_last(), F.col("id").asc()])
    return ordered.select("id", "teacher_id", "class_id", "class_name", "ordinal")


def list_classes(profiles: DataFrame, assignments: DataFrame, overview: DataFrame) -> DataFrame:
    """The classes each active staff member may see, with the class overview,
    numbered per user by level and name."""
    owners = active_profiles(profiles).where(F.col("role") == "OWNER").select(
        F.col("id").alias("user_id"))
    salts = int(profiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_owner = grant_to_all(overview.select(F.col("id").alias("class_id")), owners, salts) \
        .select("user_id", "class_id")
    by_teacher = _teacher_pairs(profiles, assignments)
    pairs = by_owner.unionByName(by_teacher)
    o = overview.select(F.col("id").alias("class_id"), "name", "level_order",
                        "student_count", "teacher_count")
    rows = pairs.join(o, "class_id", "inner")
    w = Window.partitionBy("user_id").orderBy("level_order", "name", "class_id")
    return rows.select("user_id", "class_id", F.row_number().over(w).cast("int").alias("ordinal"),
                       "name", "level_order", "student_count", "teacher_count")


def assign_teachers(requests: DataFrame, profiles: DataFrame, classes: DataFrame,
                    assignments: DataFrame) -> DataFrame:
    """Add (teacher_id, class_id) pairs; an existing pair counts as success."""
    req = requests.select("teacher_id", "class_id").dropDuplicates()
    p = profiles.select(F.col("id").alias("_pid"))
    c = classes.select(F.col("id").alias("_cid"))
    known = assignments.select(F.col("teacher_id").alias("_t"), F.col("class_id").alias("_c"),
                               F.lit(True).alias("_exists")).dropDuplicates(["_t", "_c"])
    j = (req.join(p, req["teacher_id"] == p["_pid"], "left")
         .join(c, req["class_id"] == c["_cid"], "left")
         .join(known, (F.col("teacher_id") == F.col("_t")) & (F.col("class_id") == F.col("_c")),
               "left"))
    outcome = (F.when(F.col("_pid").isNull(), F.lit("unknown_teacher"))
               .when(F.col("_cid").isNull(), F.lit("unknown_class"))
               .otherwise(F.lit("assigned")))
    return j.select("teacher_id", "class_id", outcome.alias("outcome"),
                    ((outcome == "assigned") & F.col("_exists").isNull()).alias("is_new"))


def new_assignment_rows(outcomes: DataFrame, as_of) -> DataFrame:
    """Assignment rows to append for new pairs, with ids derived from the pair."""
    ts = instant(as_of)
    return outcomes.where(F.col("is_new")).select(
        F.xxhash64("teacher_id", "class_id").alias("id"), "teacher_id", "class_id",
        ts.alias("created_at"))


def set_staff_active(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Set active flags from text (column ``value``); only exactly 'true' is true."""
    p = profiles.select(F.col("id").alias("_pid"))
    j = requests.join(p, requests["teacher_id"] == p["_pid"], "left")
    found = F.col("_pid").isNotNull()
    return j.select("teacher_id",
                    F.when(found, F.lit("updated")).otherwise(F.lit("unknown")).alias("outcome"),
                    F.when(found, F.coalesce(F.col("value") == F.lit("true"), F.lit(False)))
                    .alias("is_active"))


def apply_staff_active(profiles: DataFrame, outcomes: DataFrame, as_of) -> DataFrame:
    """Profiles with the new flags and ``updated_at`` stamped for changed rows."""
    upd = outcomes.where(F.col("outcome") == "updated").select(
        F.col("teacher_id").alias("_t"), F.col("is_active").alias("_new"))
    j = profiles.join(upd, profiles["id"] == upd["_t"], "left")
    hit = F.col("_t").isNotNull()
    return j.select("id", "full_name", "role",
                    F.when(hit, F.col("_new")).otherwise(F.col("is_active")).alias("is_active"),
                    "created_at",
                    F.when(hit, instant(as_of)).otherwise(F.col("updated_at"))
                    .alias("updated_at"))


# Cross-check SQL (DuckDB dialect). JSON metadata that is invalid or not an
# object has no keys.
_META = ("CASE WHEN json_valid(raw_user_meta_data) AND json_type(raw_user_meta_data) = 'OBJECT'"
         " THEN CAST(raw_user_meta_data AS JSON) END")

RESOLVE_ROLES_SQL = f"""
WITH u AS (SELECT *, {_META} AS meta FROM staff_users)
SELECT u.id, u.email,
       CASE WHEN (CASE WHEN p.id IS NOT NULL THEN p.role
                       ELSE json_extract_string(u.meta, '$.role') END) IN ('OWNER', 'TEACHER')
            THEN (CASE WHEN p.id IS NOT NULL THEN p.role
                       ELSE json_extract_string(u.meta, '$.role') END)
            ELSE 'TEACHER' END AS role,
       CASE WHEN p.id IS NOT NULL AND p.full_name IS NOT NULL THEN p.full_name
            WHEN json_type(u.meta, '$.full_name') = 'VARCHAR'
              THEN json_extract_string(u.meta, '$.full_name') END AS full_name,
       p.id IS NOT NULL AS has_profile
FROM u LEFT JOIN staff_profiles p ON p.id = u.id
"""

DERIVE_PROFILES_SQL = f"""
WITH u AS (
  SELECT *, {_META} AS meta FROM staff_users
), m AS (
  SELECT u.*, p.id AS pid, p.full_name AS pname, p.role AS prole, p.is_active AS pact,
         CASE WHEN json_type(u.meta, '$.role') NOT IN ('NULL')
              THEN json_extract_string(u.meta, '$.role') END AS meta_role,
         CASE WHEN json_type(u.meta, '$.full_name') NOT IN ('NULL')
              THEN json_extract_string(u.meta, '$.full_name') END AS meta_name
  FROM u LEFT JOIN staff_profiles p ON p.id = u.id
)
SELECT id,
       CASE WHEN pid IS NOT NULL THEN 'exists'
            WHEN meta_role IS NOT NULL AND meta_role NOT IN ('OWNER', 'TEACHER') THEN 'rejected'
            ELSE 'created' END AS outcome,
       CASE WHEN pid IS NOT NULL THEN pname
            WHEN meta_role IS NOT NULL AND meta_role NOT IN ('OWNER', 'TEACHER') THEN NULL
            ELSE coalesce(meta_name, split_part(email, '@', 1)) END AS full_name,
       CASE WHEN pid IS NOT NULL THEN prole
            WHEN meta_role IS NOT NULL AND meta_role NOT IN ('OWNER', 'TEACHER') THEN NULL
            ELSE coalesce(meta_role, 'TEACHER') END AS role,
       CASE WHEN pid IS NOT NULL THEN pact
            WHEN meta_role IS NOT NULL AND meta_role NOT IN ('OWNER', 'TEACHER') THEN NULL
            ELSE true END AS is_active
FROM m
"""

TEACHER_VISIBLE_STUDENTS_SQL = """
SELECT p.id AS user_id, s.id AS student_id, true AS via_owner
FROM staff_profiles p, students s
WHERE p.role = 'OWNER' AND coalesce(p.is_active, true)
UNION
SELECT p.id, s.id, false
FROM staff_profiles p
JOIN class_assignments a ON a.teacher_id = p.id
JOIN students s ON s.class_id = a.class_id
WHERE p.role = 'TEACHER' AND coalesce(p.is_active, true)
"""

AUTHORIZE_CHANGES_SQL = """
WITH r AS (
  SELECT change_id, op, changed_by AS actor_id,
         before.class_id AS old_class, after.class_id AS new_class
  FROM (""" + DISTINCT_CHANGES_SQL + """)
), j AS (
  SELECT r.*, p.id AS pid, p.role, p.is_active,
    EXISTS (SELECT 1 FROM class_assignments a
            WHERE a.teacher_id = r.actor_id AND a.class_id = r.new_class) AS has_new,
    EXISTS (SELECT 1 FROM class_assignments a
            WHERE a.teacher_id = r.actor_id AND a.class_id = r.old_class) AS has_old
  FROM r LEFT JOIN staff_profiles p ON p.id = r.actor_id
), k AS (
  SELECT *, CASE WHEN pid IS NULL THEN 'no_profile'
                 WHEN is_active = false THEN 'inactive'
                 WHEN role = 'OWNER' THEN 'owner'
                 WHEN op = 'DELETE' THEN 'delete_denied'
                 WHEN NOT (CASE WHEN op = 'INSERT' THEN has_new
                                WHEN op = 'UPDATE' THEN has_new AND has_old
                                ELSE false END) THEN 'out_of_scope'
                 ELSE 'teacher_scope' END AS reason
  FROM j
)
SELECT change_id, op, actor_id, reason IN ('owner', 'teacher_scope') AS allowed, reason FROM k
"""

TEACHER_DASHBOARD_SQL = """
WITH dist AS (
  SELECT c.id AS class_id, count(s.id) AS student_count
  FROM classes c LEFT JOIN students s ON s.class_id = c.id AND s.status = 'active'
  GROUP BY c.id
), pairs AS (
  SELECT DISTINCT a.teacher_id, a.class_id FROM class_assignments a
  JOIN classes c ON c.id = a.class_id
)
SELECT p.id AS teacher_id, p.full_name, count(pairs.class_id) AS class_count,
       CAST(coalesce(sum(dist.student_count), 0) AS BIGINT) AS active_students
FROM staff_profiles p
LEFT JOIN pairs ON pairs.teacher_id = p.id
LEFT JOIN dist ON dist.class_id = pairs.class_id
WHERE p.role = 'TEACHER'
GROUP BY p.id, p.full_name
"""

STAFF_DIRECTORY_SQL = """
WITH pairs AS (
  SELECT DISTINCT a.teacher_id, c.id, c.name, c.level_order
  FROM class_assignments a JOIN classes c ON c.id = a.class_id
), names AS (
  SELECT teacher_id, string_agg(name, ', ' ORDER BY level_order, name, id) AS assigned
  FROM pairs GROUP BY teacher_id
)
SELECT p.id, p.full_name, p.role, coalesce(p.is_active, true) AS is_active,
       coalesce(names.assigned, 'None') AS assigned_classes
FROM staff_profiles p LEFT JOIN names ON names.teacher_id = p.id
WHERE p.role IN ('OWNER', 'TEACHER')
"""

TEACHER_ASSIGNMENTS_SQL = """
SELECT a.id, a.teacher_id, a.class_id, coalesce(c.name, 'Unknown') AS class_name,
       row_number() OVER (ORDER BY a.created_at, a.id) AS ordinal
FROM class_assignments a LEFT JOIN classes c ON c.id = a.class_id
"""

LIST_CLASSES_SQL = """
WITH ov AS (
  SELECT c.id, c.name, c.level_order,
         (SELECT count(DISTINCT s.id) FROM students s
           WHERE s.class_id = c.id AND s.status = 'active') AS student_count,
         (SELECT count(DISTINCT a.teacher_id) FROM class_assignments a
           WHERE a.class_id = c.id) AS teacher_count
  FROM classes c
), pairs AS (
  SELECT p.id AS user_id, ov.id AS class_id FROM staff_profiles p, ov
  WHERE p.role = 'OWNER' AND coalesce(p.is_active, true)
  UNION
  SELECT p.id, a.class_id FROM staff_profiles p JOIN class_assignments a ON a.teacher_id = p.id
  WHERE p.role = 'TEACHER' AND coalesce(p.is_active, true)
)
SELECT pairs.user_id, pairs.class_id,
       CAST(row_number() OVER (PARTITION BY pairs.user_id
                               ORDER BY ov.level_order, ov.name, ov.id) AS INTEGER) AS ordinal,
       ov.name, ov.level_order, ov.student_count, ov.teacher_count
FROM pairs JOIN ov ON ov.id = pairs.class_id
"""

ACCESS_REVIEW_SQL = """
WITH t AS (
  SELECT 'classes' AS name, 'all' AS scope, count(DISTINCT id) AS n FROM classes
  UNION ALL SELECT 'subjects', 'all', count(DISTINCT id) FROM subjects
  UNION ALL SELECT 'staff_profiles', 'own', count(DISTINCT id) FROM staff_profiles
  UNION ALL SELECT 'class_assignments', 'own', count(DISTINCT id) FROM class_assignments
  UNION ALL SELECT 'students', 'assigned', count(DISTINCT id) FROM students
  UNION ALL SELECT 'marks', 'assigned', count(DISTINCT id) FROM marks
  UNION ALL SELECT 'fee_structures', 'none', count(DISTINCT id) FROM fee_structures
  UNION ALL SELECT 'fee_accounts', 'none', count(DISTINCT id) FROM fee_accounts
  UNION ALL SELECT 'fee_payments', 'none', count(DISTINCT id) FROM fee_payments
),
r AS (SELECT p.id AS user_id, t.name, t.n,
        CASE WHEN p.is_active IS FALSE OR p.role NOT IN ('OWNER', 'TEACHER') THEN 'none'
             WHEN p.role = 'OWNER' THEN 'all' ELSE t.scope END AS scope
      FROM staff_profiles p, t)
SELECT user_id, name AS table_name, scope, CASE
  WHEN scope = 'all' THEN n WHEN scope = 'none' THEN 0 WHEN name = 'staff_profiles' THEN 1
  WHEN name = 'class_assignments' THEN (SELECT count(DISTINCT a.id) FROM class_assignments a WHERE a.teacher_id = r.user_id)
  WHEN name = 'students' THEN (SELECT count(DISTINCT s.id) FROM students s JOIN class_assignments a ON a.class_id = s.class_id
                               WHERE a.teacher_id = r.user_id)
  ELSE (SELECT count(DISTINCT m.id) FROM marks m JOIN students s ON s.id = m.student_id
        JOIN class_assignments a ON a.class_id = s.class_id WHERE a.teacher_id = r.user_id) END AS readable_rows
FROM r
"""
