"""Grading standard inheritance, adoption, duplicate detection and validation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.functions.text import names_where
from studytrail.operators.enrollments import filter_active, filter_students
from studytrail.operators.hierarchy import build_closure_table
from studytrail.operators.skew import salted_join, with_group_stats
from studytrail.plans.inputs import read_tables


def effective_grading_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each course's standard: its own first one, or else the nearest ancestor account's.

    ``distance`` is 0 for the course, 1 for its account and one more per parent. ``source`` is
    ``none`` if neither the course nor any ancestor defines a standard.
    """
    courses, accounts = read_tables(spark, data_dir, "courses", "accounts")
    first_standard = F.get("grading_standards", 0)
    fields = [
        first_standard["id"].alias("standard_id"),
        first_standard["title"].alias("title"),
    ]
    standards = accounts.filter(_has_standards()).select(
        F.col("id").alias("ancestor_id"), *fields
    )
    account_standard = F.struct(
        F.lit("account").alias("source"),
        F.col("ancestor_id").alias("source_account_id"),
        (F.col("distance") + 1).alias("distance"),
        "standard_id",
        "title",
    )
    course_standard = F.struct(
        F.lit("course").alias("source"),
        F.lit(None).alias("source_account_id"),
        F.lit(0).alias("distance"),
        *fields,
    )
    inherited_standards = (
        build_closure_table(accounts)
        .join(standards, "ancestor_id")
        .groupBy("account_id")
        .agg(F.min_by(account_standard, "distance").alias("inherited"))
    )
    courses = courses.select(
        F.col("id").alias("course_id"),
        "account_id",
        F.when(_has_standards(), course_standard).alias("own"),
    )
    return (
        salted_join(courses, inherited_standards, ["account_id"], ["course_id"], "left")
        .withColumn("applies", F.coalesce("own", "inherited"))
        .select("course_id", "applies.*")
        .fillna({"source": "none"})
    )


def grading_standard_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count courses with a custom standard, and their students, by account and term.

    These students would be unaffected by a change to an account-level standard.
    """
    courses, enrollments = read_tables(spark, data_dir, "courses", "enrollment_dim")
    # Wrap account and term in a struct to make the join below null-safe.
    courses = courses.select(
        F.col("id").alias("course_id"),
        F.struct("account_id", "term.sis_term_id").alias("listing"),
        _has_standards().alias("is_custom"),
    )
    course_counts = courses.groupBy("listing").agg(
        F.count("*").alias("n_courses"), F.count_if("is_custom").alias("custom_courses")
    )
    student_counts = (
        filter_students(filter_active(enrollments))
        .filter(F.isnotnull("user_id"))
        .join(courses, "course_id")
        .groupBy("listing", "user_id")
        .agg(F.bool_or("is_custom").alias("is_custom"))
        .groupBy("listing")
        .agg(
            F.count("*").alias("students"),
            F.count_if("is_custom").alias("custom_students"),
        )
    )
    return course_counts.join(student_counts, "listing", "left").select(
        "listing.*",
        "n_courses",
        "custom_courses",
        (F.col("custom_courses") / F.col("n_courses")).alias("custom_share"),
        F.zeroifnull("students").alias("students"),
        F.zeroifnull("custom_students").alias("custom_students"),
    )


def grading_scheme_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate standards that define the same set of grades under different ids and titles.

    Grade order and duplicate grades are ignored. ``copies`` counts the standards with that set, and
    ``first_standard_id`` is the canonical standard to merge them into.
    """
    standards = (
        _read_standards(spark, data_dir)
        .withColumn("grades", F.sort_array(F.array_distinct("grades")))
        .withColumns({"n_grades": F.size("grades"), "grades": F.to_json("grades")})
    )
    stats = [
        F.count("*").alias("copies"),
        F.min("standard_id").alias("first_standard_id"),
    ]
    return with_group_stats(
        standards, ["grades"], stats, ["context_id", "entry_no"]
    ).drop("grades")


def grading_scheme_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the standards whose scheme doesn't map every score to exactly one grade.

    A valid scheme has unique grade names and cutoffs that strictly decrease from at most 1 to 0.
    """
    names = F.col("grades.name")
    cutoffs = F.array_compact("grades.cutoff")
    defects = names_where(
        {
            "no_grades": F.size("grades") == 0,
            "unnamed_grade": F.exists(names, F.isnull),
            "repeated_grade": F.array_distinct(names) != names,
            "missing_cutoff": F.size(cutoffs) < F.size("grades"),
            "not_falling": cutoffs
            != F.sort_array(F.array_distinct(cutoffs), asc=False),
            "above_one": F.array_max(cutoffs) > 1,
            "not_down_to_zero": F.array_min(cutoffs) != 0,
        }
    )
    standards = _read_standards(spark, data_dir).withColumn("defects", defects)
    return standards.filter(F.size("defects") > 0).drop("grades")


def _read_standards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every account and course standard with its 1-based position and ``grades`` array."""

    def explode_standards(entities: DataFrame, context_type: str) -> DataFrame:
        return entities.select(
            F.lit(context_type).alias("context_type"),
            F.col("id").alias("context_id"),
            F.posexplode("grading_standards").alias("position", "standard"),
        )

    accounts, courses = read_tables(spark, data_dir, "accounts", "courses")
    scheme = F.array_compact(F.coalesce("standard.scheme", F.array()))
    # Adding zero normalizes -0.0 to 0.0.
    grades = F.transform(
        scheme, lambda grade: grade.withField("cutoff", grade.cutoff + 0.0)
    )
    return (
        explode_standards(accounts, "Account")
        .unionByName(explode_standards(courses, "Course"))
        .filter(F.isnotnull("standard"))
        .select(
            "context_type",
            "context_id",
            (F.col("position") + 1).alias("entry_no"),
            F.col("standard.id").alias("standard_id"),
            grades.alias("grades"),
        )
    )


def _has_standards() -> Column:
    return F.array_size("grading_standards") > 0
