"""Referential integrity and consistency checks across the stored tables."""

from collections import defaultdict
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.defaults import CENSUS_DATE
from studytrail.functions.ids import id_sort_key
from studytrail.functions.text import names_where
from studytrail.functions.times import wall_clock
from studytrail.operators.enrollments import filter_active
from studytrail.operators.skew import with_group_stats
from studytrail.plans.inputs import read_tables
from studytrail.scratch import materialize

# Maps each foreign key column to the parent table whose id it references.
FOREIGN_KEYS = {
    "pseudonym_dim.user_id": "user_dim",
    "enrollment_dim.user_id": "user_dim",
    "requests.user_id": "user_dim",
    "course_section_dim.course_id": "courses",
    "enrollment_dim.course_id": "courses",
    "requests.course_id": "courses",
    "enrollment_dim.course_section_id": "course_section_dim",
    "course_section_dim.enrollment_term_id": "enrollment_term_dim",
    "courses.account_id": "accounts",
}


def orphan_counts(fk_counts: DataFrame, parent: DataFrame) -> DataFrame:
    """Aggregate foreign key ``value``/``count`` pairs into one row of total, null and orphan counts."""
    joined = fk_counts.join(
        parent.select("id"), F.col("value") == F.col("id").cast("string"), "left"
    )
    is_orphan = F.isnotnull("value") & F.isnull("id")

    def count_rows_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    return joined.agg(
        count_rows_where(F.lit(True)).alias("n_rows"),
        count_rows_where(F.isnull("value")).alias("n_null"),
        count_rows_where(is_orphan).alias("n_orphan_rows"),
        F.count_if(is_orphan).alias("n_orphan_ids"),
    )


def dimension_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and orphaned ids in each foreign key column."""
    fks_by_table = defaultdict(list)
    for foreign_key in FOREIGN_KEYS:
        table, column = foreign_key.split(".")
        fk_struct = F.struct(
            F.lit(foreign_key).alias("reference"),
            F.col(column).cast("string").alias("value"),
        )
        fks_by_table[table].append(fk_struct)
    table_names = sorted({*FOREIGN_KEYS.values(), *fks_by_table})
    tables = dict(zip(table_names, read_tables(spark, data_dir, *table_names)))
    # Count all of a table's foreign keys in a single scan.
    references = (
        tables[name].select(F.inline(F.array(*fk_structs)))
        for name, fk_structs in fks_by_table.items()
    )
    fk_counts = materialize(
        reduce(DataFrame.union, references).groupBy("reference", "value").count()
    )
    audits = []
    for foreign_key, parent_table in FOREIGN_KEYS.items():
        counts = orphan_counts(
            fk_counts.filter(F.col("reference") == foreign_key), tables[parent_table]
        )
        audits.append(counts.select(F.lit(foreign_key).alias("reference"), "*"))
    return reduce(DataFrame.unionByName, audits)


def enrollment_anomalies(
    spark: SparkSession, data_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """List the active enrollments that the registrar should close, merge or correct.

    ``term_ended``: the section's term ended before the run date, which defaults to today.
    ``repeated``: an enrollment with a lower id has the same user, section and type.
    ``other_course``: the section's course differs from the enrollment's course.
    """
    enrollments, sections, terms = read_tables(
        spark, data_dir, "enrollment_dim", "course_section_dim", "enrollment_term_dim"
    )
    term_end_dates = terms.select(F.col("id").alias("enrollment_term_id"), "date_end")
    sections = sections.join(term_end_dates, "enrollment_term_id", "left").select(
        F.col("id").alias("course_section_id"),
        F.col("course_id").alias("section_course_id"),
        "date_end",
    )
    natural_key = ["user_id", "course_section_id", "type"]
    min_id = F.min(id_sort_key("id"))["id"].alias("first")
    active = with_group_stats(
        filter_active(enrollments), natural_key, [min_id], spread_by=["id"]
    )
    has_user_and_section = F.isnotnull("user_id") & F.isnotnull("course_section_id")
    anomalies = names_where(
        {
            "term_ended": F.col("date_end") < wall_clock(run_date or date.today()),
            "repeated": has_user_and_section & (F.col("id") != F.col("first")),
            "other_course": F.col("course_id") != F.col("section_course_id"),
        }
    )
    return (
        active.join(sections, "course_section_id", "left")
        .withColumn("anomalies", anomalies)
        .select(
            F.col("id").alias("enrollment_id"), *natural_key, "course_id", "anomalies"
        )
        .filter(F.size("anomalies") > 0)
    )


def census_enrollment_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the enrollment anomalies as of the term's census date."""
    return enrollment_anomalies(spark, data_dir, run_date=CENSUS_DATE)
