"""Course usage reports: cohort retention, daily trends and tool usage."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studytrail.functions.times import truncate_to_date, truncate_to_week
from studytrail.operators.nulls import drop_null_keys
from studytrail.operators.request_log import dedupe_requests
from studytrail.plans.inputs import read_requests, read_tables
from studytrail.scratch import materialize

# Request log controllers by tool category, and the HTTP methods that count as writes.
TOOL_CATEGORIES = {
    "content": ("modules", "pages", "files"),
    "assessment": ("assignments", "submissions", "quizzes", "grades"),
    "communication": ("discussions", "announcements"),
}
HTTP_WRITE_METHODS = ("POST", "PUT", "DELETE")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention for each course.

    A user's cohort is the week of their first request in the course. Users may skip weeks and
    return.
    """
    requests = drop_null_keys(
        read_requests(spark, data_dir), ["user_id", "course_id", "ts"]
    )
    user_weeks = requests.select(
        "course_id", "user_id", truncate_to_week("ts").alias("week")
    ).distinct()
    first_week = F.min("week").over(Window.partitionBy("course_id", "user_id"))
    cohort_keys = ["course_id", "cohort_week"]
    active_counts = (
        user_weeks.withColumn("cohort_week", first_week)
        .groupBy(
            *cohort_keys,
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        )
        .agg(F.count("*").alias("active_users"))
    )
    # Every member is active in the cohort's first week, so the maximum is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy(*cohort_keys))
    return active_counts.select(
        *cohort_keys,
        "week_offset",
        cohort_size.alias("cohort_users"),
        "active_users",
        (F.col("active_users") / cohort_size).alias("retention"),
    )


def course_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zero-filled daily series per course, with a 7-day mean and week-over-week change.

    A series extends six days after a request, but not past the end of the log.
    """
    requests = drop_null_keys(read_requests(spark, data_dir), ["course_id", "ts"])
    daily_counts = materialize(
        dedupe_requests(
            requests, "course_id", truncate_to_date("ts").alias("day"), "user_id"
        )
        .groupBy("course_id", "day")
        .agg(F.count("*").alias("requests"), F.count_distinct("user_id").alias("users"))
    )
    age = F.col("age")

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(name)).otherwise(0))

    last_day = daily_counts.agg(F.max("day")).scalar()
    # Explode each day into the dates whose lookback includes it. This also fills in inactive days.
    return (
        daily_counts.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(7))))
        .groupBy("course_id", F.date_add("day", age).alias("activity_date"))
        .agg(
            sum_if("requests", age == 0).alias("requests"),
            sum_if("users", age == 0).alias("users"),
            (sum_if("requests", age < 7) / 7).alias("mean_7d"),
            (sum_if("requests", age == 0) - sum_if("requests", age == 7)).alias(
                "week_change"
            ),
        )
        .filter((F.col("mean_7d") > 0) & (F.col("activity_date") <= last_day))
    )


def course_tool_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each course's requests by tool category, including courses with no requests.

    ``contributors`` counts the distinct users who made a write request.
    """
    courses, requests = read_tables(spark, data_dir, "courses", "requests")
    tool = F.col("controller")
    request_count = F.col("count")
    category = F.coalesce(
        *(F.when(tool.isin(*tools), name) for name, tools in TOOL_CATEGORIES.items()),
        F.lit("other"),
    )
    totals = {
        f"{name}_requests": F.sum(F.when(category == name, request_count))
        for name in (*TOOL_CATEGORIES, "other")
    }
    top_tool = F.min_by(tool, F.when(tool.isNotNull(), F.struct(-request_count, tool)))
    writer_id = F.when(
        F.col("http_method").isin(*HTTP_WRITE_METHODS), F.col("user_id")
    ).alias("writer")
    grouped_counts = materialize(
        dedupe_requests(
            requests, "course_id", "controller", writer_id, required=["course_id"]
        )
        .groupBy("course_id", "controller", "writer")
        .count()
    )
    usage = (
        grouped_counts.groupBy("course_id", "controller")
        .agg(F.sum(request_count).alias("count"))
        .groupBy("course_id")
        .agg(
            *(total.alias(name) for name, total in totals.items()),
            top_tool.alias("top_tool"),
        )
    )
    contributors = grouped_counts.groupBy("course_id").agg(
        F.count_distinct("writer").alias("contributors")
    )
    count_columns = [*totals, "contributors"]
    return (
        courses.select(F.col("id").alias("course_id"))
        .join(usage, "course_id", "left")
        .join(contributors, "course_id", "left")
        .select("course_id", *count_columns, "top_tool")
        .fillna(0, count_columns)
    )
