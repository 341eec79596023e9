"""Report profile photo coverage and the issues that block uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.defaults import CURRENT_TERM
from studytrail.functions.photos import (
    file_extension,
    guess_mime,
    is_allowed_mime,
    needs_avatar,
    photo_file_name,
)
from studytrail.functions.text import ascii_lower
from studytrail.functions.times import truncate_to_date
from studytrail.operators.enrollments import distinct_course_members
from studytrail.operators.nulls import drop_null_keys
from studytrail.operators.ordering import latest_per_key
from studytrail.operators.responses import (
    RESPONSE_ORDER,
    existing_photos,
    found_profiles,
    roster_students,
)
from studytrail.operators.skew import salted_join
from studytrail.plans.inputs import read_term_enrollments
from studytrail.sources.exports import scan_photo_listing, scan_roster
from studytrail.sources.snapshots import scan_snapshot, scan_snapshots

# Extensions to try when the expected photo is missing, in priority order.
FALLBACK_EXTENSIONS = ("jpg", "jpeg", "png", "gif")


def avatar_coverage_by_course(
    spark: SparkSession, data_dir: str, *, term: str = CURRENT_TERM
) -> DataFrame:
    """Count each course's students with a real picture, only placeholders, or no known profile.

    A student with several logins has a picture if any of their profiles has one.
    """
    logins, responses = scan_snapshots(
        spark, data_dir, "pseudonym_dim", "api_responses"
    )
    has_picture = F.col("has_picture")
    profiles = found_profiles(responses).select(
        F.col("sis_id").alias("sis_user_id"),
        (~needs_avatar(F.col("avatar_url"))).alias("has_picture"),
    )
    logins = drop_null_keys(logins, ["user_id", "sis_user_id"])
    users = (
        salted_join(logins, profiles, ["sis_user_id"], spread_by=["id"])
        .groupBy("user_id")
        .agg(F.bool_or(has_picture).alias("has_picture"))
    )
    students = distinct_course_members(read_term_enrollments(spark, data_dir, term))
    return (
        salted_join(students, users, ["user_id"], ["course_id"], "left")
        .groupBy("course_id")
        .agg(
            F.count("*").alias("students"),
            F.count_if(has_picture).alias("with_picture"),
            F.count_if(~has_picture).alias("with_placeholder"),
            F.count_if(has_picture.isNull()).alias("without_profile"),
        )
        .withColumn("picture_share", F.col("with_picture") / F.col("students"))
    )


def photo_roster_gaps(
    spark: SparkSession, data_dir: str, *, term: str = CURRENT_TERM
) -> DataFrame:
    """List the SIS ids that are on the photo roster or enrolled in the term, but not both.

    ``not_on_roster`` students would never get a photo. ``not_enrolled`` and ``unknown_id`` entries
    cause unnecessary API calls.
    """
    roster, logins = scan_snapshots(spark, data_dir, "roster", "pseudonym_dim")
    students = read_term_enrollments(spark, data_dir, term).select("user_id").distinct()
    students = students.withColumn("is_enrolled", F.lit(True))
    logins = logins.filter(F.col("sis_user_id") != "")
    enrollment_status = (
        salted_join(logins, students, ["user_id"], ["id"], "left")
        .groupBy(F.col("sis_user_id").alias("sis_id"))
        .agg(F.bool_or(F.isnotnull("is_enrolled")).alias("is_enrolled"))
    )
    roster_counts = (
        roster.filter(F.col("sis_id") != "")
        .groupBy("sis_id")
        .agg(F.count("*").alias("roster_rows"))
    )
    is_on_roster = F.col("roster_rows") > 0
    is_enrolled = F.col("is_enrolled")
    gap_type = (
        F.when(is_enrolled.isNull(), "unknown_id")
        .when(is_on_roster & ~is_enrolled, "not_enrolled")
        .when(is_enrolled & ~is_on_roster, "not_on_roster")
    )
    return (
        enrollment_status.join(roster_counts, "sis_id", "full")
        .fillna({"roster_rows": 0})
        .select("sis_id", gap_type.alias("gap"), "roster_rows")
        .filter(F.isnotnull("gap"))
    )


def photo_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find photos with a different case or extension for students whose expected file is missing.

    ``file_name`` is the best match among a student's ``candidates``. Using it avoids asking the
    student for a new photo.
    """
    roster, responses = scan_snapshots(spark, data_dir, "roster", "api_responses")
    photos = existing_photos(responses)
    file_name = F.col("file_name")
    priority = F.array_position(
        F.lit(list(FALLBACK_EXTENSIONS)), file_extension(file_name)
    )
    fallback_photos = (
        photos.filter(priority > 0)
        .groupBy(
            ascii_lower(F.regexp_replace(file_name, r"\.[^.]*\z", "")).alias("stem")
        )
        .agg(
            F.min_by(file_name, F.struct(priority, file_name)).alias("file_name"),
            F.count("*").alias("candidates"),
        )
    )
    return (
        roster_students(roster)
        .join(photos, photo_file_name(F.col("sis_id")) == file_name, "left_anti")
        .withColumn("stem", ascii_lower(F.trim("sis_id")))
        .join(fallback_photos, "stem")
        .select(
            "sis_id",
            file_name,
            guess_mime(file_name).alias("content_type"),
            "candidates",
        )
    )


def api_call_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the uploader's API calls, failures by type and unresolved failures per day and kind.

    Timeouts, throttling and server errors count as failures; a "not found" response does not.
    ``unresolved`` counts the failures that are still the latest call for their kind and subject.
    """
    status = F.col("http_status")
    failure_conditions = {
        "timeouts": status.isNull(),
        "throttled": status == 429,
        "server_errors": status >= 500,
    }
    failure_type = F.coalesce(
        *(F.when(cond, name) for name, cond in failure_conditions.items())
    )
    calls = scan_snapshot(spark, data_dir, "api_responses").select(
        "kind", "subject", *RESPONSE_ORDER, failure_type.alias("failure")
    )
    group_cols = [truncate_to_date("fetched_at").alias("call_date"), "kind"]
    totals = calls.groupBy(*group_cols).agg(
        F.count("*").alias("calls"),
        *(
            F.count_if(F.col("failure") == name).alias(name)
            for name in failure_conditions
        ),
    )
    unresolved = (
        latest_per_key(calls, ["kind", "subject"], RESPONSE_ORDER)
        .groupBy(*group_cols)
        .agg(F.count("failure").alias("unresolved"))
    )
    return totals.join(unresolved, ["call_date", "kind"], "left").fillna(
        {"unresolved": 0}
    )


def describe_photos(listing: DataFrame, roster: DataFrame) -> DataFrame:
    """Enrich each listed file with its SIS id, MIME type and upload eligibility flags."""
    file_name = F.col("file_name")
    students = roster_students(roster).withColumn("on_roster", F.lit(True))
    files = listing.withColumn("sis_id", F.substring_index(file_name, ".", 1))
    return salted_join(files, students, ["sis_id"], ["file_name"], "left").select(
        file_name,
        "size_bytes",
        "sis_id",
        file_extension(file_name).alias("extension"),
        guess_mime(file_name).alias("mime_type"),
        is_allowed_mime(guess_mime(file_name)).alias("allowed"),
        F.isnotnull("on_roster").alias("on_roster"),
    )


def photo_folder_inventory(spark: SparkSession, folder: str, roster: str) -> DataFrame:
    """Match a photo folder's file listing against the roster, without reading image contents."""
    return describe_photos(
        scan_photo_listing(spark, folder), scan_roster(spark, roster)
    )
