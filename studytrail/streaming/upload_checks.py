"""Match each photo upload to the most recent preceding profile check."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studytrail.functions.photos import is_upload_confirmed
from studytrail.functions.times import truncate_to_date, time_bucket
from studytrail.operators.sieve import apply_bloom_filter
from studytrail.operators.skew import with_group_stats
from studytrail.sources.daily import KeyedTable
from studytrail.sources.ledger import Ledger
from studytrail.streaming.runner import process_available_batches, stream_table

# Maximum age of a matching profile check at upload time.
MAX_CHECK_AGE = timedelta(minutes=10)

SCHEMA = (
    "response_id bigint, sis_id string, uploaded_at timestamp_ntz, confirmed boolean, "
    "profile_response_id bigint, checked_at timestamp_ntz"
)
_LEDGER_SCHEMA = (
    "day date, subject string, slot bigint, response_id bigint, fetched_at timestamp_ntz, "
    "is_upload boolean, confirmed boolean"
)
_SUBJECT_SLOT_KEY = ["subject", "slot"]


def bucket_by_time_slot(responses_df: DataFrame) -> DataFrame:
    """Assign uploads and successful profile checks to time buckets.

    An upload goes in its own bucket; a check is also replicated to the next one. Each (subject,
    bucket) group can then be matched independently, regardless of the subject's response count.
    """
    is_upload = F.col("kind") == "upload"
    is_check = (F.col("kind") == "profile") & (F.col("http_status") == 200)
    fetched_at = F.col("fetched_at")
    bucket_timestamps = F.when(is_upload, F.array(fetched_at)).otherwise(
        F.array(fetched_at, fetched_at + MAX_CHECK_AGE)
    )
    return (
        responses_df.filter(is_upload | is_check)
        .withColumn("moment", F.explode(bucket_timestamps))
        .select(
            truncate_to_date("moment").alias("day"),
            "subject",
            time_bucket(F.col("moment"), MAX_CHECK_AGE).alias("slot"),
            "response_id",
            fetched_at,
            is_upload.alias("is_upload"),
            F.when(is_upload, is_upload_confirmed(F.col("body"))).alias("confirmed"),
        )
    )


def match_uploads_to_checks(bucketed_df: DataFrame) -> DataFrame:
    """As-of join each upload to its subject's latest check within ``MAX_CHECK_AGE``, if any.

    Checks are forward-filled over distinct timestamps to avoid a skewed sort on bursts of retries.
    """

    def forward_fill_checks(timestamps_df: DataFrame) -> DataFrame:
        running_window = Window.partitionBy(*_SUBJECT_SLOT_KEY).orderBy("fetched_at")
        return timestamps_df.withColumn("check", F.max("check").over(running_window))

    latest_check = F.max(
        F.when(~F.col("is_upload"), F.struct("fetched_at", "response_id"))
    ).alias("check")
    unexpired_check = F.when(
        F.col("check.fetched_at") >= F.col("fetched_at") - MAX_CHECK_AGE, F.col("check")
    )
    return (
        with_group_stats(
            bucketed_df,
            [*_SUBJECT_SLOT_KEY, "fetched_at"],
            [latest_check],
            ["response_id"],
            forward_fill_checks,
        )
        .filter("is_upload")
        .select(
            "response_id",
            F.col("subject").alias("sis_id"),
            F.col("fetched_at").alias("uploaded_at"),
            "confirmed",
            unexpired_check["response_id"].alias("profile_response_id"),
            unexpired_check["fetched_at"].alias("checked_at"),
        )
    )


def stream_upload_confirmations(
    spark: SparkSession, landing: str, state: str, *, files_per_batch: int | None = None
) -> DataFrame:
    """Upsert each upload with its check. Either may arrive first; a late check updates the row."""
    responses_df = stream_table(spark, landing, "api_responses", files_per_batch)
    key_columns = ["response_id"]
    ledger = Ledger(
        spark,
        f"{state}/responses",
        _LEDGER_SCHEMA,
        [*key_columns, "slot"],
        F.col("day"),
    )
    uploads_table = KeyedTable(
        spark, f"{state}/uploads", SCHEMA, key_columns, truncate_to_date("uploaded_at")
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        version = ledger.record(batch_df)
        new_responses_df = ledger.unreflected(uploads_table)
        # The Bloom filter keeps or drops whole buckets, so false positives reproduce prior matches.
        candidates_df = apply_bloom_filter(
            ledger.rows(ledger.log.days_of(new_responses_df)),
            new_responses_df,
            _SUBJECT_SLOT_KEY,
        )
        uploads_table.upsert(match_uploads_to_checks(candidates_df), version)

    process_available_batches(bucket_by_time_slot(responses_df), state, process_batch)
    return uploads_table.read()
