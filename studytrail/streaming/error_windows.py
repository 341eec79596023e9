"""Flag one-hour sliding windows with a high server error rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.functions.times import truncate_to_date
from studytrail.operators.nulls import drop_null_keys
from studytrail.operators.request_log import (
    FINGERPRINT_COLUMNS,
    FINGERPRINT_SCHEMA,
    select_with_fingerprint,
)
from studytrail.sources.daily import KeyedTable
from studytrail.sources.ledger import Ledger
from studytrail.streaming.runner import process_available_batches, stream_table

WINDOW, SLIDE = "1 hour", "15 minutes"

# An alert requires both a minimum server error count and a rate of at least one per N requests.
ALERT_MIN_ERRORS = 5
ALERT_REQUESTS_PER_ERROR = 5

SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, requests bigint, server_errors bigint, "
    "error_share double, alert boolean"
)
_LEDGER_SCHEMA = f"ts timestamp_ntz, failed boolean, {FINGERPRINT_SCHEMA}"


def stream_error_windows(
    spark: SparkSession, landing: str, state: str, *, files_per_batch: int | None = None
) -> DataFrame:
    """Count requests and server errors per one-hour sliding window, updating for late rows."""
    requests_df = stream_table(spark, landing, "requests", files_per_batch)
    ledger = Ledger(
        spark,
        f"{state}/counted",
        _LEDGER_SCHEMA,
        FINGERPRINT_COLUMNS,
        truncate_to_date("ts"),
    )
    key_columns = ["window_start", "window_end"]
    windows_table = KeyedTable(
        spark, f"{state}/windows", SCHEMA, key_columns, truncate_to_date("window_start")
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        version = ledger.record(batch_df)
        new_requests_df = ledger.unreflected(windows_table)
        request_count = F.col("requests")
        error_count = F.col("server_errors")
        increments_df = (
            new_requests_df.groupBy(F.window("ts", WINDOW, SLIDE))
            .agg(
                F.count("*").alias("requests"),
                F.count_if("failed").alias("server_errors"),
            )
            .select(
                F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"),
                request_count,
                error_count,
            )
        )
        should_alert = (error_count >= ALERT_MIN_ERRORS) & (
            error_count * ALERT_REQUESTS_PER_ERROR >= request_count
        )
        error_rates_df = windows_table.plus(increments_df).withColumns(
            {"error_share": error_count / request_count, "alert": should_alert}
        )
        windows_table.upsert(error_rates_df, version)

    is_server_error = F.col("http_status").between(500, 599).alias("failed")
    valid_df = drop_null_keys(requests_df, ["ts"])
    process_available_batches(
        select_with_fingerprint(valid_df, "ts", is_server_error), state, process_batch
    )
    return windows_table.read()
