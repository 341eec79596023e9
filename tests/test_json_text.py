"""Tests for the strict JSON parsers. Responses are synthetic, and most are deliberately malformed."""

from pyspark.sql import functions as F

from studytrail.functions.json_text import parse_json_array
from studytrail.sources.catalog import scan_schema_catalog
from tests.comparison import assert_same_rows
from tests.landed_files import write_catalog

# Each case is (response body, whether it confirms an upload, expected id).
BODIES = [
    ('{"id":1},{"x":2}]', False, None),
    ('{"id":1},null] <html>', False, None),
    ('{"id":1}]', False, None),
    ('{"id":1},', False, None),
    ('{1.5:2,"id":1.50}', False, None),
    ('{"id":9007199254740993.0}', True, "9007199254740993.0"),
    ('{"id":1.50}', True, "1.50"),
    (' {"a":"2.0\\"-","b":{"id":3.0},"id":-1E+400}\n', True, "-1E+400"),
    ('{"id":123456789012345678901234567890}', True, "123456789012345678901234567890"),
    ('{"id":"1.50 and 2"}', True, "1.50 and 2"),
    ('{"id":null}', True, None),
]


def test_parse_json_array_requires_single_well_formed_array(spark):
    cases = [("[1]", ["1"]), ("[1],[2]]", None), ("[1]]", None), ("{}", None)]
    bodies = spark.createDataFrame([row[:1] for row in cases], ["body"])
    assert_same_rows(bodies.select("body", parse_json_array(F.col("body"))), cases)


def test_catalog_lists_columns_in_order_with_spark_types(spark, tmp_path):
    columns = "id:bigint n:int at:datetime on:boolean day:date big:INT"
    path = write_catalog(tmp_path, {"t": columns, "none": ""})
    assert_same_rows(
        scan_schema_catalog(spark, path),
        [
            ("t", 1, "id", "bigint", "string", True),
            ("t", 2, "n", "int", "bigint", True),
            ("t", 3, "at", "datetime", "timestamp_ntz", True),
            ("t", 4, "on", "boolean", "boolean", True),
            ("t", 5, "day", "date", "string", False),
            ("t", 6, "big", "INT", "string", False),
        ],
    )
    with open(path, "a") as catalog_file:
        catalog_file.write(", null]")
    assert scan_schema_catalog(spark, path).isEmpty()
