"""Compare each deterministic query with its equivalent SQL on sample and edge-case tables."""

import re

import pytest

from studytrail.registry import QUERIES
from studytrail.sql import get_equivalent_sql
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
@pytest.mark.parametrize(
    "query", [query for query in QUERIES if get_equivalent_sql(query)]
)
def test_query_matches_sql_without_nested_loop_joins_or_python_udfs(
    spark, query, data_dir, capsys
):
    result = query(spark, data_dir)
    assert_matches_sql(result, data_dir, get_equivalent_sql(query))
    result.explain()
    assert not re.search(
        "NestedLoop|Cartesian|Python|InPandas|InArrow", capsys.readouterr().out
    )
