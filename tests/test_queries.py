"""Tests that every catalog query with reference SQL matches DuckDB's result for that SQL."""

import pytest

from postlytics.operators.skew import SHARD_ROWS_SETTING
from postlytics.plans.catalog import QUERIES, get_reference_sql
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_stored_tables(spark, stored_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, stored_dir), stored_dir, get_reference_sql(name)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_edge_cases_with_salted_joins_in_non_utc_session(
    spark, configure, awkward_dir, name
):
    configure(
        {
            SHARD_ROWS_SETTING: "20",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, get_reference_sql(name)
    )
