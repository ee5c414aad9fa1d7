"""Tests for physical plan properties that matter at scale but are not observable on small datasets."""

import re

import pytest

from postlytics.operators.alerts import raise_alerts
from postlytics.operators.sentiment import label_posts
from postlytics.operators.trends import trending_windows
from postlytics.plans.catalog import QUERIES
from postlytics.plans.inputs import read_live_posts
from postlytics.sources.scratch import ScratchSpace


@pytest.fixture
def explain(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("operator", "shuffles"),
    [(label_posts, 0), (raise_alerts, 0), (trending_windows, 1)],
)
def test_core_rules_parse_each_message_once_without_python_udfs(
    spark, stored_dir, explain, operator, shuffles
):
    plan = explain(operator(read_live_posts(spark, stored_dir)))
    assert (
        plan.count("from_json(StructField(items"),
        count_plan_nodes(plan, "Exchange"),
    ) == (1, shuffles)
    # All other from_json calls are conditional: they run only for ambiguous syntax or an unquoted decimal.
    conditional_parses = re.findall(
        r"NOT Contains\(msg_value#\d+, ]\)\) OR \(from_json|, \.\)\)\) THEN from_json",
        plan,
    )
    assert plan.count("from_json") == 1 + len(conditional_parses)
    assert "Python" not in plan


def test_report_parses_only_required_fields(spark, stored_dir, explain):
    plan = explain(QUERIES["report_sentiment_by_hashtag"](spark, stored_dir))
    assert "StructField(sentiment," in plan and "StructField(text," not in plan


def test_top_posts_scans_once_and_reduces_rows_before_shuffling_by_pane(
    spark, stored_dir, explain
):
    plan = explain(QUERIES["trend_top_posts"](spark, stored_dir))
    assert (
        plan.count("from_json(StructField(items"),
        count_plan_nodes(plan, "Scan"),
        count_plan_nodes(plan, "Exchange"),
    ) == (1, 1, 3)
    assert "partial_min" in plan and "row_number(), 4, Partial" in plan


@pytest.mark.parametrize(
    ("name", "costly"),
    [
        ("hashtag_suggestions", "regexp_extract_all"),
        ("derived_messages_encode", "from_json"),
    ],
)
def test_parsed_posts_are_materialized_before_reuse(
    spark, awkward_dir, explain, name, costly
):
    assert costly not in explain(QUERIES[name](spark, awkward_dir))


@pytest.mark.parametrize("name", ["hashtag_clusters", "alerts_custom_watchlists"])
def test_search_queries_use_no_python_udfs_in_any_step(
    spark, awkward_dir, explain, monkeypatch, name
):
    plans, original_keep = [], ScratchSpace.keep
    monkeypatch.setattr(
        ScratchSpace,
        "keep",
        lambda scratch, df: plans.append(explain(df)) or original_keep(scratch, df),
    )
    plans.append(explain(QUERIES[name](spark, awkward_dir)))
    assert not re.search("Python|Arrow|Pandas", "".join(plans))


@pytest.mark.parametrize("name", ["report_top_hashtags", "report_sentiment_by_hashtag"])
def test_report_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, stored_dir, explain, name
):
    plan = explain(QUERIES[name](spark, stored_dir))
    assert "ReadSchema: struct<msg_value:string>" in plan
    assert "partial_count" in plan and count_plan_nodes(plan, "Exchange") == 1


@pytest.mark.parametrize(
    ("name", "time"),
    [("panel_top_hashtags", "window_start"), ("panel_latest_alerts", "alerted_at")],
)
def test_top_n_panel_pushes_down_time_filter_and_avoids_global_sort(
    spark, stored_dir, explain, name, time
):
    plan = explain(QUERIES[name](spark, stored_dir))
    assert f"GreaterThanOrEqual({time}," in plan
    assert (
        count_plan_nodes(plan, "TakeOrderedAndProject"),
        count_plan_nodes(plan, "Exchange"),
    ) == (1, 0)
