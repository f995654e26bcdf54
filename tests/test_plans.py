"""Test the query plan properties that determine performance on large logs."""

import re

import pytest

from haulwatch.plans import anomalies, saved_model, views
from tests.plans import get_query_plan, without_settings


@pytest.mark.parametrize(
    "query", [views.transfer_stats_view, views.protocol_view, views.api_view]
)
def test_view_uses_one_pruned_scan_and_one_shuffle(spark, sample, query):
    view_df = query(spark, sample.path)
    formatted_plan = get_query_plan(view_df, "formatted")
    assert get_query_plan(view_df).count("Exchange") == 1
    assert "EqualTo(direction,send)" in formatted_plan
    assert "result_text" not in formatted_plan and "transfer_id" not in formatted_plan


def test_scoring_compiles_to_single_codegen_stage(spark, sample):
    with without_settings(spark, "spark.sql.adaptive.enabled"):
        flagged_df = anomalies.score_transfers(spark, sample.path).filter("is_flagged")
        plan = get_query_plan(flagged_df)
        generated_code = get_query_plan(flagged_df, "codegen")
    assert not re.search("Exchange|Join|Python|Arrow", plan)
    # The JVM does not JIT-compile methods larger than 8,000 bytes.
    (method_bytes,) = map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))
    assert method_bytes < 8_000


@pytest.mark.parametrize(
    "query", [views.top_protocols_and_apis, saved_model.cluster_distance_profile]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, sample, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_query_plan(query(spark, sample.path))
    )
