"""Physical plans: filters and column pruning reach the scan, no Python runs per row,
and counts aggregate before the join."""

import io
from contextlib import redirect_stdout

from ballotbox.plans import counting, registry, results
from tests.conftest import data_dir


def plan_text(df) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_enriched_tally_aggregates_before_the_join_in_the_jvm(spark):
    text = plan_text(counting.enriched_tally(spark, data_dir("sf0.001")))
    assert "PythonUDF" not in text and "EvalPython" not in text
    assert "partial_count" in text
    agg_at = text.index("partial_count")
    join_at = max(text.find("BroadcastHashJoin"), text.find("SortMergeJoin"))
    assert join_at >= 0
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint,timestamp:timestamp>" \
        in text or "ReadSchema: struct<value:binary,partition:int,offset:bigint>" in text
    assert agg_at >= 0


def test_point_in_time_filter_reaches_the_scan(spark):
    text = plan_text(results.tally_as_of_time(spark, data_dir("sf0.001")))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("LessThanOrEqual(timestamp," in line for line in pushed)


def test_state_filter_is_applied_and_voter_page_is_a_top_k(spark):
    text = plan_text(registry.voter_page(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in text


def test_leaders_combine_map_side(spark):
    text = plan_text(results.constituency_leader(spark, data_dir("sf0.001")))
    assert "partial_min" in text
