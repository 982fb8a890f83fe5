"""Physical-plan properties the jobs rely on at scale."""

import contextlib
import io
import os
import re

from eventide.plans import behavior, messages
from eventide.sources.tables import read_table

from .conftest import data_root


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _base():
    return os.path.join(data_root(), "sf0.01")


def test_hot_items_prunes_pushes_and_limits_before_the_shuffle(spark):
    plan = _plan(behavior.hot_items_job(spark, _base()))
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:bigint>" in plan
    assert re.search(r"PushedFilters: \[.*EqualTo\(behavior,pv\)", plan)
    assert re.search(r"WindowGroupLimit.*Partial", plan, re.S)


def test_sliding_counts_expand_without_a_second_shuffle(spark):
    plan = _plan(behavior.item_view_counts_sliding_job(spark, _base()))
    hashed = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", plan)
    assert not any("window_start" in h for h in hashed)
    assert any(h.startswith("item_id#") and "_bucket" not in h for h in hashed)


def test_sliding_counts_are_final_when_they_expand(spark):
    plan = _plan(behavior.hot_items_job(spark, _base()))
    # Only the counts per item and bucket are aggregated, in part and in full; no window is summed again.
    assert len(re.findall(r"^\(\d+\) HashAggregate", plan, re.M)) == 2


def test_category_ranking_never_shuffles_expanded_windows(spark):
    plan = _plan(behavior.hot_items_per_category_job(spark, _base()))
    hashed = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", plan)
    assert len(hashed) == 2 and not any("window_" in h for h in hashed)
    # A category is dealt to several tasks, by span of windows.
    assert re.match(r"span#\d+L, category_id#\d+, ", hashed[1])


def test_message_dedup_is_a_hash_aggregate(spark):
    plan = _plan(messages.kafka_replay_dedup_job(spark, _base()))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_json_is_parsed_once_per_message(spark):
    plan = _plan(messages.kafka_quarantine_job(spark, _base()))
    assert len(re.findall(r"parseJson\(", plan)) == 1


def test_arrival_scans_never_gather_rows_in_one_task(spark):
    from eventide.plans import access_log, words

    unkeyed = _plan(access_log.access_log_sliding_counts_job(spark, _base()))
    # Only the super-block totals (one row per 4096 blocks) meet in a single partition.
    assert unkeyed.count("SinglePartition") == 1
    assert re.search(r"Exchange\s*\nInput \[2\]: \[_sb#\d+L, _sb_tot#\d+L\]\s*\nArguments: SinglePartition", unkeyed)
    keyed = _plan(words.word_running_totals_job(spark, _base()))
    assert "SinglePartition" not in keyed
