"""Jobs over the whole history keep it distributed, however small Spark estimates it."""

import pytest

from tributary.plans import replica, sink, sync
from tributary.plans.inputs import records


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        replica.key_history,
        replica.late_events,
        replica.versioned_intervals,
        replica.reinserted_keys,
        sync.sync_difference_history,
    ],
)
def test_history_is_not_broadcast(spark, small, job):
    plan = _plan(job(spark, small))
    assert "SortMergeJoin" in plan
    assert "BroadcastHashJoin" not in plan


@pytest.mark.parametrize(
    "job",
    [
        replica.point_in_time_state,
    ],
)
def test_whole_records_are_dealt_out_before_they_are_held(spark, small, job):
    leaves_first = _plan(job(spark, small)).splitlines()[::-1]
    held = next(i for i, line in enumerate(leaves_first) if "Aggregate" in line or "Sort" in line)
    dealt = next(i for i, line in enumerate(leaves_first) if "REPARTITION_BY_COL" in line)
    assert dealt < held


def test_batch_sink_keeps_no_decoded_records_in_memory(spark, small, monkeypatch):
    kept = []
    frame = type(records(spark, small))
    monkeypatch.setattr(frame, "persist", lambda df, *args: kept.append(df) or df)
    sink.sink_changes_batch(spark, small)
    assert kept == []
