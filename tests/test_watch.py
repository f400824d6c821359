"""Unit tests for the streaming detector's per-rule state and event pruning, run without Spark."""

from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from surgewatch.streaming import thinning
from surgewatch.streaming.watch import Level, TimestampCounts, BreachTracker
from tests import brute_force

LEVELS = [Level(0, 2, 5), Level(1, 4, 50)]

LEVEL_LISTS = st.lists(
    st.tuples(st.integers(1, 9), st.integers(0, 60)), min_size=1, max_size=4
)


def make_timestamp_counts(times):
    return TimestampCounts(*np.unique(np.array(times, np.int64), return_counts=True))


def make_pruned_timestamp_counts(times, levels, window_ms, page_size):
    windows = groupby(sorted(times), lambda time: (time // window_ms + 1) * window_ms)
    counts_by_window = {end_ms: Counter(window) for end_ms, window in windows}
    rule = {"rule_id": "R", "levels": [level._asdict() for level in levels]}
    totals = [
        rule | {"window_end_ms": end_ms, "total": counter.total()}
        for end_ms, counter in counts_by_window.items()
    ]
    routes = thinning._route_windows_to_pages(page_size, pa.Table.from_pylist(totals))
    timestamp_counts = [
        [{"time_ms": t, "copies": n} for t, n in counts_by_window[end.as_py()].items()]
        for end in routes["window_end_ms"]
    ]
    routes = routes.append_column("ticks", pa.array(timestamp_counts))
    pages = (
        routes.filter(pc.field("page_end_ms") == end_ms)
        for end_ms in routes["page_end_ms"].unique()
    )
    retained_rows = {
        tuple(row.values())[1:]
        for page in pages
        for row in thinning._prune_page(window_ms, page).to_pylist()
    }
    ranks, times, counts = np.array(sorted(retained_rows)).T
    return TimestampCounts(times, counts, ranks)


def check_live_or_arm(tracker, end_ms, window_ms, ttl_ms, control_is_open=False):
    return tracker.is_live(end_ms, ttl_ms) or tracker.arm(
        end_ms - window_ms, end_ms, end_ms, control_is_open
    )


@settings(max_examples=1000, deadline=None, database=None)
@given(
    times=st.lists(st.integers(1, 150), min_size=1, max_size=90),
    versions=st.lists(LEVEL_LISTS, min_size=1, max_size=3),
    window_ms=st.sampled_from([1, 7, 20, 50]),
    ttl_ms=st.sampled_from([None, 10, 40]),
    page_size=st.sampled_from([None, 1, 12]),
)
def test_tracker_matches_brute_force_when_levels_change(
    times, versions, window_ms, ttl_ms, page_size
):
    def get_active_levels(level_versions, end_ms):
        return level_versions[end_ms // 30 % len(level_versions)]

    numbered_versions = [
        [Level(level_no, *level) for level_no, level in enumerate(levels)]
        for levels in versions
    ]
    timestamp_counts = (
        make_pruned_timestamp_counts(
            times, sum(numbered_versions, []), window_ms, page_size
        )
        if page_size
        else make_timestamp_counts(times)
    )
    tracker, actual = BreachTracker(), []
    for end_ms in sorted({(time // window_ms + 1) * window_ms for time in times}):
        assert check_live_or_arm(tracker, end_ms, window_ms, ttl_ms)
        actual += tracker.visit(
            timestamp_counts,
            get_active_levels(numbered_versions, end_ms),
            end_ms,
            end_ms,
        )
    expected = brute_force.judge(
        times, lambda end_ms: get_active_levels(versions, end_ms), window_ms, ttl_ms
    )
    assert actual == [(*alert[:5], *alert[6:]) for alert in expected]


def test_pruning_retains_a_bounded_number_of_timestamps_per_window():
    levels = [Level(0, 700, 800), Level(1, 5000, 90_000)]
    assert len(
        make_pruned_timestamp_counts(range(100_000), levels, 10_000, 20_000).times
    ) <= 10 * 4 * (1 + len(levels))


@pytest.mark.parametrize(
    ("earlier_times", "now_ms", "control_is_open", "judged", "breach_start"),
    [
        pytest.param(None, 20, False, True, None, id="a new rule arms"),
        pytest.param(
            None, 20, True, False, None, id="an inherited breach keeps it silent"
        ),
        pytest.param([9], 20, True, True, None, id="a watching rule goes on"),
        pytest.param(
            [9],
            110,
            True,
            False,
            None,
            id="until its state is old enough to heed the control",
        ),
        pytest.param(
            [8, 9], 20, False, True, 8, id="its own breach goes on before the reload"
        ),
        pytest.param([8, 9], 109, True, True, 8, id="and after it"),
        pytest.param(
            [8, 9], 110, True, False, None, id="an expired breach is silent while open"
        ),
        pytest.param([8, 9], 110, False, True, None, id="and arms again once closed"),
    ],
)
def test_tracker_lifecycle(
    earlier_times, now_ms, control_is_open, judged, breach_start
):
    tracker = BreachTracker()
    if earlier_times:
        assert check_live_or_arm(tracker, 10, 10, 100)
        tracker.visit(make_timestamp_counts(earlier_times), LEVELS, 10, 10)
    assert check_live_or_arm(tracker, now_ms, 10, 100, control_is_open) is judged
    assert tracker.breach_start == breach_start


def test_expiry_evicts_buffered_events_but_preserves_episode_counter():
    tracker = BreachTracker()
    timestamp_counts = make_timestamp_counts([8, 9, 9, 101, 101])
    assert check_live_or_arm(tracker, 10, 10, 100)
    tracker.visit(timestamp_counts, LEVELS, 10, 10)
    assert tracker.hold_from_ms == 8
    assert check_live_or_arm(tracker, 110, 10, 100)
    assert tracker.hold_from_ms == 100
    assert [
        alert.episode_no for alert in tracker.visit(timestamp_counts, LEVELS, 110, 110)
    ] == [2]
