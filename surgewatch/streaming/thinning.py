"""Prune a heavy rule's events, in parallel, to the few per window that evaluation can access.

Regardless of a rule's state, its first retained event (the anchor) is the first event after a window start, the
first after a window end minus a level 0 duration, or the start of the earliest level 0 run from either. Evaluation
reads only the anchor and the event that completes each level's count from there. These keep their original ranks,
so results match those on the full data while the evaluating task reads only a few values per window.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from surgewatch.schemas import LEVELS_TYPE
from surgewatch.streaming.watch import Level, TimestampCounts

_PAGE_ROUTES_SCHEMA = f"rule_id string, window_end_ms bigint, first_rank bigint, page_end_ms bigint, levels {LEVELS_TYPE}"
_PRUNED_COUNTS_SCHEMA = "rule_id string, rank bigint, time_ms bigint, copies bigint"


def prune_timestamp_counts(
    buffers: DataFrame, levels: DataFrame, window_ms: int, page_size: int
) -> DataFrame:
    """Prune buffers (rule_id, window_end_ms, ticks) to rows (rule_id, rank, time_ms, copies), possibly duplicated.

    `levels` holds, per rule, every level that any of its evaluations may use. Each task processes a page of
    consecutive windows with about `page_size` events, plus the windows where runs starting in that page can end.
    """
    routes = (
        buffers.selectExpr(
            "rule_id",
            "window_end_ms",
            "aggregate(ticks.copies, 0L, (sum, n) -> sum + n) AS total",
        )
        .join(levels, "rule_id")
        .groupBy("rule_id")
        .applyInArrow(
            lambda windows: _route_windows_to_pages(page_size, windows),
            _PAGE_ROUTES_SCHEMA,
        )
    )
    return (
        buffers.join(routes, ["rule_id", "window_end_ms"])
        .groupBy("rule_id", "page_end_ms")
        .applyInArrow(
            lambda windows: _prune_page(window_ms, windows), _PRUNED_COUNTS_SCHEMA
        )
    )


def _route_windows_to_pages(page_size: int, windows: pa.Table) -> pa.Table:
    """Map each of a rule's pages to the windows it needs."""
    windows = windows.sort_by("window_end_ms")
    totals = windows["total"].to_numpy()
    ranks = np.cumsum(totals) - totals
    page_starts = np.unique(ranks // page_size, return_index=True)[1]
    page_ends = np.append(page_starts[1:], len(ranks)) - 1
    rank_offsets = np.unique(
        [0, *(level["event_count"] - 1 for level in windows["levels"][0].as_py())]
    )
    lower_bounds = (
        ranks.searchsorted(ranks[page_starts, None] + rank_offsets, "right") - 1
    )
    upper_bounds = ranks.searchsorted((ranks + totals)[page_ends, None] + rank_offsets)
    page_windows = [
        np.unique(np.concatenate(list(map(np.arange, *bounds))))
        for bounds in zip(lower_bounds, upper_bounds, strict=True)
    ]
    window_idx = np.concatenate(page_windows)
    page_end_idx = np.repeat(page_ends, list(map(len, page_windows)))
    routes = (
        windows.drop_columns("total")
        .take(window_idx)
        .append_column("first_rank", pa.array(ranks[window_idx]))
    )
    return routes.append_column(
        "page_end_ms", windows["window_end_ms"].take(page_end_idx)
    )


def _prune_page(window_ms: int, windows: pa.Table) -> pa.Table:
    windows = windows.sort_by("window_end_ms")
    lengths = pc.list_value_length(windows["ticks"]).to_numpy()
    flattened = pc.list_flatten(windows["ticks"])
    times, counts = (
        pc.struct_field(flattened, name).to_numpy() for name in ("time_ms", "copies")
    )
    ranks = np.cumsum(counts) - counts
    ranks += np.repeat(
        windows["first_rank"].to_numpy() - ranks[np.cumsum(lengths) - lengths], lengths
    )
    timestamp_counts = TimestampCounts(times, counts, ranks)
    levels = [Level(**level) for level in windows["levels"][0].as_py()]

    window_starts, anchors = windows["window_end_ms"].to_numpy() - window_ms, []
    for level in (level for level in levels if level.level_no == 0):
        cutoff_idx = times.searchsorted(
            np.concatenate(
                [window_starts, window_starts + -level.duration_ms % window_ms]
            )
        )
        run_starts = np.append(timestamp_counts.runs(level)[0], len(times))
        anchors += [cutoff_idx, run_starts[run_starts.searchsorted(cutoff_idx)]]
    anchors = np.concatenate(anchors)
    anchors = anchors[anchors < times.searchsorted(windows["page_end_ms"][0].as_py())]
    keep_idx = np.setdiff1d(
        [
            anchors,
            *(
                timestamp_counts.run_ends(anchors, level.event_count)
                for level in levels
            ),
        ],
        [-1],
    )
    rule_ids = pa.repeat(windows["rule_id"][0], len(keep_idx))
    return pa.table(
        {
            "rule_id": rule_ids,
            "rank": ranks[keep_idx],
            "time_ms": times[keep_idx],
            "copies": counts[keep_idx],
        }
    )
