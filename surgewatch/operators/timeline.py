"""Time-ordered events per key, stored in fixed-size pages.

Rate rules need positional lookups, such as the time of the N-th event after a given one. Sorting a rule's events
in one task would support these, but a single rule may hold a third of all events. A timeline assigns every event
a zero-based `rank` within its key and stores rank r at index r % page_size of page r div page_size.
Each lookup then becomes an equi-join on (key, page), which avoids skew from hot keys.

A row that performs such a lookup is a probe. Most keys fit in one page; their probes carry that page's columns
and are resolved without a join or shuffle.

Spark copies a row's arrays into every row produced by an explode. Code that emits one row per event must
therefore include the values it needs in the exploded array, and must not read `times` afterwards.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgewatch.functions.arrays import count_below
from surgewatch.functions.times import window_start
from surgewatch.operators.bundles import is_bundled, unbundle_events
from surgewatch.plans.lookup import Lookup
from surgewatch.plans.ranges import explode_range
from surgewatch.plans.workspace import checkpoint
from surgewatch.settings import DEFAULT_WINDOW_MS

# Spark session config key that overrides the page size of every timeline.
PAGE_SIZE_SETTING = "spark.surgewatch.pageSize"
DEFAULT_PAGE_SIZE = 65_536

# A period long enough to cover all event times.
ALL_TIME_MS = 2**62

RUN_COLUMNS = ("start_rank", "end_rank", "start_ms", "end_ms")
_PAGE_COLUMNS = ("page", "times", "edge_rank", "edge_before_ms", "edge_after_ms")


@dataclass(frozen=True)
class Timeline:
    """Paged event times.

    `pages` has the key columns, `page`, the ascending array `times`, the next page's first time (`next_ms`)
    and the key's `levels`. A window can cross page boundaries, so each page also stores the rank at which its
    first window begins (`edge_rank`), the time of the event before that window (`edge_before_ms`), and the
    time of the event after its last window (`edge_after_ms`).

    `single_pages`, if set, holds the pages of single-page keys. Unlike their union with the other pages, they
    are still partitioned by key, so results derived from them can be grouped without another shuffle.
    """

    pages: DataFrame
    keys: list[str]
    window_ms: int
    page_size: int
    has_later_pages: bool
    single_pages: DataFrame | None = None

    @classmethod
    def build(
        cls,
        events: DataFrame,
        levels: Lookup,
        window_ms: int = DEFAULT_WINDOW_MS,
        keys: Sequence[str] = ("rule_id",),
        page_size: int = DEFAULT_PAGE_SIZE,
    ) -> "Timeline":
        """Build a timeline from individual or bundled `events` with the key columns, dropping keys without `levels`.

        Events are counted per key first. Keys that fit in one page need a single shuffle; only hot keys are ranked.
        """
        keys = list(keys)
        page_size = int(events.sparkSession.conf.get(PAGE_SIZE_SETTING, str(page_size)))
        time_col, weight_expr = (
            ("times", "size(times)") if is_bundled(events) else ("time_ms", "1")
        )
        events = events.select(*keys, time_col)
        event_counts = events.groupBy(*keys).agg(F.expr(f"sum({weight_expr}) AS count"))
        hot_keys = Lookup(
            event_counts.filter(f"count > {page_size}").selectExpr(
                *keys, "true AS busy"
            ),
            keys,
        )
        if hot_keys.is_empty:
            pages = single = _with_levels(
                _build_single_pages(events, keys), levels, keys
            )
        else:
            cold, hot = (
                hot_keys.join_to(events, how, spread_by=time_col)
                for how in ("left_anti", "left_semi")
            )
            single = _with_levels(_build_single_pages(cold, keys), levels, keys)
            ranked = _build_ranked_pages(
                unbundle_events(hot), keys, window_ms, page_size
            )
            pages = single.unionByName(
                checkpoint(
                    levels.narrowed_to(hot_keys.rows).join_to(ranked, spread_by="page")
                )
            )
        return cls(
            pages,
            keys,
            window_ms,
            page_size,
            has_later_pages=not hot_keys.is_empty,
            single_pages=single,
        )

    def saved(self) -> "Timeline":
        """Return a checkpointed copy of the timeline, for operators that scan all pages more than once."""
        return replace(self, pages=checkpoint(self.pages), single_pages=None)

    def by_page_count(self, operator: Callable[["Timeline"], DataFrame]) -> DataFrame:
        """Apply `operator` separately to single-page and multi-page keys, and union the results."""
        if not self.has_later_pages:
            return operator(self)
        is_only_page = F.expr("page = 0 AND next_ms IS NULL")
        single_pages = (
            self.pages.filter(is_only_page)
            if self.single_pages is None
            else self.single_pages
        )
        single_page_result = operator(
            replace(self, pages=single_pages, has_later_pages=False)
        )
        multi_page_result = operator(
            replace(self, pages=self.pages.filter(~is_only_page), single_pages=None)
        )
        return single_page_result.select(*multi_page_result.columns).unionByName(
            multi_page_result
        )

    def runs(self) -> DataFrame:
        """Return every run of level 0's `event_count` consecutive events that spans at most its `duration_ms`.

        Rows have the key columns, `start_rank`, `end_rank`, `start_ms` and `end_ms`.
        """
        return self._runs(None).select(*self.keys, *RUN_COLUMNS)

    def earliest_runs(self, period_ms: int = ALL_TIME_MS) -> DataFrame:
        """Return the first of the `runs` to start in each epoch-aligned period, with the key's `levels`."""
        return self.earliest(self._runs(period_ms), RUN_COLUMNS, "start_ms", period_ms)

    def earliest(
        self,
        probes: DataFrame,
        columns: Sequence[str],
        time_col: str,
        period_ms: int = ALL_TIME_MS,
    ) -> DataFrame:
        """Reduce per-page results to the earliest row for each key and period of `time_col`.

        No column in `columns` may decrease as another increases, so that a per-column `min` can replace a sort.
        """
        if not self.has_later_pages:
            return probes.select(*self.keys, "levels", *columns, *_PAGE_COLUMNS)
        min_aggs = (F.expr(f"min({name}) AS {name}") for name in columns)
        period = F.expr(f"{time_col} div {period_ms} AS period")
        return (
            probes.groupBy(*self.keys, "levels", period).agg(*min_aggs).drop("period")
        )

    def time_at(self, probes: DataFrame, rank: str, output_col: str) -> DataFrame:
        """Add `output_col` with the time of the key's event at `rank`, or null if there are too few events."""
        time_expr = f"if(({rank}) div {self.page_size} = page, get(times, int(({rank}) % {self.page_size})), NULL)"
        return self._with_pages(probes, rank).selectExpr(
            *probes.columns, f"{time_expr} AS {output_col}"
        )

    def window_around(self, probes: DataFrame, rank: str, time_col: str) -> DataFrame:
        """Add boundary columns for the window containing the event at `rank` and `time_col`.

        Adds `window_rank`, the rank of the window's first event, and `before_ms` and `after_ms`, the times of
        the key's nearest events outside the window (null if there are none).
        """
        start_expr = f"{time_col} - {time_col} % {self.window_ms}"
        low = count_below("times", start_expr)
        high = count_below("times", f"{start_expr} + {self.window_ms}")
        return (
            self._with_pages(probes, rank)
            .withColumns({"low": low, "high": high})
            .selectExpr(
                *probes.columns,
                f"if(low > 0, page * {self.page_size} + low, edge_rank) AS window_rank",
                "coalesce(get(times, low - 1), edge_before_ms) AS before_ms",
                "coalesce(get(times, high), edge_after_ms) AS after_ms",
            )
        )

    def first_events(
        self,
        probes: DataFrame,
        first_rank: str,
        last_rank: str,
        from_ms: str,
        period_ms: int,
    ) -> DataFrame:
        """Search a non-empty range of ranks for the first event of each period, ignoring those before `from_ms`.

        Each page in the range emits one copy of the probe per match, with `rank` and `time_ms` added.
        """
        offset = f"page * {self.page_size}"
        low = f"greatest({first_rank} - {offset}, 0)"
        high = f"least({last_rank} - {offset}, size(times) - 1)"
        indices = f"filter(sequence(int({low}), int({high})), index -> times[index] >= {from_ms})"
        fields = {"rank": f"{offset} + index", "time_ms": "times[index]"}
        rows = _explode_indices(
            self._with_pages(probes, first_rank, last_rank),
            indices,
            fields,
            "time_ms",
            period_ms,
        )
        return rows.select(*probes.columns, *fields)

    def _runs(self, period_ms: int | None) -> DataFrame:
        page_size = self.page_size
        pages = self.pages.selectExpr(
            "*",
            f"page * {page_size} - levels[0].event_count + 1 AS first_start",
            f"greatest(first_start, 0) div {page_size} AS start_page",
            f"int(first_start - start_page * {page_size}) AS shift",
        )
        # Runs ending in a given page start in at most two adjacent pages. Runs ending in page 0 also start there.
        with_starts = pages.filter("page = 0").selectExpr("*", "times AS starts")
        if self.has_later_pages:
            # Unless the lookback exceeds one page, only the tail of the previous page is needed.
            lookback = "(levels[0].event_count - 1)"
            tail_offset = f"greatest({page_size} - {lookback}, 0)"
            lower_pages = self.pages.filter("next_ms IS NOT NULL").selectExpr(
                *self.keys,
                "page AS start_page",
                f"slice(times, {tail_offset} + 1, {page_size}) AS lower",
            )
            upper_pages = self.pages.filter(
                f"page > 0 AND {lookback} > {page_size}"
            ).selectExpr(*self.keys, "page - 1 AS start_page", "times AS upper")
            starts_expr = (
                "if(start_page = page, times, concat(lower, coalesce(upper, times)))"
            )
            with_starts = with_starts.unionByName(
                pages.filter("page > 0")
                .join(lower_pages, [*self.keys, "start_page"], "left")
                .join(upper_pages, [*self.keys, "start_page"], "left")
                .withColumn(
                    "shift",
                    F.expr(f"if(start_page = page, shift, shift - {tail_offset})"),
                )
                .selectExpr(*pages.columns, f"{starts_expr} AS starts")
            )
        run_fields = {
            "start_rank": "first_start + index",
            "end_rank": f"page * {page_size} + index",
            "start_ms": "get(starts, index + shift)",
            "end_ms": "times[index]",
        }
        duration_expr = f"{run_fields['end_ms']} - {run_fields['start_ms']}"
        end_indices = f"filter(sequence(0, size(times) - 1), index -> {duration_expr} <= levels[0].duration_ms)"
        return _explode_indices(
            with_starts, end_indices, run_fields, "start_ms", period_ms
        )

    def _with_pages(
        self, probes: DataFrame, rank: str, last_rank: str | None = None
    ) -> DataFrame:
        """Join each probe to the page containing `rank`, or to every page from `rank` through `last_rank`."""
        if "times" in probes.columns:
            return probes
        page_expr = f"({rank}) div {self.page_size}"
        if last_rank is None:
            paged_probes = probes.withColumn("page", F.expr(page_expr))
        else:
            paged_probes = explode_range(
                probes, page_expr, f"({last_rank}) div {self.page_size}", "page"
            )
        return paged_probes.join(
            self.pages.select(*self.keys, *_PAGE_COLUMNS), [*self.keys, "page"], "left"
        )


def count_events_per_ms(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and millisecond, with the event count in `copies`.

    This limits even a hot key to at most one row for each millisecond of a time range.
    """
    return events.groupBy(*keys, "time_ms").agg(F.count("*").alias("copies"))


def _explode_indices(
    df: DataFrame,
    indices: str,
    columns: Mapping[str, str],
    time_col: str,
    period_ms: int | None,
) -> DataFrame:
    """Explode `indices` and add `columns`, which are SQL expressions over `index`.

    If `period_ms` is set, keep only the first entry in each period of `time_col` for every input row.
    """
    fields = ", ".join(f"'{name}', {expr}" for name, expr in columns.items())
    structs_expr = f"transform({indices}, index -> named_struct({fields}))"
    if period_ms is None:
        return df.selectExpr("*", f"inline({structs_expr})")
    is_new_period = f"item.{time_col} div {period_ms} > get(found, n - 1).{time_col} div {period_ms}"
    first_per_period = f"filter(found, (item, n) -> n = 0 OR {is_new_period})"
    return df.selectExpr("*", f"{structs_expr} AS found").selectExpr(
        "*", f"inline({first_per_period})"
    )


def _with_levels(single_pages: DataFrame, levels: Lookup, keys: list[str]) -> DataFrame:
    """Join `levels` to the pages. Keys finer-grained than the join key, such as a rule's sources, can cause skew."""
    if set(keys) <= set(levels.keys):
        return levels.join_evenly(single_pages)
    return levels.join_to(single_pages, costly=True, weight="size(times)")


def _build_single_pages(events: DataFrame, keys: list[str]) -> DataFrame:
    times_expr = (
        "flatten(collect_list(times))"
        if is_bundled(events)
        else "collect_list(time_ms)"
    )
    return (
        events.groupBy(*keys)
        .agg(F.expr(f"sort_array({times_expr}) AS times"))
        .selectExpr(
            "*",
            "0L AS page",
            "CAST(NULL AS bigint) AS next_ms",
            "0L AS edge_rank",
            "CAST(NULL AS bigint) AS edge_before_ms",
            "CAST(NULL AS bigint) AS edge_after_ms",
        )
    )


def _build_ranked_pages(
    events: DataFrame, keys: list[str], window_ms: int, page_size: int
) -> DataFrame:
    """Build pages by ranking events per window, so only one summary row per window is sorted across a whole key."""
    ms_counts = checkpoint(count_events_per_ms(events, keys)).withColumn(
        "window", window_start("time_ms", window_ms)
    )
    across_windows = Window.partitionBy(*keys).orderBy("window")
    window_stats = (
        ms_counts.groupBy(*keys, "window")
        .agg(
            F.expr("sum(copies) AS total"),
            F.expr("min(time_ms) AS low"),
            F.expr("max(time_ms) AS high"),
        )
        .select(
            *keys,
            "window",
            (F.sum("total").over(across_windows) - F.col("total")).alias("window_rank"),
            F.lag("high").over(across_windows).alias("before_ms"),
            F.lead("low").over(across_windows).alias("after_ms"),
        )
    )
    within_window = Window.partitionBy(*keys, "window").orderBy("time_ms")
    ranked = (
        ms_counts.withColumn("so_far", F.sum("copies").over(within_window))
        .join(window_stats, [*keys, "window"])
        .selectExpr(
            "*", "window_rank + so_far - copies AS low", "window_rank + so_far AS high"
        )
    )
    sorted_counts = "sort_array(collect_list(struct(time_ms, copies)))"
    # A timestamp that starts a page is also assigned to the previous page, with `copies` = 0, as its `next_ms`.
    return (
        explode_range(
            ranked,
            f"greatest(low - 1, 0) div {page_size}",
            f"(high - 1) div {page_size}",
            "page",
        )
        .withColumn(
            "copies",
            F.expr(
                f"int(least(high, (page + 1) * {page_size}) - greatest(low, page * {page_size}))"
            ),
        )
        .groupBy(*keys, "page")
        .agg(
            F.expr(
                f"flatten(transform({sorted_counts}, t -> array_repeat(t.time_ms, t.copies))) AS times"
            ),
            F.expr(
                f"max(time_ms) FILTER (WHERE high > (page + 1) * {page_size}) AS next_ms"
            ),
            F.expr("min(window_rank) AS edge_rank"),
            F.expr("min_by(before_ms, time_ms) AS edge_before_ms"),
            F.expr(
                "max_by(after_ms, time_ms) FILTER (WHERE copies > 0) AS edge_after_ms"
            ),
        )
    )
