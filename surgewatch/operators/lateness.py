"""Identify late events: those that arrive after their window has closed.

A single setting is both the window size and the watermark delay. A window closes on the arrival of the first
event, from any source, whose event time is at least one window size past the window's end. Arrival order is
(`arrived_at`, `seq_no`), and the event-time clock is the maximum event time seen so far.

There is no global sort of events by arrival. One aggregation finds the arrival that closes each window, or the
clock's range in each minute, and a second pass compares the events against that result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgewatch.functions.times import DAY_MS, MINUTE_MS, epoch_millis, window_end
from surgewatch.operators.rules import RuleBook
from surgewatch.plans.lookup import Lookup
from surgewatch.plans.ranges import explode_range
from surgewatch.plans.running import MAX, MIN, with_running_aggregate
from surgewatch.plans.workspace import checkpoint
from surgewatch.settings import DEFAULT_WINDOW_MS

_ARRIVAL_ORDER = "struct(arrived_at, seq_no)"


class WindowClosings:
    """The arrival that closes each non-empty window of `events`, and each `window_end_ms` in `pending`.

    `releases` has that arrival's time as `released_ms` and its sequence number as `released_by`. Both are null for a
    window that stays open until the end of the input.
    """

    def __init__(
        self,
        events: DataFrame,
        window_ms: int = DEFAULT_WINDOW_MS,
        pending: DataFrame | None = None,
    ) -> None:
        self._events = events
        self._window_ms = window_ms
        self._waiting = pending
        self._windowed = events.withColumn(
            "window_end_ms", window_end("time_ms", window_ms)
        )
        closings = (
            self._closings()
            .filter("arrival IS NULL")
            .select("window_end_ms", "closed_by")
            .distinct()
        )
        release_cols = {
            "released_ms": epoch_millis("closed_by.arrived_at"),
            "released_by": F.col("closed_by.seq_no"),
        }
        self.releases = Lookup(closings.withColumns(release_cols), ["window_end_ms"])

    def on_time(self) -> DataFrame:
        """Return the events that arrive while their window is open."""
        return self._judged().filter("NOT late").select(*self._events.columns)

    def late(self) -> DataFrame:
        """Return the events that arrive after their window has closed, with their `window_end_ms`."""
        return (
            self._judged().filter("late").select(*self._events.columns, "window_end_ms")
        )

    def _judged(self) -> DataFrame:
        joined = self.releases.join_to(self._windowed, spread_by="seq_no")
        return joined.withColumn(
            "late", F.expr(f"coalesce(closed_by < {_ARRIVAL_ORDER}, false)")
        )

    def _closings(self) -> DataFrame:
        """Return (window_end_ms, arrival, closed_by) rows, where a null `arrival` denotes a requested window."""
        # The first arrival in window N closes window N - 2 and all earlier windows.
        markers = self._marks(
            self._first_arrivals(), f"window_end_ms - 2 * {self._window_ms}"
        )
        descending_order = {
            "order": [F.desc("window_end_ms")],
            "block": F.expr(f"-window_end_ms div {DAY_MS}"),
        }
        return with_running_aggregate(
            markers, MIN, {"closed_by": "arrival"}, **descending_order
        )

    def _first_arrivals(self, *keys: str) -> DataFrame:
        return self._windowed.groupBy(*keys, "window_end_ms").agg(
            F.expr(f"min({_ARRIVAL_ORDER}) AS first_arrival")
        )

    def _marks(self, first_arrivals: DataFrame, window_end_sql: str) -> DataFrame:
        """Emit a null-arrival marker per window, and a marker per first arrival at `window_end_sql` if not null."""
        markers = first_arrivals.selectExpr(
            f"stack(2, window_end_ms, NULL, {window_end_sql}, first_arrival) AS (window_end_ms, arrival)"
        ).filter("window_end_ms IS NOT NULL")
        return (
            markers
            if self._waiting is None
            else markers.unionByName(self._waiting.distinct(), allowMissingColumns=True)
        )


class SlowestShardClosings(WindowClosings):
    """Window closings for events with a `shard_id`, where a window stays open until every shard's clock passes it.

    `clocks_ms` maps each tracked shard to its event-time clock before these events. `closed_until_ms` is the end
    of the last closed window after them.
    """

    def __init__(
        self,
        events: DataFrame,
        window_ms: int,
        pending: DataFrame,
        clocks_ms: Mapping[str, int],
        closed_until_ms: int,
    ) -> None:
        self._clocks = F.map_from_arrays(
            F.lit(list(clocks_ms)),
            F.lit(list(clocks_ms.values())).cast("array<bigint>"),
        )
        self._closed_until_ms = closed_until_ms
        super().__init__(events, window_ms, pending)

    def _closings(self) -> DataFrame:
        # An arrival that advances its shard to a new window is required to close every window the shard had not
        # yet passed. A window closes on its last required arrival.
        preceding = (
            Window.partitionBy("shard_id")
            .orderBy("first_arrival")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        max_window_end = F.greatest(
            window_end("clock_ms", self._window_ms),
            F.max("window_end_ms").over(preceding),
        )
        shard_progress = (
            self._first_arrivals("shard_id")
            .withColumn("clock_ms", F.try_element_at(self._clocks, F.col("shard_id")))
            .withColumn(
                "reached", F.when(F.col("clock_ms").isNotNull(), max_window_end)
            )
        )
        markers = self._marks(
            shard_progress,
            f"if(window_end_ms > reached, reached - {self._window_ms}, NULL)",
        )
        ascending_order = {
            "order": ["window_end_ms"],
            "block": F.expr(f"window_end_ms div {DAY_MS}"),
        }
        required = with_running_aggregate(
            markers, MAX, {"needed": "arrival"}, **ascending_order
        )
        return required.withColumn(
            "closed_by",
            F.when(F.col("window_end_ms") <= self._closed_until_ms, F.col("needed")),
        )


def late_events(events: DataFrame, window_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """Return the late events, with `window_end_ms` and the `watermark_ms` in effect when each arrived."""
    candidates = _with_clock_range(events).filter(
        f"time_ms > floor_ms OR {_is_late(window_ms, 'ceiling_ms')}"
    )
    deduplicated = checkpoint(candidates.groupBy(*events.columns, "floor_ms").count())
    late = _with_clock(deduplicated).filter(_is_late(window_ms, "clock_ms"))
    return explode_range(late, "1", "count", "copy").select(
        *events.columns,
        window_end("time_ms", window_ms).alias("window_end_ms"),
        (F.col("clock_ms") - window_ms).alias("watermark_ms"),
    )


def delay_sweep(
    events: DataFrame, rules: RuleBook, delays_ms: Sequence[int]
) -> DataFrame:
    """For each candidate watermark delay, count the events it would drop as late and the rules affected.

    The event-time clock does not depend on the delay, so each event is evaluated against all delays at once.
    """
    delays_ms = sorted(set(delays_ms))
    late_flags = {f"late_{delay}": delay for delay in delays_ms}
    is_ambiguous = " OR ".join(
        f"({_is_late(ms, 'floor_ms')}) <> ({_is_late(ms, 'ceiling_ms')})"
        for ms in delays_ms
    )
    details_sql = "struct(arrived_at, seq_no, time_ms, floor_ms)"
    event_counts = checkpoint(
        _with_clock_range(events)
        .withColumns(
            {
                name: F.expr(_is_late(delay, "floor_ms"))
                for name, delay in late_flags.items()
            }
        )
        .withColumn(
            "details",
            F.expr(f"if(time_ms > floor_ms OR {is_ambiguous}, {details_sql}, NULL)"),
        )
        .groupBy("eoi_id", *late_flags, "details")
        .count()
    )
    with_clock = _with_clock(
        event_counts.filter("details IS NOT NULL").select(
            "eoi_id", "count", "details.*"
        )
    )
    resolved = with_clock.withColumns(
        {
            name: F.expr(_is_late(delay, "clock_ms"))
            for name, delay in late_flags.items()
        }
    )
    per_source = (
        event_counts.filter("details IS NULL")
        .unionByName(resolved, allowMissingColumns=True)
        .groupBy("eoi_id")
        .agg(
            F.sum("count").alias("total"),
            *(F.expr(f"sum(if({name}, count, 0)) AS {name}") for name in late_flags),
        )
    )
    stack_args = ", ".join(f"{delay}L, {name}" for name, delay in late_flags.items())
    late_stats = (
        rules.owners.join_evenly(per_source, "left")
        .selectExpr(
            "rule_id",
            "total",
            f"stack({len(late_flags)}, {stack_args}) AS (delay_ms, late)",
        )
        .groupBy("delay_ms")
        .agg(
            F.expr("sum(late) AS late_total"),
            F.expr("sum(late) / sum(total) AS late_share"),
            F.expr("sum(if(rule_id IS NULL, 0, late)) AS mapped_late"),
            F.expr("count(DISTINCT if(late > 0, rule_id, NULL)) AS rules_hit"),
        )
    )
    delays_df = events.sparkSession.range(1).select(
        F.explode(F.lit(delays_ms).cast("array<bigint>")).alias("delay_ms")
    )
    return delays_df.join(late_stats, "delay_ms", "left").fillna(0)


def alert_latency(alerts: DataFrame, closings: WindowClosings) -> DataFrame:
    """Return the closing time of the window that fired each alert, and the latency since the alert's last event."""
    alerts = alerts.withColumnRenamed("detected_ms", "window_end_ms")
    return closings.releases.join_to(alerts, spread_by="rule_id").selectExpr(
        "rule_id",
        "level_no",
        "end_ms",
        "window_end_ms",
        "released_ms",
        "released_ms - end_ms AS latency_ms",
    )


def _is_late(window_ms: int, clock_col: str) -> str:
    return f"time_ms - time_ms % {window_ms} + {2 * window_ms} <= {clock_col}"


def _with_clock_range(events: DataFrame) -> DataFrame:
    """Add the event-time clock at the start (`floor_ms`) and end (`ceiling_ms`) of each event's arrival minute."""
    by_minute = events.withColumn(
        "minute", F.floor(epoch_millis("arrived_at") / MINUTE_MS)
    )
    # Sort each minute's maximum event time just after its own row, so that `floor_ms` covers only earlier minutes.
    markers = (
        by_minute.groupBy("minute")
        .agg(F.max("time_ms").alias("greatest_ms"))
        .selectExpr("*", "stack(2, 0, 0L, 1, greatest_ms) AS (is_mark, mark_ms)")
    )
    day = F.expr(f"minute div {DAY_MS // MINUTE_MS}")
    clock_ranges = (
        with_running_aggregate(
            checkpoint(markers),
            MAX,
            {"floor_ms": "mark_ms"},
            order=["minute", "is_mark"],
            block=day,
        )
        .filter("is_mark = 0")
        .selectExpr(
            "minute", "floor_ms", "greatest(floor_ms, greatest_ms) AS ceiling_ms"
        )
    )
    return Lookup(clock_ranges, ["minute"]).join_to(by_minute, spread_by="seq_no")


def _with_clock(events: DataFrame) -> DataFrame:
    """Add the exact `clock_ms`. The input must be deduplicated and include every event later than its `floor_ms`."""
    running_max = with_running_aggregate(
        events, MAX, {"clock_ms": "time_ms"}, order=["arrived_at", "seq_no"]
    )
    return running_max.withColumn("clock_ms", F.greatest("clock_ms", "floor_ms"))
