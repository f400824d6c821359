"""Versioned state store for incremental detection, shared by streams, daily runs and backfills.

Events are buffered per rule and window as per-millisecond counts. Each version has four partitions:

* `rules`: each rule's breach tracker and the alerts it fired in this step.
* `waiting`: the buffers of open windows, with the levels in effect when each received its first event.
* `near`: the retained events needed to evaluate the known levels. These are read at every step.
* `far`: the later events of active breaches. Each version appends only new ones, and they are reread only
  if an edit raises a rule's event count. This avoids truncating history while keeping per-step cost bounded.
"""

import json
import time
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.functions.times import window_end
from surgewatch.operators.timeline import (
    DEFAULT_PAGE_SIZE,
    PAGE_SIZE_SETTING,
    count_events_per_ms,
)
from surgewatch.plans.lookup import Lookup
from surgewatch.plans.workspace import checkpoint
from surgewatch.schemas import ALERTS_SCHEMA
from surgewatch.settings import Settings
from surgewatch.sinks.folders import (
    format_batch_name,
    find_last_path_number,
    read_text,
    staged,
    write_text,
)
from surgewatch.streaming.thinning import prune_timestamp_counts
from surgewatch.streaming.visits import (
    EVALUATED_RULES_SCHEMA,
    RULE_CONFIG_TYPE,
    EvaluationPass,
)

# An alert with its trigger metadata: the TTL clock time, the arrival that closed the window, rule set and input batch.
LIVE_ALERTS_SCHEMA = f"{ALERTS_SCHEMA}, fired_ms bigint, closing_seq_no bigint, rule_set string, input_batch string"

_WINDOW_BUFFERS_SCHEMA = f"rule_id string, window_end_ms bigint, ticks array<struct<time_ms: bigint, copies: bigint>>, terms {RULE_CONFIG_TYPE}"


@dataclass(frozen=True)
class Progress:
    """Tracks how much of the input has been processed.

    Attributes:
        batch: The name of the latest input batch.
        paused_ms: The arrival time to resume from, if that batch is only partially processed.
        closed_until_ms: The end of the last closed window.
        clocks_ms: The maximum event time per tracked shard, or the overall maximum keyed by the empty string.
        arrived_ms: The maximum arrival time.
    """

    batch: str | None = None
    paused_ms: int | None = None
    closed_until_ms: int = 0
    clocks_ms: dict[str, int] = field(default_factory=dict)
    arrived_ms: int = 0


class RuleStateStore:
    """Versioned rule state under `path`. Assumes a single writer; each version is committed atomically."""

    def __init__(self, spark: SparkSession, path: str, settings: Settings) -> None:
        self.spark = spark
        self.path = path
        self.settings = settings
        self.version = find_last_path_number(spark, self._folder)
        self.progress = Progress()
        if self.version:
            self.progress = Progress(
                **json.loads(
                    read_text(spark, f"{self._folder(self.version)}/_progress.json")
                )
            )

    def advance(
        self,
        events: DataFrame,
        context: DataFrame,
        progress: Progress,
        close_triggers: Lookup | None = None,
        unreported_after_ms: int | None = None,
    ) -> None:
        """Buffer on-time events (rule_id, time_ms), evaluate the windows that `progress` closes and commit a version.

        `context` is `LoadedRules.context` and `close_triggers` is `WindowClosings.releases`.
        See `EvaluationPass` for `unreported_after_ms`.
        """
        clocks = {
            "event": progress.closed_until_ms,
            "arrival": progress.arrived_ms,
            "processing": time.time() * 1000,
        }
        now_ms = int(clocks[self.settings.ttl_clock])
        eval_pass = EvaluationPass(
            self.settings,
            self.version + 1,
            progress.closed_until_ms,
            now_ms,
            unreported_after_ms,
        )
        rule_state = (
            self._rules()
            .select("rule_id", "watch", "near")
            .unionByName(context, allowMissingColumns=True)
        )
        buffers = checkpoint(self._with_waiting(events))
        closed = buffers.filter(F.col("window_end_ms") <= progress.closed_until_ms)
        retained = self._parcels("near")

        page_size = int(self.spark.conf.get(PAGE_SIZE_SETTING, str(DEFAULT_PAGE_SIZE)))
        heavy_rules = Lookup(
            _find_heavy_rules(rule_state, closed, retained, page_size), ["rule_id"]
        )
        if not heavy_rules.is_empty:
            retained = retained.unionByName(
                self._far_parcels(heavy_rules.rows.filter("recall"))
            )
        counts = closed.unionByName(retained).drop("terms")
        if not heavy_rules.is_empty:
            heavy_counts, counts = (
                heavy_rules.join_to(counts, how, spread_by="window_end_ms")
                for how in ("left_semi", "left_anti")
            )
            pruned_counts = prune_timestamp_counts(
                heavy_counts,
                heavy_rules.rows.select("rule_id", "levels"),
                self.settings.window_ms,
                page_size,
            )
            counts = counts.unionByName(pruned_counts, allowMissingColumns=True)

        with staged(self.spark, self._folder(eval_pass.version)) as folder:
            eval_pass.judge(
                _build_evaluation_input(
                    rule_state,
                    _schedule_evaluations(buffers, close_triggers, eval_pass),
                    counts,
                )
            ).write.parquet(f"{folder}/part=rules")
            rules = self.spark.read.schema(EVALUATED_RULES_SCHEMA).parquet(
                f"{folder}/part=rules"
            )
            _partition_retained_buffers(
                buffers.unionByName(retained), rules, eval_pass
            ).write.parquet(folder, "append", "part")
            write_text(
                self.spark, f"{folder}/_progress.json", json.dumps(asdict(progress))
            )
        self.version, self.progress = eval_pass.version, progress

    def alerts(self) -> DataFrame:
        """Return the alerts fired in the latest step, with schema `LIVE_ALERTS_SCHEMA`."""
        return (
            self._rules()
            .selectExpr("true AS breached", "rule_id", "inline(fired)")
            .withColumns(
                {
                    "span_ms": F.expr("end_ms - start_ms"),
                    "input_batch": F.lit(self.progress.batch),
                }
            )
            .select(*(column.split()[0] for column in LIVE_ALERTS_SCHEMA.split(", ")))
        )

    def waiting_windows(self) -> DataFrame:
        """Return the `window_end_ms` of each buffer whose window is still open."""
        return self._parcels("waiting").select("window_end_ms")

    def held_events(self) -> DataFrame:
        """Return (rule_id, time_ms, copies) for all events retained from closed windows."""
        buffers = self._parcels("near").unionByName(
            self._far_parcels(self._rules().filter("near IS NOT NULL"))
        )
        return buffers.selectExpr("rule_id", "inline(ticks)")

    def _with_waiting(self, events: DataFrame) -> DataFrame:
        """Merge new events into the open window buffers. New windows have null `terms`.

        Range partitioning splits a hot rule but colocates any other rule's buffers, so they later shuffle as one row.
        """
        counts = count_events_per_ms(events, ["rule_id"]).select(
            "rule_id",
            window_end("time_ms", self.settings.window_ms).alias("window_end_ms"),
            F.array(F.struct("time_ms", "copies")).alias("ticks"),
        )
        return (
            counts.unionByName(self._parcels("waiting"), allowMissingColumns=True)
            .repartitionByRange("rule_id", "window_end_ms")
            .groupBy("rule_id", "window_end_ms")
            .agg(
                F.expr("sort_array(flatten(collect_list(ticks))) AS ticks"),
                F.expr("first(terms, true) AS terms"),
            )
        )

    def _far_parcels(self, rules: DataFrame) -> DataFrame:
        """Read the `far` buffers for the active breaches of the given rules (rule_id, near)."""
        min_version = rules.agg(F.min("near.version")).first()[0]
        if min_version is None:
            return self._parcels("far").limit(0)
        all_versions = self.spark.read.schema(
            f"{_WINDOW_BUFFERS_SCHEMA}, version bigint, part string"
        ).parquet(self.path)
        return (
            all_versions.filter(
                f"part = 'far' AND version BETWEEN {min_version} AND {self.version}"
            )
            .join(rules.select("rule_id", "near"), "rule_id")
            .filter("version >= near.version")
            .drop("version", "part", "near")
        )

    def _rules(self) -> DataFrame:
        return self._part("rules", EVALUATED_RULES_SCHEMA)

    def _parcels(self, partition: str) -> DataFrame:
        return self._part(partition, _WINDOW_BUFFERS_SCHEMA)

    def _part(self, partition: str, schema: str) -> DataFrame:
        folders = [self._folder(self.version)] if self.version else []
        return (
            self.spark.read.schema(f"{schema}, part string")
            .parquet(*folders)
            .filter(f"part = '{partition}'")
            .drop("part")
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={format_batch_name(version)}"


def _find_heavy_rules(
    rule_state: DataFrame, closed: DataFrame, retained: DataFrame, page_size: int
) -> DataFrame:
    """Find rules due for evaluation that have too many timestamps for one task or must reload `far` buffers.

    Each row includes all of the rule's levels, and `recall` indicates whether the reload is needed.
    """
    return (
        rule_state.select("rule_id", "near", "terms")
        .unionByName(
            closed.selectExpr("rule_id", "terms", "size(ticks) AS new_ticks"),
            allowMissingColumns=True,
        )
        .unionByName(
            retained.selectExpr("rule_id", "size(ticks) AS held_ticks"),
            allowMissingColumns=True,
        )
        .groupBy("rule_id")
        .agg(
            F.expr("array_distinct(flatten(collect_set(terms.levels))) AS levels"),
            F.expr("first(near, true) AS near"),
            F.expr("sum(new_ticks) + coalesce(sum(held_ticks), 0) AS ticks"),
        )
        .withColumn("recall", F.expr("array_max(levels.event_count) > near.count"))
        .filter(f"ticks > {page_size} OR ticks > 0 AND recall")
    )


def _schedule_evaluations(
    buffers: DataFrame, close_triggers: Lookup | None, eval_pass: EvaluationPass
) -> DataFrame:
    """Return (rule_id, window_end_ms, visit), where `visit` describes the evaluation and is null for open windows.

    A window with no known closing arrival falls back to `eval_pass.now_ms` as its evaluation time.
    """
    windows = buffers.drop("ticks")
    if close_triggers is None:
        windows = windows.selectExpr(
            "*", "bigint(NULL) AS released_ms", "bigint(NULL) AS released_by"
        )
    else:
        windows = close_triggers.join_to(windows, "left", spread_by="rule_id")
    clock_exprs = {
        "event": "window_end_ms",
        "arrival": "released_ms",
        "processing": "NULL",
    }
    time_expr = f"coalesce({clock_exprs[eval_pass.settings.ttl_clock]}, {eval_pass.now_ms}L) AS moment"
    eval_expr = f"if(window_end_ms <= {eval_pass.closed_until_ms}, struct(window_end_ms, {time_expr}, released_by, terms), NULL)"
    return windows.selectExpr("rule_id", "window_end_ms", f"{eval_expr} AS visit")


def _build_evaluation_input(
    rule_state: DataFrame, evaluations: DataFrame, counts: DataFrame
) -> DataFrame:
    """Build the input to `EvaluationPass.judge` in one shuffle, skipping rules with no new windows or prior state."""
    pruned_expr = "if(rank IS NULL, NULL, struct(rank, time_ms, copies))"
    if "rank" not in counts.columns:
        pruned_expr = (
            "CAST(NULL AS struct<rank: bigint, time_ms: bigint, copies: bigint>)"
        )
    state_columns = [name for name in rule_state.columns if name != "rule_id"]
    return (
        rule_state.unionByName(evaluations, allowMissingColumns=True)
        .unionByName(
            counts.selectExpr("rule_id", "ticks", f"{pruned_expr} AS thinned"),
            allowMissingColumns=True,
        )
        .groupBy("rule_id")
        .agg(
            *(F.first(name, ignorenulls=True).alias(name) for name in state_columns),
            F.expr("count(window_end_ms) AS windows"),
            F.expr("sort_array(collect_list(visit)) AS visits"),
            F.expr("flatten(sort_array(collect_list(ticks))) AS ticks"),
            F.expr("sort_array(collect_set(thinned)) AS thinned"),
        )
        .filter("windows > 0 OR watch.episode_no > 0 OR watch.written_ms IS NOT NULL")
        .selectExpr(
            "rule_id",
            *state_columns,
            "concat(ticks.time_ms, thinned.time_ms) AS times",
            "concat(ticks.copies, thinned.copies) AS copies",
            "thinned.rank AS ranks",
            "visits.window_end_ms AS window_ends",
            "visits.moment AS moments",
            "visits.released_by AS closers",
            "filter(visits, visit -> visit.terms IS NOT NULL) AS older_terms",
        )
    )


def _partition_retained_buffers(
    buffers: DataFrame, rules: DataFrame, eval_pass: EvaluationPass
) -> DataFrame:
    """Evict events no longer needed after evaluation, and assign each remaining buffer to a partition (`part`)."""
    is_open = f"window_end_ms > {eval_pass.closed_until_ms}"
    is_retained = "time_ms >= coalesce(hold_from_ms, 0)"
    # Timestamps are sorted, so checking the first and last is enough to keep or drop a whole buffer (the common case).
    return (
        buffers.join(
            rules.select(
                "rule_id", "watch.hold_from_ms", "near.until_ms", "current_terms"
            ),
            "rule_id",
            "left",
        )
        .filter(f"element_at(ticks, -1).{is_retained}")
        .withColumn(
            "ticks",
            F.expr(
                f"if(ticks[0].{is_retained}, ticks, filter(ticks, tick -> tick.{is_retained}))"
            ),
        )
        .selectExpr(
            "rule_id",
            "window_end_ms",
            "ticks",
            f"if({is_open}, coalesce(terms, current_terms), NULL) AS terms",
            f"CASE WHEN {is_open} THEN 'waiting' WHEN ticks[0].time_ms > until_ms THEN 'far' ELSE 'near' END AS part",
        )
    )
