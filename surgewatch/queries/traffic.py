"""Queries on the event feed: rule enrichment, windowing, late events and source statistics."""

from pyspark.sql import DataFrame, SparkSession

from surgewatch.operators import enrichment, feed_health, lateness, windows
from surgewatch.sources.events import ACCEPTED_FILTER, decode_records
from surgewatch.sources.warehouse import Warehouse

CANDIDATE_DELAYS_MS = (3_000, 60_000, 600_000, 3_600_000)
HEAVY_HITTER_MIN_SHARE = 0.002


def mapped_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each archived event to its rule, dropping unmapped events."""
    return Warehouse(spark, data_dir).mapped_events().drop("arrived_at")


def enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with its rule's levels and open breach, using defaults where either is missing."""
    warehouse = Warehouse(spark, data_dir)
    return enrichment.enrich(
        warehouse.events().drop("arrived_at"),
        warehouse.rules,
        warehouse.active_controls(),
    )


def unmapped_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sources whose events match no rule, with the likely reason."""
    warehouse = Warehouse(spark, data_dir)
    return enrichment.find_unmapped_sources(warehouse.events(), warehouse.rules)


def tumbling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rule's events and active sources per ten-minute tumbling window."""
    return windows.window_counts(Warehouse(spark, data_dir).mapped_events())


def window_buffers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each rule's events per ten-minute window into an array sorted by event time."""
    return windows.window_buffers(Warehouse(spark, data_dir).mapped_events())


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the events that the streaming job drops because they arrive after their window has closed."""
    return lateness.late_events(Warehouse(spark, data_dir).events()).drop("arrived_at")


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that would be dropped as late under each candidate watermark delay."""
    warehouse = Warehouse(spark, data_dir)
    return lateness.delay_sweep(
        warehouse.events(), warehouse.rules, CANDIDATE_DELAYS_MS
    )


def shard_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag between event time and arrival time per bus shard, and identify the slowest shard."""
    return feed_health.shard_lag(
        decode_records(Warehouse(spark, data_dir).table("bus_records")).filter(
            ACCEPTED_FILTER
        )
    )


def approx_active_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of mapped and unmapped sources."""
    warehouse = Warehouse(spark, data_dir)
    return feed_health.estimate_active_sources(warehouse.events(), warehouse.rules)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly quantiles of arrival delay, for tuning and monitoring the watermark delay."""
    return feed_health.delay_quantiles(Warehouse(spark, data_dir).events())


def approx_heavy_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: sources that account for at least 0.2% of the events arriving in a day."""
    return feed_health.find_heavy_hitters(
        Warehouse(spark, data_dir).table("in_events"), HEAVY_HITTER_MIN_SHARE
    )
