"""Write reports of a job's rejected input and diagnostics."""

import logging

from pyspark.sql import DataFrame

from surgewatch.operators.rules import RuleBook
from surgewatch.sinks.folders import SnapshotTable

logger = logging.getLogger(__name__)


def write_report(df: DataFrame, output_path: str, name: str) -> None:
    """Publish `df` as the latest snapshot of `<output_path>/reports/<name>`."""
    table = SnapshotTable(df.sparkSession, f"{output_path}/reports/{name}")
    table.publish(df)
    logger.info("report %s is in %s", name, table.path)


def report_invalid_rules(rules: RuleBook, output_path: str) -> None:
    """Report the rules excluded from detection, with their validation errors."""
    write_report(
        rules.faults().filter("invalid").drop("invalid"), output_path, "invalid_rules"
    )
