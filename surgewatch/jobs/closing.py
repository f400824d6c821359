"""Merge operator closure requests into the control table so that rules can trigger again."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.operators.closures import apply_closures, idle_closures
from surgewatch.sinks.folders import SnapshotTable
from surgewatch.sinks.reports import write_report


def apply_closure_requests(
    controls: DataFrame, closures: DataFrame, output_dir: str
) -> DataFrame:
    """Apply `closures` to `<output_dir>/controls`, which is seeded from `controls`, and return the updated table.

    Requests that match no control are written to a report. Reruns are idempotent.
    """
    table = SnapshotTable(controls.sparkSession, f"{output_dir}/controls")
    null_bigint = F.lit(None).cast("bigint")
    table.seed(
        controls.withColumns({"closure_id": null_bigint, "open_ms": null_bigint})
    )
    current_controls = table.read()
    write_report(idle_closures(current_controls, closures), output_dir, "idle_closures")
    table.publish(apply_closures(current_controls, closures))
    return table.read()
