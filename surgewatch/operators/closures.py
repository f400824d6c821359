"""Apply manual requests to close a rule's open breach."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.functions.times import millis_between
from surgewatch.plans.lookup import Lookup
from surgewatch.plans.running import MIN, with_running_aggregate
from surgewatch.schemas import STATUS_CLOSED, STATUS_OPEN


def with_next_closure(
    breaches: DataFrame, closures: DataFrame, id_col: str
) -> DataFrame:
    """Add `closure` (closed_at, closure_id): the rule's first request at or after a breach's `created_at`.

    This as-of join is a running minimum over the union of both inputs in descending time order, which avoids
    cross joining a hot rule's breaches with its requests. `id_col` uniquely identifies a breach within a rule.
    """
    requests = (
        closures.dropna(subset=["rule_id", "closed_at"])
        .groupBy("rule_id", "closed_at")
        .agg(F.min("closure_id").alias("closure_id"))
        .selectExpr(
            "rule_id",
            "closed_at AS created_at",
            "struct(closed_at, closure_id) AS request",
        )
    )
    merged = with_running_aggregate(
        breaches.unionByName(requests, allowMissingColumns=True),
        MIN,
        {"closure": "request"},
        keys=["rule_id"],
        order=[F.desc("created_at"), F.asc_nulls_first(id_col)],
    )
    return merged.filter("request IS NULL").drop("request")


def apply_closures(controls: DataFrame, closures: DataFrame) -> DataFrame:
    """Close every open control that has a matching request and return the updated control table.

    `controls` must include `closure_id` and `open_ms`, which record the request and how long the control was open.
    """
    is_open = F.col("control_status") == STATUS_OPEN
    updated = with_next_closure(
        controls.filter(is_open), closures, "control_id"
    ).withColumns(
        {
            "control_status": F.expr(
                f"if(closure IS NULL, control_status, '{STATUS_CLOSED}')"
            ),
            "closure_id": F.col("closure.closure_id"),
            "open_ms": millis_between("created_at", "closure.closed_at"),
        }
    )
    return controls.filter(~is_open).unionByName(updated.drop("closure"))


def idle_closures(controls: DataFrame, closures: DataFrame) -> DataFrame:
    """Return the requests that match neither an open control nor a control already closed by a request."""
    oldest_controls = (
        controls.filter(f"control_status = '{STATUS_OPEN}' OR closure_id IS NOT NULL")
        .groupBy("rule_id")
        .agg(F.min("created_at").alias("oldest_at"))
    )
    joined = Lookup(oldest_controls, ["rule_id"]).join_to(closures, "left")
    return joined.filter("NOT coalesce(closed_at >= oldest_at, false)").select(
        *closures.columns
    )
