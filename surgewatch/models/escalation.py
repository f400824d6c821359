"""Predict, at the time level 0 fires, whether a breach will escalate to a higher level."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgewatch.functions.times import DAY_MS
from surgewatch.operators.bundles import unbundle_events
from surgewatch.operators.episodes import detect_episodes
from surgewatch.plans.lookup import Lookup
from surgewatch.plans.workspace import checkpoint

DEFAULT_PROBABILITY = 0.5
REGULARISATION = 0.01

# Log of the highest ratio of projected to required events among the higher levels, at a given rate per millisecond.
_MAX_FILL_RATIO_SQL = """ln(array_max(transform(
    slice(levels, 2, size(levels)),
    level -> (event_count + {rate} * greatest(level.duration_ms - span_ms, 0)) / level.event_count)))"""

FEATURES = {
    "tightness": "(span_ms + 1) / (levels[0].duration_ms + 1L)",
    "fill_at_burst_rate": _MAX_FILL_RATIO_SQL.format(
        rate="(event_count - 1) / (span_ms + 1)"
    ),
    "fill_at_usual_rate": _MAX_FILL_RATIO_SQL.format(rate=f"last_day_total / {DAY_MS}"),
    "run_length": "ln(event_count)",
    "next_count_ratio": "ln(levels[1].event_count / event_count)",
    "higher_levels": "ln(size(levels) - 1)",
    "track_record": "(earlier_escalations + 1) / (episode_no + 1)",
}


def build_episode_features(
    events: DataFrame, levels: Lookup, ttl_ms: int = DAY_MS
) -> DataFrame:
    """Build one labelled example per episode for rules with multiple levels.

    The columns are rule_id, episode_no, breach_start, `moment_ms` (when level 0 fired), the label `escalated`,
    and `features`, which use only the rule definition and the data available at that time.
    """
    prior_episodes = (
        Window.partitionBy("rule_id")
        .orderBy("episode_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    episodes = (
        detect_episodes(events, levels, ttl_ms=ttl_ms)
        .withColumn(
            "escalated",
            F.max("level_no").over(Window.partitionBy("rule_id", "episode_no")) > 0,
        )
        .filter("level_no = 0")
        .withColumn("earlier_escalations", F.count_if("escalated").over(prior_episodes))
        .selectExpr("*", "end_ms AS moment_ms", f"end_ms div {DAY_MS} AS day_no")
    )
    next_day = F.expr(f"time_ms div {DAY_MS} + 1 AS day_no")
    previous_day_counts = (
        unbundle_events(events)
        .groupBy("rule_id", next_day)
        .agg(F.count("*").alias("last_day_total"))
    )
    features = array_to_vector(F.expr(f"array({', '.join(FEATURES.values())})"))
    return checkpoint(
        episodes.join(levels.rows.filter("size(levels) > 1"), "rule_id")
        .join(previous_day_counts, ["rule_id", "day_no"], "left")
        .fillna({"last_day_total": 0})
        .select(
            "rule_id",
            "episode_no",
            "breach_start",
            "moment_ms",
            "escalated",
            features.alias("features"),
        )
    )


def train(examples: DataFrame, model_path: str) -> bool:
    """Fit a logistic regression and save it to a new path. Return False if either class has no examples."""
    if examples.select("escalated").distinct().count() < 2:
        return False
    labelled = examples.withColumn("label", F.col("escalated").cast("double"))
    LogisticRegression(regParam=REGULARISATION).fit(labelled).save(model_path)
    return True


def score(examples: DataFrame, model_path: str | None) -> DataFrame:
    """Add the escalation `probability` predicted by the saved model, or `DEFAULT_PROBABILITY` without a model."""
    if model_path is None:
        return examples.withColumn("probability", F.lit(DEFAULT_PROBABILITY))
    # Round away floating-point differences caused by summation order during training.
    probability = F.round(vector_to_array("probability")[1], 6).alias("probability")
    return (
        LogisticRegressionModel.load(model_path)
        .transform(examples)
        .select(*examples.columns, probability)
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the example count, escalation count, Brier score and area under the ROC curve."""
    labelled = predictions.withColumn("label", F.col("escalated").cast("double"))
    roc_auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )
    return labelled.agg(
        F.count("*").alias("examples"),
        F.count_if("escalated").alias("escalations"),
        F.expr("avg(pow(probability - label, 2)) AS brier_score"),
    ).withColumn(
        "roc_area", F.when(F.expr("escalations NOT IN (0, examples)"), F.lit(roc_auc))
    )
