"""JSON message formats for the alerts and control records sent to consumers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.schemas import ALERT_COLUMNS

# Consumers depend on these field names and their order.
ALERT_MESSAGE_SCHEMA = "breached boolean, id string, level int, count int, start bigint, end bigint, duration bigint"
CONTROL_MESSAGE_SCHEMA = "id string, breachStart bigint, breachLevel int"

MESSAGES_SCHEMA = "key string, value binary"
DEFAULT_PARTITION_KEY = "0"


def alert_fields(alerts: DataFrame) -> DataFrame:
    """Select the alert columns and rename them to their JSON field names."""
    return alerts.select(*ALERT_COLUMNS).toDF(
        "breached", "id", "level", "count", "start", "end", "duration"
    )


def control_fields(alerts: DataFrame) -> DataFrame:
    """Select the control record columns from alerts and rename them to their JSON field names."""
    return alerts.selectExpr(
        "rule_id AS id", "breach_start AS breachStart", "level_no AS breachLevel"
    )


def encode_alerts(alerts: DataFrame, key_by_rule: bool = False) -> DataFrame:
    """Serialize alerts as bus messages (key, value).

    By default, a constant partition key sends all alerts to one shard; `key_by_rule` partitions them by rule ID.
    """
    key = F.col("id") if key_by_rule else F.lit(DEFAULT_PARTITION_KEY)
    return alert_fields(alerts).select(
        key.alias("key"), F.expr("CAST(to_json(struct(*)) AS binary) AS value")
    )


def decode_alerts(messages: DataFrame) -> DataFrame:
    """Parse each message's JSON value and append the alert columns."""
    alert = F.from_json(F.col("value").cast("string"), ALERT_MESSAGE_SCHEMA)
    decoded_df = messages.withColumn("alert", alert).select(
        *messages.columns, "alert.*"
    )
    return decoded_df.toDF(*messages.columns, *ALERT_COLUMNS)
