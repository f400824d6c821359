"""DataFrame helpers shared by the corpus operators."""

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from surgewatch.plans.workspace import create_temp_path

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def valid_text(text: Column | str) -> Column:
    """Sanitise text so Python can decode it: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def utf8_bytes(text: Column | str) -> Column:
    """Cast text to binary, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def content_key(data: Column | str) -> Column:
    """Compute a 128-bit content hash. Operators use it as the join key, so ids may be null or duplicated."""
    return F.substring(F.unhex(F.sha2(data, 256)), 1, 16)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def make_balanced_groups(
    spark: SparkSession, min_groups: float
) -> tuple[int, Callable[[DataFrame, str], GroupedData]]:
    """Return a group count and a function that groups by a group id column, spreading groups evenly across tasks.

    Hash partitioning a few large groups would cause skew, giving some tasks several times the average load.
    """
    num_groups = max(math.ceil(min_groups), 1)
    num_tasks = min(
        max(num_groups, spark.sparkContext.defaultParallelism),
        shuffle_partitions(spark),
    )
    return num_tasks * math.ceil(
        num_groups / num_tasks
    ), lambda df, id_col: df.repartitionById(num_tasks, id_col).groupBy(id_col)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition, for executors that do not have the library installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


@dataclass(frozen=True)
class _PickleByValue:
    """A wrapper that serialises `value` with cloudpickle and unpickles as the value itself.

    Broadcasts use standard pickle, which only serialises classes by reference.
    """

    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def saved(df: DataFrame, label: str) -> DataFrame:
    """Materialise `df` as Parquet in the cluster's shared storage and read it back.

    Like a checkpoint, the table survives executor loss. Unlike a checkpoint, it supports column pruning, has
    accurate size statistics, and lets adaptive query execution split skewed join partitions. Upstream shuffles
    will not be read again, so their files are cleaned up immediately.
    """
    spark = df.sparkSession
    path = create_temp_path(spark, label)
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
