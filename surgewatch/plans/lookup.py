"""Join a large, possibly skewed table to a smaller one whose size is measured rather than estimated."""

import math
import re
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.plans.workspace import checkpoint

# Hash buckets per shuffle partition for skew detection. With more buckets, fewer non-skewed keys get salted.
BUCKETS_PER_TASK = 16
# Skewed buckets are divided into splits of at most 1/N of a task's expected load, so they distribute evenly.
PIECES_PER_TASK = 4
# Salts per key when skew is not measured. Adaptive query execution splits any partition that is still too large.
SALT_FACTOR = 16
# Bundled joins count fact rows in one hash bucket per this many bytes of the lookup, up to MAX_BUCKETS.
BYTES_PER_BUCKET = 4096
MAX_BUCKETS = 65_536
# Target fact rows per bundling task, small enough to sort in memory regardless of table size.
FACTS_PER_TASK = 1_000_000


class Lookup:
    """A table with one or a few rows per key, checkpointed once and then joined to any number of fact tables.

    Rules, sources and controls all grow with the data, and Spark's size estimates for derived tables are
    unreliable, so the actual size is measured. The lookup is broadcast if it is within
    `spark.sql.autoBroadcastJoinThreshold`; otherwise it uses a shuffle join with salted join keys.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        self.rows = checkpoint(df)
        self.keys = list(keys)

    @cached_property
    def size_bytes(self) -> int:
        """Size of the rows serialized as JSON, which approximates their size in memory."""
        return (
            self.rows.selectExpr("sum(octet_length(to_json(struct(*))))").collect()[0][
                0
            ]
            or 0
        )

    @property
    def is_empty(self) -> bool:
        """Whether the lookup has no rows."""
        return self.size_bytes == 0

    @cached_property
    def for_filtering(self) -> "Lookup":
        """A lookup for semi and anti joins. They need only the keys, which may be broadcast when the rows cannot."""
        return (
            self
            if self._fits(self.rows)
            else Lookup(self.rows.select(*self.keys), self.keys)
        )

    def narrowed_to(self, keys_df: DataFrame) -> "Lookup":
        """Filter the lookup to the keys in `keys_df` to reduce the shuffle, unless it can already be broadcast."""
        if self._fits(keys_df):
            return self
        key_lookup = Lookup(keys_df.select(*self.keys).distinct(), self.keys)
        return Lookup(key_lookup.join_evenly(self.rows, "left_semi"), self.keys)

    def join_evenly(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join without salting, for `facts` that have only a few rows per key."""
        return facts.join(
            F.broadcast(self.rows) if self._fits(facts) else self.rows.hint("merge"),
            self.keys,
            how,
        )

    def join_to(
        self,
        facts: DataFrame,
        how: str = "inner",
        *,
        spread_by: str | None = None,
        costly: bool = False,
        weight: str = "1",
    ) -> DataFrame:
        """Join `facts` whose join keys may be skewed; `how` is inner, left, left_semi or left_anti.

        With `spread_by`, every key is salted with a hash of that column. `facts` is then read only once, and
        predicate pushdown and column pruning still apply. Without it, an extra pass detects skewed keys and
        salts each in proportion to its size, distributing duplicate rows too. That pass weights each row by the
        SQL expression `weight`. Set `costly` to checkpoint `facts` first if it is expensive to recompute.
        """
        if self._fits(facts):
            return self.join_evenly(facts, how)
        if spread_by is None:
            return self._salted_join(
                checkpoint(facts) if costly else facts, how, weight
            )
        salted_facts = facts.withColumn(
            "_salt", F.pmod(F.hash(spread_by), F.lit(SALT_FACTOR))
        )
        salted_lookup = self.rows.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_FACTOR - 1)))
        )
        return salted_facts.join(
            salted_lookup.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")

    def join_bundled(
        self, facts: DataFrame, value_col: str, output_col: str, size: int
    ) -> DataFrame:
        """Collect `value_col` per key into sorted arrays named `output_col` and join them, in a single shuffle.

        Most keys get one array. Skewed keys are split across multiple arrays of about `size` values each.
        """
        facts, keys = facts.select(*self.keys, value_col), [*self.keys, "_salt"]
        bucket = self._bucket(
            min(BUCKETS_PER_TASK + self.size_bytes // BYTES_PER_BUCKET, MAX_BUCKETS)
        )
        sizes = dict(facts.groupBy(bucket).count().collect())
        tasks = max(
            facts.sparkSession.sparkContext.defaultParallelism,
            math.ceil(sum(sizes.values()) / FACTS_PER_TASK),
        )
        salted_facts, salted_lookup = (
            df.repartition(tasks, *keys)
            for df in self._salted(facts, bucket, sizes, size)
        )
        bundles = salted_facts.groupBy(*keys).agg(
            F.sort_array(F.collect_list(value_col)).alias(output_col)
        )
        return bundles.join(salted_lookup.hint("merge"), keys).drop("_salt")

    def _fits(self, df: DataFrame) -> bool:
        return self.size_bytes <= get_broadcast_threshold(df.sparkSession)

    def _bucket(self, num_buckets: int) -> Column:
        cast_keys = (
            F.col(key).cast(self.rows.schema[key].dataType) for key in self.keys
        )
        return F.pmod(F.xxhash64(*cast_keys), F.lit(num_buckets))

    def _salted_join(self, facts: DataFrame, how: str, weight: str) -> DataFrame:
        tasks = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        bucket = self._bucket(BUCKETS_PER_TASK * tasks)
        # Aggregate per bucket, so the task count bounds the size of both the collect and the broadcast.
        sizes = dict(facts.groupBy(bucket).agg(F.expr(f"sum({weight})")).collect())
        split_size = sum(sizes.values()) / (PIECES_PER_TASK * tasks)
        if all(size <= split_size for size in sizes.values()):
            return facts.join(self.rows.hint("merge"), self.keys, how)
        salted_facts, salted_lookup = self._salted(facts, bucket, sizes, split_size)
        return salted_facts.join(
            salted_lookup.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")

    def _salted(
        self,
        facts: DataFrame,
        bucket: Column,
        sizes: Mapping[int, int],
        split_size: float,
    ) -> tuple[DataFrame, DataFrame]:
        """Return `facts` with a `_salt` column that splits skewed buckets, and the lookup replicated per salt."""
        hot = [
            f"({bucket_id}L, {math.ceil(n / split_size)})"
            for bucket_id, n in sizes.items()
            if n > split_size
        ]
        # VALUES requires at least one row, so fall back to bucket -1, which matches no key.
        salts = F.broadcast(
            facts.sparkSession.sql(
                f"VALUES {', '.join(hot) or '(-1L, 1)'} AS hot(_bucket, _salts)"
            )
        )

        def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
            bucketed = df.withColumn("_bucket", bucket).join(salts, "_bucket", "left")
            return bucketed.withColumn("_salt", F.expr(salt_expr)).drop(
                "_bucket", "_salts"
            )

        # The hash distributes the rows of one input partition, and the partition ID distributes duplicate rows.
        salted_facts = add_salt(
            facts,
            "int(pmod(bigint(hash(*)) + spark_partition_id(), coalesce(_salts, 1)))",
        )
        return salted_facts, add_salt(
            self.rows, "explode(sequence(0, coalesce(_salts, 1) - 1))"
        )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
