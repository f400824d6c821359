"""Exact set membership as a column expression, backed by a Bloom filter cascade.

Based on Larisch et al., "CRLite" (2017). Level 0 holds the member keys, level 1 holds level 0's false positives
from a known universe, level 2 holds the member keys that level 1 accepts, and so on until a level has no false
positives. A key in the universe is a member if the first level to reject it is odd. The cascade uses about two bytes
per member, regardless of key length. Building and probing use only Spark SQL functions and need no joins.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgewatch.llm.frames import saved

# Caps each level's false positive rate at 1/16. This uses slightly more bits than optimal but far fewer passes.
_MIN_PROBES = 4
# Any single key fits in a cascade of this size, which guarantees that shard splitting terminates.
_MIN_SHARD_BYTES = 128


class CascadeTooLarge(ValueError):
    """Raised when the member keys do not fit in a single cascade within the size limit."""


@dataclass(frozen=True)
class KeyShare:
    """A hash partition of the key space, where `hash % modulus == remainder`. Defaults to all keys."""

    modulus: int = 1
    remainder: int = 0

    def has(self, key: Column) -> Column:
        """Return whether the key belongs to this partition. Null keys return false."""
        if self.modulus == 1:
            return key.isNotNull()
        return key.isNotNull() & (
            F.pmod(F.xxhash64(key), F.lit(self.modulus)) == self.remainder
        )

    def halves(self) -> list["KeyShare"]:
        """Split this partition in two."""
        return [
            KeyShare(2 * self.modulus, self.remainder + offset)
            for offset in (0, self.modulus)
        ]


@dataclass(frozen=True)
class BloomLevel:
    """A Bloom filter stored as 64-bit `words`, with hashes salted by its level `number` in the cascade."""

    number: int
    probes: int
    words: tuple[int, ...]

    @staticmethod
    def build(
        keys: DataFrame, level_no: int, n_probes: int, n_words: int
    ) -> "BloomLevel":
        """Build a filter from the `key` column. Collects at most one row per word to the driver."""
        bit_indices = [
            _bit_index(F.col("key"), level_no, F.lit(probe), n_words)
            for probe in range(n_probes)
        ]
        words_by_index = dict(
            keys.select(F.explode(F.array(*bit_indices)).alias("bit"))
            .groupBy(F.shiftright("bit", 6))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))"))
            .collect()
        )
        return BloomLevel(
            level_no,
            n_probes,
            tuple(words_by_index.get(index, 0) for index in range(n_words)),
        )

    def accepts(self, key: Column) -> Column:
        """Return whether all of the key's bits are set."""
        # The optimiser constant-folds this into one array literal, whereas `lit` would create an expression per word.
        words = F.from_json(F.lit(json.dumps(self.words)), "array<bigint>")

        def is_bit_set(probe: Column) -> Column:
            bit = _bit_index(key, self.number, probe, len(self.words))
            return (
                F.getbit(
                    F.get(words, F.shiftright(bit, 6).cast("int")),
                    bit.bitwiseAND(63).cast("int"),
                )
                == 1
            )

        return F.forall(F.lit(list(range(self.probes))), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filter levels that alternate between the member and non-member keys of one hash partition."""

    levels: tuple[BloomLevel, ...]
    share: KeyShare = KeyShare()

    @staticmethod
    def shards(
        members: DataFrame, universe: DataFrame, max_bytes: int = 16 << 20
    ) -> Iterator["BloomCascade"]:
        """Lazily yield cascades of at most `max_bytes` that together cover all keys, for a member set of any size."""
        if max_bytes < _MIN_SHARD_BYTES:
            raise ValueError(f"a shard needs at least {_MIN_SHARD_BYTES} bytes")
        pending = [KeyShare()]
        while pending:
            partition = pending.pop()
            try:
                cascade = BloomCascade.build(members, universe, max_bytes, partition)
            except CascadeTooLarge:
                pending += partition.halves()
            else:
                yield cascade

    @staticmethod
    def build(
        members: DataFrame,
        universe: DataFrame,
        max_bytes: int = 16 << 20,
        partition: KeyShare = KeyShare(),
    ) -> "BloomCascade":
        """Build a cascade from the `key` column of `members` and `universe`, ignoring null and duplicate keys.

        The universe is scanned twice, and only keys that pass level 0 are shuffled, roughly as many as there are
        members. The cascade is embedded in every query plan that uses it, so each level's size is checked before
        it is built. Raises `CascadeTooLarge` if the total would exceed `max_bytes`.
        """
        members, universe = (
            keys.select("key").filter(partition.has(F.col("key")))
            for keys in (members, universe)
        )
        levels = []

        def add_level(keys: DataFrame, n_keys: int, n_excluded: int) -> Column:
            n_probes = max(_MIN_PROBES, math.ceil(math.log2(1 + n_excluded / n_keys)))
            n_words = math.ceil(n_keys * n_probes / math.log(2) / 64)
            if 8 * (n_words + sum(len(level.words) for level in levels)) > max_bytes:
                raise CascadeTooLarge(f"the cascade needs more than {max_bytes} bytes")
            levels.append(BloomLevel.build(keys, len(levels), n_probes, n_words))
            return levels[-1].accepts(F.col("key"))

        n_members = members.distinct().count()
        if not n_members:
            return BloomCascade((), partition)
        level_filters = [
            add_level(
                members,
                n_members,
                universe.agg(F.approx_count_distinct("key")).first()[0],
            )
        ]
        candidates = saved(
            universe.filter(level_filters[0])
            .withColumn("listed", F.lit(False))
            .unionByName(members.withColumn("listed", F.lit(True)))
            .groupBy("key")
            .agg(F.max("listed").alias("listed")),
            "cascade-keys",
        )
        while True:
            remaining = candidates.filter(reduce(and_, level_filters))
            is_false_positive = F.col("listed") == (len(levels) % 2 == 0)
            n_false_positives, n_true_positives = remaining.agg(
                F.count_if(is_false_positive), F.count_if(~is_false_positive)
            ).first()
            if not n_false_positives:
                return BloomCascade(tuple(levels), partition)
            level_filters.append(
                add_level(
                    remaining.filter(is_false_positive),
                    n_false_positives,
                    n_true_positives,
                )
            )

    def contains(self, key: Column) -> Column:
        """Return whether the key is a member within this partition. Exact for members and keys in the universe."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = F.when(level.accepts(key), ~is_member).otherwise(False)
        return self.share.has(key) & is_member


def _bit_index(key: Column, level_no: int, probe: Column, n_words: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(level_no), probe, key), F.lit(64 * n_words))
