"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

The filter is from Wang, Li and Feng, "Can We Beat the Prefix Filtering?" (2012). With all shingles sorted by
ascending frequency, two sets that meet the threshold have their first `m` common shingles within their prefixes,
provided each prefix is `m - 1` longer than the classic one. Each text uses the `m` with the lowest estimated cost,
and a pair is verified only if its prefixes share at least as many shingles as the smaller `m` of the two.

1. Compute shingle frequencies over the whole corpus. Shingles unique to one text cannot match, so only their
   count is kept. Texts that are otherwise identical, such as pages from one template, become one weighted node.
2. Rare prefix shingles have short posting lists, from which Spark counts the matches for each pair.
3. Frequent prefix shingles are not expanded into pairs. Each is assigned to a block (`home`) led by one of its
   nodes (`head`), so a large cluster of near duplicates lands in a few blocks. Nodes close enough to the head form
   a clique (`core`): they provably link to each other, so each needs one comparison regardless of clique size.
4. The remaining nodes of a block are compared with its members in bounded-size tiles, where matrix products
   count the matches and verify the candidates. A tile returns one row per node.
5. The connected components of the resulting links are the near-duplicate groups.
"""

import hashlib
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgewatch.llm.frames import content_key, saved, unique_column_name, utf8_bytes
from surgewatch.llm.hashing import (
    ASCII_LOWER_CASE,
    NOT_WHITE_SPACE,
    PrefixHashes,
    mix64,
    word_hashes,
)
from surgewatch.llm.occurrences import map_with_occurrences
from surgewatch.llm.ragged import Ragged, enumerate_repeats
from surgewatch.plans.components import connected_components

# Processing one posting costs about as much as verifying this many shingles of a candidate.
_SHINGLES_PER_POSTING = 8
_MAX_NODES_PER_PART = 256
_COLUMNS_PER_PRODUCT = 2048
_SHINGLE_SET_SCHEMA = "key binary, copies long, size long, node binary, shared array<long>, prefix int, rare int, matches int"

ColumnOrArray = Column | np.ndarray


@dataclass(frozen=True)
class JaccardJoin:
    """Link documents whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `similarity`.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text with too few words uses its whole word
    sequence as a single shingle. A text that is null or has no words has an empty set and never matches.
    Shingles are compared by 64-bit hashes. Texts are never truncated.

    The other fields affect performance only: `max_matches` is the maximum `m`, a shingle is rare if it occurs in
    at most `rare_texts` distinct texts, and each side of a tile holds about `part_shingles` shingles.
    """

    shingle_words: int = 5
    similarity: float = 0.75
    max_matches: int = 8
    rare_texts: int = 12
    part_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if (
            not 0 < self.similarity <= 1
            or min(self.shingle_words, self.max_matches, self.part_shingles) < 1
        ):
            raise ValueError(
                "similarity must be in (0, 1], and all sizes must be positive"
            )

    def groups(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return the id, `n_shingles`, `component_id` and `n_links` for each input row, ignoring other columns.

        `component_id` is the minimum id in the row's connected component; it is null only if all those ids are
        null. `n_links` counts the other rows directly linked to this one. Duplicate rows are treated like any
        other copies, and sharing an id does not link rows. Empty input produces empty output.
        """
        return self._grouped(docs, id_col, text_col, count_links=True).select(
            F.col("id").alias(id_col),
            F.col("size").alias("n_shingles"),
            "component_id",
            "n_links",
        )

    def keep_one_per_group(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Deduplicate documents, keeping the row with the minimum id in each group and all its columns.

        If several rows tie, for example exact duplicates, exactly one is kept. Texts without words are all kept,
        once per id.
        """
        representatives = (
            self._grouped(docs, id_col, text_col, count_links=False)
            .filter("id <=> component_id")
            .groupBy("group", "id")
            .agg(F.min("key").alias("key"))
        )
        join_col = unique_column_name(docs, "row")
        join_key = F.struct(
            F.col(id_col).alias("id"), content_key(utf8_bytes(text_col)).alias("key")
        )
        representatives = saved(
            representatives.select(F.struct("id", "key").alias(join_col)), "winners"
        )
        return (
            docs.withColumn(join_col, join_key)
            .dropDuplicates([join_col])
            .join(representatives, join_col, "left_semi")
            .drop(join_col)
        )

    def _grouped(
        self, docs: DataFrame, id_col: str, text_col: str, count_links: bool
    ) -> DataFrame:
        """Return (id, key, size, group, component_id, n_links) per row; `n_links` is valid only with `count_links`."""
        docs = docs.select(
            F.col(id_col).alias("id"), utf8_bytes(text_col).alias("data")
        )
        ids = saved(docs.select("id", content_key("data").alias("key")), "ids")
        shingle_sets = saved(
            map_with_occurrences(
                docs, self._shingles, self._with_prefixes, _SHINGLE_SET_SCHEMA
            ),
            "shingle-sets",
        )

        text_groups = saved(
            shingle_sets.select(
                "key", "copies", "size", F.coalesce("node", "key").alias("node")
            )
            .join(self._linked_nodes(shingle_sets, count_links), "node", "left")
            .join(ids.groupBy("key").agg(F.min("id").alias("least_id")), "key")
            .selectExpr(
                "key",
                "size",
                "least_id",
                "coalesce(root, key) AS group",
                "if(size = 0, 0, coalesce(links, 0) + coalesce(linked_twins, copies) - 1) AS n_links",
            ),
            "text-groups",
        )
        group_ids = saved(
            text_groups.groupBy("group").agg(F.min("least_id").alias("group_id")),
            "group-ids",
        )
        grouped_docs = ids.join(text_groups.join(group_ids, "group"), "key")
        return grouped_docs.withColumn(
            "component_id", F.expr("if(size = 0, id, group_id)")
        )

    def _linked_nodes(self, shingle_sets: DataFrame, count_links: bool) -> DataFrame:
        """Return the component root and link counts for each node with at least one link.

        `links` counts linked rows in other nodes. `linked_twins` is the node's own row count, if those rows link
        to each other.
        """
        node_attributes = (
            F.first(column).alias(column)
            for column in ("size", "shared", "prefix", "rare", "matches")
        )
        shingle_sets = shingle_sets.filter("node IS NOT NULL")
        nodes = shingle_sets.groupBy("node").agg(
            F.sum("copies").alias("weight"), *node_attributes
        )
        nodes = saved(
            self._with_cores(
                nodes.join(_homes(shingle_sets), "node", "left"),
                shingle_sets,
                count_links,
            ),
            "nodes",
        )
        # Tiles are few and expensive, so they run in a separate job.
        links = saved(self._rare_links(nodes).unionByName(_core_links(nodes)), "links")
        links = links.unionByName(saved(self._crowd_links(nodes), "crowd-links"))
        has_internal_links = self._links(F.size("shared"), F.col("size"), F.col("size"))
        return (
            nodes.select(
                "node",
                F.when(has_internal_links, F.col("weight")).alias("linked_twins"),
            )
            .join(
                links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
            )
            .filter("links IS NOT NULL OR linked_twins IS NOT NULL")
            .join(connected_components(links.select("node", "other")), "node", "left")
            .withColumn("root", F.coalesce("root", "node"))
        )

    def _with_cores(
        self, nodes: DataFrame, shingle_sets: DataFrame, count_links: bool
    ) -> DataFrame:
        """Add `core`: the node's highest block id if the node is close to that block's head, otherwise null.

        Two nodes that each lack `m` of the head's `h` shared shingles have at least `h - 2m` in common. The
        threshold test is linear in `m` and in the sizes, so if two nodes each pass it against a node of their own
        size and `m`, they also pass it as a pair. Without `count_links`, connectivity through the head suffices.
        """
        heads = shingle_sets.filter("prefix > rare").groupBy(_node_rank().alias("core"))
        heads = saved(
            heads.agg(F.min_by(F.struct("size", "shared"), "node").alias("head")),
            "heads",
        )
        overlap = F.size(F.array_intersect("shared", "head.shared"))
        size = F.col("size")
        if count_links:
            is_close = self._links(2 * overlap - F.size("head.shared"), size, size)
        else:
            is_close = self._links(overlap, size, F.col("head.size"))
        # A node without a block gets its own join key, which matches no head.
        nodes_with_heads = nodes.withColumn(
            "core", F.coalesce(F.array_max("homes"), -_node_rank())
        ).join(heads, "core", "left")
        return nodes_with_heads.withColumn(
            "core", F.when(is_close, F.col("core"))
        ).drop("head")

    def _rare_links(self, nodes: DataFrame) -> DataFrame:
        """Return (node, other, links) rows, in both directions, for linked nodes that share no block."""
        member = F.struct("node", "size", F.size("shared").alias("n_shared"), "matches")
        posting_lists = (
            nodes.select(
                member.alias("member"),
                F.slice("shared", 1, F.col("rare")).alias("shingles"),
            )
            .select("member", F.explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.sort_array(F.collect_list("member")).alias("members"))
            .filter("size(members) > 1")
            .groupBy("members")
            .count()
        )
        candidates = (
            posting_lists.selectExpr(
                "members", "count", "posexplode(members) AS (place, a)"
            )
            .selectExpr("a", "count", "explode(slice(members, 1, place)) AS b")
            .filter(
                self._links(
                    F.least("a.n_shared", "b.n_shared"),
                    F.col("a.size"),
                    F.col("b.size"),
                )
            )
            .groupBy("a", "b")
            .agg(F.sum("count").alias("matched"))
            .filter("matched >= least(a.matches, b.matches)")
            .selectExpr("a.node AS node", "b.node AS other")
        )
        node_attributes = F.struct("weight", "size", "shared", "homes")
        pairs = candidates.join(
            nodes.select("node", node_attributes.alias("a")), "node"
        ).join(
            nodes.select(F.col("node").alias("other"), node_attributes.alias("b")),
            "other",
        )
        return (
            pairs.filter("arrays_overlap(a.homes, b.homes) IS NOT TRUE")
            .filter(
                self._links(
                    F.size(F.array_intersect("a.shared", "b.shared")),
                    F.col("a.size"),
                    F.col("b.size"),
                )
            )
            .selectExpr(
                "stack(2, node, other, b.weight, other, node, a.weight) AS (node, other, links)"
            )
        )

    def _crowd_links(self, nodes: DataFrame) -> DataFrame:
        """Return spanning edges and link counts (node, other, links) for nodes that share a block but not a core.

        The largest core in a block occupies the last partitions, and no tile pairs two of those partitions.
        """
        members = nodes.withColumn("home", F.explode("homes"))
        load = F.greatest(
            F.size("shared") / self.part_shingles, F.lit(1 / _MAX_NODES_PER_PART)
        )
        layouts = (
            members.groupBy("home", "core")
            .agg(F.sum(F.least(load, F.lit(1))).alias("load"))
            .groupBy("home")
            .agg(
                F.sum("load").alias("load"),
                F.expr(
                    "max(struct(load, core)) FILTER (WHERE core IS NOT NULL) AS main"
                ),
            )
            .selectExpr(
                "home",
                "main.core AS main_core",
                "ceil(coalesce(main.load, 0)) AS inner_parts",
                "ceil(load - coalesce(main.load, 0)) AS outer_parts",
            )
        )
        partition_expr = "if(is_inner, outer_parts + pmod(xxhash64(node), inner_parts), pmod(xxhash64(node), outer_parts))"
        other_partition_expr = (
            "explode(sequence(0, outer_parts - 1 + if(is_inner, 0, inner_parts)))"
        )
        return (
            members.join(saved(layouts.filter("outer_parts > 0"), "layouts"), "home")
            .withColumn("is_inner", F.expr("(core = main_core) IS TRUE"))
            .selectExpr(
                "*", f"{partition_expr} AS part", f"{other_partition_expr} AS opposite"
            )
            .selectExpr(
                "home",
                "least(part, opposite) AS low",
                "greatest(part, opposite) AS high",
                *("part", "node", "weight", "size", "shared", "matches"),
                "coalesce(core, 0) AS core",
                "slice(shared, 1, prefix) AS prefix",
                "filter(homes, earlier -> earlier < home) AS earlier_homes",
            )
            .groupBy("home", "low", "high")
            .applyInArrow(
                lambda tile: self._join_tile(tile),
                "node binary, other binary, links long",
            )
        )

    def _join_tile(self, tile: pa.Table) -> pa.Table:
        partition, weight, size, matches = (
            tile[name].to_numpy() for name in ("part", "weight", "size", "matches")
        )
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        left = np.flatnonzero(partition == low)
        right = np.flatnonzero(partition == high)
        is_candidate = _intersection_sizes(
            tile["prefix"], left, right
        ) >= np.minimum.outer(matches[left], matches[right])
        # A pair is handled by its core, or else by the first block its nodes share, so each link is counted once.
        core = tile["core"].to_numpy()
        is_candidate &= (core[left, None] != core[right]) | (core[right] == 0)
        is_candidate &= _intersection_sizes(tile["earlier_homes"], left, right) == 0
        if low == high:
            is_candidate = np.triu(is_candidate, 1)

        rows = is_candidate.any(axis=1)
        columns = is_candidate.any(axis=0)
        left = left[rows]
        right = right[columns]
        is_candidate = is_candidate[np.ix_(rows, columns)]
        meets_threshold = self._links(
            _intersection_sizes(tile["shared"], left, right),
            size[left, None],
            size[right],
        )
        rows, columns = np.nonzero(is_candidate & meets_threshold)
        src, dst = left[rows], right[columns]

        link_counts = (
            np.bincount(src, weight[dst], len(tile))
            + np.bincount(dst, weight[src], len(tile))
        ).astype(np.int64)
        roots = tile["node"].take(_find_component_roots(len(tile), src, dst))
        return pa.table(
            {"node": tile["node"], "other": roots, "links": link_counts}
        ).filter(link_counts > 0)

    def _shingles(self, texts: Ragged) -> Ragged:
        words = word_hashes(texts.translate(ASCII_LOWER_CASE), NOT_WHITE_SPACE)
        widths = np.minimum(words.lengths, self.shingle_words)
        counts = np.where(widths > 0, words.lengths - widths + 1, 0)
        text_indices, positions = enumerate_repeats(counts)
        hashes = mix64(
            PrefixHashes(words.values).of(
                words.offsets[text_indices] + positions, widths[text_indices]
            )
        )
        shingle_sets = Ragged.with_lengths(hashes, counts).distinct()
        return Ragged(
            shingle_sets.values.view([("hash", np.uint64)]), shingle_sets.offsets
        )

    def _with_prefixes(
        self, block: pa.Table, shingle_sets: Ragged, frequencies: np.ndarray
    ) -> pa.Table:
        """Build a node record for each text that has enough shared shingles to meet the similarity threshold."""
        frequencies = Ragged(frequencies, shingle_sets.offsets)
        n_shared = Ragged(frequencies.values > 1, shingle_sets.offsets).sums()
        nodes = [{}] * len(shingle_sets)
        for row in np.flatnonzero(
            (n_shared > 0) & (n_shared >= self._least_overlap(shingle_sets.lengths))
        ):
            nodes[row] = self._node(
                shingle_sets[row]["hash"].view(np.int64), frequencies[row]
            )
        count_fields = dict.fromkeys(("prefix", "rare", "matches"), pa.int32())
        nodes = pa.Table.from_pylist(
            nodes,
            pa.schema(
                {"node": pa.binary(), "shared": pa.list_(pa.int64())} | count_fields
            ),
        )
        columns = {
            "key": block["key"],
            "copies": block["copies"],
            "size": shingle_sets.lengths,
        }
        return pa.table(
            columns | dict(zip(nodes.column_names, nodes.columns, strict=True))
        )

    def _node(self, shingles: np.ndarray, frequencies: np.ndarray) -> dict:
        """Reorder a text's hash-sorted shingles by ascending frequency, and choose the lowest-cost prefix.

        If a prefix has `p` postings from other texts, at most `p / m` of those texts can match it `m` times.
        """
        size = len(shingles)
        min_overlap = self._least_overlap(len(shingles))
        order = np.argsort(frequencies, kind="stable")[
            np.count_nonzero(frequencies == 1) :
        ]
        shared = shingles[order]
        frequencies = frequencies[order]
        matches = np.arange(1, min(self.max_matches, min_overlap) + 1)
        prefix_lengths = len(shared) - min_overlap + matches
        posting_counts = np.cumsum(frequencies - 1)[prefix_lengths - 1]
        best_index = np.argmin(
            posting_counts * _SHINGLES_PER_POSTING
            + posting_counts / matches * len(shared)
        )
        return {
            "node": hashlib.blake2b(
                size.to_bytes(8) + shared.tobytes(), digest_size=16
            ).digest(),
            "shared": shared,
            "prefix": prefix_lengths[best_index],
            "rare": np.count_nonzero(
                frequencies[: prefix_lengths[best_index]] <= self.rare_texts
            ),
            "matches": matches[best_index],
        }

    @property
    def _ratio(self) -> tuple[int, int]:
        """The similarity threshold as an integer ratio, so that pairs exactly at the threshold match."""
        return Fraction(self.similarity).limit_denominator(10**6).as_integer_ratio()

    def _least_overlap(self, size: np.ndarray | int) -> np.ndarray | int:
        numerator, denominator = self._ratio
        return (size * numerator + denominator - 1) // denominator

    def _links(
        self, overlap: ColumnOrArray, size: ColumnOrArray, other_size: ColumnOrArray
    ) -> ColumnOrArray:
        numerator, denominator = self._ratio
        union = size + other_size - overlap
        return (union - overlap) * denominator <= union * (denominator - numerator)


def _node_rank() -> Column:
    """Return a node's rank, used as the id of the block it leads.

    Longer prefixes rank higher, which reduces the number of blocks. Rank collisions are harmless: the two nodes
    simply share a block.
    """
    return F.shiftleft(F.col("prefix").cast("long"), 32) + F.crc32("node")


def _core_links(nodes: DataFrame) -> DataFrame:
    """Return spanning edges and link counts (node, other, links) within each core."""
    members = nodes.filter("core IS NOT NULL")
    cores = saved(
        members.groupBy("core").agg(
            F.min("node").alias("other"), F.sum("weight").alias("total")
        ),
        "cores",
    )
    return (
        members.join(cores, "core")
        .filter("total > weight")
        .selectExpr("node", "other", "total - weight AS links")
    )


def _homes(shingle_sets: DataFrame) -> DataFrame:
    """Return each node's block ids as (node, homes).

    The block id of a frequent prefix shingle is the maximum rank among its nodes.
    """
    postings = shingle_sets.selectExpr(
        "node", "prefix", "explode(slice(shared, rare + 1, prefix - rare)) AS shingle"
    )
    shingle_blocks = postings.groupBy("shingle").agg(
        F.max(_node_rank()).alias("home"), F.count("*").alias("texts")
    )
    shingle_blocks = saved(shingle_blocks.filter("texts > 1").drop("texts"), "homes")
    return (
        postings.join(shingle_blocks, "shingle")
        .groupBy("node")
        .agg(F.collect_set("home").alias("homes"))
    )


def _intersection_sizes(
    lists: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes between the sets in the `left` rows and those in the `right` rows."""
    overlaps = np.zeros((len(left), len(right)), np.int64)
    sides = [lists.take(rows).combine_chunks() for rows in (left, right)]
    elements = [side.flatten() for side in sides]
    common = pc.unique(elements[0].filter(pc.is_in(elements[0], elements[1])))
    rows = [pc.list_parent_indices(side).to_numpy() for side in sides]
    columns = [pc.index_in(side, common).fill_null(-1).to_numpy() for side in elements]
    for start in range(0, len(common), _COLUMNS_PER_PRODUCT):
        width = min(_COLUMNS_PER_PRODUCT, len(common) - start)
        matrices = [np.zeros((len(side), width), np.float32) for side in sides]
        for matrix, row, column in zip(matrices, rows, columns, strict=True):
            in_chunk = (column >= start) & (column < start + width)
            matrix[row[in_chunk], column[in_chunk] - start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum index in each node's connected component, given the edges from `src` to `dst`."""
    root = np.arange(n_nodes)
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    return root
