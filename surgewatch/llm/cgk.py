"""An LSH index for finding text windows within a small edit distance of any item in a bounded set.

The embedding is from Chakraborty, Goldenberg and Koucky, "Streaming Algorithms for Embedding and Computing Edit
Distance in the Low Distance Regime" (2016). At each step, a random walk emits the byte at its pointer, and a random
function of the step and that byte decides whether the pointer advances. Two walks misaligned by an edit tend to
resynchronise, so a small edit distance maps to a small Hamming distance, which coordinate sampling detects.

Walks diverge further with every edit. Following Zhang and Zhang, "EmbedJoin" (2017), coordinates are therefore
sampled from a prefix of the embedding, and each item is embedded from multiple offsets: here, every word start.
An LSH collision aligns the whole item with the text, and that item-sized window is verified by exact edit distance.
"""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from surgewatch.llm.hashing import GOLDEN_RATIO_64, leading_bytes
from surgewatch.llm.ragged import Ragged, enumerate_repeats

# Each item uses the largest step count that fits its length. Items must be at least as long as the smallest count.
WALK_STEPS = (18, 36)
SAMPLINGS_PER_WALK = 2
MAX_WALKS = 64

_TRIALS = 2000
_TRIAL_BYTES = 1000
_SAMPLE_STRIDE = 3
_GRAM_BYTES = 5
_GRAMS_PER_STEP = 1 << 17


@dataclass(frozen=True)
class Walk:
    """A random CGK embedding and the coordinate samples used to build its LSH keys."""

    alphabet: bytes
    coins: np.ndarray
    samplings: np.ndarray
    salt: int

    @staticmethod
    def draw(rng: np.random.Generator, num_steps: int) -> "Walk":
        """Generate a random walk. Sampling is stratified because adjacent coordinates are often equal."""
        strata = np.arange(num_steps // _SAMPLE_STRIDE) * _SAMPLE_STRIDE
        samplings = strata + rng.integers(
            _SAMPLE_STRIDE, size=(SAMPLINGS_PER_WALK, len(strata))
        )
        step_coeffs = rng.integers(256, size=(num_steps, 2), dtype=np.uint8) | np.array(
            [1, 0], np.uint8
        )
        alphabet = rng.permutation(256).astype(np.uint8).tobytes()
        return Walk(alphabet, step_coeffs, samplings, int(rng.integers(1 << 62)))

    def embed(self, texts: Ragged, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embeddings of the windows at `starts`, one per column, and the last position read by each."""
        data = np.frombuffer(texts.values.tobytes().translate(self.alphabet), np.uint8)
        embeddings = np.empty((len(self.coins), len(starts)), np.uint8)
        pointers = starts.copy()
        increments = 0
        for coordinate, (factor, shift) in zip(embeddings, self.coins, strict=True):
            pointers += increments
            data.take(pointers, out=coordinate, mode="clip")
            increments = (coordinate * factor + shift) >> 7
        return embeddings, pointers

    def keys(self, embeddings: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array of LSH keys per sampling by hashing the sampled coordinates of each embedding."""
        for sampling_idx, sampling in enumerate(self.samplings):
            key = np.full(
                embeddings.shape[1], self.salt + (sampling_idx << 40), np.uint64
            )
            for start in range(0, len(sampling), 4):
                packed = np.zeros(embeddings.shape[1], np.uint32)
                for coordinate in sampling[start : start + 4]:
                    packed = packed << 8 | embeddings[coordinate]
                key = (key ^ packed) * np.uint64(GOLDEN_RATIO_64)
            yield key


class _HashPrefilter:
    """An approximate membership filter with one table lookup per hash and a false positive rate of a few percent."""

    def __init__(self, hashes: np.ndarray) -> None:
        bits = min(len(hashes).bit_length() + 5, 26)
        self.shift = 64 - bits
        self.occupied = np.zeros(1 << bits, bool)
        self.occupied[hashes >> self.shift] = True

    def accepts(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the set."""
        return self.occupied.take((hashes >> self.shift).view(np.int64))


class ItemIndex:
    """An LSH index of item windows, built from a set of random walks."""

    def __init__(
        self, items: Ragged, max_edits: np.ndarray, walks: Sequence[Walk]
    ) -> None:
        self.items = items
        self.max_edits = max_edits
        self.walks = walks
        keys = [np.empty(0, np.uint64)]
        starts = [np.empty(0, np.int64)]
        all_starts = window_starts(items)
        for walk in walks:
            walk_starts = all_starts[
                _walk_steps_for_lengths(items.lengths)[items.rows_at(all_starts)]
                == len(walk.coins)
            ]
            embeddings, last_positions = walk.embed(items, walk_starts)
            in_bounds = last_positions < items.offsets[items.rows_at(walk_starts) + 1]
            for key in walk.keys(embeddings):
                keys.append(key[in_bounds])
                starts.append(walk_starts[in_bounds])
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.starts = np.concatenate(starts)[order].astype(np.int32)
        self.key_sieve = _HashPrefilter(keys)
        self.gram_sieve = _HashPrefilter(
            _gram_hashes(items, np.arange(len(items.values)), items.rows_of_values())
        )

    @staticmethod
    def with_recall(
        items: Ragged, edit_ratio: float, recall: float, seed: int
    ) -> "ItemIndex":
        """Build an index, adding walks until it reaches `recall` on trial copies with the maximum allowed edits.

        Trials are sampled from the shortest 10% of items, which have the fewest chances to collide.
        """
        rng, walks = np.random.default_rng(seed), []
        item_steps = _walk_steps_for_lengths(items.lengths)
        for num_steps in np.unique(item_steps):
            rows = np.flatnonzero(item_steps == num_steps)
            sample = rng.choice(
                rows[items.lengths[rows] <= np.quantile(items.lengths[rows], 0.1)],
                _TRIALS,
            )
            walks += _select_walks_for_recall(
                [items[row][:_TRIAL_BYTES] for row in sample],
                num_steps,
                edit_ratio,
                recall,
                rng,
            )
        return ItemIndex(items, (items.lengths * edit_ratio).astype(np.int64), walks)

    def collisions(self, texts: Ragged) -> np.ndarray:
        """Return LSH collisions as sorted, distinct (text index, item index, item offset in the text) rows."""
        starts = window_starts(texts)
        candidates = [np.empty((0, 3), np.int64)]
        for walk in self.walks:
            embeddings, last_positions = walk.embed(texts, starts)
            for key in walk.keys(embeddings):
                window = np.flatnonzero(self.key_sieve.accepts(key))
                bucket_start = np.searchsorted(self.keys, key[window])
                key_exists = self.keys.take(bucket_start, mode="clip") == key[window]
                window = window[key_exists]
                bucket_start = bucket_start[key_exists]
                hit, bucket_offset = enumerate_repeats(
                    np.searchsorted(self.keys, key[window], "right") - bucket_start
                )
                window = window[hit]
                item_start = self.starts[bucket_start[hit] + bucket_offset]
                text = texts.rows_at(starts[window])
                item = self.items.rows_at(item_start)
                offset = (
                    starts[window]
                    - texts.offsets[text]
                    - (item_start - self.items.offsets[item])
                )
                candidates.append(
                    np.column_stack([text, item, offset])[
                        last_positions[window] < texts.offsets[text + 1]
                    ]
                )
        return np.unique(np.concatenate(candidates), axis=0)

    def matches(self, texts: Ragged) -> Iterator[tuple[int, int, int]]:
        """Yield sorted (text index, item index, minimum edit distance) for collisions within the item's edit limit."""
        collisions = self.collisions(texts)
        batches = np.array_split(
            collisions,
            1 + self.items.lengths[collisions[:, 1]].sum() // _GRAMS_PER_STEP,
        )
        candidates = np.concatenate(
            [batch[self._share_enough_grams(texts, *batch.T)] for batch in batches]
        )
        for (text, item), hits in itertools.groupby(
            candidates.tolist(), lambda hit: hit[:2]
        ):
            pattern, max_edits = self.items[item].tobytes(), int(self.max_edits[item])
            windows = []
            for _, _, offset in hits:
                start, end = (
                    max(offset - max_edits, 0),
                    offset + len(pattern) + max_edits,
                )
                if windows and start <= windows[-1][1]:
                    start = windows.pop()[0]
                windows.append((start, end))
            distance = min(
                infix_distance(pattern, texts[text][start:end].tobytes())
                for start, end in windows
            )
            if distance <= max_edits:
                yield text, item, distance

    def _share_enough_grams(
        self, texts: Ragged, text: np.ndarray, item: np.ndarray, offset: np.ndarray
    ) -> np.ndarray:
        """Apply a q-gram count filter to reject most false positives before computing edit distance.

        There are no false negatives, because each edit changes at most q of the q-grams.
        """
        num_grams = self.items.lengths[item] - _GRAM_BYTES + 1
        max_edits = self.max_edits[item]
        start = np.maximum(offset - max_edits, 0)
        counts = np.minimum(offset + num_grams + max_edits, texts.lengths[text]) - start
        window, position = enumerate_repeats(counts)
        hashes = _gram_hashes(
            texts, (texts.offsets[text] + start)[window] + position, item[window]
        )
        return (
            Ragged.with_lengths(self.gram_sieve.accepts(hashes), counts).sums()
            >= num_grams - _GRAM_BYTES * max_edits
        )


def window_starts(texts: Ragged) -> np.ndarray:
    """Return the start offset of each word, and of each character in scripts written without spaces."""
    is_start = np.ones(len(texts.values) + 1, bool)
    is_start[1:-1] = (texts.values[:-1] == 0x20) | (texts.values[1:] >= 0xE0)
    is_start[texts.offsets] = True
    return np.flatnonzero(is_start[:-1])


def infix_distance(pattern: bytes, text: bytes) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text`.

    Uses the bit-vector algorithm of Myers (1999).
    """
    if pattern in text:
        return 0
    byte_masks = [0] * 256
    for position, byte in enumerate(pattern):
        byte_masks[byte] |= 1 << position
    mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_pos = mask
    vert_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for byte in text:
        match_bits = byte_masks[byte] | vert_neg
        diag_zero = (((match_bits & vert_pos) + vert_pos) ^ vert_pos) | match_bits
        horiz_pos = vert_neg | (mask ^ (diag_zero | vert_pos))
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & high_bit:
            distance += 1
        elif horiz_neg & high_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        horiz_pos <<= 1
        vert_pos = (horiz_neg << 1 | mask ^ (diag_zero | horiz_pos)) & mask
        vert_neg = horiz_pos & diag_zero & mask
    return min_distance


def _gram_hashes(
    texts: Ragged, starts: np.ndarray, item_indexes: np.ndarray
) -> np.ndarray:
    grams = leading_bytes(texts.values, starts, _GRAM_BYTES)
    return (item_indexes.astype(np.uint64) << 8 * _GRAM_BYTES | grams) * np.uint64(
        GOLDEN_RATIO_64
    )


def _walk_steps_for_lengths(lengths: np.ndarray) -> np.ndarray:
    return np.array(WALK_STEPS)[np.searchsorted(WALK_STEPS, lengths, "right") - 1]


def _select_walks_for_recall(
    originals: list[np.ndarray],
    num_steps: int,
    edit_ratio: float,
    recall: float,
    rng: np.random.Generator,
) -> list[Walk]:
    def to_ragged(arrays: Sequence[np.ndarray]) -> Ragged:
        return Ragged.with_lengths(
            np.concatenate(arrays), np.array([len(array) for array in arrays])
        )

    item_ids = {}
    expected_item = np.array(
        [
            item_ids.setdefault(original.tobytes(), len(item_ids))
            for original in originals
        ]
    )
    items = to_ragged([np.frombuffer(original, np.uint8) for original in item_ids])
    trials = to_ragged(
        [
            _apply_random_edits(original, int(len(original) * edit_ratio), rng)
            for original in originals
        ]
    )
    walks, detected = [], np.zeros(len(trials), bool)
    # Subtract two standard errors from the estimate as a margin to keep the true recall above the target.
    while detected.mean() - 2 * detected.std() / np.sqrt(len(detected)) < recall:
        if len(walks) == MAX_WALKS:
            raise ValueError(
                f"{MAX_WALKS} walks reach a recall of only {detected.mean():.3f}; allow fewer edits"
            )
        walks.append(Walk.draw(rng, num_steps))
        trial, item, _ = (
            ItemIndex(items, items.lengths, walks[-1:]).collisions(trials).T
        )
        detected[trial[expected_item[trial] == item]] = True
    return walks


def _apply_random_edits(
    original: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy with deletions, substitutions and insertions at random positions."""
    positions = rng.choice(len(original), num_edits, replace=False)
    edit_types = rng.integers(3, size=num_edits)
    repeats = np.ones(len(original), np.int64)
    repeats[positions] = edit_types
    edited = np.repeat(original, repeats)
    changed_positions = np.cumsum(repeats)[positions[edit_types > 0]] - 1
    edited[changed_positions] = rng.choice(original, len(changed_positions))
    return edited
