"""Vectorised 64-bit hashes of words and substrings."""

from collections.abc import Sequence

import numpy as np

from surgewatch.llm.ragged import Ragged, enumerate_repeats

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB

# Lookup tables indexed by byte value: two definitions of a word character, and ASCII lower-casing.
NOT_WHITE_SPACE = bytes(
    byte != 0x20 and not 0x09 <= byte <= 0x0D for byte in range(256)
)
LETTER_OR_DIGIT = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
ASCII_LOWER_CASE = bytes(range(256)).lower()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_FIRST)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_SECOND)
    return values ^ (values >> 31)


class PrefixHashes:
    """Polynomial prefix hashes modulo 2**64, used to compute any substring's hash in constant time."""

    def __init__(self, values: np.ndarray, odd_base: int = GOLDEN_RATIO_64) -> None:
        terms = np.cumprod(np.full(len(values), odd_base, np.uint64))
        terms *= values
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(terms, out=self.sums[1:])
        self.inverse_powers = np.full(
            len(values) + 1, pow(odd_base, -1, 1 << 64), np.uint64
        )
        self.inverse_powers[0] = 1
        np.cumprod(self.inverse_powers, out=self.inverse_powers)

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the substrings with the given start offsets and lengths."""
        return (self.sums[starts + lengths] - self.sums[starts]) * self.inverse_powers[
            starts
        ]

    def of_all(self, length: int) -> np.ndarray:
        """Return the hashes of all substrings of the given `length`, which must be positive."""
        return (self.sums[length:] - self.sums[:-length]) * self.inverse_powers[
            :-length
        ]


def word_hashes(texts: Ragged, word_byte_table: bytes) -> Ragged:
    """Hash the words of each text, where a word is a run of bytes flagged in `word_byte_table`."""
    starts, lengths = _word_spans(texts, word_byte_table)
    return Ragged(
        _span_hashes(texts.values, starts, lengths),
        np.searchsorted(starts, texts.offsets),
    )


def word_and_stem_hashes(
    texts: Ragged, word_byte_table: bytes, stem_lengths: Sequence[int]
) -> Ragged:
    """Return each word's hash, followed by its prefix hashes for the `stem_lengths` (at most 8 bytes) that fit it."""
    starts, lengths = _word_spans(texts, word_byte_table)
    stems = leading_bytes(texts.values, starts, 8)[:, None] >> (
        64 - 8 * np.array(stem_lengths, np.uint64)
    )
    hashes = np.column_stack(
        [
            _span_hashes(texts.values, starts, lengths),
            stems * np.uint64(GOLDEN_RATIO_64),
        ]
    )
    unfiltered_hashes = Ragged(
        hashes.ravel(), hashes.shape[1] * np.searchsorted(starts, texts.offsets)
    )
    return unfiltered_hashes.select((lengths[:, None] >= [0, *stem_lengths]).ravel())


def leading_bytes(
    data: np.ndarray, starts: np.ndarray, num_bytes: np.ndarray | int
) -> np.ndarray:
    """Read 1 to 8 bytes at each start offset as a big-endian integer, preserving lexicographic order."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), ">u8", padded, strides=(1,))
    return uint64_view[starts].astype(np.uint64) >> np.asarray(
        64 - 8 * num_bytes
    ).astype(np.uint64)


def _word_spans(texts: Ragged, word_byte_table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and length of each word."""
    in_word = texts.translate(word_byte_table).values.view(bool)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return starts, np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts


def _span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash non-empty spans eight bytes at a time."""
    chunk_counts = (lengths + 7) // 8
    span_idx, chunk_idx = enumerate_repeats(chunk_counts)
    remaining_bytes = lengths[span_idx] - 8 * chunk_idx
    chunks = leading_bytes(
        data, starts[span_idx] + 8 * chunk_idx, np.minimum(remaining_bytes, 8)
    )
    terms = mix64(
        chunks + remaining_bytes.astype(np.uint64) * np.uint64(GOLDEN_RATIO_64)
    )
    return Ragged.with_lengths(terms, chunk_counts).sums(np.uint64)
