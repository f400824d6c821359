"""Compute token ids and counts using a published vocabulary file."""

import base64
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from surgewatch.llm.frames import broadcast_object, valid_text
from surgewatch.llm.ragged import Ragged

# Pre-tokenization pattern. Byte-level BPE only merges within a match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SLICE_BYTES = 4 << 20
_WORD_CACHE_SIZE = 500_000
_MAX_CACHED_WORD_LENGTH = 32


class Tokenizer:
    """A tokenizer loaded from a `.tiktoken` rank file, a Hugging Face tokenizers `.json` or a SentencePiece `.model`.

    The file is read on the driver and broadcast, so executors do not need a local copy. `folder` defaults to the
    TOKENIZER_DIR environment variable. Special token strings are encoded as ordinary text.
    """

    def __init__(self, file_name: str, folder: str | None = None) -> None:
        path = Path(folder or os.environ.get("TOKENIZER_DIR", "."), file_name)
        if path.suffix not in _LOADERS:
            raise ValueError(f"{file_name} is none of {', '.join(_LOADERS)}")
        self.version = path.name
        self._kind = path.suffix
        self._content = path.read_bytes()
        self._encode = None
        self._word_counts = {}

    def encode(self, text: str) -> list[int]:
        """Encode `text` as a list of token ids."""
        if self._encode is None:
            self._encode = _LOADERS[self._kind](self._content)
        return self._encode(text)

    def ids(self, text: Column | str) -> Column:
        """Return a column of token ids, without truncation. Null text yields an empty array."""
        tokenizer_bc = broadcast_object(SparkSession.active(), self)

        @F.arrow_udf("array<int>")
        def token_ids(texts: pa.Array) -> pa.Array:
            encoded = [
                np.array(tokenizer_bc.value.encode(text.as_py()), np.int32)
                for text in texts
            ]
            return pa.array(encoded, pa.list_(pa.int32()))

        return token_ids(valid_text(text))

    def count(self, text: Column | str) -> Column:
        """Return a column of token counts, without truncation. Null text yields 0."""
        # Workers cache broadcast values across tasks, so the loaded vocabulary is reused.
        tokenizer_bc = broadcast_object(SparkSession.active(), self)

        @F.arrow_udf("long")
        def token_count(texts: pa.Array) -> pa.Array:
            batches = Ragged.of(texts).slices(_SLICE_BYTES)
            return pa.array(
                np.concatenate([tokenizer_bc.value._counts(batch) for batch in batches])
            )

        return token_count(valid_text(text))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_encode": None, "_word_counts": {}}

    def _counts(self, texts: Ragged) -> np.ndarray:
        if self._kind != ".tiktoken":
            return np.array(
                [len(self.encode(text.tobytes().decode())) for text in texts], np.int64
            )
        # A space adjacent to printable ASCII always starts a new SPLIT_PATTERN match, so it is safe to split
        # there and encode each distinct word once.
        printable = np.concatenate(
            [[False], (texts.values > 0x20) & (texts.values < 0x7F), [False]]
        )
        prev_printable = printable[:-2]
        next_printable = printable[2:].copy()
        next_printable[texts.offsets[texts.offsets > 0] - 1] = False
        is_boundary = np.append(
            (texts.values == 0x20) & (prev_printable | next_printable), True
        )
        is_boundary[texts.offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = Ragged(texts.values, word_offsets).to_binary().dictionary_encode()
        counts = np.array(
            [self._word_count(word) for word in words.dictionary.to_numpy(False)],
            np.int64,
        )
        return Ragged(
            counts[words.indices.to_numpy()],
            np.searchsorted(word_offsets, texts.offsets),
        ).sums()

    def _word_count(self, word: bytes) -> int:
        count = self._word_counts.get(word)
        if count is None:
            count = len(self.encode(word.decode()))
            if (
                len(word) <= _MAX_CACHED_WORD_LENGTH
                and len(self._word_counts) < _WORD_CACHE_SIZE
            ):
                self._word_counts[word] = count
        return count


def _load_ranks(content: bytes) -> Callable[[str], list[int]]:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def _load_json(content: bytes) -> Callable[[str], list[int]]:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def _load_sentencepiece(content: bytes) -> Callable[[str], list[int]]:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=content).encode


# Each loader imports its library lazily, so users only need to install the one they use.
_LOADERS = {
    ".tiktoken": _load_ranks,
    ".json": _load_json,
    ".model": _load_sentencepiece,
}
