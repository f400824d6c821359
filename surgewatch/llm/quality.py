"""A document quality classifier based on learned subword embeddings.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Words and their
character n-grams are hashed into an embedding table, a document is the mean of its embeddings, and a softmax
layer outputs the probabilities of the two labels. Case and punctuation are preserved because they help identify
low-quality text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.llm.frames import valid_text
from surgewatch.llm.hashing import GOLDEN_RATIO_64, NOT_WHITE_SPACE, word_hashes
from surgewatch.llm.ragged import Ragged

# Characters per n-gram; the space on either side of a word counts as one character.
SHORTEST_NGRAM, LONGEST_NGRAM = 3, 5

# Consecutive repeats of a word map to one shared bucket, so keyword stuffing is learned once for all words.
_DUPLICATE_BUCKET = 0
_WHITE_SPACE_TO_SPACE = bytes(
    byte if NOT_WHITE_SPACE[byte] else 0x20 for byte in range(256)
)


@dataclass(frozen=True)
class QualityClassifier:
    """Binary classifier holding one embedding per hash bucket, and the softmax layer's weights and biases."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @staticmethod
    def fit(
        sample: pa.Table,
        label_col: str = "quality",
        *,
        bucket_bits: int = 19,
        dimensions: int = 8,
        epochs: int = 4,
        min_steps: int = 3000,
        learning_rate: float = 0.2,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Train on the output of `collect_labelled_sample` by stochastic gradient descent, one document per step.

        Small samples train for extra epochs, up to `min_steps` steps, and an empty sample yields a model that
        scores everything 0.5. The learning rate decays linearly to zero. Embedding updates are scaled so that the
        document's mean embedding moves by the same amount regardless of how many vectors it averages.
        """
        rng = np.random.default_rng(seed)
        embeddings = (
            rng.random((1 << bucket_bits, dimensions), np.float32) - 0.5
        ) / dimensions
        output_weights = np.zeros((dimensions, 2), np.float32)
        bias = np.zeros(2, np.float32)
        feature_bags = list(_build_feature_bags(sample["text"], bucket_bits))
        labels = sample[label_col].to_numpy()
        epochs = max(epochs, min_steps // max(len(feature_bags), 1))
        training_order = [
            row for _ in range(epochs) for row in rng.permutation(len(feature_bags))
        ]
        for step, row in enumerate(training_order):
            buckets, frequencies = feature_bags[row]
            vectors = embeddings.take(buckets, axis=0)
            hidden = frequencies @ vectors
            error = _softmax(hidden @ output_weights + bias)
            error[labels[row]] -= 1
            error *= learning_rate * (1 - step / len(training_order))
            embeddings[buckets] = vectors - np.outer(
                frequencies / (frequencies @ frequencies), output_weights @ error
            )
            output_weights -= np.outer(hidden, error)
            bias -= error
        return QualityClassifier(embeddings, output_weights, bias)

    def with_scores(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "score"
    ) -> DataFrame:
        """Add or replace `output_col` with the probability of label 1, computed solely from the full text.

        A text that is null or has no words maps to the zero vector, so its score depends only on the biases. All
        rows are preserved, and no shuffle is needed. Mean pooling and the output layer are both linear, so only
        the precomputed logits are broadcast: two numbers per bucket, regardless of corpus size.
        """
        bucket_logits = docs.sparkSession.sparkContext.broadcast(
            (self.embeddings @ self.output).T.copy()
        )
        bias = self.bias
        bucket_bits = len(self.embeddings).bit_length() - 1

        def score_slice(texts: Ragged) -> np.ndarray:
            logits = np.zeros((len(texts), 2))
            counts = np.zeros(len(texts))
            for features in _extract_features(texts, bucket_bits):
                counts += features.lengths
                for label, weights in enumerate(bucket_logits.value):
                    logits[:, label] += Ragged(
                        weights.take(features.values), features.offsets
                    ).sums(np.float64)
            return _softmax(logits / np.maximum(counts, 1)[:, None] + bias)[:, 1]

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [score_slice(chunk) for chunk in _pad_with_spaces(texts).slices()]
                )
            )

        return docs.withColumn(output_col, quality_score(valid_text(text_col)))


def _pad_with_spaces(texts: pa.Array | pa.ChunkedArray) -> Ragged:
    return Ragged.of(pc.binary_join_element_wise("", texts.cast(pa.string()), "", " "))


def _extract_features(texts: Ragged, bucket_bits: int) -> Iterator[Ragged]:
    """Yield hash buckets for the words, then for each n-gram size. Texts must start and end with a space."""
    words = word_hashes(texts, NOT_WHITE_SPACE)
    is_repeat = np.zeros(len(words.values) + 1, bool)
    is_repeat[1:-1] = words.values[1:] == words.values[:-1]
    is_repeat[words.offsets] = False
    buckets = np.where(
        is_repeat[:-1], _DUPLICATE_BUCKET, words.values >> (64 - bucket_bits)
    )
    yield Ragged(buckets.astype(np.uint32), words.offsets)

    strings = [
        text.tobytes().decode() for text in texts.translate(_WHITE_SPACE_TO_SPACE)
    ]
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    lengths = np.array([len(string) for string in strings], np.int64)
    padded = np.concatenate([code_points, np.full(LONGEST_NGRAM, 0x20, np.uint32)])
    hashes = np.zeros_like(code_points)
    within_word = np.ones(len(code_points), bool)
    for size in range(1, LONGEST_NGRAM + 1):
        last_chars = padded[size - 1 : size - 1 + len(code_points)]
        hashes = ((hashes >> 15) ^ hashes ^ last_chars) * np.uint32(
            GOLDEN_RATIO_64 >> 32
        )
        if size >= SHORTEST_NGRAM:
            yield Ragged.with_lengths(hashes >> (32 - bucket_bits), lengths).select(
                within_word
            )
        if size > 1:
            within_word &= last_chars != 0x20


def _build_feature_bags(
    texts: pa.ChunkedArray, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their relative frequencies."""
    for chunk in _pad_with_spaces(texts).slices():
        for feature_groups in zip(*_extract_features(chunk, bucket_bits), strict=True):
            buckets, counts = np.unique(
                np.concatenate(feature_groups), return_counts=True
            )
            yield buckets, (counts / counts.sum()).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
