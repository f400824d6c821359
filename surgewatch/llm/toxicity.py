"""Multi-label toxicity classification with a chain of linear classifiers.

The method is from Read et al., "Classifier Chains for Multi-label Classification" (2011). Each link is a logistic
regression on a document's terms and the probabilities predicted by the preceding links. Links are trained on
out-of-fold probabilities, so their inputs are as uncertain during training as they are at inference time.

Terms are words and their stems of several lengths, so inflected or compound forms missing from the training data
are still recognised. Term features are binary, and all weights except the intercept are non-negative. Padding a
toxic text with harmless prose therefore cannot lower its score, and sparse weights on 64-bit hashes prevent false
positives on long harmless texts.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from surgewatch.llm.frames import unique_column_name, valid_text
from surgewatch.llm.hashing import LETTER_OR_DIGIT, word_and_stem_hashes, word_hashes
from surgewatch.llm.ragged import Ragged

STEM_BYTES = (3, 4, 5, 6, 7, 8)
MAX_PROBABILITY = 0.5

# Common abusive English words, grouped by toxicity category.
SEED_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
}

# A term is selected only if it occurs in at least two texts of a category, has at least this lift over the other
# texts, and passes a G-test at the 0.1% significance level.
_MIN_LIFT = 4
_MIN_G_STATISTIC = 10.83
# L2 regularisation keeps weight on every discriminative term, even those that never occur alone in the training data.
_L2_PENALTY = 0.02
_TRAINING_STEPS = 400
_PREFILTER_BITS = 20


@dataclass(frozen=True)
class _Link:
    """A classifier with weights for the sorted indices in `terms`, and for the intercept and earlier probabilities."""

    terms: np.ndarray
    term_weights: np.ndarray
    chain_weights: np.ndarray

    @staticmethod
    def fit(
        doc_terms: Ragged,
        chain_features: np.ndarray,
        labels: np.ndarray,
        train_mask: np.ndarray,
    ) -> "_Link":
        """Minimise regularised log loss on the `train_mask` rows by projected gradient descent with adaptive steps."""
        terms = _select_discriminative_terms(
            doc_terms, train_mask & (labels > 0), train_mask & (labels == 0)
        )
        known_terms = _filter_terms(doc_terms, terms)
        rows = known_terms.rows_of_values()
        columns = np.searchsorted(terms, known_terms.values)

        weights = np.zeros(len(terms) + chain_features.shape[1])
        term_weights = weights[: len(terms)]
        chain_weights = weights[len(terms) :]
        lower_bounds = np.where(np.arange(len(weights)) == len(terms), -np.inf, 0)
        step_sizes = np.full(len(weights), 0.05)
        prev_direction = np.zeros(len(weights))
        for _ in range(_TRAINING_STEPS):
            logits = (
                np.bincount(rows, term_weights[columns], len(doc_terms))
                + chain_features @ chain_weights
            )
            errors = (_sigmoid(logits) - labels) * train_mask
            term_gradients = (
                np.bincount(columns, errors[rows], len(terms))
                + _L2_PENALTY * term_weights
            )
            direction = np.sign(
                np.concatenate(
                    [
                        term_gradients,
                        errors @ chain_features + _L2_PENALTY * chain_weights,
                    ]
                )
            )
            direction[(weights == lower_bounds) & (direction > 0)] = 0
            agreement = direction * prev_direction
            step_sizes = np.clip(
                step_sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1),
                1e-6,
                0.5,
            )
            prev_direction = direction * (agreement >= 0)
            weights -= step_sizes * prev_direction
            np.maximum(weights, lower_bounds, out=weights)
        return _Link(
            terms[term_weights > 0], term_weights[term_weights > 0], chain_weights
        )

    def predict(self, doc_terms: Ragged, chain_features: np.ndarray) -> np.ndarray:
        """Return the category's probability for each row of term indices."""
        known_terms = _filter_terms(doc_terms, self.terms)
        contributions = Ragged(
            self.term_weights[np.searchsorted(self.terms, known_terms.values)],
            known_terms.offsets,
        )
        return _sigmoid(
            contributions.sums(np.float64)
            + (chain_features * self.chain_weights).sum(axis=1)
        )


@dataclass(frozen=True)
class ToxicityChain:
    """A classifier chain with one link per category, in prediction order. Its size is bounded by the training sample.

    Term indices point into `vocabulary`, the sorted hashes of the terms with a non-zero weight.
    """

    vocabulary: np.ndarray
    links: Mapping[str, _Link]

    @staticmethod
    def fit(
        sample: pa.Table, categories: Sequence[str], folds: int = 4
    ) -> "ToxicityChain":
        """Train on a `collect_labelled_sample` table with a 0/1 column per category. List the overall label last.

        With an empty sample every probability is 0.5, so no documents are rejected.
        """
        if not categories or folds < 2:
            raise ValueError("a chain needs a category and at least two folds")
        is_positive = np.any(
            [sample[category].to_numpy() > 0 for category in categories], axis=0
        )
        vocabulary = _repeated_terms(sample["text"].filter(is_positive))
        terms = _term_indices(sample["text"], vocabulary)
        fold_ids = np.arange(len(sample)) % folds
        features, links = np.ones((len(sample), 1)), {}
        for category in categories:
            labels = sample[category].to_numpy()
            links[category] = _Link.fit(
                terms, features, labels, np.ones(len(sample), bool)
            )
            if category != categories[-1]:
                oof_probs = np.zeros(len(sample))
                for holdout in (fold_ids == fold_id for fold_id in range(folds)):
                    oof_probs[holdout] = _Link.fit(
                        terms, features, labels, ~holdout
                    ).predict(terms, features)[holdout]
                features = np.column_stack([features, oof_probs])
        active_terms = np.unique(
            np.concatenate([link.terms for link in links.values()])
        )
        reindexed = {
            name: replace(link, terms=active_terms.searchsorted(link.terms))
            for name, link in links.items()
        }
        return ToxicityChain(vocabulary[active_terms], reindexed)

    def probabilities(self, texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per category."""
        terms = _term_indices(texts, self.vocabulary)
        features = np.ones((len(texts), 1))
        for link in self.links.values():
            features = np.column_stack([features, link.predict(terms, features)])
        return features[:, 1:]

    def with_scores(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "toxicity"
    ) -> DataFrame:
        """Add or replace `output_col`, a struct of per-category probabilities computed from the full text.

        Null or empty texts score the same as texts with no known terms. Preserves all rows and requires no shuffle.
        """

        @F.arrow_udf(
            StructType([StructField(category, DoubleType()) for category in self.links])
        )
        def toxicity_scores(texts: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                list(self.probabilities(texts).T.copy()), list(self.links)
            )

        return docs.withColumn(output_col, toxicity_scores(valid_text(text_col)))

    def keep_harmless(
        self,
        docs: DataFrame,
        text_col: str = "text",
        max_probability: float = MAX_PROBABILITY,
    ) -> DataFrame:
        """Return the rows that score at most `max_probability` in the last category, preserving all columns."""
        scores_col = unique_column_name(docs, "toxicity")
        overall_score = F.col(scores_col)[list(self.links)[-1]]
        return (
            self.with_scores(docs, text_col, scores_col)
            .filter(overall_score <= max_probability)
            .drop(scores_col)
        )


def with_seed_categories(
    sample: pa.Table,
    label_col: str = "toxic",
    seed_words: Mapping[str, Sequence[str]] = SEED_WORDS,
) -> pa.Table:
    """Add weak category labels to a sample annotated with only an overall toxicity label.

    A text belongs to a category if it is labelled toxic and contains one of the category's seed words. Toxic
    texts with no seed words, such as those in other languages, are handled by the chain's last link.
    """

    def hash_words(texts: pa.Array | pa.ChunkedArray) -> Ragged:
        return Ragged.stack(
            word_hashes(batch, LETTER_OR_DIGIT) for batch in _lower_case_slices(texts)
        )

    toxic_indices = np.flatnonzero(sample[label_col].to_numpy())
    words = hash_words(sample["text"].take(toxic_indices))
    for category, seeds in seed_words.items():
        is_seed = np.isin(words.values, hash_words(pa.array(seeds, pa.string())).values)
        weak_labels = np.zeros(len(sample), np.int32)
        weak_labels[toxic_indices] = Ragged(is_seed, words.offsets).sums() > 0
        sample = sample.append_column(category, pa.array(weak_labels))
    return sample


def _lower_case_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[Ragged]:
    for chunk in getattr(texts, "chunks", None) or [texts]:
        for batch in Ragged.of(chunk).slices():
            yield Ragged.of(pc.utf8_lower(batch.to_binary().view(pa.string())))


def _term_hashes(texts: pa.Array | pa.ChunkedArray) -> Iterator[Ragged]:
    return (
        word_and_stem_hashes(batch, LETTER_OR_DIGIT, STEM_BYTES)
        for batch in _lower_case_slices(texts)
    )


def _repeated_terms(texts: pa.ChunkedArray) -> np.ndarray:
    """Return the sorted hashes of the terms that occur more than once."""
    capped_occurrences = [np.empty(0, np.uint64)]
    for batch in _term_hashes(texts):
        hashes, counts = np.unique(batch.values, return_counts=True)
        capped_occurrences += [hashes, hashes[counts > 1]]
    hashes, counts = np.unique(np.concatenate(capped_occurrences), return_counts=True)
    return hashes[counts > 1]


def _term_indices(texts: pa.Array | pa.ChunkedArray, vocabulary: np.ndarray) -> Ragged:
    """Return each text's distinct `vocabulary` indices. A prefilter on the leading hash bits avoids most searches."""
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[vocabulary >> (64 - _PREFILTER_BITS)] = True

    def lookup_indices(batch: Ragged) -> Ragged:
        batch = batch.select(
            prefilter[(batch.values >> (64 - _PREFILTER_BITS)).view(np.int64)]
        )
        indices = vocabulary.searchsorted(batch.values).astype(np.int32)
        return (
            Ragged(indices, batch.offsets)
            .select(vocabulary.take(indices, mode="clip") == batch.values)
            .distinct()
        )

    return Ragged.stack(map(lookup_indices, _term_hashes(texts)))


def _filter_terms(doc_terms: Ragged, terms: np.ndarray) -> Ragged:
    return Ragged.stack(
        batch.select(np.isin(batch.values, terms, kind="table"))
        for batch in doc_terms.slices()
    )


def _select_discriminative_terms(
    doc_terms: Ragged, pos_mask: np.ndarray, neg_mask: np.ndarray
) -> np.ndarray:
    """Select terms that indicate the positive class. Expected counts use class term totals to allow for text length."""
    pos_counts = _document_frequencies(doc_terms, pos_mask)
    neg_counts = _document_frequencies(doc_terms, neg_mask)
    total_counts = np.maximum(pos_counts + neg_counts, 1)
    pos_fraction = (pos_counts.sum() + 1) / (pos_counts.sum() + neg_counts.sum() + 2)
    count_pairs = (pos_counts, total_counts * pos_fraction), (
        neg_counts,
        total_counts * (1 - pos_fraction),
    )
    g_statistic = 2 * sum(
        observed * np.log(np.maximum(observed, 1) / expected)
        for observed, expected in count_pairs
    )
    has_lift = (
        pos_counts * (neg_mask.sum() + 1)
        >= _MIN_LIFT * (neg_counts + 1) * pos_mask.sum()
    )
    return np.flatnonzero(
        (pos_counts > 1) & has_lift & (g_statistic >= _MIN_G_STATISTIC)
    )


def _document_frequencies(doc_terms: Ragged, row_mask: np.ndarray) -> np.ndarray:
    counts = np.zeros(doc_terms.values.max(initial=0) + 1, np.int64)
    for row in np.flatnonzero(row_mask):
        counts[doc_terms[row]] += 1
    return counts


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
