"""Score documents for toxicity with a factorization machine over hashed terms.

The model learns pairwise term interactions as well as per-term weights. Unlike a linear model, it
can flag an insult that co-occurs with a mention of a group even if neither is toxic alone.

Words and stems are feature-hashed into a fixed number of buckets. A score depends only on the set
of words in the whole text. A null text, or one with no buckets seen in training, is scored from the
bias alone. Labels that are null or match no document are ignored, and a document with conflicting
labels is treated as toxic. Without labels, every score is 0.1.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm import corpus
from salesmart.llm.factorization import (
    FactorizationMachine,
    TrainingConfig,
    reindex_features,
)
from salesmart.llm.near_dedup import SimilarityConfig, find_components
from salesmart.llm.parcels import find_equal_runs
from salesmart.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, make_translation_table
from salesmart.operators.broadcasts import sized_lookup
from salesmart.operators.joins import lookup_join
from salesmart.storage.scratch import scratch_scope

_TRANSLATION_TABLE = make_translation_table(NOT_ALPHANUMERIC, lower=True)
# Latin-1 symbols, general punctuation and CJK punctuation.
_UNICODE_PUNCTUATION = re.compile(r"[\u00a0-\u00bf\u2000-\u206f\u3000-\u303f]")
# Word prefixes are also used as terms, so the model generalizes across inflections.
_STEM_BYTES = 6
# Enough buckets to make hash collisions between benign and toxic words rare.
_BUCKET_BITS = 22
_DEDUP_SIMILARITY = SimilarityConfig(shingle_words=2)
_PRIOR_DOCUMENTS, _LEAST_FREEDOM = 3, 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine over the hash ``buckets`` that have a nonzero weight or factor.

    One extra feature at the end represents all buckets whose weight and factors are zero.
    """

    buckets: np.ndarray
    machine: FactorizationMachine

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that each document is toxic, without a shuffle."""

        def score_batch(texts: list[bytes]) -> Iterator[tuple]:
            bucket_to_feature = np.full(2**_BUCKET_BITS, len(self.buckets), np.int32)
            bucket_to_feature[self.buckets] = np.arange(len(self.buckets))
            examples = [
                bucket_to_feature[text_buckets] for text_buckets in _buckets(texts)
            ]
            return zip(self.machine.probabilities(examples).tolist())

        return corpus.annotate(docs, score_batch, "score double")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a toxicity model from ``labels``, which maps ``doc_id`` to ``toxic`` (1 or 0).

    Exact and near-duplicate texts with the same label are deduplicated, keeping the lowest id. Of
    those documents, the ``max_examples`` with the lowest id hashes are used, with all their terms.
    """
    with scratch_scope():
        sample = _sample_labelled_docs(docs, labels, max_examples)
        featurized = corpus.annotate(
            sample, lambda texts: zip(_buckets(texts)), "terms array<int>"
        )
        checkpointed = corpus.checkpoint_rows(featurized.drop("text"), "examples")
        buckets, examples, targets = _build_training_set(checkpointed.toArrow())
    feature_scales = _compute_feature_scales(examples, targets, len(buckets))
    model = FactorizationMachine.fit(examples, targets, feature_scales, training)
    nonzero = (model.weights != 0) | model.factors.any(axis=0)
    weights = np.pad(model.weights[nonzero], (0, 1))
    factors = np.pad(model.factors[:, nonzero], ((0, 0), (0, 1))).astype(float)
    return ToxicityModel(
        buckets[nonzero], FactorizationMachine(model.bias, weights, factors)
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample labelled documents, deduplicating first so duplicates cannot dominate the sample."""
    doc_labels = (
        labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).cast("int").alias("toxic"))
    )
    doc_labels = sized_lookup(doc_labels, "small")
    texts = lookup_join(
        docs.select("doc_id", "text"), doc_labels, "doc_id", "left_semi"
    )
    # Texts without words match nothing, but are identical examples, so they share a null key.
    group_key = F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("group")
    deduplicated = (
        lookup_join(
            find_components(texts, _DEDUP_SIMILARITY), doc_labels, "doc_id", "inner"
        )
        .groupBy(group_key, "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .drop("group")
    )
    sampled_labels = deduplicated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        sample_size
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return sample.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))


def _build_training_set(
    table: pa.Table,
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Return the observed buckets, along with the examples and labels ordered by ``doc_id``.

    Only views of the term arrays are reordered, as sorting the table would copy them several times.
    """
    terms = []
    for chunk in table["terms"].chunks:
        values, offsets = chunk.values.to_numpy(), chunk.offsets.to_pylist()
        terms += [values[start:end] for start, end in zip(offsets, offsets[1:])]
    order = np.argsort(table["doc_id"].to_numpy())
    return (
        *reindex_features([terms[i] for i in order]),
        table["toxic"].to_numpy()[order],
    )


def _compute_feature_scales(
    examples: list[np.ndarray], labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Return per-feature scales that increase with the term's smoothed odds ratio.

    This limits how far benign words can offset toxic ones. One toxic occurrence per term is
    discounted, so rare words are not treated as toxic for appearing in a single toxic text.
    """
    counts = np.zeros((2, num_features), np.int32)
    for example, label in zip(examples, labels):
        counts[label, example] += 1
    benign_counts = counts[0]
    toxic_counts = np.maximum(counts[1] - 1, 0)
    base_rate = (labels.sum() + 0.5) / (len(labels) + 1)
    odds = (toxic_counts + _PRIOR_DOCUMENTS * base_rate) / (
        benign_counts + _PRIOR_DOCUMENTS * (1 - base_rate)
    )
    return (
        np.maximum(np.log(odds * (1 - base_rate) / base_rate), 0) ** 2 / 3
        + _LEAST_FREEDOM
    )


def _hash_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and stem."""

    def normalize(text: bytes) -> bytes:
        return _UNICODE_PUNCTUATION.sub(
            " ", text.decode(errors="replace").lower()
        ).encode()

    words = TokenizedTexts(
        [text if text.isascii() else normalize(text) for text in texts],
        _TRANSLATION_TABLE,
    )
    word_indices, stem_hashes = words.stems(_STEM_BYTES)
    return np.append(words.text_of, words.text_of[word_indices]), np.append(
        words.hashes, stem_hashes
    )


def _buckets(texts: list[bytes]) -> list[np.ndarray]:
    text_indices, hashes = _hash_terms(texts)
    return _group_terms_by_text(
        text_indices, (hashes >> 64 - _BUCKET_BITS).view(np.int64), len(texts)
    )


def _group_terms_by_text(
    text_indices: np.ndarray, term_ids: np.ndarray, num_texts: int
) -> list[np.ndarray]:
    """Return the distinct term ids of each text."""
    entries = np.sort(text_indices << 32 | term_ids)
    entries = entries[find_equal_runs(entries)[0]]
    return np.split(
        entries.astype(np.int32),
        np.searchsorted(entries, np.arange(1, num_texts) << 32),
    )
