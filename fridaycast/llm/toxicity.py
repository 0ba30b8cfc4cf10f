"""Toxicity classifier: sparse logistic regression on binary word n-gram and skip-gram features.

Features are 64-bit hashes. L1 regularisation leaves very few non-zero weights, so the model is small enough to
broadcast without bucketing the hashes, which would make the many features of a long text collide with toxic ones.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, pmod, xxhash64

from fridaycast.llm.batches import (
    IS_ALPHANUMERIC,
    LOWER_CASE,
    to_code_points,
    map_texts,
    mix64,
    hash_spans,
    iter_text_batches,
    find_true_runs,
)
from fridaycast.llm.documents import text_or_empty
from fridaycast.llm.ftrl import Ftrl, sigmoid
from fridaycast.llm.tables import saved

# Distances of the word pairs used in addition to unigrams: bigrams, and skip-grams that skip one or two words.
PAIR_DISTANCES = (1, 2, 3)

# Word prefixes of these lengths are used as stem features, so rare inflections of a word share weights.
STEM_LETTERS = (4, 6)

# Sliding window size in words, with 50% overlap. A text is scored by its most toxic window.
WINDOW_WORDS = 512

TOXICITY_THRESHOLD = 0.5
MAX_WEIGHTS = 1_000_000
PREFILTER_BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes, their weights, and the bias (the logit of a text with no matching features)."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return the maximum score over each text and its windows, so clean text cannot dilute a toxic passage."""
        text_ids, word_positions, feature_ids = self._found(texts)
        logits = np.full(len(texts), self.bias) + self._sums(
            text_ids, feature_ids, len(texts)
        )

        # Each feature belongs to the window that starts at its stride and to the previous window, if the text has one.
        stride_index = word_positions // (WINDOW_WORDS // 2)
        starts = np.concatenate([stride_index, np.maximum(stride_index - 1, 0)])
        windows, window_ids = np.unique(
            (np.tile(text_ids, 2) << 32) + starts, return_inverse=True
        )
        np.maximum.at(
            logits,
            windows >> 32,
            self.bias + self._sums(window_ids, np.tile(feature_ids, 2), len(windows)),
        )
        return sigmoid(logits)

    def _found(self, texts: Sequence[str]) -> np.ndarray:
        """Return the text index, last word position and feature index of each occurrence of a model feature."""
        shift = np.uint64(64 - PREFILTER_BITS)
        matches = []
        prefilter = np.zeros(1 << PREFILTER_BITS, bool)
        prefilter[self.features >> shift] = True
        for distance, text_ids, hashes in _iter_ngram_hashes(texts):
            candidates = np.flatnonzero(prefilter[(hashes >> shift).view(np.int64)])
            feature_ids = np.searchsorted(self.features, hashes[candidates]).clip(
                max=len(self.features) - 1
            )
            is_match = self.features[feature_ids] == hashes[candidates]
            matched_texts = text_ids[candidates[is_match]]
            text_starts = np.searchsorted(text_ids, np.arange(len(texts)))
            matches.append(
                [
                    matched_texts,
                    candidates[is_match] - text_starts[matched_texts] + distance,
                    feature_ids[is_match],
                ]
            )
        return np.hstack(matches)

    def _sums(
        self, group_ids: np.ndarray, feature_ids: np.ndarray, n_groups: int
    ) -> np.ndarray:
        """Sum the feature weights of each group, counting each distinct feature once per group."""
        group, feature = np.divmod(
            np.unique(group_ids * MAX_WEIGHTS + feature_ids), MAX_WEIGHTS
        )
        return np.bincount(group, self.weights[feature], n_groups)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    learner: Ftrl = Ftrl(),
    max_examples: int = 24_000,
    shard_examples: int = 2_000,
) -> ToxicityModel:
    """Train on the texts of ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    At most ``max_examples`` labelled documents are sampled by a seeded hash. They are partitioned into shards of
    about ``shard_examples``, one task runs ``learner`` on each shard, and the resulting weights are averaged.

    Null ids and null labels are ignored. An id with conflicting labels is treated as toxic, and rows are
    deduplicated. With no training examples, the model predicts every text as non-toxic.
    """
    valid_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("double").alias("label"))
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = saved(
        matched_labels.orderBy(xxhash64(lit(learner.seed), "doc_id")).limit(
            max_examples
        ),
        "examples",
    )
    n_shards = max(ceil(sampled_labels.count() / shard_examples), 1)

    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sharded_examples = examples.withColumn(
        "shard", pmod(F.hash("doc_id"), lit(n_shards))
    )
    shards = sharded_examples.repartitionById(n_shards, "shard").groupBy("shard")
    shard_weights = shards.applyInArrow(
        lambda shard: _fit_shard(shard, learner), "feature long, weight double"
    )
    weight_sums = shard_weights.groupBy("feature").agg(
        F.sum(col("weight").cast("decimal(28,15)")).alias("total"), count("*")
    )
    rows = weight_sums.limit(MAX_WEIGHTS + 1).collect()
    if len(rows) > MAX_WEIGHTS:
        raise ValueError(
            f"The model has over {MAX_WEIGHTS} weights; raise the learner's l1"
        )

    bias, n_fitted = next(
        ((total, n) for feature, total, n in rows if feature is None), (-np.inf, 1)
    )
    weights = sorted(
        (feature % 2**64, float(total) / n_fitted)
        for feature, total, _ in rows
        if feature is not None
    )
    return ToxicityModel(
        np.array([feature for feature, _ in weights], np.uint64),
        np.array([weight for _, weight in weights], np.float64),
        float(bias) / n_fitted,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` from 0 to 1, and ``predicted``, which is 1 if the score is at least 0.5.

    The full text is scored regardless of length, and other columns are ignored. Null and empty texts are scored on
    the bias alone, duplicate rows get identical scores, and empty input gives empty output.
    """
    scored = docs.select("doc_id", _score_column(docs, model).alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows of ``docs`` that :func:`score_toxicity` predicts as toxic, keeping all columns."""
    return docs.filter(_score_column(docs, model) < TOXICITY_THRESHOLD)


def extract_features(texts: Sequence[str]) -> list[np.ndarray]:
    """Return the distinct feature hashes of each text."""
    hashes_by_type = [
        np.split(hashes, text_ids.searchsorted(np.arange(1, len(texts))))
        for _, text_ids, hashes in _iter_ngram_hashes(texts)
    ]
    return [
        np.unique(np.concatenate(text_hashes)) for text_hashes in zip(*hashes_by_type)
    ]


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(asdict(model))
    return map_texts(
        lambda texts: ToxicityModel(**broadcast_model.value).scores(texts), "double"
    )


def _iter_ngram_hashes(
    texts: Sequence[str],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(distance, text indices, hashes)`` for unigrams, each stem length and each word pair distance."""
    code_points, offsets = to_code_points(texts)
    starts, ends = find_true_runs(IS_ALPHANUMERIC[code_points])
    text_ids = np.repeat(
        np.arange(len(texts)),
        np.diff(np.searchsorted(starts, offsets), append=len(starts)),
    )
    stem_ends = (np.minimum(ends, starts + stem_length) for stem_length in STEM_LETTERS)
    word_hashes, *stem_hashes = hash_spans(
        LOWER_CASE[code_points], starts, np.stack([ends, *stem_ends])
    )
    yield 0, text_ids, word_hashes
    for stem_length, hashes in zip(STEM_LETTERS, stem_hashes):
        yield 0, text_ids, mix64(hashes + np.uint64(stem_length))
    for distance in PAIR_DISTANCES:
        is_same_text = text_ids[:-distance] == text_ids[distance:]
        pair_hashes = (
            mix64(word_hashes[:-distance] + np.uint64(distance))
            ^ word_hashes[distance:]
        )
        yield distance, text_ids[distance:][is_same_text], pair_hashes[is_same_text]


def _fit_shard(shard: pa.Table, learner: Ftrl) -> pa.Table:
    """Train on one shard and return its weights. The row with a null feature holds the bias."""
    deduplicated = shard.group_by(
        ["doc_id", "text", "label"], use_threads=False
    ).aggregate([])
    ordered = deduplicated.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    examples = [
        example
        for texts in iter_text_batches(ordered["text"])
        for example in extract_features(texts)
    ]
    features, weights, bias = learner.fit(examples, ordered["label"].to_numpy())
    return pa.table(
        {
            "feature": pa.array([*features.view(np.int64), None], pa.int64()),
            "weight": [*weights, bias],
        }
    )
