"""Text classifiers that score each document's labels from its own text.

Each label has a logistic regression on text shape features and on hit counts for a short keyword
list. Weights and keywords are learned from labelled documents, so nothing is language-specific.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.llm.arrays import (
    distinct,
    from_list_array,
    search_sorted_hashes,
    offsets_to_row_indices,
    row_sums,
    to_list_array,
)
from ledgermill.llm.batches import Columns, map_text_batches
from ledgermill.llm.words import Words, ngram_hashes

# Keyword selection: candidates per label, and the minimum surprisal and purity of a keyword.
MAX_CANDIDATE_WORDS = 500
MIN_SURPRISAL = math.log(1e6)
MIN_PURITY = 0.9

_KEYWORDS_PER_EXAMPLE = 3
_RIDGE_PENALTY = 2.0
_NEWTON_STEPS = 25
_SHORT_WORD_BYTES = 3
# Pseudo-count added to ratio denominators, since ratios from very short texts are unreliable.
_SMOOTHING_WORDS = 8
_BYTE_CLASSES = [
    bytes(byte in members for byte in range(256))
    for members in (
        b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        b"0123456789",
        b".,;:?'\"()-",
        b"!#$%&*+/<=>@[\\]^_`{|}~",
        b"\n",
    )
]


@dataclass(frozen=True)
class LabelModel:
    """Binary classifier for one label. The `weights` exclude the training set's class prior."""

    telltales: np.ndarray
    weights: np.ndarray
    base_rate: float


def weigh_evidence(models: Sequence[LabelModel], texts: pa.Array) -> list[np.ndarray]:
    """Return the log-likelihood ratio of each text, as one array per model."""
    features = extract_shape_features(texts)
    words = Words.normalized(texts)
    hashes = words.hashes()
    row_idx = offsets_to_row_indices(words.bounds)
    hits = [
        np.bincount(
            row_idx[search_sorted_hashes(hashes, m.telltales)[0]], minlength=len(texts)
        )
        for m in models
    ]
    return [
        _build_design_matrix(features, model_hits) @ model.weights
        for model, model_hits in zip(models, hits)
    ]


def extract_shape_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, covering character classes, word lengths and repetition."""
    words = Words.of(texts)
    hashes = words.hashes()
    row_idx = offsets_to_row_indices(words.bounds)
    lengths = words.ends - words.starts

    def count_per_text(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(texts))

    def count_repeated_ngrams(n: int) -> np.ndarray:
        ngrams = ngram_hashes(hashes, n)
        start_row = row_idx[: len(ngrams)]
        end_row = row_idx[n - 1 :]
        keys = np.sort(
            (start_row << 40 | (ngrams >> 24).view(np.int64))[start_row == end_row]
        )
        return count_per_text(keys[1:][keys[1:] == keys[:-1]] >> 40)

    word_stats = [
        count_per_text(row_idx[lengths <= _SHORT_WORD_BYTES]),
        count_per_text(row_idx[lengths == 1]),
        count_per_text(
            row_idx[1:][(hashes[1:] == hashes[:-1]) & (row_idx[1:] == row_idx[:-1])]
        ),
        count_repeated_ngrams(1),
        count_repeated_ngrams(4),
    ]
    byte_stats = [
        row_sums(
            np.frombuffer(words.data.translate(table), bool), words.offsets, np.int32
        )
        for table in _BYTE_CLASSES
    ]
    word_count = words.counts + _SMOOTHING_WORDS
    byte_count = np.diff(words.offsets) + 6 * _SMOOTHING_WORDS
    ratios = np.vstack(
        [np.array(word_stats) / word_count, np.array(byte_stats) / byte_count]
    )
    return np.vstack(
        [ratios, np.sqrt(ratios), np.log(word_count), np.log(byte_count)]
    ).T


def fit_label_models(examples: DataFrame, labels: Sequence[str]) -> list[LabelModel]:
    """Fit one model per label column (0, 1 or null) on a bounded sample with a `text` column.

    Spark tokenizes the texts and counts words. Only numeric features are collected to the driver.
    """
    rates = [(F.zeroifnull(F.sum(name)) + 0.5) / (F.count(name) + 1) for name in labels]
    base_rates = dict(zip(labels, examples.agg(*rates).first()))
    candidates = _find_candidate_words(examples, base_rates)

    def extract_features(batch: pa.RecordBatch) -> Columns:
        features = extract_shape_features(batch["text"])
        words = Words.normalized(batch["text"])
        positions, candidate_idx = search_sorted_hashes(words.hashes(), candidates)
        hits = np.zeros((batch.num_rows, len(candidates)), np.int64)
        np.add.at(
            hits, (offsets_to_row_indices(words.bounds)[positions], candidate_idx), 1
        )
        hit_rows = [row.tobytes() for row in np.minimum(hits, 255).astype(np.uint8)]
        return list(features), hit_rows, *(batch[name] for name in labels)

    schema = ", ".join(
        ["shape array<double>", "hits binary", *(f"{name} int" for name in labels)]
    )
    table = map_text_batches(examples, extract_features, schema).toArrow()
    num_features = extract_shape_features(pa.array([""])).shape[1]
    features = from_list_array(table["shape"].combine_chunks())[0].reshape(
        -1, num_features
    )
    hits = np.frombuffer(b"".join(table["hits"].to_pylist()), np.uint8)
    hits = hits.reshape(len(features), len(candidates))

    models = []
    for name, base_rate in base_rates.items():
        has_label = table[name].is_valid().to_numpy()
        targets = table[name].drop_null().to_numpy() > 0
        label_hits = hits[has_label]
        selected = _select_keywords(label_hits > 0, targets, base_rate)
        design = _build_design_matrix(
            features[has_label], label_hits[:, selected].sum(axis=1)
        )
        weights = _fit_logistic_regression(
            design, targets, math.log(base_rate / (1 - base_rate))
        )
        models.append(LabelModel(candidates[selected], weights, base_rate))
    return models


def _build_design_matrix(features: np.ndarray, hits: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features, hits > 0, np.log1p(hits)])


def _find_candidate_words(
    examples: DataFrame, base_rates: dict[str, float]
) -> np.ndarray:
    """Return hashes of the most frequent words that are nearly exclusive to a label's positives."""

    def hash_words(batch: pa.RecordBatch) -> Columns:
        words = Words.normalized(batch["text"])
        return to_list_array(words.hashes().view(np.int64), words.bounds), *map(
            batch.column, base_rates
        )

    schema = ", ".join(["words array<bigint>", *(f"{name} int" for name in base_rates)])
    label_stats = [
        F.struct(F.sum(name).alias("positives"), F.avg(name).alias("purity")).alias(
            name
        )
        for name in base_rates
    ]
    is_pure = {name: F.col(name)["purity"] >= MIN_PURITY for name in base_rates}
    surprisals = [
        F.when(is_pure[name], -math.log(rate) * F.col(name)["positives"])
        for name, rate in base_rates.items()
        if rate < MIN_PURITY
    ]
    top_words = (
        map_text_batches(examples, hash_words, schema)
        .select(F.explode(F.array_distinct("words")).alias("word"), *base_rates)
        .groupBy("word")
        .agg(*label_stats)
        .select("word", F.array_max(F.array(F.lit(0.0), *surprisals)).alias("surprise"))
        .where(F.col("surprise") >= MIN_SURPRISAL)
        .orderBy(F.desc("surprise"), "word")
        .limit(MAX_CANDIDATE_WORDS * len(base_rates))
    )
    return distinct(
        np.array([row.word for row in top_words.collect()], np.int64).view(np.uint64)
    )


def _select_keywords(
    has_word: np.ndarray, targets: np.ndarray, base_rate: float
) -> list[int]:
    """Greedily select the words that cover the most positive examples still needing keywords.

    This way a cluster of near-duplicates contributes only a few keywords, not its whole vocabulary.
    """
    negative_counts = has_word[~targets].sum(axis=0)
    positives = has_word[targets]
    num_needed = np.full(len(positives), _KEYWORDS_PER_EXAMPLE)
    selected = []
    while positives.size:
        gains = positives.sum(axis=0)
        gains[gains < MIN_PURITY * (gains + negative_counts)] = gains[selected] = 0
        best = int(gains.argmax())
        if -math.log(base_rate) * gains[best] < MIN_SURPRISAL:
            break
        selected.append(best)
        num_needed = num_needed - positives[:, best]
        positives = positives[num_needed > 0]
        num_needed = num_needed[num_needed > 0]
    return sorted(selected)


def _fit_logistic_regression(
    design: np.ndarray, targets: np.ndarray, offset: float
) -> np.ndarray:
    """Fit ridge logistic regression with a fixed offset. Return zeros if either class is absent."""
    weights = np.zeros(design.shape[1])
    if targets.all() or not targets.any():
        return weights
    mean = design.mean(axis=0)
    std = np.maximum(design.std(axis=0), 0.02)
    mean[0], std[0] = 0, 1
    scaled = (design - mean) / std
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh((scaled @ weights + offset) / 2)) / 2
        hessian = (scaled.T * (probs * (1 - probs))) @ scaled + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, scaled.T @ (targets - probs) - _RIDGE_PENALTY * weights
        )
        weights += step / max(1, np.abs(step).max())
    weights /= std
    weights[0] -= weights @ mean
    return weights
