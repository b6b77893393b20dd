"""Detect benchmark contamination in a training corpus with BM25 retrieval and overlap verification.

The index terms are the same word n-grams used for verification, and each full document is a query.
An item's retrieval threshold is the minimum total weight of n-grams that could make it a leak, so
the result matches a brute-force comparison of every item with every document, with question and
answer checked separately.

Items are shipped to the tasks and indexed there, so documents are never shuffled. A benchmark too
large for one index is split into bounded-size shards, each requiring one pass over the corpus.
Scores use term statistics from the whole benchmark, so sharding does not affect the result.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.llm.arrays import (
    distinct,
    search_sorted_hashes,
    offsets_to_row_indices,
    run_offsets,
)
from ledgermill.llm.batches import Columns, map_text_batches
from ledgermill.llm.bm25 import Bm25Index, CollectionStats
from ledgermill.llm.rows import document_key, pack_rows, settle, unpack_rows
from ledgermill.llm.words import Words, ngram_hashes
from ledgermill.operators.joins import lookup_join

# A shard's index is about 15 times the size of its text.
SHARD_BYTES = 4_000_000

_LEAK_SCHEMA = (
    "doc bigint, doc_id bigint, item_id bigint, score double, question_overlap double, "
    "answer_overlap double, longest_run int"
)
_CHUNK_SCHEMA = "shard bigint, words array<bigint>"
_UP_TO_LAST_SENTENCE = r"(?s)^.*(?:[.?!]\s|\n)(?=\s*+\S)"
# A leak has a retrieval score of at least 1; allow for rounding in the index's 32-bit impacts.
_RETRIEVAL_THRESHOLD = 1 - 1e-5


@dataclass(frozen=True)
class LeakRules:
    """Parameters for detecting and scoring leaks.

    The overlap of a part (question or answer) is the fraction of its words covered by n-grams of
    `gram_words` words that also occur in the document. An item has leaked if both parts reach
    `least_overlap`, if one part reaches it with at least `telling_words` matched words, or if
    `telling_words` consecutive words of the item match.

    A leak's score is the largest fraction of an item chunk's BM25 term weight found in a single
    document passage. The score is informational and does not affect detection.
    """

    piece_words: int = 32
    passage_words: int = 128
    gram_words: int = 4
    least_overlap: float = 0.5
    telling_words: int = 13


def split_at_last_sentence(benchmark: DataFrame) -> DataFrame:
    """Split `text` into `question` and, if it has multiple sentences, a last-sentence `answer`."""
    head = F.regexp_extract("text", _UP_TO_LAST_SENTENCE, 0)
    return benchmark.select(
        "item_id",
        F.when(head != "", head).otherwise(F.col("text")).alias("question"),
        F.when(head != "", F.substr("text", F.length(head) + 1)).alias("answer"),
    )


def find_leaks(
    documents: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per document row and item (`item_id`, `question`, `answer`) leaked in it.

    Each row has the best BM25 `score`, `question_overlap`, `answer_overlap` and the `longest_run`
    of matched words. Matching ignores case and punctuation, and texts are never truncated. A null
    or empty document is clean. A part that is null or has no words gets a null overlap and is not
    required to match. Items shorter than `gram_words` words are never reported, since they could
    match by chance. IDs may be null or duplicated, identical items are deduplicated, other columns
    are ignored, and either input may be empty.
    """
    if rules.passage_words < 2 * rules.piece_words:
        raise ValueError("a passage must hold two pieces")
    if min(rules.least_overlap, rules.telling_words) <= 0:
        raise ValueError("least_overlap and telling_words must be positive")
    items = items.select("item_id", "question", "answer").distinct()
    texts = documents.select(document_key(), "doc_id", "text")
    leaks = [documents.sparkSession.createDataFrame([], _LEAK_SCHEMA).limit(0)]
    for shard in _iter_shards(items, rules):
        leaks.append(settle(map_text_batches(texts, shard.leaks, _LEAK_SCHEMA)))
    return reduce(DataFrame.union, leaks)


def build_contamination_report(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each document row's `contaminated` flag, leaked item IDs, max score and overlaps."""
    summaries = leaks.groupBy("doc").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        *[
            F.max(name).alias(name)
            for name in ("score", "question_overlap", "answer_overlap")
        ],
    )
    return lookup_join(
        documents.select(document_key(), "doc_id"), summaries, ["doc"]
    ).select(
        "doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        *summaries.columns[2:],
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the documents that appear in `leaks`, preserving all columns."""
    return unpack_rows(
        pack_rows(documents).join(leaks.select("doc"), "doc", "left_anti")
    )


@dataclass(frozen=True)
class _BenchmarkShard:
    """A subset of items, with their term statistics over all benchmark chunks in `pieces`."""

    items: pa.Table
    pieces: CollectionStats
    rules: LeakRules

    @cached_property
    def _finder(self) -> "_LeakFinder":
        return _LeakFinder(self.items, self.pieces, self.rules)

    def leaks(self, batch: pa.RecordBatch) -> Columns:
        """Return the verified leaks in a batch. Each task builds the index on its first call."""
        return self._finder.leaks(batch)


def _iter_shards(items: DataFrame, rules: LeakRules) -> Iterator[_BenchmarkShard]:
    """Yield the benchmark shards that contain at least one item long enough to detect."""
    text = F.concat_ws(" ", "question", "answer")
    total_bytes = items.agg(F.sum(F.octet_length(text))).first()[0]
    if not (n_shards := math.ceil((total_bytes or 0) / SHARD_BYTES)):
        return
    items = items.withColumn(
        "shard", F.pmod(F.xxhash64(*items.columns), F.lit(n_shards))
    )

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        rows = [
            (shard, chunk.view(np.int64))
            for shard, words in zip(
                batch["shard"].to_pylist(), _hash_words(batch["text"])
            )
            if len(words) >= rules.gram_words
            for chunk in _chunk_item(words, rules)
        ]
        return [shard for shard, _ in rows], [chunk for _, chunk in rows]

    chunks = settle(
        map_text_batches(
            items.select("shard", text.alias("text")), chunk_batch, _CHUNK_SCHEMA
        )
    )
    n_chunks, mean_length = chunks.agg(F.count("*"), F.avg(F.size("words"))).first()
    postings = chunks.select(
        "shard", F.explode(F.array_distinct("words")).alias("term")
    )
    global_freq = F.sum("count").over(Window.partitionBy("term")).alias("holders")
    doc_freqs = settle(
        postings.groupBy("shard", "term").count().select("shard", "term", global_freq)
    )
    for shard in range(n_shards):
        in_shard = F.col("shard") == shard
        if shard_freqs := doc_freqs.where(in_shard).toArrow():
            terms = shard_freqs["term"].to_numpy().view(np.uint64)
            order = np.argsort(terms)
            stats = CollectionStats(
                n_chunks,
                mean_length,
                terms[order],
                shard_freqs["holders"].to_numpy()[order],
            )
            yield _BenchmarkShard(items.where(in_shard).toArrow(), stats, rules)


class _LeakFinder:
    """Leak detector for one shard. Index weights only select candidates and never miss a leak."""

    def __init__(self, items: pa.Table, chunk_stats: CollectionStats, rules: LeakRules):
        questions = _hash_words(items["question"].combine_chunks())
        answers = _hash_words(items["answer"].combine_chunks())
        self.pieces, self.rules = chunk_stats, rules
        self.items = [
            (item_id, np.concatenate([question, answer]), len(question))
            for item_id, question, answer in zip(
                items["item_id"].to_pylist(), questions, answers
            )
            if len(question) + len(answer) >= rules.gram_words
        ]
        item_ngrams = []
        min_matches = []
        self.run_lengths = {rules.gram_words}
        for _, words, answer_start in self.items:
            parts = [
                part
                for part in (words[:answer_start], words[answer_start:])
                if len(part)
            ]
            short_parts = [part for part in parts if len(part) < rules.gram_words]
            short_ngrams = [ngram_hashes(part, len(part)) for part in short_parts]
            item_ngrams.append(
                np.concatenate([ngram_hashes(words, rules.gram_words), *short_ngrams])
            )
            min_matches.append(
                _min_matching_ngrams([len(part) for part in parts], rules)
            )
            self.run_lengths.update(map(len, short_parts))
        self.index = Bm25Index.of(item_ngrams, min_matches)

    def leaks(self, batch: pa.RecordBatch) -> Columns:
        """Return the verified leaks in a batch of documents."""
        words = Words.normalized(batch["text"])
        hashes = words.hashes()
        matches = []
        for doc_idx, item_idx in self._retrieve(words, hashes):
            item_id, item_words, answer_start = self.items[item_idx]
            doc_words = hashes[words.bounds[doc_idx] : words.bounds[doc_idx + 1]]
            if metrics := self._verify(item_words, answer_start, doc_words):
                matches.append(
                    (doc_idx, item_id, self._score(item_words, doc_words), *metrics)
                )
        doc_indices, *columns = (
            [row[column] for row in matches] for column in range(6)
        )
        rows = batch.select(["doc", "doc_id"]).take(pa.array(doc_indices, pa.int64()))
        return *rows.columns, *columns

    def _retrieve(self, words: Words, hashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Return (document, item) index pairs sharing enough n-grams for a leak, at any position."""
        hits = (
            self.index.terms_of(ngram_hashes(hashes, length))
            for length in self.run_lengths
        )
        positions, term_ids = map(np.concatenate, zip(*hits))
        doc_indices, item_indices, _ = self.index.search(
            offsets_to_row_indices(words.bounds)[positions],
            term_ids,
            _RETRIEVAL_THRESHOLD,
        )
        return zip(doc_indices.tolist(), item_indices.tolist())

    def _score(self, item_words: np.ndarray, doc_words: np.ndarray) -> float:
        """Return the best score of any chunk in any passage. Passages overlap by one chunk."""
        stride = self.rules.passage_words - self.rules.piece_words
        scores = []
        for chunk in _chunk_item(item_words, self.rules):
            terms, term_freqs = np.unique(chunk, return_counts=True)
            weights = self.pieces.weights(terms, term_freqs, term_freqs.sum())
            positions, term_ids = search_sorted_hashes(doc_words, terms)
            passages, offsets = np.divmod(positions, stride)
            in_overlap = (passages > 0) & (offsets < self.rules.piece_words)
            has_term = np.zeros((len(doc_words) // stride + 1, len(terms)), bool)
            has_term[passages, term_ids] = has_term[
                passages[in_overlap] - 1, term_ids[in_overlap]
            ] = True
            scores.append((has_term * weights).sum(axis=1).max() / weights.sum())
        return round(float(max(scores)), 6)

    def _verify(
        self, item_words: np.ndarray, answer_start: int, doc_words: np.ndarray
    ) -> tuple | None:
        """Return (question overlap, answer overlap, longest run) for a leak, otherwise None."""
        rules = self.rules
        parts = (item_words[:answer_start], item_words[answer_start:])
        match_counts = [
            _count_matched_words(part, doc_words, rules.gram_words) for part in parts
        ]
        leaked = [
            count >= rules.least_overlap * len(part)
            for count, part in zip(match_counts, parts)
        ]

        is_match = _match_ngrams(item_words, doc_words, rules.gram_words)
        offsets = run_offsets(is_match)
        longest_run = max(
            np.diff(offsets)[is_match[offsets[:-1]]] + rules.gram_words - 1, default=0
        )
        max_matched = max(
            longest_run,
            *(count * has_leaked for count, has_leaked in zip(match_counts, leaked)),
        )
        if not all(leaked) and max_matched < rules.telling_words:
            return None
        overlaps = [
            count / len(part) if len(part) else None
            for count, part in zip(match_counts, parts)
        ]
        return *overlaps, int(longest_run)


def _min_matching_ngrams(part_lengths: Sequence[int], rules: LeakRules) -> int:
    """Return a lower bound on the item n-grams a document must match to trigger any leak rule."""

    def count_required_ngrams(length: int, min_words: int = 0) -> int:
        required_words = max(rules.least_overlap * length, min_words)
        return math.ceil(required_words / min(rules.gram_words, length))

    word_threshold = rules.telling_words
    min_consecutive = max(word_threshold - rules.gram_words + 1, 1)
    min_per_part = [
        count_required_ngrams(length, word_threshold)
        for length in part_lengths
        if length >= word_threshold
    ]
    return min(
        min_consecutive, sum(map(count_required_ngrams, part_lengths)), *min_per_part
    )


def _chunk_item(item_words: np.ndarray, rules: LeakRules) -> list[np.ndarray]:
    return np.array_split(item_words, math.ceil(len(item_words) / rules.piece_words))


def _hash_words(texts: pa.Array) -> Sequence[np.ndarray]:
    words = Words.normalized(texts)
    hashes = words.hashes()
    return [hashes[start:stop] for start, stop in pairwise(words.bounds)]


def _match_ngrams(
    part: np.ndarray, doc_words: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return a boolean mask of the n-grams in `part` that occur in the document."""
    ngrams = ngram_hashes(part, ngram_size)
    unique_ngrams = distinct(ngrams)
    is_match = np.zeros(len(unique_ngrams), bool)
    is_match[
        search_sorted_hashes(ngram_hashes(doc_words, ngram_size), unique_ngrams)[1]
    ] = True
    return is_match[np.searchsorted(unique_ngrams, ngrams)]


def _count_matched_words(
    part: np.ndarray, doc_words: np.ndarray, ngram_size: int
) -> int:
    """Count the words of `part` covered by matching n-grams. A short part is a single n-gram."""
    if not (length := min(ngram_size, len(part))):
        return 0
    return np.count_nonzero(
        np.convolve(_match_ngrams(part, doc_words, length), np.ones(length))
    )
