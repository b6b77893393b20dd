"""Detect credentials with three base regex rules and with formats learned from labelled examples.

The rules require a keyword or one of two fixed patterns. Learned formats also detect standalone
keys. Every long run of key characters is a candidate, and is reported if it is much more likely
under some format than as ordinary text or encoded data. A dot can be part of a key or adjacent
punctuation, so dot-separated segments are scored both individually and in combination.
"""

import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.llm.automata import (
    ALPHABET,
    CODE_TO_CLASS,
    CHAR_CLASSES,
    BYTE_TO_CODE,
    END_CODE,
    Automaton,
)
from ledgermill.llm.batches import Columns, make_text_udf, iter_text_slices
from ledgermill.llm.rows import settle, unpack_rows
from ledgermill.llm.words import Words
from ledgermill.operators.partitioning import get_parallelism

ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
# (kind, pattern, minimum length) for each base rule. The last capture group is the secret.
BASE_RULES = (
    ("assign", ASSIGNMENT_PATTERN, 12),
    ("access", r"(AKIA[A-Z0-9]{14,})", 18),
    ("hex", r"([0-9a-f]{16,})", 16),
)
LEARNED_KIND = "format"
# Every format scores candidates at least this long, and shorter ones down to its shortest example.
ALWAYS_SCORED_LENGTH = 16
# Longer strings are still scanned, but are excluded from training.
MAX_EXAMPLE_LENGTH = 256
MIN_EXAMPLES = 20

_KEY_BYTES = bytes(code != END_CODE for code in BYTE_TO_CODE)
_SPANS_SCHEMA = (
    "secrets array<struct<"
    "kind: string, start: int, stop: int, format: string, score: double, match_start: int>>"
)
# In names and identifiers, consecutive characters usually belong to the same class.
_SAME_CLASS_CHANCE, _END_CHANCE = 0.7, 0.05
# A base64-encoded file is as random as a key, but is rarely as short.
_ENCODED_CHANCE = 1 / 64
_ENCODED_END_CHANCE = 1e-8

Span = tuple[str, int, int, str | None, float | None, int]


@dataclass(frozen=True)
class SecretFormats:
    """One automaton per secret format, plus three background models to score them against.

    The background models are matrices of character transition log probabilities: one estimated from
    the corpus, a language-independent one for runs of letters or digits, and one for base64.
    """

    automata: dict[str, Automaton]
    ordinary: np.ndarray

    @cached_property
    def shortest(self) -> int:
        """The minimum candidate length that any format scores."""
        return min(
            [
                ALWAYS_SCORED_LENGTH,
                *(automaton.shortest for automaton in self.automata.values()),
            ]
        )

    @cached_property
    def most_dots(self) -> int:
        """The maximum number of dots in a key of any format."""
        return max(
            (automaton.most_dots for automaton in self.automata.values()), default=0
        )

    def best(self, candidate: bytes, min_score: float) -> tuple[float, str] | None:
        """Return the best format's log-likelihood ratio and name, or None if below `min_score`."""
        codes = candidate.translate(BYTE_TO_CODE)
        path = np.array([END_CODE, *codes, END_CODE])
        background = float(self.ordinary[:, path[:-1], path[1:]].sum(axis=1).max())
        threshold = background + min_score
        num_dots = candidate.count(b".")
        scores = [
            (log_likelihood - background, name)
            for name, automaton in self.automata.items()
            if len(codes) >= min(automaton.shortest, ALWAYS_SCORED_LENGTH)
            and num_dots <= automaton.most_dots
            and (log_likelihood := automaton.log_likelihood(codes, threshold))
            >= threshold
        ]
        return max(scores, default=None)


def label_credentials_by_rules(documents: DataFrame) -> DataFrame:
    """Extract base-rule matches as training examples with `format` and `secret` columns."""
    spans = find_secrets(documents.select("text")).select(
        "text", F.inline_outer("secrets")
    )
    secret = F.substr("text", F.col("start") + 1, F.col("stop") - F.col("start"))
    return spans.select(F.col("kind").alias("format"), secret.alias("secret")).dropna()


def learn_formats(
    credentials: DataFrame,
    documents: DataFrame,
    max_examples: int = 3000,
    known: Iterable[tuple[str, str]] = (),
) -> SecretFormats:
    """Infer an automaton for each `format` and estimate a background model from all documents.

    Each format is trained on up to `max_examples` distinct `secret` values, sampled by hash, plus
    all `known` (format, key) pairs. Nulls and `secret` values with characters outside the key
    alphabet are dropped, as are formats with too few examples. Leading and trailing dots in a
    `secret` are treated as punctuation and trimmed.
    """
    credentials = credentials.withColumn("secret", F.btrim("secret", F.lit(".")))
    is_valid = F.col("secret").rlike(
        rf"\A[{re.escape(ALPHABET)}]{{1,{MAX_EXAMPLE_LENGTH}}}\z"
    )
    valid_df = credentials.where(is_valid & F.col("format").isNotNull()).select(
        "format", "secret"
    )
    examples = {}
    sample = _sample_by_format(valid_df.distinct(), max_examples)
    for name, secret in sorted([*known, *settle(sample).collect()]):
        examples.setdefault(name, []).append(secret)
    automata = {
        name: Automaton.infer(keys)
        for name, keys in examples.items()
        if len(keys) >= MIN_EXAMPLES
    }
    background = [
        _corpus_transition_probs(documents),
        _char_class_transition_probs(),
        _base64_transition_probs(),
    ]
    return SecretFormats(automata, np.log(background))


def find_secrets(
    documents: DataFrame, formats: SecretFormats | None = None, min_score: float = 10.0
) -> DataFrame:
    """Add a `secrets` column of detected spans, replacing any input column of that name.

    Each secret has a `kind`, a `start` and an exclusive `stop`, as zero-based code point offsets.
    Secrets are sorted by start, then by base rule order. Each rule takes its leftmost
    non-overlapping matches and drops those that are too short. A candidate not contained in a
    base-rule secret is added with the kind `format` if its `score`, a log-likelihood ratio, is at
    least `min_score`.

    The full match runs from `match_start` to `stop`. For an assignment, `match_start` points to the
    keyword and `start` to the value; for the other kinds they are equal.

    Texts are never truncated, and null or empty texts have no secrets. Rows are scanned
    independently regardless of their IDs. Empty input produces empty output.
    """

    def scan_texts(texts: pa.Array) -> Columns:
        spans_by_row = [[] for _ in range(len(texts))]
        for row, span in _find_base_spans(texts):
            spans_by_row[row].append(span)
        if formats and formats.automata:
            for row, span in _find_learned_spans(texts, formats, min_score):
                spans_by_row[row].append(span)
        return [[list(_sort_and_deduplicate_spans(spans)) for spans in spans_by_row]]

    secrets = make_text_udf(scan_texts, _SPANS_SCHEMA)("row.text")["secrets"]
    return unpack_rows(documents.select(F.struct("*").alias("row")), secrets=secrets)


def _sample_by_format(credentials: DataFrame, size: int) -> DataFrame:
    """Sample up to `size` secrets per format, taking those with the lowest hashes.

    The first pass ranks within salted buckets, so that a frequent format does not skew one task.
    """
    secret_hash = F.xxhash64("secret")
    salt = F.pmod(secret_hash, F.lit(get_parallelism(credentials.sparkSession)))
    for partition_cols in (["format", salt], ["format"]):
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(secret_hash, "secret")
        )
        credentials = (
            credentials.withColumn("nth", rank).where(F.col("nth") <= size).drop("nth")
        )
    return credentials


def _find_base_spans(texts: pa.Array) -> Iterator[tuple[int, Span]]:
    for kind, pattern, min_length in BASE_RULES:
        regex = re.compile(pattern, re.ASCII)
        # Prefilter with Arrow's regex engine, which is much faster but gives no code point offsets.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            for match in regex.finditer(texts[row].as_py()):
                start, stop = match.span(regex.groups)
                if stop - start >= min_length:
                    yield row, (kind, start, stop, None, None, match.start())


def _find_learned_spans(
    texts: pa.Array, formats: SecretFormats, min_score: float
) -> Iterator[tuple[int, Span]]:
    runs = Words.of(texts, _KEY_BYTES)
    long_runs = np.flatnonzero(runs.ends - runs.starts >= formats.shortest)
    rows = np.searchsorted(runs.bounds, long_runs, "right") - 1
    find_keys_cached = cache(lambda run: _find_keys(run, formats, min_score))
    byte_pos = char_pos = 0
    for row, start, end in zip(
        rows.tolist(), runs.starts[long_runs].tolist(), runs.ends[long_runs].tolist()
    ):
        for rel_start, rel_stop, score, name in find_keys_cached(runs.data[start:end]):
            if byte_pos < runs.offsets[row]:
                byte_pos, char_pos = runs.offsets[row], 0
            byte_pos, char_pos = start, char_pos + len(
                runs.data[byte_pos:start].decode()
            )
            key_start = char_pos + rel_start
            yield row, (
                LEARNED_KIND,
                key_start,
                char_pos + rel_stop,
                name,
                round(score, 3),
                key_start,
            )


def _find_keys(
    run: bytes, formats: SecretFormats, min_score: float
) -> list[tuple[int, int, float, str]]:
    """Return (start, stop, score, format) for each key in a run of key characters.

    When dotted keys overlap, prefer the one with the most dots, then the highest score.
    """
    candidates = [
        (run.count(b".", start, stop), *best, start, stop)
        for start, stop in _iter_candidate_spans(run, formats.most_dots)
        if stop - start >= formats.shortest
        and (best := formats.best(run[start:stop], min_score))
    ]
    keys, is_covered = [], np.zeros(len(run), bool)
    for num_dots, score, name, start, stop in sorted(candidates, reverse=True):
        if not num_dots or not is_covered[start:stop].any():
            keys.append((start, stop, score, name))
            is_covered[start:stop] = True
    return keys


def _iter_candidate_spans(run: bytes, max_dots: int) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) for each dot-separated segment and each sequence of adjacent segments."""
    starts, stop = deque(maxlen=max_dots + 1), -1
    for segment in run.split(b"."):
        # In `name=value`, only the value is a candidate; trailing `=` signs are padding.
        if name_length := segment.rstrip(b"=").rfind(b"=") + 1:
            starts.clear()
        starts.append(stop + 1 + name_length if segment else None)
        stop += 1 + len(segment)
        if segment:
            yield from ((start, stop) for start in starts if start is not None)


def _sort_and_deduplicate_spans(spans: list[Span]) -> Iterator[Span]:
    """Yield spans sorted by start, dropping learned spans contained in an earlier span."""
    max_stop = 0
    for span in sorted(spans, key=lambda span: span[1]):
        kind, _, stop, *_ = span
        if kind != LEARNED_KIND or stop > max_stop:
            yield span
        max_stop = max(max_stop, stop)


def _corpus_transition_probs(documents: DataFrame) -> np.ndarray:
    """Estimate transition probabilities between character codes over the whole corpus."""
    num_codes = END_CODE + 1

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_codes * num_codes, np.int64)
        for batch in batches:
            for chunk in iter_text_slices(batch["text"]):
                texts = batch["text"][chunk].drop_null().cast(pa.binary()).to_pylist()
                codes = np.frombuffer(
                    b" ".join([b"", *texts, b""]).translate(BYTE_TO_CODE), np.uint8
                )
                counts += np.bincount(
                    codes[:-1] * np.int16(num_codes) + codes[1:], None, len(counts)
                )
        bigrams = np.flatnonzero(counts)
        yield pa.record_batch({"pair": bigrams, "count": counts[bigrams]})

    counts = np.full(num_codes * num_codes, 0.5)
    partial_counts = documents.select("text").mapInArrow(
        count_bigrams, "pair bigint, count bigint"
    )
    for bigram, count in partial_counts.groupBy("pair").sum("count").collect():
        counts[bigram] += count
    counts = counts.reshape(num_codes, num_codes)
    return counts / counts.sum(axis=1, keepdims=True)


def _char_class_transition_probs() -> np.ndarray:
    """Return transition probabilities that are uniform within a class and favour staying in it."""
    class_probs = np.full((END_CODE + 1, END_CODE), 1 / len(CHAR_CLASSES))
    is_same_class = CODE_TO_CLASS[:, None] == CODE_TO_CLASS
    other_class_prob = (1 - _SAME_CLASS_CHANCE) / (len(CHAR_CLASSES) - 1)
    class_probs[:END_CODE] = np.where(
        is_same_class, _SAME_CLASS_CHANCE, other_class_prob
    )
    probs = (1 - _END_CHANCE) * class_probs / np.bincount(CODE_TO_CLASS)[CODE_TO_CLASS]
    return np.column_stack([probs, np.full(END_CODE + 1, _END_CHANCE)])


def _base64_transition_probs() -> np.ndarray:
    """Return uniform transition probabilities covering both base64 alphabets."""
    return np.tile(
        [_ENCODED_CHANCE] * END_CODE + [_ENCODED_END_CHANCE], (END_CODE + 1, 1)
    )
