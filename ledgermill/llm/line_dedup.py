"""Deduplicate repeated line sequences using only built-in Spark expressions.

Every sliding window of consecutive lines (three by default) is hashed. One aggregation finds each
hash's first occurrence in the corpus, and those positions are joined back to their documents. All
other windows are duplicates. The window hash is never a join key, which avoids skew: a window
shared by a third of all documents costs only one row per task.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.llm.rows import MAX_ID, document_key, pack_rows, settle, unpack_rows

_TRIM_CHARS = " \t\v\f\r"


def remove_repeated_lines(documents: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove the lines covered by any window of `window_lines` lines that occurred earlier.

    Occurrences are ordered by `doc_id`, then by position in the document, and windows are computed
    on the original input. Text is split on line feeds, and lines are trimmed for comparison. Blank
    lines do not count towards the window size, but are removed if inside a duplicate window.

    Each input row is returned with the remaining `text`, its original `n_lines`, and `n_removed`,
    replacing any input columns with those names. Null and empty texts are unchanged and have zero
    lines; other texts are processed in full. Null IDs sort last, and different texts with the same
    ID are ordered by hash. Rows with the same ID and text count as one document and get the same
    result. Empty input produces empty output.
    """
    if window_lines < 1:
        raise ValueError("window_lines must be positive")

    def get_window_starts(values: Column) -> Column:
        return _index_range(F.size(values) - window_lines + 1)

    def hash_windows(line_hashes: Column) -> Column:
        starts = get_window_starts(line_hashes)
        return F.transform(
            starts, lambda i: F.xxhash64(F.slice(line_hashes, i + 1, window_lines))
        )

    nonblank_lines = F.filter(
        F.transform(_split_lines(F.col("text")), _trim_line), lambda line: line != ""
    )
    hashes = _evaluate_once(
        F.transform(nonblank_lines, lambda line: F.xxhash64(line)), hash_windows
    )
    windows = documents.select(
        F.coalesce("doc_id", F.lit(MAX_ID)).alias("id"),
        document_key(),
        hashes.alias("hashes"),
    ).select("id", "doc", F.posexplode_outer("hashes").alias("start", "window"))
    first_occurrences = settle(
        windows.where(F.col("window").isNotNull())
        .groupBy("window")
        .agg(F.min(F.struct("id", "doc", "start")).alias("first"))
        .groupBy("first.doc")
        .agg(F.collect_list("first.start").alias("first_starts"))
    )

    def get_duplicate_positions(nonblank_positions: Column) -> Column:
        duplicate_starts = F.array_except(
            get_window_starts(nonblank_positions), F.coalesce("first_starts", F.array())
        )
        return F.flatten(
            F.transform(
                duplicate_starts,
                lambda i: F.sequence(
                    nonblank_positions[i], nonblank_positions[i + window_lines - 1]
                ),
            )
        )

    def deduplicate_lines(lines: Column) -> Column:
        positions = _index_range(F.size(lines))
        nonblank_positions = F.filter(
            positions, lambda position: _trim_line(lines[position]) != ""
        )
        retained_positions = F.array_except(
            positions, _evaluate_once(nonblank_positions, get_duplicate_positions)
        )
        return F.struct(
            F.size(lines).alias("n_lines"),
            F.transform(retained_positions, lambda position: lines[position]).alias(
                "kept"
            ),
        )

    text = F.col("row.text")
    n_lines = F.col("result.n_lines")
    retained_lines = F.col("result.kept")
    joined_docs = pack_rows(documents).join(first_occurrences, "doc", "left")
    return unpack_rows(
        joined_docs.withColumn(
            "result", _evaluate_once(_split_lines(text), deduplicate_lines)
        ),
        text=F.when(text.isNotNull(), F.array_join(retained_lines, "\n")),
        n_lines=n_lines.cast("bigint"),
        n_removed=(n_lines - F.size(retained_lines)).cast("bigint"),
    )


def _split_lines(text: Column) -> Column:
    return F.when(text != "", F.split(text, "\n")).otherwise(F.array())


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_TRIM_CHARS))


def _index_range(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once rather than per array element in `func`."""
    return F.transform(F.array(value), func)[0]
