"""Remove long duplicated passages using seed-and-extend matching.

1. *Seed.* Each window of `min_words` words selects its lowest-hash n-gram of `anchor_words` words
   as its anchor (winnowing: Schleimer, Wilkerson and Aiken, 2003). Identical windows select the
   same anchor, and adjacent ones usually do, so a few seeds represent all windows.
2. *Join.* Seeds with a unique anchor are dropped, which removes most of them.
3. *Extend.* The remaining seeds are grouped by anchor, along with their flanking words. Matches are
   extended word by word in both directions, and kept if they reach `min_words`.
4. *Merge.* Overlapping matches within a document are merged into maximal repeats.

To avoid skew, the seeds of a hot anchor are never grouped. They are expanded to their full windows
first and joined afterwards. That produces more rows, but only needs a count, which Spark aggregates
map-side.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    offsets_to_row_indices,
    ranges,
    run_offsets,
    to_list_array,
)
from ledgermill.llm.batches import Columns, map_groups, map_text_batches, make_text_udf
from ledgermill.llm.rows import document_key, pack_rows, settle, unpack_rows
from ledgermill.llm.words import Words, ngram_hashes
from ledgermill.operators.joins import lookup_join
from ledgermill.operators.partitioning import get_parallelism

# Bounds on the default skew threshold: smaller groups are harmless, larger use too much memory.
SMALLEST_CROWD, LARGEST_CROWD = 1000, 100_000

_SEED_SCHEMA = "anchor bigint, doc bigint, position int"
_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, repeats array<struct<start: int, stop: int>>"


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 35,
    anchor_words: int = 12,
    crowd: int | None = None,
) -> DataFrame:
    """Remove every occurrence of each duplicated passage of at least `min_words` words.

    Words are split on ASCII whitespace and compared by hash, without normalization. Occurrences may
    overlap or be in the same document, and are all detected on the original input. `anchor_words`
    and `crowd` affect only performance. `crowd` is the skew threshold: the maximum number of seeds
    per anchor to group in one task. It defaults to half the average number of seeds per task.

    Each input row is returned with the cleaned `text`, its original `n_words`, `n_removed`, and the
    word offsets of its maximal `repeats`; these replace input columns of the same names. A null
    text stays null and has no words. `doc_id` may be null or non-unique; all passages of a
    duplicate row count as repeated. Texts are never truncated. Empty input produces empty output.
    """
    if not 0 < anchor_words < min_words:
        raise ValueError("anchor_words must be positive and less than min_words")
    winnower = _Winnower(min_words, anchor_words)

    seeds = settle(
        map_text_batches(
            documents.select(document_key(), "text"), winnower.seeds, _SEED_SCHEMA
        )
    )
    if crowd is None:
        half_task_size = seeds.count() // (2 * get_parallelism(documents.sparkSession))
        crowd = min(max(half_task_size, SMALLEST_CROWD), LARGEST_CROWD)
    is_skewed = F.col("count") > crowd
    position = F.col("position")
    repeated_seeds = settle(
        _filter_repeated_anchors(seeds)
        .groupBy("doc")
        .agg(
            F.collect_set(F.when(~is_skewed, position)).alias("sparse"),
            F.collect_set(F.when(is_skewed, position)).alias("crowded"),
        )
    )

    # The three joins reuse one shuffle of the rows, as long as none of them lets Spark prune `row`.
    rows = pack_rows(documents)

    def join_seed_positions(column: str) -> DataFrame:
        positions = repeated_seeds.select(
            "doc", F.col(column).alias("positions")
        ).where(F.size(column) > 0)
        return rows.join(positions, "doc").select(
            "doc", "row.text", "positions", F.hash("row").alias("row_check")
        )

    flanked = map_text_batches(
        join_seed_positions("sparse"),
        winnower.flanked,
        f"{_SEED_SCHEMA}, flanks binary",
    )
    extended = map_groups(
        flanked, "anchor", winnower.extend, "doc bigint, start int, stop int"
    )
    windows = _filter_repeated_anchors(
        map_text_batches(join_seed_positions("crowded"), winnower.windows, _SEED_SCHEMA)
    )
    matches = (
        extended.union(windows.select("doc", position, position + min_words))
        .groupBy("doc")
        .agg(F.collect_set(F.struct("start", "stop")).alias("matches"))
    )
    cleaned = make_text_udf(_remove_matches, _RESULT_SCHEMA)(
        "row.text", "matches.start", "matches.stop"
    )
    results = {
        name: F.col("cut")[name] for name in ("text", "n_words", "n_removed", "repeats")
    }
    return unpack_rows(
        rows.join(matches, "doc", "left").withColumn("cut", cleaned), **results
    )


def _filter_repeated_anchors(seeds: DataFrame) -> DataFrame:
    """Keep seeds whose anchor occurs more than once, and add the anchor's `count`."""
    return lookup_join(
        seeds, seeds.groupBy("anchor").count().where("count > 1"), ["anchor"], "inner"
    )


@dataclass(frozen=True)
class _Seeds:
    """Seeds for a batch of texts. Positions are batch-wide word offsets into `hashes`."""

    hashes: np.ndarray
    anchor: np.ndarray
    doc: np.ndarray
    text_start: np.ndarray
    place: np.ndarray
    first_window: np.ndarray
    window_count: np.ndarray


@dataclass(frozen=True)
class _Winnower:
    min_words: int
    anchor_words: int

    @property
    def reach(self) -> int:
        """The number of words a match must extend beyond its anchor, left and right combined."""
        return self.min_words - self.anchor_words

    def seeds(self, batch: pa.RecordBatch) -> Columns:
        """Return the anchor hash, document key and word position of every seed."""
        seeds = self._winnow(batch)
        return seeds.anchor, seeds.doc, seeds.place - seeds.text_start

    def flanked(self, batch: pa.RecordBatch) -> Columns:
        """Return seeds with their windows' flanking words, ordered outwards and zero-padded."""
        seeds, reach = self._winnow(batch), self.reach
        codes = np.pad(np.maximum(seeds.hashes.astype(np.uint32), 1), reach)
        preceding = sliding_window_view(codes, reach)
        left = preceding[seeds.place, ::-1]
        right = preceding[seeds.place + self.min_words]
        left_length = seeds.place - seeds.first_window
        right_length = reach - left_length + seeds.window_count - 1
        left[np.arange(reach) >= left_length[:, None]] = 0
        right[np.arange(reach) >= right_length[:, None]] = 0
        flanks = pa.py_buffer(np.hstack([left, right]).tobytes())
        column = pa.Array.from_buffers(pa.binary(8 * reach), len(left), [None, flanks])
        return seeds.anchor, seeds.doc, seeds.place - seeds.text_start, column

    def windows(self, batch: pa.RecordBatch) -> Columns:
        """Expand each seed to one row per window, using the window hash as the new anchor."""
        seeds = self._winnow(batch)
        repeat_per_window = partial(np.repeat, repeats=seeds.window_count)
        positions = ranges(seeds.first_window, seeds.window_count)
        anchors = ngram_hashes(seeds.hashes, self.min_words)[positions].view(np.int64)
        return (
            anchors,
            repeat_per_window(seeds.doc),
            positions - repeat_per_window(seeds.text_start),
        )

    def extend(self, batch: pa.RecordBatch) -> Columns:
        """Return the word span around each seed that is covered by matches reaching `min_words`.

        Avoids all-pairs comparison. Each step to the left splits the seeds that still match into
        smaller groups. Groups stay sorted by right flank, so a seed's longest match to the right
        is always with an adjacent seed.
        """
        num_seeds, reach = batch.num_rows, self.reach
        flanks = batch["flanks"].cast(pa.binary(8 * reach))
        codes = np.frombuffer(flanks.buffers()[1], np.uint32).reshape(-1, 2, reach)
        left, right = codes[flanks.offset :][:num_seeds].transpose(1, 0, 2).copy()
        max_left = np.full(num_seeds, -1)
        max_right = np.zeros(num_seeds, np.int64)

        active = np.argsort(right.view(f"S{4 * reach}").ravel())
        group_ids = offsets_to_row_indices(run_offsets(batch["anchor"].to_numpy()))[
            active
        ]
        for left_length in range(reach + 1):
            if left_length:
                word = left[active, left_length - 1]
                active = active[word > 0]
                group_ids = (group_ids << 32 | word)[word > 0]
            order = np.argsort(group_ids, kind="stable")
            bounds = run_offsets(group_ids[order])
            has_match = np.repeat(np.diff(bounds) > 1, np.diff(bounds))
            active = active[order][has_match]
            group_ids = offsets_to_row_indices(bounds)[has_match]
            if not len(active):
                break
            right_lengths = _longest_common_prefix(right[active], group_ids)
            is_long_enough = left_length + right_lengths >= reach
            accepted = active[is_long_enough]
            max_left[accepted] = left_length
            max_right[accepted] = np.maximum(
                max_right[accepted], right_lengths[is_long_enough]
            )

        position = batch["position"].to_numpy()
        matched = max_left >= 0
        start = position - max_left
        stop = position + self.anchor_words + max_right
        return batch["doc"].to_numpy()[matched], start[matched], stop[matched]

    def _winnow(self, batch: pa.RecordBatch) -> _Seeds:
        """Select seeds by winnowing, restricted to `positions` if the batch has that column."""
        words = Words.of(batch["text"])
        hashes = words.hashes()
        anchors = ngram_hashes(hashes, self.anchor_words)
        # The low 32 bits hold the position, so the minimum is the leftmost lowest-hash anchor.
        window_min = anchors >> 32 << 32 | np.arange(len(anchors), dtype=np.uint64)
        width = 1
        while width <= self.reach:
            step = min(width, self.reach + 1 - width)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            width = width + step

        windows = ranges(
            words.bounds[:-1], np.maximum(words.counts - self.min_words + 1, 0)
        )
        anchor_positions = window_min[windows].view(np.int64) & 0xFFFFFFFF
        runs = run_offsets(anchor_positions)
        run_starts, run_lengths = runs[:-1], np.diff(runs)
        if "positions" in batch.schema.names:
            positions, bounds = from_list_array(batch["positions"])
            selected = np.searchsorted(
                anchor_positions[run_starts],
                positions + words.bounds[offsets_to_row_indices(bounds)],
            )
            run_starts = run_starts[selected]
            run_lengths = run_lengths[selected]
        seed_pos = anchor_positions[run_starts]
        row_idx = np.searchsorted(words.bounds, seed_pos, "right") - 1
        anchor = anchors[seed_pos].view(np.int64)
        doc = batch["doc"].to_numpy()[row_idx]
        return _Seeds(
            hashes,
            anchor,
            doc,
            words.bounds[row_idx],
            seed_pos,
            windows[run_starts],
            run_lengths,
        )


def _longest_common_prefix(flanks: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return each flank's longest common prefix, in words, with an adjacent flank in its group."""
    mismatches = np.ones((len(flanks) + 1, flanks.shape[1] + 1), bool)
    mismatches[1:-1, :-1] = (flanks[1:] != flanks[:-1]) | (flanks[1:] == 0)
    mismatches[1:-1, 0] |= group_ids[1:] != group_ids[:-1]
    prefix_lengths = mismatches.argmax(axis=1)
    return np.maximum(prefix_lengths[:-1], prefix_lengths[1:])


def _remove_matches(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> Columns:
    """Merge each text's overlapping matches and remove them, including trailing whitespace."""
    words = Words.of(texts)
    (start, bounds), (stop, _) = from_list_array(starts), from_list_array(stops)
    row_idx = offsets_to_row_indices(bounds)
    start, stop = np.sort(start + words.bounds[row_idx]), np.sort(
        stop + words.bounds[row_idx]
    )
    is_boundary = np.ones(len(start) + 1, bool)
    is_boundary[1:-1] = start[1:] >= stop[:-1]
    row_idx, start, stop = (
        row_idx[is_boundary[:-1]],
        start[is_boundary[:-1]],
        stop[is_boundary[1:]],
    )

    text_ends = words.offsets[1:] - 1
    match_ends = np.minimum(
        np.append(words.starts, len(words.data))[stop], text_ends[row_idx]
    )
    segment_starts = np.sort(np.concatenate([words.offsets[:-1], match_ends]))
    segment_ends = np.sort(np.concatenate([words.starts[start], text_ends]))
    segments = [
        words.data[low:high]
        for low, high in zip(segment_starts.tolist(), segment_ends.tolist())
    ]
    repeat_counts = np.bincount(row_idx, minlength=len(texts))
    segments_by_row = to_list_array(
        pa.array(segments, pa.string()), lengths_to_offsets(repeat_counts + 1)
    )

    offsets = [
        (endpoint - words.bounds[row_idx]).astype(np.int32)
        for endpoint in (start, stop)
    ]
    return (
        pc.if_else(texts.is_valid(), pc.binary_join(segments_by_row, ""), None),
        words.counts,
        np.bincount(row_idx, stop - start, len(texts)).astype(np.int64),
        to_list_array(
            pa.StructArray.from_arrays(offsets, ["start", "stop"]),
            lengths_to_offsets(repeat_counts),
        ),
    )
