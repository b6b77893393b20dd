"""Format conversations as training windows that fit a token budget.

Prefix sums of per-turn token counts give the longest span of whole turns that fits. The next window
repeats the system turn and some recent history as context. Only its new assistant turns are loss
targets, so each response is trained on once.

Turns are numbered by a distributed scan and packed in sections with a fixed turn count. Each
section also receives the system turn and the turns just before it, so no task needs an entire
conversation. Turns are shuffled once, unless their conversation is too large for a single task.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.llm.arrays import lengths_to_offsets
from ledgermill.llm.batches import (
    Columns,
    ddl_to_arrow_schema,
    per_group,
    map_partition_groups,
)
from ledgermill.llm.chat_template import BOS_TOKEN, parse_turns, render_turn, unescape
from ledgermill.operators.ordering import OrderedGroups
from ledgermill.operators.partitioning import repartition_by_hash

SECTION_TURNS = 1024

_WINDOW_SCHEMA = (
    "conv_id bigint, first_turn bigint, n_repeated int, n_new int, n_tokens bigint, "
    "over_budget boolean, text string, loss_spans array<struct<start: int, stop: int>>"
)
_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_windows bigint"
)


def format_windows(
    turns: DataFrame,
    count_tokens: Callable[[str], int],
    budget: int = 2048,
    history_tokens: int = 512,
    history_turns: int = 4,
    learn_end: bool = False,
) -> DataFrame:
    """Build training windows from rows of `conv_id`, `turn`, `role` and `text`.

    A window's `text` has `n_repeated` context turns, then `n_new` turns starting at the zero-based
    index `first_turn`. The context is the latest system turn plus as many preceding turns as
    `history_turns`, `history_tokens` and `budget` allow. `loss_spans` holds the code point offsets
    of the new assistant texts, including their end markers if `learn_end` is set.

    Turns are never truncated: one that does not fit gets a window flagged `over_budget`. Null texts
    and roles become empty strings, and null IDs form one conversation. Null turn numbers sort last,
    ties are broken by role and text, and duplicate rows are kept as separate turns. Other columns
    are ignored, and empty input produces empty output.
    """
    if budget < 1 or history_tokens < 0 or not 0 <= history_turns <= SECTION_TURNS:
        raise ValueError(
            f"need a positive budget, and a history of 0 to {SECTION_TURNS} turns"
        )
    filled_cols = [F.ifnull(name, F.lit("")).alias(name) for name in ("role", "text")]
    turns = turns.select(
        "conv_id", F.col("turn").isNull().alias("unnumbered"), "turn", *filled_cols
    )
    order_cols = ["unnumbered", "turn", "role", "text"]
    scanned = (
        OrderedGroups.of(turns, ["conv_id"], order_cols, sized_by=turns)
        .running_sum("number", F.lit(1))
        .running_max("system", F.when(F.col("role") == "system", F.struct(*order_cols)))
    )
    sections = _assign_sections(scanned.whole, history_turns)
    if scanned.sliced is not None:
        sections = sections.union(
            repartition_by_hash(
                _assign_sections(scanned.sliced, history_turns), "section"
            )
        )
    packer = _WindowPacker(
        count_tokens, budget, history_tokens, history_turns, learn_end
    )
    return map_partition_groups(
        sections, "section", per_group("section", packer.pack), _WINDOW_SCHEMA
    )


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute digests of each conversation's windows for validation against the source.

    `turns_sha256` covers the role and text of each new turn, each followed by a line feed.
    `loss_chars` and `loss_sha256` cover the unescaped text in the loss spans. Hashing is
    sequential, so each conversation streams through a single task, one window at a time.
    """
    schema = ddl_to_arrow_schema(_DIGEST_SCHEMA)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        conversations = groupby(rows, itemgetter("conv_id"))
        digests = (
            (conv_id, *_digest_windows(conv_windows))
            for conv_id, conv_windows in conversations
        )
        for chunk in batched(digests, 1000):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)

    projected = windows.select(
        "conv_id", "first_turn", "n_repeated", "text", "loss_spans"
    )
    sorted_windows = projected.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return sorted_windows.mapInArrow(digest_partition, _DIGEST_SCHEMA)


def _assign_sections(numbered_turns: DataFrame, history_turns: int) -> DataFrame:
    """Assign turns to sections, copying each section's last `history_turns` turns into the next."""
    section_idx = F.expr(f"(number - 1) div {SECTION_TURNS}")
    last_section_idx = F.expr(f"(number - 1 + {history_turns}) div {SECTION_TURNS}")
    is_section_start = (F.col("number") - 1) % SECTION_TURNS == 0
    return numbered_turns.withColumn(
        "nth", F.explode(F.sequence(section_idx, last_section_idx))
    ).select(
        F.xxhash64("conv_id", "nth").alias("section"),
        "conv_id",
        (F.col("number") - 1).alias("position"),
        (F.col("nth") == section_idx).alias("is_new"),
        "role",
        "text",
        F.when(is_section_start, F.col("system.text")).alias("system_text"),
    )


@dataclass(frozen=True)
class _WindowPacker:
    count_tokens: Callable[[str], int]
    budget: int
    history_tokens: int
    history_turns: int
    learn_end: bool

    def pack(self, section: pa.RecordBatch) -> Columns:
        """Pack one section's turns into windows."""
        windows = list(
            self._windows(sorted(section.to_pylist(), key=itemgetter("position")))
        )
        return [[window[col_idx] for window in windows] for col_idx in range(8)]

    def _windows(self, turns: list[dict]) -> Iterator[tuple]:
        rendered = [render_turn(turn["role"], turn["text"]) for turn in turns]
        token_offsets = lengths_to_offsets(
            [self.count_tokens("".join(parts)) for parts in rendered]
        )
        roles = [turn["role"] for turn in turns]
        first_new = sum(not turn["is_new"] for turn in turns)
        system_text = (
            turns[first_new]["system_text"] if first_new < len(turns) else None
        )
        while first_new < len(turns):
            repeat_system = system_text is not None and roles[first_new] != "system"
            text = "".join(
                [
                    BOS_TOKEN,
                    *(render_turn("system", system_text) if repeat_system else ()),
                ]
            )
            prefix_tokens = self.count_tokens(text)
            start, stop = self._span(
                token_offsets, roles, first_new, self.budget - prefix_tokens
            )
            loss_spans = []
            for i in range(start, stop):
                opening, body, closing = rendered[i]
                if i >= first_new and roles[i] == "assistant":
                    loss_start = len(text) + len(opening)
                    loss_spans.append(
                        (
                            loss_start,
                            loss_start + len(body) + len(closing) * self.learn_end,
                        )
                    )
                system_text = turns[i]["text"] if roles[i] == "system" else system_text
                text += opening + body + closing
            n_tokens = int(prefix_tokens + token_offsets[stop] - token_offsets[start])
            window_key = turns[first_new]["conv_id"], turns[first_new]["position"]
            stats = (
                repeat_system + first_new - start,
                stop - first_new,
                n_tokens,
                n_tokens > self.budget,
            )
            yield *window_key, *stats, text, loss_spans
            first_new = stop

    def _span(
        self,
        token_offsets: np.ndarray,
        roles: list[str],
        first_new: int,
        max_tokens: int,
    ) -> tuple[int, int]:
        """Return a window's `(start, stop)` turn range, including history before `first_new`."""
        history_budget = max(
            min(
                self.history_tokens,
                max_tokens - token_offsets[first_new + 1] + token_offsets[first_new],
            ),
            0,
        )
        start = int(
            np.searchsorted(token_offsets, token_offsets[first_new] - history_budget)
        )
        start = max(start, first_new - self.history_turns)
        # History starts after the latest system turn, which is included separately.
        if system_indices := _find_role_indices(roles, "system", start, first_new + 1):
            start = min(system_indices[-1] + 1, first_new)
        stop = max(
            int(
                np.searchsorted(
                    token_offsets, token_offsets[start] + max_tokens, "right"
                )
            )
            - 1,
            first_new + 1,
        )
        if stop < len(roles):
            # End on an assistant turn if possible, to keep each prompt with its response.
            stop = (
                max(
                    _find_role_indices(roles, "assistant", first_new, stop),
                    default=stop - 1,
                )
                + 1
            )
        return start, stop


def _find_role_indices(roles: list[str], role: str, start: int, stop: int) -> list[int]:
    return [i for i in range(start, stop) if roles[i] == role]


def _digest_windows(windows: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for window in windows:
        for role, text in islice(
            parse_turns(window["text"]), window["n_repeated"], None
        ):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["stop"]])
            loss_hash.update(target.encode())
            loss_chars += len(target)
        formatted_chars = formatted_chars + len(window["text"])
        n_windows = n_windows + 1
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_windows,
    )
