r"""A chat template that prevents special token injection and round-trips losslessly.

    <s>[SYS]Be brief.[/SYS][INST]What is <\/s>?[/INST][OUT]An end marker.</s>

Special tokens in the text are escaped with a backslash after their first character, and backslashes
are doubled. Roles other than system, user and assistant are named explicitly:
`[ROLE]tool[SAYS]42[/ROLE]`.
"""

import base64
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import tiktoken

BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[OUT]", "</s>"),
}
ROLE = "[ROLE]"
SAYS = "[SAYS]"
END_ROLE = "[/ROLE]"
SPECIAL_TOKENS = (
    BOS_TOKEN,
    ROLE,
    SAYS,
    END_ROLE,
    *(m for pair in ROLE_MARKERS.values() for m in pair),
)

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern applied before byte-level BPE merges.
BPE_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPECIAL_TOKEN_RE = re.compile(f"({'|'.join(map(re.escape, SPECIAL_TOKENS))})")
_ESCAPE_RE = re.compile(r"\\(.)", re.DOTALL)
_OPENING_MARKER_TO_ROLE = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}
# BPE merging is quadratic in word length, so split long texts into chunks, at spaces if possible.
_TEXT_CHUNK_RE = re.compile(r".{1,4000}(?= \S|\Z)|.{1,4000}", re.DOTALL)


def escape(text: str) -> str:
    """Escape backslashes and special tokens in `text`."""
    return _SPECIAL_TOKEN_RE.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    """Reverse `escape` to restore the original text."""
    return _ESCAPE_RE.sub(r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's opening marker, escaped text and closing marker."""
    opening, closing = ROLE_MARKERS.get(role) or (
        f"{ROLE}{escape(role)}{SAYS}",
        END_ROLE,
    )
    return opening, escape(text), closing


def parse_turns(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn in a formatted window."""
    _, *parts = _SPECIAL_TOKEN_RE.split(formatted_text)
    previous_content = ""
    for marker, content in zip(parts[::2], map(unescape, parts[1::2])):
        if marker == SAYS or marker in _OPENING_MARKER_TO_ROLE:
            yield _OPENING_MARKER_TO_ROLE.get(marker, previous_content), content
        previous_content = content


def make_bpe_token_counter(ranks_file: str | None = None) -> Callable[[str], int]:
    """Build a token counter from a tiktoken rank file. Each special token counts as one token.

    The file is read on the driver, so executors do not need a copy. Defaults to
    `DEFAULT_VOCABULARY` in `TOKENIZER_DIR`.
    """
    path = Path(ranks_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "", pat_str=BPE_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def count_tokens(formatted_text: str) -> int:
        texts = _SPECIAL_TOKEN_RE.split(formatted_text)[::2]
        chunks = (chunk for text in texts for chunk in _TEXT_CHUNK_RE.findall(text))
        return (
            len(texts)
            - 1
            + sum(len(encoding.encode_ordinary(chunk)) for chunk in chunks)
        )

    return count_tokens
