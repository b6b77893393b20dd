"""Tokenize a text column into word offsets and 64-bit hashes, with no Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgermill.llm.arrays import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIERS,
    lengths_to_offsets,
    ranges,
    mix64,
)

# Lookup tables for `bytes.translate` that flag which UTF-8 bytes can be part of a word.
NON_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_IDEOGRAPH_OR_WIDE_PUNCTUATION = r"(\p{Han})|[^\x00-\x7F\p{L}\p{M}\p{N}]"


@dataclass(frozen=True)
class Words:
    """Tokenized texts in a shared buffer, where word j is `data[starts[j]:ends[j]]`.

    Text i spans words `bounds[i]:bounds[i + 1]` and bytes `offsets[i]:offsets[i + 1]`. Its last
    byte is a space that separates it from the next text.
    """

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NON_WHITESPACE) -> "Words":
        """Tokenize each text into maximal runs of `word_bytes`. Null texts yield no words."""
        delimited = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        offsets = lengths_to_offsets(pc.binary_length(delimited).to_numpy())
        # Pad the buffer so an 8-byte read at the start of any word stays in bounds.
        data = b"".join([(delimited.buffers()[2] or b"")[: offsets[-1]], b" " * 8])
        is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
        starts, ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @classmethod
    def normalized(cls, texts: pa.Array) -> "Words":
        """Tokenize with case folding and punctuation removed. Each Chinese character is a word."""
        segmented = pc.replace_substring_regex(
            texts, _IDEOGRAPH_OR_WIDE_PUNCTUATION, r" \1 "
        )
        return cls.of(
            pc.replace_substring(pc.utf8_lower(segmented), "ß", "ss"),
            LETTERS_AND_DIGITS,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Hash all bytes of each word, reading them in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = (self.ends - self.starts).view(np.uint64)
        head_chunks = uint64_view[self.starts] << (64 - 8 * np.minimum(lengths, 8))
        hashes = mix64(head_chunks + lengths * GOLDEN_GAMMA)

        long_word_idx = np.flatnonzero(lengths > 8)
        num_tail_chunks = (lengths[long_word_idx].view(np.int64) - 1) // 8
        word_idx = np.repeat(long_word_idx, num_tail_chunks)
        chunk_idx = ranges(1, num_tail_chunks)
        tail_chunks = uint64_view[
            np.minimum(self.starts[word_idx] + 8 * chunk_idx, self.ends[word_idx] - 8)
        ]
        np.add.at(
            hashes,
            word_idx,
            mix64(tail_chunks + chunk_idx.view(np.uint64) * MIX_MULTIPLIERS[0]),
        )
        return hashes


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every complete window of `ngram_size` consecutive words."""
    window_size = 1
    while window_size < ngram_size:
        step = min(window_size, ngram_size - window_size)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        window_size += step
    return hashes
