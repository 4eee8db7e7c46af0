"""Vectorized word tokenization that avoids creating a Python object per word."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from meterhouse.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    get_bytes_and_offsets,
    concat_ranges,
    mix64,
    segment_sums,
)


def _byte_mask_excluding(*separators: Iterable[int]) -> np.ndarray:
    return ~np.isin(np.arange(256), [byte for group in separators for byte in group])


# Masks of word bytes: either digits, letters and all non-ASCII, or everything except whitespace.
ALPHANUMERIC_MASK = _byte_mask_excluding(
    range(0x30), range(0x3A, 0x41), range(0x5B, 0x61), range(0x7B, 0x80)
)
NON_WHITESPACE_MASK = _byte_mask_excluding(b" \t\n\v\f\r")
LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored as offsets into ``data``, an ASCII-lowercased UTF-8 buffer.

    Text ``i`` covers word indices ``edges[i]:edges[i + 1]`` and starts at byte offset
    ``origins[i]``. Each text is followed by a space.
    """

    data: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_byte_mask: np.ndarray) -> "Words":
        """Tokenize into maximal runs of bytes in ``word_byte_mask``. A null text has no words."""
        raw_bytes, text_offsets = get_bytes_and_offsets(texts)
        delimited_bytes = np.insert(
            LOWERCASE_TABLE.take(raw_bytes), text_offsets[1:], ord(" ")
        )
        data = np.concatenate((delimited_bytes, np.full(8, ord(" "), np.uint8)))
        text_starts = text_offsets + np.arange(len(text_offsets))
        boundaries = np.flatnonzero(np.diff(word_byte_mask.take(data), prepend=False))
        word_starts = boundaries[::2].copy()
        return cls(
            data,
            text_starts,
            word_starts,
            boundaries[1::2] - word_starts,
            np.searchsorted(word_starts, text_starts),
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.edges)

    def heads(self) -> np.ndarray:
        """Return each word's prefix of up to eight bytes as a little-endian integer."""
        return self._load(self.starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = mix64(self.heads()) + self.lengths.astype(np.uint64)
        long_word_indices = np.flatnonzero(self.lengths > 8)
        chunk_counts = (self.lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, chunk_counts)
        tail_chunks = self._load(
            self.starts[word_indices] + chunk_offsets,
            self.lengths[word_indices] - chunk_offsets,
        )
        hashes[long_word_indices] += segment_sums(
            mix64(tail_chunks + chunk_offsets.astype(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(chunk_counts),
        )
        return hashes

    def _load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        unaligned_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return unaligned_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
