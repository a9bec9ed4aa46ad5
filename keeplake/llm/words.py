"""Split Arrow batches of text into hashed words without creating a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keeplake.llm.arrays import (
    GOLDEN_GAMMA,
    enumerate_groups,
    group_sums,
    mix64,
    sizes_to_offsets,
    slice_by_weight,
)

SPACE = ord(" ")

# Byte translation tables that define word boundaries: any byte mapped to a space is a delimiter.
PRESERVE_CASE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_CASE = PRESERVE_CASE.lower()
NO_PUNCTUATION = bytes(SPACE if chr(b) in string.punctuation else b for b in LOWER_CASE)
LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else SPACE for b in LOWER_CASE)

# Small enough that the arrays built from a chunk fit in the CPU cache.
_CHUNK_BYTES = 1 << 20
_BYTES_PER_ROW = 256

_INVERSE_GOLDEN = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` of ``text`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in slice_by_weight(sizes + _BYTES_PER_ROW, chunk_bytes):
            yield batch[row_slice]


class Words:
    """The words in an array of texts, indexed consecutively across texts. Null texts have no words.

    Word ``i`` is ``data[start[i]:end[i]]``. Text ``t`` contains the words from ``offsets[t]`` up to
    ``offsets[t + 1]``, and its first byte is ``data[byte_offsets[t]]``.
    """

    def __init__(self, texts: pa.Array, translation: bytes = PRESERVE_CASE):
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        filled = texts.cast(pa.large_binary()).fill_null(empty)
        padded = pc.binary_join_element_wise(filled, empty, space)
        self.byte_offsets = sizes_to_offsets(pc.binary_length(padded).to_numpy())
        joined = (
            padded.buffers()[2][: self.byte_offsets[-1]].to_pybytes()
            if len(texts)
            else b""
        )
        # Pad the buffer so that the last word can also be read eight bytes at a time.
        self.data = np.frombuffer(joined.translate(translation) + b" " * 8, np.uint8)
        boundaries = np.flatnonzero(np.diff(self.data != SPACE, prepend=False))
        self.start = boundaries[::2].copy()
        self.end = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.start, self.byte_offsets)

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.end - self.start
        head_blocks = uint64_view[self.start] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(head_blocks + lengths.view(np.uint64) * GOLDEN_GAMMA)
        long_idx = np.flatnonzero(lengths > 8)
        n_blocks = (lengths[long_idx] - 1) // 8
        word_idx, block_idx = enumerate_groups(n_blocks)
        block_offsets = 8 * (block_idx + 1)
        tail_blocks = uint64_view[self.start[long_idx][word_idx] + block_offsets]
        tail_blocks &= _LOW_BYTE_MASKS[
            np.minimum(lengths[long_idx][word_idx] - block_offsets, 8)
        ]
        tails = mix64(tail_blocks + block_offsets.view(np.uint64) * _INVERSE_GOLDEN)
        hashes[long_idx] = mix64(
            hashes[long_idx] + group_sums(tails, sizes_to_offsets(n_blocks))
        )
        return hashes

    def sequence_hashes(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return a 64-bit rolling hash of each word range ``start[i]:stop[i]``, in O(1) each."""
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(
            self.hashes * np.cumprod(np.full(len(self), GOLDEN_GAMMA)),
            out=prefix_sums[1:],
        )
        inverse_powers = np.cumprod(np.full(len(self), _INVERSE_GOLDEN))
        return mix64((prefix_sums[stop] - prefix_sums[start]) * inverse_powers[start])

    def spaced(
        self, word_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of the words, each followed by a space, and each text's offset.

        If ``word_mask`` is given, only the words it selects are included.
        """
        byte_mask = self.data != SPACE
        byte_mask[self.end] = True
        sizes = self.end - self.start + 1
        word_bytes = self.data[byte_mask]
        if word_mask is not None:
            word_bytes = word_bytes[np.repeat(word_mask, sizes)]
            sizes = sizes * word_mask
        return word_bytes, sizes_to_offsets(sizes)[self.offsets]
