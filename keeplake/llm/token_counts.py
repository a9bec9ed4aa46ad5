"""Exact token counts under a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from keeplake.llm.arrays import group_sums, sizes_to_offsets
from keeplake.llm.corpus import limit_arrow_batch_size
from keeplake.llm.words import SPACE, text_chunks

# The GPT-2 pre-tokenisation pattern, which splits text before BPE merges are applied.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_DEFAULT_FILE = "byte_bpe_50k.tiktoken"

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_BE_WHITESPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))

# Larger chunks deduplicate more words, but a chunk needs eight times its size in memory.
_CHUNK_BYTES = 8 << 20

# The encoder's regex overflows its stack on a million consecutive whitespace characters.
_MAX_WORD_LENGTH = 500_000


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a tiktoken vocabulary file, defaulting to the 50k vocabulary in ``TOKENIZER_DIR``."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def token_lengths(documents: DataFrame, vocab_path: str | None = None) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` per row, counting all of ``text`` plus an EOS token.

    Executors do not need access to ``vocab_path``. Null or empty text has zero tokens. A word or
    whitespace run of over half a million characters is split in half recursively, and each split
    may add a token. Ids are passed through, and other columns are ignored.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(vocab_path))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks.value,
            special_tokens={},
        )
        for chunk in text_chunks(batches, _CHUNK_BYTES):
            counts = count_tokens(chunk["text"], encoding)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "n_tokens": counts + (counts > 0)}
            )
        # The Python worker is reused, so release this memory for later stages.
        pa.default_memory_pool().release_unused()

    texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    return limit_arrow_batch_size(texts).mapInArrow(
        count_partition, "doc_id long, n_tokens long"
    )


def count_tokens(texts: pa.Array, encoding: tiktoken.Encoding) -> np.ndarray:
    """Count the tokens in each text, encoding each distinct word only once.

    A space followed by a non-whitespace character always starts a new token, so the texts can be
    split there without changing the counts.
    """
    filled = pa.concat_arrays([texts.cast(pa.large_binary()).fill_null(b"")])
    text_offsets = sizes_to_offsets(pc.binary_length(filled).to_numpy())
    data_buffer = filled.buffers()[2]
    data = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == SPACE) & ~_MAY_BE_WHITESPACE[data[1:]]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), data_buffer]
    words = pa.Array.from_buffers(
        filled.type, len(word_offsets) - 1, buffers
    ).dictionary_encode()
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
    counts = (
        _encoded_size(word.decode(errors="replace"), encoding)
        for word in distinct_words
    )
    tokens_per_word = np.fromiter(counts, np.int64)[words.indices.to_numpy()]
    return group_sums(tokens_per_word, np.searchsorted(word_offsets, text_offsets))


def _encoded_size(word: str, encoding: tiktoken.Encoding) -> int:
    if len(word) <= _MAX_WORD_LENGTH:
        return len(encoding.encode_ordinary(word))
    mid = len(word) // 2
    return _encoded_size(word[:mid], encoding) + _encoded_size(word[mid:], encoding)
