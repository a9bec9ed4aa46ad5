"""Synthetic text, small DataFrame builders and reference implementations for the corpus tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from keeplake.llm.token_counts import SPLIT_PATTERN, read_ranks
from tests.support import frame, records

_SYLLABLES = ("ba", "ko", "mi", "su", "ne")
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Inputs that every operator must handle: null, blank, unusual characters and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "\x00 \x00\x00",
    "İ ß 😀 É é É",
    "y" * 70_000,
]

ENCODING = tiktoken.Encoding(
    "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(), special_tokens={}
)


def reference_token_count(text: str | None) -> int:
    """Count tokens, including the end-of-text token, by encoding the full text at once."""
    return len(ENCODING.encode_ordinary(text)) + 1 if text else 0


def reference_split_words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(_ASCII_LOWER) if lower else text
    )


def generate_words(
    seed: object, count: int, syllables: Sequence[str] = _SYLLABLES
) -> list[str]:
    """Generate synthetic words deterministically from the seed."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(syllables, k=rng.randint(1, 6))) for _ in range(count)]


def replace_words(
    words: Sequence[str], positions: Iterable[int], tag: object = ""
) -> list[str]:
    positions = set(positions)
    return [
        f"other{tag}x{i}" if i in positions else word for i, word in enumerate(words)
    ]


def table(spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return frame(spark, [dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output and intermediate columns."""
    return df.withColumns({name: lit("clutter") for name in [*names.split(), "a.b"]})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = records(df)
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def stored(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        parent[max_root] = min_root
    return {node: find(node) for node in parent}
