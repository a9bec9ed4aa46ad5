"""Language identification by cross-parsing entropy.

A text is parsed greedily into the longest phrases that occur in a language's sample text; a suffix
automaton of the sample finds them in one pass. Following Ziv and Merhav ("A measure of relative
entropy between individual sequences with application to universal classification", 1993), the
number of phrases times the logarithm of the sample's length estimates the text's code length in
that language. The language with the shortest code length is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    explode,
    lit,
    regexp_extract_all,
    row_number,
    xxhash64,
)

from keeplake.llm.arrays import group_sums, sizes_to_offsets, slice_by_weight
from keeplake.llm.corpus import limit_arrow_batch_size, sanitize_utf8
from keeplake.llm.words import LETTERS_ONLY, Words
from keeplake.sinks.workspace import materialize

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_PASSAGE_CHARS = 200

# Texts are split into segments of this many bytes, and parsing is vectorised across a chunk's
# segments. Each segment starts a new phrase, which affects all languages equally.
_SEGMENT_BYTES = 256
_CHUNK_BYTES = 2 << 20

# Baseline code length for text in an unknown language: its uncompressed size.
_UNCOMPRESSED_BITS_PER_BYTE = 8

_AUTOMATON_SCHEMA = "lang string, sample_bytes long, symbols binary, moves binary"
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, bits_per_byte double, unknown double"
)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one suffix automaton per language, sorted by language name."""

    automata: Broadcast

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        sample_documents: int = 1000,
        sample_bytes: int = 1 << 18,
        max_languages: int = 512,
    ) -> LanguageModel:
        """Train on ``text`` labelled with ``lang``, skipping rows where either is null.

        For each language, passages are sampled uniformly from at most ``sample_documents`` distinct
        texts. The ``sample_bytes`` budget is split equally among the languages, which bounds the
        model size. Each sample byte adds at most 36 bytes to the broadcast, and needs about 200
        bytes of task memory for a small alphabet or 2 KB in the worst case. Sampling depends only
        on the texts. Raises ``ValueError`` if there are more than ``max_languages`` labels.
        """
        texts = labelled.select(col("lang").cast("string"), sanitize_utf8(col("text")))
        texts = (
            limit_arrow_batch_size(texts).dropna().withColumn("hash", xxhash64("text"))
        )
        hashes = materialize(texts.select("lang", "hash").distinct())
        counts = materialize(hashes.groupBy("lang").count())
        n_languages = counts.count()
        if n_languages > max_languages:
            raise ValueError(
                f"{n_languages} languages are more than the {max_languages} allowed"
            )
        bytes_per_lang = sample_bytes // max(n_languages, 1)
        # Prefilter on the rank estimated from the hash, so few rows reach each window partition.
        approx_rank = (col("hash") / 2.0**64 + 0.5) * col("count")
        hashes = hashes.join(broadcast(counts), "lang").where(
            approx_rank <= sample_documents + 30
        )
        sampled_hashes = _sample_by_hash(hashes, sample_documents).select(
            "lang", "hash"
        )

        def fit_language(passages: pa.Table) -> pa.Table:
            sample = _normalise_texts(
                passages.sort_by("hash")["text"].combine_chunks()
            )[0][:bytes_per_lang]
            automaton = {
                "lang": passages["lang"][0].as_py(),
                **_build_serialised_automaton(sample),
            }
            return pa.Table.from_pylist([automaton])

        splits = regexp_extract_all(
            "text", lit(rf"(?s).{{1,{_PASSAGE_CHARS}}}\S{{0,40}}"), 0
        )
        passages = (
            texts.join(broadcast(sampled_hashes), ["lang", "hash"], "semi")
            .distinct()
            .select("lang", explode(array_distinct(splits)).alias("text"))
            .where(col("text").rlike(_LETTER))
            .withColumn("hash", xxhash64("text"))
            .distinct()
        )
        passages = _sample_by_hash(passages, 2 * bytes_per_lang // _PASSAGE_CHARS + 1)
        automata = (
            passages.groupBy("lang")
            .applyInArrow(fit_language, _AUTOMATON_SCHEMA)
            .toArrow()
        )
        sc = labelled.sparkSession.sparkContext
        return cls(sc.broadcast(automata.sort_by("lang").to_pylist()))

    def prediction(self, text: Column) -> Column:
        """Return a struct of ``lang_pred``, ``score``, ``bits_per_byte`` and ``unknown``.

        The full text is classified. ``score`` is the predicted language's probability, normalised
        over all languages plus an unknown class, so it is near 0 for gibberish and unseen scripts;
        ``unknown`` is the probability of that class. Ties are broken by language name. The result
        is ``und`` with ``score`` 0 and ``unknown`` 1 if the text is null or has no letters, or if
        the model has no languages.
        """
        automata = self.automata

        @arrow_udf(_PREDICTION_SCHEMA)
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tables = [_with_transition_table(automaton) for automaton in automata.value]
            for texts in batches:
                sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _SEGMENT_BYTES
                chunks = list(slice_by_weight(sizes, _CHUNK_BYTES)) or [slice(0, 0)]
                yield pa.concat_arrays(
                    [_predict(texts[rows], tables) for rows in chunks]
                )

        return predict(sanitize_utf8(text))

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to every row, including duplicates.

        Existing columns with these names are overwritten. No shuffle is required.
        """
        predicted = self.prediction(col("text"))
        names = ("lang_pred", "score", "bits_per_byte")
        return documents.withColumns({name: predicted[name] for name in names})


def _sample_by_hash(df: DataFrame, rows_per_lang: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("lang").orderBy("hash"))
    return df.withColumn("rank", rank).where(col("rank") <= rows_per_lang).drop("rank")


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case the texts and collapse each run of non-letter ASCII characters to one space."""
    return Words(pc.utf8_lower(texts), LETTERS_ONLY).spaced()


def _build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Build the suffix automaton's transitions; paths from state 0 are exactly the substrings."""
    transitions: list[dict[int, int]] = [{}]
    suffix_link, max_length, last = [-1], [0], 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        max_length.append(max_length[state] + 1)
        suffix_link.append(0)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last] = transitions[state][symbol]
        if max_length[target] > max_length[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            max_length.append(max_length[state] + 1)
            suffix_link.append(suffix_link[target])
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_link[state]
    return transitions


def _build_serialised_automaton(sample: np.ndarray) -> dict:
    """Build a suffix automaton as a byte-to-symbol map and (state, symbol, target) transitions.

    Symbol 0 represents every byte that does not occur in the sample.
    """
    alphabet = np.unique(sample)
    symbols = np.zeros(256, np.uint8)
    symbols[alphabet] = np.arange(1, len(alphabet) + 1)
    states = _build_suffix_automaton(symbols[sample].tolist())
    transitions = [
        (state, *edge) for state, edges in enumerate(states) for edge in edges.items()
    ]
    return {
        "sample_bytes": len(sample),
        "symbols": symbols.tobytes(),
        "moves": np.array(transitions, np.int32).tobytes(),
    }


def _with_transition_table(automaton: dict) -> dict:
    """Return the automaton with a dense transition ``table`` of ``width`` entries per state.

    The table starts with one extra row per symbol, representing a new phrase that begins with that
    symbol. Missing transitions fall back to these rows. Each entry is the offset of the next row,
    so a step costs one addition and one lookup.
    """
    state, symbol, target = np.frombuffer(automaton["moves"], np.int32).reshape(-1, 3).T
    width = max(automaton["symbols"]) + 1
    table = np.tile(
        np.arange(width, dtype=np.int32), (width + target.max(initial=0) + 1, 1)
    )
    table[width + state, symbol] = width + target
    table[1:width] = table[table[width, 1:]]
    table *= width
    return automaton | {"table": table.ravel(), "width": width}


def _count_phrases(
    stream: np.ndarray, offsets: np.ndarray, automata: list[dict]
) -> np.ndarray:
    """Return a matrix of phrase counts with one row per automaton and one column per text."""
    sizes = np.diff(offsets)
    segment_offsets = sizes_to_offsets(-(-sizes // _SEGMENT_BYTES))
    lengths = np.full(segment_offsets[-1], _SEGMENT_BYTES)
    lengths[segment_offsets[1:][sizes > 0] - 1] = (
        sizes[sizes > 0] - 1
    ) % _SEGMENT_BYTES + 1
    text_mask = np.arange(_SEGMENT_BYTES) < lengths[:, None]
    padded = np.zeros(text_mask.shape, np.uint8)
    padded[text_mask] = stream
    bytes_by_step = padded.T.tobytes()
    text_mask = np.ascontiguousarray(text_mask.T)
    counts = []
    for automaton in automata:
        table = automaton["table"]
        new_phrase_threshold = automaton["width"] ** 2
        symbols = np.frombuffer(bytes_by_step.translate(automaton["symbols"]), np.uint8)
        state = np.zeros(len(lengths), np.int32)
        n_phrases = np.zeros(len(lengths), np.int16)
        for symbol, is_text in zip(symbols.reshape(text_mask.shape), text_mask):
            state = table.take(state + symbol)
            n_phrases += (state < new_phrase_threshold) & is_text
        counts.append(group_sums(n_phrases.astype(np.int64), segment_offsets))
    return np.array(counts)


def _predict(texts: pa.Array, automata: list[dict]) -> pa.StructArray:
    labels = np.array(
        [automaton["lang"] for automaton in automata] + [UNDETERMINED], object
    )
    best_idx = np.full(len(texts), len(automata))
    score = np.zeros(len(texts))
    bit_rate = np.full(len(texts), np.nan)
    unknown = np.ones(len(texts))
    has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
    if automata and has_letter.true_count:
        rows = has_letter.to_numpy(zero_copy_only=False)
        stream, offsets = _normalise_texts(texts.filter(has_letter))
        bits_per_phrase = np.log2(
            [max(2, automaton["sample_bytes"]) for automaton in automata]
        )
        bits = _count_phrases(stream, offsets, automata) * bits_per_phrase[:, None]
        class_bits = np.vstack([bits, _UNCOMPRESSED_BITS_PER_BYTE * np.diff(offsets)])
        best_idx[rows] = bits.argmin(axis=0)
        score[rows] = np.exp2(
            -np.logaddexp2.reduce(bits.min(axis=0) - class_bits, axis=0)
        )
        unknown[rows] = np.exp2(
            -np.logaddexp2.reduce(class_bits[-1] - class_bits, axis=0)
        )
        bit_rate[rows] = bits.min(axis=0) / np.diff(offsets)
    fields = [
        pa.array(labels[best_idx], pa.string()),
        score,
        pa.array(bit_rate, from_pandas=True),
    ]
    return pa.StructArray.from_arrays(
        [*fields, unknown], ["lang_pred", "score", "bits_per_byte", "unknown"]
    )
