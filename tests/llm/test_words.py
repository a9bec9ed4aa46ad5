import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from keeplake.llm.key_filter import broadcast_filter, may_contain
from keeplake.llm.words import LOWER_CASE, Words, text_chunks
from tests.llm.support import reference_split_words

TEXTS = st.lists(st.none() | st.text("aAb\x00é \t\n\v ", max_size=60), max_size=8)


@given(TEXTS, st.integers(0, 2))
def test_word_splitting_matches_reference_regex_on_sliced_arrays(texts, slice_start):
    words = Words(pa.array(texts, pa.string())[slice_start:], LOWER_CASE)
    expected = [reference_split_words(text, lower=True) for text in texts[slice_start:]]
    assert words.counts.tolist() == list(map(len, expected))
    stream, offsets = words.spaced()
    for expected_words, start, stop in zip(expected, offsets, offsets[1:]):
        assert stream[start:stop].tobytes().decode() == "".join(
            f"{word} " for word in expected_words
        )


@given(st.lists(st.text("ab\x00", min_size=1, max_size=30), max_size=40))
def test_word_hashes_are_equal_iff_words_are_equal(word_list):
    hashes = Words(pa.array([" ".join(word_list)] * 2)).hashes.tolist()
    assert (
        len(set(zip(hashes, word_list * 2))) == len(set(hashes)) == len(set(word_list))
    )


def test_sequence_hash_depends_on_word_order_but_not_offset():
    words = Words(pa.array(["a b c", "x a b c b a"]))
    starts = np.array([0, 4, 6])
    original_hash, shifted_hash, reversed_hash = words.sequence_hashes(
        starts, starts + 3
    )
    assert original_hash == shifted_hash != reversed_hash


def test_text_chunks_preserve_all_rows_and_have_bounded_size():
    batch = pa.record_batch({"text": ["word " * 20_000, None] * 50})
    chunks = list(text_chunks([batch, batch[:0]]))
    assert pa.concat_batches(chunks) == batch
    assert max(chunk.nbytes for chunk in chunks) < 1.3 * 2**20


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    key_filter = broadcast_filter(spark.range(-5000, 5000), 10_000).value
    assert may_contain(key_filter, np.arange(-5000, 5000)).all()
    assert may_contain(key_filter, np.arange(5000, 105_000)).mean() < 0.01
