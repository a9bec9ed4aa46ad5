import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from keeplake.llm import jobs, language_id
from keeplake.llm.language_id import LanguageModel
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_words,
    stored,
    table,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, records

# Syllables of three synthetic languages.
SYLLABLES = {"ba": "ba ko mi su ne", "tr": "tra sto pli ker", "yo": "ёж ми ря до"}
LABELLED_SCHEMA = "lang string, text string"


def generate_text(lang: str, seed: object, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words, SYLLABLES[lang].split()))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(lang, generate_text(lang, n, 80)) for lang in SYLLABLES for n in range(30)]
    rows += [(None, "unlabelled"), ("none", None), ("digits", "123"), *rows[:1] * 100]
    return LanguageModel.fit(
        with_conflicting_columns(
            table(spark, rows, LABELLED_SCHEMA), "hash rank count"
        ),
        20,
    )


@given(
    st.text("abc", min_size=1, max_size=50),
    st.lists(st.text("abcd", max_size=600), max_size=3),
)
def test_automaton_phrase_counts_match_greedy_substring_search(sample, texts):
    def count_phrases_greedily(text: str) -> int:
        n_phrases, phrase = 0, ""
        for position, char in enumerate(text):
            starts_phrase = (
                position % language_id._SEGMENT_BYTES == 0
                or phrase + char not in sample
            )
            n_phrases, phrase = (
                (n_phrases + 1, char) if starts_phrase else (n_phrases, phrase + char)
            )
        return n_phrases

    automaton = language_id._build_serialised_automaton(
        np.frombuffer(sample.encode(), np.uint8)
    )
    automaton = language_id._with_transition_table(automaton)
    stream = np.frombuffer("".join(texts).encode(), np.uint8)
    counts = language_id._count_phrases(
        stream, np.cumsum([0, *map(len, texts)]), [automaton]
    )
    assert counts[0].tolist() == list(map(count_phrases_greedily, texts))


def test_job_identifies_language_of_held_out_documents(spark, shop):
    predictions = collect_by_id(jobs.document_languages(spark, shop))
    rows = stored(shop, "documents")
    held_out = [row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1]
    assert {n for n, row in predictions.items() if row["held_out"]} == {
        row["doc_id"] for row in held_out
    }
    assert (
        np.mean(
            [predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out]
        )
        > 0.98
    )
    assert len(predictions) == len(rows) and all(
        0 <= row["score"] <= 1 for row in predictions.values()
    )


def test_identify_uses_full_text_and_handles_edge_cases(spark, model):
    mixed_language_text = (
        f"{generate_text('ba', 'first', 2000)} {generate_text('tr', 'rest', 300_000)}"
    )
    texts = [
        mixed_language_text,
        generate_text("yo", "new", 9).upper(),
        "中文的句子",
        None,
        "",
        "12 + 3 = 15 😀",
    ]
    predictions = model.identify(
        with_conflicting_columns(documents(spark, texts), "score")
    )
    assert "Exchange" not in get_physical_plan(predictions)
    predictions = collect_by_id(predictions.drop("text"))
    assert [predictions[n]["lang_pred"] for n in (0, 1, 3, 4, 5)] == [
        "tr",
        "yo",
        "und",
        "und",
        "und",
    ]
    assert [round(predictions[n]["score"], 3) for n in range(6)] == [1, 1, 0, 0, 0, 0]
    assert predictions[2]["lang_pred"] in SYLLABLES


def test_breaks_ties_alphabetically_for_each_duplicate_row(spark):
    text = generate_text("ba", "tie", 20)
    tied_model = LanguageModel.fit(
        table(spark, [("zz", text), ("aa", text)], LABELLED_SCHEMA)
    )
    predictions = records(
        tied_model.identify(
            table(spark, [(None, text)] * 2, "doc_id long, text string")
        )
    )
    assert [(row["lang_pred"], round(row["score"], 6)) for row in predictions] == [
        ("aa", 0.5)
    ] * 2


def test_handles_empty_inputs(spark, model):
    untrained_model = LanguageModel.fit(table(spark, [], LABELLED_SCHEMA))
    assert (
        untrained_model.identify(documents(spark, ["word"])).first()["lang_pred"]
        == "und"
    )
    assert model.identify(documents(spark, [])).isEmpty()


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="3 languages"):
        LanguageModel.fit(
            table(spark, zip("abc", "xyz"), LABELLED_SCHEMA), max_languages=2
        )
