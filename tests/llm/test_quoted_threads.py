"""Tests for reconstructing threads from quoted replies. All messages are synthetic."""

import random

from keeplake.llm.quoted_threads import format_conversations, link_replies
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_words,
    table,
    with_conflicting_columns,
)
from tests.support import records

MESSAGES_SCHEMA = "message_id long, sent_at long, role string, text string"

THREAD = [
    (30, 1, "user", "My kettle hums at night. How can I make it stop?"),
    (
        20,
        2,
        "assistant",
        "On Monday, Kim wrote:\r\n> My KETTLE hums\r\n> at night.\r\n\r\n"
        "Have you tried descaling it?",
    ),
    (
        10,
        3,
        None,
        "Yes, twice.\n\nLee wrote:\n\n> Kim wrote:\n> > My kettle hums at night.\n>\n"
        "> Have you tried\n> descaling it?",
    ),
    # The direct parent of this reply is missing from the archive, but it quoted the first message.
    (
        40,
        4,
        "user",
        ">> How can I make it stop?\n> Unplug the thing.\nThat worked for me.",
    ),
    (50, 5, "user", "> Nobody ever wrote this.\nAs my aunt wrote:\nbuy a new one."),
]


def test_links_replies_with_nested_trimmed_and_rewrapped_quotes(spark):
    messages_df = with_conflicting_columns(
        table(spark, THREAD, MESSAGES_SCHEMA), "turn parent_id level hash content"
    )
    linked_df = link_replies(messages_df)
    actual = collect_by_id(linked_df, "message_id")
    assert {
        n: (r["parent_id"], r["conversation_id"], r["turn"]) for n, r in actual.items()
    } == {
        30: (None, 10, 0),
        20: (30, 10, 1),
        10: (20, 10, 2),
        40: (30, 10, 3),
        50: (None, 50, 0),
    }
    assert actual[50]["text"] == "As my aunt wrote:\nbuy a new one."
    chats_df = (
        format_conversations(linked_df, part_turns=3)
        .filter("conversation_id = 10")
        .orderBy("part")
    )
    first_part, second_part = records(chats_df)
    assert (first_part["message_ids"], second_part["message_ids"]) == (
        [30, 20, 10],
        [40],
    )
    assert first_part["chat"].split("<|im_end|>\n")[1:] == [
        "<|im_start|>assistant\nHave you tried descaling it?",
        "<|im_start|>user\nYes, twice.",
        "",
    ]


def test_reconstructs_long_threads_with_shared_greeting(spark, as_if_huge):
    def build_body(n: int) -> str:
        return f"Hello all. {' '.join(generate_words(n, 12))}."

    def build_message(n: int) -> str:
        quotes = [
            f"{'>' * depth} {build_body(n - 3 * depth)}"
            for depth in (2, 1)
            if n >= 3 * depth
        ]
        return "\n".join([*quotes, build_body(n)])

    messages_df = table(
        spark,
        [(n, n // 2, "user", build_message(n)) for n in range(600)],
        MESSAGES_SCHEMA,
    )
    linked_df = link_replies(messages_df).select(
        "message_id", "parent_id", "conversation_id", "turn", "text"
    )
    expected = [
        (n, n - 3 if n >= 3 else None, n % 3, n // 3, build_body(n)) for n in range(600)
    ]
    assert sorted(linked_df.collect()) == expected


def collect_parent_ids(spark, rows: list[tuple]) -> dict:
    linked_df = link_replies(table(spark, rows, MESSAGES_SCHEMA))
    return dict(linked_df.select("message_id", "parent_id").dropna().collect())


def test_links_to_original_when_later_messages_repeat_its_sentences(spark):
    footer = "This message is confidential and intended only for the recipient."
    texts = [f"Ship it? {footer}", f"Lunch? {footer}", f"> Ship it? {footer}\nYes."]
    # By the last reply, every sentence of the first message also appears unquoted in a later one.
    texts += ["Ship it? Not the boat.", f"> Ship it? {footer}\nNo."]
    rows = [(n, n, "user", text) for n, text in enumerate(texts)]
    assert collect_parent_ids(spark, rows) == {2: 0, 4: 0}


def test_parent_ids_match_brute_force(spark, as_if_huge):
    rng = random.Random(5)
    vocabulary = [letter * rng.randint(1, 4) for letter in "abcdefghijklmnopqrstuvwxyz"]
    message_ids = sorted(rng.sample(range(1000), 300), key=lambda n: (n % 50, n))
    rows, earlier_bodies, expected = [], [], {}
    for message_id in message_ids:
        words_by_depth = [
            rng.choices(vocabulary, range(1, 27), k=rng.randint(0, 5)) for _ in range(3)
        ]
        lines = [
            f"{'>' * depth} {word}."
            for depth, words in enumerate(words_by_depth)
            for word in words
        ]
        rows.append((message_id, message_id % 50 or None, "user", "\n".join(lines)))
        matches = [
            (-depth, matched_chars, position)
            for depth in (1, 2)
            for position, body_words in enumerate(earlier_bodies)
            if (
                matched_chars := sum(
                    len(word) for word in words_by_depth[depth] if word in body_words
                )
            )
        ]
        if matches:
            expected[message_id] = message_ids[max(matches)[2]]
        earlier_bodies.append(words_by_depth[0])
    assert collect_parent_ids(spark, rows) == expected


def test_handles_edge_case_rows(spark):
    rows = [(n, 1, "user", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (100, None, None, "Said first."),
        *[(101, None, "user", "> Said first.\nAgreed.")] * 2,
    ]
    rows += [(101, 9, "user", "Sent again."), (None, 1, "user", "No id.")]
    rows += [
        (102, 1, "user", "Myself.\n> Myself."),
        (103, 2, "user", "> Agreed.\n" * 20_000),
    ]
    rows += [(104, 3, "user", ">" * 50_000 + " Said first.")]
    actual = collect_by_id(
        link_replies(table(spark, rows, MESSAGES_SCHEMA)), "message_id"
    )
    parent_ids = {
        n: row["parent_id"] for n, row in actual.items() if row["parent_id"] is not None
    }
    assert parent_ids == {101: 100, 103: 101, 104: 100}
    assert len(actual) == len(EDGE_CASE_TEXTS) + 5
    assert [actual[n]["text"] for n in (0, 101, 103)] == ["", "Agreed.", ""]


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(
        link_replies(table(spark, [], MESSAGES_SCHEMA))
    ).isEmpty()
