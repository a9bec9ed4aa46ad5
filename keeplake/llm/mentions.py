"""Detect PII with known formats, and other identifiers, using only built-in Spark functions.

Spark can extract a pattern's matches and the gaps between them, and cumulative sums of their
lengths give the offsets. Every pattern is anchored or possessive, so matching is linear in the text
length, and long runs of digits or letters cannot overflow the regex engine's stack.

Matches never span lines, so the patterns run only on *passages*: consecutive candidate lines.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    inline,
    left,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from keeplake.functions.values import (
    any_of,
    first_matching_label,
    null_as_false,
    null_as_zero,
)

IDENTIFIER = "identifier"

# Number of characters on each side of a mention to search for context keywords.
CONTEXT_CHARS = 40

_EMAIL_LOCAL_CHAR = r"[A-Za-z0-9._%+-]"
_OCTET = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"

# Documented access key prefixes for AWS, GitHub, Slack and Stripe.
KEY_PREFIXES = ("AKIA", "ghp_", "xoxb-", "sk_live_")

# A phone number with standard digit grouping, so the match excludes any number that follows it.
_GROUPED_PHONE = r"\+[0-9]{1,3} ?\(?[0-9]{2,4}\)? ?[0-9]{3,4}[ -]?[0-9]{4}"

# An alphanumeric token with optional separators that contains a digit or starts with a key prefix.
_IDENTIFIER_SEPARATOR = r"[._/+-]"
_IDENTIFIER = (
    rf"(?<![\p{{L}}\p{{N}}])(?<![\p{{L}}\p{{N}}]{_IDENTIFIER_SEPARATOR})"
    rf"(?:{'|'.join(KEY_PREFIXES)}|{_GROUPED_PHONE}|(?:[A-Za-z]++{_IDENTIFIER_SEPARATOR}?+)*+[0-9])"
    rf"(?:{_IDENTIFIER_SEPARATOR}?+[A-Za-z0-9]++)*+(?!\p{{L}})"
)
_MIN_IDENTIFIER_CHARS = 6

# A generic token: letters and digits in any script, including symbols between them.
_ALPHANUMERIC = r"[\p{L}\p{M}\p{N}]"
SYMBOL_PATTERN = r"[._/+@!#$%^&*?~-]"
WORD_PATTERN = rf"{_ALPHANUMERIC}++(?:{SYMBOL_PATTERN}++{_ALPHANUMERIC}++)*+"


@dataclass(frozen=True)
class _Recogniser:
    """A regex ``pattern`` and its validator. Every match contains one of the strings in ``needs``.

    ``is_dense`` means that the words adjacent to a match are also matches.
    """

    pattern: str
    needs: Sequence[str]
    is_valid: Callable[[Column], Column]
    is_dense: bool = False


def _digit_count(value: Column) -> Column:
    return F.length(regexp_replace(value, "[^0-9]", ""))


def _is_card_number(value: Column) -> Column:
    reversed_digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0).cast(
        "array<int>"
    )
    terms = transform(
        reversed_digits,
        lambda d, i: when(i % 2 == 0, d).when(d < 5, 2 * d).otherwise(2 * d - 9),
    )
    passes_luhn = aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
    return _digit_count(value).between(12, 19) & passes_luhn


_RECOGNISERS = {
    "email": _Recogniser(
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: lit(True),
    ),
    "ip": _Recogniser(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        digits,
        lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    ),
    "card": _Recogniser(r"[0-9](?:[ -]?[0-9])++", digits, _is_card_number),
    "phone": _Recogniser(
        r"\+[0-9][ ().0-9-]+[0-9]",
        "+",
        lambda value: _digit_count(value).between(9, 15),
    ),
    IDENTIFIER: _Recogniser(
        _IDENTIFIER,
        (*digits, *KEY_PREFIXES),
        lambda value: F.length(value) >= _MIN_IDENTIFIER_CHARS,
    ),
}

# PII kinds that can be identified by format alone.
BASE_KINDS = tuple(kind for kind in _RECOGNISERS if kind != IDENTIFIER)


def text_hash() -> Column:
    """Hash the ``text`` column to distinguish different texts that share an id."""
    return xxhash64(col("text").cast("string"))


def classify_by_format(value: Column) -> Column:
    """Return the base kind, if any, whose pattern and validator accept the entire value."""
    conditions = {
        kind: value.rlike(rf"^(?:{_RECOGNISERS[kind].pattern})\z")
        & _RECOGNISERS[kind].is_valid(value)
        for kind in BASE_KINDS
    }
    return first_matching_label(conditions)


def may_hold_mention(text: Column) -> Column:
    """Return false only if the text is null or has none of the recognisers' required substrings."""
    substrings = sorted(
        {s for recogniser in _RECOGNISERS.values() for s in recogniser.needs}
    )
    return text.isNotNull() & any_of(text.contains(s) for s in substrings)


def find_mentions(documents: DataFrame) -> DataFrame:
    """Return one row per valid base-kind match, and per identifier that overlaps none of them.

    Each row has ``doc_id``, ``text_hash``, ``kind``, code point offsets ``start`` and ``end``, byte
    offsets ``byte_start`` and ``byte_end``, the matched ``value``, and the context ``before`` and
    ``after`` it within its passage. Matches of the same kind are leftmost and non-overlapping.
    Invalid matches are dropped, not shortened.
    """
    candidates = documents.filter(may_hold_mention(col("text").cast("string")))
    return _drop_overlaps(
        _locate_matches(_extract_passages(candidates, may_hold_mention), _RECOGNISERS),
        IDENTIFIER,
    )


def find_words(
    documents: DataFrame,
    line_filter: Callable[[Column], Column] = lambda line: lit(True),
) -> DataFrame:
    """Return words that overlap no mention, as identifiers in the ``find_mentions`` schema.

    Every word on a line that passes ``line_filter`` is shuffled, so use a selective filter.
    """
    recognisers = _RECOGNISERS | {
        "word": _Recogniser(WORD_PATTERN, [""], lambda value: lit(True), is_dense=True)
    }
    matches = _locate_matches(_extract_passages(documents, line_filter), recognisers)
    words = _drop_overlaps(matches, "word").filter(col("kind") == "word")
    return words.withColumn("kind", lit(IDENTIFIER))


def _extract_passages(
    documents: DataFrame, line_filter: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per ``passage``, a run of consecutive lines that pass ``line_filter``.

    A passage starts at ``first_line``. ``step_chars`` and ``step_bytes`` give its offset from the
    start of the previous passage, or from the start of the text for the first passage.
    """
    lines, line_mask, first_lines, last_lines = map(
        col, ("lines", "kept", "firsts", "lasts")
    )

    def find_boundaries(direction: int) -> Column:
        indices = sequence(lit(0), size(line_mask) - 1)
        return F.filter(
            indices,
            lambda i: line_mask[i] & ~null_as_false(get(line_mask, i + direction)),
        )

    def build_passage(first_line: Column, index: Column) -> Column:
        prev_first_line = null_as_zero(get(first_lines, index - 1))
        step_text = concat_ws(
            "\n",
            F.slice(lines, prev_first_line + 1, first_line - prev_first_line),
            lit(""),
        )
        passage_lines = F.slice(
            lines, first_line + 1, last_lines[index] - first_line + 1
        )
        return struct(
            first_line.alias("first_line"),
            F.length(step_text).alias("step_chars"),
            octet_length(step_text).alias("step_bytes"),
            concat_ws("\n", passage_lines).alias("passage"),
        )

    return (
        documents.withColumn("text_hash", text_hash())
        .withColumn("lines", split(col("text").cast("string"), "\n"))
        .withColumn("kept", transform(lines, line_filter))
        .withColumns({"firsts": find_boundaries(-1), "lasts": find_boundaries(1)})
        .select("doc_id", "text_hash", inline(transform(first_lines, build_passage)))
    )


def _locate_matches(
    passages: DataFrame, recognisers: dict[str, _Recogniser]
) -> DataFrame:
    """Return each recogniser's valid matches with their offsets in the full text."""
    matches = concat(
        *(
            _extract_matches(col("passage"), kind, recognisers[kind])
            for kind in sorted(recognisers)
        )
    )
    # Count each passage's step once, on the row that sorts first. The outer explode keeps a row
    # for passages with no matches.
    df = passages.select("*", posexplode_outer(matches).alias("number", "match"))
    is_first = null_as_zero("number") == 0
    step_cols = [
        when(is_first, col(name)).alias(name) for name in ("step_chars", "step_bytes")
    ]
    # Repartition by text once, so deduplication and all the windows below share one shuffle.
    partition_cols = ("doc_id", "text_hash")
    df = df.select(*partition_cols, "first_line", *step_cols, "number", "match.*")
    df = df.repartition(*partition_cols).distinct()

    text_window = Window.partitionBy(*partition_cols).orderBy(
        "first_line", "kind", "number"
    )
    passage_window = Window.partitionBy(*partition_cols, "first_line", "kind").orderBy(
        "number"
    )
    value, is_valid = col("value"), lit(False)
    for kind, recogniser in recognisers.items():
        is_valid = when(col("kind") == kind, recogniser.is_valid(value)).otherwise(
            is_valid
        )

    def end_offset(step_col: str, gap_col: str, length: Column) -> Column:
        return F.sum(step_col).over(text_window) + F.sum(col(gap_col) + length).over(
            passage_window
        )

    return (
        df.withColumn("end", end_offset("step_chars", "gap_chars", F.length(value)))
        .withColumn(
            "byte_end", end_offset("step_bytes", "gap_bytes", octet_length(value))
        )
        .withColumn("start", col("end") - F.length(value))
        .withColumn("byte_start", col("byte_end") - octet_length(value))
        .filter(is_valid)
        .drop(
            "first_line", "step_chars", "step_bytes", "number", "gap_chars", "gap_bytes"
        )
    )


def _drop_overlaps(matches: DataFrame, kind: str) -> DataFrame:
    """Drop matches of ``kind`` that overlap a match of another kind."""
    is_other_kind = col("kind") != kind
    start = col("start")
    end = col("end")
    text_window = Window.partitionBy("doc_id", "text_hash")
    max_prev_end = F.max(when(is_other_kind, end)).over(text_window.orderBy(start))
    next_start = F.min(when(is_other_kind, start)).over(
        text_window.orderBy(start.desc())
    )
    is_disjoint = (coalesce(max_prev_end, start) <= start) & (
        coalesce(next_start, end) >= end
    )
    return (
        matches.withColumn("stays", is_other_kind | is_disjoint)
        .filter("stays")
        .drop("stays")
    )


def _extract_matches(text: Column, kind: str, recogniser: _Recogniser) -> Column:
    """Return one recogniser's matches, each with its context and the preceding gap's length."""

    def context_before(parts: Column, index: Column) -> Column:
        neighbour = [get(parts["values"], index - 1)] if recogniser.is_dense else []
        return concat_ws("", *neighbour, parts["gaps"][index])

    def context_after(parts: Column, index: Column) -> Column:
        neighbour = [get(parts["values"], index + 1)] if recogniser.is_dense else []
        return concat_ws("", parts["gaps"][index + 1], *neighbour)

    def build_match_structs(parts: Column) -> Column:
        return transform(
            parts["values"],
            lambda value, index: struct(
                lit(kind).alias("kind"),
                value.alias("value"),
                F.length(parts["gaps"][index]).alias("gap_chars"),
                octet_length(parts["gaps"][index]).alias("gap_bytes"),
                right(context_before(parts, index), lit(CONTEXT_CHARS)).alias("before"),
                left(context_after(parts, index), lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    values = regexp_extract_all(text, lit(recogniser.pattern), 0).alias("values")
    # Wrap both lists in a single-element array so they are evaluated once rather than per match.
    parts = array(struct(values, split(text, recogniser.pattern).alias("gaps")))
    may_match = any_of(text.contains(substring) for substring in recogniser.needs)
    return when(may_match, flatten(transform(parts, build_match_structs))).otherwise(
        array()
    )
