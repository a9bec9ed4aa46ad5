"""Reconstruct conversation threads from email or forum messages by matching quoted text.

Each sentence of a message has a quote level: 0 for unquoted text, 1 after one ``>``, and so on.
Sentences are normalised and hashed, so that re-wrapped and trimmed quotes still match. A message's
parent is the earlier message whose unquoted text covers the most of its shallowest matched level.
Ties go to the latest message.

An as-of join finds the latest source of each quoted sentence without generating pairs, even for a
footer shared by millions of messages. A reply is resolved if one of those sources contains its
entire quote. Any other quote is compared with every message that could be a better match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    format_string,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from keeplake.functions.values import with_pushdown_barrier
from keeplake.llm.groups import find_min_reachable_ids
from keeplake.operators.ordered import (
    max_before,
    previous,
    with_window_columns,
    sum_before,
)
from keeplake.operators.skew import lookup_join
from keeplake.sinks.workspace import materialize

_QUOTE_PREFIX = r"(?:[ \t]*+>)*+"

# Consecutive lines with an identical quote prefix.
_QUOTE_BLOCK = rf"(?md)^({_QUOTE_PREFIX}).*+(?:\n\1(?![ \t]*+>).*+)*+"

# A line such as "On Monday, Kim wrote:" directly before a more deeply quoted one.
_ATTRIBUTION = (
    rf"(?imud)^({_QUOTE_PREFIX}).{{0,200}}(?:wrote|writes|schrieb.{{0,80}}|a écrit|escribió) ?:[ \t]*+\n"
    r"(?:\1[ \t]*+\n)?(?=\1[ \t]*+>)"
)

_SENTENCE_BREAK = r"(?<=[.!?])\s++|\n\s*\n"

# Quotes sort first within a message, so a message is never the source of its own quotes.
_CHRONOLOGICAL_ORDER = ("sent_at", "message_id", "is_own")

# ChatML template for one turn.
TURN_FORMAT = "<|im_start|>%s\n%s<|im_end|>\n"


def link_replies(messages: DataFrame) -> DataFrame:
    """Group messages (``message_id``, ``sent_at``, ``role``, ``text``) into conversations.

    Returns those columns per message, with quotes and attribution lines stripped from ``text``,
    plus ``parent_id``, ``conversation_id`` (the conversation's smallest message id) and ``turn``.
    Turns are numbered chronologically from 0, so every reply follows its parent. If the parent is
    missing, a deeper quote links the reply to the nearest available ancestor.

    ``sent_at`` can be any orderable type; nulls sort first, and ties are broken by id. A null text
    is treated as empty, and a message with no matched quote starts a conversation. Rows with a null
    id are dropped. Rows are deduplicated by id, keeping the first by time, role and text. Other
    columns are ignored.
    """
    content = struct(
        "sent_at", *(col(c).cast("string").alias(c) for c in ("role", "text"))
    )
    normalised_text = regexp_replace(coalesce("text", lit("")), r"\r\n?", "\n")
    messages = materialize(
        messages.filter(col("message_id").isNotNull())
        .groupBy(col("message_id").cast("long").alias("message_id"))
        .agg(F.min(content).alias("content"))
        .select("message_id", "content.*")
        .withColumn("text", regexp_replace(normalised_text, _ATTRIBUTION, ""))
    )
    parents = materialize(_find_parents(materialize(_extract_sentences(messages))))
    components = find_min_reachable_ids(parents.toDF("left", "right")).toDF(
        "message_id", "least"
    )
    members = materialize(
        messages.join(components, "message_id", "left").select(
            "message_id",
            "sent_at",
            coalesce("least", "message_id").alias("conversation_id"),
        )
    )
    window_cols = {"turn": sum_before(lit(1))}
    turns = with_window_columns(
        members, ["conversation_id"], ["sent_at", "message_id"], window_cols
    ).drop("sent_at")
    unquoted_text = regexp_replace("text", r"(?md)^[ \t]*+>.*+\n?", "")
    return (
        messages.withColumn("text", btrim(unquoted_text, lit(" \t\n")))
        .join(parents, "message_id", "left")
        .join(turns, "message_id")
    )


def format_conversations(linked_messages: DataFrame, part_turns: int = 64) -> DataFrame:
    """Format the output of ``link_replies`` as ChatML, in parts of at most ``part_turns`` turns.

    Returns ``conversation_id``, ``part``, the part's ``message_ids`` and ``parent_ids`` in order,
    and its ``chat``. A null role defaults to "user".
    """
    formatted_turn = format_string(TURN_FORMAT, coalesce("role", lit("user")), "text")
    turn = struct("turn", "message_id", "parent_id", formatted_turn.alias("written"))
    return (
        linked_messages.groupBy(
            "conversation_id", floor(col("turn") / part_turns).alias("part")
        )
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .select(
            "conversation_id",
            "part",
            col("turns.message_id").alias("message_ids"),
            col("turns.parent_id").alias("parent_ids"),
            array_join("turns.written", "").alias("chat"),
        )
    )


def _extract_sentences(messages: DataFrame) -> DataFrame:
    """Return one row per sentence, with its quote ``level``, ``hash`` and ``length``."""
    blocks = regexp_extract_all("text", lit(_QUOTE_BLOCK), 0)
    level = regexp_count(regexp_extract("run", f"^{_QUOTE_PREFIX}", 0), lit(">"))
    sentences = split(
        regexp_replace("run", f"(?md)^{_QUOTE_PREFIX}", ""), _SENTENCE_BREAK
    )
    return (
        messages.select("message_id", "sent_at", explode(blocks).alias("run"))
        .withColumn("level", with_pushdown_barrier(level))
        .select("message_id", "sent_at", "level", explode(sentences).alias("sentence"))
        .withColumn(
            "plain", with_pushdown_barrier(_normalise_sentence(col("sentence")))
        )
        .filter(col("plain") != "")
        .select(
            "message_id",
            "sent_at",
            "level",
            xxhash64("plain").alias("hash"),
            length("plain").alias("length"),
        )
    )


def _normalise_sentence(sentence: Column) -> Column:
    return lower(regexp_replace(sentence, r"[^\p{L}\p{N}]++", ""))


def _find_parents(sentences: DataFrame) -> DataFrame:
    """Return the ``parent_id`` of each ``message_id`` that quotes an earlier message."""
    is_original = col("level") == 0
    source = struct("sent_at", "message_id")
    sentences = sentences.withColumns(
        {"is_own": is_original, "author": when(is_original, source)}
    )
    originals = (
        sentences.filter(is_original).select("hash", source.alias("source")).distinct()
    )
    quotes = materialize(_nearest_quotes(sentences))

    # A source of the entire quote cannot be later than the latest source of any of its sentences.
    candidates = quotes.withColumn(
        "source", F.min("source").over(Window.partitionBy("message_id"))
    )
    confirmed = lookup_join(candidates, originals, ["hash", "source"], "semi")
    matches = _score_matches(confirmed, "message_id").union(
        _score_matches(quotes, "message_id")
    )
    best_matches = materialize(_select_best_matches(matches))

    unresolved = materialize(_partially_matched_quotes(quotes, best_matches))
    if not unresolved.isEmpty():
        best_matches = _select_best_matches(
            best_matches.union(_best_alternative_matches(unresolved, originals))
        )
    return best_matches.select(
        "message_id", col("match.source.message_id").alias("parent_id")
    )


def _nearest_quotes(sentences: DataFrame) -> DataFrame:
    """Return each message's shallowest matched quoted sentences, with their latest ``source``."""
    with_source = with_window_columns(
        sentences, ["hash"], _CHRONOLOGICAL_ORDER, {"source": previous("author")}
    )
    return (
        with_source.filter(~col("is_own") & col("source").isNotNull())
        .withColumn("nearest", F.min("level").over(Window.partitionBy("message_id")))
        .filter(col("level") == col("nearest"))
        .groupBy("message_id", "sent_at", "hash", "source")
        .agg(F.sum("length").alias("length"))
    )


def _score_matches(sentences: DataFrame, key: str) -> DataFrame:
    """Build a ``match`` struct per ``key`` and source that sorts by matched length, then recency."""
    matched_lengths = sentences.groupBy(key, "source").agg(
        F.sum("length").alias("explained")
    )
    return matched_lengths.select(key, struct("explained", "source").alias("match"))


def _select_best_matches(matches: DataFrame) -> DataFrame:
    return matches.groupBy("message_id").agg(F.max("match").alias("match"))


def _partially_matched_quotes(quotes: DataFrame, best_matches: DataFrame) -> DataFrame:
    """Return sentences of quotes only partly covered by their ``match``, with a ``quote`` hash."""
    sentences = sort_array(collect_list(struct("hash", "length")))
    return quotes.join(
        quotes.groupBy("message_id")
        .agg(F.sum("length").alias("whole"), xxhash64(sentences).alias("quote"))
        .join(best_matches, "message_id")
        .filter(col("match.explained") < col("whole")),
        "message_id",
    )


def _best_alternative_matches(unresolved: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the best ``match`` per ``message_id`` among sources that could beat its current one.

    Uses prefix filtering: a source covers at most the rarest quoted sentence it contains plus all
    more frequent ones, so a sentence's sources become candidates only if that upper bound beats the
    current match. Identical quotes are scored once.
    """
    source_counts = materialize(
        originals.groupBy("hash").agg(count("*").alias("authors"))
    )
    frequency_window = Window.partitionBy("message_id").orderBy(desc("authors"), "hash")
    upper_bound = struct(
        F.sum("length").over(frequency_window).alias("explained"),
        F.min("source").over(frequency_window).alias("source"),
    )
    probe_sentences = lookup_join(unresolved, source_counts, "hash").withColumn(
        "at_most", upper_bound
    )
    probe_sentences = (
        probe_sentences.filter(col("at_most") > col("match"))
        .select("quote", "hash")
        .distinct()
    )
    candidates = materialize(
        probe_sentences.join(originals, "hash").select("quote", "source").distinct()
    )
    candidate_sentences = candidates.join(
        unresolved.select("quote", "hash", "length").distinct(), "quote"
    )
    scored = _score_matches(
        candidate_sentences.join(originals, ["hash", "source"], "semi"), "quote"
    )

    sources = scored.select(
        "quote", "match.source.*", "match", lit(True).alias("is_own")
    )
    replies = unresolved.select(
        "quote", "sent_at", "message_id", lit(False).alias("is_own")
    )
    timeline = materialize(
        sources.unionByName(replies.distinct(), allowMissingColumns=True)
    )
    with_best_match = with_window_columns(
        timeline, ["quote"], _CHRONOLOGICAL_ORDER, {"rival": max_before("match")}
    )
    return with_best_match.filter(~col("is_own")).select(
        "message_id", col("rival").alias("match")
    )
