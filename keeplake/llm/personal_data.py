"""Detect personally identifiable information (PII) by pattern bootstrapping, without UDFs.

Seeds are values with a recognisable format, identifiers that follow a known label, and any values
supplied by the caller. A *pattern* is the cue word before or after a mention, the punctuation
between them and the mention's coarse shape. Patterns and values form a graph that is scored
iteratively (after Agichtein and Gravano, "Snowball", 2000): a pattern is trusted if enough of its
values are known to be of one kind. Trusted patterns propagate that kind to their other values,
which in turn support further patterns. Every occurrence of a discovered value is reported.

Any other word, such as a password without a digit, is a candidate where it follows a label or
matches a trusted pattern, provided the pattern stays trusted with all such words counted. A word
that is far more frequent elsewhere, like "none" in "password: none", is reported only in those
contexts.

Values are stored only as hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    desc,
    exp,
    explode,
    inline,
    length,
    lit,
    log1p,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from keeplake.functions.values import any_of, with_pushdown_barrier
from keeplake.llm.mentions import (
    BASE_KINDS,
    CONTEXT_CHARS,
    IDENTIFIER,
    KEY_PREFIXES,
    SYMBOL_PATTERN,
    WORD_PATTERN,
    find_mentions,
    find_words,
    classify_by_format,
    may_hold_mention,
    text_hash,
)
from keeplake.operators.skew import is_broadcastable, lookup_join
from keeplake.sinks.workspace import materialize

# Per kind, the keywords that label a value when followed by ":" or "=".
LABELS = {
    "secret": ("password", "passwd", "pwd", "secret", "token", "apikey", "api_key"),
    "account": ("account", "iban", "passport", "ssn"),
}

_ACCESS_KEY = rf"^(?:{'|'.join(KEY_PREFIXES)}).{{16}}"
_NOT_A_LETTER = r"\P{L}+"
_MAX_SEPARATOR_CHARS = 5
_CUE_SEPARATOR = rf"[^\p{{L}}\p{{N}}\n]{{1,{_MAX_SEPARATOR_CHARS}}}"

# A cue is extracted from a slice of its line. It is also a token of the full line, unless the slice
# splits the word, changes how a sigma is lowercased, or has a letter too new for Java's regexes.
_MAY_ALTER_CUE = rf"\p{{L}}{{{CONTEXT_CHARS - _MAX_SEPARATOR_CHARS}}}|[Σ\p{{Cn}}]"

# Up to this many substring searches are far cheaper than tokenising the text.
_MAX_FILTER_CUES = 10


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and iteration limit for pattern bootstrapping.

    A pattern's confidence is the summed confidence of its values of one kind, divided by its total
    value count plus one. To be trusted, it needs ``min_confidence`` and ``min_support`` such
    values. At least ``min_specificity`` of its cue word's occurrences in the corpus must be
    adjacent to a mention, which excludes stop words like "the". Bootstrapping stops when nothing
    new is found, or after ``iterations``.
    """

    iterations: int = 4
    min_confidence: float = 0.5
    min_support: int = 3
    min_specificity: float = 0.05


def personal_data_spans(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return one row per PII span in the documents (``doc_id``, ``text``).

    A span has ``doc_id``, ``text_hash``, ``kind``, ``start`` and ``end`` (code points, end
    exclusive), ``byte_start`` and ``byte_end``, a ``confidence``, and ``is_base``, which is true if
    its format alone identifies it as one of ``BASE_KINDS``. Spans of different base kinds may
    overlap; other spans never do. ``seeds`` may list known identifiers as ``kind`` and ``value``.

    Null and empty texts have no spans, and long texts are not truncated. Ids are passed through and
    may be null. Duplicate rows yield their spans once, and ``text_hash`` distinguishes texts that
    share an id. If two kinds tie for a value, the last by name is used. Other columns are ignored.
    """
    return _detect_spans(documents, seeds, settings)[0]


def with_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` array, sorted by start, base kinds first on ties."""
    kind_position = array_position(lit(list(BASE_KINDS)), col("kind"))
    rank = (
        when(col("is_base"), kind_position).otherwise(len(BASE_KINDS) + 1).alias("rank")
    )
    span = struct("start", rank, "end", "kind", "is_base", "confidence")
    rows = documents.select("doc_id", text_hash().alias("text_hash"))
    return _with_span_items(rows, spans.withColumn("item", span)).select(
        "doc_id",
        transform("items", lambda item: item.dropFields("rank")).alias("spans"),
    )


def redact(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace each span in ``text`` with a tag such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are merged and take the tag of the first. A null text stays null.
    """
    text_window = Window.partitionBy("doc_id", "text_hash")
    ordered_window = text_window.orderBy("byte_start", desc("byte_end"), "kind")
    max_prev_end = F.max("byte_end").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    tag = concat(lit("["), upper("kind"), lit("]")).alias("tag")
    redaction = struct(
        "byte_start", coalesce(max_prev_end, lit(0)).alias("reach"), "byte_end", tag
    )
    rows = documents.select(
        "doc_id", text_hash().alias("text_hash"), struct("*").alias("row")
    )
    rows = _with_span_items(rows, spans.withColumn("item", redaction))

    def apply_redactions(text_bytes: Column) -> Column:
        # Slicing by bytes is O(slice length); slicing by characters would be O(offset).
        def slice_bytes(start: Column, stop: Column) -> Column:
            return text_bytes.substr(
                (start + 1).cast("int"), (stop - start).cast("int")
            ).cast("string")

        leading_spans = F.filter(
            "items", lambda span: span["byte_start"] >= span["reach"]
        )
        segments = transform(
            leading_spans,
            lambda span: concat(slice_bytes(span.reach, span.byte_start), span.tag),
        )
        suffix = slice_bytes(array_max(col("items.byte_end")), length(text_bytes))
        return concat(array_join(segments, ""), suffix)

    text = col("row.text").cast("string")
    redacted_text = transform(array(text.cast("binary")), apply_redactions)[0]
    row = col("row").withField(
        "text", when(size("items") > 0, redacted_text).otherwise(text)
    )
    return rows.select(inline(array(row)))


def without_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Detect and redact PII in every row, as ``personal_data_spans`` followed by ``redact`` would.

    Patterns are learned from all texts, but texts that cannot contain a span skip the join.
    """
    spans, has_plain_words = _detect_spans(documents, seeds, settings)
    if has_plain_words:
        return redact(documents, spans)
    may_contain_pii = may_hold_mention(col("text").cast("string"))
    return redact(documents.filter(may_contain_pii), spans).union(
        documents.filter(~may_contain_pii)
    )


def _detect_spans(
    documents: DataFrame, seeds: DataFrame | None, settings: BootstrapConfig
) -> tuple[DataFrame, bool]:
    """Return the spans and whether they include plain words, which can occur in any text."""
    documents = documents.select("doc_id", col("text").cast("string"))
    mentions = materialize(_featurise_mentions(find_mentions(documents)))
    flagged_words = _featurise_mentions(
        find_words(documents.filter(_has_label(col("text"))), _may_hold_seed)
    )
    flagged_words = materialize(flagged_words.filter(col("seed_kind").isNotNull()))

    user_seeds = mentions.select("instance", "kind").limit(0)
    if seeds is not None:
        user_seeds = user_seeds.union(
            seeds.select(xxhash64(col("value").cast("string")), "kind")
        )
    known_values = user_seeds.union(
        mentions.union(flagged_words).select("instance", "seed_kind")
    )
    known_values = (
        known_values.dropna().groupBy("instance").agg(F.max("kind").alias("kind"))
    )
    known_values = materialize(known_values.withColumn("confidence", lit(1.0)))

    words = _propagate_mentions(flagged_words, user_seeds, documents, settings)
    graph = None
    for _ in range(settings.iterations):
        if graph is None:
            graph = materialize(
                _build_pattern_graph(mentions.union(words), documents, settings)
            )
        trusted_patterns, new_values = _discover_patterns_and_values(
            graph, known_values, settings
        )
        if not trusted_patterns.isEmpty():
            new_words, word_values = _discover_words(
                documents, graph, trusted_patterns, known_values, settings
            )
            new_words = materialize(new_words.subtract(flagged_words))
            if not new_words.isEmpty():
                flagged_words = flagged_words.union(new_words)
                words = _propagate_mentions(
                    flagged_words, user_seeds, documents, settings
                )
                graph = None
                new_values = materialize(
                    new_values.union(word_values.join(new_values, "instance", "anti"))
                )
        if graph is not None and new_values.isEmpty():
            break
        known_values = known_values.union(new_values)

    is_base = col("kind") != IDENTIFIER
    location_cols = ("doc_id", "text_hash", "start", "end", "byte_start", "byte_end")
    base_spans = mentions.filter(is_base).select(
        *location_cols, "kind", lit(1.0).alias("confidence")
    )
    candidates = (
        mentions.filter(~is_base).union(words).select(*location_cols, "instance")
    )
    inferred_spans = lookup_join(candidates, known_values, "instance")
    spans = base_spans.withColumn("is_base", lit(True)).unionByName(
        inferred_spans.drop("instance").withColumn("is_base", lit(False))
    )
    return spans, not words.isEmpty()


def _label_pattern(labels: tuple[str, ...]) -> str:
    return rf"""(?<!\p{{L}})(?:{"|".join(labels)})["']? ?[:=] ?["']?"""


def _may_hold_label(text: Column) -> Column:
    return text.contains(":") | text.contains("=")


def _may_hold_seed(text: Column) -> Column:
    return _may_hold_label(text) | may_hold_mention(text)


def _has_label(text: Column) -> Column:
    """Check for a label by looking behind each ":" and "=", to avoid testing every position."""
    label_regex = f"[:=](?<={_label_pattern(sum(LABELS.values(), ()))})"
    return _may_hold_label(text) & lower(text).rlike(label_regex)


def _hash_words(text: Column) -> Column:
    return transform(
        regexp_extract_all(text, lit(WORD_PATTERN), 0), lambda word: xxhash64(word)
    )


def _cue_words(lower_text: Column) -> Column:
    return split(lower_text, _NOT_A_LETTER)


def _cue_line_filter(cues: DataFrame, lower_text: Column) -> Column:
    """Keep the lines that contain one of ``cues``, or all lines if there are too many cues."""
    cue_list = [row.cue for row in cues.take(_MAX_FILTER_CUES + 1)]
    if len(cue_list) > _MAX_FILTER_CUES:
        return lower_text
    lines = F.filter(
        split(lower_text, "\n"), lambda line: any_of(map(line.contains, cue_list))
    )
    return concat_ws("\n", lines)


def _filter_documents_containing(
    documents: DataFrame, tokens: Column, targets: DataFrame
) -> DataFrame:
    """Keep documents with ``tokens`` in the single-column ``targets``; add matches as ``held``."""
    [join_key] = targets.columns
    hashed = documents.withColumn("holder", with_pushdown_barrier(text_hash()))
    matches = lookup_join(
        hashed.select("holder", explode(tokens).alias(join_key)),
        targets,
        join_key,
        "semi",
    )
    matches_by_text = materialize(
        matches.groupBy("holder").agg(collect_set(join_key).alias("held"))
    )
    return documents.join(matches_by_text, text_hash() == col("holder")).drop("holder")


def _propagate_mentions(
    flagged_words: DataFrame,
    user_seeds: DataFrame,
    documents: DataFrame,
    settings: BootstrapConfig,
) -> DataFrame:
    """Extend ``flagged_words`` with all occurrences of sufficiently specific ones and user seeds."""
    if flagged_words.isEmpty() and user_seeds.isEmpty():
        return flagged_words
    word_hashes = _hash_words(col("text"))
    flagged_counts = materialize(
        flagged_words.groupBy("instance").agg(count("*").alias("announced"))
    )
    occurrences = documents.select(explode(word_hashes).alias("instance"))
    if is_broadcastable(flagged_counts):
        occurrences = occurrences.join(flagged_counts, "instance", "semi")
    specific_words = (
        occurrences.groupBy("instance")
        .count()
        .join(flagged_counts, "instance")
        .filter(col("announced") >= settings.min_specificity * col("count"))
    )
    targets = materialize(
        specific_words.select("instance")
        .union(user_seeds.select("instance"))
        .distinct()
    )
    matching_docs = _filter_documents_containing(documents, word_hashes, targets)
    words = _featurise_mentions(
        find_words(
            matching_docs, lambda line: arrays_overlap(_hash_words(line), "held")
        )
    )
    words = lookup_join(words, targets, "instance", "semi")
    return materialize(flagged_words.unionByName(words).distinct())


def _discover_words(
    documents: DataFrame,
    graph: DataFrame,
    trusted_patterns: DataFrame,
    known_values: DataFrame,
    settings: BootstrapConfig,
) -> tuple[DataFrame, DataFrame]:
    """Return words whose patterns stay trusted with all matches counted, and the new values."""

    def may_contain_cue(line: Column) -> Column:
        return arrays_overlap(_cue_words(lower(line)), "held") | line.rlike(
            _MAY_ALTER_CUE
        )

    graph = lookup_join(graph, trusted_patterns, "pattern", "semi")
    cues = materialize(graph.select("cue").distinct())
    matching_docs = _filter_documents_containing(
        documents, _cue_words(_cue_line_filter(cues, lower("text"))), cues
    )
    words = _featurise_mentions(find_words(matching_docs, may_contain_cue))
    candidates = words.withColumn("pattern", explode("patterns.pattern"))
    candidates = materialize(
        lookup_join(candidates, trusted_patterns, "pattern", "semi")
    )
    if candidates.isEmpty():
        return candidates.select(*words.columns), known_values.limit(0)
    edges = graph.select("pattern", "instance").union(
        candidates.select("pattern", "instance")
    )
    trusted_patterns, new_values = _discover_patterns_and_values(
        edges.distinct(), known_values, settings
    )
    return (
        lookup_join(candidates, trusted_patterns, "pattern", "semi").select(
            *words.columns
        ),
        new_values,
    )


def _with_span_items(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """Add a sorted ``items`` array to each row, with the ``item`` of every span in its text."""
    items_by_text = spans.groupBy(struct("doc_id", "text_hash").alias("owner"))
    items_by_text = materialize(
        items_by_text.agg(sort_array(collect_list("item")).alias("items"))
    )
    joined = rows.join(
        items_by_text, struct("doc_id", "text_hash") == col("owner"), "left"
    )
    return joined.withColumn("items", coalesce("items", array()))


def _featurise_mentions(mentions: DataFrame) -> DataFrame:
    """Replace each mention's text with its hashed ``instance``, ``seed_kind`` and ``patterns``."""
    value = col("value")
    before = lower("before")
    after = lower("after")
    seed_kind = when(col("kind") != IDENTIFIER, col("kind"))
    seed_kind = seed_kind.when(value.rlike(_ACCESS_KEY), "secret")
    for kind, labels in LABELS.items():
        label_regex = rf"{_label_pattern(labels)}{SYMBOL_PATTERN}*+\z"
        seed_kind = seed_kind.when(before.rlike(label_regex), kind)
    # Adjacent numbers merge into one invalid match, although each may be valid on its own.
    seed_kind = seed_kind.otherwise(classify_by_format(value))

    # Two flags: whether the value contains letters, and whether it contains punctuation.
    shape = concat(
        *(value.rlike(c).cast("int").cast("string") for c in ("[A-Za-z]", r"\W|_"))
    )

    def build_pattern(side: str, context: Column) -> Column:
        cue = regexp_extract(context, r"\p{L}+", 0)
        return struct(
            xxhash64(lit(side), context, shape).alias("pattern"), cue.alias("cue")
        )

    patterns = array(
        build_pattern(
            "before",
            regexp_extract(before, rf"(?<!\p{{L}})\p{{L}}++{_CUE_SEPARATOR}\z", 0),
        ),
        build_pattern("after", regexp_extract(after, rf"^{_CUE_SEPARATOR}\p{{L}}+", 0)),
    )
    features = {
        "instance": xxhash64(value),
        "seed_kind": seed_kind,
        "patterns": patterns,
    }
    return mentions.withColumns(features).drop("value", "before", "after")


def _build_pattern_graph(
    mentions: DataFrame, documents: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return the edges (``cue``, ``pattern``, ``instance``) whose cue meets ``min_specificity``."""
    edges = materialize(
        mentions.select("instance", inline("patterns"))
        .filter(col("cue") != "")
        .groupBy("cue", "pattern", "instance")
        .count()
    )
    cues = materialize(
        edges.groupBy("cue")
        .agg(F.sum("count").alias("beside_mentions"), count("*").alias("edges"))
        .filter(col("edges") >= settings.min_support)
    )
    words = _cue_words(lower(col("text").cast("string")))
    occurrences = documents.select(explode(words).alias("cue"))
    if is_broadcastable(cues):
        occurrences = occurrences.join(cues, "cue", "semi")
    specific_cues = (
        occurrences.groupBy("cue")
        .count()
        .join(cues, "cue")
        .filter(col("beside_mentions") >= settings.min_specificity * col("count"))
    )
    return lookup_join(edges, materialize(specific_cues), "cue", "semi").drop("count")


def _discover_patterns_and_values(
    graph: DataFrame, known_values: DataFrame, settings: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the patterns trusted given ``known_values``, and the new values scored by them."""
    labelled_edges = materialize(
        lookup_join(graph.drop("cue"), known_values, "instance", "left")
    )
    trusted_patterns = materialize(
        labelled_edges.groupBy("pattern", "kind")
        .agg(count("*").alias("support"), F.sum("confidence").alias("evidence"))
        .withColumn("values", F.sum("support").over(Window.partitionBy("pattern")))
        .withColumn("trust", col("evidence") / (col("values") + 1))
        .filter(col("support") >= settings.min_support)
        .filter(col("trust") >= settings.min_confidence)
        .select("pattern", "kind", "trust")
    )
    unlabelled_edges = labelled_edges.filter(col("kind").isNull()).select(
        "pattern", "instance"
    )
    # Noisy-OR: a value is a false positive only if all its supporting patterns are wrong.
    confidence = 1 - exp(F.sum(log1p(-col("trust"))))
    return trusted_patterns, materialize(
        lookup_join(unlabelled_edges, trusted_patterns, "pattern")
        .groupBy("instance", "kind")
        .agg(F.round(confidence, 9).alias("confidence"))
        .groupBy("instance")
        .agg(F.max(struct("confidence", "kind")).alias("best"))
        .select("instance", "best.kind", "best.confidence")
    )
