"""Text sanitisation based on term disclosure risk (Sánchez and Batet, "C-sanitized", 2016).

The protected entities are the values of selected PII types. Masking them is not enough when a
co-occurring term, such as a surname or a street, can identify one. That risk is measured as

    disclosure = PMI(entity; term) / IC(entity)

the fraction of the entity's information that the term reveals: 0 if they are independent, and 1 if
the term never occurs without it. PMI and IC are estimated from corpus-wide document frequencies.

Only built-in expressions are used. Texts without an entity are counted but never shuffled. Counts
are pre-aggregated before shuffles and materialised before joins, which lets adaptive execution
split a skewed entity or term across many tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    flatten,
    greatest,
    inline,
    lag,
    least,
    left,
    length,
    lit,
    log,
    lower,
    posexplode,
    repeat,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
    zip_with,
)

from loadwright.functions.columns import bind_once
from loadwright.llm.exchange import Spool
from loadwright.llm.personal_data import ALL_DETECTORS, TERM_CHARACTER, PiiDetector
from loadwright.llm.workspace import Workspace, with_row_id

GENERALISED, REMOVED = "generalised", "removed"

_TERM_DETECTOR = PiiDetector("term", f"{TERM_CHARACTER}+")
_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"

# The term list is scanned linearly for every token, so longer lists are filtered by a join instead.
_MAX_SEARCHED_TERMS = 256


@dataclass(frozen=True)
class RedactionPolicy:
    """The PII types to protect and the disclosure thresholds for related terms.

    A term and an entity co-occur in every document that contains both, at any distance. The term is
    replaced by its class at a disclosure of `generalise_at` or more, and removed at `remove_at` or
    more. Most people are mentioned once, and counts from one text cannot distinguish its rare words.
    Co-occurrence in a single text therefore only counts if the term is inside the entity or within
    `window` terms of it. A higher `min_texts` requires that many distinct texts, at any distance.
    """

    kinds: Sequence[PiiDetector] = ALL_DETECTORS
    window: int = 5
    min_texts: int = 1
    generalise_at: float = 0.9
    remove_at: float = 0.99


def sanitise(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    text_column: str = "text",
) -> DataFrame:
    """Redact entities and the terms that disclose them, adding `spans` and `sanitised_text`.

    A span has a `kind`, a `start` and an exclusive `end`, as zero-based code point offsets. Spans
    are sorted by start, then in `policy.kinds` order. An entity is replaced by a mask such as
    `[EMAIL]`, and overlapping entities share the first one's mask. If a term discloses an entity in
    the same text, all its occurrences in that text are `removed`, or `generalised` to `[NUMBER]`,
    `[NAME]` or `[TERM]`. An entity that appears in every document cannot be disclosed.

    Texts without an entity, including null and empty ones, are unchanged and have no spans. Texts
    are never truncated. Ids are ignored: duplicate rows count as separate documents, but not as
    distinct texts, and get identical results. Empty input produces empty output.
    """
    workspace = Workspace(docs, text=text_column)
    text = coalesce("text", lit(""))
    has_entity = greatest(
        lit(False), *[detector.occurs_in(text) for detector in policy.kinds]
    )
    pii_docs = with_row_id(workspace.rows.filter(has_entity))
    mentions = Spool(_find_mentions(pii_docs, policy)).rows
    disclosing_terms = Spool(
        _find_disclosing_terms(workspace.rows, pii_docs, mentions, policy)
    ).rows
    spans = mentions.select("row", "start", "rank", "end", "kind", "mask").unionByName(
        _find_term_spans(pii_docs, disclosing_terms, policy)
    )
    redacted = pii_docs.join(_collect_sorted_spans(spans), "row").select(
        *workspace.columns,
        transform("cuts", lambda span: struct(span.kind, span.start, span.end)).cast(
            _SPANS_TYPE
        ),
        _mask_spans(col("text"), col("cuts")),
    )
    unchanged = workspace.rows.filter(~has_entity).withColumns(
        {"spans": array().cast(_SPANS_TYPE), "sanitised_text": col("text")}
    )
    return workspace.result(unchanged.union(redacted), "spans", "sanitised_text")


def _find_mentions(pii_docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return one row per entity mention, with its span and the bounds of its context window."""
    text = col("text")

    def find_candidates(rank: int, detector: PiiDetector) -> Column:
        def build_candidate(gap: Column, value: Column) -> Column:
            segment = concat(gap, value)
            return struct(
                lit(rank).alias("rank"),
                lit(detector.name).alias("kind"),
                length(gap).alias("gap"),
                value.alias("value"),
                (value.isNotNull() & detector.is_valid(value)).alias("is_valid"),
                size(_TERM_DETECTOR.matches(segment)).alias("terms"),
                left(segment, lit(1)).alias("opening"),
            )

        matches = zip_with(
            split(text, detector.pattern), detector.matches(text), build_candidate
        )
        return when(detector.occurs_in(text), matches)

    candidates = array_compact(
        array(*[find_candidates(*entry) for entry in enumerate(policy.kinds)])
    )
    exploded = pii_docs.select(
        "row", xxhash64(text).alias("digest"), posexplode(flatten(candidates))
    )
    window_spec = Window.partitionBy("row", "rank").orderBy("pos")
    # A term that continues from the previous match has already been counted.
    boundary_chars = concat(lag(right("value", lit(1))).over(window_spec), "opening")
    new_terms = col("terms") - when(
        boundary_chars.rlike(TERM_CHARACTER * 2), 1
    ).otherwise(0)
    first_term = col("last_term") - size(_TERM_DETECTOR.matches(col("value"))) + 1
    return (
        _with_offsets(exploded.select("row", "digest", "pos", "col.*"), window_spec)
        .withColumn("new_terms", new_terms)
        .withColumn("last_term", F.sum("new_terms").over(window_spec))
        .filter("is_valid")
        .select(
            *("row", "digest", "rank", "kind", "start", "end"),
            greatest(first_term - policy.window, lit(1))
            .cast("int")
            .alias("close_from"),
            (col("last_term") + policy.window).cast("int").alias("close_to"),
            concat_ws(":", "kind", lower("value")).alias("entity"),
            concat(lit("["), upper("kind"), lit("]")).alias("mask"),
        )
    )


def _find_disclosing_terms(
    corpus: DataFrame, pii_docs: DataFrame, mentions: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return each `row` and `term` that reaches a policy threshold, with its maximum `disclosure`."""
    information_content = log(lit(corpus.count()) / col("with_entity"))
    threshold = min(policy.generalise_at, policy.remove_at)

    def compute_disclosure(joint_count: Column) -> Column:
        return try_divide(
            information_content + log(joint_count / col("with_term")),
            information_content,
        )

    exploded_term = explode(array_distinct(_extract_terms(col("text")))).alias("term")
    term_counts = Spool(
        corpus.select(exploded_term).groupBy("term").agg(count("*").alias("with_term"))
    )
    mentions_with_stats = Spool(
        mentions.join(Spool(_compute_entity_stats(mentions)).rows, "entity")
    ).rows

    # An entity found in one text, or a term found in one document, cannot co-occur in several texts.
    recurring = (
        mentions_with_stats.filter("recurs")
        .select("row", "digest", "circle", "with_entity")
        .distinct()
    )
    document_pairs = (
        pii_docs.join(recurring, "row", "left_semi")
        .select("row", exploded_term)
        .join(term_counts.rows.filter("with_term > 1"), "term")
        .join(recurring, "row")
        .withColumn("close", lit(False))
    )
    nearby_pairs = (
        _find_nearby_terms(pii_docs, mentions_with_stats)
        .join(term_counts.rows, "term")
        .withColumn("close", lit(True))
    )
    # The joint count is bounded by the smaller frequency, so this prunes no disclosing pairs.
    may_disclose = compute_disclosure(least("with_entity", "with_term")) >= threshold
    pair_columns = ("circle", "with_entity", "term", "with_term")
    cooccurrences = Spool(
        document_pairs.unionByName(nearby_pairs)
        .filter(may_disclose)
        .groupBy("row", "digest", *pair_columns)
        .agg(F.max("close").alias("close"))
    ).rows
    disclosing_pairs = (
        cooccurrences.groupBy(*pair_columns)
        .agg(
            count("*").alias("with_both"),
            count_distinct("digest").alias("texts"),
            F.max("close").alias("close"),
        )
        .filter(
            (col("texts") >= policy.min_texts) & ((col("texts") > 1) | col("close"))
        )
        .select(
            "circle", "term", compute_disclosure(col("with_both")).alias("disclosure")
        )
        .filter(col("disclosure") >= threshold)
    )
    scored = cooccurrences.join(Spool(disclosing_pairs).rows, ["circle", "term"])
    return scored.groupBy("row", "term").agg(F.max("disclosure").alias("disclosure"))


def _compute_entity_stats(mentions: DataFrame) -> DataFrame:
    """Return the document frequency of each `entity` and whether it `recurs` in distinct texts.

    `circle` is a fingerprint of its document set. Entities with the same fingerprint have the same
    co-occurrence counts, so a repeated list of addresses is paired with its terms only once.
    """
    fingerprint = concat_ws(":", F.min("row"), count("*"), bit_xor(xxhash64("row")))
    return (
        mentions.select("entity", "row", "digest")
        .distinct()
        .groupBy("entity")
        .agg(
            count("*").alias("with_entity"),
            (F.min("digest") < F.max("digest")).alias("recurs"),
            fingerprint.alias("circle"),
        )
    )


def _find_nearby_terms(
    pii_docs: DataFrame, mentions_with_stats: DataFrame
) -> DataFrame:
    """Return one row per mention and distinct `term` in its context window."""
    mention_struct = struct("circle", "with_entity", "close_from", "close_to")
    mentions_by_row = mentions_with_stats.groupBy("row", "digest").agg(
        collect_list(mention_struct).alias("mentions")
    )

    def extract_contexts(terms: Column) -> Column:
        def add_context(mention: Column) -> Column:
            context = F.slice(
                terms, mention.close_from, mention.close_to - mention.close_from + 1
            )
            return mention.withField("beside", array_distinct(context))

        return transform("mentions", add_context)

    return (
        pii_docs.join(mentions_by_row, "row")
        .select(
            "row",
            "digest",
            inline(bind_once(_extract_terms(col("text")), extract_contexts)),
        )
        .select(
            "row", "digest", "circle", "with_entity", explode("beside").alias("term")
        )
    )


def _find_term_spans(
    pii_docs: DataFrame, disclosing_terms: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return a span for every occurrence of a text's disclosing terms.

    Other terms are blanked first to keep them out of the sort and the join.
    """
    text, value = col("text"), col("value")
    tokens = zip_with(
        split(text, _TERM_DETECTOR.pattern),
        _TERM_DETECTOR.matches(text),
        lambda gap, term: struct(length(gap).alias("gap"), term.alias("value")),
    )
    terms_by_row = disclosing_terms.groupBy("row").agg(
        collect_list("term").alias("sought")
    )
    # Repartition before exploding the texts to avoid shuffling individual terms.
    affected_docs = pii_docs.join(terms_by_row, "row").repartition("row")
    blanked = affected_docs.withColumn("text", _blank_other_terms(text, col("sought")))
    exploded = blanked.select("row", posexplode(tokens))
    window_spec = Window.partitionBy("row").orderBy("pos")
    token_spans = _with_offsets(exploded.select("row", "pos", "col.*"), window_spec)
    should_remove = col("disclosure") >= policy.remove_at
    class_mask = when(value.rlike(r"\p{N}"), "[NUMBER]").when(
        value.rlike(r"^\p{Lu}"), "[NAME]"
    )
    return (
        token_spans.withColumn("term", lower(value))
        .join(disclosing_terms, ["row", "term"])
        .select(
            *("row", "start", "end"),
            lit(len(policy.kinds)).alias("rank"),
            when(should_remove, REMOVED).otherwise(GENERALISED).alias("kind"),
            when(should_remove, "")
            .otherwise(class_mask.otherwise("[TERM]"))
            .alias("mask"),
        )
    )


def _blank_other_terms(text: Column, target_terms: Column) -> Column:
    """Blank terms not in `target_terms`, preserving offsets, unless the list is too long to scan."""

    def blank_segment(gap: Column, term: Column) -> Column:
        blank = repeat(lit(" "), length(term))
        return concat(
            gap, when(array_contains(target_terms, lower(term)), term).otherwise(blank)
        )

    segments = zip_with(
        split(text, _TERM_DETECTOR.pattern), _TERM_DETECTOR.matches(text), blank_segment
    )
    return when(size(target_terms) > _MAX_SEARCHED_TERMS, text).otherwise(
        array_join(segments, "")
    )


def _collect_sorted_spans(spans: DataFrame) -> DataFrame:
    """Collect each row's sorted spans into `cuts`, with `covered` as the maximum preceding end.

    Term spans contained in an entity are dropped, and a term that partially overlaps an entity
    does not replace the entity's mask.
    """
    window_spec = Window.partitionBy("row").orderBy("start", "rank")
    preceding_window = window_spec.rowsBetween(Window.unboundedPreceding, -1)
    is_entity = ~col("kind").isin(GENERALISED, REMOVED)
    max_preceding_end = F.max("end").over(preceding_window)
    is_masked = col("start") < F.max(when(is_entity, col("end"))).over(preceding_window)
    span = struct("start", "rank", "end", "kind", "mask", "covered")
    return (
        spans.withColumn("covered", coalesce(max_preceding_end, lit(0)))
        .withColumn("mask", when(is_masked, "").otherwise(col("mask")))
        .filter(is_entity | (col("end") > col("covered")))
        .groupBy("row")
        .agg(sort_array(collect_list(span)).alias("cuts"))
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its mask.

    The text is split into characters once, because every UTF-8 substring would scan from the start.
    """

    def rebuild_text(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.slice(
                characters, (start + 1).cast("int"), (end - start).cast("int")
            )
            return array_join(segment, "")

        def render_span(span: Column) -> Column:
            return concat(
                slice_text(span.covered, greatest(span.start, span.covered)), span.mask
            )

        suffix = slice_text(array_max(spans["end"]), size(characters))
        return concat(array_join(transform(spans, render_span), ""), suffix)

    return bind_once(split(text, ""), rebuild_text)


def _with_offsets(matches: DataFrame, window_spec: Window) -> DataFrame:
    """Add `start` and `end` offsets for each `value`, given the length of the `gap` before it."""
    cumulative_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_end = matches.withColumn(
        "end", F.sum(col("gap") + length("value")).over(cumulative_window)
    )
    return with_end.withColumn("start", col("end") - length("value"))


def _extract_terms(text: Column) -> Column:
    return _TERM_DETECTOR.matches(lower(text))
