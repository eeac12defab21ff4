"""Information-theoretic PII sanitisation, implemented entirely with Spark SQL functions.

Regex patterns with validators detect the protected entities: email and IP addresses, card and phone numbers, and any
configured names. Redacting these is not enough if another term reveals one. Following Sánchez and Batet, "C-sanitized",
a term t discloses the fraction PMI(c, t) / IC(c) of the information in an entity c, estimated from their co-occurrence
across the corpus. A term above the disclosure threshold is replaced by its generalisation, or removed if the
generalisation also exceeds the threshold.
"""

import codecs
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelloom.functions.arrays import let
from labelloom.llm.expressions import (
    TERM_CHARACTER,
    find_matches,
    prefix_scan,
    terms,
    text_or_empty,
)
from labelloom.llm.joins import look_up, prepare_lookup_table
from labelloom.llm.steps import select_id_and_text, checkpoint_rows

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, value: string, replacement: string>>"
REMOVED = "<removed>"
SEPARATOR = " "


def _digits(number: Column) -> Column:
    return find_matches(number, "[0-9]")


def _is_ipv4_address(address: Column) -> Column:
    return F.forall(
        F.split(address, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(number: Column) -> Column:
    def luhn_value(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + index_from_right % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = F.aggregate(
        F.transform(F.reverse(_digits(number)), luhn_value),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.size(_digits(number)).between(16, 19) & (checksum % 10 == 0)


class Detector(NamedTuple):
    """An entity regex (`pattern`) and its validator (`accepts`). The cheaper `cue` regex pre-filters the texts."""

    cue: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda value: F.lit(True)


# The lookbehinds and possessive quantifiers do not affect the matches. They keep matching linear-time and avoid stack
# overflows on very long runs.
DETECTORS = {
    "email": Detector(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    "ip": Detector(
        "[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address
    ),
    "card": Detector("[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": Detector(
        "[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda number: F.size(_digits(number)).between(8, 15),
    ),
}


def first_letters(term: Column) -> Column:
    """Apply the default generalisation, as for postal codes: `90210` becomes `902*`. Return null for short terms."""
    return F.when(F.length(term) > 3, F.concat(F.substring(term, 1, 3), F.lit("*")))


@dataclass(frozen=True)
class Policy:
    """The entities to protect and the maximum disclosure allowed per term.

    A term co-occurs with an entity if both appear in the same document. An association needs at least `min_texts`
    distinct texts; with fewer it is indistinguishable from chance. `generalise` maps a lowercase term to a broader
    one, or to null. `protected` lists additional entities, matched case-insensitively as whole words.
    """

    max_disclosure: float = 0.95
    min_texts: int = 3
    generalise: Callable[[Column], Column] = first_letters
    protected: Sequence[str] = ()

    def detectors(self) -> dict[str, Detector]:
        """Return the detectors, keyed by entity kind."""
        names = sorted(filter(None, self.protected), key=len, reverse=True)
        names_pattern = "(?iu:%s)" % "|".join(
            "".join(rf"\x{{{ord(letter):x}}}" for letter in name) for name in names
        )
        names_detector = Detector(
            names_pattern, f"(?<!{TERM_CHARACTER}){names_pattern}(?!{TERM_CHARACTER})"
        )
        return {**DETECTORS, "protected": names_detector} if names else DETECTORS


def sanitise(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Redact PII and return one row per input row: doc_id, spans as (kind, start, end), and the sanitised text.

    Span offsets are in code points, end exclusive. Spans are ordered by kind and then start, with revealing terms last
    under the kind `term`. Spans of different kinds may overlap, in which case they share the first span's placeholder.
    Null text stays null and has no spans, and long texts are not truncated. Null and duplicate ids pass through, other
    columns are ignored, and empty input produces empty output.
    """
    input_df = select_id_and_text(docs)
    joined_df, result = _prepare_sanitisation(input_df, policy)
    return joined_df.select(input_df["doc_id"], F.inline(F.array(result)))


def sanitise_in_place(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return `docs` with its original columns, replacing the text with the output of `sanitise`."""
    joined_df, result = _prepare_sanitisation(docs, policy)
    return joined_df.select(
        [
            result["text"].alias(name) if name == "text" else docs[f"`{name}`"]
            for name in docs.columns
        ]
    )


def find_revealing_terms(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return (term, disclosure, replacement) for each lowercase term or generalisation above the disclosure threshold.

    With n as the document count, disclosure is 1 - log(n(t) / n(c, t)) / log(n / n(c)). An entity mentioned in every
    document carries no information. All counts are at document level.

    Three bounds prune the join between terms and entities without affecting the result:

    1. Since n(c, t) <= n(c), a term can only exceed the threshold if n(t) < n(c) * (n / n(c)) ^ (1 - max_disclosure).
    2. Disclosure is highest for an entity that appears in exactly those of the term's texts that mention any entity.
       If this upper bound is within the threshold, the term is safe.
    3. If such an entity exists, as for each name in an address list, the upper bound is the term's disclosure.
    """
    return _find_revealing_terms(_build_profiles(docs, F.lit(0), policy), policy)


def _build_profiles(docs: DataFrame, row_key: Column, policy: Policy) -> DataFrame:
    """Checkpoint each row's key, text_hash, and distinct entities and terms so aggregations do not rescan the text.

    Terms are stored as one delimited string, which takes a third of the space of an array.
    """
    text = text_or_empty(docs["text"])
    joined_terms = F.array_join(_distinct_terms(text), SEPARATOR)
    profiles = docs.select(
        row_key, F.xxhash64(text), _distinct_entities(text, policy), joined_terms
    )
    return checkpoint_rows(profiles.toDF("row_key", "text_hash", "entities", "terms"))


def _find_revealing_terms(profiles: DataFrame, policy: Policy) -> DataFrame:
    n_documents = F.lit(profiles.count())

    def compute_disclosure(n_joint_col: str, n_entity_col: str) -> Column:
        return 1 - F.try_divide(
            F.log(F.col("n_term") / F.col(n_joint_col)),
            F.log(n_documents / F.col(n_entity_col)),
        )

    max_n_term = F.ceil(
        F.col("n_entity")
        * F.pow(n_documents / F.col("n_entity"), 1 - policy.max_disclosure)
    )
    mentions = checkpoint_rows(
        _recurring_mentions(profiles, policy).withColumn("max_n_term", max_n_term)
    )
    rare_terms = _rare_terms(profiles, mentions, policy)
    cooccurrence_aggs = F.sum("copies").alias("together"), F.count("*").alias("texts")
    entity_sets = mentions.selectExpr(
        "text_set", "n_entity AS together", "true AS is_reached"
    ).distinct()
    candidates = checkpoint_rows(
        rare_terms.groupBy("term", "n_term")
        .agg(*cooccurrence_aggs, F.bit_xor("text_hash").alias("text_set"))
        .withColumn("at_most", compute_disclosure("together", "together"))
        .filter(
            (F.col("texts") >= policy.min_texts)
            & (F.col("at_most") > policy.max_disclosure)
        )
        .join(entity_sets, ["text_set", "together"], "left")
        .select("term", "at_most", "is_reached")
    )
    unresolved_terms = look_up(
        rare_terms,
        candidates.filter("is_reached IS NULL").select("term"),
        "term",
        spread_by="text_hash",
    )
    scored_terms = (
        look_up(
            unresolved_terms,
            mentions.drop("text_set", "copies"),
            "text_hash",
            spread_by="term",
        )
        .filter(F.col("n_term") <= F.col("max_n_term"))
        .groupBy("entity", "n_entity", "term", "n_term")
        .agg(*cooccurrence_aggs)
        .filter(F.col("texts") >= policy.min_texts)
        .groupBy("term")
        .agg(F.max(compute_disclosure("together", "n_entity")).alias("disclosure"))
        .filter(F.col("disclosure") > policy.max_disclosure)
    )
    revealing_terms = checkpoint_rows(
        scored_terms.union(candidates.filter("is_reached").select("term", "at_most"))
    )
    generalised = policy.generalise(F.col("term"))
    unsafe_terms = revealing_terms.select(F.col("term").alias("unsafe"))
    replacement = F.coalesce(
        F.when(F.col("unsafe").isNull(), generalised), F.lit(REMOVED)
    ).alias("replacement")
    return revealing_terms.join(
        unsafe_terms, generalised == F.col("unsafe"), "left"
    ).select("term", "disclosure", replacement)


def _recurring_mentions(profiles: DataFrame, policy: Policy) -> DataFrame:
    """Return (entity, text_hash, copies, text_set, n_entity) for entities in at least `min_texts` distinct texts.

    There is one row per entity and distinct text. Entities that appear in exactly the same texts, as in an address
    list, give every term the same disclosure, so only one representative is kept.
    """
    exploded_df = profiles.select("text_hash", F.explode("entities").alias("entity"))
    mentions = checkpoint_rows(
        exploded_df.groupBy("text_hash", "entity").agg(F.count("*").alias("copies"))
    )
    recurring_entities = checkpoint_rows(
        mentions.groupBy("entity")
        .agg(
            F.sum("copies").alias("n_entity"),
            F.count("*").alias("texts"),
            F.bit_xor("text_hash").alias("text_set"),
        )
        .filter(F.col("texts") >= policy.min_texts)
        .groupBy("text_set", "n_entity")
        .agg(F.min("entity").alias("entity"))
    )
    return look_up(mentions, recurring_entities, "entity", spread_by="text_hash")


def _rare_terms(profiles: DataFrame, mentions: DataFrame, policy: Policy) -> DataFrame:
    """Return distinct (text_hash, copies, term, n_term) for terms rare enough to reveal an entity in the same text."""
    term = F.explode(_with_generalisations(_stored_terms(), policy)).alias("term")
    global_max_n_term = mentions.agg(F.max("max_n_term")).first()[0]
    term_counts = (
        profiles.select(term).groupBy("term").agg(F.count("*").alias("n_term"))
    )
    frequencies = checkpoint_rows(
        term_counts.filter(
            F.col("n_term").between(policy.min_texts, F.lit(global_max_n_term))
        )
    )
    bounds = prepare_lookup_table(
        mentions.groupBy("text_hash", "copies").agg(
            F.max("max_n_term").alias("max_n_term")
        )
    )
    text_terms = (
        profiles.filter("size(entities) > 0")
        .join(bounds, "text_hash")
        .select(*bounds.columns, term)
    )
    joined_df = look_up(text_terms, frequencies, "term", spread_by="text_hash")
    return checkpoint_rows(
        joined_df.filter(F.col("n_term") <= F.col("max_n_term"))
        .drop("max_n_term")
        .distinct()
    )


def _find_spans(
    text: Column, kind: str, pattern: str, get_replacement: Callable[[Column], Column]
) -> Column:
    """Return the spans of matches that have a replacement. End offsets are cumulative sums of gap and match lengths."""

    def build_span(value: Column, end: Column) -> Column:
        return F.struct(
            F.lit(kind), end - F.length(value), end, value, get_replacement(value)
        )

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            ),
            lambda a, b: a + b,
        )
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, ends, build_span).cast(SPANS_TYPE)
        ).otherwise(F.array())

    return F.filter(
        let(find_matches(text, pattern), build_spans),
        lambda span: span["replacement"].isNotNull(),
    )


def _entity_spans(text: Column, policy: Policy) -> Column:
    def detect_spans(kind: str, detector: Detector) -> Column:
        spans = _find_spans(
            text,
            kind,
            detector.pattern,
            lambda value: F.when(detector.accepts(value), f"<{kind}>"),
        )
        return F.when(text.rlike(detector.cue), spans).otherwise(F.array())

    detectors = policy.detectors()
    prefilter = "|".join(dict.fromkeys(detector.cue for detector in detectors.values()))
    return F.when(
        text.rlike(prefilter),
        F.concat(*map(detect_spans, detectors, detectors.values())),
    ).otherwise(F.array())


def _encode_utf32(text: Column) -> Column:
    """Encode text as fixed-width UTF-32. With UTF-8, every `substring` call would scan from the start of the text."""
    return F.encode(text, "UTF-32")


def _substring_utf32(encoded: Column, start: Column, end: Column) -> Column:
    byte_slice = F.substring(encoded, 4 * start + 1, 4 * (end - start))
    return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), byte_slice), "UTF-32")


def _distinct_terms(text: Column) -> Column:
    return F.transform(F.array_distinct(terms(text)), lambda term: F.lower(term))


def _stored_terms() -> Column:
    return F.when(F.col("terms") != "", F.split("terms", SEPARATOR))


def _with_generalisations(doc_terms: Column, policy: Policy) -> Column:
    def add_generalisations(base_terms: Column) -> Column:
        return F.array_union(
            base_terms,
            F.transform(
                base_terms, lambda term: F.coalesce(policy.generalise(term), term)
            ),
        )

    return let(doc_terms, add_generalisations)


def _distinct_entities(text: Column, policy: Policy) -> Column:
    """Return the distinct hashes of the entities in a text, normalised for case and digit grouping."""

    def hash_entity(span: Column) -> Column:
        digits_only = F.when(
            span["kind"].isin("card", "phone"), F.concat_ws("", _digits(span["value"]))
        )
        return F.md5(digits_only.otherwise(F.lower(span["value"])))

    return F.array_distinct(F.transform(_entity_spans(text, policy), hash_entity))


def _replace_spans(text: Column, spans: Column) -> Column:
    def splice(encoded: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            return F.when(
                span["start"] >= prev_end,
                F.concat(
                    _substring_utf32(encoded, prev_end, span["start"]), span["text"]
                ),
            )

        tail = _substring_utf32(encoded, F.element_at(max_ends, -1), F.length(text))
        return F.concat_ws("", F.transform(sorted_spans, build_segment), tail)

    def replace_sorted_spans(sorted_spans: Column) -> Column:
        ends = prefix_scan(
            F.transform(sorted_spans, lambda span: span["end"]),
            lambda a, b: F.greatest(a, b),
        )
        return let(
            ends,
            lambda max_ends: let(
                _encode_utf32(text),
                lambda encoded: splice(encoded, sorted_spans, max_ends),
            ),
        )

    def to_sortable_span(span: Column, index: Column) -> Column:
        return F.struct(
            span["start"].alias("start"),
            index,
            span["end"].alias("end"),
            span["replacement"].alias("text"),
        )

    return let(F.sort_array(F.transform(spans, to_sortable_span)), replace_sorted_spans)


def _prepare_sanitisation(docs: DataFrame, policy: Policy) -> tuple[DataFrame, Column]:
    """Return `docs` joined with each row's term replacements, and a struct column of the spans and sanitised text."""
    text = text_or_empty(docs["text"])
    row_key = F.xxhash64(docs["doc_id"], docs["text"])
    profiles = _build_profiles(docs, row_key, policy)
    revealing_terms = checkpoint_rows(
        _find_revealing_terms(profiles, policy).drop("disclosure")
    )
    row_terms = profiles.select("row_key", F.explode(_stored_terms()).alias("term"))
    replacements_df = prepare_lookup_table(
        look_up(row_terms, revealing_terms, "term", spread_by="row_key")
        .groupBy("row_key")
        .agg(
            F.map_from_entries(F.collect_set(F.struct("term", "replacement"))).alias(
                "replacements"
            )
        )
    )
    matched_spans = _find_spans(
        text,
        "term",
        TERM_CHARACTER + "+",
        lambda term: replacements_df["replacements"][F.lower(term)],
    )
    term_spans = F.when(
        replacements_df["replacements"].isNotNull(), matched_spans
    ).otherwise(F.array())

    def build_result(spans: Column) -> Column:
        return F.struct(
            F.transform(
                spans, lambda span: span.dropFields("value", "replacement")
            ).alias("spans"),
            F.when(F.size(spans) > 0, _replace_spans(text, spans))
            .otherwise(docs["text"])
            .alias("text"),
        )

    joined_df = docs.join(
        replacements_df, row_key == replacements_df["row_key"], "left"
    )
    return joined_df, let(
        F.concat(_entity_spans(text, policy), term_spans), build_result
    )
