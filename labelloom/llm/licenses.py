"""Detect licence notices in documents with a paragraph classifier, and confirm them by template matching.

The classifier is a multinomial logistic regression on word unigrams and bigrams. Positive examples are licence name
variants in many notice formats, and standard notices augmented with word dropout. Unlisted licences, hard negatives
and corpus paragraphs form the `unknown` class, which is calibrated on held-out notice formats and licences.
Scanning is a single SQL expression over each text, with no shuffle and no Python UDF.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelloom.functions.arrays import array_literal, constant_lookup, let
from labelloom.llm.expressions import find_matches, text_or_empty, zip_with_offset
from labelloom.llm.license_templates import (
    NOTICE_FORMATS,
    HARD_NEGATIVES,
    NAMES,
    OTHER_NAMES,
    TEMPLATES,
    VERSIONS,
)
from labelloom.llm.steps import bounded_sample, checkpoint_rows

UNKNOWN = "unknown"
LEGAL_WORDS = "(?i)licen[cs]|rights|permission|permitted|public domain|cc0|prohibited|gpl|cc.by|creative commons"
HOLDOUT_MODULUS = 6
LOGIT_SCALE_GRID = [0.5, 0.75, 1.0, 1.25, 1.5, 2.0, 3.0]
UNKNOWN_OFFSET_GRID = [step / 2 for step in range(-8, 9)]

# A line break ends a paragraph if it follows a full stop (except the one in "v. 2.0") or borders a line without words,
# such as a blank line or a bare comment marker. Any other line break is treated as wrapping, regardless of line length.
PARAGRAPH_BREAK = r"\n(?:(?:[^\n\p{L}\p{N}]*+\n)++|(?<=\.\s{1,4})(?<!\bv\.\s{1,4}))"

# Matches a negated licence clause, up to its end or the "but" that introduces the actual licence. The matched words
# are excluded from the features.
NEGATION_PATTERN = (
    r"n(?:(?<!\p{L}n)(?:ot|ever|o\W++longer)|['’]t)\W++(?:(?:be|been|yet)\W++)?"
    r"(?:under|covered|governed|subject|licen[cs]ed|(?:released|distributed|published|available)\W++under)\b"
    r"(?:(?!\bbut\b)[^.;]|\.(?=[0-9]))*+"
)


@dataclass(frozen=True)
class TrainingSettings:
    """Training settings for the licence classifier.

    Each standard notice yields `variants` examples with a word dropout rate of `word_loss`. Up to `background` corpus
    paragraphs, of at most `max_background_chars` characters each, are added to the unknown class. These limits do not
    apply to scanning.
    """

    variants: int = 32
    word_loss: float = 0.08
    background: int = 1000
    max_background_chars: int = 2000
    regularisation: float = 1e-4
    iterations: int = 40


class LicenseModel(NamedTuple):
    """Calibrated weights by n-gram and class, where class 0 is unknown, and each class's templates.

    A template represents a standard notice or a licence name as a map from n-gram to normalised weight.
    """

    classes: list[str]
    grams: list[str]
    weights: list[list[float]]
    bias: list[float]
    templates: list[list[dict[str, float]]]


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_similarity: float = 0.7,
    paragraph_break: str = PARAGRAPH_BREAK,
) -> DataFrame:
    """Return doc_id, license (the most probable confirmed family, or `unknown`), licenses and findings for each row.

    A finding holds the 0-based index of a paragraph classified as a licence family, and that family's probability
    against `unknown`. It is confirmed if the paragraph matches at least `min_similarity` of the weight of one of the
    family's templates; `licenses` lists the confirmed families, sorted. Other families that outscore `unknown` in the
    same paragraph are reported only if they are confirmed and no higher-ranked confirmed family covers their matched
    words. Ties in probability go to the first finding.

    Each paragraph is classified in full, regardless of line wrapping or text length. Null or empty texts have no
    findings. Null and duplicate ids pass through, other columns are ignored, and empty input gives empty output.
    """
    templates = array_literal(model.templates, "array<map<string, double>>")
    vocabularies = array_literal(
        (sorted(set().union(*group)) for group in model.templates), "array<string>"
    )

    def match_template(template: Column, ngrams: Column) -> Column:
        matched = F.array_intersect(F.map_keys(template), ngrams)
        similarity = F.round(
            F.aggregate(matched, F.lit(0.0), lambda acc, ngram: acc + template[ngram]),
            9,
        )
        return F.struct(
            similarity.alias("similarity"),
            F.filter(matched, lambda ngram: ~ngram.contains(" ")).alias("words"),
        )

    def rank_candidates(ngrams: Column, logits: Column) -> Column:
        def add_best_match(candidate: Column) -> Column:
            best = F.array_max(
                F.transform(
                    templates[candidate["label"]],
                    lambda template: match_template(template, ngrams),
                )
            )
            return candidate.withField("closest", best)

        scored = F.transform(
            logits,
            lambda z, label: F.struct(
                (logits[0] - z).alias("deficit"), label.alias("label")
            ),
        )
        return F.transform(
            F.sort_array(F.filter(scored, lambda candidate: candidate["deficit"] < 0)),
            add_best_match,
        )

    def is_confirmed(candidate: Column) -> Column:
        return candidate["closest"]["similarity"] >= min_similarity

    def filter_candidates(candidates: Column) -> Column:
        def is_additional_finding(candidate: Column, index: Column) -> Column:
            def covers_candidate(other: Column) -> Column:
                uncovered_words = F.array_except(
                    candidate["closest"]["words"], vocabularies[other["label"]]
                )
                return is_confirmed(other) & (F.size(uncovered_words) == 0)

            return is_confirmed(candidate) & ~F.exists(
                F.slice(candidates, 1, index), covers_candidate
            )

        return F.filter(
            candidates,
            lambda candidate, index: (index == 0)
            | is_additional_finding(candidate, index),
        )

    def classify(ngrams: Column) -> Column:
        def select_families(logits: Column) -> Column:
            candidates = let(rank_candidates(ngrams, logits), filter_candidates)
            return F.when(F.array_max(logits) > logits[0], candidates).otherwise(
                F.array()
            )

        return let(_logits(ngrams, model), select_families)

    def scan_paragraph(paragraph: Column, index: Column) -> Column:
        def to_finding(candidate: Column) -> Column:
            return F.struct(
                index.alias("paragraph"),
                F.lit(model.classes)[candidate["label"]].alias("family"),
                (1 / (1 + F.exp(candidate["deficit"]))).alias("probability"),
                candidate["closest"]["similarity"].alias("similarity"),
                is_confirmed(candidate).alias("confirmed"),
            )

        return F.transform(
            let(_known_ngrams(_words(paragraph), model.grams), classify), to_finding
        )

    def summarise_findings(findings: Column) -> Column:
        confirmed = F.filter(findings, lambda finding: finding["confirmed"])
        best_position = F.array_position(
            confirmed["probability"], F.array_max(confirmed["probability"])
        ).cast("int")
        return F.struct(
            F.coalesce(
                F.get(confirmed["family"], best_position - 1), F.lit(UNKNOWN)
            ).alias("license"),
            F.sort_array(F.array_distinct(confirmed["family"])).alias("licenses"),
            findings.alias("findings"),
        )

    all_findings = F.flatten(
        F.transform(
            F.split(text_or_empty(F.col("text")), paragraph_break), scan_paragraph
        )
    )
    return docs.select(
        "doc_id", F.inline(F.array(let(all_findings, summarise_findings)))
    )


def fit_license_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    settings: TrainingSettings = TrainingSettings(),
    names: Mapping[str, Sequence[str]] = NAMES,
) -> LicenseModel:
    """Train on each family's `templates` and `names`, which bound the model size, with negatives from any `docs`."""
    classes = [UNKNOWN, *templates]
    single_row_df = docs.sparkSession.range(1, numPartitions=1)

    def to_labelled_df(by_label: Sequence[Sequence[str]]) -> DataFrame:
        rows = [
            dict(label=i, number=n, text=text)
            for i, texts in enumerate(by_label)
            for n, text in enumerate(texts)
        ]
        return single_row_df.select(
            F.inline(
                array_literal(rows, "struct<label: int, number: int, text: string>")
            )
        )

    templates_df = to_labelled_df([HARD_NEGATIVES, *templates.values()])
    names_df = to_labelled_df(
        [OTHER_NAMES, *(names.get(family, ()) for family in templates)]
    )
    text_ngrams = let(
        _words(F.col("text")), lambda words: F.array_union(words, _bigrams(words))
    )
    sentences = templates_df.union(
        to_labelled_df([[*NOTICE_FORMATS, *VERSIONS]])
    ).select("label", F.lit(False), text_ngrams)
    parsed = sentences.union(
        names_df.select("label", F.lit(True), text_ngrams)
    ).collect()
    vocab = sorted({ngram for *_, ngrams in parsed for ngram in ngrams})

    notices = _augment_with_word_dropout(templates_df, settings).union(
        _build_name_examples(names_df)
    )
    examples = _mix_with_background(notices, _sample_background(docs, settings))
    ngrams_df = checkpoint_rows(
        examples.select(
            "label", "held_out", _known_ngrams(F.col("words"), vocab).alias("grams")
        )
    )
    vectoriser = CountVectorizerModel.from_vocabulary(
        vocab, "grams", "features", binary=True
    )
    features = vectoriser.transform(ngrams_df.coalesce(1))
    estimator = LogisticRegression(
        family="multinomial",
        regParam=settings.regularisation,
        maxIter=settings.iterations,
        standardization=False,
    )
    fitted = estimator.fit(features.filter("NOT held_out"))
    held_out = fitted.transform(features.filter("held_out")).select(
        "label", vector_to_array("rawPrediction").alias("z")
    )
    logit_scale, offset = _calibrate(held_out)
    bias = logit_scale * fitted.interceptVector.toArray() + offset * (
        np.arange(len(classes)) == 0
    )
    weights = (logit_scale * fitted.coefficientMatrix.toArray().T).round(3)
    return LicenseModel(
        classes,
        vocab,
        weights.tolist(),
        bias.tolist(),
        _build_weighted_templates(parsed, len(classes)),
    )


def _build_weighted_templates(
    parsed: Sequence[tuple[int, bool, list[str]]], num_classes: int
) -> list[list[dict[str, float]]]:
    """Build each class's templates from the (label, is_name, n-grams) rows of all notices and names.

    Notice n-grams are weighted by inverse frequency across families and unknown examples, so the licence name
    outweighs "licensed under the". A name must match in full, so its bigrams are weighted equally.
    """
    occurrences = {
        (label or -i, ngram)
        for i, (label, _, ngrams) in enumerate(parsed)
        for ngram in ngrams
    }
    doc_freq = Counter(ngram for _, ngram in occurrences)
    templates = [[] for _ in range(num_classes)]
    for label, is_name, ngrams in parsed:
        weights = {
            ngram: (
                float(" " in ngram or len(ngrams) == 1)
                if is_name
                else 1 / doc_freq[ngram]
            )
            for ngram in ngrams
        }
        if label:
            templates[label].append(
                {
                    ngram: weight / sum(weights.values())
                    for ngram, weight in weights.items()
                }
            )
    return templates


def _words(text: Column) -> Column:
    """Strip negated clauses and tokenise into letter runs and digit runs, so "GPLv3" and "GPLv2" share a token."""
    cleaned = F.regexp_replace(F.lower(text), NEGATION_PATTERN, " ")
    return find_matches(
        F.replace(cleaned, F.lit("licence"), F.lit("license")),
        r"[\p{L}\p{M}]++|[0-9]++",
    )


def _bigrams(words: Column) -> Column:
    return zip_with_offset(
        words, 1, lambda first, second: F.concat(first, F.lit(" "), second)
    )


def _known_ngrams(words: Column, vocab: Sequence[str]) -> Column:
    """Return the distinct in-vocabulary words and their bigrams. No other n-gram can have a weight."""
    known_words = F.transform(
        words,
        lambda word: F.when(
            word.isin([ngram for ngram in vocab if " " not in ngram]), word
        ),
    )
    return let(
        known_words,
        lambda tokens: F.array_compact(F.array_union(tokens, _bigrams(tokens))),
    )


def _logits(ngrams: Column, model: LicenseModel) -> Column:
    weights = array_literal(model.weights, "array<double>")
    index_of = constant_lookup({ngram: i for i, ngram in enumerate(model.grams)})
    weight_rows = F.array_compact(
        F.transform(ngrams, lambda ngram: weights[index_of(ngram)])
    )
    bias = array_literal(model.bias, "double")
    return F.aggregate(
        weight_rows,
        bias,
        lambda logits, row: F.zip_with(logits, row, lambda a, b: a + b),
    )


def _sample_background(docs: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Tokenise one paragraph per sampled document, skipping overlong paragraphs and possible licence notices."""
    paragraphs = F.split("text", PARAGRAPH_BREAK)
    paragraph = F.get(paragraphs, F.pmod(F.hash("text"), F.size(paragraphs)))
    short_paragraph = F.when(
        F.length(paragraph) <= settings.max_background_chars, paragraph
    ).alias("paragraph")
    sampled = bounded_sample(
        docs.select("doc_id", short_paragraph), settings.background, F.col("doc_id")
    )
    return checkpoint_rows(
        sampled.filter(~sampled.paragraph.rlike(LEGAL_WORDS)).select(
            _words(sampled.paragraph).alias("prose")
        )
    )


def _is_held_out(index: Column | str) -> Column:
    return F.pmod(index, F.lit(HOLDOUT_MODULUS)) == HOLDOUT_MODULUS - 1


def _augment_with_word_dropout(
    templates_df: DataFrame, settings: TrainingSettings
) -> DataFrame:
    """Return (label, held_out, draw, words) examples by applying word dropout to copies of each template."""
    variants = templates_df.withColumn(
        "variant", F.explode(F.sequence(F.lit(0), F.lit(settings.variants - 1)))
    )
    seed = F.xxhash64("text", "variant")
    words = _words(F.col("text"))
    retained = F.filter(
        words,
        lambda _, i: F.pmod(F.xxhash64(seed, i), F.lit(1000))
        >= 1000 * settings.word_loss,
    )
    # Skip dropout for short templates, where it could remove the licence name that identifies the notice.
    augmented = F.when(F.size(words) * settings.word_loss >= 1, retained).otherwise(
        words
    )
    return variants.select(
        "label",
        F.lit(False).alias("held_out"),
        seed.alias("draw"),
        augmented.alias("words"),
    )


def _build_name_examples(names_df: DataFrame) -> DataFrame:
    """Return (label, held_out, draw, words) examples for each name, with a sampled version, in each notice format.

    The holdout set consists of entire formats and entire unlisted licences.
    """
    with_formats = names_df.select(
        "*", F.posexplode(F.lit(NOTICE_FORMATS)).alias("frame_no", "frame")
    )
    seed = F.xxhash64("text", "frame")
    name = F.concat_ws(
        " ", "text", F.lit(VERSIONS)[F.pmod(F.xxhash64(seed), F.lit(len(VERSIONS)))]
    )
    held_out = _is_held_out("frame_no") | (
        (F.col("label") == 0) & _is_held_out("number")
    )
    return with_formats.select(
        "label", held_out, seed, _words(F.replace("frame", F.lit("{}"), name))
    )


def _mix_with_background(notices: DataFrame, background: DataFrame) -> DataFrame:
    """Union notices and background as (label, held_out, words), prepending background to about half the notices."""
    numbered = background.withColumn(
        "slot", F.row_number().over(Window.orderBy("prose")) - 1
    )
    join_key = F.pmod("draw", F.lit(2 * background.count() + 1))
    joined = notices.withColumn("slot", join_key).join(numbered, "slot", "left")
    prefixed = joined.select(
        "label",
        "held_out",
        F.concat(F.coalesce("prose", F.array()), "words").alias("words"),
    )
    return prefixed.union(numbered.select(F.lit(0), _is_held_out("slot"), "prose"))


def _calibrate(held_out: DataFrame) -> tuple[float, float]:
    """Grid-search the scale for the logits `z` and the unknown-class offset that minimise held-out log-loss."""
    grid = held_out.withColumn("sharpness", F.explode(F.lit(LOGIT_SCALE_GRID)))
    grid = grid.withColumn("offset", F.explode(F.lit(UNKNOWN_OFFSET_GRID)))
    logits = F.transform(
        "z",
        lambda z, label: F.col("sharpness") * z
        + (label == 0).cast("int") * F.col("offset"),
    )
    loss = F.log(
        F.aggregate(logits, F.lit(0.0), lambda acc, z: acc + F.exp(z))
    ) - F.get(logits, "label")
    return (
        grid.groupBy("sharpness", "offset")
        .agg(F.sum(loss).alias("loss"))
        .orderBy("loss")
        .first()[:2]
    )
