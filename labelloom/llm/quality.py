"""Document quality rules, and host-level blocking based on each host's document failure rate.

A host's failure rate is shrunk towards a beta prior fitted to all hosts, so two bad pages do not block a small host,
while a large host's rate is dominated by its own documents. Implemented entirely with Spark SQL functions.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelloom.functions.arrays import let
from labelloom.llm.expressions import WORD, find_matches, text_or_empty, zip_with_offset
from labelloom.llm.joins import look_up, prepare_lookup_table
from labelloom.llm.steps import checkpoint_rows

REPEAT_WINDOW = 8
SYMBOL = "[#*$%&|<>]"
SIGNALS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"

# Minimum and maximum prior strength, as an equivalent number of documents.
PRIOR_STRENGTH = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality rule thresholds. Percentages are relative to the word count, or to the line count for duplicate lines."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbol_percent: int = 25
    max_dup_line_percent: int = 50
    min_mean_word_length: float = 2.0
    max_mean_word_length: float = 20.0
    max_host_failure_rate: float = 0.5

    def broken(self) -> Column:
        """Return an array column with the names of the rules that a row's signals violate."""
        n_words = F.col("n_words")
        n_chars = F.col("word_chars")
        rules = {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": 100 * F.col("n_symbols") > self.max_symbol_percent * n_words,
            "repeated_lines": 100 * F.col("n_dup_lines")
            > self.max_dup_line_percent * F.col("n_lines"),
            "word_length": ~n_chars.between(
                self.min_mean_word_length * n_words, self.max_mean_word_length * n_words
            ),
        }
        return F.array_compact(
            F.array(*(F.when(failed, name) for name, failed in rules.items()))
        )


class BetaPrior(NamedTuple):
    """Beta prior on a host's failure rate, expressed as pseudo-counts of failures and passes."""

    failures: float
    passes: float


def _has_repeated_window(words: Column) -> Column:
    """Pre-check for repeated windows using hashes, with no false negatives. Each step doubles the words per hash."""
    hashes, window_size = F.transform(words, lambda word: F.xxhash64(word)), 1
    while window_size < REPEAT_WINDOW:
        hashes = let(
            hashes,
            lambda prev_hashes: zip_with_offset(
                prev_hashes, window_size, lambda left, right: F.xxhash64(left, right)
            ),
        )
        window_size *= 2
    return let(
        hashes,
        lambda window_hashes: F.size(F.array_distinct(window_hashes))
        < F.size(window_hashes),
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Sorting makes duplicate windows adjacent. Their start positions are then sorted, and each contributes at most one
    window length, so overlapping words are counted once.
    """

    def build_window(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("text"),
            start.alias("start"),
        )

    def get_starts_if_equal(left: Column, right: Column) -> Column:
        return F.when(
            left["text"] == right["text"], F.array(left["start"], right["start"])
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = zip_with_offset(
            starts,
            1,
            lambda start, next_start: F.least(next_start - start, F.lit(REPEAT_WINDOW)),
        )
        return F.aggregate(
            gaps,
            F.least(F.size(starts), F.lit(1)) * REPEAT_WINDOW,
            lambda acc, gap: acc + gap,
        )

    windows = F.sort_array(
        F.transform(
            F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1), build_window
        )
    )
    duplicate_starts = let(
        windows,
        lambda sorted_windows: F.array_compact(
            zip_with_offset(sorted_windows, 1, get_starts_if_equal)
        ),
    )
    return F.when(
        _has_repeated_window(words),
        let(F.sort_array(F.flatten(duplicate_starts)), count_covered_words),
    ).otherwise(0)


def text_signals(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules. All counts are 0 for null or empty text.

    Words are delimited by ASCII whitespace, and word_chars is their total length in code points. Only lines containing
    a word are counted; n_dup_lines is the number that duplicate an earlier line. n_repeat_words is the number of words
    in an 8-word window that occurs more than once in the text.
    """
    text = text_or_empty(text)

    def compute_signals(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        find_matches(text, WORD),
        lambda words: let(non_blank_lines, lambda lines: compute_signals(words, lines)),
    )


def extract_host(source: Column) -> Column:
    """Extract the lowercase host from a URL or hostname, without user, port or `www.`. Return null if there is none."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
    return F.nullif(
        F.regexp_extract(F.lower(F.trim(source.cast("string"))), pattern, 1), F.lit("")
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta prior to per-host (documents, failures) counts, using the beta-binomial method of moments.

    Hosts are weighted equally, so one that holds a third of the corpus does not dominate the prior.
    """
    rate = F.col("failures") / F.col("documents")
    mean, variance, sampling_noise = hosts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH
    strength = max_strength
    if variance and sampling_noise < 1:
        correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
            1 - sampling_noise
        )
        if correlation > 0:
            strength = min(max(1 / correlation - 1, min_strength), max_strength)
    return BetaPrior(strength * (mean or 0), strength * (1 - (mean or 0)))


def evaluate_hosts(
    evaluated_docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate (host, broken_rules) rows into host, documents, failures, smoothed host_failure_rate and host_blocked."""
    count_aggs = F.count("*").alias("documents"), F.count_if(
        F.size("broken_rules") > 0
    ).alias("failures")
    hosts = checkpoint_rows(
        evaluated_docs.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(*count_aggs)
    )
    prior = fit_prior(hosts)
    rate = (F.col("failures") + prior.failures) / (
        F.col("documents") + prior.failures + prior.passes
    )
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_blocked": rate > rules.max_host_failure_rate}
    )


def _apply_rules(docs: DataFrame, rules: QualityRules, source_col: str) -> DataFrame:
    signals_df = docs.select(
        "doc_id",
        F.xxhash64("text", source_col).alias("row_hash"),
        extract_host(F.col(source_col)).alias("host"),
        F.inline(F.array(text_signals(F.col("text")))),
    )
    evaluated_docs = checkpoint_rows(signals_df).withColumn(
        "broken_rules", rules.broken()
    )
    host_results = evaluate_hosts(evaluated_docs, rules).select(
        "host", "host_failure_rate", "host_blocked"
    )
    is_blocked = F.coalesce("host_blocked", F.lit(False))
    return look_up(
        evaluated_docs,
        checkpoint_rows(host_results),
        "host",
        "left",
        spread_by="doc_id",
    ).select(
        "doc_id",
        *SIGNALS,
        F.arrays_overlap("broken_rules", F.lit(["too_short", "repeated_words"])).alias(
            "base_failed"
        ),
        ((F.size("broken_rules") == 0) & ~is_blocked).alias("kept"),
        "broken_rules",
        "host",
        "host_failure_rate",
        is_blocked.alias("host_blocked"),
        "row_hash",
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), source_col: str = "source"
) -> DataFrame:
    """Return one row per input row: doc_id, signals, base_failed (too short or repetitive), kept, and failure reasons.

    A row is kept if it passes every rule and its host, extracted from `source_col`, is not blocked. Null or empty text
    fails as too short. Rows without a host are evaluated on the document rules only. Duplicate rows are counted
    separately, and doc_id may be null. A rate exactly at a threshold passes. Long texts are not truncated. Other
    columns are ignored, and empty input produces empty output.
    """
    return _apply_rules(docs, rules, source_col).drop("row_hash")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), source_col: str = "source"
) -> DataFrame:
    """Filter `docs` to the rows that `evaluate_quality` keeps, preserving the input schema."""
    rejected_df = prepare_lookup_table(
        _apply_rules(docs, rules, source_col)
        .filter(~F.col("kept"))
        .selectExpr("doc_id AS id", "row_hash")
    )
    same_content = F.xxhash64(docs["text"], docs[source_col]) == rejected_df["row_hash"]
    return docs.join(
        rejected_df,
        docs["doc_id"].eqNullSafe(rejected_df["id"]) & same_content,
        "left_anti",
    )
