"""URL filtering with allow and block rules, falling back to a word-based classifier when no rule matches.

Host names concatenate words (`bestcasinobonus`). A unigram model fitted on the page text splits them (`segmentation`),
and multinomial naive Bayes scores the host and path tokens. The classifier is trained on labelled URLs, rule-matched
URLs, and seed words that act as weak labels for blocked hosts; all weights are derived from those counts. Both models
are distributed tables that grow with the corpus, and neither is ever collected into a single process.

The pipeline steps are `fit_page_lexicon`, `tokenise_urls`, `fit_url_model` and `classify_urls`.
"""

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelloom.functions.arrays import array_literal
from labelloom.llm.expressions import text_or_empty
from labelloom.llm.joins import look_up
from labelloom.llm.segmentation import Lexicon, fit_lexicon, letter_runs, segment
from labelloom.llm.steps import checkpoint_rows
from labelloom.sources.tables import ddl_to_arrow_schema

# Words that indicate gambling, adult, pharmacy, advertising and fraud sites.
SEED_WORDS = """
    bets betting blackjack casino casinos gambling jackpot poker roulette slots sportsbook
    adult erotic escort escorts hentai nude porn porno xxx
    cialis pills steroids viagra
    ads adserver clickbait popunder
    keygen malware payday phishing spam warez
""".split()

UNKNOWN = "?"
RULE_SCHEMA = "verdict string, host string, path string"

# Pseudo-counts, in hosts: SMOOTHING_HOSTS per token across both classes, and SEED_HOSTS blocked hosts per seed word.
# Both are small relative to corpus counts, so a few allowed hosts with a seed word or a co-occurring word outweigh them.
SMOOTHING_HOSTS = 2.0
SEED_HOSTS = 2

# Use decimals so that sums do not depend on aggregation order.
WEIGHT_TYPE = "decimal(12, 9)"


class Rule(NamedTuple):
    """An `allow` or `block` rule that matches a host and its subdomains when the URL path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


class UrlModel(NamedTuple):
    """Multinomial naive Bayes as log-odds of `block`: a prior and a (token, weight) table, applied per occurrence."""

    prior: float
    weights: DataFrame


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host (from the first `://` to `/`, `?` or `#`, ASCII-lowercased) and the path (up to `?` or `#`)."""
    host, path = (
        F.regexp_extract(text_or_empty(url), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, uppercase, uppercase.lower()).alias("host"), path.alias(
        "path"
    )


def fit_page_lexicon(
    pages: DataFrame, seed_words: Sequence[str] = SEED_WORDS
) -> Lexicon:
    """Fit a unigram model on the seed words and every page's `html` with its tags stripped."""
    return fit_lexicon(
        pages.select(F.regexp_replace("html", "<[^<>]*>", " ").alias("text")),
        seed_words,
    )


def tokenise_urls(
    pages: DataFrame, lexicon: Lexicon, label_col: str | None = None
) -> DataFrame:
    """Return one checkpointed row per (page_id, url) row: page_id, host, path, blocked, host_words and tokens.

    `blocked` comes from `label_col`, or is null if none is given. Tokens are the host and path words, prefixed with
    their URL component; out-of-vocabulary words map to `UNKNOWN`. A null URL, or one without `://`, has an empty host
    and path and no tokens. Long URLs are never truncated. Null and duplicate ids pass through, other columns are
    ignored, and empty input gives empty output.
    """
    blocked = (
        (F.col(label_col) if label_col else F.lit(None))
        .cast("boolean")
        .alias("blocked")
    )
    urls = pages.select(
        F.col("page_id").cast("long"), *extract_host_and_path(F.col("url")), blocked
    )
    host_runs = letter_runs(F.col("host"))
    path_runs = letter_runs(F.col("path"))
    segmented = _segment_names(
        urls.select(F.explode(F.array(host_runs, path_runs)).alias("runs")), lexicon
    )

    def build_tokens(component: str) -> Column:
        words = F.transform(
            f"of_{component}",
            lambda word: F.when(word["known"], word["word"]).otherwise(UNKNOWN),
        )
        return F.coalesce(
            F.transform(words, lambda word: F.concat(F.lit(f"{component}:"), word)),
            F.array(),
        )

    keyed = urls.withColumns({"host_key": _key(host_runs), "path_key": _key(path_runs)})
    for component in ("host", "path"):
        keyed = look_up(
            keyed,
            segmented.toDF(f"{component}_key", f"of_{component}"),
            f"{component}_key",
            "left",
            spread_by="page_id",
        )
    host_words = F.coalesce(F.col("of_host.word"), F.array()).alias("host_words")
    return checkpoint_rows(
        keyed.select(
            *urls.columns,
            host_words,
            F.concat(build_tokens("host"), build_tokens("path")).alias("tokens"),
        )
    )


def fit_url_model(
    urls: DataFrame, rules: Iterable[Rule] = (), seed_words: Sequence[str] = SEED_WORDS
) -> UrlModel:
    """Fit the classifier on all rows from `tokenise_urls`, with separate distributions for host and path tokens.

    A non-null `blocked` label is used as is. An unlabelled row takes the verdict of its site-wide rule, and also counts
    as blocked if its host contains a seed word; if neither applies, it counts as allowed. Path-specific rules are
    excluded from training, because they describe a page's location rather than its content.

    Tokens are deduplicated per host and class, so a site with a third of all pages has no more weight than any other.
    Both classes are smoothed towards their pooled counts, so a small blocked class does not inflate token weights.
    """
    seed_tokens = array_literal((f"host:{word}" for word in set(seed_words)), "string")
    has_seed_word = F.arrays_overlap("tokens", seed_tokens)
    blocked_by_rule = F.col("rule.verdict") == "block"
    weak_labels = F.array_distinct(
        F.array(
            F.coalesce(blocked_by_rule, has_seed_word),
            has_seed_word | blocked_by_rule.eqNullSafe(True),
        )
    )
    blocked = F.explode(
        F.when(F.isnull("blocked"), weak_labels).otherwise(F.array("blocked"))
    ).alias("blocked")
    # An empty sentinel token is added for every host, so its row holds the host count per class.
    component = F.substring_index("token", ":", 1)
    counts = checkpoint_rows(
        _with_rule(
            urls.filter("host != ''"),
            [rule for rule in rules if rule.path in ("", "/")],
        )
        .select(F.unhex(F.md5("host")).alias("host"), blocked, "tokens")
        .select(
            "host", "blocked", F.explode(F.array_append("tokens", "")).alias("token")
        )
        .distinct()
        .groupBy("token")
        .agg(
            F.count_if(~F.col("blocked")).alias("allowed"),
            F.count_if("blocked").alias("blocked"),
        )
    )
    totals = dict.fromkeys(["", "host", "path"], (0, 0))
    totals |= {
        name: sums
        for name, *sums in counts.groupBy(component).sum("allowed", "blocked").collect()
    }

    def compute_weight(name: str) -> Column:
        allowed_alpha, blocked_alpha = (
            SMOOTHING_HOSTS * (total + 1) / (sum(totals[name]) + 2)
            for total in totals[name]
        )
        return F.log1p(F.col("blocked") / blocked_alpha) - F.log1p(
            F.col("allowed") / allowed_alpha
        )

    weight = (
        F.when(component == "host", compute_weight("host"))
        .otherwise(compute_weight("path"))
        .cast(WEIGHT_TYPE)
    )
    allowed_hosts, blocked_hosts = totals[""]
    seed_counts = urls.sparkSession.range(1, numPartitions=1).select(
        F.explode(seed_tokens), F.lit(0), F.lit(SEED_HOSTS)
    )
    sums = (F.sum(label).alias(label) for label in ("allowed", "blocked"))
    token_counts = (
        counts.filter("token != ''").union(seed_counts).groupBy("token").agg(*sums)
    )
    weights = checkpoint_rows(token_counts.select("token", weight.alias("weight")))
    return UrlModel(math.log((blocked_hosts + 1) / (allowed_hosts + 2)), weights)


def classify_urls(
    urls: DataFrame, rules: Iterable[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return one row per `tokenise_urls` row: page_id, host, path, rule, verdict, block_probability and host_words.

    The longest matching rule takes precedence, with ties going to `block`. If no rule matches, a URL is blocked only if
    it has a host and its probability exceeds `threshold`. Tokens unseen in training are ignored.
    """
    model_verdict = F.when(
        (F.col("host") != "") & (F.col("block_probability") > threshold), "block"
    ).otherwise("allow")
    return _with_rule(_with_block_probability(urls, model), rules, hosts=urls).select(
        *("page_id", "host", "path"),
        F.concat("rule.host", "rule.path").alias("rule"),
        F.coalesce("rule.verdict", model_verdict).alias("verdict"),
        *("block_probability", "host_words"),
    )


def _with_rule(
    urls: DataFrame, rules: Iterable[Rule], hosts: DataFrame | None = None
) -> DataFrame:
    """Add each URL's highest-precedence `rule`, if any, by joining the distinct `hosts` to rules on domain suffix."""
    rules = list(rules)
    if invalid_verdicts := [
        rule.verdict for rule in rules if rule.verdict not in ("allow", "block")
    ]:
        raise ValueError(f"a rule must allow or block, not {invalid_verdicts[0]}")
    rules_table = pa.Table.from_pylist(
        [rule._asdict() for rule in rules], ddl_to_arrow_schema(RULE_SCHEMA)
    )
    precedence_expr = (
        "struct(length(host || path) as length, verdict, host, path) as rule"
    )
    rules_df = checkpoint_rows(
        urls.sparkSession.createDataFrame(rules_table).selectExpr(
            "host as parent", precedence_expr
        )
    )
    max_depth = max((rule.host.count(".") + 1 for rule in rules), default=1)
    suffix_expr = f"explode(array_distinct(transform(sequence(1, {max_depth}), n -> substring_index(host, '.', -n)))) as parent"
    host_suffixes = (
        (urls if hosts is None else hosts)
        .select("host")
        .distinct()
        .selectExpr("host", suffix_expr)
    )
    rules_by_host = (
        look_up(host_suffixes, rules_df, "parent", spread_by="host")
        .groupBy("host")
        .agg(F.collect_list("rule").alias("own"))
    )
    best_match = F.array_max(
        F.filter("own", lambda rule: F.startswith("path", rule["path"]))
    )
    return (
        look_up(
            urls, checkpoint_rows(rules_by_host), "host", "left", spread_by="page_id"
        )
        .withColumn("rule", best_match)
        .drop("own")
    )


def _key(words: Column | str) -> Column:
    """Hash a word array into a join key, so that a long array is not duplicated on each of its exploded rows."""
    return F.unhex(F.md5(F.array_join(words, " ")))


def _segment_names(names: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the join key and segmented words for each distinct non-empty `runs` array."""
    runs = checkpoint_rows(
        names.distinct()
        .withColumn("key", _key("runs"))
        .select("key", F.posexplode("runs"))
    )
    runs = runs.toDF("key", "place", "letters")
    ordered_words = F.flatten(
        F.sort_array(F.collect_list(F.struct("place", "words")))["words"]
    ).alias("words")
    return checkpoint_rows(
        look_up(
            runs, checkpoint_rows(segment(runs, lexicon)), "letters", spread_by="key"
        )
        .groupBy("key")
        .agg(ordered_words)
    )


def _with_block_probability(urls: DataFrame, model: UrlModel) -> DataFrame:
    """Add `block_probability`. URLs with identical tokens, such as a site's numbered pages, are scored only once."""
    keyed = urls.withColumn("key", _key("tokens"))
    occurrences = (
        keyed.select("key", "tokens")
        .distinct()
        .select("key", F.explode("tokens").alias("token"))
    )
    token_weights = look_up(occurrences, model.weights, "token", spread_by="key")
    weight_sums = checkpoint_rows(
        token_weights.groupBy("key").agg(F.sum("weight").alias("evidence"))
    )
    scored = look_up(keyed, weight_sums, "key", "left", spread_by="page_id")
    log_odds = model.prior + F.coalesce(F.col("evidence").cast("double"), F.lit(0.0))
    return scored.withColumn("block_probability", (1 + F.tanh(log_odds / 2)) / 2)
