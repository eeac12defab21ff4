"""Test rule-based and model-based URL filtering. All hostnames are synthetic."""

import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
import regex

from labelloom.llm.queries import URL_RULES, url_filter
from labelloom.llm.segmentation import Segmenter
from labelloom.llm.url_filter import (
    SEED_WORDS,
    Rule,
    fit_url_model,
    classify_urls,
    fit_page_lexicon,
    tokenise_urls,
)
from tests.llm.corpus import collect_by_id, with_conflicting_columns

BENIGN_WORDS = (
    "city library garden news weather school recipes museum roads travel".split()
)
SPAM_WORDS = "lucky bonus spin win prize cash".split()


def pages(spark, urls, html=None):
    rows = [(page_id, url, html) for page_id, url in enumerate(urls)]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


@pytest.fixture(scope="module")
def lexicon(spark):
    return fit_page_lexicon(
        pages(
            spark,
            [None],
            f"<p class=hidden>{' '.join(BENIGN_WORDS + SPAM_WORDS).title()}</p>" * 50,
        )
    )


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, lexicon):
    expected = {
        "https://Blog.EXAMPLE.com/en/A?x=/1#y": (
            "blog.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://citycasino.com/EN/": ("citycasino.com", "/EN/", "com/", "allow"),
        "http://citycasino.com": ("citycasino.com", "", None, "block"),
        "http://cityroads.org#/poker": ("cityroads.org", "", None, "allow"),
        "x://É.net/fr/\nhttp://b/": ("É.net", "/fr/\nhttp://b/", "net/fr/", "block"),
        "http://news.net:80/es/": ("news.net:80", "/es/", None, "allow"),
        "http://tie.org/": ("tie.org", "/", "tie.org/", "block"),
        f"http://{'news' * 5000}.org/": (f"{'news' * 5000}.org", "/", None, "allow"),
        f"http://news.org/{'city/' * 20_000}": (
            "news.org",
            f"/{'city/' * 20_000}",
            None,
            "allow",
        ),
        **dict.fromkeys([None, "", "casino.org/a"], ("", "", None, "allow")),
    }
    rules = [*URL_RULES, Rule("block", "tie.org"), Rule("allow", "tie.org")]
    urls_df = tokenise_urls(pages(spark, expected), lexicon)
    results = collect_by_id(classify_urls(urls_df, rules, fit_url_model(urls_df)))
    assert [results[page_id][1:5] for page_id in range(len(expected))] == list(
        expected.values()
    )
    assert results[5].host_words == ["city", "roads", "org"]


def test_classifies_unseen_hosts_by_their_words(spark, lexicon):
    rng = random.Random(1)
    labels_by_url = {
        f"http://{''.join(rng.sample(SPAM_WORDS if is_spam else BENIGN_WORDS, 2))}{rng.choice(BENIGN_WORDS)}.org/": is_spam
        for is_spam in rng.choices([True, False], [1, 4], k=600)
    }
    training = list(labels_by_url.items())[100:]
    held_out = list(labels_by_url.items())[:100]
    rows = [
        (None, *row)
        for row in [*training, *[("http://luckybonus.org/win", False)] * 500]
    ]
    labelled_df = spark.createDataFrame(rows, "page_id long, url string, shady boolean")
    model = fit_url_model(tokenise_urls(labelled_df, lexicon, "shady"))
    results = collect_by_id(
        classify_urls(tokenise_urls(pages(spark, dict(held_out)), lexicon), [], model)
    )
    assert (
        sum(
            (results[i].verdict == "block") == is_spam
            for i, (_, is_spam) in enumerate(held_out)
        )
        >= 97
    )


def test_classifier_generalises_from_rule_and_seed_word_labels(spark):
    spam_hosts = [
        f"{prefix}{suffix}" for prefix in SPAM_WORDS for suffix in ("casino", "poker")
    ] + ["adultprize"]
    benign_hosts = [
        f"{prefix}{suffix}"
        for prefix in BENIGN_WORDS
        for suffix in ("education", "news", "")
    ]
    rules = [Rule("block", f"{word}coins.org") for word in SPAM_WORDS]
    training_df = pages(
        spark,
        [f"http://{name}.org/" for name in spam_hosts + benign_hosts]
        + [f"http://{rule.host}/" for rule in rules],
    )
    lexicon = fit_page_lexicon(
        pages(
            spark, [None], " ".join([*BENIGN_WORDS, *SPAM_WORDS, "education", "coins"])
        )
    )
    model = fit_url_model(tokenise_urls(training_df, lexicon), rules)
    expected = {
        "luckybonus": "block",
        "coinscoins": "block",
        "adulteducation": "allow",
        "gardenroads": "allow",
    }
    held_out_df = tokenise_urls(
        pages(spark, [f"http://{name}.org/" for name in expected]), lexicon
    )
    assert {
        row.host[:-4]: row.verdict
        for row in classify_urls(held_out_df, rules, model).collect()
    } == expected


def test_job_matches_python_reference(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    find_words = regex.compile(r"[\p{L}\p{M}]+").findall
    word_counts = Counter(
        [
            *SEED_WORDS,
            *(
                w.lower()
                for row in rows
                for w in find_words(re.sub("<[^<>]*>", " ", row["html"]))
            ),
        ]
    )
    total = word_counts.total()
    costs = {
        word: math.log(total / max(count, total / 1e4 * (word in SEED_WORDS)))
        for word, count in word_counts.items()
    }
    split, parsed_urls, examples = Segmenter(costs, math.log(total)).split, {}, set()
    for row in rows:
        host, path = re.search("://([^/?#]*)([^?#]*)", row["url"]).groups()
        words = [
            (part, word)
            for part, text in enumerate([host, path])
            for compound in find_words(text)
            for word in split(compound)
        ]
        tokens = [(part, word if word in costs else "?") for part, word in words]
        matching_rules = [
            rule
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        rule = max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        parsed_urls[row["page_id"]] = host, path, rule, tokens
        labels = {rule.verdict for rule in matching_rules if rule.path == "/"}
        labels |= {"block" for word in SEED_WORDS if (0, word) in tokens}
        examples |= {
            (host, token, label)
            for token in [*tokens, (None, None)]
            for label in labels or {"allow"}
        }
    host_counts = Counter(row[1:] for row in examples)
    class_totals = Counter((token[0], label) for _, token, label in examples)
    host_counts.update({((0, word), "block"): 2 for word in SEED_WORDS})

    def compute_relative_likelihood(token, label):
        pseudocount = (
            2
            * (class_totals[token[0], label] + 1)
            / (class_totals[token[0], "allow"] + class_totals[token[0], "block"] + 2)
        )
        return 1 + host_counts[token, label] / pseudocount

    results = collect_by_id(url_filter(spark, sample_dir))
    for page_id, (host, path, rule, tokens) in parsed_urls.items():
        odds = (class_totals[None, "block"] + 1) / (class_totals[None, "allow"] + 2)
        odds *= math.prod(
            compute_relative_likelihood(token, "block")
            / compute_relative_likelihood(token, "allow")
            for token in tokens
        )
        expected_decision = (
            (rule.host + rule.path, rule.verdict)
            if rule
            else (None, "block" if odds > 1 else "allow")
        )
        assert results.pop(page_id)[1:6] == pytest.approx(
            (host, path, *expected_decision, odds / (1 + odds))
        )
    assert not results


def test_block_probability_matches_manual_calculation(spark, lexicon):
    rows = [
        (0, "http://lucky", True),
        (1, "http://luckycity", False),
        (2, "http://city", False),
    ]
    labelled_df = spark.createDataFrame(rows, "page_id long, url string, shady boolean")
    model = fit_url_model(tokenise_urls(labelled_df, lexicon, "shady"))
    result = classify_urls(
        tokenise_urls(pages(spark, ["http://luckyluckycity.museum"]), lexicon),
        [],
        model,
    ).first()
    # With one blocked token and three allowed tokens, the smoothing pseudocount of two hosts splits into 2/3 and 4/3.
    prior_odds = 2 / 4
    lucky_ratio = (1 + 3 / 2) / (1 + 3 / 4)
    city_ratio = 1 / (1 + 6 / 4)
    odds = prior_odds * lucky_ratio**2 * city_ratio
    assert result.block_probability == pytest.approx(odds / (1 + odds))


def test_handles_empty_tables_and_null_ids(spark):
    lexicon = fit_page_lexicon(pages(spark, []))
    empty_df = tokenise_urls(pages(spark, []), lexicon)
    model = fit_url_model(empty_df)
    assert classify_urls(empty_df, URL_RULES, model).collect() == []
    duplicates_df = tokenise_urls(
        spark.createDataFrame(
            [(None, "http://poker.org/")] * 2, "page_id long, url string"
        ),
        lexicon,
    )
    assert [
        (row.page_id, row.verdict)
        for row in classify_urls(duplicates_df, [], model).collect()
    ] == [(None, "block")] * 2
