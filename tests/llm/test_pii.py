"""Test PII detection and redaction. All names, addresses and numbers are synthetic."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from labelloom.llm import joins, pii, steps
from labelloom.llm.pii import Policy, find_revealing_terms, sanitise, sanitise_in_place
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, prose


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    digits = extract_digits(text)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_pii_reference(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def replace_spans(text, spans):
    parts, offset = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        parts += [text[offset:start], f"<{kind}>"] if start >= offset else []
        offset = max(offset, end)
    return text and "".join(parts) + text[offset:]


def test_pattern_spans_and_redacted_text_match_reference(spark):
    fragments = [
        *(
            "ann.b@mail.example",
            "x@y",
            "a@b.c_d@e.f",
            "10.0.0.255",
            "1.2.3.256",
            "0000000000001.2.3.4",
            "9" * 25,
        ),
        *(
            "4111 1111 1111 1111",
            "4111-1111-1111-1112",
            "+1 (555) 010-9999",
            "+12345",
            "+1.22.33.144",
            "٣٤",
        ),
        *("😀", "é", "\ufeff", " ", " ", " and ", " and ", "\n", ".", "-", "+", "@"),
    ]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS[:-2],
        *("".join(rng.choices(fragments, k=12)) for _ in range(300)),
        "😀 a@b.cd, " * 5000,
    ]
    results = collect_by_id(
        sanitise(documents(spark, enumerate(texts)), Policy(max_disclosure=1))
    )
    for doc_id, text in enumerate(texts):
        assert results[doc_id].spans == find_pii_reference(text)
        assert results[doc_id].text == replace_spans(text, find_pii_reference(text))
    assert {span.kind for row in results.values() for span in row.spans} == set(
        REFERENCE_DETECTORS
    )


def test_handles_very_long_tokens_and_null_or_duplicate_ids(spark):
    long_prefix = "7" * 200_000 + " " + "a." * 100_000 + "@ "
    docs = documents(
        spark,
        [
            (1, long_prefix + "b@" + "c." * 100_000),
            (1, None),
            (None, "at 1.2.3.4"),
            (None, "at 1.2.3.4"),
        ],
    )
    sanitised_df = sanitise_in_place(docs)
    assert sanitised_df.dtypes == docs.dtypes
    assert [row[:2] for row in sanitised_df.collect()] == [
        (1, long_prefix + "<email>."),
        (1, None),
        *[(None, "at <ip>")] * 2,
    ]
    assert sanitise(docs.limit(0)).collect() == []


@pytest.fixture(scope="module")
def letters(spark):
    entity_texts = [
        f"{prose(seed, 30)} the Harpist of Zyxwick, write to Ann@mail.example"
        for seed in range(8)
    ]
    duplicates = ["the Quokka keeper is on 10.0.0.7"] * 5
    background_texts = [
        f"the harbour of {prose(seed, 300)} write to any mail example"
        for seed in range(100, 300)
    ]
    return documents(
        spark,
        enumerate(
            [
                "a zyxwick harpist 😀 played",
                *entity_texts,
                *duplicates,
                *background_texts,
            ]
        ),
    )


def test_disclosure_is_mutual_information_over_information_content(letters):
    results = collect_by_id(find_revealing_terms(letters))
    assert set(results) == {"ann", "harpist", "zyxwick", "zyx*"}
    assert results["ann"].disclosure == 1
    assert results["harpist"].disclosure == pytest.approx(
        math.log(8 * 214 / (8 * 9)) / math.log(214 / 8)
    )


def test_generalises_or_removes_revealing_terms_even_without_entity_mention(letters):
    results = collect_by_id(sanitise(letters))
    assert results[0][1:] == (
        [("term", 2, 9), ("term", 10, 17)],
        "a <removed> har* 😀 played",
    )
    assert results[1].text.endswith(" the har* of <removed>, write to <email>")
    assert results[9].text == "the Quokka keeper is on <ip>"
    assert not any(results[doc_id].spans for doc_id in range(14, 214))


def test_disclosure_is_independent_of_distance_to_entity_mention(spark):
    far_texts = [
        f"Zyxwick Quorvax {prose(seed, 60)} ann@mail.example" for seed in range(5)
    ]
    near_texts = [
        f"Zyxwick {prose(seed, 60)} Quorvax ann@mail.example" for seed in range(5, 10)
    ]
    docs = documents(
        spark,
        enumerate(
            [*far_texts, *near_texts, *(prose(seed, 300) for seed in range(100, 200))]
        ),
    )
    results = collect_by_id(find_revealing_terms(docs))
    assert results["zyxwick"].disclosure == results["quorvax"].disclosure == 1
    assert (
        collect_by_id(sanitise(docs))[0].text
        == f"<removed> <removed> {prose(0, 60)} <email>"
    )


def find_disclosure_violations(texts, policy):
    doc_words = [set(re.findall(r"[^\W_]+", text.lower())) for text in texts]
    doc_terms = [
        words | {word[:3] + "*" for word in words if len(word) > 3}
        for words in doc_words
    ]
    doc_entities = [
        {text[start:end] for _, start, end in find_pii_reference(text)}
        for text in texts
    ]
    disclosures = {}
    for entity in set().union(*doc_entities):
        entity_doc_ids = [
            i for i, entities in enumerate(doc_entities) if entity in entities
        ]
        for term in set().union(*(doc_terms[i] for i in entity_doc_ids)):
            cooccurrences = [texts[i] for i in entity_doc_ids if term in doc_terms[i]]
            if len(set(cooccurrences)) >= policy.min_texts and len(
                entity_doc_ids
            ) < len(texts):
                undisclosed_ratio = math.log(
                    sum(term in terms for terms in doc_terms) / len(cooccurrences)
                ) / math.log(len(texts) / len(entity_doc_ids))
                disclosures[term] = max(disclosures.get(term, 0), 1 - undisclosed_ratio)
    return {
        term: disclosure
        for term, disclosure in disclosures.items()
        if disclosure > policy.max_disclosure
    }


@pytest.mark.parametrize(
    "policy, salted",
    [(Policy(), False), (Policy(max_disclosure=0.7, min_texts=2), True)],
)
def test_disclosures_match_document_level_reference(spark, monkeypatch, policy, salted):
    if salted:
        monkeypatch.setattr(joins, "MAX_BROADCAST_TEXT_BYTES", -1)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    authors = random.Random(0).choices(range(12), weights=[12, 6, *[1] * 10], k=90)
    with_contact = [
        f"n{author}ame {prose(i, 40)} w{author}@mail.example 10.0.0.{author % 8}"
        for i, author in enumerate(authors)
    ]
    without_contact = [f"n{i}ame {prose(100 + i, 40)}" for i in range(60)]
    texts = [
        f"{text} all@mail.example"
        for text in [*with_contact, *with_contact[:9] * 3, *without_contact]
    ]
    results = find_revealing_terms(documents(spark, enumerate(texts)), policy).collect()
    expected = find_disclosure_violations(texts, policy)
    assert {row.term: row.disclosure for row in results} == pytest.approx(expected)
    assert expected["n0ame"] < 1


@pytest.fixture
def paired(monkeypatch):
    """Return a list that records the number of (term, entity) pairs generated by each run."""
    pair_counts, original_look_up = [], pii.look_up

    def look_up_spy(df, lookup_df, join_key, *args, **kwargs):
        joined_df = original_look_up(df, lookup_df, join_key, *args, **kwargs)
        pair_counts.extend([joined_df.count()] if join_key == "text_hash" else [])
        return joined_df

    monkeypatch.setattr(pii, "look_up", look_up_spy)
    return pair_counts


def make_email_lists(num_users):
    samples = (
        random.Random(seed).sample(range(num_users), num_users // 2)
        for seed in range(20)
    )
    return [" ".join(f"user{n}@mail.example" for n in user_ids) for user_ids in samples]


def test_overlapping_email_lists_avoid_term_entity_cross_product(spark, paired):
    texts = make_email_lists(600)
    disclosures = {
        row.term: row.disclosure
        for row in find_revealing_terms(documents(spark, enumerate(texts))).collect()
    }
    assert disclosures == {
        f"user{n}": 1
        for n in range(600)
        if sum(f"user{n}@" in text for text in texts) >= 3
    }
    assert paired[0] <= 3 * 20 * 300


def test_usernames_also_found_outside_email_lists_generate_no_pairs(spark, paired):
    username_texts = [f"user{i % 90} wrote {prose(i, 5)}" for i in range(100)]
    texts = [
        *make_email_lists(80),
        *username_texts,
        *(f"mail example {prose(i, 9)}" for i in range(300)),
    ]
    disclosures = {
        row.term: row.disclosure
        for row in find_revealing_terms(documents(spark, enumerate(texts))).collect()
    }
    assert disclosures == pytest.approx(find_disclosure_violations(texts, Policy()))
    assert 40 < len(disclosures) < 80 and max(disclosures.values()) < 1
    assert paired == [0]


def test_scans_input_once_for_counting_and_once_for_redaction(spark, letters):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    assert (
        2 * len(sanitise(letters.mapInArrow(count_rows, letters.schema)).collect())
        == rows_read.value
    )


def test_explode_does_not_duplicate_text_per_term(letters, monkeypatch):
    plans = []
    original_materialise = steps.materialise

    def materialise_spy(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_materialise(df)

    monkeypatch.setattr(steps, "materialise", materialise_spy)
    sanitise(letters)
    passthrough_columns = re.findall(
        r"Generate explode\(.*?(\[[^\[\]]*\])?, false, \[[^\[\]]*\]$",
        "\n".join(plans),
        re.MULTILINE,
    )
    assert any("key#" in columns for columns in passthrough_columns)
    assert not any(
        "text#" in columns or "terms#" in columns for columns in passthrough_columns
    )


def test_redacts_protected_entities_and_applies_custom_taxonomy(spark):
    entity_texts = [
        f"{prose(seed, 5)} has Dragon Pox, takes scalex" for seed in range(30)
    ]
    background_texts = [
        f"he has {prose(seed, 900)} takes medicine dragon pox2" for seed in range(90)
    ]
    texts = ["she takes Scalex", *entity_texts, *background_texts]
    policy = Policy(
        protected=["dragon pox"],
        generalise=lambda term: F.when(term == "scalex", "medicine"),
    )
    results = collect_by_id(sanitise(documents(spark, enumerate(texts)), policy))
    assert results[0].text == "she takes medicine"
    assert results[1].text == f"{prose(0, 5)} has <protected>, takes medicine"
