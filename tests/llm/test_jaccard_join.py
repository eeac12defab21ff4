import itertools
import random
import re

import numpy as np
import pytest

from labelloom.llm import jaccard_join
from labelloom.llm.components import connected_components
from labelloom.llm.count_tree import CountTree, count_vectors
from labelloom.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    find_similar_pairs,
    similarity_components,
)
from labelloom.llm.ragged import counts_to_bounds
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    perturb_text,
    prose,
    word_ngrams,
    split_words,
)


def build_shingles(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return (
        frozenset(word_ngrams(words, min(width, len(words)))) if words else frozenset()
    )


def brute_force_jaccard_join(rows, settings):
    shingle_sets = {
        doc_id: build_shingles(text, settings.shingle_words) for doc_id, text in rows
    }
    links = [
        (left, right)
        for left, right in itertools.combinations(sorted(shingle_sets), 2)
        if shingle_sets[left]
        and 100 * len(shingle_sets[left] & shingle_sets[right])
        >= settings.percent * len(shingle_sets[left] | shingle_sets[right])
    ]
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in links:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    rows = {
        doc_id: (
            doc_id,
            len(shingle_sets[doc_id]),
            min(components[doc_id]),
            sum(doc_id in link for link in links),
        )
        for doc_id in shingle_sets
    }
    return shingle_sets, links, rows


@pytest.fixture(scope="module")
def rows():
    base_text = prose(1, 150)
    boilerplate = prose(2, 90)
    words = prose(3, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[base_text] * 40,
        base_text.replace("ka", "KA").replace(" ", "\t\n"),
        *(perturb_text(base_text, seed, seed % 7) for seed in range(90)),
        *(f"{boilerplate} {prose(100 + seed, seed)}" for seed in range(40)),
        *(" ".join(words[start : start + 100]) for start in range(0, 300, 10)),
        *(prose(200 + seed, 5 + 9 * seed) for seed in range(20)),
        prose(4, 20_000),
        perturb_text(prose(4, 20_000), 1, 300),
    ]
    ids = random.Random(0).sample(range(-1000, 1000), len(texts) - 2) + [
        2**63 - 1,
        -(2**63),
    ]
    return list(zip(ids, texts))


@pytest.mark.parametrize(
    "settings",
    [JoinSettings(tile_shingles=9000), JoinSettings(3, 55, tile_shingles=3000)],
)
def test_components_and_link_counts_match_brute_force(spark, rows, settings):
    assert (
        collect_by_id(similarity_components(documents(spark, rows), settings))
        == brute_force_jaccard_join(rows, settings)[2]
    )


def test_components_without_link_counts_match_brute_force(spark, rows):
    settings = JoinSettings(tile_shingles=3000, count_links=False)
    expected = {
        doc_id: row[:3]
        for doc_id, row in brute_force_jaccard_join(rows, settings)[2].items()
    }
    assert (
        collect_by_id(similarity_components(documents(spark, rows), settings))
        == expected
    )


def test_loose_cluster_is_connected_with_fewer_comparisons_than_documents(
    spark, monkeypatch
):
    original_summarise = jaccard_join._summarise_links
    n_comparisons = spark.sparkContext.accumulator(0)

    def summarise_and_count_comparisons(cell, percent):
        n_members = len(cell.filter(cell["is_member"]))
        n_comparisons.add(n_members * (len(cell) - n_members))
        return original_summarise(cell, percent)

    def make_near_duplicate(doc_id):
        changed_positions = random.Random(doc_id).sample(range(300), 3)
        return " ".join(
            f"own{doc_id}" if i in changed_positions else f"word{i}" for i in range(300)
        )

    monkeypatch.setattr(
        jaccard_join, "_summarise_links", summarise_and_count_comparisons
    )
    cluster_df = documents(
        spark, [(doc_id, make_near_duplicate(doc_id)) for doc_id in range(2000)]
    )
    components_df = similarity_components(cluster_df, JoinSettings(count_links=False))
    assert (
        components_df.groupBy("component_id").count().collect() == [(0, 2000)]
        and n_comparisons.value < 2000
    )


def test_pairs_and_membership_cover_each_link_once_when_tiles_are_split(spark, rows):
    settings = JoinSettings(tile_shingles=2000)
    shingle_sets, links, _ = brute_force_jaccard_join(rows, settings)
    min_id_by_set = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingle_sets.items(), reverse=True)
    }
    pairs_df, membership_df = find_similar_pairs(documents(spark, rows), settings)
    assert dict(membership_df.collect()) == {
        doc_id: min_id_by_set[shingles]
        for doc_id, shingles in shingle_sets.items()
        if shingles
    }
    assert sorted(pairs_df.collect()) == [
        (
            left,
            right,
            len(shingle_sets[left] & shingle_sets[right])
            / len(shingle_sets[left] | shingle_sets[right]),
        )
        for left, right in links
        if min_id_by_set[shingle_sets[left]] == left
        and min_id_by_set[shingle_sets[right]] == right
    ]


def test_tight_cluster_is_linked_without_pairwise_comparisons(spark, monkeypatch):
    original_summarise = jaccard_join._summarise_links

    def assert_at_most_one_non_member(cell, percent):
        assert len(cell) <= len(cell.filter(cell["is_member"])) + 1
        return original_summarise(cell, percent)

    monkeypatch.setattr(jaccard_join, "_summarise_links", assert_at_most_one_non_member)
    base_text = prose(1, 100)
    cluster_rows = [(doc_id, f"{base_text} visitor {doc_id}") for doc_id in range(5000)]
    components_df = similarity_components(
        documents(spark, [*cluster_rows, (5000, f"{base_text} {prose(2, 20)}")])
    )
    assert components_df.groupBy("component_id", "n_links").count().collect() == [
        (0, 5000, 5001)
    ]


def test_deduplication_keeps_one_row_per_component_with_inclusive_threshold(spark):
    words = [f"w{i}" for i in range(104)]
    full_text = " ".join(words)
    text_at_threshold = " ".join(words[:84])
    reversed_text = " ".join(reversed(words))
    text_below_threshold = " ".join(reversed_text.split()[:83])
    rows = [
        (1, text_at_threshold),
        (1, text_at_threshold),
        (2, full_text),
        (3, reversed_text),
        (3, "a b"),
        (4, text_below_threshold),
        (None, full_text),
        (5, None),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert {
        doc_id: row.text for doc_id, row in collect_by_id(deduplicated_df).items()
    } == {
        1: text_at_threshold,
        3: reversed_text,
        4: text_below_threshold,
        None: full_text,
        5: None,
    }


def test_empty_input_returns_no_rows(spark):
    assert similarity_components(documents(spark, [])).collect() == []


def test_count_tree_candidates_match_brute_force():
    rng = np.random.default_rng(0)
    hashes = rng.integers(-(2**63), 2**63 - 1, 5000)
    shingle_sets = [
        hashes[start : start + size]
        for start, size in zip(rng.integers(0, 2000, 700), rng.integers(1, 300, 700))
    ]
    points = count_vectors(
        np.concatenate(shingle_sets),
        counts_to_bounds([len(shingles) for shingles in shingle_sets]),
    )
    queries = points[:100, None]
    expected = 100 * np.minimum(queries, points).sum(axis=2) >= 80 * np.maximum(
        queries, points
    ).sum(axis=2)
    assert (CountTree(points).candidates(points[:100], 80) == expected).all()
    assert 100 < expected.sum() < 0.02 * expected.size


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(60), 60)
    links = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
        (900, 900),
    ]
    component_by_node = dict(
        connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    )
    assert component_by_node == {
        **dict.fromkeys(range(1, 60), 0),
        **dict.fromkeys([*range(101, 200), 500], 100),
    }
