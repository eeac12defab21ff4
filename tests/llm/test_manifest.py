"""Test the Merkle manifest against a reference tree built level by level."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from labelloom.llm.manifest import (
    TreeShape,
    build_manifest,
    compute_root_from_proof,
    proof_digest,
    verify_documents,
)
from tests.comparing import run_concurrently
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
PARTITION_SIZES = {None: 2, "": 1, "en": 65, "Z": 8, "é": 9, "😀": 64, "～": 17}
ROWS = [
    (
        i * 37 % 101 - 50,
        None if i % 5 else "-",
        lang,
        i or None,
        EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)],
    )
    for lang, size in PARTITION_SIZES.items()
    for i in range(size)
]


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def compute_leaf_hash(row):
    return sha256_hex(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_reference_merkle_tree(nodes, fan_out):
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for proof, (group_index, offset) in zip(
            proofs, (divmod(position, fan_out) for position in positions)
        ):
            proof.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        nodes, positions = [sha256_hex("".join(group)) for group in groups], [
            position // fan_out for position in positions
        ]
    return nodes[0], proofs


def build_reference_manifest(rows, fan_out=8):
    langs = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    partitions = [
        sorted(
            (row[0] is not None, row[0], compute_leaf_hash(row))
            for row in rows
            if row[2] == lang
        )
        for lang in langs
    ]
    trees = [
        build_reference_merkle_tree([leaf for *_, leaf in partition], fan_out)
        for partition in partitions
    ]
    root, subroot_proofs = build_reference_merkle_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    return [
        (doc_id, leaf, subroot, root, (*proof, *subroot_proof))
        for partition, (subroot, proofs), subroot_proof in zip(
            partitions, trees, subroot_proofs
        )
        for (_, doc_id, leaf), proof in zip(partition, proofs)
    ]


def table(spark, rows):
    extra_columns = dict.fromkeys(
        ["tree", "rank", "node", "leaf", "root", "proof", "above", "serial"], F.lit(0)
    )
    return with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)).withColumns(
        extra_columns
    )


def assert_matches_reference(spark, rows, shape):
    manifest = build_manifest(table(spark, rows), shape=shape)
    results = manifest.select(
        "*", compute_root_from_proof("leaf", "proof"), proof_digest("proof")
    ).collect()
    assert Counter((*row[:4], tuple(row.proof)) for row in results) == Counter(
        build_reference_manifest(rows, shape.fan_out)
    )
    assert all(
        row[5:] == (row.root, sha256_hex("".join(map("".join, row.proof))))
        for row in results
    )


def test_manifest_matches_reference_across_tree_shapes(spark):
    rows = (
        ROWS
        + ROWS[5:7] * 4
        + [(None, "s", "en", 1, "a"), (None, "s", "en", 1, "b"), (None,) * 5]
    )
    shapes = [TreeShape(), TreeShape(8, 1), TreeShape(2, 3)]
    run_concurrently(
        *(
            lambda shape=shape: assert_matches_reference(spark, rows, shape)
            for shape in shapes
        )
    )


def test_handles_single_leaf_single_child_nodes_and_partition_count_above_block_size(
    spark,
):
    many_partitions = [(i, "s", f"lang{i}", 0, "") for i in range(73)]
    tables = [ROWS[:1], [row for row in ROWS if row[2] == "en"], many_partitions]
    run_concurrently(
        *(
            lambda rows=rows: assert_matches_reference(spark, rows, TreeShape(8, 2))
            for rows in tables
        )
    )


def test_handles_empty_input_and_rejects_oversized_blocks(spark):
    assert build_manifest(table(spark, [])).collect() == []
    with pytest.raises(ValueError, match="blocks of 2 to"):
        TreeShape(8, 9)


def test_builds_proofs_without_join_and_detects_all_changes(spark):
    rows = [(i, "s", "ab"[i % 2], 4, f"Text {i}") for i in range(20)]
    manifest = build_manifest(table(spark, rows), carried=F.upper("text"))
    plan = manifest._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "SinglePartition" not in plan
    manifest = spark.createDataFrame(manifest.toArrow())
    assert all(row.carried == f"TEXT {row.doc_id}" for row in manifest.collect())

    modified_rows = [
        (0, "s", "a", 4, "text 0"),
        (1, None, "b", 4, "Text 1"),
        (99, *rows[4][1:]),
    ]
    tampered_df = table(spark, [*modified_rows, *rows[3:], rows[3]])
    expected_changes = {
        0: "altered",
        1: "altered",
        2: "missing",
        3: "altered",
        99: "unlisted",
    }
    statuses = dict(
        verify_documents(tampered_df, manifest, manifest.first().root).collect()
    )
    assert statuses == dict.fromkeys(range(20), "verified") | expected_changes
    assert {
        row.status
        for row in verify_documents(
            table(spark, rows), manifest, sha256_hex("other")
        ).collect()
    } == {"altered"}
