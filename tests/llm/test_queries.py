"""The jobs and the pipeline, on the generated tables and on a corpus whose documents are made up for the test."""

import os
import struct
from functools import partial
from hashlib import sha256

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from labelloom.llm import queries, queries_sql
from labelloom.llm.tables import SCHEMAS, read_table
from tests.comparing import run_concurrently
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    perturb_text,
    prose,
)


@pytest.mark.parametrize(
    "job, statement",
    [
        (queries.quality_rules, queries_sql.QUALITY_SIGNALS),
        (queries.substring_dedup, queries_sql.WORDS_LEFT_BY_SUBSTRING_DEDUP),
    ],
    ids=["quality_rules", "substring_dedup"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(
            os.path.join(sample_dir, "documents.parquet")
        ).create_view("documents")
        expected = connection.sql(statement)
        assert sorted(
            job(spark, sample_dir).select(expected.columns).collect()
        ) == sorted(expected.fetchall())


def test_toxicity_has_high_auc_on_held_out_documents(spark, sample_dir):
    scored_df = queries.toxicity(spark, sample_dir).filter("held_out")
    rows = scored_df.join(read_table(spark, sample_dir, "labels"), "doc_id").collect()
    is_concordant = [
        toxic.score > non_toxic.score
        for toxic in rows
        if toxic.toxic
        for non_toxic in rows
        if not non_toxic.toxic
    ]
    assert sum(is_concordant) > 0.9 * len(is_concordant)
    assert all(row.predicted == (row.score >= 0.3) for row in rows)


def write_corpus(spark, data_dir, document_rows, benchmark_rows):
    documents(spark, document_rows).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(benchmark_rows, SCHEMAS["benchmark"]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def digest(content):
    return sha256(content).hexdigest()


def test_jobs_derive_metrics_from_operator_output(spark, tmp_path):
    pii_text = "é +49 30 1234567 or a@b.cd"
    data_dir = write_corpus(
        spark,
        tmp_path,
        [(1, pii_text), (2, None), (3, "!\n"), (4, "All rights reserved.")],
        [],
    )

    results = collect_by_id(queries.personal_data(spark, data_dir))
    assert results[1][1:7] == (
        1,
        0,
        0,
        1,
        digest(b"email:20:26,phone:2:16"),
        "email:20:26,phone:2:16",
    )
    assert results[2][1:7] == (0, 0, 0, 0, digest(b""), "")
    results = collect_by_id(queries.byte_bpe_round_trip(spark, data_dir))
    assert results[2] == (2, 0, digest(b""), digest(b""))
    assert results[3] == (3, 2, digest(struct.pack("<2I", 0, 198)), digest(b"!\n"))
    assert collect_by_id(queries.token_counts(spark, data_dir))[3] == (
        3,
        2,
        2,
        False,
        2,
        2,
    )
    assert collect_by_id(queries.substring_dedup(spark, data_dir))[2] == (
        2,
        0,
        0,
        digest(b""),
    )
    assert (
        collect_by_id(queries.license_scan(spark, data_dir))[4].license == "proprietary"
    )


def test_url_filter_blocks_only_by_rule_or_spam_words(spark, sample_dir):
    rows = queries.url_filter(spark, sample_dir).filter("rule IS NULL").collect()
    assert {row.verdict for row in rows} == {"allow", "block"}
    assert all((row.verdict == "block") == ("-" in row.host) for row in rows)


def test_pipeline_applies_every_stage(spark, tmp_path):
    original = prose(1, 300)
    benchmark_text = prose(2, 30)
    message_body = prose(3, 40)
    rows = [
        (1, original.replace(" ", " | ")),
        (2, perturb_text(original, 1, 2)),
        (3, original),
        (4, original),
        (5, f"{prose(4, 200)} {benchmark_text} {prose(5, 9)}"),
        (6, f"{message_body} ann@mail.example"),
        (7, prose(6, 25), None),
        (7, prose(6, 25), None),
        (8, prose(8, 50), "junkyard"),
        *(
            (doc_id, text, "junkyard")
            for doc_id, text in enumerate(EDGE_CASE_TEXTS, 100)
        ),
    ]
    results = collect_by_id(
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, rows, [(0, benchmark_text)])
        )
    )
    assert {doc_id: row.text for doc_id, row in results.items()} == {
        2: rows[1][1],
        6: f"{message_body} <email>",
        7: rows[6][1],
    }
    assert all(len(row.token_ids) == row.n_tokens > 0 for row in results.values())


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )


def test_stages_preserve_extra_columns_and_handle_edge_case_rows(spark, tmp_path):
    clean_text = prose(1, 40)
    benchmark_text = prose(2, 30)
    pii_text = f"{prose(3, 30)} ann@mail.example"
    rows = [
        (1, clean_text),
        (1, clean_text),
        (2, clean_text),
        (None, clean_text, None),
        (3, None),
        (4, ""),
        (5, benchmark_text),
        (6, pii_text),
    ]
    docs = documents(spark, rows)
    data_dir = write_corpus(spark, tmp_path, [], [(0, benchmark_text)])
    *cleaned_dfs, tokens_df = run_concurrently(
        *(partial(stage, spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES)
    )
    assert all(df.dtypes == docs.dtypes for df in cleaned_dfs)
    ids_by_stage = [
        sorted(row.doc_id or 0 for row in df.collect())
        for df in [*cleaned_dfs, tokens_df]
    ]
    assert ids_by_stage == [
        [0, 1, 1, 2, 5, 6],
        [0, 1, 3, 4, 5, 6],
        [0, 1, 1, 2, 3, 4, 6],
        *[[0, 1, 1, 2, 3, 4, 5, 6]] * 2,
    ]
    lengths = dict(cleaned_dfs[-1].select("doc_id", "n_chars").collect())
    assert (lengths[1], lengths[3], lengths[6]) == (
        len(clean_text),
        None,
        len(f"{prose(3, 30)} <email>"),
    )


@pytest.mark.parametrize("own_limit, most", [(None, 3_000_000), ("100k", 200_000)])
def test_pipeline_limits_arrow_batch_size(spark, own_limit, most):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    session = spark.newSession()
    if own_limit:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own_limit)
    docs = session.range(1000, numPartitions=1).selectExpr(
        "id as doc_id", "repeat('word ', 2000) as text"
    )
    corpus_pipeline.byte_bpe(session, docs, "")
    assert (
        max(
            row.bytes
            for row in docs.mapInArrow(get_batch_sizes, "bytes long").collect()
        )
        < most
    )
