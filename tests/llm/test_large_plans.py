"""Test the query plans for large corpora, where neither join side is small enough to broadcast. Data is synthetic."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from labelloom.llm import joins, queries
from labelloom.llm.quality import evaluate_quality
from labelloom.llm.tables import SCHEMAS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    perturb_text,
    prose,
)

LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@contextmanager
def as_if_large(spark, partitions=3, rows_per_salt=2):
    settings = {**LARGE_TABLE_SETTINGS, "spark.sql.shuffle.partitions": partitions}
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(joins, "MAX_BROADCAST_TEXT_BYTES", -1)
            patch.setattr(joins, "ROWS_PER_SALT", rows_per_salt)
            yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def test_skewed_host_triggers_aqe_skew_join(spark):
    source = (
        F.when(F.col("id") % 3 == 0, "hot")
        .otherwise(F.col("id").cast("string"))
        .alias("source")
    )
    ids_df = spark.range(60_000, numPartitions=8)
    docs_df = ids_df.select(
        F.xxhash64("id").alias("doc_id"), F.lit("").alias("text"), source
    )
    with as_if_large(spark, partitions=64, rows_per_salt=joins.ROWS_PER_SALT):
        quality_df = evaluate_quality(docs_df)
        assert len(quality_df.collect()) == 60_000
    assert re.search(
        r"Join\(skew=true\) \[host#",
        quality_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_url_filter_returns_same_rows_without_broadcast(spark, sample_dir):
    expected = collect_by_id(queries.url_filter(spark, sample_dir))
    with as_if_large(spark):
        assert collect_by_id(queries.url_filter(spark, sample_dir)) == expected


def test_pipeline_applies_every_stage(spark, tmp_path):
    original, item = prose(1, 300), prose(2, 30)
    sensitive_texts = [
        f"{prose(seed, 30)}{' ' * 80} zyxwick ann@mail.example" for seed in range(3, 7)
    ]
    texts = [
        original,
        perturb_text(original, 1, 2),
        *[original] * 20,
        f"{prose(7, 99)} {item}",
        *EDGE_CASE_TEXTS[:5],
        *sensitive_texts,
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, item)], SCHEMAS["benchmark"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    with as_if_large(spark):
        output_rows = (
            corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id").collect()
        )
    redacted_texts = [
        text.replace("zyxwick ann@mail.example", "<removed> <email>")
        for text in sensitive_texts
    ]
    assert [row.text for row in output_rows] == [original, *redacted_texts]
