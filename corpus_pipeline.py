"""Corpus pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, sanitise and encode.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory, and processes the previous stage's full
output. All but the last preserve the input columns, including extra ones. No stage truncates long texts, and empty
input produces empty output. Stages that pass text to Python workers call `limit_arrow_batch_size` on the session.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloom.llm.byte_bpe import round_trip
from labelloom.llm.decontamination import drop_contaminated
from labelloom.llm.jaccard_join import drop_near_duplicates
from labelloom.llm.pii import sanitise_in_place
from labelloom.llm.quality import drop_low_quality
from labelloom.llm.queries import ENCODING_RANKS
from labelloom.llm.steps import limit_arrow_batch_size
from labelloom.llm.tables import read_documents, read_table
from labelloom.llm.vocabulary import read_ranks, resolve_tokenizer_path
from labelloom.session import make_temp_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule and whose source is not blocklisted.

    Null and empty texts are dropped. Duplicate rows are evaluated independently; a null doc_id or source is allowed.
    """
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles).

    Null and empty texts never match. The longest row per doc_id is kept, as are all rows with a null doc_id.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`.

    Null and empty texts are kept. Rows with a null or duplicate doc_id are evaluated independently.
    """
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and the terms that reveal it, and adjust n_chars by the change in text length.

    All rows are kept, including duplicates. Nulls in text and n_chars are preserved.
    """
    text_length = F.coalesce(F.length("text"), F.lit(0))
    sanitised_df = sanitise_in_place(
        docs.withColumn("n_chars", F.col("n_chars") - text_length)
    )
    return sanitised_df.withColumn("n_chars", F.col("n_chars") + text_length)


def byte_bpe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning doc_id, n_tokens, token_ids and the decoded text.

    Returns one row per input row, including duplicates. Null text is encoded as empty, and other columns are ignored.
    """
    limit_arrow_batch_size(spark)
    return round_trip(docs, read_ranks(resolve_tokenizer_path(ENCODING_RANKS)))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("byte_bpe", byte_bpe),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output to shared storage for the next stage to read."""
    docs = read_documents(spark, sf_dir)
    staging_dir = make_temp_path(spark, "corpus")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{staging_dir}/{name}")
    return docs
