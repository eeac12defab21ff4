"""Jobs that run the corpus operators with production settings over the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelloom.llm.byte_bpe import round_trip
from labelloom.llm.decontamination import flag_contaminated
from labelloom.llm.jaccard_join import JoinSettings, similarity_components
from labelloom.llm.language_id import fit_language_model, identify_languages
from labelloom.llm.licenses import fit_license_model, scan_licenses
from labelloom.llm.manifest import build_manifest, verify_documents
from labelloom.llm.pii import DETECTORS, sanitise
from labelloom.llm.quality import evaluate_quality
from labelloom.llm.substring_dedup import remove_repeated_passages
from labelloom.llm.tables import read_documents, read_table
from labelloom.llm.token_alignment import (
    COUNT_COLUMNS,
    SCORE_COLUMNS,
    index_links,
    pair_counts,
    score_documents,
)
from labelloom.llm.token_counts import count_tokens
from labelloom.llm.tokenizer_pair import TokenizerPair
from labelloom.llm.toxicity import fit_toxicity, score_toxicity
from labelloom.llm.url_filter import (
    Rule,
    fit_url_model,
    classify_urls,
    fit_page_lexicon,
    tokenise_urls,
)
from labelloom.llm.vocabulary import (
    read_ranks,
    read_tokenizer_json,
    resolve_tokenizer_path,
)

ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
TOXICITY_THRESHOLD = 0.3
URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise PII per document: counts by kind, a hash of the regex-detected spans, all spans, and sanitised length."""

    def format_spans(spans):
        parts = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    def filter_spans(*kinds):
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return sanitise(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in DETECTORS
        ),
        F.sha2(format_spans(filter_spans(*DETECTORS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        F.size(filter_spans("term")).cast("long").alias("n_revealing_terms"),
        F.length("text").cast("long").alias("n_sanitised_chars"),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page with `URL_RULES`, falling back to a model trained on those rules and the seed words."""
    pages = read_table(spark, data_dir, "pages")
    urls = tokenise_urls(pages, fit_page_lexicon(pages))
    return classify_urls(urls, URL_RULES, fit_url_model(urls, URL_RULES))


def jaccard_join(
    spark: SparkSession, data_dir: str, count_links: bool = False
) -> DataFrame:
    """Return each document's 5-word shingle count and its connected component at a Jaccard threshold of 0.8."""
    return similarity_components(
        read_documents(spark, data_dir), JoinSettings(count_links=count_links)
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains benchmark items, and report which ones."""
    return flag_contaminated(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, a hash of its token ids, and a hash of the decoded text."""
    vocabulary = read_ranks(resolve_tokenizer_path(ENCODING_RANKS, tokenizer_dir))
    return round_trip(read_documents(spark, data_dir), vocabulary, packed=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, whether its host is blocked, and whether the document is kept."""
    return evaluate_quality(read_documents(spark, data_dir))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a quarter of the ids from training."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "worst_word"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds 1,024 tokens, and where to truncate it to fit."""
    vocabulary = read_tokenizer_json(
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    return count_tokens(read_documents(spark, data_dir), vocabulary)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages found in earlier documents; return word counts and a hash of the single-spaced remaining text."""
    single_spaced = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence notices in each document."""
    docs = read_documents(spark, data_dir)
    return scan_licenses(docs, fit_license_model(docs))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages and their proportions, holding out a third of the ids from training."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Merkle leaf, its language's subroot, the dataset root, and its inclusion proof."""
    return build_manifest(read_documents(spark, data_dir))


def verify_dataset(
    spark: SparkSession, data_dir: str, *, manifest: str, root: str
) -> DataFrame:
    """Verify each document's inclusion under a trusted root, using the stored output of `dataset_manifest`."""
    return verify_documents(
        read_documents(spark, data_dir), spark.read.parquet(manifest), root
    )


def _load_aligned_tokenizers(tokenizer_dir: str | None) -> TokenizerPair:
    return TokenizerPair(
        *(resolve_tokenizer_path(name, tokenizer_dir) for name in ALIGNED_TOKENIZERS)
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers, reporting its groups, links and link typicality scores."""
    digest = (
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    index = index_links(
        read_documents(spark, data_dir),
        _load_aligned_tokenizers(tokenizer_dir),
        kept=[digest],
    )
    return score_documents(index).select(
        "doc_id", *COUNT_COLUMNS, *SCORE_COLUMNS, "groups_sha256"
    )


def token_pair_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the document frequency of each pair of overlapping tokens from the two tokenizers."""
    return pair_counts(
        index_links(
            read_documents(spark, data_dir), _load_aligned_tokenizers(tokenizer_dir)
        )
    )
