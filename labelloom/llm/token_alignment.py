"""Token alignment between two tokenizers, per document and across a corpus.

The alignment can transfer embeddings or logits to a new vocabulary. `align_tokens` aligns each text independently (see
`tokenizer_pair` for groups and links). `index_links` builds an inverted index of the links, from which `pair_counts`
computes the document frequency of each id pair and `score_documents` measures how common each document's links are.

Texts are encoded once and never shuffled, and links are never exploded into rows. Each task numbers its documents
within *blocks* of bounded size. A posting is a pair's compressed bitmap over one block, with bit planes for its
occurrence counts (see `bitmaps`), so even the most frequent pair has only one row per block.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelloom.llm.bitmaps import (
    MAX_SLOTS,
    merge_planes,
    to_planes,
    to_postings,
    accumulate_posting_weights,
)
from labelloom.llm.joins import look_up
from labelloom.llm.ragged import counts_to_bounds, to_lists
from labelloom.llm.steps import (
    broadcast_model,
    select_id_and_text,
    iter_slices,
    map_slices,
    checkpoint_rows,
)
from labelloom.llm.tokenizer_pair import Alignment, TokenizerPair, Tokens
from labelloom.sources.tables import ddl_to_arrow_schema

SLICE_BYTES = 1 << 22
BLOCK_BYTES = 1 << 24
BLOCK_DOCUMENTS = 1 << 16

COUNT_COLUMNS = ("n_a", "n_b", "n_groups")
ALIGNMENT_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, groups string"
POSTING_SCHEMA = "pair long, n_documents long, planes array<binary>"
SCORE_COLUMNS = ("n_links", "n_best", "count_sum")


class LinkIndex(NamedTuple):
    """Checkpointed inverted index: `documents` keyed by (block, slot) and `postings` keyed by (block, pair)."""

    documents: DataFrame
    postings: DataFrame
    b_size: int


def _aligned_columns(batch: pa.RecordBatch, alignment: Alignment) -> list:
    counts = (
        np.diff(alignment.a.bounds),
        np.diff(alignment.b.bounds),
        alignment.n_groups,
    )
    return [
        batch["doc_id"],
        *map(alignment.per_text, counts),
        alignment.groups_of_texts().cast(pa.string()),
    ]


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Align the two tokenizations of each (doc_id, text) row.

    Returns one row per input row: doc_id, n_a, n_b, n_groups, `groups`, `a_ids`, `b_ids` and `links` (a, b).

    Tokenizer A is given the text with a leading space; B adds that space itself. Special tokens are treated as plain
    text. A text that is null or empty, or that either tokenizer fails to round-trip byte for byte, yields zero counts,
    an empty string and empty arrays. Long texts are aligned whole, using memory proportional to their length. Null and
    duplicate ids pass through, other columns are ignored, and empty input gives empty output.
    """
    tokenizers_bc = broadcast_model(docs.sparkSession, tokenizers)

    def align_batch(batch: pa.RecordBatch) -> list:
        alignment = tokenizers_bc.value.align(batch["text"])

        def group_by_text(
            tokens: Tokens, values: np.ndarray | pa.Array
        ) -> pa.ListArray:
            return to_lists(
                values, counts_to_bounds(alignment.per_text(np.diff(tokens.bounds)))
            )

        links = alignment.links.of(alignment.segments)
        pairs = pa.StructArray.from_arrays(
            np.divmod(links, tokenizers_bc.value.b_size), ["a", "b"]
        )
        token_ids = (
            group_by_text(side, side.of(alignment.segments))
            for side in (alignment.a, alignment.b)
        )
        return [
            *_aligned_columns(batch, alignment),
            *token_ids,
            group_by_text(alignment.links, pairs),
        ]

    schema = f"{ALIGNMENT_SCHEMA}, a_ids array<int>, b_ids array<int>, links array<struct<a: int, b: int>>"
    return map_slices(select_id_and_text(docs), align_batch, schema)


def index_links(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    kept: Sequence[Column | str] = (),
    block_bytes: int = BLOCK_BYTES,
) -> LinkIndex:
    """Align each (doc_id, text) row as in `align_tokens`, and checkpoint an inverted index of the links.

    Rows are not deduplicated. Each document retains doc_id, n_a, n_b, n_groups and the `kept` columns, which may
    reference those and `groups`. `block_bytes` is the approximate text size per block; it does not affect the result.
    """
    tokenizers_bc = broadcast_model(docs.sparkSession, tokenizers)
    schema = f"block long, slot int, {ALIGNMENT_SCHEMA}, {POSTING_SCHEMA}"
    arrow_schema = ddl_to_arrow_schema(schema)

    def build_batch(
        block_id: int, first_column: str, columns: Sequence
    ) -> pa.RecordBatch:
        """Fill consecutive columns from `first_column`. Posting columns are null in document rows, and vice versa."""
        n_rows = len(columns[0])
        arrays = dict(
            zip(arrow_schema.names[arrow_schema.names.index(first_column) :], columns),
            block=np.full(n_rows, block_id),
        )
        return pa.record_batch(
            [
                arrays.get(field.name, pa.nulls(n_rows, field.type))
                for field in arrow_schema
            ],
            schema=arrow_schema,
        )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_id = TaskContext.get().partitionId() << 32
        partial_planes = []
        n_docs = 0
        n_bytes = 0
        for batch in iter_slices(
            batches, min(SLICE_BYTES, block_bytes), max_rows=BLOCK_DOCUMENTS
        ):
            if n_bytes >= block_bytes or n_docs + batch.num_rows > BLOCK_DOCUMENTS:
                yield build_batch(
                    block_id, "pair", to_postings(merge_planes(partial_planes))
                )
                block_id = block_id + 1
                partial_planes = []
                n_docs = 0
                n_bytes = 0
            alignment = tokenizers_bc.value.align(batch["text"])
            slots = n_docs + np.arange(batch.num_rows)
            yield build_batch(
                block_id, "slot", [slots, *_aligned_columns(batch, alignment)]
            )
            links = alignment.links.of(alignment.segments) * MAX_SLOTS
            links += np.repeat(
                slots, alignment.per_text(np.diff(alignment.links.bounds))
            )
            partial_planes.append(to_planes(links))
            n_docs = n_docs + batch.num_rows
            n_bytes = n_bytes + batch["text"].nbytes
        yield build_batch(block_id, "pair", to_postings(merge_planes(partial_planes)))

    # One task writes both the documents and the postings of a block, so their slots stay consistent across retries.
    entries = select_id_and_text(docs).mapInArrow(index_partition, schema)
    document = F.when(
        F.isnotnull("slot"), F.struct("doc_id", *COUNT_COLUMNS, *kept)
    ).alias("document")
    checkpointed = checkpoint_rows(
        entries.select("block", "slot", document, "pair", "n_documents", "planes")
    )
    return LinkIndex(
        checkpointed.filter("slot is not null").select("block", "slot", "document"),
        checkpointed.filter("slot is null").select(
            "block", "pair", "n_documents", "planes"
        ),
        tokenizers.b_size,
    )


def _aggregate_pair_counts(index: LinkIndex) -> DataFrame:
    """Sum document counts per pair and flag the most frequent pairs of each A id.

    Window partitions are bounded, because an A id has at most one pair per B id.
    """
    counts = index.postings.groupBy("pair").agg(
        F.sum("n_documents").alias("n_documents")
    )
    max_count = F.max("n_documents").over(
        Window.partitionBy(F.expr(f"pair div {index.b_size}"))
    )
    return counts.withColumn("is_best", F.col("n_documents") == max_count)


def pair_counts(index: LinkIndex) -> DataFrame:
    """Return the document frequency of each linked (a_id, b_id). `is_best` marks the highest per a_id, ties included."""
    id_exprs = (
        f"int(pair div {index.b_size}) as a_id",
        f"int(pair % {index.b_size}) as b_id",
    )
    return _aggregate_pair_counts(index).selectExpr(*id_exprs, "n_documents", "is_best")


def score_documents(index: LinkIndex) -> DataFrame:
    """Return each document's retained columns with its `n_links`, `n_best` and `count_sum` scores.

    `n_best` counts the links whose pair is `is_best`, ties included, and `count_sum` sums the document frequency of
    every link's pair. Only the posting keys are joined with the counts; the bitmaps are shuffled once, to cogroup them
    by block. Documents without tokens score zero.
    """

    def score_block(
        key: tuple[pa.Scalar], postings: pa.Table, counts: pa.Table
    ) -> pa.Table:
        aligned_counts = counts.take(
            np.argsort(counts["asked_for"])[np.argsort(np.argsort(postings["pair"]))]
        )
        weights = np.array(
            [
                np.ones(aligned_counts.num_rows, np.int64),
                aligned_counts["is_best"],
                aligned_counts["n_documents"],
            ],
            np.int64,
        )
        totals = np.zeros((len(SCORE_COLUMNS), BLOCK_DOCUMENTS), np.int64)
        accumulate_posting_weights(postings["planes"].combine_chunks(), weights, totals)
        slots = np.flatnonzero(totals[0]).astype(np.int32)
        return pa.table(
            [pa.repeat(key[0], len(slots)), slots, *totals[:, slots]],
            ["block", "slot", *SCORE_COLUMNS],
        )

    pair_stats = look_up(
        index.postings.select("block", "pair"),
        checkpoint_rows(_aggregate_pair_counts(index)),
        "pair",
        spread_by="block",
    )
    pair_stats = pair_stats.withColumnsRenamed(
        {"block": "asked_by", "pair": "asked_for"}
    )
    blocks = (
        index.postings.drop("n_documents")
        .groupBy("block")
        .cogroup(pair_stats.groupBy("asked_by"))
    )
    scores = blocks.applyInArrow(
        score_block,
        "block long, slot int, " + ", ".join(f"{name} long" for name in SCORE_COLUMNS),
    )
    scored_docs = index.documents.join(scores, ["block", "slot"], "left")
    return scored_docs.select(
        "document.*",
        *(F.coalesce(name, F.lit(0)).alias(name) for name in SCORE_COLUMNS),
    )
