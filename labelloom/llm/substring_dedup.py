"""Cross-document substring deduplication using relative Lempel-Ziv parsing.

Documents are split into overlapping passages, which are partitioned into reference blocks of bounded size. An index of
n-gram fingerprints identifies the blocks that can yield a long factor for a passage. Parsing against any other block
would add nothing, so the passage is shuffled only to those. Each block is indexed, and its target passages are greedily
factorised against it at word level. Factors of at least `min_words` words are the duplicate spans.

Words are delimited by ASCII whitespace and compared without normalisation. The 64-bit fingerprints only select blocks:
a word is removed only after an exact comparison with its source.
"""

import math
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from labelloom.functions.arrays import let
from labelloom.llm.ragged import (
    counts_to_bounds,
    from_lists,
    parent_indexes,
    concat_ranges,
    run_start_indexes,
    run_start_mask,
    to_binary,
    to_lists,
)
from labelloom.llm.steps import select_id_and_text, map_slices, checkpoint_rows
from labelloom.llm.words import mix64, split_words, hash_ngrams
from labelloom.sizing import get_shuffle_partitions

PASSAGE_WINDOWS = 256
NEIGHBOURS_IN_A_BLOCK = 16
TEXT_BYTES_PER_BUCKET = 6 << 20

# A few megabytes of fingerprint entries are packed into at most this many rows, so each row holds about a hundred
# entries or more. Larger bucket counts take multiple shuffle stages, with the entries repacked after each.
FAN_OUT = 8192
ENTRIES_SCHEMA = (
    "bucket int, prints array<long>, id_steps array<long>, passages array<int>"
)
FACTOR_COLUMNS = "doc_id", "text_hash", "start", "end", "source_id", "source_start"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, block_passages: int = 1024
) -> DataFrame:
    """Remove every sequence of at least `min_words` words that also occurs in a document with a smaller doc_id.

    Returns one row per input row: doc_id, n_words, n_removed, spans (the removed word ranges, end exclusive) and text,
    without the removed words and their trailing whitespace. Matching uses the original input, so the first occurrence
    is always kept, as are repeats within one document or among rows with the same doc_id. Rows with a null doc_id are
    neither modified nor used as sources. Null text stays null and has zero words. Other columns are ignored, and empty
    input gives empty output. Long texts are processed whole, using memory proportional to their length.
    """
    joined = _join_as_list(
        docs,
        find_long_factors(docs, min_words, block_passages),
        "factors",
        "text_hash",
        "start",
        "end",
    )
    text_factors = let(
        F.xxhash64("text"),
        lambda text_hash: F.filter(
            "factors", lambda factor: factor["text_hash"] == text_hash
        ),
    )
    docs_with_factors = joined.withColumn("factors", text_factors)
    schema = "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, text string"
    return map_slices(docs_with_factors, _remove_spans, schema)


def find_long_factors(
    docs: DataFrame, min_words: int = 13, block_passages: int = 1024
) -> DataFrame:
    """Find duplicate spans of at least `min_words` words, each with its earlier source document and word offset.

    Returns `FACTOR_COLUMNS`; text_hash distinguishes different texts that share a doc_id. Factors may overlap.
    `block_passages` is the approximate number of target passages per block; it does not affect which words are covered.
    """
    if min_words < 1 or block_passages < 1:
        raise ValueError("min_words and block_passages must be positive")
    candidates = checkpoint_rows(
        _find_candidate_sources(select_id_and_text(docs).dropna(), min_words)
    )
    passage_group = F.expr(f"source_passage DIV {NEIGHBOURS_IN_A_BLOCK}")
    block_id = F.pmod(
        F.xxhash64("source_id", passage_group),
        F.lit(candidates.count() // block_passages + 1),
    )
    targets = candidates.select(
        "doc_id", "passage", block_id.alias("block"), F.lit(False).alias("is_source")
    )
    assignments = targets.union(
        candidates.select("source_id", "source_passage", block_id, F.lit(True))
    )
    passages = map_slices(
        _join_as_list(
            docs, assignments, "seats", "passage", "block", "is_source"
        ).withColumn("text_hash", F.xxhash64("text")),
        lambda batch: _extract_passages(batch, min_words),
        "block long, is_source boolean, doc_id long, text_hash long, first_word long, text binary",
    )
    schema = ", ".join(f"{name} long" for name in FACTOR_COLUMNS)
    return passages.groupBy("block").applyInArrow(
        lambda table: _factorise(table, min_words), schema
    )


def _join_as_list(
    docs: DataFrame, right_df: DataFrame, output_col: str, *columns: str
) -> DataFrame:
    """Left-join each document to an array of its distinct `right_df` rows.

    All such joins in a query reuse a single shuffle of the texts.
    """
    aggregated = right_df.groupBy("doc_id").agg(
        F.collect_set(F.struct(*columns)).alias(output_col)
    )
    return select_id_and_text(docs).join(aggregated, "doc_id", "left")


def _find_candidate_sources(docs: DataFrame, ngram_size: int) -> DataFrame:
    """For each n-gram seen in an earlier document, pair its passage with one earlier passage sharing the fingerprint.

    Using the nearest earlier occurrence rather than the first avoids skew: a million copies of a passage form a chain
    instead of all being shuffled to one block.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    n_buckets = (text_bytes // TEXT_BYTES_PER_BUCKET // n_partitions + 1) * n_partitions
    n_stages = next(n_stages for n_stages in count(1) if FAN_OUT**n_stages >= n_buckets)
    radix = math.ceil(n_buckets ** (1 / n_stages))

    def assign_buckets(
        fingerprints: np.ndarray,
        doc_ids: np.ndarray,
        passages: np.ndarray,
        bucket_id: int,
        stage: int,
    ) -> tuple:
        """Pack entries by bucket. Each stage sets one more bucket id digit from the fingerprint and keeps the rest."""
        modulus = radix ** (stage + 1)
        return _packed(
            fingerprints, doc_ids, passages, bucket_id - bucket_id % modulus, modulus
        )

    def build_initial_buckets(batch: pa.RecordBatch) -> tuple:
        entries = _build_fingerprint_entries(batch.sort_by("doc_id"), ngram_size)
        return assign_buckets(
            *entries, int(mix64(batch["doc_id"].to_numpy()).sum()) % radix**n_stages, 0
        )

    def group_by_bucket(entries: DataFrame) -> GroupedData:
        return entries.repartitionById(n_partitions, "bucket").groupBy("bucket")

    def add_shuffle_stage(entries: DataFrame, stage: int) -> DataFrame:
        def repack_bucket(bucket: pa.Table) -> pa.Table:
            unpacked = _unpack_bucket(bucket)
            doc_order = np.argsort(unpacked[1], kind="stable")
            columns = assign_buckets(
                *(values[doc_order] for values in unpacked),
                bucket["bucket"][0].as_py(),
                stage,
            )
            return pa.table(list(columns), bucket.column_names)

        return group_by_bucket(entries).applyInArrow(repack_bucket, ENTRIES_SCHEMA)

    entries = reduce(
        add_shuffle_stage,
        range(1, n_stages),
        map_slices(docs, build_initial_buckets, ENTRIES_SCHEMA, slice_bytes=4 << 20),
    )
    schema = "doc_id long, passage int, source_id long, source_passage int"
    return group_by_bucket(entries).applyInArrow(_link_to_earlier, schema).distinct()


def _find_duplicate_fingerprints(
    fingerprints: np.ndarray, doc_ids: np.ndarray, passages: np.ndarray
) -> np.ndarray:
    """Return the indexes of all fingerprints that occur more than once, sorted by fingerprint, document and passage."""
    order = np.argsort(fingerprints)
    is_run_start = run_start_mask(fingerprints[order])
    dup_idx = order[~(is_run_start & np.roll(is_run_start, -1))]
    return dup_idx[
        np.lexsort((passages[dup_idx], doc_ids[dup_idx], fingerprints[dup_idx]))
    ]


def _build_fingerprint_entries(
    batch: pa.RecordBatch, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the (fingerprint, document, passage) entries of a slice, in document order.

    A fingerprint shared by several documents in the slice is emitted once, for the first of them. The others match that
    document on a salted fingerprint, so even a very frequent n-gram sends only one document per slice to its bucket.
    """
    words = split_words(batch["text"])
    fingerprints, offsets = hash_ngrams(words.hashes(), words.bounds, ngram_size)
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
    passages = (concat_ranges(0, np.diff(offsets)) // PASSAGE_WINDOWS).astype(np.int32)

    dup_idx = _find_duplicate_fingerprints(fingerprints, doc_ids, passages)
    emit_counts = np.ones(len(fingerprints), np.int64)
    emit_counts[dup_idx] = 0
    dup_idx = dup_idx[
        run_start_mask(fingerprints[dup_idx], doc_ids[dup_idx], passages[dup_idx])
    ]
    first_idx = dup_idx[run_start_indexes(run_start_mask(fingerprints[dup_idx]))]
    is_later_doc = doc_ids[dup_idx] != doc_ids[first_idx]
    emit_counts[dup_idx], emit_counts[first_idx[is_later_doc]] = 1, 2
    salted = mix64(
        fingerprints[dup_idx[is_later_doc]] ^ mix64(doc_ids[first_idx[is_later_doc]])
    )
    last_copy = np.cumsum(emit_counts) - 1
    fingerprints, doc_ids, passages = (
        np.repeat(values, emit_counts) for values in (fingerprints, doc_ids, passages)
    )
    fingerprints[last_copy[dup_idx[is_later_doc]]] = fingerprints[
        last_copy[first_idx[is_later_doc]]
    ] = salted
    return fingerprints, doc_ids, passages


def _packed(
    fingerprints: np.ndarray,
    doc_ids: np.ndarray,
    passages: np.ndarray,
    first_bucket: int,
    n_buckets: int,
) -> tuple:
    """Partition entries by fingerprint into consecutive buckets, one row of arrays each. `doc_ids` must be ascending."""
    bucket = (fingerprints.view(np.uint64) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket, kind="stable")
    bucket_starts, doc_ids = (
        np.flatnonzero(run_start_mask(bucket[order])),
        doc_ids[order],
    )
    # Delta-encode the ids: they are sorted within a row, so the deltas compress far better than the raw values.
    id_deltas = np.diff(doc_ids, prepend=0)
    id_deltas[bucket_starts] = doc_ids[bucket_starts]
    flat_columns = fingerprints[order].view(np.int64), id_deltas, passages[order]
    bucket_ids = first_bucket + bucket[order[bucket_starts]].astype(np.int32)
    return bucket_ids, *(
        to_lists(values, np.append(bucket_starts, len(doc_ids)))
        for values in flat_columns
    )


def _unpack_bucket(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    fingerprints, id_deltas, passages = (
        pc.list_flatten(bucket[name]).to_numpy() for name in bucket.column_names[1:]
    )
    counts = pc.list_value_length(bucket["prints"]).to_numpy()
    prefix_sums = counts_to_bounds(id_deltas)
    return (
        fingerprints,
        prefix_sums[1:] - np.repeat(prefix_sums[counts_to_bounds(counts)[:-1]], counts),
        passages,
    )


def _link_to_earlier(bucket: pa.Table) -> pa.Table:
    fingerprints, doc_ids, passages = _unpack_bucket(bucket)
    dup_idx = _find_duplicate_fingerprints(fingerprints, doc_ids, passages)
    doc_run_starts = run_start_indexes(
        run_start_mask(fingerprints[dup_idx], doc_ids[dup_idx])
    )
    has_earlier_doc = ~run_start_mask(fingerprints[dup_idx])[doc_run_starts]
    target_idx = dup_idx[has_earlier_doc]
    source_idx = dup_idx[doc_run_starts[has_earlier_doc] - 1]
    columns = (
        doc_ids[target_idx],
        passages[target_idx],
        doc_ids[source_idx],
        passages[source_idx],
    )
    return pa.table(list(columns), ["doc_id", "passage", "source_id", "source_passage"])


def _extract_passages(batch: pa.RecordBatch, ngram_size: int) -> tuple:
    batch = batch.filter(batch["seats"].is_valid())
    words = split_words(batch["text"])
    assignments, offsets = from_lists(batch["seats"])
    row_idx = parent_indexes(np.diff(offsets))
    first_word = (
        assignments.field("passage").to_numpy().astype(np.int64) * PASSAGE_WINDOWS
    )
    in_bounds = first_word + ngram_size <= np.diff(words.bounds)[row_idx]
    assignments = assignments.filter(in_bounds)
    row_idx = row_idx[in_bounds]
    first_word = first_word[in_bounds]
    first_idx = words.bounds[row_idx] + first_word
    last_idx = (
        np.minimum(
            first_idx + PASSAGE_WINDOWS + ngram_size - 1, words.bounds[row_idx + 1]
        )
        - 1
    )
    texts = [
        words.data[start:end].tobytes()
        for start, end in zip(words.starts[first_idx], words.ends[last_idx])
    ]
    doc_keys = batch["doc_id"].take(row_idx), batch["text_hash"].take(row_idx)
    return (
        assignments.field("block"),
        assignments.field("is_source"),
        *doc_keys,
        first_word,
        texts,
    )


def _matching_length(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length in words at each `left` and `right` position, capped by the positive `limits`."""
    offsets = concat_ranges(0, limits)
    is_match = (
        symbols[np.repeat(left, limits) + offsets]
        == symbols[np.repeat(right, limits) + offsets]
    )
    return np.minimum.reduceat(
        np.where(is_match, np.repeat(limits, limits), offsets),
        counts_to_bounds(limits)[:-1],
    )


def _factorise(block: pa.Table, ngram_size: int) -> pa.Table:
    """Factorise all target passages in a block from left to right, advancing each by one factor per iteration.

    The block's index gives the earliest source of each n-gram, and that seed match is extended while the words are
    equal. Words that start no such factor are literals. An n-gram crossing a factor's end may have another source, so
    parsing resumes at the first n-gram not fully contained in the factor.
    """
    block = block.sort_by("doc_id")
    doc_ids, text_hashes, first_words, is_source = (
        block[name].to_numpy()
        for name in ("doc_id", "text_hash", "first_word", "is_source")
    )
    words = split_words(block["text"].combine_chunks())
    symbols = words.symbols()
    word_to_row = parent_indexes(np.diff(words.bounds))
    fingerprints, offsets = hash_ngrams(mix64(symbols), words.bounds, ngram_size)
    positions = concat_ranges(words.bounds[:-1], np.diff(offsets))
    is_indexed = is_source[word_to_row[positions]]
    first_match = (
        pc.index_in(fingerprints[~is_indexed], pa.array(fingerprints[is_indexed]))
        .fill_null(-1)
        .to_numpy()
    )
    seeds = positions[~is_indexed][first_match >= 0]
    sources = positions[is_indexed][first_match[first_match >= 0]]
    has_earlier_source = doc_ids[word_to_row[sources]] < doc_ids[word_to_row[seeds]]
    seeds = np.append(seeds[has_earlier_source], len(symbols))
    sources = sources[has_earlier_source]

    factors = [np.zeros((3, 0), np.int64)]
    cursors = words.bounds[:-1][~is_source]
    ends = words.bounds[1:][~is_source]
    while len(cursors):
        seed_idx = np.searchsorted(seeds, cursors)
        in_passage = seeds[seed_idx] < ends
        start = seeds[seed_idx[in_passage]]
        source_start = sources[seed_idx[in_passage]]
        ends = ends[in_passage]
        limits = np.minimum(
            ends - start, words.bounds[word_to_row[source_start] + 1] - source_start
        )
        length = _matching_length(symbols, start, source_start, limits)
        factors.append(np.stack([start, source_start, length])[:, length >= ngram_size])
        cursors = start + np.maximum(length - ngram_size + 1, 1)

    start, source_start, length = np.concatenate(factors, axis=1)
    row = word_to_row[start]
    source_row = word_to_row[source_start]
    doc_offset = first_words - words.bounds[:-1]
    start = start + doc_offset[row]
    source_start = source_start + doc_offset[source_row]
    return pa.table(
        [
            doc_ids[row],
            text_hashes[row],
            start,
            start + length,
            doc_ids[source_row],
            source_start,
        ],
        FACTOR_COLUMNS,
    )


def _remove_spans(batch: pa.RecordBatch) -> tuple:
    words = split_words(batch["text"])
    factors, offsets = from_lists(batch["factors"])
    word_to_row = parent_indexes(np.diff(words.bounds))
    doc_starts = np.repeat(words.bounds[:-1], np.diff(offsets))
    n_starts, n_ends = (
        np.bincount(doc_starts + endpoints.to_numpy(), minlength=len(word_to_row) + 1)
        for endpoints in factors.flatten()[1:]
    )
    is_removed = np.cumsum(n_starts - n_ends)[:-1] > 0
    run_offsets = np.append(
        np.flatnonzero(run_start_mask(is_removed, word_to_row)), len(is_removed)
    )
    span_starts = run_offsets[:-1][is_removed[run_offsets[:-1]]]
    span_ends = run_offsets[1:][is_removed[run_offsets[:-1]]]
    row_idx = word_to_row[span_starts]

    keep_mask = np.ones(len(words.data), bool)
    keep_mask[words.text_bounds[:-1]] = keep_mask[words.text_bounds[1:] - 1] = False
    byte_starts = words.starts[span_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(keep_mask))[span_ends],
        words.text_bounds[row_idx + 1] - 1,
    )
    for start, stop in zip(byte_starts, byte_ends):
        keep_mask[start:stop] = False
    span_offsets = np.searchsorted(row_idx, np.arange(batch.num_rows + 1))
    lengths = (
        np.diff(words.text_bounds)
        - 2
        - np.diff(counts_to_bounds(byte_ends - byte_starts)[span_offsets])
    )
    texts = to_binary(words.data[keep_mask], counts_to_bounds(lengths)).cast(
        pa.string()
    )
    merged_spans = pa.StructArray.from_arrays(
        [span_starts - words.bounds[row_idx], span_ends - words.bounds[row_idx]],
        ["start", "end"],
    )
    return (
        batch["doc_id"],
        np.diff(words.bounds),
        np.diff(counts_to_bounds(span_ends - span_starts)[span_offsets]),
        to_lists(merged_spans, span_offsets),
        pc.if_else(batch["text"].is_valid(), texts, None),
    )
