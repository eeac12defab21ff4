"""Detect benchmark items in training documents with a size-partitioned MinHash containment search.

A short item and a long document have near-zero Jaccard similarity even if one contains the other. Following Zhu et
al., "LSH Ensemble", items are therefore partitioned by size. Each partition splits documents into windows of matching
size and uses as many hash functions as its smallest item needs. Any MinHash collision between a window and an item
produces a candidate pair, which is verified by exact containment: the fraction of the item's shingles in the document.

Words are lowercased and stripped of punctuation, so matching is robust to reformatting. In scripts without spaces,
each character counts as a word. An item shorter than the shingle width becomes a single shingle of its own length.
"""

import logging
import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelloom.llm.expressions import text_or_empty
from labelloom.llm.joins import look_up, prepare_lookup_table
from labelloom.llm.ragged import (
    counts_to_bounds,
    parent_indexes,
    concat_ranges,
    run_start_mask,
)
from labelloom.llm.steps import (
    broadcast_model,
    select_id_and_text,
    map_slices,
    checkpoint_rows,
)
from labelloom.llm.words import (
    deduplicate_per_text,
    mix64,
    split_normalised_words,
    hash_ngrams,
)

log = logging.getLogger(__name__)

FILTER_SLOTS_PER_KEY = 16
SUSPICIOUS_HITS, MAX_WARNINGS = 100, 10

UNSPACED_SCRIPTS = (
    "Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tibetan Tai_Le New_Tai_Lue Tai_Tham Tai_Viet Javanese "
    "Balinese Buginese"
).split()
# The kana length and voicing marks belong to no specific Unicode script, so they are listed explicitly.
UNSPACED_CHARACTER = r"[%sーｰﾞﾟ]\p{M}*" % "".join(
    rf"\p{{{script}}}" for script in UNSPACED_SCRIPTS
)
NON_ASCII_SEPARATOR = r"[^\x00-\x7f\P{P}]|[^\x00-\x7f\P{Z}]"
WORD_CHARACTER = r"[^\s\p{Punct}\p{P}\p{Z}]"


@dataclass(frozen=True)
class SearchSettings:
    """Settings for the containment search.

    A document contains an item if it has at least `percent` percent of the item's shingles. `miss_rate` bounds the
    false negative probability for each such pair. The benchmark is indexed in blocks of about `block_bytes` of text,
    and each block takes one pass over the corpus.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6
    block_bytes: int = 8 << 20

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and 0 < self.miss_rate < 1
            and self.shingle_words > 0
            and self.block_bytes > 0
        ):
            raise ValueError(
                "percent must be from 1 to 100, miss_rate between 0 and 1, and the sizes positive"
            )


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    spaced = pc.replace_substring_regex(texts, NON_ASCII_SEPARATOR, " ")
    words = split_normalised_words(
        pc.replace_substring_regex(spaced, UNSPACED_CHARACTER, r" \0 ")
    )
    return words.hashes(), words.bounds


def _item_shingles(
    words: np.ndarray, bounds: np.ndarray, widths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Shingle each item at its own width and return the hashes and their bounds. Empty items have no shingles."""
    lengths = np.diff(bounds)
    counts = np.where(lengths > 0, lengths - widths + 1, 0)
    shingles = np.zeros(counts.sum(), np.uint64)
    shingle_bounds = counts_to_bounds(counts)
    for width in np.unique(widths[widths > 0]).tolist():
        items = np.flatnonzero(widths == width)
        item_words = words[concat_ranges(bounds[items], lengths[items])]
        shingles[concat_ranges(shingle_bounds[items], counts[items])] = hash_ngrams(
            item_words, counts_to_bounds(lengths[items]), width
        )[0]
    return shingles, shingle_bounds


class SizePartition:
    """MinHash index of the items whose distinct shingle count is in the range (`window` / 2, `window`]."""

    def __init__(
        self,
        window: int,
        items: np.ndarray,
        sets: np.ndarray,
        bounds: np.ndarray,
        settings: SearchSettings,
    ):
        sizes = np.diff(bounds)[items]
        # Lower bound on the probability that an item's minimum shingle occurs in the document and is also the minimum
        # of its window, regardless of how the item's shingles are distributed in the document.
        collision_prob = settings.percent / 100 * sizes.min() / (sizes.min() + window)
        # A single-shingle window has only one possible minimum, so one hash function guarantees a match.
        num_hashes = (
            1
            if window == 1
            else math.ceil(math.log(settings.miss_rate, 1 - collision_prob))
        )
        self.window = window
        self.multipliers = mix64(np.arange(num_hashes)) | np.uint64(1)
        keys = self._signatures(
            sets[concat_ranges(bounds[items], sizes)], counts_to_bounds(sizes)
        )[0].ravel()
        order = np.argsort(keys)
        self.keys = keys[order]
        self.items = items[order % len(items)].astype(np.int32)
        self.occupied = np.zeros(
            1 << (FILTER_SLOTS_PER_KEY * len(keys)).bit_length(), bool
        )
        self.occupied[keys & (len(self.occupied) - 1)] = True

    def _signatures(
        self, shingles: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one MinHash signature column per window and each window's text index. Windows cover all shingles."""
        window_counts = -(-np.diff(bounds) // self.window)
        text_idx = parent_indexes(window_counts)
        starts = bounds[text_idx] + concat_ranges(0, window_counts) * self.window
        min_hashes = [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in self.multipliers
        ]
        return np.stack(min_hashes).view(np.int64), text_idx

    def agreements(
        self, shingles: np.ndarray, bounds: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Map the index of each matching text to the distinct MinHash values its windows share with any item."""
        signatures, text_idx = self._signatures(shingles, bounds)
        keys = signatures.ravel()
        hit_idx = np.flatnonzero(self.occupied[keys & (len(self.occupied) - 1)])
        key_idx = np.searchsorted(self.keys[:-1], keys[hit_idx])
        pairs = text_idx[hit_idx % max(len(text_idx), 1)] << 32 | key_idx
        text_idx, key_idx = np.divmod(
            np.unique(pairs[self.keys[key_idx] == keys[hit_idx]]), 1 << 32
        )
        run_starts = np.flatnonzero(run_start_mask(text_idx))
        return dict(
            zip(
                text_idx[run_starts].tolist(),
                np.split(self.keys[key_idx], run_starts[1:]),
            )
        )

    def items_with(self, keys: np.ndarray) -> np.ndarray:
        """Return the distinct items that have any of the given MinHash values."""
        starts = np.searchsorted(self.keys, keys)
        return np.unique(
            self.items[
                concat_ranges(
                    starts, np.searchsorted(self.keys, keys, "right") - starts
                )
            ]
        )


class ItemIndex:
    """Index of one benchmark block: its shingle sets and a `SizePartition` per shingle width and power-of-two size."""

    def __init__(self, texts: pa.Array, settings: SearchSettings):
        self.settings = settings
        words, bounds = _word_hashes(texts)
        widths = np.minimum(np.diff(bounds), settings.shingle_words)
        self.sets, self.bounds = deduplicate_per_text(
            *_item_shingles(words, bounds, widths)
        )
        self.sizes = np.diff(self.bounds)
        windows = np.array(
            [size and 1 << (size - 1).bit_length() for size in self.sizes.tolist()],
            np.int64,
        )
        self.partitions = {
            width: [
                SizePartition(
                    window,
                    items[windows[items] == window],
                    self.sets,
                    self.bounds,
                    settings,
                )
                for window in np.unique(windows[items])
            ]
            for width in range(1, settings.shingle_words + 1)
            if len(items := np.flatnonzero(widths == width))
        }

    def search(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text index, item index, containment) arrays for the verified pairs.

        Items that share a prompt are all candidates for every text containing that prompt. Candidates are therefore
        generated one text at a time, which bounds their number by the number of items in the block.
        """
        words = _word_hashes(texts)
        matches = [(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0))]
        for width, partitions in self.partitions.items():
            shingles, bounds = hash_ngrams(*words, width)
            for partition in partitions:
                for text_idx, keys in partition.agreements(shingles, bounds).items():
                    items, containment = self._verify(
                        partition.items_with(keys),
                        shingles[bounds[text_idx] : bounds[text_idx + 1]],
                    )
                    matches.append((np.full(len(items), text_idx), items, containment))
        return tuple(map(np.concatenate, zip(*matches)))

    def _verify(
        self, items: np.ndarray, shingles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `items` whose exact containment in `shingles` meets the threshold, along with their scores."""
        sizes = self.sizes[items]
        is_present = pc.is_in(
            self.sets[concat_ranges(self.bounds[items], sizes)], pa.array(shingles)
        )
        overlap = np.add.reduceat(
            is_present.to_numpy(zero_copy_only=False),
            counts_to_bounds(sizes)[:-1],
            dtype=np.int64,
        )
        is_contained = 100 * overlap >= self.settings.percent * sizes
        return items[is_contained], (overlap / sizes)[is_contained]


def _search_block(
    docs: DataFrame, block: pa.Table, settings: SearchSettings
) -> DataFrame:
    index = ItemIndex(block["text"].combine_chunks(), settings)
    broadcast_index = broadcast_model(
        docs.sparkSession, (index, block["item_key"].combine_chunks())
    )

    def search_batch(batch: pa.RecordBatch) -> tuple:
        block_index, item_keys = broadcast_index.value
        text_idx, item_idx, containment = block_index.search(batch["text"])
        return (
            batch["doc_id"].take(text_idx),
            batch["text_hash"].take(text_idx),
            item_keys.take(item_idx),
            containment,
        )

    matches = checkpoint_rows(
        map_slices(
            docs,
            search_batch,
            "doc_id long, text_hash long, item_key string, containment double",
            1 << 18,
        )
    )
    broadcast_index.destroy()
    return matches


def unsearched_items(benchmark: DataFrame) -> DataFrame:
    """Return the `benchmark` rows that cannot be searched because their text is null, blank or only punctuation."""
    return benchmark.filter(~text_or_empty(F.col("text")).rlike(WORD_CHARACTER))


def find_contained_items(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return distinct (doc_id, text_hash, item_id, containment) rows for documents that contain a benchmark item.

    `benchmark` has columns (item_id, text). Items with no words match nothing; their count is logged as a warning and
    `unsearched_items` lists them. Items with identical text are searched once and all reported. The corpus is only
    scanned, never shuffled.
    """
    if num_unsearched := unsearched_items(benchmark).count():
        log.warning(
            "%d benchmark items have no words and are not searched; unsearched_items lists them",
            num_unsearched,
        )
    items = benchmark.filter(F.col("text").isNotNull()).select(
        "item_id", "text", F.md5("text").alias("item_key")
    )
    texts = checkpoint_rows(items.select("item_key", "text").distinct())
    num_blocks = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // settings.block_bytes + 1
    corpus = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    block_id = F.pmod(F.xxhash64("item_key"), F.lit(num_blocks))
    block_matches = [
        _search_block(corpus, texts.filter(block_id == i).toArrow(), settings)
        for i in range(num_blocks)
    ]
    item_ids = checkpoint_rows(items.select("item_key", "item_id"))
    matches = look_up(
        reduce(DataFrame.union, block_matches), item_ids, "item_key", spread_by="doc_id"
    )
    return matches.select("doc_id", "text_hash", "item_id", "containment").distinct()


def _join_matches(
    docs: DataFrame, text_hash: Column, matches: DataFrame, how: str
) -> DataFrame:
    agg_exprs = F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max(
        "containment"
    ).alias("containment")
    doc_matches = prepare_lookup_table(
        matches.groupBy(F.col("doc_id").alias("matched_id"), "text_hash").agg(
            *agg_exprs
        )
    )
    join_condition = docs["doc_id"].eqNullSafe(doc_matches["matched_id"]) & (
        text_hash == doc_matches["text_hash"]
    )
    return docs.join(doc_matches, join_condition, how)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return doc_id, contaminated, item_ids (ascending, without nulls) and the maximum containment for each input row.

    Clean rows have empty item_ids and a containment of 0. Each row is evaluated on its own text, even if its doc_id is
    null or duplicated. Null or empty texts are clean, and long texts are not truncated. Other columns are ignored, an
    empty benchmark flags nothing, and empty input produces empty output.
    """
    hashed_docs = select_id_and_text(docs).select(
        "doc_id", F.xxhash64("text").alias("own_hash")
    )
    return _join_matches(
        hashed_docs,
        hashed_docs["own_hash"],
        find_contained_items(docs, benchmark, settings),
        "left",
    ).select(
        "doc_id",
        F.col("containment").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("containment", F.lit(0.0)).alias("containment"),
    )


def count_hits_per_item(matches: DataFrame) -> DataFrame:
    """Count the matching `documents` per item_id in the output of `find_contained_items`."""
    return matches.groupBy("item_id").agg(F.count("*").alias("documents"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return the rows of `docs` that `flag_contaminated` considers clean, preserving the input schema.

    A very short item such as "The" matches most documents, so a warning is logged first for the top items whose hit
    counts are suspiciously high.
    """
    matches = checkpoint_rows(find_contained_items(docs, benchmark, settings))
    frequent_items = count_hits_per_item(matches).filter(
        F.col("documents") >= SUSPICIOUS_HITS
    )
    for item_id, num_docs in (
        frequent_items.orderBy(F.desc("documents"), "item_id")
        .limit(MAX_WARNINGS)
        .collect()
    ):
        log.warning(
            "benchmark item %s drops %d documents; it may be a common phrase",
            item_id,
            num_docs,
        )
    return _join_matches(docs, F.xxhash64(docs["text"]), matches, "left_anti")
