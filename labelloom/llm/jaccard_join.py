"""Exact self-join of documents on the Jaccard similarity of their word shingles, using count-vector R-trees.

Two shingle sets are linked if their similarity meets the threshold.

1. Identical shingle sets are deduplicated, so a group of duplicates costs as much as one document.
2. Sets with too many globally unique shingles cannot meet the threshold and are pruned.
3. In a large cluster of near duplicates, sets linked to the same pivot are connected without pairwise comparison. When
   counting links, they must be close enough to the pivot to guarantee that every pair is linked.
4. Sets are partitioned into tiles of bounded size. Each tile is an R-tree of count vectors (`count_tree`).
5. Each set probes the tiles that contain one of its rarest shingles; by prefix filtering, no other tile has a match.
6. The tree bounds the overlap with each indexed set, and the candidate pairs are verified on their full shingle sets.

No step introduces false negatives. Shingles are compared by 64-bit hash. Texts are split on ASCII whitespace, with A-Z
lowercased. A text shorter than the shingle width becomes a single shingle, and a null or blank text has none.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from labelloom.llm.components import connected_components, merge_roots
from labelloom.llm.count_tree import NUM_GROUPS, CountTree, count_vectors
from labelloom.llm.joins import (
    look_up,
    prepare_lookup_table,
    salted_join,
    exclude_doc_ids,
)
from labelloom.llm.ragged import counts_to_bounds, from_lists, concat_ranges, to_lists
from labelloom.llm.steps import select_id_and_text, map_slices, checkpoint_rows
from labelloom.llm.words import deduplicate_per_text, split_words, hash_ngrams

PROBES_PER_INDEXED_SET = 4
PROBE_BATCH_SIZE = 512


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the Jaccard join. Two sets are linked when 100 * intersection >= percent * union.

    `tile_shingles` controls the size of each tree and does not affect results. `count_links` requires verifying every
    pair in a loose cluster of near duplicates, which is unnecessary if only the components are needed.
    """

    shingle_words: int = 5
    percent: int = 80
    tile_shingles: int = 1 << 18
    count_links: bool = True

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and self.shingle_words > 0
            and self.tile_shingles > 0
        ):
            raise ValueError(
                "percent must be from 1 to 100, and shingle_words and tile_shingles positive"
            )


def similarity_components(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (the connected component's smallest doc_id) and n_links per document.

    n_links is included only if `settings.count_links` is set. Links are counted and merged within the tasks that find
    them, so clusters are never materialised as pairs. Long texts are not truncated and use memory proportional to their
    length. A document with no shingles is its own component. Rows with the same doc_id are treated as one document with
    the largest of their shingle sets; rows with a null doc_id are dropped. Other columns are ignored, and empty input
    produces empty output.
    """
    doc_digests, sets = _distinct_sets(docs, settings)
    candidate_sets = _filter_candidate_sets(docs, sets, settings)
    prefixes = _build_prefixes(candidate_sets, settings.percent)
    cliques = _find_cliques(candidate_sets, prefixes, settings)
    verified_links = _group_into_cells(
        candidate_sets, prefixes, cliques, settings.tile_shingles
    ).applyInArrow(
        lambda cell: _summarise_links(cell, settings.percent),
        "set_id long, root long, links long",
    )
    clique_sizes = checkpoint_rows(
        cliques.groupBy("pivot").agg(F.sum("copies").alias("total"))
    )
    clique_links = look_up(
        cliques, clique_sizes, "pivot", spread_by="set_id"
    ).selectExpr("set_id", "pivot", "total - copies")
    all_links = checkpoint_rows(verified_links.union(clique_links))
    roots = connected_components(all_links.select("set_id", "root")).withColumnRenamed(
        "node", "set_id"
    )
    link_counts = all_links.groupBy("set_id").agg(F.sum("links").alias("links"))
    linked_sets = checkpoint_rows(
        sets.join(link_counts, "set_id", "left")
        .join(roots, "set_id", "left")
        .selectExpr(
            "digest",
            "set_id",
            "coalesce(root, set_id) AS root",
            "coalesce(links, 0) + copies - 1 AS links",
        )
        .filter("links > 0 OR root != set_id")
        .drop("set_id")
    )
    link_count_exprs = ["coalesce(links, 0) AS n_links"] * settings.count_links
    return salted_join(
        doc_digests, linked_sets, "digest", "left", spread_by="doc_id"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        *link_count_exprs,
    )


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return the similar pairs of distinct sets as (left_id, right_id, jaccard), and the (doc_id, set_id) mapping.

    A set's ID is the smallest doc_id with that shingle set. Documents with no shingles appear in neither DataFrame.
    """
    doc_digests, sets = _distinct_sets(docs, settings)
    candidate_sets = _filter_candidate_sets(docs, sets, settings)
    empty_cliques = candidate_sets.selectExpr("set_id", "set_id AS pivot").limit(0)
    pairs = _group_into_cells(
        candidate_sets,
        _build_prefixes(candidate_sets, settings.percent),
        empty_cliques,
        settings.tile_shingles,
    ).applyInArrow(
        lambda cell: _list_links(cell, settings.percent),
        "left_id long, right_id long, jaccard double",
    )
    return pairs, salted_join(doc_digests, sets, "digest", spread_by="doc_id").select(
        "doc_id", "set_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Deduplicate `docs` to one row per component, keeping the smallest doc_id. Rows with a null doc_id are all kept."""
    components = similarity_components(docs, replace(settings, count_links=False))
    canonical_docs = exclude_doc_ids(docs, components.filter("doc_id != component_id"))
    duplicate_ids = checkpoint_rows(
        docs.select("doc_id")
        .dropna()
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .select("doc_id")
    )
    if not duplicate_ids.count():
        return canonical_docs
    row = F.struct("*")
    longest_row = F.max_by(row, F.struct(F.length("text"), F.to_json(row))).alias("row")
    deduplicated = (
        canonical_docs.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(longest_row)
        .select("row.*")
    )
    return exclude_doc_ids(canonical_docs, duplicate_ids).unionByName(deduplicated)


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    counts = np.diff(words.bounds)
    pad_lengths = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    padded_hashes = np.insert(
        words.hashes(), np.repeat(words.bounds[1:], pad_lengths), 0
    )
    shingles, bounds = hash_ngrams(
        padded_hashes, counts_to_bounds(counts + pad_lengths), width
    )
    return deduplicate_per_text(shingles.view(np.int64), bounds)


def _digests(shingles: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    return [
        hashlib.blake2b(shingles[start:end], digest_size=16).digest()
        for start, end in zip(bounds, bounds[1:])
    ]


def _drop_null_ids(docs: DataFrame) -> DataFrame:
    return select_id_and_text(docs).filter("doc_id IS NOT NULL")


def _distinct_sets(
    docs: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame]:
    """Return each document's shingle set size and digest, and one row per distinct non-empty set."""

    def compute_digests(batch: pa.RecordBatch) -> tuple:
        shingles, bounds = _shingle_sets(batch["text"], settings.shingle_words)
        return batch["doc_id"], np.diff(bounds), _digests(shingles, bounds)

    doc_digests = checkpoint_rows(
        map_slices(
            _drop_null_ids(docs),
            compute_digests,
            "doc_id long, n_shingles long, digest binary",
        )
        .groupBy("doc_id")
        .agg(
            F.max(F.struct("n_shingles", "digest")).alias("largest"),
            F.count("*").alias("n_rows"),
        )
        .select("doc_id", "largest.*", "n_rows")
    )
    by_digest = doc_digests.filter("n_shingles > 0").groupBy(
        "digest", F.col("n_shingles").alias("size")
    )
    agg_exprs = (
        F.min("doc_id").alias("set_id"),
        F.count("*").alias("copies"),
        F.sum("n_rows").alias("n_rows"),
    )
    return doc_digests, checkpoint_rows(by_digest.agg(*agg_exprs))


def _filter_candidate_sets(
    docs: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Prune sets with too many globally unique shingles to meet the threshold, and load the shingles of the rest.

    Only part of the hash range is sampled: 1.5 times the fraction by which linked sets may differ. Shingles outside
    the sample count as shared, which may retain extra sets but never drops a valid candidate.
    """
    sample_per_mille = 15 * (100 - settings.percent)

    def sample_shingles(batch: pa.RecordBatch) -> tuple:
        shingles, bounds = _shingle_sets(batch["text"], settings.shingle_words)
        is_sampled = shingles % 1000 <= sample_per_mille
        return (
            np.repeat(batch["doc_id"].to_numpy(), np.diff(bounds))[is_sampled],
            shingles[is_sampled],
        )

    def load_shingles(batch: pa.RecordBatch) -> list:
        shingles, bounds = _shingle_sets(batch["text"], settings.shingle_words)
        digest_matches = pc.equal(
            batch["digest"], pa.array(_digests(shingles, bounds), batch["digest"].type)
        )
        columns = (
            batch["doc_id"],
            batch["size"],
            batch["copies"],
            to_lists(shingles, bounds),
        )
        return [column.filter(digest_matches) for column in columns]

    unique_counts = (
        map_slices(_drop_null_ids(docs), sample_shingles, "doc_id long, shingle long")
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("set_id"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("set_id")
        .agg(F.count("*").alias("own"))
    )
    candidate_sets = (
        sets.join(unique_counts, "set_id", "left")
        .filter(
            f"n_rows > 1 OR 100 * (size - coalesce(own, 0)) >= {settings.percent} * size"
        )
        .select(F.col("set_id").alias("doc_id"), "digest", "size", "copies")
    )
    texts = _drop_null_ids(docs).join(prepare_lookup_table(candidate_sets), "doc_id")
    shingle_sets = map_slices(
        texts,
        load_shingles,
        "set_id long, size long, copies long, shingles array<long>",
    )
    return checkpoint_rows(shingle_sets.dropDuplicates(["set_id"]))


def _build_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Build each set's prefix: its rarest shared shingles, one more than a matching set could be missing.

    Shingles that occur in exactly the same sets are collapsed into one `token`. If a token is the rarest that two sets
    share, their overlap is bounded by the shingles from that token onwards, which limits the matching set's size to
    `largest_partner`. The `anchor` is a MinHash of the set's shared shingles and is usually equal for near duplicates.
    """
    postings = sets.select("set_id", "size", F.explode("shingles").alias("shingle"))
    agg_exprs = F.count("*").alias("holders"), F.bit_xor(F.xxhash64("set_id")).alias(
        "token"
    )
    shared_shingles = checkpoint_rows(
        postings.groupBy("shingle").agg(*agg_exprs).filter("holders > 1")
    )
    set_window = Window.partitionBy("set_id")
    suffix_size = F.sum("shingles").over(
        set_window.orderBy(F.desc("holders"), F.desc("token"))
    )
    return checkpoint_rows(
        salted_join(
            postings,
            shared_shingles,
            "shingle",
            spread_by="set_id",
            counts=shared_shingles.select("shingle", "holders"),
        )
        .groupBy("set_id", "size", "holders", "token")
        .agg(F.count("*").alias("shingles"), F.min("shingle").alias("lowest"))
        .select(
            "set_id",
            "size",
            "token",
            suffix_size.alias("rest"),
            F.min("lowest").over(set_window).alias("anchor"),
        )
        .filter(f"100 * rest >= {percent} * size")
        .withColumn(
            "largest_partner", F.expr(f"rest * {100 + percent} DIV {percent} - size")
        )
    )


def _load() -> Column:
    """Estimate the memory footprint of a group of sets as the total size of their shingles and count vectors."""
    return F.sum(F.col("size") + NUM_GROUPS)


def _find_cliques(
    sets: DataFrame, prefixes: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return (set_id, pivot, copies) for sets within half the distance threshold of their cluster's pivot.

    The pivot is the cluster's smallest set_id. Jaccard distance is a metric, so by the triangle inequality any two sets
    with the same pivot are linked. If links are not counted, connectivity is enough and the full distance threshold is
    used. Clusters that fit in one tile are too small to benefit and are skipped.
    """
    twice_percent = settings.percent + (
        100 if settings.count_links else settings.percent
    )
    token_stats = prefixes.groupBy("token").agg(
        F.min("set_id").alias("pivot"), _load().alias("load")
    )
    hot_tokens = checkpoint_rows(
        token_stats.filter(F.col("load") > settings.tile_shingles)
    )
    hot_prefixes = look_up(prefixes, hot_tokens, "token", spread_by="set_id")
    pivot_assignments = hot_prefixes.groupBy("set_id").agg(
        F.min("pivot").alias("pivot")
    )
    pivot_candidates = sets.selectExpr("set_id AS pivot", "shingles AS centre")
    pivots = checkpoint_rows(
        pivot_candidates.join(
            prepare_lookup_table(hot_tokens.select("pivot").distinct()),
            "pivot",
            "left_semi",
        )
    )
    return checkpoint_rows(
        look_up(
            sets.join(pivot_assignments, "set_id"), pivots, "pivot", spread_by="set_id"
        )
        .withColumn(
            "overlap", F.size(F.array_intersect("shingles", "centre")).cast("long")
        )
        .filter(f"200 * overlap >= {twice_percent} * (size + size(centre) - overlap)")
        .select("set_id", "pivot", "copies")
    )


def _assign_tiles(
    prefixes: DataFrame, cliques: DataFrame, capacity: int
) -> tuple[DataFrame, DataFrame]:
    """Return the tile assigned to each indexed set, and the tiles that each set probes.

    The larger set of a pair probes for the smaller one, so a set is indexed only if it could match a set of its size.
    Sets are grouped into a `family` by clique, or otherwise by anchor. Cliques and large families are salted across
    dedicated tiles, and small families are hash-partitioned across shared tiles.
    """
    family = F.struct(
        F.coalesce("pivot", "anchor").alias("key"),
        F.isnotnull("pivot").alias("is_clique"),
    )
    family_prefixes = checkpoint_rows(
        prefixes.join(cliques, "set_id", "left")
        .withColumn("family", family)
        .drop("pivot", "anchor")
    )
    indexed_prefixes = family_prefixes.filter("largest_partner >= size")
    indexed_sets = checkpoint_rows(
        indexed_prefixes.select("set_id", "size", "family").distinct()
    )
    num_shared_tiles = (indexed_sets.agg(_load()).first()[0] or 0) // capacity + 1
    dedicated_tiles = indexed_sets.groupBy("family").agg(
        F.ceil(_load() / capacity).alias("own_tiles")
    )
    dedicated_tiles = checkpoint_rows(
        dedicated_tiles.filter("own_tiles > 1 OR family.is_clique")
    )

    def with_tile(df: DataFrame, salt: Column) -> DataFrame:
        shared_tile = F.when(
            F.isnull("own_tiles"), F.pmod(F.xxhash64("family"), F.lit(num_shared_tiles))
        )
        salted = look_up(
            df, dedicated_tiles, "family", "left", spread_by="set_id"
        ).withColumn("salt", salt)
        return salted.select(
            "set_id",
            "size",
            shared_tile.otherwise(F.xxhash64("family", "salt")).alias("tile"),
        )

    inverted_index = checkpoint_rows(
        indexed_prefixes.groupBy("token", F.col("family").alias("hosts")).agg(
            F.min("size").alias("smallest_member"),
            F.max("largest_partner").alias("largest_visitor"),
        )
    )
    candidate_families = (
        salted_join(family_prefixes, inverted_index, "token", spread_by="set_id")
        .filter(
            "smallest_member <= least(size, largest_partner) AND size <= largest_visitor"
        )
        .filter("NOT (family.is_clique AND family = hosts)")
        .selectExpr("set_id", "size", "hosts AS family")
        .distinct()
    )
    probes = with_tile(
        candidate_families, F.expr("explode_outer(sequence(0L, own_tiles - 1))")
    ).distinct()
    return with_tile(
        indexed_sets, F.pmod(F.xxhash64("set_id"), F.col("own_tiles"))
    ), checkpoint_rows(probes)


def _group_into_cells(
    sets: DataFrame, prefixes: DataFrame, cliques: DataFrame, capacity: int
) -> GroupedData:
    """Group sets into cells of bounded size, each with one tile's indexed sets and one shard of its probes."""
    (tiles, probes), probe_capacity = (
        _assign_tiles(prefixes, cliques, capacity),
        PROBES_PER_INDEXED_SET * capacity,
    )
    shard_counts = prepare_lookup_table(
        probes.groupBy("tile").agg(F.ceil(_load() / probe_capacity).alias("shares"))
    )
    indexed_rows = tiles.join(shard_counts, "tile").select(
        "set_id",
        "tile",
        F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"),
        F.lit(True),
    )
    probe_rows = probes.join(shard_counts, "tile").select(
        "set_id",
        "tile",
        F.pmod(F.xxhash64("set_id", "tile"), F.col("shares")),
        F.lit(False),
    )
    assignments = indexed_rows.union(probe_rows).toDF(
        "set_id", "tile", "share", "is_member"
    )
    return assignments.join(sets, "set_id").groupBy("tile", "share")


def _verify_links(
    cell: pa.Table, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (probe row, indexed row, similarity), where the indexed set is the smaller by (size, set_id)."""
    ids, sizes, is_indexed = (
        cell[name].to_numpy() for name in ("set_id", "size", "is_member")
    )
    sets = cell["shingles"].combine_chunks()
    indexed_rows = np.flatnonzero(is_indexed)
    probe_rows = np.flatnonzero(~is_indexed)
    rank = np.unique(np.column_stack([sizes, ids]), axis=0, return_inverse=True)[
        1
    ].ravel()
    indexed_shingles, indexed_bounds = from_lists(sets.take(indexed_rows))
    tree = CountTree(count_vectors(indexed_shingles.to_numpy(), indexed_bounds))
    vocabulary, indexed_codes = np.unique(
        indexed_shingles.to_numpy(), return_inverse=True
    )
    in_probe = np.zeros(len(vocabulary), bool)

    for batch_rows in np.array_split(
        probe_rows, len(probe_rows) // PROBE_BATCH_SIZE + 1
    ):
        shingles, bounds = from_lists(sets.take(batch_rows))
        shingles = shingles.to_numpy()
        is_candidate = tree.candidates(count_vectors(shingles, bounds), percent) & (
            rank[indexed_rows] < rank[batch_rows, None]
        )
        overlap = np.zeros(is_candidate.shape, np.int64)
        for probe in np.flatnonzero(is_candidate.any(axis=1)):
            probe_shingles = shingles[bounds[probe] : bounds[probe + 1]]
            candidates = np.flatnonzero(is_candidate[probe])
            codes = np.searchsorted(vocabulary[:-1], probe_shingles)
            in_probe[codes[vocabulary[codes] == probe_shingles]] = True
            lengths = sizes[indexed_rows[candidates]]
            hits = in_probe[
                indexed_codes[concat_ranges(indexed_bounds[candidates], lengths)]
            ]
            overlap[probe, candidates] = np.add.reduceat(
                hits, counts_to_bounds(lengths)[:-1], dtype=np.int64
            )
            in_probe[codes] = False
        union = sizes[batch_rows, None] + sizes[indexed_rows] - overlap
        matches = np.nonzero(100 * overlap >= percent * union)
        yield batch_rows[matches[0]], indexed_rows[matches[1]], overlap[
            matches
        ] / union[matches]


def _summarise_links(cell: pa.Table, percent: int) -> pa.Table:
    """Return each linked set's root (smallest connected set_id) and number of linked documents within this cell."""
    ids, node_idx = np.unique(cell["set_id"].to_numpy(), return_inverse=True)
    copies = cell["copies"].to_numpy()
    roots = np.arange(len(ids))
    link_counts = np.zeros(len(ids), np.int64)
    for probe_rows, indexed_rows, _ in _verify_links(cell, percent):
        roots = merge_roots(roots, node_idx[probe_rows], node_idx[indexed_rows])
        np.add.at(link_counts, node_idx[probe_rows], copies[indexed_rows])
        np.add.at(link_counts, node_idx[indexed_rows], copies[probe_rows])
    return pa.table({"set_id": ids, "root": ids[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _list_links(cell: pa.Table, percent: int) -> pa.Table:
    probe_rows, indexed_rows, jaccard = map(
        np.concatenate, zip(*_verify_links(cell, percent))
    )
    pair_ids = cell["set_id"].to_numpy()[np.stack([probe_rows, indexed_rows])]
    return pa.table(
        {
            "left_id": pair_ids.min(axis=0),
            "right_id": pair_ids.max(axis=0),
            "jaccard": jaccard,
        }
    )
