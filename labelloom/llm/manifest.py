"""Merkle manifest of a dataset: one overall root, a subroot per partition, and an inclusion proof for every row.

A row's rank within its partition, written in base `fan_out`, is its path through the tree. Blocks of bounded size are
aggregated one digit at a time, with children nested inside their parent. Block roots are rolled up in the same way,
tier by tier. In the top-down pass, each block is grouped with its own proof, which is extended to its nested children
by transforming and exploding them. This avoids joining nodes with their siblings or ancestors.

Only built-in SQL functions are used. Texts are hashed map-side, so only digests are shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelloom.llm.steps import checkpoint_rows
from labelloom.operators.ordering import add_row_number_by_columns

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DIGEST_CHARS = 64
MAX_BLOCK_LEAVES = 1 << 16


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: a parent has up to `fan_out` children, and a block (stored in one row) spans `block_levels` levels.

    Only `fan_out` affects the digests.
    """

    fan_out: int = 8
    block_levels: int = 4

    def __post_init__(self):
        if (
            self.fan_out < 2
            or self.block_levels < 1
            or self.block_size > MAX_BLOCK_LEAVES
        ):
            raise ValueError(
                f"{self} does not give blocks of 2 to {MAX_BLOCK_LEAVES} leaves"
            )

    @property
    def block_size(self) -> int:
        """Maximum number of nodes aggregated into one block."""
        return self.fan_out**self.block_levels


def leaf_digest(*fields: Column | str) -> Column:
    """Return the hex SHA-256 of `fields`, each encoded as `<UTF-8 byte length>:<text>`, or `-` if null."""
    texts = [
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    encoded = [
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    ]
    return F.sha2(F.concat(*encoded), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the Merkle root from a leaf and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256),
    )


def proof_digest(proof: Column | str) -> Column:
    """Return the SHA-256 of a proof's sibling digests, concatenated level by level from left to right."""
    return F.sha2(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""
        ),
        256,
    )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    partition_by: str = "lang",
    shape: TreeShape = TreeShape(),
    carried: Column | None = None,
) -> DataFrame:
    """Return doc_id, `leaf`, the partition's `subroot`, `root` and `proof` for each row of `docs`.

    A leaf is the `leaf_digest` of `fields`. Rows are partitioned by `partition_by` and ordered by doc_id. Each group of
    `fan_out` consecutive nodes, even a trailing group of one, is replaced by the SHA-256 of its hex digests until only
    the subroot remains. The subroots, in byte order of their partition values, are hashed into the root the same way.
    A proof has one step per level from the leaf up, with the concatenated digests `left` and `right` of the path.
    `carried` is an optional pass-through column, returned under that name. It is shuffled, so keep it small.

    Null partition values and ids sort first, and a null field hashes differently from an empty one. Rows with the same
    id are ordered by leaf digest, and duplicate rows each get their own leaf. Texts are never truncated. Other columns
    are ignored, and empty input gives empty output.
    """
    tree_key = F.coalesce(
        F.concat(F.lit("="), F.col(partition_by).cast("string")), F.lit("")
    ).alias("tree")
    extra_cols = [] if carried is None else [carried.alias("carried")]
    row = F.struct(F.col("doc_id").cast("long").alias("doc_id"), *extra_cols)
    node = F.struct(leaf_digest(*fields).alias("digest"), row.alias("row")).alias(
        "node"
    )
    # The serial number is a tiebreaker that lets the ranking spread even duplicate rows across tasks.
    leaves = checkpoint_rows(
        docs.select(tree_key, node, F.monotonically_increasing_id().alias("serial"))
    )
    ranked = add_row_number_by_columns(
        leaves, ["node.row.doc_id", "node.digest", "serial"], "rank", within=["tree"]
    )

    def add_empty_proofs(roots: DataFrame) -> DataFrame:
        empty_proof = (
            "cast(array() as array<struct<left: string, right: string>>) as proof"
        )
        return roots.selectExpr(
            "*", f"struct(node.digest as root, {empty_proof}) as above"
        )

    def build_subroot_proofs(subroots: DataFrame) -> DataFrame:
        ranked_subroots = add_row_number_by_columns(
            subroots.drop("rank"), ["tree"], "rank"
        )
        top_tree = ranked_subroots.selectExpr(
            "'' as tree", "rank", "struct(node.digest, tree as part) as node"
        )
        context = (
            F.col("above").withField("subroot", F.col("node.digest")).alias("above")
        )
        return _build_proofs(top_tree, shape, add_empty_proofs).select(
            F.expr("node.part as tree"), F.expr("0L as rank"), context
        )

    with_proofs = _build_proofs(ranked, shape, build_subroot_proofs)
    columns = [
        "node.row.doc_id",
        "node.digest as leaf",
        "above.subroot",
        "above.root",
        "above.proof",
    ]
    return with_proofs.selectExpr(*columns, *["node.row.carried"] * len(extra_cols))


def verify_documents(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
) -> DataFrame:
    """Verify `docs` against a stored manifest and a trusted `root`, returning a `status` per doc_id.

    An id is 'verified' if its rows exactly match its manifest entries and their proofs resolve to the root, 'missing'
    if it is absent from `docs`, 'unlisted' if it is absent from the manifest, and 'altered' otherwise. Null ids are
    grouped together. Only digests are shuffled.
    """
    actual = docs.select(
        F.col("doc_id").cast("long"),
        leaf_digest(*fields).alias("leaf"),
        F.lit(1).alias("given"),
    )
    expected = manifest.select(
        "doc_id",
        "leaf",
        (compute_root_from_proof("leaf", "proof") == root).alias("proven"),
    )
    counts = (
        F.count("given").alias("given"),
        F.count("proven").alias("listed"),
        F.count_if("proven").alias("proven"),
    )
    leaves = (
        actual.unionByName(expected, allowMissingColumns=True)
        .groupBy("doc_id", "leaf")
        .agg(*counts)
    )
    status = """case when sum(given) = 0 then 'missing' when sum(listed) = 0 then 'unlisted'
        when every(given = proven and listed = proven) then 'verified' else 'altered' end as status"""
    return leaves.groupBy("doc_id").agg(F.expr(status))


def _build_proofs(
    nodes: DataFrame,
    shape: TreeShape,
    build_root_proofs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add the proof context `above` to (tree, rank, node) rows. `build_root_proofs` supplies it for the tree roots."""
    max_rank = nodes.agg(F.max("rank")).first()[0] or 0
    tiers = []
    while max_rank or not tiers:
        levels = 1 + sum(
            shape.fan_out**level <= max_rank for level in range(1, shape.block_levels)
        )
        blocks = checkpoint_rows(_aggregate_blocks(nodes, shape.fan_out, levels))
        tiers.append((blocks, levels))
        nodes, max_rank = (
            blocks.withColumn("node", F.struct("node.digest")),
            max_rank // shape.fan_out**levels,
        )
    with_proofs = build_root_proofs(nodes)
    for blocks, levels in reversed(tiers):
        with_proofs = _propagate_proofs(
            blocks, with_proofs.select("tree", "rank", "above"), shape.fan_out, levels
        )
    return with_proofs


def _aggregate_blocks(nodes: DataFrame, fan_out: int, levels: int) -> DataFrame:
    """Aggregate to one row per block in a single shuffle. `rank` is the block index and `node` its nested subtree."""
    digits = [f"digit_{level}" for level in range(levels)]
    digit_exprs = (
        f"int(rank div {fan_out**level} % {fan_out}) as {digit}"
        for level, digit in enumerate(digits)
    )
    df = nodes.selectExpr(
        "tree", f"rank div {fan_out**levels} as block", *digit_exprs, "node"
    )
    df = df.repartition("tree", "block")
    for level, digit in enumerate(digits):
        group_keys = ["block", *digits[level + 1 :]]
        children = F.expr(
            f"sort_array(collect_list(struct({digit}, node))).node as children"
        )
        # A single node in a tree's first group is alone on its level, so it is the root and is not hashed again.
        is_root = " and ".join(
            ["size(children) = 1", *(f"{name} = 0" for name in group_keys)]
        )
        digests = f"if({is_root}, null, array_join(children.digest, '')) as run"
        parent = "struct(coalesce(sha2(run, 256), children[0].digest) as digest, run, children) as node"
        df = (
            df.groupBy("tree", *group_keys)
            .agg(children)
            .selectExpr("*", digests)
            .selectExpr("tree", *group_keys, parent)
        )
    return df.withColumnRenamed("block", "rank")


def _propagate_proofs(
    blocks: DataFrame, proofs: DataFrame, fan_out: int, levels: int
) -> DataFrame:
    """Explode `blocks` back into their nodes, prepending each node's steps within the block to the block's proof."""
    grouped = (
        blocks.unionByName(proofs, allowMissingColumns=True)
        .repartition("tree", "rank")
        .groupBy("tree", "rank")
    )
    df = grouped.agg(
        *(F.any_value(name, True).alias(name) for name in ("node", "above"))
    )
    digests = F.col("node.run")
    context = F.col("above")

    def prepend_proof_step(child: Column, index: Column) -> Column:
        left = F.left(digests, index * DIGEST_CHARS)
        right = F.substr(digests, (index + 1) * DIGEST_CHARS + 1)
        extended_proof = F.concat(
            F.array(F.struct(left.alias("left"), right.alias("right"))),
            context["proof"],
        )
        proof = F.when(digests.isNull(), context["proof"]).otherwise(extended_proof)
        rank = F.col("rank") * fan_out + index
        return F.struct(
            rank.alias("rank"),
            child.alias("node"),
            context.withField("proof", proof).alias("above"),
        )

    for _ in range(levels):
        df = df.select(
            "tree", F.inline(F.transform("node.children", prepend_proof_step))
        )
    return df
