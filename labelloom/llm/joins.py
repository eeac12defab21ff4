"""Joins for skewed data, where one key, such as a host, a common word or a duplicate group, may cover most rows.

A table is broadcast only after its size has been measured. Otherwise, hot keys are counted and salted so that no single
task receives all rows of a hot key, whether or not adaptive query execution could have split the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelloom.llm.steps import checkpoint_rows
from labelloom.sizing import get_shuffle_partitions

MAX_BROADCAST_TEXT_BYTES = 16 << 20
ROWS_PER_SALT = 1 << 16


def fits_broadcast(stored: DataFrame) -> bool:
    """Return whether a checkpointed DataFrame is small enough to broadcast, based on its size as JSON."""
    return (
        stored.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) <= MAX_BROADCAST_TEXT_BYTES


def prepare_lookup_table(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` for a non-skewed join, such as one on doc_id, and add a broadcast hint if small enough."""
    checkpointed = checkpoint_rows(rows)
    return F.broadcast(checkpointed) if fits_broadcast(checkpointed) else checkpointed


def exclude_doc_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded` on doc_id, preserving the schema of `docs`."""
    excluded_ids = prepare_lookup_table(
        excluded.select(F.col("doc_id").alias("dropped_id"))
    )
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["dropped_id"], "left_anti"
    )


def look_up(
    rows: DataFrame, stored: DataFrame, key: str, how: str = "inner", *, spread_by: str
) -> DataFrame:
    """Join `rows` with a checkpointed table, broadcasting it if small enough and using `salted_join` otherwise."""
    if fits_broadcast(stored):
        return rows.join(F.broadcast(stored), key, how)
    return salted_join(rows, stored, key, how, spread_by=spread_by)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join `rows` with `table`, salting hot keys by a hash of the `spread_by` column.

    A hot key gets one salt per `ROWS_PER_SALT` rows, and its rows in `table` are replicated for each salt. The number
    of keys larger than an average partition cannot exceed the partition count, which bounds the broadcast hot key list.
    Pass precomputed (key, row count) pairs as `counts` to avoid an extra pass over `rows`.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is inner or left, not {how}")
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    key_hash = F.xxhash64(key)
    counts = (rows.groupBy(key).count() if counts is None else counts).toDF(
        key, "_rows"
    )
    hot_keys = checkpoint_rows(
        counts.filter(F.col("_rows") > ROWS_PER_SALT)
        .groupBy(key_hash.alias("_hot_key"))
        .agg(F.ceil(F.sum("_rows") / ROWS_PER_SALT).alias("_salts"))
        .orderBy(F.desc("_salts"), "_hot_key")
        .limit(num_partitions)
    )
    if hot_keys.isEmpty():
        return rows.join(table, key, how)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(F.broadcast(hot_keys), key_hash == F.col("_hot_key"), "left")
        return joined.select(*df.columns, salt.alias("_salt"))

    num_salts = F.least(F.coalesce("_salts", F.lit(1)), F.lit(num_partitions))
    salted_rows = with_salt(rows, F.pmod(F.xxhash64(spread_by), num_salts))
    replicated_table = with_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_rows.join(replicated_table, [key, "_salt"], how).drop("_salt")
