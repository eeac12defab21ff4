from collections import Counter

import pytest
from pyspark.sql import functions as F

from labelloom.llm import joins


@pytest.fixture
def plain(spark, monkeypatch):
    """Create a session with automatic broadcast joins and adaptive query execution (AQE) disabled."""
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    return session


def make_skewed_df(spark):
    """Create a DataFrame whose join key is 0 for a third of the rows, null for a third and unique for the rest."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(9000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(plain, how):
    lookup_df = plain.createDataFrame(
        [(0, "a"), (0, "b"), (1, "c"), (2, "d"), (None, "e")], "key long, value string"
    )
    joined_df = joins.salted_join(
        make_skewed_df(plain), lookup_df, "key", how, spread_by="id"
    )
    skewed_df = make_skewed_df(plain)
    assert Counter(joined_df.collect()) == Counter(
        skewed_df.join(lookup_df, "key", how).collect()
    )


def test_salted_join_splits_hot_key_across_partitions_without_aqe(plain):
    def get_max_partition_size(df):
        return max(
            Counter(
                row[0] for row in df.select(F.spark_partition_id(), "value").collect()
            ).values()
        )

    lookup_df = plain.range(9000).selectExpr("id AS key", "-id AS value")
    assert (
        get_max_partition_size(make_skewed_df(plain).join(lookup_df, "key", "left"))
        >= 3000
    )
    assert (
        get_max_partition_size(
            joins.salted_join(
                make_skewed_df(plain), lookup_df, "key", "left", spread_by="id"
            )
        )
        < 1000
    )


def test_salted_join_handles_empty_inputs_and_rejects_full_join(plain):
    skewed_df = make_skewed_df(plain)
    empty_df = skewed_df.selectExpr("key", "id AS value").limit(0)
    assert (
        joins.salted_join(skewed_df, empty_df, "key", "left", spread_by="id").count()
        == 9000
    )
    assert (
        joins.salted_join(empty_df, skewed_df, "key", spread_by="value").collect() == []
    )
    with pytest.raises(ValueError, match="inner or left"):
        joins.salted_join(skewed_df, empty_df, "key", "full", spread_by="id")
