"""Determine which validations in a training run saved a checkpoint.

The best score is initialised to the score at iteration 0, or to 0 if there is none. A later validation saves a
checkpoint if it improves on the best score or if `always_save` is set. Its score then becomes the best score.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Partition each run into blocks of 2^16 iterations to bound the window size regardless of run length.
BLOCK_BITS = 16


def filter_scored_validations(validation_log: DataFrame) -> DataFrame:
    """Return the logged validations whose score is neither null nor NaN."""
    scored_df = validation_log.filter("score is not null and not isnan(score)")
    return scored_df.select("run_id", "iteration", "always_save", "score")


def compute_checkpoint_decisions(validation_log: DataFrame) -> DataFrame:
    """Compute the `saved` flag and the resulting `best_score` for every validation after iteration 0."""
    scored_df = filter_scored_validations(validation_log).withColumn(
        "block", F.shiftright("iteration", BLOCK_BITS)
    )
    blocks_df = scored_df.groupBy("run_id", "block").agg(
        F.expr("max(score) filter (where iteration = 0) as initial"),
        F.expr("max(score) filter (where iteration > 0) as top"),
    )
    run_window = Window.partitionBy("run_id").orderBy("block")
    initial_score = F.coalesce(F.max("initial").over(run_window), F.lit(0.0))
    prev_best = F.greatest(
        initial_score,
        F.max("top").over(run_window.rowsBetween(Window.unboundedPreceding, -1)),
    )

    deduped_df = scored_df.filter("iteration > 0").dropDuplicates(
        ["run_id", "iteration"]
    )
    joined_df = deduped_df.join(
        blocks_df.select("run_id", "block", prev_best.alias("carried")),
        ["run_id", "block"],
    )
    block_window = (
        Window.partitionBy("run_id", "block")
        .orderBy("iteration")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return joined_df.withColumn(
        "before", F.greatest("carried", F.max("score").over(block_window))
    ).selectExpr(
        "run_id",
        "iteration",
        "score",
        "always_save or score > before as saved",
        "if(always_save, score, greatest(score, before)) as best_score",
    )


def get_latest_checkpoints(validations: DataFrame) -> DataFrame:
    """Return each run's validation count, last `saved_iteration` and `best_score`.

    `validations` is the deduplicated output of `filter_scored_validations`. The last checkpoint is the latest
    validation if `always_save` is set, and otherwise the earliest with the highest score. Both are max aggregations,
    so the result is independent of arrival order and this also works on streaming DataFrames.
    """
    ranking_struct = """struct(
        if(always_save, iteration, score) as merit, -iteration as earliness, iteration, score, always_save)"""
    runs_df = validations.groupBy("run_id").agg(
        F.expr("count(*) as validations"),
        F.expr("coalesce(max(if(iteration = 0, score, null)), 0) as initial"),
        F.expr(f"max(if(iteration > 0, {ranking_struct}, null)) as top"),
    )
    checkpoints_df = runs_df.withColumn(
        "saved", F.expr("if(top.always_save or top.score > initial, top, null)")
    )
    return checkpoints_df.selectExpr(
        "run_id",
        "validations",
        "saved.iteration as saved_iteration",
        "coalesce(saved.score, initial) as best_score",
    )
