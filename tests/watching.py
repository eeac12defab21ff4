"""Test helpers for inspecting query plans and measuring Spark shuffles."""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def session_without_auto_broadcast(spark: SparkSession) -> SparkSession:
    """Return a new session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def get_exchange_columns(df: DataFrame) -> list[str]:
    """Return the input column names of every shuffle or broadcast exchange in the physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return re.findall(
        r"(\w+)#", " ".join(re.findall(r"\) \w*Exchange\n(Input .*)", plan))
    )


def _sum_shuffle_metric(
    spark: SparkSession, action: Callable[[], object], metric_name: str
) -> int:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setJobGroup(job_group_id, "watched")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert stage_ids
    return sum(
        getattr(status_store.lastStageAttempt(stage_id), metric_name)()
        for stage_id in stage_ids
    )


def measure_shuffle_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total shuffle records written by its Spark jobs."""
    return _sum_shuffle_metric(spark, action, "shuffleWriteRecords")


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total shuffle bytes written by its Spark jobs."""
    return _sum_shuffle_metric(spark, action, "shuffleWriteBytes")
