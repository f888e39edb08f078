"""Read per-stage task metrics from the Spark event log."""

import json
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

EVENT_LOG_SETTINGS = {
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.eventLog.excludedPatterns": ",".join(
        f"org.apache.spark.sql.execution.ui.SparkListenerSQL{event}"
        for event in ("ExecutionStart", "AdaptiveExecutionUpdate")
    ),
}

SHUFFLE_RECORDS_METRIC = ("Shuffle Read Metrics", "Total Records Read")
INPUT_RECORDS_METRIC = ("Input Metrics", "Records Read")


@contextmanager
def recorded_stages(
    spark: SparkSession, metric: tuple[str, str] = SHUFFLE_RECORDS_METRIC
) -> Iterator[list[list[int]]]:
    """Yield a list that, on exit, holds the per-task `metric` values of each stage in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    start_offset = log_path.stat().st_size
    sc.setLocalProperty("recording", tag)
    try:
        yield stages
    finally:
        sc.setLocalProperty("recording", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()

    metrics_by_stage, (metric_group, metric_name) = defaultdict(list), metric
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        for line in log_file:
            if (
                line.startswith(b'{"Event":"SparkListenerStageSubmitted"')
                and tag.encode() in line
            ):
                stages.append(
                    metrics_by_stage[json.loads(line)["Stage Info"]["Stage ID"]]
                )
            elif line.startswith(b'{"Event":"SparkListenerTaskEnd"'):
                task = json.loads(line)
                metrics_by_stage[task["Stage ID"]].append(
                    task["Task Metrics"][metric_group][metric_name]
                )
