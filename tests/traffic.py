"""Collect shuffle and driver result size metrics from the Spark event log."""

import json
from contextlib import contextmanager
from dataclasses import dataclass

# Stage completion events contain all required metrics; logging these too would slow every test.
UNLOGGED_EVENTS = [
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "SparkListenerTaskStart",
    "SparkListenerTaskEnd",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
]


@dataclass
class DataTransferMetrics:
    """Total shuffle bytes written, plus the maximum driver result bytes and shuffle rows of any stage."""

    shuffled: int = 0
    largest_result: int = 0
    most_rows_shuffled: int = 0


@contextmanager
def measured_traffic(spark, event_folder):
    drain_listener_bus = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty
    (log_path,) = event_folder.glob("local-*")
    drain_listener_bus()
    metrics = DataTransferMetrics()
    start_offset = log_path.stat().st_size
    yield metrics
    drain_listener_bus()
    with log_path.open() as log:
        log.seek(start_offset)
        for event in map(json.loads, log):
            if event["Event"] == "SparkListenerStageCompleted":
                stage_metrics = {
                    acc.get("Name"): acc["Value"]
                    for acc in event["Stage Info"]["Accumulables"]
                }
                metrics.shuffled += stage_metrics.get(
                    "internal.metrics.shuffle.write.bytesWritten", 0
                )
                shuffled_rows = stage_metrics.get(
                    "internal.metrics.shuffle.write.recordsWritten", 0
                )
                metrics.most_rows_shuffled = max(
                    metrics.most_rows_shuffled, shuffled_rows
                )
                result_bytes = stage_metrics.get("internal.metrics.resultSize", 0)
                metrics.largest_result = max(metrics.largest_result, result_bytes)
    assert metrics.largest_result, "the event log shows no stage"
