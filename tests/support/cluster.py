"""Force large-scale query plans on small test data and measure how work is split across tasks."""

from __future__ import annotations

import json
import time
import uuid
from collections import defaultdict
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from recoup.operators.skew import MAX_GROUP_ROWS_SETTING

LARGE_SCALE_CONF = {
    MAX_GROUP_ROWS_SETTING: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows read by Parquet scans. The query must already have run with AQE disabled."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    parquet_scans = [scan for scan in scans if "parquet" in scan.nodeName()]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in parquet_scans)


def get_largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_ids = [row[0] for row in df.select(spark_partition_id(), "*").collect()]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


class EventLog:
    """Query plans and shuffle metrics per job group, parsed from the Spark event log."""

    def __init__(self, folder: Path) -> None:
        self._folder = folder
        self._read_up_to = 0
        self._groups: dict[int, str | None] = {}
        self.failed_fetches = 0
        self.plans: dict[str, list[str]] = defaultdict(list)
        self.shuffled_rows: dict[str, dict[int, list[int]]] = defaultdict(
            lambda: defaultdict(list)
        )
        self.shuffled_bytes: dict[str, int] = defaultdict(int)

    def settings(self) -> dict[str, str]:
        aqe_event = (
            "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate"
        )
        return {
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": self._folder.as_uri(),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.includeTaskMetricsAccumulators": "false",
            "spark.eventLog.excludedPatterns": f"SparkListenerTaskStart,{aqe_event}",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.maxMetadataStringLength": "1000",
        }

    def catch_up(self, spark: SparkSession) -> None:
        """Read all pending events. Logging is asynchronous, so poll until a marker job appears."""
        marker = uuid.uuid4().hex
        spark.sparkContext.setJobGroup(marker, "marker")
        spark.range(1).collect()
        deadline = time.monotonic() + 120
        while marker not in self.shuffled_rows:
            assert time.monotonic() < deadline, "the event log has stopped"
            time.sleep(0.05)
            with next(self._folder.glob("[!.]*")).open("rb") as log:
                log.seek(self._read_up_to)
                while (line := log.readline()).endswith(b"\n"):
                    self._read_up_to += len(line)
                    self._note(json.loads(line))

    def _note(self, event: dict) -> None:
        if event["Event"].endswith("SQLExecutionStart"):
            self.plans[event.get("jobGroupId")].append(event["physicalPlanDescription"])
        elif event["Event"] == "SparkListenerJobStart":
            group = event["Properties"].get("spark.jobGroup.id")
            self._groups.update(dict.fromkeys(event["Stage IDs"], group))
        elif event.get("Task End Reason", {}).get("Reason") == "FetchFailed":
            self.failed_fetches += 1
        elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            group = self._groups[event["Stage ID"]]
            metrics = event["Task Metrics"]
            records_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
            self.shuffled_rows[group][event["Stage ID"]].append(records_read)
            self.shuffled_bytes[group] += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
