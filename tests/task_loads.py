"""Run queries with large-cluster settings and print the max shuffle records read per task.

Usage: ``python -m tests.task_loads DATA_DIR WORK_DIR QUERY...``. Requires a dedicated Spark
session with event logging enabled and broadcast joins disabled.
"""

import json
import sys
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from loanflow.catalog import discover_queries
from loanflow.operators import keyed
from loanflow.session import build_session
from tests.support import MAX_CONCURRENT_QUERIES, SHORT_RUN_JVM_OPTIONS

_QUERY_PROPERTY = "loanflow.query"


def task_loads(data_dir, work_dir, query_names):
    event_log_dir = Path(work_dir) / "events"
    event_log_dir.mkdir()
    spark_conf = {
        "spark.checkpoint.dir": f"{work_dir}/shared",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": SHORT_RUN_JVM_OPTIONS,
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(event_log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.enabled": "false",
    }
    # Use fewer salt buckets than the hot key has rows, as with production data.
    keyed.MAX_BROADCAST_BYTES, keyed.SALT_BUCKETS = -1, 64
    with build_session("loanflow task loads", "local[*]", spark_conf) as spark:

        def run_query(name):
            spark.sparkContext.setLocalProperty(_QUERY_PROPERTY, name)
            result = discover_queries()[name](spark.newSession(), data_dir)
            result.write.format("noop").mode("overwrite").save()

        with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
            list(pool.map(run_query, query_names))

    max_rows_read = dict.fromkeys(query_names, 0)
    query_by_stage = {}
    (event_log,) = event_log_dir.glob("local-*")
    for event in map(json.loads, event_log.read_text("utf-8").splitlines()):
        if event["Event"] == "SparkListenerStageSubmitted":
            query_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"][
                _QUERY_PROPERTY
            ]
        elif event["Event"] == "SparkListenerTaskEnd":
            name = query_by_stage[event["Stage ID"]]
            rows_read = event["Task Metrics"]["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            max_rows_read[name] = max(max_rows_read[name], rows_read)
    return max_rows_read


if __name__ == "__main__":
    print(json.dumps(task_loads(sys.argv[1], sys.argv[2], sys.argv[3:])))
