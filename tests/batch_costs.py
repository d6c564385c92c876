"""Feeds streams a made-up history and then small batches, and prints the rows each batch moved.

Usage: ``python -m tests.batch_costs WORK_DIR``. This needs a session of its own, which writes an
event log.
"""

import json
import os
import sys
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from loanflow.session import build_session
from loanflow.sources.files import stream_parquet
from loanflow.sources.tables import TABLE_SCHEMAS
from loanflow.streaming.calls import CallDashboard, TagLastCall
from loanflow.streaming.messages import CurrentDecisions
from loanflow.streaming.resends import DropResends
from loanflow.streaming.reviews import ReviewTimeouts
from tests.support import (
    SHORT_RUN_JVM_OPTIONS,
    at,
    message_body,
    call_line,
    message,
    write_table,
)

HISTORY_ROWS = 40_000
SMALL_BATCHES = 30
# The stream of calls stays idle throughout.
JOBS = {
    CurrentDecisions: ["loan_messages"],
    DropResends: ["loan_messages"],
    ReviewTimeouts: ["loan_messages"],
    TagLastCall: ["loan_messages", "campaign_calls"],
    CallDashboard: ["call_imports"],
}


def write_inputs(folder):
    def sent(number):
        status = "approved" if number % 2 else "manual_review"
        return message(
            number,
            message_body(f"loan_{number // 2}", decision_status=status),
            at(60 * number),
        )

    def imported(number):
        revises_an_old_call = number >= HISTORY_ROWS and number % 10 == 0
        return call_line(
            number, f"call_{number // 2 if revises_an_old_call else number:06d}"
        )

    (folder / "campaign_calls").mkdir()
    ends = [HISTORY_ROWS + 10 * batch for batch in range(SMALL_BATCHES + 1)]
    for name, record in (("loan_messages", sent), ("call_imports", imported)):
        for start, end in zip([0, *ends], ends):
            path = write_table(
                folder / name / str(end), name, map(record, range(start, end))
            )
            os.utime(path, (10**9 + end,) * 2)


def batch_costs(folder):
    write_inputs(folder)
    (folder / "events").mkdir()
    settings = {
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": SHORT_RUN_JVM_OPTIONS,
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(folder / "events"),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.shuffle.partitions": "2",
    }
    with build_session("loanflow batch costs", "local[*]", settings) as spark:
        spark.sparkContext.setLogLevel("ERROR")

        def run(job):
            session = spark.newSession()
            streams = (
                stream_parquet(
                    session, str(folder / name), TABLE_SCHEMAS[name], files_per_batch=1
                )
                for name in JOBS[job]
            )
            (query,) = job(session, str(folder / job.__name__)).start(*streams)
            query.awaitTermination()
            return query.id, job.__name__

        with ThreadPoolExecutor(len(JOBS)) as pool:
            names = dict(pool.map(run, JOBS))

    costs, about_stage = defaultdict(Counter), {}
    (log,) = (folder / "events").glob("local-*")
    with log.open(encoding="utf-8") as lines:
        for event in map(json.loads, lines):
            if event["Event"] == "SparkListenerStageSubmitted":
                about_stage[event["Stage Info"]["Stage ID"]] = event["Properties"]
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                about, metrics = about_stage[event["Stage ID"]], event["Task Metrics"]
                name, batch = (
                    names[about["sql.streaming.queryId"]],
                    about["streaming.sql.batchId"],
                )
                costs[name][int(batch)] += metrics["Input Metrics"]["Records Read"]
                costs[name][int(batch)] += metrics["Output Metrics"]["Records Written"]
    return {
        name: [rows for _, rows in sorted(own.items())] for name, own in costs.items()
    }


if __name__ == "__main__":
    print(json.dumps(batch_costs(Path(sys.argv[1]))))
