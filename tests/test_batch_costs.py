"""Tests that micro-batch I/O scales with batch size rather than stream history."""

import json
import subprocess
import sys
from pathlib import Path

import pytest

from tests.batch_costs import HISTORY_ROWS, JOBS, SMALL_BATCHES


@pytest.fixture(scope="module")
def costs(tmp_path_factory):
    result = subprocess.run(
        [
            sys.executable,
            "-m",
            "tests.batch_costs",
            str(tmp_path_factory.mktemp("streams")),
        ],
        cwd=Path(__file__).parents[1],
        stdout=subprocess.PIPE,
        text=True,
        timeout=1800,
        check=True,
    )
    return json.loads(result.stdout.splitlines()[-1])


@pytest.mark.parametrize("name", [job.__name__ for job in JOBS])
def test_small_batch_io_stays_low_with_large_history(costs, name):
    history_cost, *small_batch_costs = costs[name]
    # One batch compacts the history into a snapshot, which later batches do not rewrite.
    *regular_costs, compaction_cost = sorted(small_batch_costs)
    assert history_cost > HISTORY_ROWS and len(small_batch_costs) == SMALL_BATCHES
    assert max(regular_costs) < HISTORY_ROWS / 10
    # TagLastCall compacts two tables: events and tags.
    assert compaction_cost < 4 * HISTORY_ROWS * (2 if name == "TagLastCall" else 1)
