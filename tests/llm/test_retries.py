"""Retrying a task that fails after emitting its rows must not lose or duplicate any row."""

import json
import subprocess
import sys
from pathlib import Path

import pytest

from tests.llm.retried_tasks import OPERATORS


@pytest.fixture(scope="module")
def outcomes(tmp_path_factory):
    process = subprocess.run(
        [
            sys.executable,
            "-m",
            "tests.llm.retried_tasks",
            str(tmp_path_factory.mktemp("work")),
        ],
        cwd=Path(__file__).parents[2],
        stdout=subprocess.PIPE,
        text=True,
        timeout=900,
        check=True,
    )
    return json.loads(process.stdout.splitlines()[-1])


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_result(outcomes, name):
    assert outcomes[name]["retries"] > 0
    assert outcomes[name]["rows"] >= 40
    assert outcomes[name]["is_equal"]
