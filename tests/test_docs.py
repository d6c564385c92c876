"""Tests that every query and CLI command is documented."""

import re
from pathlib import Path

from loanflow.catalog import discover_queries
from loanflow.cli import get_all_commands

ROOT = Path(__file__).parents[1]


def get_documented_names(doc_path):
    return set(
        re.findall(
            r"^\| \[?`([\w-]+)`", (ROOT / doc_path).read_text("utf-8"), re.MULTILINE
        )
    )


def test_every_query_is_documented():
    assert get_documented_names("docs/queries.md") == set(discover_queries())


def test_every_command_is_documented():
    assert get_documented_names("README.md") >= {
        command.name for command in get_all_commands()
    }
