"""Tests that every named query and CLI command is documented."""

from pathlib import Path

from lateline.cli import COMMANDS
from lateline.named_queries import named_queries

REPO_ROOT = Path(__file__).parents[1]


def test_every_query_is_documented():
    text = (REPO_ROOT / "docs" / "queries.md").read_text(encoding="utf-8")
    assert [name for name in named_queries() if f"`{name}`" not in text] == []


def test_every_command_is_documented():
    text = (REPO_ROOT / "README.md").read_text(encoding="utf-8")
    assert [name for name in COMMANDS if f"`{name}`" not in text] == []
