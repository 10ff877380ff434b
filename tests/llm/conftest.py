"""Shared corpus fixture for the LLM tests."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    """Return the directory of the 1,000-document test corpus."""
    return str(data_root / "sf0.01")
