"""Fixtures of the corpus operators' tests."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Make a documents table of texts, numbered from 0, with a column that may clash."""

    def make(texts):
        rows = [(i, text, "part of the row") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, part string")

    return make
