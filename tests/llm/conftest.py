"""Rows that every operator on documents must cope with."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id bigint, text string, source string, label string, fp string, row string, identity string, n_chars bigint"


def documents(spark, texts):
    """Documents numbered from 0, with extra columns named like those the operators use inside."""
    return spark.createDataFrame([(i, t, "s" if i % 3 else None, "x", "x", "x", "x", 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture
def odd_documents(spark):
    """Null and empty texts, a null id, repeated rows and one very long text."""
    rows = documents(spark, [None, "", " \n\t", "one two", "word " * 50_000, "twice told " * 40])
    return rows.union(rows.where("doc_id = 5")).union(spark.sql(
        "select null, 'text of no one', null, null, null, null, null, null"))


@pytest.fixture
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
