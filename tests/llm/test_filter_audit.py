"""The filter audit against a statement that tries every document in every order."""

from __future__ import annotations

import os

import duckdb
import pytest

from inboxlens.llm.filter_audit import FILTER_INTERACTIONS_SQL, audit_filters, filter_interactions
from tests.compare import assert_same_rows
from tests.conftest import data_root

LABELS = "doc_id long, quality int, toxic int"


def expected(folder: str) -> list[tuple]:
    con = duckdb.connect()
    for name in ("documents", "labels"):
        path = f"{folder}/{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}{'/*.parquet' if os.path.isdir(path) else ''}')")
    return con.execute(FILTER_INTERACTIONS_SQL).fetchall()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_same_as_every_order_tried(spark, name):
    folder = os.path.join(data_root(), name)
    assert_same_rows(filter_interactions(spark, folder).collect(), expected(folder), name)


def test_odd_rows(spark, tmp_path):
    """Missing values, copies in a third of the rows, repeated rows and a very long text, all made up for the test."""
    long = " ".join(f"Word{i}" for i in range(100_000))
    texts = [None, "", " \t\n", "a b#", "É é", "AB", long, long, "x\x0by\x0cz", "same " * 250] + ["copy of a text"] * 40
    rows = [(i, t, [None, "en", "de"][i % 3], "p", 1) for i, t in enumerate(texts)] + [(None, "copy of a text", "en", "p", 1), (49, "copy of a text", "en", "p", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, part string, n int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, i % 5 // 4) for i in range(0, 50, 3)], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    got = filter_interactions(spark, str(tmp_path))
    assert_same_rows(got.collect(), expected(str(tmp_path)))
    assert [t for _, t in got.dtypes] == ["string", "string", "int"] + ["bigint"] * 7


def test_other_filters_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", "en"), (2, "a", "en"), (3, "", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], LABELS)
    got = {(r["filter_order"], r["step"]): r["removed"] for r in audit_filters(docs, labels, {"X": "text = ''"}).collect()}
    assert got == {("XE", 1): 1, ("XE", 2): 1, ("EX", 1): 1, ("EX", 2): 1}
    assert audit_filters(docs.limit(0), labels).count() == 0
