"""Nearest neighbours against distances of all pairs."""

from __future__ import annotations

import numpy as np

from inboxlens.llm import nearest


def test_same_neighbours_as_all_distances(spark, monkeypatch):
    monkeypatch.setattr(nearest, "TILE", 64)
    rng = np.random.default_rng(3)
    values = rng.normal(size=(700, 12)).astype(np.float32)
    values[100:140] = values[5]
    values[200:230] = np.round(values[200:230])
    rows = [(i, v.tolist(), "other") for i, v in enumerate(values)]
    odd = [(900, None), (1000, [0.0] * 12), (1001, [float("nan")] * 12), (1100, [1.0, None] * 6), (1200, []), (None, [1.0] * 12)]
    table = spark.createDataFrame(rows + [(i, v, None) for i, v in odd] + rows[:20], "vec_id long, embedding array<float>, score string")
    got = nearest.nearest_neighbours(table.repartition(6), table.where("vec_id % 100 = 0")).collect()
    wide = values.astype(np.float64)
    expected = []
    for q in range(0, 700, 100):
        distance = np.sqrt(((wide - wide[q]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(700), distance)) if i != q][:10]
        expected += [(q, rank, int(i), float(distance[i])) for rank, i in enumerate(order, 1)]
    got = sorted(map(tuple, got))
    assert [r[:3] for r in got] == [r[:3] for r in expected]
    assert np.allclose([r[3] for r in got], [r[3] for r in expected], rtol=1e-12, atol=0)


def test_few_candidates_and_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 4.0]), (2, [1.0])], "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(table, table.where("vec_id = 0")).collect()
    assert list(map(tuple, got)) == [(0, 1, 1, 2.0)]
    assert nearest.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0
    assert nearest.nearest_neighbours(table.limit(0), table).count() == 0
