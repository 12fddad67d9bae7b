"""Neighbour search against brute force on made-up vectors."""

import numpy as np
import pytest

from spendlens.llm import nearest


def cosine(a, b):
    a, b = np.array(a) / np.abs(a).max(), np.array(b) / np.abs(b).max()
    return float(a @ b / np.sqrt((a @ a) * (b @ b)))


@pytest.mark.parametrize("cell", [40, 100_000])
def test_most_neighbours_are_found(spark, monkeypatch, cell):
    """Clustered vectors with copies, near copies and odd rows; small cells, blocks and leaves."""
    monkeypatch.setattr(nearest, "CELL", cell)
    monkeypatch.setattr(nearest, "LEAF", 4)
    monkeypatch.setattr(nearest, "ASKED", 16)
    monkeypatch.setattr(nearest, "BLOCK", 64)
    r = np.random.default_rng(3)
    centres = r.normal(size=(12, 16))
    rows = [(i, [float(x) for x in centres[i % 12] + r.normal(size=16) * 0.5]) for i in range(600)]
    rows += [(600 + i, rows[5][1]) for i in range(200)]
    rows += [(800 + i, [x + 1e-4 * i for x in rows[6][1]]) for i in range(100)]
    odd = [(900, None), (910, [0.0] * 16), (920, [float("nan")] * 16), (930, [None] + [1.0] * 15), (None, rows[0][1]), (940, [])]
    odd += [(950, [1.0, 2.0]), (960, [2.0, 1.0]), (960, [2.0, 1.0])]
    table = spark.createDataFrame([(*x, "x") for x in rows + odd], "vec_id long, embedding array<double>, same string")
    got = {}
    for row in nearest.find_nearest(table, table["vec_id"] % 10 == 0).collect():
        got.setdefault(row.query_id, []).append(row)
    assert [(r.rank, r.vec_id) for r in got.pop(950)] == [(1, 960)] and [r.vec_id for r in got.pop(960)] == [950]
    assert set(got) == set(range(0, 900, 10))
    vectors, hits = dict(rows), 0
    for query, found in got.items():
        found.sort(key=lambda r: r.rank)
        assert [r.rank for r in found] == [1, 2, 3, 4, 5]
        assert all(r.score == pytest.approx(cosine(vectors[query], vectors[r.vec_id]), abs=1e-12) for r in found)
        assert sorted(found, key=lambda r: (-r.score, r.vec_id)) == found
        best = sorted((-cosine(vectors[query], v), i) for i, v in rows if i != query)[:5]
        hits += sum(r.score >= -best[-1][0] - 1e-12 for r in found)
    assert hits >= 0.95 * 5 * len(got)


def test_nothing_is_found_in_nothing(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest.find_nearest(table, table["vec_id"] % 10 == 0).count() == 0


def test_stopping_ratio_is_the_quantile():
    """The 95 % quantile of chi-square with eight degrees of freedom is 15.507."""
    assert nearest.stopping_ratio(0.95) == pytest.approx(15.507, abs=1e-3)
