"""Hard negatives and whitening against brute force, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from thermograph.llm import hard_negatives, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, anchors string, n long"
NAN, INF = float("nan"), float("inf")


def clustered(n, size=6, seed=5):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, size))
    return (centres[rng.integers(0, 5, n)] + rng.normal(scale=0.15, size=(n, size))).astype(np.float32).tolist()


@pytest.fixture(scope="module")
def vectors(spark):
    rows = [(k, v, k % 3) for k, v in enumerate(clustered(300))]
    rows += [(300, rows[7][1], 1), (301, rows[10][1], 2), (302, [0.0] * 6, 0)]  # ties
    rows += [rows[20], (400, None, 1), (410, [1.0, None, 1.0, 0.0, 0.0, 0.0], 1), (420, [NAN] * 6, 1),
             (430, [INF] + [0.0] * 5, 1), (440, rows[3][1], None), (None, rows[4][1], 1)]
    return spark.createDataFrame([(*row, 9, "x", 1) for row in rows], SCHEMA).repartition(3)


def brute_negatives(rows, every, positives=5, negatives=3):
    rows = sorted({r.vec_id: r for r in rows if r.vec_id is not None and r.label is not None and r.embedding
                   and all(x is not None and np.isfinite(x) for x in r.embedding)}.values())
    whole = {r.vec_id: [int(np.floor(256 * float(x))) for x in r.embedding] for r in rows}
    found = set()
    for anchor in rows:
        if anchor.vec_id % every:
            continue
        score = {r.vec_id: sum(a * b for a, b in zip(whole[anchor.vec_id], whole[r.vec_id])) for r in rows}
        ranked = sorted(rows, key=lambda r: (-score[r.vec_id], r.vec_id))
        for p in [r for r in ranked if r.label == anchor.label and r.vec_id != anchor.vec_id][:positives]:
            top = [r.vec_id for r in ranked if r.label != anchor.label
                   and 50 * score[p.vec_id] <= 100 * score[r.vec_id] <= 95 * score[p.vec_id]][:negatives]
            found |= {(anchor.vec_id, p.vec_id, k, n, score[p.vec_id], score[n]) for k, n in enumerate(top, 1)}
    return found


def test_hard_negatives_equal_brute_force(vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", 60)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 10)
    monkeypatch.setattr(hard_negatives, "BLOCKS_PER_GROUP", 2)
    got = hard_negatives.mine_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    want = brute_negatives(vectors.collect(), 10)
    assert len(want) > 100 and len(got) == len(want) and {tuple(r) for r in got} == want


def test_bounds_spare_most_candidates():
    rows = clustered(400)
    block = whitening.pa.array([{"vec_id": k, "embedding": v, "label": 0} for k, v in enumerate(rows)])
    block = block.cast(whitening.pa.struct([("vec_id", "int64"), ("embedding", whitening.pa.list_(whitening.pa.float32())),
                                            ("label", "int32")]))
    anchors, candidates = (hard_negatives.Vectors(x, 256) for x in (block[:40], block))
    top = int(candidates.scores(np.arange(400), anchors.matrix[0]).max())
    scored = [len(some) for _, some, _ in hard_negatives.walk(anchors, candidates,
                                                              lambda a, low, high: np.flatnonzero(high >= top * 0.9))]
    assert np.mean(scored) < 200


def test_vectors_of_no_use(spark, vectors):
    for rows in (vectors.where("false"), vectors.where("vec_id >= 400"), vectors.where("vec_id = 50")):
        assert hard_negatives.mine_negatives(rows, F.col("vec_id") % 50 == 0).collect() == []
    assert whitening.whiten(vectors.where("false")).collect() == []
    assert whitening.whiten(vectors.where("vec_id = 50")).collect() == []


def test_whitening_equals_floating_point_algebra(vectors):
    got = whitening.whiten(vectors, components=4).collect()
    rows = [r for r in vectors.collect() if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)]
    x = np.floor(1024 * np.array([r.embedding for r in rows], dtype=float))
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    want = ((x - x.mean(0)) @ directions / np.sqrt(values))[:, ::-1][:, :4]
    for k in range(4):
        mine = sorted(((r.vec_id is None, r.vec_id), r.whitened) for r in got if r.component == k + 1 and r.vec_id)
        theirs = sorted(((r.vec_id is None, r.vec_id), w) for r, w in zip(rows, want[:, k]) if r.vec_id)
        a, b = (np.array([value for _, value in side]) for side in (mine, theirs))
        assert min(np.abs(a - b).max(), np.abs(a + b).max()) < 1e-9
    exact = {r.vec_id: sum((len(rows) * int(a) - int(s)) ** 2 for a, s in zip(v, x.sum(0))) for r, v in zip(rows, x)}
    assert all(int(r.deviation) == exact[r.vec_id] for r in got)
    assert {r.n for r in got} == {len(rows)} and got[0].identity_error < 1e-9
    assert abs(got[0].explained - values[::-1][got[0].component - 1] / values.sum()) < 1e-9


def test_polynomial_and_equal_roots():
    matrix = [[5, 0, 0, 0], [0, 5, 0, 0], [0, 0, 2, 0], [0, 0, 0, 0]]
    polynomial = whitening.characteristic_polynomial(matrix)
    assert polynomial == [0, -50, 45, -12, 1]
    roots = whitening.greatest_roots(polynomial, 8)
    assert [round(r / 2 ** 64, 9) for r in roots] == [5, 5, 2]
    first = whitening.direction(matrix, roots[0], [])
    second = whitening.direction(matrix, roots[1], [first])
    assert abs(sum(a * b for a, b in zip(first, second))) < 1e-30 and abs(first[2]) + abs(second[2]) < 1e-15


def test_large_entries_stay_exact(spark):
    rows = [(k, [float(2 ** 40 * (k % 3)), float(k)], 0) for k in range(9)]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), scale=1)
    sums = [sum(int(r[1][j]) for r in rows) for j in (0, 1)]
    for r in got.collect():
        assert int(r.deviation) == sum((9 * int(x) - s) ** 2 for x, s in zip(rows[r.vec_id][1], sums))
