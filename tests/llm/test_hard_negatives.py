"""Hard negatives against a plain search over all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives as hn


def plain(rows, is_anchor):
    """Every pair scored one by one, in Python's whole numbers."""
    usable = {i: (label, [int(np.floor(256 * float(x))) for x in v]) for i, v, label in rows
              if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for a, (label, own) in usable.items():
        if not is_anchor(a):
            continue
        scored = sorted(((-sum(x * y for x, y in zip(own, v)), i, other) for i, (other, v) in usable.items() if i != a))
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and -50 * minus <= -100 * s[0] <= -95 * minus]
            out += [(a, positive, rank + 1, i, -minus, -score) for rank, (score, i, _) in enumerate(fit[:3])]
    return sorted(out)


def made(seed, n, width=12):
    """Clusters of made-up vectors of very different lengths, some equal, some odd."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, width))
    vectors = (centres[rng.integers(0, 6, n)] + 0.3 * rng.normal(size=(n, width))) * rng.lognormal(0, 1, n)[:, None]
    rows = [(i, [float(x) for x in v], int(rng.integers(0, 3))) for i, v in enumerate(vectors)]
    rows[3:9] = [(i, rows[3][1], i % 2) for i in range(3, 9)]
    rows[10] = (10, None, 1)
    rows[11] = (11, [float("nan")] * width, 1)
    rows[12] = (12, [None] * width, 1)
    rows[13] = (13, rows[14][1], None)
    rows[15] = (15, rows[15][1][:5], 1)
    rows[16] = (16, [], 2)
    rows[17] = (17, [float("-inf")] + [0.0] * (width - 1), 2)
    return [*rows, (None, rows[0][1], 1)]


@pytest.mark.parametrize("bucket", [16, 4096])
def test_against_all_pairs(spark, monkeypatch, bucket):
    monkeypatch.setattr(hn, "BUCKET", bucket)
    monkeypatch.setattr(hn, "HELD", 900)
    rows = made(1, 300)
    df = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, label int, key string")
    got = sorted(map(tuple, hn.hard_negatives(df, F.col("vec_id") % 4 == 0).collect()))
    want = plain(rows, lambda i: i % 4 == 0)
    assert len(want) > 300 and got == want


def test_feasible_ranges_drop_rows_but_lose_none():
    rng = np.random.default_rng(5)
    vectors = np.floor(256 * rng.normal(size=(2000, 16)))
    bucket, = hn.buckets(np.arange(2000), np.zeros(2000), vectors)
    unit = bucket.unit[:50].astype(float)
    for least in (-0.5, 0.3, 0.9):
        found = bucket.candidates(unit, np.full(50, least))
        assert found[unit @ bucket.unit.T >= least + 1e-4].all()
    assert found.mean() < 0.1


@pytest.mark.parametrize("top", [1, 3, 40])
def test_ranges_with_many_equal_scores(monkeypatch, top):
    """Scores of few values, below and above zero, more of them above the ranges than within."""
    monkeypatch.setattr(hn, "BUCKET", 150)
    rng = np.random.default_rng(2)
    vectors = rng.integers(-2, 4, (500, 3)).astype(float)
    ids, labels = rng.permutation(500) // 2, rng.integers(0, 3, 500)
    high = np.sort(rng.integers(-3, 15, (60, 4)).astype(float), 1)[:, ::-1]
    low = high - rng.integers(-1, 9, high.shape)
    low[::7, 2:], high[::7, 2:] = np.inf, -np.inf
    found = hn.best_in_ranges(hn.buckets(ids, labels, vectors), ids[:60], labels[:60], vectors[:60], low, high, top, False)
    want = []
    for a in range(60):
        scores = [(-int(vectors[a] @ v), int(i)) for v, i, label in zip(vectors, ids, labels) if label != labels[a] and i != ids[a]]
        for k in range(4):
            want += [(a, k, i, -s) for s, i in sorted(x for x in scores if low[a, k] <= -x[0] <= high[a, k])[:top]]
    assert [tuple(map(int, row)) for row in zip(*found)] == want


def test_reached_by_enough_entries():
    scores = np.random.default_rng(4).normal(size=(50, 1000))
    for top in (1, 5, 999):
        bound = hn.reached(scores, top)
        assert ((scores >= bound[:, None]).sum(1) >= top).all()
    assert (scores >= hn.reached(scores, 5)[:, None]).mean() < 0.02


def test_embeddings(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    got = hn.hard_negatives(df, F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, got)) == plain([tuple(r) for r in df.select("vec_id", "embedding", "label").collect()], lambda i: i % 50 == 0)


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hn.hard_negatives(none, F.lit(True)).count() == 0


def test_anchors_are_looked_up_once(spark, tmp_path):
    """The last search reads the table for the rows that it compares; its anchors are stored."""
    df = spark.createDataFrame([r[:3] for r in made(3, 60)], "vec_id long, embedding array<double>, label int")
    df.write.parquet(f"{tmp_path}/rows")
    got = hn.hard_negatives(spark.read.parquet(f"{tmp_path}/rows"), F.col("vec_id") % 4 == 0)
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Relation [vec_id") == 1
