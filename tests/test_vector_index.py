import numpy as np
import pytest

from tessera.retrieval.index import VectorIndex


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors around 20 directions."""
    rng = np.random.default_rng(2)
    near = rng.normal(size=(20, 16))[rng.integers(0, 20, 1500)] + 0.6 * rng.normal(size=(1500, 16))
    return near / np.linalg.norm(near, axis=1, keepdims=True)


def table(spark, vectors, ids):
    return spark.createDataFrame([(int(i), vectors[i].tolist()) for i in ids], "vec_id long, embedding array<double>")


def test_index_grows_by_loads_and_finds_neighbours(spark, tmp_path, vectors):
    ids = np.arange(len(vectors))
    index = VectorIndex.create(table(spark, vectors, ids[::2]), str(tmp_path / "index"), cells=20)
    files = set((tmp_path / "index").rglob("*.parquet"))
    odd = spark.createDataFrame([(-1, None), (-2, [1.0]), (-3, [float("nan")] * 16), (None, vectors[0].tolist())], "vec_id long, embedding array<double>")
    second = table(spark, vectors, ids[1::2]).unionByName(odd)
    index.add(second)
    assert files < set((tmp_path / "index").rglob("*.parquet"))
    assert index.stored().count() == len(vectors)

    queries = table(spark, vectors, ids[::50]).withColumnRenamed("vec_id", "query_id")
    opened = VectorIndex(spark, str(tmp_path / "index"))
    found = opened.search(queries, k=10, probes=6).collect()
    hits = 0
    for i in ids[::50]:
        scores = vectors @ vectors[i]
        own = sorted((r for r in found if r.query_id == i), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11)) and i not in {r.vec_id for r in own}
        assert [r.vec_id for r in own] == [r.vec_id for r in sorted(own, key=lambda r: (-r.score, r.vec_id))]
        assert np.allclose([r.score for r in own], scores[[r.vec_id for r in own]])
        hits += sum(r.score >= np.sort(np.delete(scores, i))[-10] - 1e-12 for r in own)
    assert hits >= 0.9 * 10 * len(ids[::50])

    opened.add(second)  # the same load once more
    assert opened.stored().count() == len(vectors)
    assert sorted(opened.search(queries, k=10, probes=6).collect()) == sorted(found)


def test_all_cells_give_the_exact_result(spark, tmp_path, vectors):
    few = np.arange(7)
    index = VectorIndex.create(table(spark, vectors, few), str(tmp_path / "index"), cells=3)
    found = index.search(table(spark, vectors, few[:2]).withColumnRenamed("vec_id", "query_id"), k=10, probes=3)
    assert found.count() == 12
    assert index.search(found.select("query_id").limit(0).selectExpr("query_id", "array(1D) as embedding")).count() == 0
