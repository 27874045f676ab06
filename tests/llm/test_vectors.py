"""Vector links against all cosines, on invented vectors."""

import numpy as np

from tickwise.llm import embeddings
from tickwise.llm.embeddings import near_duplicate_vectors


def test_links_equal_all_cosines(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 32))
    x[100:140] = x[0] + rng.normal(size=(40, 32)) * 0.15
    x[140:150] = x[1]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, []), (902, [0.0] * 32), (903, [None] + [1.0] * 31), (904, [float("nan")] * 32), (905, [float("inf")] * 32)]
    found = {r["vec_id"]: r for r in near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    assert [found[i]["n_links"] for i in range(300)] == (linked.sum(axis=1) - 1).tolist()
    assert found[145]["component_id"] == 1 and not found[145]["kept"]
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, _ in odd)


def test_pairs_that_share_several_cells_count_once(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 150)  # several blocks in each cell
    rng = np.random.default_rng(2)
    x = np.repeat(rng.normal(size=(600, 16)), 4, axis=0) + rng.normal(size=(2400, 16)) * 0.25
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in near_duplicate_vectors(df, 0.9, margin=16**0.5).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    low = np.arange(len(x))
    for _ in range(50):
        low = np.where(linked, low, len(x)).min(axis=1)
    assert linked.sum() > 2 * len(x)
    assert [found[i]["n_links"] for i in range(len(x))] == (linked.sum(axis=1) - 1).tolist()
    assert [found[i]["component_id"] for i in range(len(x))] == low.tolist()


def test_rows_without_an_id_and_empty_tables(spark):
    schema = "vec_id long, embedding array<double>"
    rows = near_duplicate_vectors(spark.createDataFrame([(None, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.0])], schema)).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in rows} == {None: (0, None, True), 1: (1, 1, True), 2: (1, 1, False)}
    assert not near_duplicate_vectors(spark.createDataFrame([], schema)).collect()
