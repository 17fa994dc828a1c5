"""Vector operators against brute force over small made-up embeddings."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardstat.llm.components import connected_components
from wardstat.llm.neighbours import nearest_neighbours
from wardstat.llm.similar_vectors import similar_vectors

ODD = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, [1.0, None] * 4, 1), (904, [], 1), (905, [1.0] * 8, None)]


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(3)
    data = draw.normal(size=(150, 8))
    data[50:60], data[60:70] = data[0], data[1] + 0.01 * draw.normal(size=(10, 8))
    rows = [(i, [float(np.float32(x)) for x in v], i % 2) for i, v in enumerate(data)]
    return spark.createDataFrame(rows + ODD, "vec_id long, embedding array<float>, label int"), rows


def test_similar_vectors_equal_brute_force(vectors):
    frame, rows = vectors
    units = np.array([v for _, v, _ in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([label for *_, label in rows])
    links = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(links, False)
    found = {r["vec_id"]: r for r in similar_vectors(frame, 0.93, within="label").collect()}
    assert len(found) == len(rows) + len(ODD)
    assert [found[i]["n_links"] for i in range(len(rows))] == links.sum(axis=1).tolist()
    assert found[52]["component_id"] == 0 and found[61]["component_id"] == 1 and not found[52]["kept"]
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, *_ in ODD)


def test_nearest_neighbours_equal_brute_force(vectors):
    frame, rows = vectors
    frame = frame.where("vec_id != 905")
    units = np.array([v for _, v, _ in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    found = nearest_neighbours(frame, F.col("vec_id") % 50 == 0).collect()
    for query in (0, 50, 100):
        scores = units @ units[query]
        scores[query] = -2
        best = np.lexsort((np.arange(len(rows)), -scores.round(12)))[:5].tolist()
        assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query] == best
    assert len(found) == 15


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(500, i) for i in range(501, 540)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {i: 500 for i in range(500, 540)}
