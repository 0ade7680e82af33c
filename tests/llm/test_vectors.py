"""Near-duplicate vectors against all pairs."""

from __future__ import annotations

import numpy as np

from demandflow.llm.vector_dedup import near_vectors


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("demandflow.llm.vector_dedup.CELL", 40)
    monkeypatch.setattr("demandflow.llm.vector_dedup.BLOCK", 32)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 8))
    vectors = (np.repeat(centres, 10, axis=0) + rng.normal(scale=0.25, size=(300, 8))).astype(np.float32)
    vectors[5] = vectors[6]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    group = np.arange(300)
    for _ in range(300):
        group = np.minimum(group, np.where(linked, group, 300).min(axis=1))
    odd = [None, [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] * 8, [], [1.0, 2.0]]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(300 + i, v, None) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, row string")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(table).collect()}
    expected = {i: (int(linked[i].sum()), int(group[i]), bool(group[i] == i)) for i in range(300)}
    assert found == expected | {300 + i: (0, 300 + i, True) for i in range(len(odd))}
    assert linked.sum() > 300
    assert near_vectors(table.limit(0)).count() == 0


def test_vectors_of_each_length_are_linked(spark, monkeypatch):
    monkeypatch.setattr("demandflow.llm.vector_dedup.CELL", 20)
    rng = np.random.default_rng(6)
    vectors = []
    for length, centres in ((8, 12), (5, 9), (3, 1)):
        for centre in rng.normal(size=(centres, length)):
            vectors += [centre + rng.normal(scale=0.2, size=length) for _ in range(6)]
            vectors.append(vectors[-1])
    vectors = [v.astype(np.float32).astype(float) for v in vectors]
    links = [{j for j, b in enumerate(vectors) if i != j and len(a) == len(b)
              and a @ b >= 0.9 * np.linalg.norm(a) * np.linalg.norm(b)} for i, a in enumerate(vectors)]
    group = list(range(len(vectors)))
    for _ in vectors:
        group = [min([group[i], *(group[j] for j in links[i])]) for i in range(len(vectors))]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(table.repartition(3)).collect()}
    assert found == {i: (len(links[i]), group[i], group[i] == i) for i in range(len(vectors))}


def test_few_probes_find_most_links_and_count_them_on_both_sides(spark, monkeypatch):
    monkeypatch.setattr("demandflow.llm.vector_dedup.CELL", 50)
    monkeypatch.setattr("demandflow.llm.vector_dedup.BLOCK", 32)
    rng = np.random.default_rng(7)
    vectors = np.repeat(rng.normal(size=(200, 16)), 5, axis=0) + rng.normal(scale=0.2, size=(1000, 16))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in near_vectors(table, probes=2).collect()}
    counts = np.array([found[i] for i in range(1000)])
    assert (counts <= linked).all() and counts.sum() >= 0.9 * linked.sum()
    assert counts.sum() % 2 == 0  # each link counts for both of its vectors
