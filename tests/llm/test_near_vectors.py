"""Near-duplicate vectors against comparing all pairs."""

import numpy as np

from chatlens.llm import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_links(rows, least):
    """Links and components by comparing every pair in double precision."""
    def unit(v):
        if v is None or not v or any(x is None or not np.isfinite(x) for x in v) or not any(v):
            return None
        v = np.array(v, np.float32).astype(float)
        return v / np.linalg.norm(v)

    units = [unit(v) for _, v in rows]
    links = [[j for j, b in enumerate(units) if j != i and a is not None and b is not None and len(a) == len(b) and a @ b >= least]
             for i, a in enumerate(units)]
    group = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, others in enumerate(links):
            for j in others:
                if group[j] < group[i]:
                    group[i], changed = group[j], True
    return {i: (len(links[n]), group[n], group[n] == i) for n, (i, _) in enumerate(rows)}


def groups_of_vectors(rng, spread):
    """Random vectors, some with a number of neighbours around them."""
    vectors = []
    for size in [1] * 60 + [2] * 20 + [7, 40]:
        center = rng.standard_normal(32)
        vectors += [(center + spread * rng.standard_normal(32)) * rng.uniform(0.1, 10) for _ in range(size)]
    return [[float(x) for x in v] for v in vectors]


def test_links_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = groups_of_vectors(rng, 0.05)
    vectors += vectors[-3:] * 4 + [None, [], [0.0] * 32, [1.0] * 31, [1.0] * 31, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31]
    rows = list(enumerate(vectors))
    rng.shuffle(rows)
    table = spark.createDataFrame([(int(i), v, 1) for i, v in rows], SCHEMA).repartition(4)
    for block in (1_000, 6):  # a bucket of several blocks gives the same links
        monkeypatch.setattr(near_vectors, "BLOCK", block)
        found = near_vectors.near_vectors(table).collect()
        assert len(found) == len(rows)
        assert {r.vec_id: tuple(r)[1:] for r in found} == brute_links(rows, 0.95)


def test_most_links_near_the_threshold_are_found(spark):
    rows = list(enumerate(groups_of_vectors(np.random.default_rng(3), 0.2)))
    expected = sum(links for links, _, _ in brute_links(rows, 0.95).values())
    found = near_vectors.near_vectors(spark.createDataFrame([(i, v, 1) for i, v in rows], SCHEMA)).collect()
    assert 0.95 * expected <= sum(r.n_links for r in found) <= expected > 500


def test_rows_without_an_id_and_empty_tables(spark):
    rows = [(None, [1.0, 0.0], 1), (4, [1.0, 0.0], 1), (3, [1.0, 0.01], 1)]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in found} == {(None, 0, None), (4, 1, 3), (3, 1, 3)}
    assert near_vectors.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
