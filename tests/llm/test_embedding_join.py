"""Embedding links and components against the matrix of all cosines."""

import numpy as np

from bizframes.llm.embedding_join import embedding_components, embedding_near_duplicates
from bizframes.sources.tables import load_table


def all_cosines(rows, least=0.95):
    ids, v = [i for i, _ in rows], np.array([x for _, x in rows], float)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    linked = v @ v.T >= least
    np.fill_diagonal(linked, False)
    group = np.array(ids)
    for _ in ids:
        group = np.minimum(group, np.where(linked, group[None, :], group.max()).min(axis=1))
    return {i: (int(n), int(g), i == g) for i, n, g in zip(ids, linked.sum(axis=1), group)}


def as_dict(df):
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in df.collect()}


def test_links_equal_all_cosines(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 12))
    rows = [(int(i), (centres[i % 40] * rng.uniform(0.1, 9) + rng.normal(size=12) * rng.choice([0.05, 0.3, 2])).tolist()) for i in range(900)]
    rows += [(900 + i, rows[3][1]) for i in range(300)]
    odd = [(2000, None), (2001, []), (2002, [0.0] * 12), (2003, [float("nan")] + [1.0] * 11), (2004, [None] + [1.0] * 11), (2005, [1.0, 2.0]), (2006, [float("inf")] * 12)]
    frame = lambda rows: spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<double>, n_links int, block string")
    expected = all_cosines(rows) | {i: (0, i, True) for i, _ in odd}
    assert as_dict(embedding_components(frame(rows + odd))) == expected
    assert as_dict(embedding_components(frame(odd))) == {i: (0, i, True) for i, _ in odd}
    assert embedding_components(frame([])).count() == 0


def test_vectors_of_every_size_link_and_repeated_ids_count_once(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 1.0]), (4, [1.0, 1.0, 0.0]), (5, [2.0, 2.0, 0.0]), (6, [1.0, 0.0, 0.0, 0.0]), (None, [1.0, 0.0])]
    assert as_dict(embedding_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))) == {
        1: (1, 1, True), 2: (1, 1, False), 3: (0, 3, True), 4: (1, 4, True), 5: (1, 4, False), 6: (0, 6, True)}


def test_embeddings_table(spark, tiny_dir):
    rows = [(r.vec_id, r.embedding) for r in load_table(spark, tiny_dir, "embeddings").collect()]
    assert as_dict(embedding_near_duplicates(spark, tiny_dir)) == all_cosines(rows)
