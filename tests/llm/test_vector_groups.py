"""Links inside a large group of near-equal vectors, against brute force."""

from __future__ import annotations

import numpy as np

from matchframe.llm import vector_links


def test_large_group_of_near_equal_vectors(spark):
    rng = np.random.default_rng(8)
    centre = vector_links.unit(rng.normal(size=(1, 64)))
    vectors = np.concatenate([centre + rng.normal(scale=0.0145, size=(300, 64)), rng.normal(size=(600, 64))])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    got = vector_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).toPandas()
    unit = vector_links.unit(vectors)
    links = (unit @ unit.T >= 0.98).sum(1) - 1
    found = got.set_index("vec_id")["n_links"].sort_index().to_numpy()
    assert links.sum() > 10_000 and (found <= links).all()
    assert found.sum() >= 0.9 * links.sum(), found.sum() / links.sum()
