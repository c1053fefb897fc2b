"""Near copies among vectors against all cosines; the vectors are made up for the tests."""

import collections

import numpy as np
import pytest

from chaintally.llm import vectors


def all_links(rows, least=0.95):
    """Links and components from the cosines of all pairs."""
    def unit(v):
        if not v or None in v or not np.isfinite(v).all() or not np.any(v):
            return None
        v = np.array(v) / np.abs(v).max()
        return v / np.linalg.norm(v)

    units = [unit(v) for _, v in rows]
    links = [[j for j, v in enumerate(units) if j != i and u is not None and v is not None and len(u) == len(v) and u @ v >= least] for i, u in enumerate(units)]
    found = collections.Counter()
    for i, (name, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            todo += [j for j in links[todo.pop()] if j not in seen and not seen.add(j)]
        ids = [rows[j][0] for j in seen if rows[j][0] is not None]
        least_id = min(ids, default=None)
        found[name, len(links[i]), least_id, name == least_id] += 1
    return found


def made(spark, rows):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<double>, key string, n int")


def near(r, base, cosine):
    other = r.normal(size=len(base))
    other -= (other @ base) * base
    return cosine * base + np.sqrt(1 - cosine**2) * other / np.linalg.norm(other)


@pytest.mark.parametrize("part", [4096, 40])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(vectors, "PART", part)
    r = np.random.default_rng(4)
    bases = r.normal(size=(30, 48))
    bases /= np.linalg.norm(bases, axis=1)[:, None]
    found = [b for b in bases] + [near(r, bases[i % 10], c) for i, c in enumerate(np.linspace(0.955, 0.999, 60))] + [near(r, bases[i % 10], c) for i, c in enumerate(np.linspace(0.8, 0.945, 30))]
    crowd = [near(r, bases[20], 0.99) for _ in range(150)]
    rows = [(int(i), v.tolist()) for i, v in zip(r.permutation(1000), found + crowd)]
    rows += [(2000 + i, rows[3][1]) for i in range(200)] + [(3000, [4e200 * x for x in rows[5][1]]), (3001, [-x for x in rows[5][1]])]
    rows += [(4000, None), (4001, []), (4002, [0.0] * 48), (4003, [float("nan")] * 48), (4004, [None] * 48), (4005, [1.0]), (4006, [2.0]), (4007, [float("inf")] + [0.0] * 47),
             (None, rows[7][1]), (None, None), rows[9], rows[9], (rows[9][0], (-bases[3]).tolist())]
    got = vectors.vector_groups(made(spark, rows)).collect()
    assert collections.Counter((x.vec_id, x.n_links, x.component_id, x.kept) for x in got) == all_links(rows)


def test_no_vectors(spark):
    assert vectors.vector_groups(made(spark, [])).count() == 0


def test_two_vectors_at_the_least_cosine_meet():
    r = np.random.default_rng(8)
    one = r.normal(size=(4000, 64))
    one /= np.linalg.norm(one, axis=1)[:, None]
    other = np.array([near(r, v, 0.95) for v in one])
    at = vectors.places(vectors.nearest_axes(np.concatenate((one, other))))
    assert (vectors.first_meeting(at, np.arange(4000), np.arange(4000) + 4000) > 0).mean() > 0.999
    assert (vectors.first_meeting(at, np.arange(3999), np.arange(3999) + 1) > 0).mean() < 0.01


def test_hadamard_rows_are_turned_not_stretched():
    x = np.random.default_rng(1).normal(size=(3, 16))
    turned = vectors.hadamard(x) / 4
    assert np.allclose(turned @ turned.T, x @ x.T) and np.allclose(vectors.hadamard(turned) / 4, x)
