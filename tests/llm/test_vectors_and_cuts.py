"""Vector links, whitening and fill-in-middle on small invented rows, against brute force."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.llm import exact_eigen, fill_middle, skew, vector_links, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, node string, size int"


@pytest.fixture(scope="module")
def rows():
    """Invented vectors: two tight groups, a chain, equal vectors, and unusable ones."""
    numbers = np.random.default_rng(8)
    centres = numbers.normal(size=(2, 16))
    tight = [c + numbers.normal(size=16) * 0.05 for c in centres for _ in range(30)]
    turn = np.eye(16)
    chain = [np.cos(0.3 * i) * turn[0] + np.sin(0.3 * i) * turn[1] for i in range(5)]
    vectors = [*tight, *chain, *numbers.normal(size=(60, 16)), chain[0], chain[0], 7 * chain[0]]
    out = [(i, v.tolist(), i % 2 if i < 60 else 3) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    out += [(1000 + i, v, 3) for i, v in enumerate(odd)]
    out += [(2000, chain[0].tolist(), None), (None, chain[0].tolist(), 3), out[0]]
    return [(*r, "x", 1) for r in out]


def usable(vector):
    return bool(vector) and all(x is not None and np.isfinite(x) for x in vector)


def expected_links(rows):
    unit = [np.float32(v).astype(float) / np.linalg.norm(np.float32(v).astype(float)) if usable(v) and any(v) else None
            for _, v, *_ in rows]
    links = [{j for j, w in enumerate(unit) if j != i and v is not None and w is not None and len(v) == len(w)
              and rows[i][2] is not None and rows[i][2] == rows[j][2] and v @ w >= 0.93} for i, v in enumerate(unit)]
    out = []
    for i, row in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        least = min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)
        out.append((row[0], len(links[i]), least, row[0] is not None and row[0] == least))
    return out


@pytest.mark.parametrize("block, hot", [(16_384, 1000), (7, 3)])
def test_vector_links_equal_brute_force(spark, rows, monkeypatch, block, hot):
    monkeypatch.setattr(vector_links, "BLOCK_VECTORS", block)
    monkeypatch.setattr(skew, "HOT_ROWS", hot)
    got = vector_links.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected_links(rows)))


def test_estimates_are_unbiased_and_intervals_hold():
    numbers = np.random.default_rng(1)
    left, right = numbers.normal(size=(2, 800, 64))
    right = 3 * left + right
    left, right = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (left, right))
    a, b = (vector_links.decode(vector_links.encode(x.astype(np.float32)), 64) for x in (left, right))
    true, estimate = (left * right).sum(1), ((a[0] * b[1]).sum(1) + (a[1] * b[0]).sum(1)) / 2
    assert abs((estimate - true).mean()) < 0.005
    possible = vector_links.possible_links(a, b, 0.93)
    assert possible[np.arange(800), np.arange(800)][true >= 0.93].all()
    assert possible[~np.eye(800, dtype=bool)].mean() < 0.001


def test_vector_links_of_an_empty_table(spark):
    assert vector_links.near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_characteristic_polynomial_is_exact(spark):
    numbers = np.random.default_rng(2).integers(-9, 9, (6, 4)).astype(object)
    matrix = numbers @ numbers.T  # two eigenvalues are zero
    exact = [1]
    # Faddeev and LeVerrier's recurrence in whole numbers.
    step = np.zeros((6, 6), object)
    for k in range(1, 7):
        step = matrix @ step + exact[-1] * np.eye(6, dtype=int).astype(object)
        exact.append(-(matrix @ step).trace() // k)
    assert exact_eigen.characteristic_polynomial(spark, matrix) == exact[::-1]
    roots = exact_eigen.greatest_roots(exact[::-1], 6)
    assert np.allclose([float(r) for r in roots], np.linalg.eigvalsh(matrix.astype(float))[::-1][:4], rtol=1e-12)


def test_equal_eigenvalues_get_orthogonal_vectors(spark):
    matrix = np.diag([5, 9, 9, 2]).astype(object)
    roots = exact_eigen.greatest_roots(exact_eigen.characteristic_polynomial(spark, matrix), 4)
    axes = exact_eigen.null_vectors(matrix, roots)
    assert [round(float(r), 9) for r in roots] == [9, 9, 5, 2]
    assert np.allclose(axes @ axes.T, np.eye(4), atol=1e-15) and np.allclose(matrix.astype(float) @ axes.T, axes.T * [9, 9, 5, 2])


def test_whitening_equals_numpy(spark, rows):
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    kept = [(i, np.floor(256 * np.float32(v).astype(float)).astype(int)) for i, v, *_ in rows if usable(v) and len(v) == 16]
    fit = np.unique([x for _, x in kept], axis=0)
    n, total = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    assert len(got) == 4 * len(kept) and {r.n for r in got} == {n} and {r.identity_error < 1e-12 for r in got} == {True}
    for c in range(1, 5):
        mine = {(r.vec_id, r.deviation): r for r in got if r.component == c}
        places = [(mine[i, int(((n * x - total) ** 2).sum())], (x - total / n) @ axes[:, -c] / np.sqrt(values[-c])) for i, x in kept]
        sign = np.sign(places[0][0].whitened * places[0][1])
        assert all(abs(r.whitened - sign * w) < 1e-9 and abs(r.explained - values[-c] / values.sum()) < 1e-12 for r, w in places)


def test_whitening_without_variance(spark):
    one = [(1, [1.0, 2.0], 0, "x", 1)] * 2
    line = [(i, [float(i), 2.0 * i], 0, "x", 1) for i in range(5)]
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    assert whitening.whiten(spark.createDataFrame(one, SCHEMA)).collect() == []
    assert {r.component for r in whitening.whiten(spark.createDataFrame(line, SCHEMA)).collect()} == {1}
    huge = [(i, [1e6 * i, 5.0], 0, "x", 1) for i in range(5)]
    assert {r.deviation is not None for r in whitening.whiten(spark.createDataFrame(huge, SCHEMA)).collect()} == {True}


TEXTS = ["One two  three, four.", "a", "", None, "éa1b\n\n中文 word", "has <S> inside", "x<", "<", "S>y z<P", "word " * 5000, "9" * 700]


def test_skip_list_finds_every_unit():
    for text in [t for t in TEXTS if t]:
        units = re.findall(r"(?s)[A-Za-z]+|[^A-Za-z]", text)
        lanes = fill_middle.UnitSkipList(fill_middle.unit_lengths(text))
        assert lanes.n_units == len(units)
        ends = np.cumsum([0, *map(len, units)])
        assert all(lanes.place(rank) == ends[rank] for rank in range(0, len(units) + 1, 1 + len(units) // 500))


def test_every_rearranged_text_can_be_restored(spark):
    rows = [(i, t, "x") for i in range(12) for t in TEXTS] + [(None, "null id", "x"), (0, TEXTS[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    got = fill_middle.fill_in_middle(docs).withColumn("back", fill_middle.restored_text(F.col("output"), F.col("form"))).collect()
    assert sorted((str(r.doc_id), r.back) for r in got) == sorted((str(i), t or "") for i, t, _ in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        if r.form == "plain":
            assert r.output == r.back and r.prefix_chars is None
        else:
            middle = r.back[r.prefix_chars:r.prefix_chars + r.middle_chars]
            assert r.output.endswith("<M>" + middle) and "<P>" + r.back[:r.prefix_chars] in r.output
    assert fill_middle.fill_in_middle(docs.limit(0)).collect() == []
