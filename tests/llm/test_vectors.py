"""Codebooks and whitening of vectors against plain versions. All vectors are made up for the tests."""

import numpy as np
import pytest

from closeflow.llm import codes, whitening
from closeflow.llm.matrices import finite

ODD = [(1, None), (2, []), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0])]


def table(spark, x, kind="long"):
    return spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], f"vec_id long, x array<{kind}>").repartition(3)


def plain_nearest(points, entries):
    far = ((points[:, None] - entries[None]) ** 2).sum(2)
    return far.argmin(1), far.min(1)


@pytest.mark.parametrize("entries", [1, 5, 64])
def test_masks_find_the_nearest_entry(entries):
    draw = np.random.default_rng(entries)
    points, book = draw.integers(-40, 40, (3000, 4)), draw.integers(-40, 40, (entries, 4))
    book[entries // 2] = book[0]  # a tie for every point near the first entry
    for radius in (1, 20, 500):
        for got, want in zip(codes.nearest(points, book, radius), plain_nearest(points, book), strict=True):
            assert (got == want).all()


def test_codebooks_follow_plain_rounds(spark):
    x = np.random.default_rng(3).integers(-300, 300, (700, 8))
    rows = table(spark, x)
    start = codes.first_codebooks(rows, "x", "vec_id", parts=4)
    assert (start == x[:64].reshape(64, 4, 2).transpose(1, 0, 2)).all()
    books = start.copy()
    for _ in range(2):
        for part in range(4):
            own = x[:, 2 * part : 2 * part + 2]
            index, _ = plain_nearest(own, books[part])
            for entry in set(index):
                books[part, entry] = own[index == entry].sum(0) // (index == entry).sum()
    assert (codes.learn(rows, "x", start) == books).all()
    got = {r.vec_id: (r.c.code, r.c.error) for r in rows.select("vec_id", codes.encode(rows["x"], books).alias("c")).collect()}
    found = [plain_nearest(x[:, 2 * part : 2 * part + 2], books[part]) for part in range(4)]
    for i in range(len(x)):
        assert got[i] == ("".join(f"{index[i]:02x}" for index, _ in found), sum(error[i] for _, error in found))
    with pytest.raises(ValueError):
        codes.first_codebooks(rows, "x", "vec_id", parts=3)


def test_whitened_components_are_eigenvectors(spark):
    draw = np.random.default_rng(5)
    x = np.floor(draw.normal(size=(900, 12)) @ np.diag(2.0 ** -np.arange(12)) @ draw.normal(size=(12, 12)) * 1e6).astype(int) + 10**9
    rows = table(spark, x)
    learnt = whitening.fit(rows, "x", most=7)
    centred = x - x.mean(0)
    covariance = centred.T @ centred / len(x)
    values = np.linalg.eigvalsh(covariance)[::-1][:7]
    assert learnt.rows == 900 and (learnt.sums == x.sum(0)).all() and np.allclose(learnt.eigenvalues, values, rtol=1e-9)
    assert np.allclose(covariance @ learnt.components, learnt.components * learnt.eigenvalues, rtol=0, atol=1e-9 * values[0])
    white = np.array([r[1] for r in sorted(rows.select("vec_id", whitening.whiten(rows["x"], learnt)).collect())])
    assert np.allclose(white.T @ white / len(x), np.eye(7), atol=1e-6) and whitening.identity_error(rows, "x", learnt) < 1e-6


def test_directions_without_variance_give_no_component(spark):
    x = np.random.default_rng(6).integers(0, 9, (50, 2))
    learnt = whitening.fit(table(spark, np.column_stack([x, x[:, 0] + x[:, 1], np.full(50, 3)])), "x")
    assert len(learnt.eigenvalues) == 2 and np.isclose(learnt.explained.sum(), 1)
    same = table(spark, np.full((4, 3), 7))
    assert len(whitening.fit(same, "x").eigenvalues) == 0 and whitening.identity_error(same, "x", whitening.fit(same, "x")) == 0


def test_odd_and_missing_vectors(spark):
    rows = spark.createDataFrame([*ODD, (6, [1.0, 2.0]), (6, [1.0, 2.0])], "vec_id long, x array<double>")
    assert [r.vec_id for r in rows.where(finite(rows["x"])).collect()] == [6, 6]
    none = rows.limit(0).selectExpr("vec_id", "cast(x as array<bigint>) x")
    books = codes.first_codebooks(none, "x", "vec_id", parts=2)
    assert codes.learn(none, "x", books).shape == (2, 0, 0) and none.select(codes.encode(none["x"], books)).count() == 0
    learnt = whitening.fit(none, "x")
    assert learnt.rows == 0 and none.select(whitening.whiten(none["x"], learnt)).collect() == []
