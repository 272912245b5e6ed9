import numpy as np
import pytest

from starloom.llm.vector_codes import Ball, encode_vectors, grow, whole_numbers

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, part string"


def frame(spark, vectors, labels=None):
    rows = [(i, v, labels[i] if labels else i % 3, "c", "p") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def by_brute_force(numbers, parts, entries, rounds):
    """Codes, errors and codebooks from comparing every part with every entry."""
    codes, error, books = [], 0, []
    for points in np.split(numbers, parts, axis=1):
        book = points[:entries].copy()
        for step in range(rounds + 1):
            gaps = ((points[:, None] - book[None]) ** 2).sum(axis=2)
            nearest = gaps.argmin(axis=1)
            for k in set(nearest) if step < rounds else ():
                book[k] = points[nearest == k].sum(axis=0) // (nearest == k).sum()
        codes.append(nearest)
        error = error + gaps.min(axis=1)
        books.append(book)
    return np.array(codes).T, error, books


@pytest.mark.parametrize("spread", [0.0, 0.02, 1.0])
def test_equals_brute_force(spark, spread):
    """Tight clusters, where whole balls have one entry; loose ones; and many equal vectors."""
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 16))
    vectors = (centres[draw.integers(0, 12, 1500)] + spread * draw.normal(size=(1500, 16))).astype(np.float32)
    vectors[100:400] = vectors[7]
    coded, books = encode_vectors(frame(spark, vectors.tolist()).repartition(3), parts=4, entries=20, rounds=3)
    codes, error, expected = by_brute_force(whole_numbers(vectors), 4, 20, 3)
    assert all((a == b).all() for a, b in zip(books.entries, expected, strict=True))
    got = {r.vec_id: (tuple(r.codes), r.error) for r in coded.collect()}
    assert got == {i: (tuple(codes[i].tolist()), error[i]) for i in range(1500)}


def test_tree_covers_its_points():
    points = np.random.default_rng(1).integers(-300, 300, (900, 4))
    root, rows = grow(points, np.arange(900))
    assert sorted(rows.tolist()) == list(range(900)) and root.halves

    def check(ball: Ball, start: int) -> None:
        own = points[rows[start : start + ball.count]]
        assert (own.sum(axis=0) == ball.total).all()
        assert np.sqrt(((own - own.mean(axis=0)) ** 2).sum(axis=1)).max() <= ball.radius + 1e-6
        for half in ball.halves:
            check(half, start)
            start += half.count

    check(root, 0)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    odd = [[1.0, 2.0], None, [nan, 0.0], [inf, 0.0], [None, 1.0], [], [1.0], [1e30, -1e30], [1.0, 2.0]]
    coded, books = encode_vectors(frame(spark, odd, labels=[None] * len(odd)), parts=2, entries=256, rounds=1)
    rows = {r.vec_id: r for r in coded.collect()}
    assert sorted(rows) == [0, 7, 8]
    assert all(r.error == 0 and r.label is None for r in rows.values())
    assert rows[0].codes == rows[8].codes == b"\x00\x00" and len(books.entries[0]) == 3
    none, books = encode_vectors(frame(spark, []))
    assert none.count() == 0 and books.text() == ""
