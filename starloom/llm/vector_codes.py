"""Short codes for vectors: product quantisation with codebooks fitted over metric trees.

Vectors become whole numbers and are cut into equal consecutive parts.  Each part
position has a codebook, fitted in rounds: every part goes to its nearest entry, and
every entry becomes the mean of its parts, rounded down.

The parts are compared with the entries ball by ball instead of one by one.  Each task
builds trees over blocks of vectors by the anchors hierarchy: anchors are chosen far
apart and each owns the points nearest to it; from this middle level, close balls are
merged upwards and large ones divided downwards.  A ball knows its radius, and the sum
and count of its points.  On the way down a tree, the list of entries that can be the
nearest for some point of a ball shrinks; when one is left it owns the whole ball, whose
sum and count are added at once.  All numbers are whole and below 2**53, so the result
equals that of comparing every part with every entry.

The trees are stored once and read in every round; only sums per entry are shuffled.

Vectors that are NULL or hold NULL or non-finite components are left out, and so are
those whose length differs from that of the vector with the smallest id.  Components
beyond +-2048 count as that.  Repeated rows are encoded as often as they occur.  With
fewer vectors than entries the codebooks are shorter; an empty table has no codes.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import stored

SCALE = 1024
LARGEST = 2048 * SCALE
#: Vectors in a tree, and points that a ball holds without being divided.
BLOCK = 4096
LEAF = 100
#: More than the rounding error of any distance.
SLACK = 1e-3


class Ball(NamedTuple):
    """A ball of points with cached statistics; its two smaller balls follow one another in the points' order."""

    count: int
    total: np.ndarray
    radius: float
    halves: tuple[Ball, ...]


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    scaled = np.floor(np.asarray(vectors, dtype=np.float64) * SCALE)
    return np.clip(scaled, -LARGEST, LARGEST).astype(np.int64)


# --- trees -------------------------------------------------------------------------

def grow(points: np.ndarray, rows: np.ndarray) -> tuple[Ball, np.ndarray]:
    """The ball of ``points[rows]``, and the rows in the order of its leaves."""
    ball = around(points, rows)
    if len(rows) <= LEAF or ball.radius <= SLACK:
        return ball, rows
    owner = nearest_anchors(points[rows].astype(np.float64))
    return merge(points, [grow(points, rows[owner == anchor]) for anchor in range(owner.max() + 1)])


def around(points: np.ndarray, rows: np.ndarray, *halves: Ball) -> Ball:
    own = points[rows]
    total = own.sum(axis=0)
    radius = np.sqrt(((own - total / len(rows)) ** 2).sum(axis=1).max())
    return Ball(len(rows), total, float(radius), halves)


def nearest_anchors(points: np.ndarray) -> np.ndarray:
    """For each point the number of its anchor; about as many anchors as each has points."""
    anchors = [0]
    owner = np.zeros(len(points), dtype=np.int64)
    gap = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    while len(anchors) ** 2 < len(points) and gap.max() > 0:
        new = int(gap.argmax())
        between = np.sqrt(((points[anchors] - points[new]) ** 2).sum(axis=1))
        # Points nearer to their anchor than half the way to the new one stay there.
        rivals = np.flatnonzero(gap > between[owner] / 2)
        to_new = np.sqrt(((points[rivals] - points[new]) ** 2).sum(axis=1))
        won = to_new < gap[rivals]
        owner[rivals[won]] = len(anchors)
        gap[rivals[won]] = to_new[won]
        anchors.append(new)
    return np.unique(owner, return_inverse=True)[1]


def merge(points: np.ndarray, grown: list[tuple[Ball, np.ndarray]]) -> tuple[Ball, np.ndarray]:
    """One ball over all, joining the two that fit the smallest ball first."""
    centres = np.array([ball.total / ball.count for ball, _ in grown])
    radii = np.array([ball.radius for ball, _ in grown])
    width = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(axis=2)) + radii[:, None] + radii
    np.fill_diagonal(width, np.inf)
    for _ in range(len(grown) - 1):
        a, b = divmod(int(width.argmin()), len(grown))
        (first, first_rows), (second, second_rows) = grown[a], grown[b]
        rows = np.concatenate([first_rows, second_rows])
        ball = around(points, rows, first, second)
        grown[a] = ball, rows
        centres[a], radii[a] = ball.total / ball.count, ball.radius
        width[b], width[:, b] = np.inf, np.inf
        alive = np.isfinite(width[a])
        fresh = np.sqrt(((centres - centres[a]) ** 2).sum(axis=1)) + radii + ball.radius
        width[a] = width[:, a] = np.where(alive, fresh, np.inf)
    return grown[a]


def nearest_entries(ball: Ball, points: np.ndarray, entries: np.ndarray, own: Callable, start: int = 0, candidates=None) -> None:
    """Call ``own(start, ball, entry)`` for balls with one nearest entry, else with an entry per point of a leaf."""
    candidates = np.arange(len(entries)) if candidates is None else candidates
    gaps = np.sqrt(((entries[candidates] - ball.total / ball.count) ** 2).sum(axis=1))
    candidates = candidates[gaps <= gaps.min() + 2 * ball.radius + SLACK]
    if len(candidates) == 1:
        own(start, ball, candidates[0])
    elif ball.halves:
        for half in ball.halves:
            nearest_entries(half, points, entries, own, start, candidates)
            start += half.count
    else:
        near = entries[candidates]
        inside = points[start : start + ball.count].astype(np.float64)
        # Squared distances less the point's own square; argmin takes the first of equals.
        own(start, ball, candidates[((near**2).sum(axis=1) - 2 * inside @ near.T).argmin(axis=1)])


# --- Spark jobs ----------------------------------------------------------------------

class Codebooks(NamedTuple):
    """For each part position the entries, one a row."""

    entries: list[np.ndarray]

    def text(self) -> str:
        """All components in order, in decimal, joined by commas."""
        return ",".join(str(x) for book in self.entries for x in book.ravel().tolist())


def encode_vectors(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4
) -> tuple[DataFrame, Codebooks]:
    """(vec_id, label, codes, error) of every usable row of ``vectors`` (vec_id, embedding, label), and the codebooks.

    ``codes`` holds a byte per part, ``error`` the squared distance from the vector to its entries.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code is a byte: entries must be 1 to 256")
    usable = vectors.where(
        (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    ).select("vec_id", "label", "embedding")
    first = smallest_ids(usable, entries)
    length = len(first[0]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    usable = usable.where(F.size("embedding") == length)
    if any(len(vector) != length for vector in first):
        first = smallest_ids(usable, entries)
    books = Codebooks(np.split(whole_numbers(np.reshape(first, (-1, length))), parts, axis=1))
    blocks = stored(plant(usable, parts), "vector-trees")
    for _ in range(rounds):
        books = refit(blocks, books)
    return encode(blocks, books, vectors), books


def smallest_ids(usable: DataFrame, n: int) -> list[list[float]]:
    return [r.embedding for r in usable.orderBy("vec_id", "embedding").limit(n).collect()]


def plant(usable: DataFrame, parts: int) -> DataFrame:
    """Blocks of vectors with a tree for each part position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(at, BLOCK)
                numbers = whole_numbers(batch["embedding"].flatten().to_numpy().reshape(batch.num_rows, -1))
                grown = []
                for points in np.split(numbers, parts, axis=1):
                    ball, rows = grow(points, np.arange(len(points)))
                    smallest = np.int16 if abs(points).max(initial=0) < 2**15 else np.int32
                    grown.append((ball, rows.astype(np.int16), points[rows].astype(smallest)))
                as_list = lambda column: pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column)
                yield pa.RecordBatch.from_arrays(
                    [as_list(batch["vec_id"]), as_list(batch["label"]), pa.array([pickle.dumps(grown)])],
                    ["vec_id", "label", "trees"],
                )

    types = dict(usable.dtypes)
    return usable.mapInArrow(run, f"vec_id array<{types['vec_id']}>, label array<{types['label']}>, trees binary")


def refit(blocks: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry replaced by the mean of the parts nearest to it; an entry without parts stays."""
    width = books.entries[0].shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(len(book), dtype=np.int64) for book in books.entries]
        totals = [np.zeros(book.shape, dtype=np.int64) for book in books.entries]
        for batch in batches:
            for trees in batch["trees"]:
                for part, (ball, _, points) in enumerate(pickle.loads(trees.as_py())):

                    def add(start: int, inner: Ball, entry) -> None:
                        if np.ndim(entry):
                            np.add.at(counts[part], entry, 1)
                            np.add.at(totals[part], entry, points[start : start + inner.count])
                        else:
                            counts[part][entry] += inner.count
                            totals[part][entry] += inner.total

                    nearest_entries(ball, points, books.entries[part].astype(np.float64), add)
        for part, n in enumerate(counts):
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict(
                {
                    "part": pa.array(np.full(len(used), part), pa.int32()),
                    "entry": pa.array(used, pa.int32()),
                    "n": pa.array(n[used]),
                    "total": pa.array(list(totals[part][used]), pa.list_(pa.int64())),
                }
            )

    sums = blocks.select("trees").mapInArrow(run, "part int, entry int, n long, total array<long>")
    found = sums.groupBy("part", "entry").agg(F.sum("n"), *(F.sum(F.get("total", F.lit(i))) for i in range(width)))
    entries = [book.copy() for book in books.entries]
    for part, entry, n, *total in found.collect():  # one row per codebook entry
        entries[part][entry] = np.array(total) // n
    return Codebooks(entries)


def encode(blocks: DataFrame, books: Codebooks, vectors: DataFrame) -> DataFrame:
    """The codes of all vectors in the blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, labels = (batch[c].slice(i, 1).flatten() for c in ("vec_id", "label"))
                codes = np.zeros((len(ids), len(books.entries)), dtype=np.uint8)
                error = np.zeros(len(ids), dtype=np.int64)
                for part, (ball, rows, points) in enumerate(pickle.loads(batch["trees"][i].as_py())):
                    book = books.entries[part]
                    found = np.zeros(len(ids), dtype=np.int64)

                    def keep(start: int, inner: Ball, entry) -> None:
                        found[start : start + inner.count] = entry

                    nearest_entries(ball, points, book.astype(np.float64), keep)
                    codes[rows, part] = found
                    error[rows] += ((points - book[found]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [ids, labels, pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(error)],
                    ["vec_id", "label", "codes", "error"],
                )

    types = dict(vectors.dtypes)
    return blocks.mapInArrow(run, f"vec_id {types['vec_id']}, label {types['label']}, codes binary, error long")
