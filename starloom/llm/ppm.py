"""Scores texts with a language model built by prediction by partial matching.

A text is its lower-cased words joined by one space and closed by a line feed.
Each byte is predicted from the ``ORDER`` bytes before it.  If the context never
led to that byte, the model escapes to the context that is one byte shorter, and
so on down to all bytes being equally likely.  A shorter context leaves out the
bytes that the longer one already offered (symbol exclusion), so that the
probabilities of all texts add up to one.  Every byte that a context has led to
gives half an occurrence to the escape, so contexts that led to many different
bytes escape more often.  A text's score is the decimal
logarithm of its probability, that is its code length with the sign changed.

All contexts are counted over all training texts, and all of them take part in
every score, so the trie grows with the corpus.  It is dealt out by the last
``SHARED`` bytes of a context: contexts and the shorter ones they escape to lie
together, and only contexts shorter than that, of which there is a limited number,
are sent to all tasks.  Byte sequences that make up at least one in ``NODES`` of all
bytes have their probabilities sent to the tasks that score; all others are looked
up by a join.  The word counts of the baseline are split in the same way.

NULL and empty texts consist of the closing line feed only.  Repeated rows are
counted and scored as often as they occur.  Without training texts all bytes are
equally likely.  The model needs text: learnt from 1,000 documents it rates unseen texts
below what word frequencies give them, learnt from 10,000 above.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import stored, text_bytes

ORDER = 5
#: Contexts with fewer bytes than this are known to all tasks.
SHARED = 3
NODES = 1 << 22
#: Distinct byte sequences whose probabilities a task computes at once, about.
GRAMS_PER_GROUP = 1 << 17
END = b"\n"
#: Text that a task counts, and scores, at once.
COUNT_BYTES, SCORE_BYTES = 4 << 20, 1 << 20
#: Size of the table by hash in which a task finds most probabilities: two to this power.
TABLE_BITS = 21


@dataclass(frozen=True)
class Level:
    """The trie's nodes of one context length: contexts with their totals, and the bytes that followed."""

    contexts: np.ndarray
    offered: np.ndarray  # occurrences of the bytes that followed
    kinds: np.ndarray  # different bytes among them
    below: np.ndarray  # occurrences of the same bytes after the next shorter context
    pairs: np.ndarray  # context and byte
    counts: np.ndarray


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) per row of ``docs`` (doc_id, text).

    ``base_score`` is the add-one score of the text's words by their frequency in
    ``training`` (text), each text closed by one end token.
    """
    counts = stored(
        training.select(text_bytes().alias("text"))
        .mapInArrow(_count, "kind int, key long, n long")
        .groupBy("kind", "key")
        .agg(F.sum("n").alias("n")),
        "language-counts",
    )
    words = counts.where("kind = 1").select("key", "n")
    tokens, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    often = words.where(F.col("n") * NODES >= tokens)
    frequent = often.toArrow().sort_by("key")
    keys, known = frequent["key"].to_numpy(), frequent["n"].to_numpy()
    grams = counts.where("kind = 0").select("key", "n")
    total = grams.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    shared = fit_levels(grams, SHARED)
    likely = gram_probabilities(grams, grams.where(F.col("n") * NODES >= total).select("key"), shared).toArrow().sort_by("key")
    likely_grams, likely_values = likely["key"].to_numpy(), likely["value"].to_numpy()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Likely(likely_grams, likely_values)
        for ids, texts in _chunks(batches, SCORE_BYTES):
            yield _score(ids, texts, model, keys, known)

    scored = stored(
        docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
        .mapInArrow(
            score,
            "doc_id long, n_tokens long, n_known long, base double, score double, others array<long>, rare array<long>",
        )
        .withColumn("row", F.monotonically_increasing_id()),
        "language-scores",
    )
    others = (
        scored.select("row", F.explode("others").alias("key"))
        .join(words.where(F.col("n") * NODES < tokens), "key")
        .groupBy("row")
        .agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_base"))
    )
    rare = scored.select("row", F.explode("rare").alias("key"))
    wanted = stored(rare.select("key").distinct(), "rare-sequences")
    rare_scores = (
        rare.join(stored(gram_probabilities(grams, wanted, shared), "rare-probabilities"), "key")
        .groupBy("row")
        .agg(F.sum("value").alias("more_score"))
    )
    return scored.join(others, "row", "left").join(rare_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (
            F.col("base")
            + F.coalesce("more_base", F.lit(0.0))
            - F.col("n_tokens") * math.log10(tokens + vocabulary + 1)
        ).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )


def _chunks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[list, list[list[bytes]]]]:
    """Ids and words of some rows at a time, about ``most`` bytes of text."""
    ids, texts, size = [], [], 0
    for batch in batches:
        id_column = batch.column(0).to_pylist() if batch.num_columns > 1 else [None] * batch.num_rows
        for id_, text in zip(id_column, batch.column(batch.num_columns - 1), strict=True):
            text = text.as_py()
            ids.append(id_)
            texts.append(text.lower().split())
            size += len(text)
            if size >= most:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _word_keys(texts: list[list[bytes]]) -> np.ndarray:
    """The hash of each word and of each text's end."""
    hashes = b"".join([b"".join(map(xxhash.xxh64_digest, [*words, END])) for words in texts])
    return np.frombuffer(hashes, ">i8").astype(np.int64)


def _grams(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ORDER bytes before it, the byte itself lowest; and the number of bytes per text."""
    parts = [b" ".join(words) + END for words in texts]
    joined = np.frombuffer(b"".join([END * ORDER + part for part in parts]), np.uint8)
    lengths = np.array([len(part) for part in parts])
    grams = np.zeros(len(joined) - ORDER, np.int64)
    for back in range(ORDER + 1):
        grams |= joined[ORDER - back : len(joined) - back].astype(np.int64) << (8 * back)
    # Leave out the bytes that only stand before a text.
    starts = np.cumsum(lengths + ORDER) - (lengths + ORDER)
    kept = np.ones(len(grams), bool)
    for i in range(ORDER):
        kept[starts[1:] - ORDER + i] = False
    return grams[kept], lengths


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in _chunks(batches, COUNT_BYTES):
        for kind, keys in enumerate((_grams(texts)[0], _word_keys(texts))):
            keys, n = np.unique(keys, return_counts=True)
            kinds = pa.array(np.full(len(keys), kind, np.int32))
            yield pa.RecordBatch.from_arrays([kinds, pa.array(keys), pa.array(n)], ["kind", "key", "n"])


def gram_probabilities(grams: DataFrame, wanted: DataFrame, shared: list[Level]) -> DataFrame:
    """(key, value): the decimal logarithm of the probability of each wanted sequence's last byte.

    ``grams`` has the counts (key, n) of all byte sequences, ``wanted`` distinct keys,
    and ``shared`` the levels of the contexts shorter than ``SHARED``.
    """
    groups = -(-(grams.count() + wanted.count()) // GRAMS_PER_GROUP) or 1
    ending = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * SHARED) - 1).cast("long"))

    def compute(group: pa.Table) -> pa.Table:
        keys, n = group["key"].to_numpy(), group["n"].to_numpy()
        counted, levels = n > 0, list(shared)
        if counted.any():
            for order in range(SHARED, ORDER + 1):
                levels.append(_level(order, keys[counted], n[counted], levels[-1]))
        asked = keys[~counted]
        return pa.table({"key": asked, "value": log_probabilities(asked, levels)})

    return (
        grams.unionByName(wanted.select("key", F.lit(0).cast("long").alias("n")))
        .groupBy(F.pmod(F.xxhash64(ending), F.lit(groups)).alias("part"))
        .applyInArrow(compute, "key long, value double")
    )


def fit_levels(grams: DataFrame, number: int = ORDER + 1) -> list[Level]:
    """The trie's first levels, shortest context first, from the counts (key, n) of all byte sequences."""
    masks = F.array(*(F.lit(_mask(order)).cast("long") for order in range(number)))
    nodes = (
        grams.select("n", "key", F.posexplode(masks).alias("order", "mask"))
        .groupBy("order", F.col("key").bitwiseAND(F.col("mask")).alias("pair"))
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    orders, pairs, counts = (nodes[c].to_numpy() for c in ("order", "pair", "n"))
    levels: list[Level] = []
    for order in range(number if len(orders) else 0):
        levels.append(_level(order, pairs[orders == order], counts[orders == order], levels[-1] if levels else None))
    return levels


def _mask(order: int) -> int:
    """The bits of a byte and the ``order`` bytes before it."""
    return (1 << 8 * (order + 1)) - 1


def _level(order: int, grams: np.ndarray, n: np.ndarray, shorter: Level | None) -> Level:
    """The level of contexts of ``order`` bytes, from byte sequences with their counts and the level before it."""
    pairs = grams & _mask(order)
    sorted_ = np.argsort(pairs)
    pairs, first = np.unique(pairs[sorted_], return_index=True)
    counts = np.add.reduceat(n[sorted_], first)
    contexts, first, kinds = np.unique(pairs >> 8, return_index=True, return_counts=True)
    if shorter is None:
        below = np.zeros(1, np.int64)
    else:
        below = np.add.reduceat(_find(shorter.pairs, shorter.counts, pairs & _mask(order - 1)), first)
    return Level(contexts, np.add.reduceat(counts, first), kinds, below, pairs, counts)


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, 0 if it isn't there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def log_probabilities(grams: np.ndarray, levels: list[Level]) -> np.ndarray:
    """The decimal logarithm of the probability of each gram's last byte after the others."""
    result = np.zeros(len(grams))
    open_ = np.arange(len(grams))
    out_count = np.zeros(len(grams), np.int64)  # occurrences and kinds of the bytes excluded so far
    out_kinds = np.zeros(len(grams), np.int64)
    for order in reversed(range(len(levels))):
        level = levels[order]
        pairs = grams[open_] & ((1 << 8 * (order + 1)) - 1)
        at = np.minimum(np.searchsorted(level.contexts, pairs >> 8), len(level.contexts) - 1)
        known = level.contexts[at] == pairs >> 8
        count = _find(level.pairs, level.counts, pairs)
        escape = (level.kinds[at] - out_kinds[open_]) / 2
        total = level.offered[at] - out_count[open_]
        share = np.where(count > 0, count - 0.5, escape)
        # Where all bytes of the context are excluded already, the escape is certain.
        sure = ~known | (total == 0)
        result[open_] += np.log10(np.where(sure, 1, share) / np.where(sure, 1, total))
        out_count[open_] = np.where(known, level.below[at], out_count[open_])
        out_kinds[open_] = np.where(known, level.kinds[at], out_kinds[open_])
        open_ = open_[count == 0]
    result[open_] -= np.log10(np.maximum(256 - out_kinds[open_], 1))
    return result


class Likely:
    """The probabilities of frequent byte sequences, found by hash or else by search."""

    def __init__(self, grams: np.ndarray, values: np.ndarray):
        self.sorted_grams, self.sorted_values = grams, values
        self.grams = np.full(1 << TABLE_BITS, -1, np.int64)
        self.values = np.zeros(1 << TABLE_BITS)
        # Of several that share a slot, the first keeps it.
        slots, kept = np.unique(self._slots(grams), return_index=True)
        self.grams[slots], self.values[slots] = grams[kept], values[kept]

    @staticmethod
    def _slots(grams: np.ndarray) -> np.ndarray:
        return (grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TABLE_BITS)).view(np.int64)

    def log_probabilities(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each gram's value, 0 where it isn't known, and the places of those."""
        slots = self._slots(grams)
        result = self.values[slots]
        missed = np.flatnonzero(self.grams[slots] != grams)
        result[missed] = _find(self.sorted_grams, self.sorted_values, grams[missed])
        # No known value is 0, as half an occurrence always goes to the escape.
        return result, missed[result[missed] == 0]


def _score(ids: list, texts: list[list[bytes]], model: Likely, keys: np.ndarray, known: np.ndarray) -> pa.RecordBatch:
    grams, lengths = _grams(texts)
    starts = np.cumsum(lengths) - lengths
    values, rare = model.log_probabilities(grams)
    scores = np.add.reduceat(values, starts)
    rare_ends = np.searchsorted(rare, np.concatenate([[0], np.cumsum(lengths)]))

    n_tokens = np.array([len(words) + 1 for words in texts])
    starts = np.cumsum(n_tokens) - n_tokens
    word_keys = _word_keys(texts)
    distinct, which = np.unique(word_keys, return_inverse=True)
    counts = _find(keys, known, distinct)[which]
    other = counts == 0
    ends = np.concatenate([[0], np.cumsum(np.add.reduceat(other.astype(np.int64), starts))])
    columns = [
        pa.array(ids, pa.int64()),
        pa.array(n_tokens, pa.int64()),
        pa.array(np.add.reduceat((~other).astype(np.int64), starts)),
        pa.array(np.add.reduceat(np.log10(counts + 1), starts)),
        pa.array(scores),
        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(word_keys[other])),
        pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), pa.array(grams[rare])),
    ]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "base", "score", "others", "rare"])
