"""Removal of word sequences that occur more than once in the corpus.

Every window of ``repeat_words`` consecutive words that also starts anywhere else,
in the same document or another, is a repeat, and all words that a repeat covers
are removed from all of its places.

Repeats are found from fixed-block anchors.  Each document is cut into blocks of
half a window, so that every window holds a whole block.  The blocks are indexed,
and the rolling windows of all documents, of a block's length, probe the index.
Around each hit the match is extended to full windows, which are compared in turn;
overlapping repeats add up to the longest ones.

Documents are dealt by hash into batches of about ``BATCH_BYTES`` of text.  A batch
sends each different window hash once, packed per part of the index, so a common
passage weighs no more than the number of batches.  Each part answers every batch
with those of its hashes that are repeated.  The numbers of batches and parts grow
with the corpus; what a task holds does not.

NULL and empty texts have no words.  Repeated rows are repeats of each other.
"""

from __future__ import annotations

from itertools import chain, compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import text_bytes

BATCH_BYTES = 8 << 20
#: Text whose window hashes one part of an index compares.
PART_BYTES = 12 << 20

#: Low bits of a packed hash: it occurs more than once in the batch; it is a block.
MANY, BLOCK, FLAG_BITS = 1, 2, 2

KEYS_FIELDS = {"part": pa.int64(), "batch": pa.int64(), "keys": pa.binary()}
KEYS_SCHEMA = "part long, batch long, keys binary"


def drop_repeated_passages(docs: DataFrame, repeat_words: int = 35) -> DataFrame:
    """(doc_id, n_words, n_removed, text) per row of ``docs`` (doc_id, text); ``text`` has the words kept."""
    block_words = (repeat_words + 1) // 2
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches, parts = (max(1, -(-size // most)) for most in (BATCH_BYTES, PART_BYTES))

    def probe(docs: pa.Table) -> pa.Table:
        words = Words(docs["text"])
        windows, starts = words.windows(block_words)
        flags = np.where(words.place[starts] % block_words == 0, BLOCK, 0)
        return _packed(docs, windows, flags, parts)

    def extend(docs: pa.Table, anchors: pa.Table) -> pa.Table:
        words = Words(docs["text"])
        blocks, starts = words.windows(block_words)
        hit = np.zeros(len(words.hashes) + 1, np.int32)
        hit[starts + 1] = _among(blocks, anchors)
        hits_before = np.cumsum(hit)
        windows, starts = words.windows(repeat_words)
        near = hits_before[starts + repeat_words - block_words + 1] > hits_before[starts]
        return _packed(docs, windows[near], np.full(near.sum(), BLOCK), parts)

    def remove(docs: pa.Table, repeats: pa.Table) -> pa.Table:
        words = Words(docs["text"])
        windows, starts = words.windows(repeat_words)
        starts = starts[_among(windows, repeats)]
        edges = np.zeros(len(words.hashes) + 1, np.int32)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + repeat_words, -1)
        kept = np.cumsum(edges[:-1]) == 0
        bounds = np.concatenate([[0], np.cumsum(words.lengths)])
        texts, removed = [], []
        for text, low, high in zip(words.texts, bounds, bounds[1:], strict=False):
            stays = kept[low:high]
            removed.append(len(stays) - int(stays.sum()))
            texts.append(b" ".join(compress(text, stays.tolist()) if removed[-1] else text))
        columns = [docs["doc_id"], pa.array(words.lengths), pa.array(removed, pa.int64()), pa.array(texts, pa.binary())]
        return pa.table(columns, ["doc_id", "n_words", "n_removed", "text"])

    # Dealt once: the three steps below read the same shuffled texts.
    dealt = docs.select(
        F.col("doc_id").cast("long"),
        text_bytes().alias("text"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(batches)).alias("batch"),
    )
    anchors = dealt.groupBy("batch").applyInArrow(probe, KEYS_SCHEMA).groupBy("part").applyInArrow(_repeated, KEYS_SCHEMA)
    windows = dealt.groupBy("batch").cogroup(anchors.groupBy("batch")).applyInArrow(extend, KEYS_SCHEMA)
    repeats = windows.groupBy("part").applyInArrow(_repeated, KEYS_SCHEMA)
    kept = (
        dealt.groupBy("batch")
        .cogroup(repeats.groupBy("batch"))
        .applyInArrow(remove, "doc_id long, n_words long, n_removed long, text binary")
    )
    return kept.withColumn("text", F.col("text").cast("string"))


class Words:
    """The words of a batch's texts, one text after another, and their hashes."""

    def __init__(self, texts: pa.ChunkedArray):
        self.texts = [text.as_py().split() for text in texts]
        self.lengths = np.array([len(words) for words in self.texts], np.int64)
        hashes = b"".join(map(xxhash.xxh64_digest, chain.from_iterable(self.texts)))
        self.hashes = np.frombuffer(hashes, np.uint64)
        ends = np.cumsum(self.lengths)
        self.place = np.arange(len(self.hashes)) - np.repeat(ends - self.lengths, self.lengths)
        self.left = np.repeat(ends, self.lengths) - np.arange(len(self.hashes))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every window of ``size`` words within one text, and where it starts."""
        starts = np.flatnonzero(self.left >= size)
        return (rolling_hashes(self.hashes, size)[starts] if len(starts) else np.empty(0, np.uint64)), starts


def rolling_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every ``size`` consecutive values, put together from spans of powers of two."""
    n = len(hashes) - size + 1
    span, width, done, result = hashes, 1, 0, None
    while True:
        if size & width:
            part = span[done : done + n]
            result = part if result is None else _mixed(result, part)
            done += width
        if done == size:
            return result
        span = _mixed(span[:-width], span[width:])
        width *= 2


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * np.uint64(0x9E3779B97F4A7C15)
    x += b
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def _packed(docs: pa.Table, hashes: np.ndarray, flags: np.ndarray, parts: int) -> pa.Table:
    """A batch's different hashes with their flags, sorted, one row per part of the index."""
    keys = _merged(hashes >> np.uint64(FLAG_BITS) << np.uint64(FLAG_BITS) | flags.astype(np.uint64))
    least = np.array([(part << 64) // parts for part in range(parts)], np.uint64)  # parts are equal ranges
    bounds = np.append(np.searchsorted(keys, least), len(keys))
    filled = np.flatnonzero(np.diff(bounds)).tolist()
    batch = docs["batch"][0].as_py() if filled else 0
    return _keys_table(filled, [batch] * len(filled), [_to_bytes(keys[bounds[i] : bounds[i + 1]]) for i in filled])


def _merged(keys: np.ndarray) -> np.ndarray:
    """Packed hashes sorted, each once, with the flags of all its copies."""
    keys = np.sort(keys)
    values = keys >> np.uint64(FLAG_BITS)
    first = np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), bool), values[1:] != values[:-1]]))
    if not len(first):
        return keys
    many = np.diff(np.append(first, len(keys))) > 1
    return np.bitwise_or.reduceat(keys, first) | np.where(many, MANY, 0).astype(np.uint64)


def _repeated(part: pa.Table) -> pa.Table:
    """For each batch, those of its hashes that are a block somewhere and occur at two places or more."""
    keys = [_from_bytes(data) for data in part["keys"].to_pylist()]
    together = _merged(np.concatenate(keys))
    both = np.uint64(MANY | BLOCK)
    repeated = together[together & both == both] >> np.uint64(FLAG_BITS)
    found = [_to_bytes(own[_in_sorted(repeated, own >> np.uint64(FLAG_BITS))]) for own in keys]
    return _keys_table(part["part"], part["batch"], found)


def _among(hashes: np.ndarray, replies: pa.Table) -> np.ndarray:
    """Whether each hash is one of those that the index found repeated."""
    found = [_from_bytes(data) for data in replies.sort_by("part")["keys"].to_pylist()]
    if not found:
        return np.zeros(len(hashes), bool)
    # Parts are ranges, so together they are in order.
    return _in_sorted(np.concatenate(found) >> np.uint64(FLAG_BITS), hashes >> np.uint64(FLAG_BITS))


def _to_bytes(keys: np.ndarray) -> bytes:
    """All first bytes, then all second ones, and so on: the high bytes of sorted keys compress well."""
    return keys.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_bytes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def _in_sorted(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(wanted), bool)
    return known[np.minimum(np.searchsorted(known, wanted), len(known) - 1)] == wanted


def _keys_table(parts, batches, keys: list[bytes]) -> pa.Table:
    return pa.table({"part": parts, "batch": batches, "keys": keys}, pa.schema(KEYS_FIELDS))
