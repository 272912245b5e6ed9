"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints.

A fingerprint has 64 bits; each is set when more than half of the document's
word shingles, repeats included, have it set in their XXH64 hash.  Documents
are linked when their fingerprints differ in ``max_distance`` bits or fewer,
and a group is all that can be reached over links.

Links are found by pigeonring filtering.  The bits are cut into
``max_distance + 1`` segments arranged in a ring.  If two fingerprints are
close enough, the differences counted along the ring from some segment stay
within a proportional budget all the way round: none in the first segment, one
at most in the first two, and so on.  So the first segment is equal, and so is
at least one half of the second.  Fingerprints are brought together by those
bits, the remaining budgets prune the candidates, and the full distance decides.

Documents with equal fingerprints are one node of the search, however many they
are.  A bucket gives the links of a spanning forest instead of all its pairs,
so a large group of near copies costs no more than its members.

A text without words, NULL included, has the fingerprint zero, which links like
any other.  Rows without a doc_id get a fingerprint and a group like others but
never name a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import stored, text_bytes
from starloom.llm.components import connected_components

HASH_SEED = 42
#: Shingle hashes whose bits are counted at once.
CHUNK = 1 << 14
#: Buckets up to this size are compared by position, all at once; larger ones each on their own.
SMALL_BUCKET = 16


def simhash(text: str | Column = "text", shingle_words: int = 3) -> Column:
    """The 64-bit fingerprint of a text as a signed long."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return fingerprints(text_bytes(text))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
    n = len(hashes) // 8
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 8 * CHUNK):
        part = np.frombuffer(hashes, np.uint8, min(8 * CHUNK, len(hashes) - start), start)
        ones += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """(doc_id, text_hash, fingerprint, component, component_id) for each row of ``docs`` (doc_id, text).

    ``component`` is the smallest fingerprint of the row's group and
    ``component_id`` the smallest doc_id; ``text_hash`` tells apart different
    texts that carry the same doc_id.
    """
    prints = stored(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), simhash("text", shingle_words).alias("fingerprint")),
        "simhash",
    )
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "simhash-classes")
    groups = connected_components(fingerprint_links(classes.select("fingerprint"), max_distance))
    members = classes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("component")
    )
    names = members.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = members.join(names, "component").select("fingerprint", "component", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with one document of each group, that of the smallest doc_id."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    stays = groups.groupBy("component").agg(F.min(rank).alias("first")).select("first.doc_id", "first.text_hash")
    keyed = docs.select(F.xxhash64("doc_id", F.xxhash64("text")).alias("key"), F.struct("*").alias("doc"))
    kept = keyed.join(stays.select(F.xxhash64("doc_id", "text_hash").alias("key")), "key", "left_semi")
    # Rows repeated exactly share a key; one of them stays.
    return kept.dropDuplicates(["key"]).select("doc.*")


def fingerprint_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct ``prints`` (fingerprint) within ``max_distance`` of each other."""
    equal_bits, chains = ring_probes(max_distance)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3
        for batch in batches:
            held = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns, strict=True)]
            starts = _bucket_starts(*held[:2])
            whole = starts[-1] if len(starts) else 0  # the last bucket may go on in the next batch
            yield _bucket_links(*(h[:whole] for h in held), chains)
            held = [h[whole:] for h in held]
        yield _bucket_links(*held, chains)

    bits = F.array(*(F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in equal_bits))
    probes = prints.select("fingerprint", F.posexplode(bits).alias("probe", "bits"))
    return (
        probes.select(F.col("probe").cast("long"), "bits", "fingerprint")
        .repartition("probe", "bits")
        .sortWithinPartitions("probe", "bits")
        .mapInArrow(link, "a long, b long")
    )


def ring_probes(max_distance: int) -> tuple[list[int], list[list[tuple[int, int]]]]:
    """Per probe, the bits that must be equal (as a signed long) and the ring's budgets.

    A budget is a mask over the first segments of the chain and the number of
    bits that may differ there; the last one is the full distance.
    """
    n = max_distance + 1
    edges = [64 * i // n for i in range(n + 1)]

    def mask(low: int, high: int) -> int:
        return (1 << high) - (1 << low)

    segments = [mask(*edge) for edge in zip(edges, edges[1:], strict=False)]
    equal_bits, chains = [], []
    for first in range(n):
        chain = [segments[(first + i) % n] for i in range(n)]
        budgets = [(sum(chain[: i + 1]), (i + 1) * max_distance // n) for i in range(1, n)]
        second = (first + 1) % n
        middle = (edges[second] + edges[second + 1]) // 2
        halves = [mask(edges[second], middle), mask(middle, edges[second + 1])] if n > 1 else [0]
        for half in halves:
            equal = chain[0] | half
            equal_bits.append(equal - (1 << 64) if equal >> 63 else equal)
            chains.append(budgets)
    return equal_bits, chains


def _bucket_starts(probe: np.ndarray, bits: np.ndarray) -> np.ndarray:
    if not len(probe):
        return np.empty(0, np.int64)
    new = (probe[1:] != probe[:-1]) | (bits[1:] != bits[:-1])
    return np.concatenate([[0], np.flatnonzero(new) + 1])


def _bucket_links(probe: np.ndarray, bits: np.ndarray, prints: np.ndarray, chains: list) -> pa.RecordBatch:
    """Links that connect the close fingerprints of each bucket."""
    starts = _bucket_starts(probe, bits)
    sizes = np.diff(np.append(starts, len(probe)))
    values = prints.view(np.uint64)
    left, right = [], []
    bucket_end = np.repeat(starts + sizes, sizes)
    small = np.repeat(sizes <= SMALL_BUCKET, sizes)
    for step in range(1, SMALL_BUCKET):
        at = np.flatnonzero(small & (np.arange(len(probe)) + step < bucket_end))
        if not len(at):
            break
        for kind in np.unique(probe[at]):
            i = at[probe[at] == kind]
            i = i[_close(values[i] ^ values[i + step], chains[kind])]
            left.append(prints[i])
            right.append(prints[i + step])
    for start, size in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET], strict=True):
        # Each fingerprint reached is compared with those not reached yet.
        waiting = values[start : start + size]
        reached: list[np.uint64] = []
        while len(waiting):
            if not reached:
                reached, waiting = [waiting[0]], waiting[1:]
            one = reached.pop()
            near = _close(waiting ^ one, chains[probe[start]])
            if near.any():
                found = waiting[near]
                waiting = waiting[~near]
                reached.extend(found)
                left.append(np.full(len(found), one).view(np.int64))
                right.append(found.view(np.int64))
    columns = [pa.array(np.concatenate([np.empty(0, np.int64), *side])) for side in (left, right)]
    return pa.RecordBatch.from_arrays(columns, ["a", "b"])


def _close(difference: np.ndarray, budgets: list[tuple[int, int]]) -> np.ndarray:
    """Whether each XOR of two fingerprints keeps within all budgets of its chain."""
    close = np.ones(len(difference), bool)
    for mask, most in budgets:
        close &= np.bitwise_count(difference & np.uint64(mask)) <= most
    return close
