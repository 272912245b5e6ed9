import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from starloom.llm import substring_dedup
from starloom.llm.components import connected_components
from starloom.llm.line_dedup import drop_repeated_lines
from starloom.llm.simhash import drop_near_duplicates, near_duplicate_groups
from starloom.llm.substring_dedup import drop_repeated_passages
from tests.llm.corpora import ODD, frame, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


# --- lines -----------------------------------------------------------------------

def lines_left(docs: dict, min_chars: int) -> dict:
    """Every run of lines that is long enough, compared with all earlier ones."""
    seen, left = set(), {}
    for doc_id in sorted(docs):
        lines = docs[doc_id].split("\n")
        full = [(i, line.strip(" ")) for i, line in enumerate(lines) if line.strip(" ")]
        deleted = set()
        for a in range(len(full)):
            for b in range(a, len(full)):
                run = tuple(line for _, line in full[a : b + 1])
                if sum(map(len, run)) >= min_chars:
                    if run in seen:
                        deleted |= {i for i, _ in full[a : b + 1]}
                    seen.add(run)
        left[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in deleted)
    return left


@pytest.mark.parametrize("min_chars", [1, 25, 60])
def test_lines_of_repeated_runs_go(spark, min_chars):
    draw = random.Random(min_chars)
    lines = ["x" * n + str(k) for n in (3, 10, 25, 40, 70) for k in range(3)] + ["", " "]
    docs = {i: "\n".join(draw.choice(lines) for _ in range(draw.randint(1, 9))) for i in range(80)}
    got = {r.doc_id: r.text for r in drop_repeated_lines(frame(spark, docs.items()), min_chars).collect()}
    assert got == lines_left(docs, min_chars)


def test_short_lines_go_between_others(spark):
    docs = {i: f"{prose(i, 12)}\nRead more news here\n{prose(50 + i, 12)}\nNext page" for i in range(3)}
    got = {r.doc_id: r.text for r in drop_repeated_lines(frame(spark, docs.items())).collect()}
    assert got == {i: t.replace("\nRead more news here", "") if i else t for i, t in docs.items()}


def test_lines_of_odd_rows(spark):
    docs = frame(spark, ODD)
    cleaned = drop_repeated_lines(docs)
    assert cleaned.columns == docs.columns
    assert Counter(cleaned.collect()) == Counter(docs.collect())
    assert drop_repeated_lines(docs.limit(0)).count() == 0


# --- passages --------------------------------------------------------------------

def passages_left(docs: list, size: int) -> list:
    texts = [(i, WORD.findall(t or "")) for i, t in docs]
    windows = Counter(tuple(w[k : k + size]) for _, w in texts for k in range(len(w) - size + 1))
    out = []
    for i, words in texts:
        covered = {k + j for k in range(len(words) - size + 1) if windows[tuple(words[k : k + size])] > 1 for j in range(size)}
        out.append((i, len(words), len(covered), " ".join(w for k, w in enumerate(words) if k not in covered)))
    return out


@pytest.mark.parametrize("size", [2, 7, 35])
@pytest.mark.parametrize("small_batches", [False, True])
def test_words_of_repeated_passages_go(spark, monkeypatch, size, small_batches):
    if small_batches:
        monkeypatch.setattr(substring_dedup, "BATCH_BYTES", 2000)
        monkeypatch.setattr(substring_dedup, "PART_BYTES", 3000)
    shared = [prose(s, 50) for s in range(3)]
    docs = [(i, prose(100 + i, 40) + " " + shared[i % 3][i:] + " " + prose(200 + i, i)) for i in range(25)]
    docs += [*ODD[:6], (906, "again and " * 60), (906, "again and " * 60)]
    got = [tuple(r) for r in drop_repeated_passages(frame(spark, docs), size).collect()]
    assert Counter(got) == Counter(passages_left(docs, size))


def test_passages_of_no_rows(spark):
    assert drop_repeated_passages(frame(spark, ODD).limit(0)).count() == 0


# --- near copies -----------------------------------------------------------------

def fingerprint(text, shingle=3):
    words = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
    if not words:
        return 0
    parts = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance):
    """The smallest index that each fingerprint can reach."""
    values, group = np.array(prints, np.uint64), list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i in range(len(values)):
            low = min(group[j] for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= distance))
            changed |= low != group[i]
            group[i] = low
    return group


@pytest.mark.parametrize("distance", [0, 3, 5])
def test_near_copies_are_grouped(spark, distance):
    texts = []
    for i in range(12):
        words = prose(i, 120).split()
        for k in range(6):
            texts.append(" ".join(words[:k] + ["Changed"] * (k > 2) + words[k + 1 :]))
    docs = [*enumerate(texts), (903, "word"), (901, ""), (900, None)]
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicate_groups(frame(spark, docs), 3, distance).collect()}
    docs.sort()
    prints = [fingerprint(t) for _, t in docs]
    groups = components(prints, distance)
    assert got == {docs[i][0]: (prints[i], docs[groups[i]][0]) for i in range(len(docs))}


def test_large_bucket_of_near_fingerprints(spark):
    """More fingerprints share a bucket than are compared at once; a chain of single bits joins them."""
    from starloom.llm.simhash import fingerprint_links

    prints = [(1 << i) - 1 for i in range(40)] + [2**62 + 2**50 + 2**45 + 2**43]
    links = fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 3)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {p: 0 for p in prints[:40]}


def test_one_document_of_each_group_stays(spark):
    text = prose(1, 200)
    docs = frame(spark, [(7, text), (3, text), (5, text + " end"), (8, prose(2, 200)), *ODD])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids[3] == ids[8] == ids[904] == ids[None] == 1 and not ids[7] and not ids[5]
    assert ids[900] == 1 and not ids[901] and not ids[902]  # texts without words are copies of each other
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    path = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 101)], "a long, b long")
    found = {r.node: r.component for r in connected_components(path).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_kept_text_checksum(spark):
    """The kept words of a text without repeats are the text's words."""
    text = prose(5, 90)
    row = drop_repeated_passages(frame(spark, [text])).first()
    assert hashlib.sha256(row.text.encode()).digest() == hashlib.sha256(" ".join(text.split()).encode()).digest()
