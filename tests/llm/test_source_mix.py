import math

import pytest

from starloom.llm.source_mix import draw_copies, mix_sources
from tests.llm.corpora import ODD, SCHEMA, frame, prose


def expected_targets(sizes, weights, share, most):
    """Sizes by source to targets, giving the excess of full sources to the others."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full = set()
    while True:
        free = [s for s in order if s not in full]
        level = (share * sum(sizes.values()) - sum(most * sizes[s] for s in full)) / max(1, sum(weight[s] for s in free))
        more = {s for s in free if level * weight[s] > most * sizes[s]}
        if not more:
            return {s: most * sizes[s] if s in full else level * weight[s] for s in order}
        full |= more


def corpus(spark, sources):
    """Made-up documents of 40 words: pairs of a source and its number of documents."""
    rows = [(1000 * i + k, prose(1000 * i + k, 40), "en", s, "k", "b") for i, (s, n) in enumerate(sources) for k in range(n)]
    return spark.createDataFrame(rows, SCHEMA)


def test_targets_and_copies(spark):
    sources = [("a", 600), ("b", 30), (None, 40), ("é", 100), ("B", 90), ("empty", 0)]
    docs = corpus(spark, sources).unionByName(frame(spark, [(-1, "")], source="none"))
    rows = draw_copies(docs, (3, 1, 2), share=1.5, most=2.0).collect()
    sizes = {s: 40 * n for s, n in sources if n} | {"none": 0}
    targets = expected_targets(sizes, (3, 1, 2), 1.5, 2.0)
    taken = dict.fromkeys(sizes, 0)
    for r in rows:
        source = r.document.source
        assert r.source_size == sizes[source] and r.target == pytest.approx(targets[source])
        rate = targets[source] / sizes[source] if sizes[source] else 0
        assert r.copies in (math.floor(rate), math.ceil(rate))
        taken[source] += r["size"] * r.copies
    assert len(rows) == docs.count()
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 5 * 40 * math.sqrt(sizes[source] / 40) / 2 + 1


def test_mix_repeats_rows_and_reruns_agree(spark):
    docs = corpus(spark, [("a", 50), ("b", 20)])
    drawn = {r.document.doc_id: r.copies for r in draw_copies(docs, (1, 3), share=1.5).collect()}
    mixed = mix_sources(docs.repartition(5), (1, 3), share=1.5)
    assert mixed.columns == docs.columns
    seen = [r.doc_id for r in mixed.collect()]
    assert {i: seen.count(i) for i in drawn} == drawn
    other = {r.document.doc_id: r.copies for r in draw_copies(docs, (1, 3), share=1.5, seed=1).collect()}
    assert other != drawn


def test_odd_rows(spark):
    rows = draw_copies(frame(spark, ODD, source=None), (1,), share=2.0).collect()
    assert len(rows) == len(ODD) and all(r.copies == 2 for r in rows)
    assert draw_copies(frame(spark, []), (3, 1, 2)).count() == 0
    assert [r.copies for r in draw_copies(frame(spark, ["", None]), (3,)).collect()] == [0, 0]
