"""The named corpus jobs over the small tables, against plain Python."""

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from starloom.llm import jobs
from tests.llm.test_filter_audit import WORD, by_brute_force
from tests.llm.test_source_mix import expected_targets
from tests.llm.test_vector_codes import by_brute_force as codes_by_brute_force
from tests.llm.test_vector_codes import whole_numbers


@pytest.fixture(scope="module")
def docs(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet").collect()


def test_filter_interactions(spark, small_dir, docs):
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{small_dir}/labels.parquet").collect()}
    rows = jobs.filter_interactions(spark, small_dir).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows} == by_brute_force(docs, labels)


def test_mixed_sources(spark, small_dir, docs):
    size = {d.doc_id: len(WORD.findall(d.text or "")) for d in docs}
    by_source = defaultdict(int)
    for d in docs:
        by_source[d.source] += size[d.doc_id]
    targets = expected_targets(by_source, (3, 1, 2), 1.5, 2.0)
    source = {d.doc_id: d.source for d in docs}
    rows = jobs.mixed_sources(spark, small_dir).collect()
    assert sorted(r.doc_id for r in rows) == sorted(size)
    for r in rows:
        assert r["size"] == size[r.doc_id] and r.source_size == by_source[source[r.doc_id]]
        assert r.target == pytest.approx(targets[source[r.doc_id]])
        assert r.taken in (0, r["size"], 2 * r["size"])
    assert rows == jobs.mixed_sources(spark, small_dir).collect()


def test_vector_codes(spark, small_dir):
    table = sorted(spark.read.parquet(f"{small_dir}/embeddings.parquet").collect(), key=lambda r: r.vec_id)
    codes, error, books = codes_by_brute_force(whole_numbers(np.array([r.embedding for r in table])), 4, 256, 4)
    by_label = defaultdict(int)
    for r, e in zip(table, error.tolist(), strict=True):
        by_label[r.label] += e
    text = ",".join(str(x) for book in books for x in book.ravel())
    digest = hashlib.sha256(text.encode()).hexdigest()
    expected = {
        (r.vec_id, "".join(f"{c:02x}" for c in code), e, by_label[r.label], digest)
        for r, code, e in zip(table, codes.tolist(), error.tolist(), strict=True)
    }
    assert {tuple(r) for r in jobs.vector_codes(spark, small_dir).collect()} == expected


def test_folds_and_verdicts(spark, small_dir, docs):
    rows = jobs.quality_scores(spark, small_dir).collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert r.predicted == (r.score >= 0.7) and 0 <= r.score <= 1


def test_pipeline_packs_documents_that_every_stage_keeps(spark, small_dir, docs):
    """Each stage gets what its predecessor kept, with the same columns; the last places their tokens."""
    table, left = spark.read.parquet(f"{small_dir}/documents.parquet"), {d.doc_id for d in docs}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, table, small_dir), "stage-test")
        assert kept.columns == table.columns, name
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
        assert ids and ids <= left, name
        table, left = kept, ids
    packed = corpus_pipeline.STAGES[-1][1](spark, table, small_dir).collect()
    assert {r.doc_id for r in packed} == left
    assert {r.doc_id for r in corpus_pipeline.run(spark, small_dir).collect()} == left
