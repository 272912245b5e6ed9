"""Named corpus jobs of (spark, tables_dir) over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.common import fold_remainder, stored
from starloom.llm.decontamination import benchmark_matches
from starloom.llm.filter_audit import audit_filters
from starloom.llm.licenses import find_licences
from starloom.llm.line_dedup import drop_repeated_lines
from starloom.llm.packing import pack_documents
from starloom.llm.ppm import score_texts
from starloom.llm.quality_classifier import QualityModel, fit_quality_model
from starloom.llm.quality_rules import judged_documents
from starloom.llm.simhash import near_duplicate_groups
from starloom.llm.source_mix import draw_copies
from starloom.llm.substring_dedup import drop_repeated_passages
from starloom.llm.vector_codes import encode_vectors
from starloom.sources.tables import read_table, table_path

#: A document is kept when it is good with at least this probability.
GOOD_FROM = 0.7


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learnt from three quarters of the labels; the rest stays unseen, to measure it by."""
    return fit_quality_model(docs, labels.where(fold_remainder("doc_id", 4) != 2))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is good, and the verdict on it."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality_model(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", (fold_remainder("doc_id", 4) == 2).alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= GOOD_FROM, 1).otherwise(0))


def default_tokenizer() -> str:
    """The tokenizer that the packing jobs use, from the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes when all are packed into sequences of 2048 tokens."""
    return piece_digests(pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer()))


def piece_digests(packed: DataFrame) -> DataFrame:
    """Packed pieces with the length and checksum of their ids instead of the ids."""
    return packed.select(
        "doc_id",
        "piece",
        "start",
        (F.octet_length("token_ids") / 4).cast("long").alias("length"),
        F.crc32("token_ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines of runs that an earlier document, or an earlier place in it, holds."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold text of a benchmark item, verbatim or with other numbers, names or units."""
    return benchmark_matches(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the adaptive quality rules keep it."""
    return judged_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely a language model and word frequencies find every document, learnt from six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold_remainder("doc_id", 7) == 2
    measures = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return score_texts(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), *measures)


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat elsewhere in passages of 35, and a checksum of the rest."""
    kept = drop_repeated_passages(read_table(spark, tables_dir, "documents"), repeat_words=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def licences_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence texts and statements in the documents, with their places."""
    return find_licences(read_table(spark, tables_dir, "documents"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove of each source, step by step, in each of their 120 orders."""
    docs = read_table(spark, tables_dir, "documents")
    files = spark.readStream.schema(docs.schema).option("maxFilesPerTrigger", spark.sparkContext.defaultParallelism)
    # The braces make the path a pattern: a stream takes a plain path for a folder, even if it is a file.
    stream = files.parquet(table_path(tables_dir, "{documents}"))
    return audit_filters(stream, read_table(spark, tables_dir, "labels"), docs.count())


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix of one and a half times the corpus, weighted by source."""
    drawn = draw_copies(read_table(spark, tables_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return drawn.select("document.doc_id", "size", "source_size", "target", taken)


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A four-byte code of every embedding, with the error it makes, and that of all vectors with its label."""
    codes, books = encode_vectors(read_table(spark, tables_dir, "embeddings"), parts=4, entries=256, rounds=4)
    codes = stored(codes, "vector-codes")
    by_label = stored(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(by_label, codes["label"].eqNullSafe(by_label["of"])).select(
        "vec_id",
        F.lower(F.hex("codes")).alias("code"),
        "error",
        "label_error",
        F.sha2(F.lit(books.text()).cast("binary"), 256).alias("codebooks_sha256"),
    )
