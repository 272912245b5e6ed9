"""What each quality filter removes, and what it would remove in any other order.

A document fails some of five filters (``FILTERS``).  Which ones is a mask of five
bits, and the numbers of documents per part and mask are enough to tell what every
order of the filters removes at every step.  So the texts are read once, as a stream
of available files in micro-batches:

* Four filters look at one text alone.  The fifth fails every copy of a text but the
  one with the smallest id, in whichever file that lies.
* The state of the stream knows, for every text seen, the smallest id so far and whose
  it was.  When a smaller one arrives, the earlier document's mask is taken back from
  its part's counter and counted again as that of a copy.
* Texts are kept by their 128-bit hash, some ``TEXTS_PER_BUCKET`` to a state entry, so
  that each is updated with a few vectorised steps.  Copies within a task are counted
  before the shuffle, so a text that makes up a third of the corpus is a few rows.

NULL texts are empty texts and NULL parts the empty string.  Rows without an id come
after all others; rows that share the smallest id are all taken as the original.
Labels that occur repeatedly count if any of them does.  An empty table gives an empty
report.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import bind, words_of
from starloom.session import new_run_dir
from starloom.sources.files import exists

#: Bit of each filter in a mask.  E is the filter of copies.
FILTERS = {"A": 1, "B": 2, "C": 4, "D": 8, "E": 16}
COPY = FILTERS["E"]
TEXTS_PER_BUCKET = 1000
#: Stands for a missing id, larger than all others.
NO_ID = 2**63 - 1

KIND = ["mask", "part", "good", "toxic"]
KIND_TYPES = "mask int, part string, good boolean, toxic boolean"
#: Documents of one kind with the same text: how many, their smallest id, and how many have it.
COPIES_SCHEMA = f"text_id binary, {KIND_TYPES}, first long, n_first long, n long"
CHANGES_SCHEMA = f"{KIND_TYPES}, n long"


def failures(text: Column) -> Column:
    """Mask of the filters that a text fails by itself."""

    def mask(words: Column) -> Column:
        failed = {
            "A": F.size(words) < 200,
            "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 2 * F.length(text),
            "D": text.rlike("[#$%&*|]"),
        }
        return sum((F.when(fails, FILTERS[name]).otherwise(0) for name, fails in failed.items()), F.lit(0))

    return bind(words_of(text), mask)


def audit_filters(stream: DataFrame, labels: DataFrame, n_docs: int) -> DataFrame:
    """For every part, order and step: documents kept, removed, and removed already.

    ``stream`` reads (doc_id, text, source) from files, ``labels`` holds (doc_id, quality,
    toxic) of some.  ``n_docs``, roughly the number of documents, sets the number of state
    entries.
    """
    return orders_report(count_failures(stream, labels, n_docs))


def count_failures(stream: DataFrame, labels: DataFrame, n_docs: int) -> DataFrame:
    """Documents per part and mask: all (n), good ones and toxic ones."""
    spark = stream.sparkSession
    run = new_run_dir(spark, "filter-audit")
    text = F.coalesce("text", F.lit(""))
    documents = stream.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        F.unhex(F.md5(text.cast("binary"))).alias("text_id"),
        failures(text).alias("mask"),
    )
    known = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    labelled = documents.join(known, "doc_id", "left").select(
        "text_id", "mask", "part",
        *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")),
        F.coalesce("doc_id", F.lit(NO_ID)).alias("first"),
    )
    bucket = F.pmod(F.xxhash64("text_id"), F.lit(1 + n_docs // TEXTS_PER_BUCKET))
    changes = (
        labelled.mapInPandas(count_copies, COPIES_SCHEMA)
        .withColumn("bucket", bucket)
        .groupBy("bucket")
        .applyInPandasWithState(update_texts, CHANGES_SCHEMA, "texts binary", "append", "NoTimeout")
    )

    def save(batch: DataFrame, number: int) -> None:
        # A micro-batch that is repeated after a failure writes the same folder again.
        batch.groupBy(*KIND).agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{run}/changes/batch={number}")

    query = (
        changes.writeStream.foreachBatch(save)
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    counted = spark.read.schema(CHANGES_SCHEMA).parquet(f"{run}/changes") if exists(spark, f"{run}/changes") else spark.createDataFrame([], CHANGES_SCHEMA)
    return counted.groupBy("part", "mask").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"),
    )


def count_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of one kind with the same text as one row."""
    kind = ["text_id", *KIND]
    for rows in batches:
        counts = rows.groupby([*kind, "first"], sort=False).size().reset_index(name="n_first")
        same = counts.groupby(kind, sort=False)
        counts["n"] = same["n_first"].transform("sum")
        yield counts[counts["first"] == same["first"].transform("min")]


def update_texts(key: tuple, arrived: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Take newly arrived documents into the texts of a bucket; return what changes in the counters.

    The state holds, for each text, the rows with its smallest id so far.
    """
    new = pd.concat(list(arrived), ignore_index=True).drop(columns="bucket")
    old = pd.read_pickle(io.BytesIO(state.get[0])) if state.exists else new.iloc[:0]
    rows = pd.concat([old, new], ignore_index=True)
    is_old = rows.index < len(old)
    is_first = rows["first"] == rows.groupby("text_id", sort=False)["first"].transform("min")

    arrivals = rows[~is_old].assign(mask=lambda r: r["mask"] | COPY)
    # An original was counted as a copy above, or is displaced by a smaller id.
    became_first, displaced = rows[is_first & ~is_old], rows[~is_first & is_old]
    changes = [arrivals]
    for moved, sign in ((became_first, 1), (displaced, -1)):
        changes.append(moved.assign(n=sign * moved["n_first"]))
        changes.append(moved.assign(n=-sign * moved["n_first"], mask=moved["mask"] | COPY))

    saved = io.BytesIO()
    rows[is_first].to_pickle(saved)
    state.update((saved.getvalue(),))
    yield pd.concat(changes).groupby(KIND, sort=False)["n"].sum().reset_index()


def orders_report(counted: DataFrame) -> DataFrame:
    """What every order of the filters does at each step, from documents per part and mask."""
    orders = ["".join(order) for order in permutations(FILTERS)]
    steps = []
    for order in orders:
        before = 0
        for step, name in enumerate(order, 1):
            own = FILTERS[name]
            for mask in range(2 * COPY):
                fails, gone = bool(mask & own), bool(mask & before)
                # Of all orders, one in as many as the document fails filters has this one remove it.
                removals = len(orders) // mask.bit_count() if fails else 0
                steps.append((mask, order, step, not (fails or gone), fails and not gone, fails and gone, mask == own, removals))
            before |= own
    outcomes = counted.sparkSession.createDataFrame(
        steps,
        "mask int, filter_order string, step int, kept boolean, removed boolean, redundant boolean, alone boolean, removals int",
    )

    def total(documents: str, when: str) -> Column:
        return F.sum(F.when(F.col(when), F.col(documents)).otherwise(0)).cast("long")

    return (
        counted.join(F.broadcast(outcomes), "mask")  # 19,200 rows, whatever the input
        .groupBy("part", "filter_order", "step")
        .agg(
            total("n", "kept").alias("kept"),
            total("n", "removed").alias("removed"),
            total("n", "redundant").alias("redundant"),
            total("n", "alone").alias("unique_fails"),
            total("good", "removed").alias("good_lost"),
            total("toxic", "removed").alias("toxic_lost"),
            F.sum(F.col("n") * F.col("removals")).cast("long").alias("shapley"),
        )
    )
