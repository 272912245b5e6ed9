import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from starloom.llm import ppm
from starloom.llm.decontamination import benchmark_matches, drop_benchmark_documents
from starloom.llm.licenses import find_licences
from starloom.llm.license_texts import TEXTS
from starloom.llm.ppm import score_texts
from starloom.llm.quality_classifier import fit_quality_model
from starloom.llm.quality_rules import judged_documents
from tests.llm.corpora import ODD, frame, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


# --- classifier ------------------------------------------------------------------

def noise(seed, words):
    return " ".join(w.upper() + "%%%" for w in prose(seed, words).split())


def test_classifier_tells_held_out_texts_apart(spark):
    texts = [(i, prose(i, 80) if i % 2 else noise(i, 80)) for i in range(400)]
    docs = frame(spark, [*texts, *ODD])
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(904, None)], "doc_id long, quality int")
    scores = [(r.doc_id, r.score) for r in docs.select("doc_id", fit_quality_model(docs, labels).score().alias("score")).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for _, s in scores)
    held_out = [(i % 2, s > 0.5) for i, s in scores if i is not None and 300 <= i < 400]
    assert np.mean([a == b for a, b in held_out]) > 0.97


@pytest.mark.parametrize("labelled, score", [([], 0.5), ([(1, 1), (2, 1)], 1.0)])
def test_classifier_without_both_labels(spark, labelled, score):
    docs = frame(spark, [prose(i, 30) for i in range(4)])
    labels = spark.createDataFrame(labelled, "doc_id long, quality int")
    assert {r[0] for r in docs.select(fit_quality_model(docs, labels).score()).collect()} == {score}


# --- rules -----------------------------------------------------------------------

def measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_measures_and_verdicts(spark):
    line = prose(9, 17)
    texts = [(i, prose(i, 60)) for i in range(120)]
    odd = [*ODD, (910, f"{line}\n{line}\n é ü \x0b #|\n" + prose(3, 50)), (911, "a b c d e a b c d e a b c d"), (912, noise(1, 60))]
    rows = judged_documents(frame(spark, [*texts, *odd])).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert Counter((r.doc_id, *(r[n] for n in names)) for r in rows) == Counter((i, *measures(t)) for i, t in [*texts, *odd])
    kept = {r.doc_id for r in rows if r.kept}
    assert kept >= set(range(120)) and 912 not in kept and not any(r.kept and r.base_failed for r in rows)


def test_thresholds_follow_the_source(spark):
    """Many symbols are normal in one source and not in the other; groups may have NULL names."""
    prose_like = frame(spark, [(i, prose(i, 60)) for i in range(250)] + [(990, noise(1, 60))], source="news")
    symbols = frame(spark, [(1000 + i, noise(i, 60)) for i in range(250)], source=None)
    kept = {r.doc_id for r in judged_documents(prose_like.union(symbols)).where("kept").collect()}
    assert 990 not in kept and len([i for i in kept if i >= 1000]) > 240


# --- language model --------------------------------------------------------------

def test_probabilities_add_up_to_one(spark):
    texts = [prose(i, 40).encode().split() for i in range(5)]
    grams, counts = np.unique(ppm._grams(texts)[0], return_counts=True)
    rows = list(zip(grams.tolist(), counts.tolist(), strict=True))
    levels = ppm.fit_levels(spark.createDataFrame(rows, "key long, n long"))
    contexts = [b"\n" * 5, b"zzzzz", b"\xc3\xa9\n a", *(bytes(prose(1, 9).encode()[i : i + 5]) for i in range(20))]
    for context in contexts:
        following = np.array([int.from_bytes(context + bytes([b]), "big") for b in range(256)])
        assert math.isclose(np.sum(10 ** ppm.log_probabilities(following, levels)), 1, rel_tol=1e-9)


def phrases(seed, number):
    """Texts of a few phrases, where a word can be told from those before it, and some words of their own."""
    draw = random.Random(seed)
    known = [prose(1000 + i, 4) for i in range(30)]
    return " ".join(prose(seed, 1) if draw.random() < 0.1 else draw.choice(known) for _ in range(number))


@pytest.mark.parametrize("nodes", [1 << 20, 50])
def test_word_scores_and_held_out_texts(spark, monkeypatch, nodes):
    monkeypatch.setattr(ppm, "NODES", nodes)  # with few nodes, most words are looked up by the join
    train, docs = [phrases(i, 40) for i in range(60)], [*((i, phrases(i + 50, 40)) for i in range(20)), *ODD[:7]]
    rows = score_texts(frame(spark, docs), frame(spark, train)).collect()
    tokens = [[*t.lower().split(), "\n"] for t in train]
    counts = Counter(w for t in tokens for w in t)
    total = sum(counts.values())

    def base(text):
        words = [*WORD.findall((text or "").lower()), "\n"]
        score = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        return len(words), sum(counts[w] > 0 for w in words), total, round(score, 6)

    got = Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows)
    assert got == Counter((i, *base(t)) for i, t in docs)
    if nodes > 50:
        unseen = [r for r in rows if r.doc_id is not None and 10 <= r.doc_id < 20]
        assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_rare_sequences_count_in_scores(spark, monkeypatch):
    """Scores come from the whole trie, however few sequences are frequent."""
    monkeypatch.setattr(ppm, "GRAMS_PER_GROUP", 500)
    train, docs = [phrases(i, 40) for i in range(30)], [phrases(i + 20, 40) for i in range(20)] + ["", "É unseen"]
    grams, counts = np.unique(ppm._grams([t.encode().split() for t in train])[0], return_counts=True)
    levels = ppm.fit_levels(spark.createDataFrame(list(zip(grams.tolist(), counts.tolist(), strict=True)), "key long, n long"))
    whole = [ppm.log_probabilities(ppm._grams([t.encode().lower().split()])[0], levels).sum() for t in docs]
    for nodes in (50, 1 << 22):
        monkeypatch.setattr(ppm, "NODES", nodes)
        scores = {r.doc_id: r.score for r in score_texts(frame(spark, docs), frame(spark, train)).collect()}
        assert np.allclose([scores[i] for i in range(len(docs))], whole, rtol=1e-9)


def test_scores_without_training_texts(spark):
    rows = score_texts(frame(spark, ["ab"]), frame(spark, ["x"]).limit(0)).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in rows] == [(2, 0, 0)]
    assert math.isclose(rows[0].score, -3 * math.log10(256))


# --- benchmark -------------------------------------------------------------------

QUESTION = "Last week Tom had 3 apples and gave Ann 2 apples so how many apples does Tom have left before he meets Ann?"


def test_reworded_questions_are_found(spark):
    changed = QUESTION.replace("Tom", "Eve").replace("Ann", "Bob").replace("3", "14").replace("2", "five")
    crossed = changed.replace("does Eve", "does Bob").replace("meets Bob", "meets Eve")
    docs = frame(spark, [prose(1, 50) + " " + QUESTION, "So: " + changed, crossed, QUESTION.lower(), prose(2, 80), "1 2 3 4 " * 20, *ODD])
    items = spark.createDataFrame([(1, QUESTION), (2, None), (3, "1 2 3 4 5 6 7 8 9")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.n_verbatim > 0 for r in benchmark_matches(docs, items).collect()}
    assert found == {(0, 1): True, (1, 1): False, (3, 1): True}
    rest = drop_benchmark_documents(docs, items)
    assert rest.columns == docs.columns
    assert Counter(r.doc_id for r in rest.collect()) == Counter([2, 4, 5, *(i for i, _ in ODD)])
    assert benchmark_matches(docs, items.limit(0)).count() == benchmark_matches(docs.limit(0), items).count() == 0


def test_names_that_open_sentences_are_replaced(spark):
    question = "Tom has 12 red marbles. Anna has 7 blue marbles. How many more does Tom have?"
    short = "Tom walks to the old school by the river every day."
    renamed = [t.replace("Tom", "Eve").replace("Anna", "Bob") for t in (question, short)]
    docs = frame(spark, [*renamed, renamed[0].replace("does Eve", "does Bob"), prose(1, 60)])
    items = spark.createDataFrame([(1, question), (2, short)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_matches(docs, items).collect()} == {(0, 1), (1, 2)}


def test_copies_of_short_and_numeric_items_are_found(spark):
    sums, short = "What is 12 + 34 + 56 + 78 ?", "Name three primes"
    docs = frame(spark, [f"{prose(1, 30)} {sums} {prose(2, 30)}", f"So: {short.lower()}.", sums.replace("56", "57"), "Name four primes"])
    items = spark.createDataFrame([(1, sums), (2, short)], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.n_verbatim) for r in benchmark_matches(docs, items).collect()} == {(0, 1, 1), (1, 2, 1)}


# --- licences --------------------------------------------------------------------

def test_licences_are_found_in_place(spark):
    mit = TEXTS[0][1].replace("hereby ", "").replace("\n", "\n * ")
    text = f"some code {mit}\n{prose(4, 50)}\nThis work is licensed under CC BY-NC 4.0."
    docs = frame(spark, [text, prose(1, 500), "Licensed under the moon", *ODD])
    found = sorted((r.doc_id, r.license, r.first_word, r.dice > 0.9) for r in find_licences(docs).collect())
    words = len(re.sub(r"[^A-Za-z0-9]+", " ", text).split())
    assert found == [(0, "CC-BY-NC", words - 10, True), (0, "MIT", 2, True)]


def test_notices_of_related_licences_are_told_apart(spark):
    notice = (
        "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License "
        "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    kinds = [("program", "General", "3"), ("library", "Lesser General", "2.1"), ("program", "Affero General", "3")]
    found = find_licences(frame(spark, [notice.format(*kind) for kind in kinds])).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(0, "GPL"), (1, "LGPL"), (2, "AGPL")]


def test_cut_and_stretched_licences_are_found(spark):
    words = TEXTS[0][1].split()
    cut = " ".join(words[: int(0.7 * len(words))])
    stretched = " ".join(words[:40] + prose(3, len(words) // 3).split() + words[40:])
    docs = frame(spark, [cut, stretched, "This file is licensed under the moon", " ".join(words[: len(words) // 2])])
    found = {r.doc_id: (r.license, r.first_word) for r in find_licences(docs).collect()}
    assert found == {0: ("MIT", 0), 1: ("MIT", 0)}


@pytest.mark.parametrize(
    "number, unit",
    [("one", "miles"), ("fifteen", "miles"), ("sixty", "miles"), ("twenty-five", "miles"), ("two hundred", "miles"), ("12", "meters"), ("7.5", "kilometres"), ("ninety nine", "km")],
)
def test_questions_with_other_numbers_and_units(spark, number, unit):
    """A made-up question whose number and unit are written in any way."""
    question = "Tom runs {} {} along the river before going to work"
    docs = frame(spark, [question.format(number, unit), f"Some words before. {question.format(number, unit)} and after.", "Tom runs along the river"])
    items = spark.createDataFrame([(5, question.format("12", "miles"))], "item_id long, text string")
    assert {r.doc_id for r in benchmark_matches(docs, items).collect()} == {0, 1}


@pytest.mark.parametrize("first, second", [("Ann", "Bob"), ("Mary Ann Lee", "Bob"), ("Jo Ann", "Bob Ray")])
def test_names_of_several_words_are_one_slot(spark, first, second):
    """A made-up question whose people have names of any length."""
    question = "In the morning {0} gave some apples to {1} and then {1} gave all of them back to {0} again"
    asked = question.format("Tom Smith", "Eve")
    crossed = question.format(first, second).replace(f"then {second}", f"then {first}")
    texts = [question.format(first, second), crossed, asked, asked.lower(), f"Some words. {asked}"]
    items = spark.createDataFrame([(5, asked)], "item_id long, text string")
    found = {r.doc_id for r in benchmark_matches(frame(spark, texts), items).collect()}
    assert found == {0, 2, 3, 4}


# --- no documents ----------------------------------------------------------------

def test_no_documents_have_no_results(spark):
    docs = frame(spark, [(i, prose(i, 40)) for i in range(20)])
    none, labels = docs.limit(0), spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int")
    assert none.select(fit_quality_model(docs, labels).score()).count() == 0
    assert none.select(fit_quality_model(none, labels).score()).count() == 0
    assert find_licences(none).count() == judged_documents(none).count() == 0
    assert score_texts(none, docs).count() == score_texts(none, none).count() == 0
