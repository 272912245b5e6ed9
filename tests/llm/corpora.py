"""Small corpora for the operator tests; all texts are made up for them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, key string, batch string"


def frame(spark, texts, lang="en", source="web"):
    """Documents from texts or (doc_id, text) pairs, with extra columns whose names operators also use."""
    pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, lang, source, "k", "b") for i, t in pairs], SCHEMA)


#: A NULL text, texts without words, one word, repeated rows, a row without an id, and a long text.
ODD = [
    (900, None),
    (901, ""),
    (902, " \n\t "),
    (903, "word"),
    (904, "the same row twice"),
    (904, "the same row twice"),
    (None, "a row without an id"),
    (905, "long " * 30_000),
]


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Words drawn at random, in sentences and lines."""
    draw = random.Random(seed)
    out = []
    for i in range(words):
        word = "".join(chr(97 + (draw.randrange(vocabulary) * k) % 26) for k in (1, 7, 11, 17))
        out.append(word + ("\n" if i % 17 == 16 else " "))
    return "".join(out).strip()
