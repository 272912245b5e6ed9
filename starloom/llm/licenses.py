"""Finds licence texts and licence statements in documents.

Text is normalised to lower-case ASCII words without punctuation.  A passage of a
document is as similar to a licence template as the Dice coefficient of their word
bigrams.  Passages of all lengths that can be similar enough are compared, so cut
texts and texts with words put in are found too.  A template is left out for a
document that doesn't hold enough of its bigrams at all.  As licences share much of
their wording, a passage must hold a bigram that only its own licence has.

NULL and empty texts hold no licence.  Repeated rows are scanned and reported as
often as they occur.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import text_bytes
from starloom.llm.license_texts import NAMES, STATEMENTS, TEXTS

FOUND_SCHEMA = "doc_id long, license string, dice double, first_word long, n_words long"
#: Lower-case letters and digits stay, capitals become lower-case, other ASCII becomes a space.
NORMALISE = bytes(
    c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() and c < 128 or c >= 128 else 32 for c in range(256)
)


def licences() -> list[tuple[str, str]]:
    """(licence, template text) for full texts and for one-line statements."""
    named = [(licence, statement.format(name)) for licence, names in NAMES for name in names for statement in STATEMENTS]
    return [*TEXTS, *named]


def find_licences(
    docs: DataFrame, templates: list[tuple[str, str]] | None = None, min_dice: float = 0.8
) -> DataFrame:
    """Licences in ``docs`` (doc_id, text): which, how similar, and where; overlaps go to the most similar."""
    templates = templates or licences()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(tuple(templates), min_dice)
        for batch in batches:
            rows = [
                (doc_id, *found)
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
                for found in scanner.scan(text.as_py())
            ]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "license", "dice", "first_word", "n_words"])

    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).mapInArrow(scan, FOUND_SCHEMA)


@cache
def _scanner(templates: tuple[tuple[str, str], ...], min_dice: float) -> Scanner:
    return Scanner(templates, min_dice)


class Scanner:
    """Templates prepared for comparison: which of them hold which bigram."""

    def __init__(self, templates: tuple[tuple[str, str], ...], min_dice: float):
        self.names = [name for name, _ in templates]
        self.min_dice = min_dice
        texts = [text.encode().translate(NORMALISE).split() for _, text in templates]
        vocabulary = dict.fromkeys(word for words in texts for word in words)
        self.words = {word: (i + 1).to_bytes(2, "little") for i, word in enumerate(vocabulary)}
        self.width = len(vocabulary) + 1
        self.bigrams = [Counter(self._bigrams(words).tolist()) for words in texts]
        self.sizes = np.array([len(words) - 1 for words in texts])
        # A row of ``holders`` tells which templates hold a bigram; row 0 is for all other bigrams.
        known = {b: i + 1 for i, b in enumerate(dict.fromkeys(b for counts in self.bigrams for b in counts))}
        self.row = np.zeros(self.width**2, np.int32)
        self.row[list(known)] = list(known.values())
        self.holders = np.zeros((len(known) + 1, len(templates)), bool)
        for template, counts in enumerate(self.bigrams):
            self.holders[[known[b] for b in counts], template] = True
        # The bigrams of each template that no other licence has; all of them if there are none.
        licences: dict[int, set[str]] = {}
        for name, counts in zip(self.names, self.bigrams, strict=True):
            for b in counts:
                licences.setdefault(b, set()).add(name)
        self.own = [{b for b in counts if len(licences[b]) == 1} or set(counts) for counts in self.bigrams]

    def _bigrams(self, words: list[bytes]) -> np.ndarray:
        ids = np.frombuffer(b"".join([self.words.get(word, b"\0\0") for word in words]), np.uint16).astype(np.int64)
        return ids[:-1] * self.width + ids[1:]

    def scan(self, text: bytes) -> list[tuple[str, float, int, int]]:
        """(licence, dice, first word, number of words) of each licence in a text."""
        bigrams = self._bigrams(text.translate(NORMALISE).split())
        at = np.flatnonzero(self.row[bigrams])
        if not len(at):
            return []
        holders = self.holders[self.row[bigrams[at]]]
        # A passage of m bigrams shares m at most, so these are the fewest it must share and the most it can have.
        enough = np.ceil(self.sizes * self.min_dice / (2 - self.min_dice) - 1e-9)
        longest = np.floor(self.sizes * (2 - self.min_dice) / self.min_dice + 1e-9).astype(np.int64)
        matches = []
        for template in np.flatnonzero(holders.sum(axis=0) >= enough).tolist():
            starts = at[holders[:, template]]
            ends = np.searchsorted(starts, starts + longest[template])
            for first in np.flatnonzero(ends - np.arange(len(starts)) >= enough[template]).tolist():
                dice, size = self._best(template, bigrams, starts[first : ends[first]])
                if dice >= self.min_dice:
                    matches.append((-dice, -size, int(starts[first]), template))
        found: list[tuple[str, float, int, int]] = []
        taken = np.zeros(len(bigrams) + 1, bool)
        for dice, size, start, template in sorted(matches):
            if not taken[start : start - size + 1].any():
                taken[start : start - size + 1] = True
                found.append((self.names[template], -dice, start, -size + 1))
        return found

    def _best(self, template: int, bigrams: np.ndarray, places: np.ndarray) -> tuple[float, int]:
        """Dice and size of the most similar passage from the first of the places that hold the template's bigrams.

        A passage gains nothing from reaching beyond the bigrams that it shares.
        """
        left, own = dict(self.bigrams[template]), self.own[template]
        common, distinct, best = 0, False, (0.0, 0)
        for place, bigram in zip((places - places[0] + 1).tolist(), bigrams[places].tolist(), strict=True):
            if left[bigram]:
                left[bigram] -= 1
                common += 1
                distinct = distinct or bigram in own
                if distinct:
                    best = max(best, (2 * common / (int(self.sizes[template]) + place), place))
        return best
