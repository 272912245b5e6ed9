"""Packing tokenised documents into training sequences of a fixed length.

Every document is tokenised whole and closed with an end token.  Documents
longer than a sequence are cut into full pieces and a rest; nothing else is
cut.  The pieces are then placed by online, bounded-space best fit: a fixed number
of sequences is open at a time, a bit set records which amounts of free space
occur among them, each piece goes where it leaves the least space, and when a
new sequence is needed while all are open the fullest one closes.

Each task packs the documents it reads as they come, so nothing is shuffled and
memory doesn't grow with the table.  A task leaves a few sequences partly filled.

NULL and empty texts become a sequence part holding only the end token.
Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import text_bytes

OPEN_SEQUENCES = 64
END_TOKEN = 0
#: Word encodings that a Python worker remembers; beyond, it starts afresh.
REMEMBERED_WORDS = 1 << 19
#: Marks that often close a word.
MARKS = b".,;:!?*#$%&"

PACKED_SCHEMA = "doc_id long, piece int, start long, token_ids binary, sequence_id long, offset long"


def pack_documents(docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) with their place in a sequence.

    ``token_ids`` holds a piece's ids as little-endian unsigned 32-bit numbers,
    ``start`` the number of the document's ids before it, and ``offset`` its
    place in the sequence ``sequence_id``.  The tokenizer must treat words
    separated by white space independently and drop the white space.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer_file)
        sequences = OpenBins(max_tokens, OPEN_SEQUENCES)
        first = TaskContext.get().partitionId() << 32
        size = 4 * max_tokens
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                whole = encode(text.as_py()) + END_TOKEN.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(whole), size)):
                    tokens = whole[at : at + size]
                    sequence, offset = sequences.place(len(tokens) // 4)
                    rows.append((doc_id, piece, at // 4, tokens, first + sequence, offset))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            types = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                ["doc_id", "piece", "start", "token_ids", "sequence_id", "offset"],
            )

    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text")).mapInArrow(pack, PACKED_SCHEMA)


class OpenBins:
    """Bins of equal capacity that are filled one item after another.

    ``free`` has bit f set while some open bin has f units left, so the best
    fit for an item is the lowest set bit at or above its length.
    """

    def __init__(self, capacity: int, max_open: int):
        self.capacity, self.max_open = capacity, max_open
        self.free = self.n_open = self.n_bins = 0
        self.by_space: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """The bin of the next item, and its offset there."""
        fitting = self.free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            chosen = self._take(space)
        else:
            if self.n_open == self.max_open:
                self._take((self.free & -self.free).bit_length() - 1)
            space, chosen = self.capacity, self.n_bins
            self.n_bins += 1
        left = space - length
        if left:
            self.by_space.setdefault(left, []).append(chosen)
            self.free |= 1 << left
            self.n_open += 1
        return chosen, self.capacity - space

    def _take(self, space: int) -> int:
        """Remove an open bin with this much space."""
        bins = self.by_space[space]
        found = bins.pop()
        if not bins:
            self.free ^= 1 << space
        self.n_open -= 1
        return found


@cache
def word_encoder(tokenizer_file: str):
    """A function from a text's UTF-8 bytes to its token ids, as little-endian 32-bit numbers.

    Words recur, so each worker encodes a word once and remembers the result.
    """
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
    tokenizer = Tokenizer.from_file(tokenizer_file)
    shortcut = _splits_off_marks(tokenizer)
    tokenize = tokenizer.model.tokenize
    known: dict[bytes, bytes] = {}

    def ids_of(piece: bytes) -> bytes:
        """Ids of a word, or of the letters or the marks of one, which are words themselves."""
        ids = known.get(piece)
        if ids is None:
            if shortcut and piece.isalpha():  # of bytes: ASCII letters only
                found = [token.id for token in tokenize(piece.lower().decode())]
            else:
                found = tokenizer.encode(piece.decode(), add_special_tokens=False).ids
            ids = known[piece] = array("I", found).tobytes()
        return ids

    def encode(text: bytes) -> bytes:
        words = text.split()
        new = set(words).difference(known)
        if len(known) + len(new) > REMEMBERED_WORDS:
            known.clear()
            new = set(words)
        for word in new:
            letters = word.rstrip(MARKS)
            if shortcut and len(letters) < len(word) and _is_latin(letters):
                known[word] = ids_of(letters) + ids_of(word[len(letters) :])
            else:
                ids_of(word)
        return b"".join(map(known.__getitem__, words))

    return encode


def _is_latin(word: bytes) -> bool:
    """Whether a word has Latin letters only, of which all Unicode versions say that they are letters."""
    return word.isalpha() or (text := word.decode()).isalpha() and max(text) < "\u0250"


def _splits_off_marks(tokenizer) -> bool:
    """Whether ASCII letters with closing marks are lower-cased and split in two, and no more, before the model sees them."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    marks = MARKS.decode()
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return False
    pieces = tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(letters.upper() + marks))
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    return [piece for piece, _ in pieces] == [letters, marks] and all(set(token) - set(letters + letters.upper() + marks) for token in added)
