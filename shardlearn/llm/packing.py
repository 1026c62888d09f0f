"""Packing tokenised documents into training sequences, best fit decreasing.

Documents are cut into pieces no longer than a sequence.  Best fit decreasing
places the pieces from longest to shortest, each in the open sequence with the
least room that still takes it.  Pieces of equal length are interchangeable,
so the placement is planned from the number of pieces of each length alone:
the plan's size depends on the sequence length, never on the corpus.  A piece
then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shardlearn.llm.tables import saved, with_position

SEQUENCE = 4096
END_ID = 1
#: Distinct words whose token ids a task remembers before it starts afresh.
KNOWN_WORDS = 1_000_000
#: Marks that may follow a word and are tokens of their own.
CLOSING = ".,;:!?%#*$&"


class RoomTree:
    """Open sequences by remaining room, with the tightest fit found in logarithmic time."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any_open = [False] * (2 * self.leaves)
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def put(self, room: int, first: int, count: int) -> None:
        """Add ``count`` sequences, numbered from ``first``, that each have ``room`` left."""
        if room and count:
            self.open[room].append((first, count))
            self._mark(room, True)

    def take(self, room: int) -> tuple[int, int]:
        """Remove and return one run of equal sequences with this room."""
        run = self.open[room].pop()
        if not self.open[room]:
            self._mark(room, False)
        return run

    def _mark(self, room: int, is_open: bool) -> None:
        node = room + self.leaves
        self.any_open[node] = is_open
        while node > 1:
            node //= 2
            self.any_open[node] = self.any_open[2 * node] or self.any_open[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` that an open sequence has."""
        node = length + self.leaves
        while not self.any_open[node]:
            while node & 1:  # a right child: nothing further right below this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any_open[2 * node] else 2 * node + 1
        return node - self.leaves


class Run(NamedTuple):
    """Where the pieces of one length with ranks [from_rank, to_rank) go."""

    length: int
    from_rank: int
    to_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_best_fit(pieces: Mapping[int, int], capacity: int = SEQUENCE) -> list[Run]:
    """Best-fit-decreasing placement of ``pieces`` (length: how many), equal lengths at once."""
    rooms, runs, sequences = RoomTree(capacity), [], 0
    for length in sorted(pieces, reverse=True):
        rank, left = 0, pieces[length]
        while left:
            room = rooms.tightest(length)
            if room is None:
                room = capacity
                first, count = sequences, -(-left // (capacity // length))
                sequences += count
            else:
                first, count = rooms.take(room)
            # The tightest sequence stays the tightest until the next piece no longer fits.
            per_sequence = room // length
            full = min(count, left // per_sequence)
            over = left - full * per_sequence if full < count else 0
            placed = full * per_sequence + over
            runs.append(Run(length, rank, rank + placed, first, per_sequence, capacity - room))
            rooms.put(room - per_sequence * length, first, full)
            if over:
                rooms.put(room - over * length, first + full, 1)
            used = full + bool(over)
            rooms.put(room, first + used, count - used)
            rank, left = rank + placed, left - placed
    return runs


class WordTokens(dict):
    """Little-endian token ids of single words, encoded when first asked for.

    Made for vocabularies that ignore case and white space and never join
    letters with punctuation: a text's ids are then those of its words in a
    row, and a word's are those of its letters and of what follows them.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        letters = text.rstrip(CLOSING)
        plain = letters.isascii() and letters.isalpha()
        if plain and (letters != text or not letters.islower()):
            packed = self[letters.lower().encode()]
            if letters != text:
                packed += self[text[len(letters) :].encode()]
        else:
            if plain:
                ids = [token.id for token in self.tokenizer.model.tokenize(text)]
            else:
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            packed = array("I", ids).tobytes()
        self[word] = packed
        return packed

    def text_ids(self, text: str) -> bytes:
        """The ids of a whole text."""
        if len(self) > KNOWN_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.encode().split()))


@cache
def word_tokens(path: str) -> WordTokens:
    """The words known in this process, kept from task to task."""
    return WordTokens(Tokenizer.from_file(path))


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise whole documents, end each with ``END_ID`` and cut those that exceed a sequence.

    Returns one row per piece: the document's id, ``piece`` (from 0), ``start``
    (ids of the document before it), ``length`` and ``ids`` (little-endian
    unsigned 32-bit).  Null and empty texts give one piece with the end id.
    The tokenizer file must lie at the same path on every machine; by default
    it is ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = END_ID.to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_tokens(path)
        for batch in batches:
            rows, size = [], 0
            for name, content in zip(batch.iloc[:, 0], batch.iloc[:, 1]):
                ids = words.text_ids(content or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((name, piece, at // 4, len(part) // 4, part))
                size += len(ids)
                if size > 1 << 24:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=columns)

    columns = [doc_id, "piece", "start", "length", "ids"]
    schema = f"`{doc_id}` {dict(docs.dtypes)[doc_id]}, piece int, start long, length long, ids binary"
    return docs.select(doc_id, text).mapInPandas(cut, schema)


def pack(pieces: DataFrame, capacity: int = SEQUENCE, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, packed by best fit decreasing.

    ``pieces`` is read twice and must give the same rows both times, so pass a
    stored table.  Lengths lie between 1 and ``capacity``.  An empty table
    stays empty.
    """
    ranked = with_position(pieces.withColumn("_length", F.col(length)), ["_length"], "_rank")
    totals = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}
    runs = pieces.sparkSession.createDataFrame(
        plan_best_fit(totals, capacity),
        "_run_length long, _from long, _to long, _first long, _per long, _offset long",
    )
    within = F.col("_rank") - F.col("_from")
    return ranked.join(  # at most a few runs for each possible length
        F.broadcast(runs),
        (F.col("_length") == F.col("_run_length"))
        & (F.col("_rank") >= F.col("_from"))
        & (F.col("_rank") < F.col("_to")),
    ).select(
        *pieces.columns,
        (F.col("_first") + F.floor(within / F.col("_per"))).alias("sequence_id"),
        (F.col("_offset") + within % F.col("_per") * F.col("_length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenise, cut and pack ``docs``; the ids themselves are kept as a checksum."""
    pieces = token_pieces(docs, tokenizer_path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(saved(pieces, "pieces"))
