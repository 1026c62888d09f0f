"""Token ids of a corpus in compact files, read back without the tokenizer.

Ids are replaced by their rank in the corpus, the most frequent one first, so
that most fit one byte.  A rank is stored in the fewest whole bytes that hold
it, and its length (1 to 4) as two bits in control bytes of their own.  With the
lengths apart from the data, numpy looks four of them up at once and puts all
bytes of a block in place in one step.

A folder holds two Parquet tables.  ``ranks`` has the id of every rank.
``blocks`` has the documents in ascending order of their ids, cut into blocks of
about ``BLOCK_IDS`` ids: ``part`` and ``block`` (their order), ``before`` (ids of
the part before the block), ``n_ids``, ``documents``, ``lengths``, ``control``
and ``data``.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END_ID = 0
#: Documents are spread over files by this many bytes of text.
PART_BYTES = 1 << 26
#: A block holds whole documents, and a new one begins after this many ids.
BLOCK_IDS = 1 << 16
#: Pieces of text whose ids a task remembers: the first ones it meets, which the most frequent are among.
KNOWN_PIECES = 800_000

#: A run of white space and the text up to the next one.  The vocabulary's own pieces never cross its borders.
PIECE = re.compile(r"[ \t\r\n]*[^ \t\r\n]+|[ \t\r\n]+")
#: White space that the pattern above takes for text.
OTHER_SPACES = [chr(c) for c in range(1 << 16) if chr(c).isspace() and chr(c) not in " \t\r\n"]
#: White space before a space.  Without it, pieces are what lies between spaces.
BEFORE_SPACE = ["  ", "\t ", "\r ", "\n "]
#: Letters and the marks that close a word.
WORD = re.compile(r"([^\W\d_]+)([.,;:!?#$%&*]+)?")

#: The lengths less one that a control byte stands for.
LENGTHS = np.array([[byte >> shift & 3 for shift in (0, 2, 4, 6)] for byte in range(256)], np.uint8)


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it prints, else one from 256 on."""
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printing]
    return {byte: chr(byte) for byte in printing} | {byte: chr(256 + i) for i, byte in enumerate(others)}


BYTE_LETTERS = _byte_letters()


class PieceTokens(dict):
    """Token ids of pieces of text, each after ``before``, encoded when first asked for.

    Made for byte-level vocabularies that split text at white space and keep
    letters apart from marks, so that a text's ids are those of its pieces.
    """

    def __init__(self, tokenizer: Tokenizer, width: str, before: str, plain: PieceTokens | None = None):
        super().__init__()
        self.tokenizer, self.width, self.before = tokenizer, width, before
        self.plain = self if plain is None else plain

    def __missing__(self, piece: str) -> bytes:
        if piece.isascii() and piece.isalpha():  # most of those that are not known yet
            tokens = self.tokenizer.model.tokenize(self.before.translate(BYTE_LETTERS) + piece)
            return self.kept(piece, array(self.width, [t.id for t in tokens]).tobytes())
        head, line_end, rest = piece.partition("\n")
        if line_end and head.strip() and rest.strip() and not head[-1].isspace() and not rest[0].isspace():
            return self[head] + self.plain["\n"] + self.plain[rest]
        if (word := WORD.fullmatch(piece)) and max(piece) < "ɐ":
            letters = (self.before + word[1]).encode().decode("latin-1").translate(BYTE_LETTERS)
            packed = array(self.width, [t.id for t in self.tokenizer.model.tokenize(letters)]).tobytes()
            if word[2]:
                packed += self.plain[word[2]]
        else:
            packed = self.encoded(self.before + piece)
        return self.kept(piece, packed)

    def encoded(self, text: str) -> bytes:
        return array(self.width, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def kept(self, piece: str, packed: bytes) -> bytes:
        if len(self) < KNOWN_PIECES:
            self[piece] = packed
        return packed


class TextTokens:
    """Token ids of whole texts, in two bytes each if the vocabulary fits them and in four otherwise."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self.width = "H" if tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.plain = PieceTokens(tokenizer, self.width, "")
        self.spaced = PieceTokens(tokenizer, self.width, " ", self.plain)
        self.unsplit = [*OTHER_SPACES, *(t.content for t in tokenizer.get_added_tokens_decoder().values())]

    def ids(self, text: str) -> bytes:
        if any(map(text.__contains__, self.unsplit)):
            return self.plain.encoded(text)
        if any(map(text.__contains__, BEFORE_SPACE)):
            return b"".join(map(self.plain.__getitem__, PIECE.findall(text)))
        first, *others = text.split(" ")
        return (self.plain[first] if first else b"") + b"".join(map(self.spaced.__getitem__, others))


@cache
def text_tokens(path: str) -> TextTokens:
    """The pieces known in this process, kept from task to task."""
    return TextTokens(path)


def _field(frame: DataFrame, column: str) -> pa.DataType:
    """The Arrow type of a column."""
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(frame.schema[column].dataType)


def _grouped(rows: Iterator[tuple], size: Callable[[tuple], int], limit: int) -> Iterator[list[tuple]]:
    """Lists of rows that end once their sizes reach ``limit``."""
    group, total = [], 0
    for row in rows:
        group.append(row)
        total += size(row)
        if total >= limit:
            yield group
            group, total = [], 0
    if group:
        yield group


def part_ends(docs: DataFrame, doc_id: str, text: str) -> list[tuple]:
    """The last key of all parts but the last one: documents in order, in parts of about ``PART_BYTES`` of text."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    key = [F.col(doc_id).alias("id"), F.xxhash64(text).alias("own")]  # rows of one id can lie in several parts
    dealt = docs.select(*key).repartitionByRange(size // PART_BYTES + 1, F.col("id").asc_nulls_first(), "own")
    last = dealt.groupBy(F.spark_partition_id()).agg(F.max(F.struct("id", "own")).alias("last"))
    return [_key(*row["last"]) for row in last.orderBy("last").collect()][:-1]


def _key(name: object, own: int) -> tuple:
    return (name is not None, name, own) if name is not None else (False, own)


def ordered_ids(docs: DataFrame, path: str, doc_id: str, text: str) -> RDD:
    """``(id, width, ids)`` of every document, in order and in the parts of :func:`part_ends`.

    ``ids`` has the token ids as an array of type ``width``, with ``END_ID`` at the end.
    """
    kind, ends = _field(docs, doc_id), part_ends(docs, doc_id, text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = text_tokens(path)
        end = array(known.width, [END_ID]).tobytes()
        texts = (row for b in batches for row in zip(*(column.to_pylist() for column in b.columns)))
        rows = ((name, own, known.ids(content or "") + end) for name, own, content in texts)
        for group in _grouped(rows, lambda r: len(r[2]) + 64, 1 << 22):
            names, own, ids = zip(*group)
            yield pa.record_batch({
                "part": pa.array([bisect_left(ends, _key(*k)) for k in zip(names, own)], pa.int32()),
                doc_id: pa.array(names, kind), "own": own, "width": [known.width] * len(ids), "ids": ids,
            })

    schema = f"part int, `{doc_id}` {dict(docs.dtypes)[doc_id]}, own long, width string, ids binary"
    ids = docs.select(doc_id, F.xxhash64(text), text).mapInArrow(encode, schema)
    parts = ids.repartitionById(len(ends) + 1, F.col("part")).sortWithinPartitions(F.col(doc_id).asc_nulls_first(), "own")
    return parts.select(doc_id, "width", "ids").rdd


def _joined(documents: list[tuple]) -> np.ndarray:
    """The ids of a few documents in a row."""
    return np.frombuffer(b"".join(ids for _, _, ids in documents), documents[0][1])


def _blocks(documents: Iterator[tuple]) -> Iterator[list[tuple]]:
    return _grouped(documents, lambda d: len(d[2]) // array(d[1]).itemsize, BLOCK_IDS)


def ids_by_frequency(documents: RDD) -> np.ndarray:
    """All ids in use, the most frequent first and equal ones by id: at most the whole vocabulary."""

    def count(rows: Iterator[tuple]) -> Iterator[np.ndarray]:
        counts = np.zeros(1, np.int64)
        for block in _blocks(rows):
            counts = added(counts, np.bincount(_joined(block)))
        yield counts

    def added(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = sorted((a, b), key=len)
        b[: len(a)] += a
        return b

    uses = documents.mapPartitions(count).treeAggregate(np.zeros(1, np.int64), added, added)
    return np.argsort(-uses, kind="stable")[: np.count_nonzero(uses)]


def packed_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """The control and data bytes of unsigned 32-bit numbers."""
    less_one = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    used = np.arange(4) <= less_one[:, None]
    fours = np.pad(less_one, (0, -len(ranks) % 4)).reshape(-1, 4)
    control = fours @ np.array([1, 4, 16, 64], np.uint8)
    return control.tobytes(), ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpacked_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that :func:`packed_ranks` has packed."""
    less_one = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    whole = np.zeros((count, 4), np.uint8)
    whole[np.arange(4) <= less_one[:, None]] = np.frombuffer(data, np.uint8)
    return whole.view("<u4").reshape(-1)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str | None = None, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Tokenise whole documents and write their ids below ``path``, which must not exist yet.

    A missing text is empty and has the end id alone.  Documents without an id
    come first, and those that share an id lie side by side in the order of
    their contents.  An empty table gives files without blocks.  The tokenizer
    file must lie at the same path on every machine; by default it is
    ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Counting leaves the ordered ids in shuffle files, from which the blocks are then made.
    documents = ordered_ids(docs, tokenizer_path, doc_id, text)
    by_rank = ids_by_frequency(documents)
    spark.createDataFrame(list(enumerate(by_rank.tolist())), "rank long, id long").coalesce(1).write.parquet(f"{path}/ranks")
    rank_of = np.zeros(by_rank.max(initial=0) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))

    def pack(part: int, rows: Iterator[tuple]) -> Iterator[tuple]:
        before = 0
        for block, group in enumerate(_blocks(rows)):
            ids = _joined(group)
            lengths = [len(own) // ids.itemsize for _, _, own in group]
            control, data = packed_ranks(rank_of[ids])
            yield part, block, before, len(ids), [name for name, *_ in group], lengths, bytearray(control), bytearray(data)
            before += len(ids)

    schema = (
        f"part long, block long, before long, n_ids long, documents array<{dict(docs.dtypes)[doc_id]}>, "
        "lengths array<long>, control binary, data binary"
    )
    blocks = spark.createDataFrame(documents.mapPartitionsWithIndex(pack), schema, verifySchema=False)
    blocks.write.option("compression", "zstd").parquet(f"{path}/blocks")


def token_of_rank(spark: SparkSession, path: str) -> np.ndarray:
    """The token id of every rank: at most one number for each entry of the vocabulary."""
    return np.array([row["id"] for row in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], np.uint32)


def read_token_files(spark: SparkSession, path: str, doc_id: str = "doc_id") -> DataFrame:
    """The documents below ``path``: their id, ``start`` (ids of all documents before), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit numbers, the end id included.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    by_rank = token_of_rank(spark, path)
    sizes = dict(blocks.groupBy("part").agg(F.sum("n_ids")).orderBy("part").collect())  # one number a file
    earlier = dict(zip(sizes, accumulate(sizes.values(), initial=0)))
    element = blocks.schema["documents"].dataType.elementType.simpleString()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, before, count, names, lengths, control, data = (column[i] for column in batch.columns)
                ids = by_rank[unpacked_ranks(control.as_buffer(), data.as_buffer(), count.as_py())].tobytes()
                sizes = lengths.values.to_numpy()
                ends = np.cumsum(sizes)
                first = earlier[part.as_py()] + before.as_py()
                yield pa.record_batch({
                    doc_id: names.values, "start": first + ends - sizes, "n_tokens": sizes,
                    "ids": [ids[4 * a : 4 * b] for a, b in zip(ends - sizes, ends)],
                })

    columns = blocks.select("part", "before", "n_ids", "documents", "lengths", "control", "data")
    return columns.mapInArrow(unpack, f"`{doc_id}` {element}, start long, n_tokens long, ids binary")
