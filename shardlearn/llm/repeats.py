"""Passages that stand earlier in the corpus, removed word by word.

A window of 20 words is a repeat if the same words start anywhere earlier.
Every task turns its windows into 64-bit codes and deals them to shards by
code, as packed arrays rather than rows.  A shard sorts its codes, keeps the
first place of each, and reports the others back to their documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardlearn.llm.tables import with_row_key
from shardlearn.llm.words import SPACED, text_blocks, window_codes, word_codes

WINDOW = 20
#: Characters of text whose windows are packed together.
BLOCK_CHARS = 1 << 23
_PACKED = (
    "shard int, block binary, home boolean, codes binary, steps binary, "
    "docs binary, firsts binary, repeats binary"
)
_ANSWER = "block binary, docs binary, firsts binary, repeats binary"


def _pack_positions(positions: np.ndarray, wide: bool) -> bytes:
    """Rising positions as small steps; the largest value means: go on with the next step."""
    kind = np.uint16 if wide else np.uint8
    most = np.iinfo(kind).max
    more, rest = np.divmod(np.diff(positions, prepend=0), most)
    steps = np.full(len(positions) + int(more.sum()), most, dtype=kind)
    steps[np.cumsum(more + 1) - 1] = rest
    return bytes([wide]) + steps.tobytes()


def _unpack_positions(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(packed, dtype=np.uint16 if packed[0] else np.uint8, offset=1)
    return np.cumsum(steps, dtype=np.int64)[steps != np.iinfo(steps.dtype).max]


def _later(codes: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Indices of the windows whose code also occurs at a smaller (document, start)."""
    order = np.argsort(codes, kind="stable")
    same = codes[order][1:] == codes[order][:-1]
    shared = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]
    shared = shared[np.lexsort((starts[shared], docs[shared], codes[shared]))]
    code, doc, start = codes[shared], docs[shared], starts[shared]
    opens = np.concatenate(([True], code[1:] != code[:-1]))
    first = np.flatnonzero(opens)[np.cumsum(opens) - 1] if len(shared) else np.zeros(0, np.int64)
    return shared[(doc != doc[first]) | (start != start[first])]


def _packed(ids: np.ndarray, texts: list[str | None], shards: int) -> pd.DataFrame:
    """The windows of some texts, dealt to shards.

    Windows that repeat an earlier one of the same texts are known already:
    only their places travel, so a passage shared by very many documents sends
    one code per block of text.
    """
    codes, counts = word_codes(texts, SPACED, fold_case=False)
    windows, owners = window_codes(codes, counts, WINDOW)
    held = np.bincount(owners, minlength=len(texts))
    firsts = np.cumsum(held) - held
    later = np.zeros(len(windows), dtype=bool)
    later[_later(windows, ids[owners], np.arange(len(windows)) - firsts[owners])] = True
    place = np.flatnonzero(~later)
    shard = (windows[place] >> np.uint64(40)).astype(np.int64) % shards
    order = np.argsort(shard, kind="stable")
    bounds = np.searchsorted(shard[order], np.arange(shards + 1))
    known = np.flatnonzero(later)
    tables = ids.tobytes(), firsts.astype(np.uint32).tobytes()
    block = hashlib.blake2b(tables[0], digest_size=12).digest()
    home = block[0] % shards  # this shard's answer also names the block's documents
    rows = []
    for i in range(shards):
        own = place[order[bounds[i] : bounds[i + 1]]]
        if len(own) or i == home:
            packed = [_pack_positions(x, shards > 128) for x in (own, known if i == home else known[:0])]
            rows.append((i, block, i == home, windows[own].tobytes(), packed[0], *tables, packed[1]))
    names = ["shard", "block", "home", "codes", "steps", "docs", "firsts", "repeats"]
    return pd.DataFrame(rows, columns=names)


def _repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From one shard's windows: the positions of repeats, by block of text."""
    answers, codes, positions, docs, starts = [], [], [], [], []
    for batch in batches:
        for row in batch.itertuples(index=False):
            position = _unpack_positions(row.steps)
            firsts = np.frombuffer(row.firsts, dtype=np.uint32).astype(np.int64)
            owner = np.searchsorted(firsts, position, side="right") - 1
            codes.append(np.frombuffer(row.codes, dtype=np.uint64))
            positions.append(position.astype(np.uint32))
            docs.append(np.frombuffer(row.docs, dtype=np.int64)[owner])
            starts.append((position - firsts[owner]).astype(np.int32))
            told = (row.docs, row.firsts, row.repeats) if row.home else (b"", b"", b"")
            answers.append((row.block, *told))
    if not answers:
        return
    later = np.zeros(sum(map(len, codes)), dtype=bool)
    later[_later(np.concatenate(codes), np.concatenate(docs), np.concatenate(starts))] = True
    at, rows = 0, []
    for (block, ids, firsts, known), position in zip(answers, positions):
        found = position[later[at : at + len(position)]]
        at += len(position)
        if known:
            found = np.union1d(found, _unpack_positions(known))
        rows.append((block, ids, firsts, _pack_positions(found.astype(np.int64), True)))
    yield pd.DataFrame(rows, columns=["block", "docs", "firsts", "repeats"])


def _by_document(answers: pd.DataFrame) -> pd.DataFrame:
    """All shards' answers for one block of text: the start words of repeats, by document."""
    home = answers[answers["docs"].str.len() > 0].iloc[0]
    ids = np.frombuffer(home["docs"], dtype=np.int64)
    firsts = np.frombuffer(home["firsts"], dtype=np.uint32).astype(np.int64)
    position = np.unique(np.concatenate([_unpack_positions(x) for x in answers["repeats"]]))
    owner = np.searchsorted(firsts, position, side="right") - 1
    start = (position - firsts[owner]).astype(np.uint32)
    found, at = np.unique(owner, return_index=True)
    parts = [x.tobytes() for x in np.split(start, at[1:])] if len(found) else []
    return pd.DataFrame({"_doc": ids[found], "starts": parts})


def _kept(text: str | None, starts: list[bytes] | None) -> tuple[int, int, str]:
    words = (text or "").encode().split()
    if starts is None or not len(starts):
        return len(words), 0, b" ".join(words).decode()
    at = np.frombuffer(b"".join(starts), dtype=np.uint32)
    depth = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + WINDOW, minlength=len(words) + 1)
    stays = np.cumsum(depth[: len(words)]) == 0
    kept = [words[i] for i in np.flatnonzero(stays)]
    return len(words), len(words) - len(kept), b" ".join(kept).decode()


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the words of windows that occur earlier in the corpus.

    Documents are ordered by ``doc_id``, an integer; null ids come first, and
    rows with the same id or none follow each other as they are read.
    Returns the id, ``n_words``, ``n_removed`` and ``kept``, the remaining words
    joined by spaces.  All windows are judged on the texts as given.  Null and
    empty texts have no words; texts under 20 words never change.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = with_row_key(docs.select(doc_id, text), doc_id, "_doc", nulls_first=True)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts = batch.iloc[:, 0].to_numpy(dtype=np.int64), batch.iloc[:, 1].tolist()
            for block in text_blocks(texts, BLOCK_CHARS):
                yield _packed(ids[block], texts[block], shards)

    repeats = (
        docs.select("_doc", text)
        .mapInPandas(deal, _PACKED)
        .repartitionById(shards, F.col("shard"))
        .mapInPandas(_repeated, _ANSWER)
        .groupBy("block")
        .applyInPandas(_by_document, "_doc long, starts binary")
        .groupBy("_doc")
        .agg(F.collect_list("starts").alias("starts"))
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [_kept(*x) for x in zip(batch.iloc[:, 1], batch.iloc[:, 2])]
            result = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"], index=batch.index)
            result.insert(0, doc_id, batch.iloc[:, 0])
            yield result

    return (
        docs.join(repeats, "_doc", "left")
        .select(doc_id, text, "starts")
        .mapInPandas(cut, f"`{doc_id}` {dict(docs.dtypes)[doc_id]}, n_words long, n_removed long, kept string")
    )
