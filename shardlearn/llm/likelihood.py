"""Log-probability of documents under a unigram model that can spell any word.

The pieces of a public subword vocabulary are weighted by its own scores.  A
word's spelling probability sums over all ways to segment it into pieces: the
forward recursion over the lattice of pieces.  One pass over the distinct
training words adapts the scores to how the corpus spells.  Words of the
training texts are entries of the lattice too, weighted by their counts; the
mass they leave to new words is the share of words seen once.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched
from math import exp, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shardlearn.llm.tables import saved
from shardlearn.llm.words import text_blocks, word_codes

#: Frequent words whose probabilities every task holds; the others are joined.
FREQUENT = 500_000
#: Distinct words that a task counts before it passes them on.
COUNTED = 500_000
LN10 = log(10)
#: The end of a text counts as a word of its own.
END = " "
#: The mark that the vocabulary puts before a word.
WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
BYTE_PIECE = re.compile("<0x[0-9A-F]{2}>")
PRIOR = 1000


class PieceLattice:
    """All segmentations of a word into the pieces of a vocabulary."""

    def __init__(self, scores: dict[str, float]):
        """``scores`` are log-probabilities; pieces like ``<0xE9>`` stand for single bytes."""
        self.pieces = {x: score for x, score in scores.items() if not BYTE_PIECE.fullmatch(x)}
        self.bytes = [scores.get(f"<0x{i:02X}>", -20.0) for i in range(256)]
        self.longest = max(map(len, self.pieces))

    def _forward(self, word: str) -> tuple[list[float], list[list[tuple[int, float]]]]:
        """Log-probability of each beginning of the word, and the last pieces that lead there."""
        text = WORD_START + word
        pieces, longest = self.pieces, self.longest
        forward, steps = [0.0], [[]]
        for end in range(1, len(text) + 1):
            ways = [
                (start, forward[start] + pieces[piece])
                for start in range(max(0, end - longest), end)
                if (piece := text[start:end]) in pieces
            ]
            if text[end - 1] not in pieces:
                spelled = text[end - 1].encode("utf-8", "surrogatepass")
                ways.append((end - 1, forward[-1] + sum([self.bytes[b] for b in spelled])))
            if len(ways) == 1:
                forward.append(ways[0][1])
            else:
                best = max([x for _, x in ways])
                forward.append(best + log(sum([exp(x - best) for _, x in ways])))
            steps.append(ways)
        return forward, steps

    def log_probability(self, word: str) -> float:
        """Log of the summed probability of all segmentations of ``word``."""
        return self._forward(word)[0][-1]

    def count_pieces(self, words: Iterable[str]) -> dict[str, float]:
        """How often each piece is expected in ``words``, over all segmentations."""
        found: dict[str, float] = defaultdict(float)
        for word in words:
            text = WORD_START + word
            forward, steps = self._forward(word)
            weight = [0.0] * len(text) + [1.0]
            for end in range(len(text), 0, -1):
                if weight[end] > 1e-6:
                    for start, way in steps[end]:
                        share = weight[end] * exp(way - forward[end])
                        weight[start] += share
                        found[text[start:end]] += share
        return found


def vocabulary_scores(path: str) -> dict[str, float]:
    """The pieces of a vocabulary file and their scores as log-probabilities.

    Some files hold ranks instead; a piece's frequency is then taken to fall
    as one over its rank.
    """
    model = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i))]
    scores = np.array([model.get_score(i) for i in ids])
    if scores.min() < -1000:
        scores = -np.log(10 - scores)
    scores -= np.log(np.exp(scores).sum())
    return dict(zip([model.id_to_piece(i) for i in ids], scores.tolist()))


def adapt(scores: dict[str, float], words: DataFrame) -> dict[str, float]:
    """Re-weight the pieces by their expected use in the distinct ``words``.

    The given scores count as ``PRIOR`` uses, so no piece loses all weight.
    Only one row per piece reaches the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = PieceLattice(scores)
        for batch in batches:
            found = lattice.count_pieces(batch["word"])
            yield pd.DataFrame({"piece": list(found), "uses": list(found.values())})

    counted = words.select("word").mapInPandas(count, "piece string, uses double")
    uses = {r[0]: r[1] for r in counted.groupBy("piece").agg(F.sum("uses")).collect() if r[0] in scores}
    total = sum(uses.values()) + PRIOR
    return {x: log((uses.get(x, 0.0) + PRIOR * exp(score)) / total) for x, score in scores.items()}


def count_words(docs: DataFrame, learns: Column, text: str = "text") -> DataFrame:
    """Every word of ``docs``: ``uses`` in all texts, and ``n`` in those where ``learns`` holds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {True: Counter(), False: Counter()}

        def rows() -> Iterator[pa.RecordBatch]:
            for learned, counts in found.items():
                for part in batched(counts.items(), 10_000):
                    uses = [n for _, n in part]
                    columns = [[w.decode() for w, _ in part], uses, uses if learned else [0] * len(uses)]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["word", "uses", "n"])
                counts.clear()

        for batch in batches:
            for content, learned in zip(*[column.to_pylist() for column in batch.columns]):
                counts = found[bool(learned)]
                counts.update((content or "").encode().lower().split())
                counts[END.encode()] += 1
                if len(counts) > COUNTED:
                    yield from rows()
        yield from rows()

    words = docs.select(text, learns.alias("learns")).mapInArrow(count, "word string, uses long, n long")
    return words.groupBy("word").agg(F.sum("uses").alias("uses"), F.sum("n").alias("n"))


def _with_spelling(words: DataFrame, scores: dict[str, float]) -> DataFrame:
    """Replace each word by its code, and add the log-probability of its spelling."""

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = PieceLattice(scores)
        for batch in batches:
            texts = batch.pop("word").tolist()
            codes, counts = word_codes(texts)
            batch["code"] = np.zeros(len(batch), dtype=np.int64)
            batch.loc[counts > 0, "code"] = codes.view(np.int64)
            batch["spelling"] = [0.0 if x == END else lattice.log_probability(x) for x in texts]
            yield batch

    return words.mapInPandas(spell, "uses long, n long, code long, spelling double")


def score_documents(
    docs: DataFrame,
    learns: Column,
    vocabulary_path: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Score every whole text with a model of the texts where ``learns`` holds.

    Returns the document's id, ``n_tokens`` (its words, and one for its end),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score`` (log10
    probability with one added to every count) and ``score`` (that of the lattice
    model).  Null and empty texts consist of their end.  The vocabulary file must
    lie at the same path on every machine; by default it is ``piece_bpe_32k.model``
    in ``$TOKENIZER_DIR``.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = saved(count_words(docs, learns, text), "word-counts")
    scores = adapt(vocabulary_scores(path), counted.where((F.col("n") > 0) & (F.col("word") != END)))
    words = saved(_with_spelling(counted, scores), "words")
    total, known, once = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1)
    ).first()
    new = min(max(once, 1) / max(total, 1), 0.5) if total else 1.0
    seen = F.col("n") / max(total, 1)
    words = words.select(
        "code",
        "uses",
        (F.col("n") > 0).cast("int").alias("known"),
        F.log10((F.col("n") + 1) / F.lit(float(total + known + 1))).alias("base"),
        # A word's long spelling can be far below the smallest double, so stay with logarithms.
        F.when(seen > 0, F.log10((1 - new) * seen + new * F.exp("spelling")))
        .otherwise(F.lit(log(new) / LN10) + F.col("spelling") / LN10)
        .alias("model"),
    )
    # Words by frequency class: the most frequent classes that fit are held by every task.
    level = F.floor(4 * F.log2("uses"))
    least, held = None, 0
    for r in words.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        held += r["count"]
        if held > FREQUENT:
            break
        least = r["level"]
    frequent = words.where(level >= least) if least is not None else words.limit(0)
    rare = words.where(level < least) if least is not None else words
    table = frequent.select("code", "known", "base", "model").toPandas()  # FREQUENT rows at most
    table["code"] = table["code"].to_numpy().view(np.uint64)
    table = table.sort_values("code")
    shared = docs.sparkSession.sparkContext.broadcast([table[c].to_numpy() for c in table])
    (end,) = words.where(F.col("code") == 0).select("known", "base", "model").take(1) or [(0, 0.0, 0.0)]
    end = tuple(end)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes_held, *values = shared.value
        for batch in batches:
            ids, texts = batch.iloc[:, 0], batch.iloc[:, 1].tolist()
            for block in text_blocks(texts):
                codes, counts = word_codes(texts[block])
                at = np.searchsorted(codes_held, codes)
                at[at == len(codes_held)] = 0
                held = codes_held[at] == codes if len(codes_held) else np.zeros(len(codes), bool)
                owners = np.repeat(np.arange(len(counts)), counts)
                sums = [
                    np.bincount(owners[held], weights=v[at[held]], minlength=len(counts)) + last
                    for v, last in zip(values, end)
                ]
                unheld = np.bincount(owners[~held], minlength=len(counts))
                others = np.split(codes[~held].view(np.int64), np.cumsum(unheld)[:-1])
                yield pd.DataFrame(
                    {
                        doc_id: ids[block],
                        "n_tokens": counts + 1,
                        "known": sums[0].astype(np.int64),
                        "base": sums[1],
                        "model": sums[2],
                        "others": others,
                    }
                )

    kind = dict(docs.dtypes)[doc_id]
    schema = f"`{doc_id}` {kind}, n_tokens long, known long, base double, model double, others array<long>"
    scored = docs.select(doc_id, text).mapInPandas(scan, schema)
    scored = saved(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    rest = (
        scored.select("row", F.explode("others").alias("code"))
        .join(rare, "code")
        .groupBy("row")
        .agg(*[F.sum(c).alias(f"rare_{c}") for c in ("known", "base", "model")])
    )

    def whole(name: str) -> Column:
        return F.col(name) + F.coalesce(F.col(f"rare_{name}"), F.lit(0))

    return scored.join(rest, "row", "left").select(
        doc_id,
        "n_tokens",
        whole("known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        whole("base").alias("base_score"),
        whole("model").alias("score"),
    )
