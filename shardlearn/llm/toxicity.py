"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary texts.

A model's probability of a word comes from its continuation count, the number
of different words that it follows in the texts of the class, with absolute
discounting.  The discounted mass backs off to counts that both classes share,
so words that are rare or new speak for neither class.  A text is judged by
how much likelier the toxic model finds it per word: over the whole text, and
at its most telling word, because a few insults disappear in the average of a
long text.  Ratios of whole bigrams are left out: phrases repeated in a few
training texts would outweigh every insult.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardlearn.llm.words import text_blocks, window_codes, word_codes

#: Labelled texts of each class that the models are fitted on, at most.
SAMPLE = 3000
THRESHOLD = 0.3
#: Shared count that every word has before any is seen.
UNIFORM = 20


class ToxicityModel(NamedTuple):
    """Log-likelihood ratios (toxic over ordinary) of words, and their calibration."""

    words: np.ndarray  # sorted codes
    ratios: np.ndarray
    weights: np.ndarray  # logistic weights of the two measures, and the intercept

    def measures(self, texts: Sequence[str | None]) -> np.ndarray:
        """Per text: mean ratio over all words, and highest ratio of a single word."""
        codes, counts = word_codes(texts)
        result = np.zeros((len(texts), 2))
        if not (len(codes) and len(self.words)):
            return result
        at = np.minimum(np.searchsorted(self.words, codes), len(self.words) - 1)
        ratio = np.where(self.words[at] == codes, self.ratios[at], 0.0)
        filled = counts > 0
        starts = (np.cumsum(counts) - counts)[filled]
        result[filled, 0] = np.add.reduceat(ratio, starts) / counts[filled]
        result[filled, 1] = np.maximum.reduceat(ratio, starts)
        return result

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """The probability that each text is toxic."""
        return _logistic(self.measures(texts) @ self.weights[:2] + self.weights[2])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _continuations(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted word codes, and how many different words each one follows."""
    codes, counts = word_codes(texts)
    pairs, _ = window_codes(codes, counts, 2)
    owners = np.repeat(np.arange(len(counts)), counts)
    second = np.flatnonzero(owners[1:] == owners[:-1]) + 1
    _, first_seen = np.unique(pairs, return_index=True)
    return np.unique(codes[second][first_seen], return_counts=True)


def _ratios(toxic: Sequence[str | None], ordinary: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All words of both classes and the log ratio of their probabilities."""
    classes = [_continuations(toxic), _continuations(ordinary)]
    words = np.union1d(classes[0][0], classes[1][0])
    counts = np.zeros((2, len(words)))
    for row, (codes, found) in zip(counts, classes):
        row[np.searchsorted(words, codes)] = found
    shared = counts.sum(axis=0) + UNIFORM
    shared /= shared.sum()
    logs = []
    for row in counts:
        once, twice = (row == 1).sum(), (row == 2).sum()
        discount = np.clip(once / max(once + 2 * twice, 1), 0.1, 0.95)
        own = np.maximum(row - discount, 0) / max(row.sum(), 1)
        logs.append(np.log(own + (1 - own.sum()) * shared))
    return words, logs[0] - logs[1]


def fit(toxic: Sequence[str | None], ordinary: Sequence[str | None], toxic_share: float) -> ToxicityModel:
    """Fit both models on every second text, and their calibration on the others.

    ``toxic_share`` is how common toxic texts really are; the samples need not
    reflect it.  Without texts of both classes every score is ``toxic_share``.
    """
    share = min(max(toxic_share, 1e-4), 1 - 1e-4)
    prior = np.array([0.0, 0.0, np.log(share / (1 - share))])
    model = ToxicityModel(*_ratios(toxic[::2], ordinary[::2]), prior)
    if not (toxic[1::2] and ordinary[1::2]):
        return model
    unseen = [model.measures(texts[1::2]) for texts in (toxic, ordinary)]
    x = np.concatenate(unseen)
    x = np.column_stack((x, np.ones(len(x))))
    is_toxic = np.repeat([1.0, 0.0], [len(u) for u in unseen])
    importance = np.where(is_toxic == 1, share / len(unseen[0]), (1 - share) / len(unseen[1])) * len(x)
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    centre[2], spread[2] = 0.0, 1.0
    z, weights = (x - centre) / spread, np.zeros(3)
    for _ in range(50):  # Newton steps with a slight pull towards zero
        guess = _logistic(z @ weights)
        slope = z.T @ (importance * (guess - is_toxic)) + 0.1 * weights
        bend = (z * (importance * guess * (1 - guess))[:, None]).T @ z + 0.1 * np.eye(3)
        weights -= np.linalg.solve(bend, slope)
    scaled = weights / spread
    scaled[2] = weights[2] - (weights[:2] * centre[:2] / spread[:2]).sum()
    return model._replace(weights=scaled)


def fit_on(labelled: DataFrame, docs: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on at most ``sample`` texts of each class.

    ``labelled`` has ``doc_id`` and ``toxic`` (1, 0; others are ignored), and
    every text of ``docs`` with a label can be drawn: the choice follows a hash
    of the id.
    """
    rows = labelled.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    sizes = {r[0]: r[1] for r in rows.groupBy("toxic").count().collect()}
    drawn = [
        rows.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        for kind in (1, 0)
    ]
    chosen = F.broadcast(drawn[0].unionByName(drawn[1]))  # at most two samples of ids
    found = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "toxic", "text").collect()
    found.sort(key=lambda r: str(r["doc_id"]))
    texts = {kind: [r["text"] for r in found if r["toxic"] == kind] for kind in (1, 0)}
    return fit(texts[1], texts[0], sizes.get(1, 0) / max(sum(sizes.values()), 1))


def toxicity_scores(
    docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id`` and ``score``, the probability of being toxic, for every whole text.

    Null and empty texts are scored like a text whose words say nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = ToxicityModel(*shared.value)
        for batch in batches:
            ids, texts = batch.iloc[:, 0], batch.iloc[:, 1].tolist()
            for block in text_blocks(texts):
                yield pd.DataFrame({doc_id: ids[block], "score": own.score(texts[block])})

    return docs.select(doc_id, text).mapInPandas(
        scan, f"`{doc_id}` {dict(docs.dtypes)[doc_id]}, score double"
    )


def fold(folds: int, doc_id: str = "doc_id") -> Column:
    """A stable fold number of a document, from its id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds
