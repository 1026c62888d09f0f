"""Benchmark passages in training documents, found with a suffix automaton of the test items.

The test items are normalised to lower-case words and inserted into one
generalised suffix automaton.  Training words stream through it while it
tracks the length of the longest match that ends at each word.  Wherever that
length reaches the window, the last ``window`` words are a benchmark passage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardlearn.llm.tables import saved
from shardlearn.llm.words import ALPHANUMERIC, text_blocks, window_codes, word_codes

WINDOW = 13
#: Characters of test items in one automaton; a larger benchmark takes several, one scan each.
ITEM_CHARS = 1_000_000


class ItemAutomaton:
    """Generalised suffix automaton over the word codes of test items.

    An item shorter than ``window`` counts as found where all of it occurs.
    """

    def __init__(self, items: Iterable[tuple[str, str | None]], window: int = WINDOW):
        self.window = window
        self.steps: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        names, texts = [], []
        for name, text in items:
            names.append(name)
            texts.append(text)
        codes, counts = word_codes(texts, ALPHANUMERIC) if texts else (np.zeros(0, np.uint64), [])
        pairs, _ = window_codes(codes, np.asarray(counts, dtype=np.int64), 2)
        self.words, self.pairs = _seen(codes), _seen(pairs)
        words = np.split(codes, np.cumsum(counts)[:-1]) if len(names) else []
        self.shortest = min([window, *(len(x) for x in words if len(x))])
        ends = []
        for item in words:
            state = 0
            for word in item.tolist():
                state = self._extend(state, word)
            ends.append(state)
        #: Items whose passage ends in a state: whole short items, or windows of the others.
        self.short: dict[int, set[str]] = {}
        self.passages: dict[int, set[str]] = {}
        for name, item in zip(names, words):
            state = 0
            for i, word in enumerate(item.tolist(), 1):
                state = self.steps[state][word]
                if i >= window:
                    state = self._window_state(state)
                    self.passages.setdefault(state, set()).add(name)
            if 0 < len(item) < window:
                self.short.setdefault(state, set()).add(name)

    def _add(self, length: int, link: int, steps: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.steps.append(steps)
        return len(self.length) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """A copy of ``target`` for the sequences that end in ``state`` plus ``word``."""
        copy = self._add(self.length[state] + 1, self.link[target], dict(self.steps[target]))
        self.link[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        known = self.steps[last].get(word)
        if known is not None:
            exact = self.length[known] == self.length[last] + 1
            return known if exact else self._split(last, word, known)
        state = self._add(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = state
            last = self.link[last]
        if last >= 0:
            target = self.steps[last][word]
            exact = self.length[target] == self.length[last] + 1
            self.link[state] = target if exact else self._split(last, word, target)
        return state

    def _window_state(self, state: int) -> int:
        """The state of the last ``window`` words of a match that ends in ``state``."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def match(self, words: list[int]) -> tuple[list[tuple[int, int]], set[str]]:
        """Passages in ``words`` as merged [start, end) word spans, and the items they are from."""
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        state = matched = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.steps[state]:
                state = self.link[state]
                matched = self.length[state]
            if word not in self.steps[state]:
                continue
            state = self.steps[state][word]
            matched += 1
            size = 0
            if matched >= self.window:
                size = self.window
                found |= self.passages[self._window_state(state)]
            if self.short:
                at = state if matched == self.length[state] else self.link[state]
                while at > 0:
                    if at in self.short:
                        found |= self.short[at]
                        size = max(size, self.length[at])
                    at = self.link[at]
            if size:
                start = end - size
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, end))
        return spans, found


def _seen(codes: np.ndarray) -> np.ndarray:
    """A table over the low 20 bits of the codes: False means that no such code is present."""
    table = np.zeros(1 << 20, dtype=bool)
    table[codes & np.uint64((1 << 20) - 1)] = True
    return table


def _known(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return table[codes & np.uint64((1 << 20) - 1)]


def _stretches(automaton: ItemAutomaton, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """[start, end) word ranges whose words and neighbouring pairs all occur in the items.

    Every passage lies within one stretch; most words lie in none.
    """
    known = _known(automaton.words, codes)
    joined = np.zeros(len(codes), dtype=bool)  # with the word before
    owners = np.repeat(np.arange(len(counts)), counts)
    pairs, _ = window_codes(codes, counts, 2)
    joined[1:][owners[1:] == owners[:-1]] = _known(automaton.pairs, pairs)
    starts = np.flatnonzero(known & ~(joined & np.concatenate(([False], known[:-1]))))
    after = np.concatenate((~known[1:] | ~joined[1:], [True]))[: len(codes)]
    ends = np.flatnonzero(known & after) + 1
    long = ends - starts >= automaton.shortest
    return np.stack((starts[long], ends[long]), axis=1)


def _matches(automaton: ItemAutomaton, texts: list[str | None]) -> tuple[np.ndarray, list, list]:
    codes, counts = word_codes(texts, ALPHANUMERIC)
    spans: list[list[dict]] = [[] for _ in texts]
    found: list[set[str]] = [set() for _ in texts]
    first = np.cumsum(counts) - counts
    for start, end in _stretches(automaton, codes, counts).tolist():
        here, items = automaton.match(codes[start:end].tolist())
        if here:
            text = int(np.searchsorted(first, start, side="right")) - 1
            offset = start - int(first[text])
            spans[text] += [{"start": a + offset, "end": b + offset} for a, b in here]
            found[text] |= items
    return counts, spans, [sorted(x) for x in found]


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Benchmark passages of every document.

    Returns one row per document: its id, ``n_words``, ``spans`` (word ranges
    [start, end) covered by passages; they may overlap if the benchmark needs
    several automata) and ``items`` (ids of the items found, as strings).
    Null and empty texts have no words, spans or items; null item ids count as
    an empty string, and items without words are never found.
    Documents are scanned once for every ``ITEM_CHARS`` characters of test items.
    Every row has a result of its own, also if it shares its id or has none.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"),
        F.col(item_text).alias("passage"),
    )
    total = items.agg(F.coalesce(F.sum(F.length("passage")), F.lit(0))).first()[0]
    parts = max(1, -(-total // ITEM_CHARS))
    kind = dict(docs.dtypes)[doc_id]
    schema = f"_row long, `{doc_id}` {kind}, n_words long, spans array<struct<start:long,end:long>>, items array<string>"
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), doc_id, text)
    if parts > 1:  # so that all scans see the same keys
        rows = saved(rows, "numbered-documents")
    scans = []
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item", "passage"), F.lit(parts)) == part)
        shared = spark.sparkContext.broadcast([tuple(x) for x in chosen.collect()])

        def scan(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            automaton = ItemAutomaton(shared.value, window)
            for batch in batches:
                rows, ids, texts = batch.iloc[:, 0], batch.iloc[:, 1], batch.iloc[:, 2].tolist()
                for block in text_blocks(texts):
                    n_words, spans, found = _matches(automaton, texts[block])
                    yield pd.DataFrame(
                        {"_row": rows[block], doc_id: ids[block], "n_words": n_words, "spans": spans, "items": found}
                    )

        scans.append(rows.mapInPandas(scan, schema))
    if parts == 1:
        return scans[0].drop("_row")
    every = scans[0]
    for other in scans[1:]:
        every = every.unionByName(other)
    return every.groupBy("_row").agg(
        F.first(doc_id).alias(doc_id),
        F.first("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
    ).drop("_row")


def covered_words(spans: str = "spans") -> Column:
    """The number of words that the sorted spans cover, overlaps counted once."""
    return F.aggregate(
        spans,
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("last")),
        lambda done, x: F.struct(
            (done.words + F.greatest(F.lit(0), x.end - F.greatest(x.start, done.last))).alias("words"),
            F.greatest(done.last, x.end).alias("last"),
        ),
        lambda done: done.words,
    )


def contaminated(n_hit: str = "n_hit", n_words: str = "n_words") -> Column:
    """Whether benchmark passages cover at least one word in twenty."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))
