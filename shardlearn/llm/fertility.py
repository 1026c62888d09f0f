"""Quality rules from tokeniser fertility: how a public vocabulary breaks a text up.

Ordinary prose gives a steady number of characters per token, hardly any byte
fallback and a high entropy of tokens.  Symbol noise, shouting, tables and
loops leave the band of their language or script on at least one measure.
"""

from __future__ import annotations

import os
from array import array
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\v\f"
KNOWN_WORDS = 1_000_000


class Band(NamedTuple):
    """Limits for texts worth keeping; entropy is relative to that of all-different tokens."""

    least_chars_per_token: float
    most_chars_per_token: float
    most_byte_share: float
    most_symbol_share: float
    least_entropy: float


#: By language; any other language gets the last, widest band.
BANDS = {
    "en": Band(1.8, 8.0, 0.05, 0.1, 0.4),
    "de": Band(1.8, 8.0, 0.05, 0.1, 0.4),
    "fr": Band(1.6, 8.0, 0.05, 0.1, 0.4),
    "es": Band(1.6, 8.0, 0.05, 0.1, 0.4),
    "": Band(0.3, 12.0, 0.7, 0.2, 0.3),
}


class WordPieces:
    """The piece ids of single words as 16-bit numbers, remembered once encoded."""

    def __init__(self, model: SentencePieceProcessor):
        self.known: dict[bytes, bytes] = {}
        self.model = model
        self.byte_ids = np.zeros(1 << 16, dtype=bool)
        self.byte_ids[[i for i in range(model.get_piece_size()) if model.is_byte(i)]] = True

    def measure(self, words: list[bytes]) -> tuple[int, float, float]:
        """Tokens, byte-fallback share and relative token entropy of a text's words."""
        known = self.known
        if len(known) > KNOWN_WORDS:
            known.clear()
        new = list(set(words).difference(known))
        for word, ids in zip(new, self.model.encode([x.decode() for x in new], num_threads=1)):
            known[word] = array("H", ids).tobytes()
        ids = np.frombuffer(b"".join(map(known.__getitem__, words)), dtype=np.uint16)
        if len(ids) < 2:
            return len(ids), float(self.byte_ids[ids].sum()), 1.0
        ordered = np.sort(ids)
        counts = np.diff(np.flatnonzero(np.diff(ordered, prepend=-1, append=-1)))
        entropy = np.log2(len(ids)) - (counts * np.log2(counts)).sum() / len(ids)
        return len(ids), float(self.byte_ids[ids].mean()), float(entropy / np.log2(len(ids)))


@cache
def word_pieces(path: str) -> WordPieces:
    """The words known in this process, kept from task to task."""
    return WordPieces(SentencePieceProcessor(model_file=path))


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that occurs at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered[i : i + 3] = b"\1\1\1"
    return sum(covered)


def repeated_lines(text: str) -> int:
    """How many lines with a word equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return len(lines) - len(set(lines))


def quality_measures(
    docs: DataFrame,
    model_path: str | None = None,
    bands: Mapping[str, Band] = BANDS,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Word counts, repetition and tokeniser fertility of every document, and whether to keep it.

    Rejected are texts under 50 words, texts with more than half of their
    words in repeated three-word windows, and texts outside the band of their
    language.  Null and empty texts have no words and are rejected.  The
    vocabulary must lie at the same path on every machine; by default it is
    ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def measured(content: str | None, language: str | None) -> tuple:
        content = content or ""
        words = content.encode().split()
        chars = len(content) - sum(map(content.count, SPACES))
        symbols = sum(map(content.count, SYMBOLS))
        repeats = repeated_words(words)
        tokens, byte_share, entropy = word_pieces(path).measure(words)
        failed = len(words) < 50 or 100 * repeats > 50 * len(words)
        per_token = chars / max(tokens, 1)
        band = bands.get(language or "", bands[""])
        kept = (
            not failed
            and band.least_chars_per_token <= per_token <= band.most_chars_per_token
            and byte_share <= band.most_byte_share
            and symbols <= band.most_symbol_share * chars
            and entropy >= band.least_entropy
        )
        lines = repeated_lines(content)
        return len(words), chars, symbols, lines, repeats, failed, kept, per_token, byte_share, entropy

    columns = {
        "n_words": "long",
        "word_chars": "long",
        "n_symbols": "long",
        "n_dup_lines": "long",
        "n_repeat_words": "long",
        "base_failed": "boolean",
        "kept": "boolean",
        "chars_per_token": "double",
        "byte_share": "double",
        "token_entropy": "double",
    }

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [measured(*x) for x in zip(batch.iloc[:, 1], batch.iloc[:, 2])]
            result = pd.DataFrame(rows, columns=list(columns), index=batch.index)
            result.insert(0, doc_id, batch.iloc[:, 0])
            yield result

    schema = ", ".join(
        [f"`{doc_id}` {dict(docs.dtypes)[doc_id]}", *[f"{name} {kind}" for name, kind in columns.items()]]
    )
    return docs.select(doc_id, text, lang).mapInPandas(scan, schema)
