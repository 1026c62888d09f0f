"""How document filters interact: what every order of applying them removes.

Each document fails some of the filters, so its failures are one of 32 masks.
What happens to a mask at each step of each order is worked out once and packed
into one big integer with a 64-bit field per outcome.  Adding these integers
over the documents of a part counts all outcomes of all orders at the same
time.  Equal masks are counted first, so a part adds at most 32 of them.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
#: A count of documents fits 64 bits, so the fields never run into each other.
FIELD = np.dtype("<u8")
#: What is counted at every step: documents kept after it, removed by it, and failing it after an earlier removal.
OUTCOMES = ("kept", "removed", "redundant")
SHAPE = (len(ORDERS), len(FILTERS), len(OUTCOMES))


def step_outcomes(mask: int) -> int:
    """The packed outcomes of one document that fails the filters whose bits are set in ``mask``."""
    fields = np.zeros(SHAPE, FIELD)
    for o, order in enumerate(ORDERS):
        gone = False
        for s, letter in enumerate(order):
            fails = bool(mask >> FILTERS.index(letter) & 1)
            fields[o, s] = (not gone and not fails, fails and not gone, fails and gone)
            gone |= fails
    return int.from_bytes(fields.tobytes(), "little")


def unpacked(total: int) -> np.ndarray:
    """The fields of a sum of packed outcomes, by order, step and outcome."""
    return np.frombuffer(total.to_bytes(FIELD.itemsize * int(np.prod(SHAPE)), "little"), FIELD).reshape(SHAPE).astype(np.int64)


def text_failures(text: Column) -> Column:
    """The mask of the filters that look at one text alone, A to D.

    A: fewer than 50 words.  B: fewer than 65 different words in 100.  C: more
    than 5 capitals A-Z in 100 characters.  D: holds one of ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "")
    n_words, n_chars = F.size(words).cast("long"), F.length(text).cast("long")
    capitals = n_chars - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    failed = (
        n_words < 50,
        100 * F.size(F.array_distinct(words)).cast("long") < 65 * n_words,
        100 * capitals > 5 * n_chars,
        text.rlike("[#$%&*|]"),
    )
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failed)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame, part: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents by ``part``, ``mask`` and labels (``good``, ``toxic``): at most 128 rows a part.

    Filter E fails a document whose text also belongs to a smaller id.  Equal
    texts have equal A to D masks, so copies are counted before they are
    compared, and no group of copies meets in one task.
    """
    rows = docs.select(
        F.col(doc_id).alias("id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        text_failures(F.col(text)).alias("mask"),
        F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)).alias("content"),
    )
    marks = labels.groupBy(F.col(doc_id).alias("id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    kinds = ["part", "mask", "good", "toxic"]
    labelled = rows.join(marks, "id", "left").select(
        "id", "content", "part", "mask", *[F.coalesce(k, F.lit(False)).alias(k) for k in ("good", "toxic")]
    )
    # Rows that share an id and a text are copies of which none has a smaller id.
    by_id = labelled.groupBy("content", *kinds, "id").agg(F.count("*").alias("same_id"))
    copies = by_id.groupBy("content", *kinds).agg(
        F.sum("same_id").alias("rows"),
        F.min("id").alias("least"),
        F.min_by("same_id", "id").alias("at_least"),
        F.sum(F.when(F.col("id").isNull(), F.col("same_id")).otherwise(0)).alias("without_id"),
    )
    firsts = copies.groupBy("content").agg(F.min("least").alias("first"))
    unique = F.col("without_id") + F.when(F.col("least") == F.col("first"), F.col("at_least")).otherwise(0)
    split = F.explode(F.array(
        F.struct(F.col("mask").alias("mask"), unique.alias("rows")),
        F.struct((F.col("mask") + (1 << FILTERS.index("E"))).alias("mask"), (F.col("rows") - unique).alias("rows")),
    ))
    return (
        copies.join(firsts, "content")
        .select("part", "good", "toxic", split.alias("_s"))
        .groupBy("part", "good", "toxic", F.col("_s.mask").alias("mask"))
        .agg(F.sum("_s.rows").alias("rows"))
        .where("rows > 0")
    )


def audit(docs: DataFrame, labels: DataFrame, part: str = "source", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """What every filter removes at every step of every order, per value of ``part``.

    Returns 600 rows a part: ``part``, ``filter_order``, ``step`` (from 1) and
    counts of documents: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing its filter, but removed earlier), ``unique_fails``
    (failing its filter only), ``good_lost`` and ``toxic_lost`` (removed, with
    that label), and ``shapley``, the filter's removals added up over all orders.

    A missing text is empty, a missing part is the part "".  Documents without
    an id are never taken for copies.  Repeated rows count each, and rows that
    share the smallest id of a text all pass as first.  Where an id has several
    labels, one that says yes decides.  An empty table gives no rows.
    """
    steps = [step_outcomes(mask) for mask in range(1 << len(FILTERS))]
    position = np.array([[FILTERS.index(letter) for letter in order] for order in ORDERS])

    def counted(rows: pd.DataFrame) -> pd.DataFrame:
        def total(some: pd.DataFrame) -> np.ndarray:
            return unpacked(sum(steps[m] * int(n) for m, n in zip(some["mask"], some["rows"])))

        counts = total(rows)
        removed = counts[:, :, OUTCOMES.index("removed")]
        shapley = np.array([removed[position == f].sum() for f in range(len(FILTERS))])
        alone = np.array([rows["rows"][rows["mask"] == 1 << f].sum() for f in range(len(FILTERS))])
        columns = {name: counts[:, :, i] for i, name in enumerate(OUTCOMES)} | {
            "unique_fails": alone[position],
            "good_lost": total(rows[rows["good"]])[:, :, OUTCOMES.index("removed")],
            "toxic_lost": total(rows[rows["toxic"]])[:, :, OUTCOMES.index("removed")],
            "shapley": shapley[position],
        }
        return pd.DataFrame({
            "part": rows["part"].iloc[0],
            "filter_order": np.repeat(ORDERS, len(FILTERS)),
            "step": np.tile(np.arange(1, len(FILTERS) + 1), len(ORDERS)),
            **{name: values.ravel() for name, values in columns.items()},
        })

    return failure_counts(docs, labels, part, doc_id, text).groupBy("part").applyInPandas(
        counted,
        "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
        "good_lost long, toxic_lost long, shapley long",
    )
