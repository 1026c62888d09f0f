"""Typed examples: current versions, validity and corrections.

An ``examples`` table may hold exact repeats of a row and later corrected
versions of it (same ``row_id``, a later ``loaded_at``).  The *current*
version of a row_id is the one with the latest ``loaded_at``; rows with equal
``row_id`` and ``loaded_at`` are identical, so no tie needs breaking.

All versions of a row_id meet in one task after a single hash shuffle on
``row_id``, preceded by a partial aggregate in each task, so repeated
copies are folded before they move.  The shuffle key spreads evenly however
skewed ``group_key`` is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardlearn.functions.vectors import DEFAULT_WIDTH, example_problem

EXAMPLE_COLUMNS = ["row_id", "split", "group_key", "features", "label", "observed_at", "loaded_at"]


def _payload_columns(df: DataFrame) -> list[str]:
    return [c for c in EXAMPLE_COLUMNS if c in df.columns and c not in ("row_id", "loaded_at")]


def validate_examples(examples: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """One row per examples row with the first failed rule in ``reason`` (null when usable)."""
    return examples.select(
        "row_id",
        "loaded_at",
        "split",
        example_problem("features", "label", width).alias("reason"),
    )


def dedupe_examples(examples: DataFrame) -> DataFrame:
    """One row per row_id: its latest version, with version and copy counts.

    One aggregate on row_id whose partial step runs before the shuffle, so
    copies of a row are folded inside each task however many there are; the
    set of a row's load times (its versions) stays small.
    """
    payload = _payload_columns(examples)
    latest = examples.groupBy("row_id").agg(
        F.max_by(F.struct(*payload, "loaded_at"), "loaded_at").alias("cur"),
        F.size(F.collect_set("loaded_at")).cast("bigint").alias("n_versions"),
        F.count(F.lit(1)).alias("n_copies"),
    )
    return latest.select(
        "row_id",
        *[F.col(f"cur.{c}").alias(c) for c in payload],
        F.col("cur.loaded_at").alias("loaded_at"),
        "n_versions",
        F.col("n_copies").cast("bigint").alias("n_copies"),
    )


def current_examples(examples: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The current version of every row_id, columns unchanged.

    ``columns`` limits the payload carried through the aggregate to what the
    caller needs, so the scan reads only those columns.  Exact repeats are
    folded by the map-side partial aggregate before the shuffle.
    """
    payload = _payload_columns(examples) if columns is None else [
        c for c in columns if c not in ("row_id", "loaded_at")]
    cur = examples.groupBy("row_id").agg(
        F.max_by(F.struct(*payload, "loaded_at"), "loaded_at").alias("cur")
    )
    return cur.select("row_id", *[F.col(f"cur.{c}").alias(c) for c in payload], F.col("cur.loaded_at").alias("loaded_at"))


def valid_current_examples(examples: DataFrame, width: int = DEFAULT_WIDTH,
                           columns: list[str] | None = None) -> DataFrame:
    """Current versions that pass every validity rule: the rows models train and score on.

    ``columns`` (features and label are always kept) prunes the payload.
    """
    if columns is not None:
        columns = list(dict.fromkeys([*columns, "features", "label"]))
    cur = current_examples(examples, columns)
    return cur.where(example_problem("features", "label", width).isNull())


def valid_examples(examples: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Rows passing the validity rules on their own values, every version kept.

    Streams use this: each arriving version is judged alone.
    """
    return examples.where(example_problem("features", "label", width).isNull())


def conflicting_examples(examples: DataFrame) -> DataFrame:
    """Row_ids with two or more versions, with the first and last label for audit.

    A single aggregate on row_id, combined inside each task before the shuffle.
    """
    agg = examples.groupBy("row_id").agg(
        F.size(F.collect_set("loaded_at")).cast("bigint").alias("n_versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min_by("label", "loaded_at").alias("first_label"),
        F.max_by("label", "loaded_at").alias("last_label"),
    )
    return agg.where(F.col("n_versions") >= 2).select(
        "row_id",
        "n_versions",
        "first_loaded_at",
        "last_loaded_at",
        "first_label",
        "last_label",
        F.when(
            F.col("first_label").isNotNull() & F.col("last_label").isNotNull(),
            F.col("first_label") != F.col("last_label"),
        ).alias("labels_differ"),
    )


# Reference SQL (DuckDB) over a view ``examples``: the same results stated declaratively.

VALID_CURRENT_EXAMPLES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) AS rn FROM examples
) WHERE rn = 1
  AND features IS NOT NULL AND len(features) = 7
  AND len(list_filter(features, lambda x: x IS NULL)) = 0
  AND len(list_filter(features, lambda x: isnan(x) OR isinf(x))) = 0
  AND label IS NOT NULL AND label IN (-1.0, 1.0)
"""

EXAMPLE_PROBLEM_SQL = """
CASE
  WHEN features IS NULL THEN 'null_features'
  WHEN len(features) <> 7 THEN 'wrong_width'
  WHEN len(list_filter(features, lambda x: x IS NULL)) > 0 THEN 'null_value'
  WHEN len(list_filter(features, lambda x: isnan(x) OR isinf(x))) > 0 THEN 'not_finite'
  WHEN label IS NULL THEN 'null_label'
  WHEN label NOT IN (-1.0, 1.0) OR isnan(label) THEN 'bad_label'
END
"""

VALIDATE_EXAMPLES_SQL = f"""
SELECT row_id, loaded_at, split, {EXAMPLE_PROBLEM_SQL} AS reason FROM examples
"""

DEDUPE_EXAMPLES_SQL = """
WITH v AS (
  SELECT row_id, loaded_at, count(*) AS c FROM examples GROUP BY row_id, loaded_at
), agg AS (
  SELECT row_id, count(*)::BIGINT AS n_versions, sum(c)::BIGINT AS n_copies FROM v GROUP BY row_id
), cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) AS rn FROM examples
  ) WHERE rn = 1
)
SELECT cur.row_id, split, group_key, features, label, observed_at, loaded_at, n_versions, n_copies
FROM cur JOIN agg USING (row_id)
"""

CONFLICTING_EXAMPLES_SQL = """
WITH v AS (SELECT row_id, loaded_at, any_value(label) AS label FROM examples GROUP BY row_id, loaded_at),
r AS (
  SELECT row_id, count(*)::BIGINT AS n_versions, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM v GROUP BY row_id HAVING count(*) >= 2
)
SELECT r.row_id, n_versions, first_loaded_at, last_loaded_at, f.label AS first_label, l.label AS last_label,
       CASE WHEN f.label IS NOT NULL AND l.label IS NOT NULL THEN f.label <> l.label END AS labels_differ
FROM r JOIN v f ON f.row_id = r.row_id AND f.loaded_at = r.first_loaded_at
       JOIN v l ON l.row_id = r.row_id AND l.loaded_at = r.last_loaded_at
"""

UPSERT_EXAMPLES_SQL = """
SELECT row_id, split, group_key, features, label, observed_at, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) AS rn FROM examples
) WHERE rn = 1
"""
