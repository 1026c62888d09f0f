"""Raw example files: read once per delivery, parse, validate and quarantine.

Example files are headerless comma-separated text: seven numeric features
and then a label of -1 or +1.  Their lines arrive in a table with the file
path, the 0-based line number and the delivery time, and a file may be
delivered more than once.

Parsing is a chain of built-in string and array expressions (split, trim,
regular-expression checks, casts), so it runs in the JVM.  Repeated
deliveries collapse in one keyed aggregate; row order inside a split is the
order of (file_path, line_no) and is numbered without a global sort (see
:func:`shardlearn.operators.sharding.dense_positions`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardlearn.functions.vectors import DEFAULT_WIDTH
from shardlearn.operators.sharding import dense_positions

# A number: ASCII digits with optional sign, decimal point and exponent, or nan / inf / infinity in any case.
NUMBER_PATTERN = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\z"
# Characters trimmed around every field: space, tab and carriage return.
TRIM_CHARS = " \t\r"
# Lines per block when numbering lines inside a very long file.
LINES_PER_BLOCK = 1 << 20
# Lines stored as one text, to be parsed at once.
LINES_PER_TEXT = 4096


def split_of_path(path: Column | str) -> Column:
    """The folder after ``landing/`` in a file path, e.g. ``landing/train/x.csv`` gives ``train``."""
    p = F.col(path) if isinstance(path, str) else path
    got = F.regexp_extract(p, r"landing/([^/]+)/", 1)
    return F.when(got != "", got)


def _trim(c: Column) -> Column:
    """Strip spaces, tabs and carriage returns at both ends (a plain trim, no regular expression)."""
    return F.btrim(c, F.lit(TRIM_CHARS))


def with_parsed_line(df: DataFrame, line: str = "line", width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``features``, ``label`` and ``reason`` parsed from the text column ``line``.

    reason is null for a good line, else the first failing rule: blank,
    short, empty_field, not_numeric, not_finite, bad_label.  Fields after
    the label are ignored.  features and label are null for bad lines.

    The line is split into at most ``width + 2`` pieces (the fields that
    matter and the unparsed rest), so long junk lines cost no more than
    short ones.  The work is split over successive projections (fields,
    then values, then the verdict) so that each is computed once per line:
    the array functions involved run outside generated code, where repeated
    references would be evaluated again.
    """
    n = width + 1
    pieces = F.split(F.col(line), ",", n + 1)
    staged = df.withColumn("_nf", F.size(pieces)).withColumn("_head", F.transform(F.slice(pieces, 1, n), _trim))
    staged = staged.withColumn("_vals", F.transform("_head", lambda x: x.try_cast("double")))
    reason = (
        F.when(_trim(F.col(line)) == "", F.lit("blank"))
        .when(F.col("_nf") < n, F.lit("short"))
        .when(F.exists("_head", lambda x: x == ""), F.lit("empty_field"))
        .when(F.exists("_head", lambda x: ~x.rlike(NUMBER_PATTERN)), F.lit("not_numeric"))
        .when(
            F.exists("_vals", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf")))),
            F.lit("not_finite"),
        )
        .when(~F.col("_vals")[width].isin(-1.0, 1.0), F.lit("bad_label"))
    )
    staged = staged.withColumn("reason", reason)
    good = F.col("reason").isNull()
    return staged.withColumn("features", F.when(good, F.slice("_vals", 1, width))).withColumn(
        "label", F.when(good, F.col("_vals")[width])).drop("_head", "_nf", "_vals")


def parse_example_lines(lines: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """One row per line with typed features and label, or the reason the line is bad."""
    parsed = with_parsed_line(lines.withColumn("split", split_of_path("file_path")), "line", width)
    return parsed.select("line_uid", "file_path", "line_no", "split", "features", "label", "reason")


def _line_block() -> Column:
    return F.floor(F.col("line_no") / F.lit(LINES_PER_BLOCK)).cast("long")


def kept_lines(lines: DataFrame) -> DataFrame:
    """One line per (file_path, line_no): the earliest delivery, then the smallest line_uid.

    The input is hash-partitioned on (split, file_path, line block) once;
    the choice of delivery and the numbering of lines that follows both use
    that partitioning, so the lines are shuffled a single time.
    """
    keyed = lines.select(
        "line_uid", "file_path", "line_no", "line", "arrived_at",
        split_of_path("file_path").alias("split"), _line_block().alias("_lblk"))
    keyed = keyed.repartition("split", "file_path", "_lblk")
    return keyed.groupBy("split", "file_path", "_lblk", "line_no").agg(
        F.min_by(F.struct("line_uid", "line"), F.struct("arrived_at", "line_uid")).alias("k")
    ).select("split", "file_path", "_lblk", "line_no", F.col("k.line_uid").alias("line_uid"),
             F.col("k.line").alias("line"))


def number_lines(df: DataFrame, pos_col: str = "row_order") -> DataFrame:
    """Add the dense 0-based rank of each line within its split by (file_path, line_no)."""
    return dense_positions(df, ["split"], ["file_path", "line_no"], ["file_path", "_lblk"], pos_col=pos_col)


def read_example_lines(lines: DataFrame) -> DataFrame:
    """Every line once per (file_path, line_no), numbered in file order within its split."""
    kept = number_lines(kept_lines(lines))
    return kept.select("line_uid", "split", "file_path", "line_no", "row_order", "line")


def parsed_kept_lines(lines: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Kept lines (one per file position) with ``features``, ``label`` and ``reason``."""
    return with_parsed_line(kept_lines(lines), "line", width)


def good_examples(parsed: DataFrame) -> DataFrame:
    """Typed examples from parsed kept lines: split, row_id, dense row_order per split, features, label."""
    numbered = number_lines(parsed.where(F.col("reason").isNull()))
    return numbered.select("split", F.col("line_uid").alias("row_id"), "row_order", "features", "label")


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Quarantine rows from parsed kept lines: every line with a reason, text unchanged."""
    return parsed.where(F.col("reason").isNotNull()).select("line_uid", "file_path", "line_no", "line", "reason")


def load_splits(lines: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Good lines as typed examples: split, row_id (the kept line_uid), row_order, features, label.

    row_order is the dense rank among good lines of the same split, in file order.
    """
    return good_examples(parsed_kept_lines(lines, width))


def quarantine_bad_lines(lines: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Every kept line that fails parsing, with its original text and reason."""
    return bad_lines(parsed_kept_lines(lines, width))


def shard_texts(sharded: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Good lines joined to texts of at most ``LINES_PER_TEXT``: ``shard, row_order`` (of the first line) and ``lines``.

    ``sharded`` holds ``shard, row_order, line``.  What follows the label is left out.
    """
    fields = F.substring_index("line", ",", width + 1)
    texts = sharded.groupBy("shard", F.expr(f"row_order DIV {LINES_PER_TEXT}")).agg(
        F.min("row_order").alias("row_order"),
        F.array_sort(F.collect_list(F.struct("row_order", fields.alias("fields")))).alias("_rows"))
    return texts.select("shard", "row_order", F.array_join("_rows.fields", "\n").alias("lines"))


# Reference SQL (DuckDB) over a view ``example_lines``.

_FIELDS = "list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g'))"
_NUM = NUMBER_PATTERN.replace("'", "''")

PARSE_LINES_SQL = f"""
WITH f AS (
  SELECT *, {_FIELDS} AS fields, regexp_extract(file_path, 'landing/([^/]+)/', 1) AS split_raw FROM example_lines
), v AS (
  SELECT *, fields[1:8] AS head, list_transform(fields[1:8], lambda x: TRY_CAST(x AS DOUBLE)) AS vals FROM f
), r AS (
  SELECT *, CASE
    WHEN regexp_replace(line, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g') = '' THEN 'blank'
    WHEN len(fields) < 8 THEN 'short'
    WHEN len(list_filter(head, lambda x: x = '')) > 0 THEN 'empty_field'
    WHEN len(list_filter(head, lambda x: NOT regexp_full_match(x, '{_NUM}'))) > 0 THEN 'not_numeric'
    WHEN len(list_filter(vals, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0 THEN 'not_finite'
    WHEN vals[8] NOT IN (-1.0, 1.0) THEN 'bad_label'
  END AS reason FROM v
)
SELECT line_uid, file_path, line_no, nullif(split_raw, '') AS split,
  CASE WHEN reason IS NULL THEN vals[1:7] END AS features, CASE WHEN reason IS NULL THEN vals[8] END AS label,
  reason, line, arrived_at
FROM r
"""

PARSE_EXAMPLE_LINES_SQL = f"""
SELECT line_uid, file_path, line_no, split, features, label, reason FROM ({PARSE_LINES_SQL})
"""

KEPT_LINES_SQL = """
SELECT * EXCLUDE (k) FROM (
  SELECT *, row_number() OVER (PARTITION BY file_path, line_no ORDER BY arrived_at, line_uid) AS k FROM example_lines
) WHERE k = 1
"""

READ_EXAMPLE_LINES_SQL = f"""
SELECT line_uid, nullif(regexp_extract(file_path, 'landing/([^/]+)/', 1), '') AS split, file_path, line_no,
  (row_number() OVER (PARTITION BY nullif(regexp_extract(file_path, 'landing/([^/]+)/', 1), '')
                      ORDER BY file_path, line_no) - 1)::BIGINT AS row_order, line
FROM ({KEPT_LINES_SQL})
"""

LOAD_SPLITS_SQL = f"""
WITH p AS ({PARSE_LINES_SQL.replace('FROM example_lines', f'FROM ({KEPT_LINES_SQL})')})
SELECT split, line_uid AS row_id, (row_number() OVER (PARTITION BY split ORDER BY file_path, line_no) - 1)::BIGINT
  AS row_order, features, label
FROM p WHERE reason IS NULL
"""

QUARANTINE_BAD_LINES_SQL = f"""
WITH p AS ({PARSE_LINES_SQL.replace('FROM example_lines', f'FROM ({KEPT_LINES_SQL})')})
SELECT line_uid, file_path, line_no, line, reason FROM p WHERE reason IS NOT NULL
"""
