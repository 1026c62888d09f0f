"""Secrets in versioned text, found once per distinct content and rule version.

Every version of a text is a blob named by the hash of its content.  A ledger
records which rule versions have scanned which blob and what they found.  A
run scans only pairs of blob and rule version that the ledger lacks, appends
them, and joins the findings back to every path that holds the blob.  All of
it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardlearn.llm.tables import saved

MARKER = "[REDACTED]"


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    Raise ``version`` with every change, so that old blobs are scanned again.
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def label(self) -> str:
        return f"{self.kind}@{self.version}"


#: What stands between the lines of a key: white space, quotes, and signs of code, comments and patches.
_GAP = r"""[\s"'`,;+/>#*|-]*+"""
#: A private key file: all up to its END line.  If that is missing, its header fields and the base64
#: lines; a last line of under 16 characters counts if it is padded or stands alone.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-{5,6}END [A-Z ]{0,40}PRIVATE KEY-----"
    r"|(?:(?:\s|\\[nr])*+(?:Proc-Type|DEK-Info):\x20?[A-Za-z0-9,-]++)*+"
    rf"(?:(?:{_GAP}[A-Za-z0-9+/=\\]{{16,}}+)++"
    rf"(?:{_GAP}[A-Za-z0-9+/]++(?:={{1,2}}|(?=[\x20\t\"'`,;]*+(?:[\r\n]|\z))))?)?)"
)

#: Assignments, cloud access keys and long hexadecimal strings, then the documented
#: formats of source-hosting tokens, signed web tokens and private key files.
RULES = (
    Rule(
        "assign",
        1,
        r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
        2,
        12,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", 1, r"[0-9a-f]{16,}"),
    Rule("hosting", 1, r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("webtoken", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("privatekey", 2, PRIVATE_KEY),
)

FINDINGS = "array<struct<start:long,rank:int,end:long,kind:string>>"
LEDGER = f"blob binary, scanned array<string>, findings {FINDINGS}"


def blob_id(content: str) -> Column:
    """The content address of a text; null and empty texts are the same blob."""
    return F.unhex(F.sha2(F.coalesce(F.col(content), F.lit("")), 256))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger stored at ``path``; a ledger that does not exist yet is empty."""
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def _matches(rule: Rule, rank: int) -> Column:
    """For each match: the characters between it and the match before, its length, and its verdict."""
    text, pattern = F.col("content"), F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("value"),
    )
    found = F.transform(
        F.filter(parts, lambda x: x["size"].isNotNull()),
        lambda x: F.struct(
            F.lit(rank).alias("rank"),
            F.lit(rule.kind).alias("kind"),
            x["gap"].cast("long").alias("gap"),
            x["size"].cast("long").alias("size"),
            (x["value"] >= rule.least).alias("holds"),
        ),
    )
    return F.when(F.array_contains("missing", rule.label) & text.rlike(rule.pattern), found)


def scan_blobs(blobs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan ``blobs`` (blob, content, missing: labels of the rules to apply) into ledger rows.

    Positions count characters.  They are running sums over the gaps and
    lengths of a blob's matches, so a text with very many matches stays linear.
    """
    none = F.array().cast("array<struct<rank:int,kind:string,gap:long,size:long,holds:boolean>>")
    every = F.concat(*[F.coalesce(_matches(rule, i), none) for i, rule in enumerate(rules)])
    matches = blobs.select("blob", "missing", F.posexplode_outer(every).alias("at", "match"))
    so_far = Window.partitionBy("blob", "match.rank").orderBy("at")
    end = F.sum(F.col("match.gap") + F.col("match.size")).over(so_far)
    finding = F.when(
        F.col("match.holds"),
        F.struct(
            (F.col("end") - F.col("match.size")).alias("start"), "match.rank", "end", "match.kind"
        ),
    )
    return (
        matches.withColumn("end", end)
        .groupBy("blob")
        .agg(
            F.first("missing").alias("scanned"),
            F.array_sort(F.collect_list(finding)).cast(FINDINGS).alias("findings"),
        )
    )


def scan_versions(
    versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, content: str = "text"
) -> DataFrame:
    """Findings for every row of ``versions``, scanning only what the ledger at ``ledger`` lacks.

    Returns all columns but ``content``, plus ``findings``: spans with start
    and end in characters (end exclusive) and the kind of secret, by start and
    then in the order of ``rules``.  Null and empty texts have no findings.
    The ledger grows by one row for each blob with a pair not seen before.
    """
    spark = versions.sparkSession
    labels = [rule.label for rule in rules]
    wanted = F.array(*[F.lit(x) for x in labels])
    seen = (
        read_ledger(spark, ledger)
        .groupBy("blob")
        .agg(F.array_distinct(F.flatten(F.collect_list("scanned"))).alias("seen"))
    )
    blobs = versions.select(
        blob_id(content).alias("blob"), F.coalesce(F.col(content), F.lit("")).alias("content")
    ).dropDuplicates(["blob"])
    unseen = (
        blobs.join(seen, "blob", "left")
        .withColumn("missing", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))))
        .where(F.size("missing") > 0)
    )
    scan_blobs(unseen, rules).write.mode("append").parquet(ledger)

    kinds = F.create_map(*[F.lit(x) for i, rule in enumerate(rules) for x in (rule.kind, i)])
    current = F.filter(
        "findings",
        lambda x: F.exists(
            "scanned", lambda s: F.startswith(s, F.concat(x.kind, F.lit("@"))) & F.array_contains(wanted, s)
        ),
    )
    found = (
        read_ledger(spark, ledger)
        .where(F.size("findings") > 0)
        .select("blob", F.explode(current).alias("x"))
        .groupBy("blob")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct("x.start", kinds[F.col("x.kind")].alias("rank"), "x.end", "x.kind")
                )
            ).alias("findings")
        )
    )
    others = [c for c in versions.columns if c != content]
    # Written first, so that the join can split the paths of a blob that very many of them hold.
    return (
        versions.select(*others, blob_id(content).alias("blob"))
        .join(saved(found, "secret-findings"), "blob", "left")
        .select(*others, F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings"))
    )


def redacted(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """``text`` with every secret replaced by ``MARKER``."""

    def blanked(rule: Rule) -> Callable[[Column], Column]:
        def blank(content: Column) -> Column:
            found = F.regexp_extract_all(content, F.lit(rule.pattern), F.lit(0))
            values = F.regexp_extract_all(content, F.lit(rule.pattern), F.lit(rule.group))
            shown = F.zip_with(
                found, values, lambda x, v: F.when(F.length(v) >= rule.least, F.lit(MARKER)).otherwise(x)
            )
            parts = F.zip_with(
                F.split(content, rule.pattern, -1),
                shown,
                lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))),
            )
            return F.array_join(parts, "")

        return blank

    # Whole key files go first, so that the marker of another rule never splits one.
    for rule in sorted(rules, key=lambda x: x.kind != "privatekey"):
        # As an array element, the text so far is computed once for all its uses.
        text = F.transform(F.array(text), blanked(rule))[0]
    return text
