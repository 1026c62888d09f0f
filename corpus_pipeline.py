"""From raw documents to packed training sequences, in five stages.

Toxic documents go, one document of each group of near copies stays, documents
that leak the benchmark go, secrets are blanked, and what remains is packed.
Every stage reads what the stage before it has written.  Rows are told apart by
a key of their own, so documents without an id, or with the same id, get the
same treatment as all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.llm import contamination, packing, secrets, similarity, toxicity
from shardlearn.llm.tables import saved, with_row_key
from shardlearn.session import read_table, work_path


#: The key of a row, added by the first stage and kept up to packing.
ROW = "row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    return docs if ROW in docs.columns else with_row_key(docs, "doc_id", ROW)


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose keys are rejected."""
    return docs.join(rejected.select(ROW), ROW, "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity models, fitted on the labelled ones, do not reject."""
    docs = _keyed(docs)
    model = toxicity.fit_on(read_table(spark, sf_dir, "labels"), docs)
    scores = toxicity.toxicity_scores(docs, model, doc_id=ROW)
    return _without(docs, scores.where(F.col("score") >= toxicity.THRESHOLD))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group that shares 80 % of its five-word shingles."""
    docs = _keyed(docs)
    groups = similarity.similar_groups(docs, words=5, percent=80, doc_id=ROW)
    return _without(docs, groups.where(F.col(ROW) != F.col("component_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark passages cover less than one word in twenty."""
    docs = _keyed(docs)
    found = contamination.find_passages(docs, read_table(spark, sf_dir, "benchmark"), doc_id=ROW)
    found = found.withColumn("n_hit", contamination.covered_words())
    return _without(docs, found.where(contamination.contaminated()))


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a marker."""
    docs = _keyed(docs)
    ledger = work_path(spark, "llm", "secret-ledger", unique=True)
    found = secrets.scan_versions(docs.select(ROW, "text"), ledger)
    found = found.where(F.size("findings") > 0).select(ROW, F.lit(True).alias("_found"))
    text = F.when(F.col("_found"), secrets.redacted(F.col("text"))).otherwise(F.col("text"))
    length = F.when(F.col("_found"), F.length(text)).otherwise(F.col("n_chars"))
    return (
        docs.join(found, ROW, "left")
        .withColumns({"n_chars": length.cast(docs.schema["n_chars"].dataType), "text": text})
        .select(*docs.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every remaining document's tokens in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", blank_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
