"""Jobs over the corpus tables: one function per job, taking (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardlearn.llm import (
    contamination,
    extraction,
    fertility,
    filteraudit,
    likelihood,
    packing,
    repeats,
    resharding,
    secrets,
    similarity,
    tokenfiles,
    toxicity,
    whitening,
)
from shardlearn.llm.tables import saved, with_row_key
from shardlearn.session import read_table, work_path

SHARDS = 16


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, how many words, and from which items."""
    found = contamination.find_passages(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    return found.withColumn("n_hit", contamination.covered_words()).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        contamination.contaminated().alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of at most 4096 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def even_document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents stored by source, moved to 16 shards of nearly equal bytes with the fewest moves.

    The shards that gain or lose documents are written anew, and their rows are read back from there.
    """
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    old_shard = F.pmod(F.xxhash64("source"), F.lit(SHARDS)).cast("int").alias("old_shard")
    docs = with_row_key(read_table(spark, tables_dir, "documents").select("doc_id", "text", old_shard), "doc_id", "row")
    sizes = docs.select(F.col("row").alias("doc_id"), resharding.stored_size().alias("size"), checksum, "old_shard")
    placed = saved(resharding.even_shards(saved(sizes, "sizes"), SHARDS), "shards")
    places = resharding.with_slots(placed).drop("text_crc32").withColumnRenamed("doc_id", "row")

    folder = work_path(spark, "llm", "even-shards", unique=True)
    texts = docs.select("row", "doc_id", "text")
    changed = resharding.rewrite_changed(texts, placed.withColumnRenamed("doc_id", "row"), folder, "row")
    rewritten = spark.read.schema(texts.schema).parquet(folder).select("row", "doc_id", checksum)
    kept = placed.join(changed, "shard", "left_anti").select(F.col("doc_id").alias("row"))
    stored = rewritten.unionByName(texts.select("row", "doc_id", checksum).join(kept, "row"))
    return stored.join(places, "row").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "old_shard",
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, by way of a ledger that starts empty with each run."""
    found = secrets.scan_versions(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"),
        work_path(spark, "llm", "secret-ledger", unique=True),
    )

    def of(*kinds: str) -> Column:
        return F.filter("findings", lambda x: x.kind.isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    base = ("assign", "access", "hex")
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(listed(of(*base)), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it passes the rules."""
    return fertility.quality_measures(read_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; one fold in four is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = toxicity.fold(4) == 2
    model = toxicity.fit_on(read_table(spark, tables_dir, "labels").where(~held_out), docs)
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extraction.extract_pages(read_table(spark, tables_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document; one fold in seven is held out of training."""
    held_out = toxicity.fold(7) == 2
    scores = likelihood.score_documents(read_table(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier passage, and what remains."""
    return repeats.remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return similarity.similar_groups(read_table(spark, tables_dir, "documents"), words=4, percent=85)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the 16 directions in which embeddings vary most, scaled to equal variance."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    model = whitening.fit(embeddings) or whitening.NOTHING
    place = F.col("place") + 1
    return (
        whitening.whiten(embeddings, model)
        .select("vec_id", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            place.alias("component"),
            F.lit(model.rows).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.try_element_at(F.array(*map(F.lit, model.explained)).cast("array<double>"), place).alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's token ids lie in the corpus, from the files that hold them."""
    path = work_path(spark, "llm", "token-files", unique=True)
    tokenfiles.write_token_files(read_table(spark, tables_dir, "documents"), path)
    return tokenfiles.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from every source, in every order of applying them."""
    return filteraudit.audit(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
