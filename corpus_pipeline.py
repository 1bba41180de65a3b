"""From raw documents to token ids for training: drop poor, repeated and contaminated documents, mask
secrets, and encode what is left.

    from corpus_pipeline import run
    run(spark, "hdfs:///corpus").write.parquet("hdfs:///corpus-ids")

The folder holds `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality) and `benchmark`
(item_id, text) as Parquet. Each stage is written to the shared checkpoint folder before the next one reads it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.sizing import broadcast_if_small
from ledgerloom.llm import decontaminate, near_duplicates, piece_codec, quality_rules, secret_scan
from ledgerloom.sources.scratch import Scratch


def drop_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the learned quality rules keep. Null and empty texts go."""
    return quality_rules.filter_documents(docs, quality_rules.learn_rules(docs, spark.read.parquet(f"{root}/labels.parquet")))


def drop_repeated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of every group of near duplicates, with the smallest id in it, and all rows that are in none.
    Each row counts by itself, whether or not its id repeats or is null."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    again = broadcast_if_small(rows.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null").select(F.col("doc_id").alias("known")))
    single = rows.join(again, F.col("doc_id").eqNullSafe(F.col("known")), "left_anti").withColumn("key", F.col("doc_id").cast("long"))
    # rows without an id of their own are told apart by their text, and come after all others
    own_key = F.lit(2**62) + F.pmod(F.xxhash64("doc_id", "text", F.col("text").isNull()), F.lit(2**62))
    others = rows.join(again, F.col("doc_id").eqNullSafe(F.col("known")), "left_semi").withColumn("key", own_key)
    groups = near_duplicates.near_duplicates(single.unionByName(others).select(F.col("key").alias("doc_id"), "text"))
    dropped = broadcast_if_small(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("key")).distinct())
    others = others.join(dropped, "key", "left_anti")
    has_words = F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))
    kept = [single.join(dropped, "key", "left_anti"), others.where(has_words).dropDuplicates(["key"]), others.where(~has_words)]
    return reduce(DataFrame.unionByName, kept).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    return secret_scan.mask_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text."""
    return piece_codec.encode_documents(docs, piece_codec.PieceCodec.load(piece_codec.model_path()))


STAGES = [
    ("quality rules", drop_poor),
    ("near duplicates", drop_repeated),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", mask_secrets),
    ("piece encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Take `documents` in `root` through all stages."""
    docs, scratch = spark.read.parquet(f"{root}/documents.parquet"), Scratch("corpus")
    for name, stage in STAGES:
        before, docs = docs, scratch.keep(stage(spark, docs, root))
        scratch.drop(before)
    return docs
