"""Corpus jobs by name: each applies one operator to a whole table of `root` and returns its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (decontaminate, html_text, language, license_scan, near_duplicates, personal_data, piece_codec, quality_model,
                            quality_rules, secret_scan, sharding)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document, and whether the learned rules keep it."""
    docs = table(spark, root, "documents")
    found = quality_rules.judge(docs, quality_rules.learn_rules(docs, table(spark, root, "labels")))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, *(c for c in found.columns if c not in first))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that repeat benchmark items, and a digest of those items."""
    found = decontaminate.find_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"] + 1)
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(names.cast("binary"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def _listed(spans) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: how many of each known format, and where all of them are."""
    found = secret_scan.find_secrets(table(spark, root, "documents"), ["doc_id"])
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda x: x["kind"] != secret_scan.RANDOM)
    return found.select("row.doc_id", *map(count, secret_scan.KNOWN), F.sha2(_listed(known).cast("binary"), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"), count(secret_scan.RANDOM))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: certain finds by kind, and where all finds are."""
    found = personal_data.find_personal_data(table(spark, root, "documents"))
    certain = F.filter("spans", lambda x: x["certain"])
    count = lambda kind: F.size(F.filter(certain, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(_listed(certain).cast("binary"), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"))


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    found = language.identify(docs, language.learn_filters(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(table(spark, root, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The license notices of every document."""
    found = license_scan.find_licenses(table(spark, root, "documents"))
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"),
                        F.array_sort(F.array_distinct(F.transform("notices", lambda x: x["license"]))).alias("licenses"), "notices")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is of good quality."""
    return quality_model.score_quality(table(spark, root, "documents"), table(spark, root, "labels"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text."""
    found = piece_codec.encode_documents(table(spark, root, "documents"), piece_codec.PieceCodec.load(piece_codec.model_path()))
    return found.select("doc_id", "ids", F.size("ids").cast("long").alias("n_ids"), "exact")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that each document is in."""
    return near_duplicates.near_duplicates(table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document and its place there. Shards have equal row counts and keep copies together."""
    found = sharding.document_shards(table(spark, root, "documents"))
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
