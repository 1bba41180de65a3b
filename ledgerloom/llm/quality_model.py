"""Quality classifier by co-training on two views of a document.

One classifier sees only the text's own make-up, the other only what is known about the document: its
source, language and length. Each labels the unlabelled documents that it is sure of for the other, round
by round. At the end both views' scores are calibrated together on labelled documents that neither was
trained on, and every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.scratch import Scratch
from ledgerloom.llm.words import SPACED, mix, split

ROUNDS = 2
#: Chance from which on a view's verdict becomes a label for the other view.
CONFIDENT = 0.97
#: Width of the hashed metadata view.
META_SIZE = 64

_CLASSES = [b"#*$%&|<>", b".,;:!?", bytes(range(65, 91)), bytes(range(48, 58))]


def _text_view(docs: DataFrame) -> DataFrame:
    """doc_id, row metadata and the make-up of each text: shares of symbols, marks, capitals, digits and
    repeated words, word length and number of words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, stop, words in split(batch.column(1), SPACED):
                count = np.diff(words.first)
                many = np.maximum(count, 1)
                text = np.repeat(np.arange(stop - row), count)
                raw = batch.column(1).slice(row, stop - row).fill_null("").cast(pa.large_string())
                sizes = np.maximum(np.diff(np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1]), 1)
                start = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset]
                data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)[start : start + len(words.data)]
                ends = np.searchsorted
                bounds = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1] - start
                shares = []
                for members in _CLASSES:
                    place = np.flatnonzero(np.isin(np.arange(256), list(members))[data])
                    shares.append(np.diff(ends(place, bounds)) / sizes)
                own = np.unique(words.hashes() ^ mix(text.astype(np.uint64)), return_index=True)[1]
                distinct = np.bincount(text[own], minlength=stop - row) / many
                length = np.bincount(text, words.end - words.begin, minlength=stop - row) / many
                view = np.stack([*shares, distinct, length / 10, np.log1p(count) / 10], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, stop - row), batch.column(2).slice(row, stop - row),
                     pa.ListArray.from_arrays(np.arange(0, view.size + 1, view.shape[1], dtype=np.int32), view.ravel())], names=["doc_id", "meta", "own"])

    meta = F.array(*(F.pmod(F.xxhash64(F.lit(name), F.coalesce(value.cast("string"), F.lit(""))), F.lit(META_SIZE)).cast("int") for name, value in (
        ("source", docs["source"]), ("lang", docs["lang"]), ("length", F.floor(F.log2(F.coalesce(docs["n_chars"], F.lit(0)) + 1))))))
    return docs.select("doc_id", "text", meta.alias("meta")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, meta array<int>, own array<double>")


def _train(rows: DataFrame, view: str, label: Column) -> LogisticRegressionModel:
    train = rows.select(F.col(view), label.cast("double").alias("label")).where("label is not null")
    return LogisticRegression(featuresCol=view, regParam=1e-4, maxIter=25).fit(train)


def _chance(model: LogisticRegressionModel | None, view: str) -> Column:
    """The model's chance of good quality, as an expression."""
    if model is None:
        return F.lit(0.5)
    weights = F.array(*map(F.lit, map(float, model.coefficients.toArray())))
    score = F.aggregate(F.zip_with(vector_to_array(view), weights, lambda x, w: x * w), F.lit(float(model.intercept)), lambda a, b: a + b)
    return 1 / (1 + F.exp(-score))


def score_quality(docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """doc_id, score (chance of good quality) and kept (a score of at least one half) for every row of
    `docs` (doc_id, text, source, lang, n_chars), learned from `labels` (doc_id, quality: 1 good, 0 poor).

    Null texts count as empty, null metadata as a value of its own. Labels that are null are ignored, and of
    several for one id the poorer counts. Without both good and poor examples every document scores 0.5.
    """
    scratch = Scratch("quality-model")
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    meta = F.transform(F.sequence(F.lit(0), F.lit(META_SIZE - 1)), lambda k: F.array_contains("meta", k).cast("double"))
    rows = scratch.keep(_text_view(docs).join(known, "doc_id", "left"))
    rows = rows.select("doc_id", "quality", (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("held"),
                       array_to_vector("own").alias("text_view"), array_to_vector(meta).alias("meta_view"))
    views, models = ("text_view", "meta_view"), {}
    seen = F.when(~F.col("held"), F.col("quality"))
    if rows.where(seen.isNotNull()).select("quality").distinct().count() < 2:
        return rows.select("doc_id", F.lit(0.5).alias("score"), F.lit(True).alias("kept"))
    for k in range(rounds + 1):
        given = dict(models)
        for view, other in (views, views[::-1]):
            label = seen
            if k:
                chance = _chance(given[other], other)
                label = F.coalesce(seen, F.when(F.col("quality").isNull(), F.when(chance >= CONFIDENT, 1).when(chance <= 1 - CONFIDENT, 0)))
            models[view] = _train(rows, view, label)
    logit = lambda view: F.log(F.greatest(_chance(models[view], view), F.lit(1e-6))) - F.log(F.greatest(1 - _chance(models[view], view), F.lit(1e-6)))
    scored = rows.select("doc_id", "quality", "held", array_to_vector(F.array(*map(logit, views))).alias("both"))
    fair = F.when(F.col("held"), F.col("quality"))
    final = _train(scored, "both", fair) if scored.where(fair.isNotNull()).select("quality").distinct().count() == 2 else None
    score = _chance(final, "both") if final else _chance(models["text_view"], "text_view")
    return (scored if final else rows).select("doc_id", score.alias("score")).withColumn("kept", F.col("score") >= 0.5)
