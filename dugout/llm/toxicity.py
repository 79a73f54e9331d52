"""Toxicity scores by non-negative positive-unlabelled learning.

Only confirmed toxic texts are trusted; a sample of all texts, labelled or not,
counts as unlabelled.  The risk of calling a clean text toxic is estimated from
that sample, less what the toxic ones among it (a share given by the class
prior, which the labels tell) would add, and never allowed below zero.  The classifier is linear over the
presence of hashed words and word pieces and is trained in numpy on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.tables import Scratch, lowest_lots
from dugout.llm.words import LOWER, mixed, slices, words_of

BUCKETS = 1 << 20
#: Share of toxic texts where labels can't tell it, since none says that a text is clean.
USUAL_SHARE = 0.09
#: Lengths in bytes of the word pieces, taken from the start of each word.
PIECES = (5, 6, 7, 8)


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, hashed feature) pairs: each word without other signs around it, and how it begins."""
    words = words_of(column).bare()
    starts, lengths = words.starts, words.lengths
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    data = np.append(LOWER[words.data], np.zeros(max(PIECES) + 1, np.uint8))
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    found = [words.hashes(lower=True) ^ np.uint64(1)]
    owner = [text]
    value = np.zeros(len(starts), np.uint64)
    for i in range(max(PIECES)):
        value = value * np.uint64(1099511628211) + data[np.minimum(starts + i, len(data) - 1)] + np.uint64(1)
        if i + 1 in PIECES:
            long = lengths > i + 1
            found.append(mixed(value[long]))
            owner.append(text[long])
    keys = np.unique(np.concatenate(owner) * BUCKETS + (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int64))
    return keys // BUCKETS, keys % BUCKETS


@dataclass
class ToxicityModel:
    """Weights of the chosen hashed features; ``bias`` is the score of a text with none of them."""

    chosen: np.ndarray
    weights: np.ndarray
    bias: float

    def table(self) -> np.ndarray:
        """The weight of every hashed feature, most of them zero."""
        out = np.zeros(BUCKETS)
        out[self.chosen] = self.weights
        return out

    def scores(self, column: pa.Array, table: np.ndarray) -> np.ndarray:
        text, feature = features(column)
        raw = np.bincount(text, table[feature], len(column)) + self.bias
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def non_negative_fit(toxic: np.ndarray, other: np.ndarray, prior: float, epochs: int = 800, rate: float = 0.05,
                     decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Linear weights that minimise the non-negative positive-unlabelled risk under the sigmoid loss.

    While the estimated risk on clean texts is below zero, steps go the other way on that part,
    which undoes the overfitting that made it so.
    """
    w = np.zeros(toxic.shape[1] + 1)
    toxic, other = (np.hstack([x, np.ones((len(x), 1))]) for x in (toxic, other))
    w[-1] = -1.0
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, epochs + 1):
        p, u = (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) for x in (toxic, other))  # the loss of calling a text clean is its score
        toward = (toxic.T @ (p * (1 - p))) / len(toxic)
        clean_risk = u.mean() - prior * p.mean()
        clean = other.T @ (u * (1 - u)) / len(other) - prior * toward
        grad = (-prior * toward + clean) if clean_risk >= 0 else -clean
        grad[:-1] += decay * w[:-1]
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad ** 2
        w = w - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame | None = None, toxic_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text",
                 toxic_texts: int = 3000, other_texts: int = 9000, most_features: int = 400) -> ToxicityModel:
    """Train on at most ``toxic_texts`` texts with label 1 and ``other_texts`` of all texts, chosen by a hash of their ids.

    Labels stand in ``docs`` or, by id, in a table of their own.  The sample is
    chosen from ids and labels alone; then only its texts are fetched.  Of rows
    with equal ids, the smallest text is used; rows without an id are not.

    The class prior is the toxic share of all rows labelled 0 or 1.  Features
    that toxic texts have far more often than clean ones become inputs; how
    often clean ones do follows from the prior.
    They are counted and chosen on the executors; the driver receives, for each
    text of the sample, only which of the chosen features it has.  Without any
    toxic text, every score is below one half.
    """
    def extract(batches):
        for whole in batches:
            for batch in slices(whole, "text"):
                text, feature = features(batch.column("text"))
                cuts = np.searchsorted(text, np.arange(batch.num_rows + 1))
                yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(feature.astype(np.int32)))],
                                                 ["toxic", "features"])

    texts_by_id = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    ids = texts_by_id.select("id").filter("id is not null")
    label = F.col(toxic_col).cast("int").alias("label")
    if labels is None:
        labelled = docs.select(F.col(id_col).alias("id"), label).filter("id is not null and label is not null")
    else:
        labelled = labels.select(F.col(id_col).alias("id"), label).filter("label is not null").join(ids, "id", "left_semi")

    def count(batches):
        """How many toxic and other texts of this partition have each feature."""
        seen = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            lists = batch.column("features")
            toxic = np.repeat(batch.column("toxic").to_numpy(zero_copy_only=False), np.diff(lists.offsets.to_numpy()))
            found = lists.flatten().to_numpy()
            seen += [np.bincount(found[toxic], minlength=BUCKETS), np.bincount(found[~toxic], minlength=BUCKETS)]
        have = np.flatnonzero(seen.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(have), pa.array(seen[0, have]), pa.array(seen[1, have])], ["feature", "in_toxic", "in_other"])

    scratch = Scratch(docs.sparkSession)
    all_toxic, all_clean = labelled.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    n_rows = ids.count()
    chosen = (lowest_lots(labelled.filter("label = 1").select("id"), all_toxic, toxic_texts).withColumn("toxic", F.lit(True))
              .union(lowest_lots(ids, n_rows, other_texts).withColumn("toxic", F.lit(False))).distinct())
    # At most toxic_texts + other_texts ids are broadcast.
    texts = scratch.write(texts_by_id.join(F.broadcast(chosen), "id").groupBy("id", "toxic").agg(F.min("text").alias("text")).select("text", "toxic")
                          .mapInArrow(extract, "toxic boolean, features array<int>"), "sample")
    n_toxic, n_other = texts.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    model = ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -5.0)
    if n_toxic and n_other:
        prior = all_toxic / (all_toxic + all_clean) if all_clean else max(USUAL_SHARE, all_toxic / n_rows)
        # The share of toxic texts that have a feature, against the share expected if it told nothing, in standard errors.
        share, rate = F.col("in_toxic") / n_toxic, (F.col("in_other") + 0.5) / n_other
        counts = (texts.mapInArrow(count, "feature long, in_toxic long, in_other long").groupBy("feature")
                  .agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_other").alias("in_other"))
                  .withColumn("gain", (share - rate) / F.sqrt(rate / n_toxic)))
        in_clean = (rate - prior * share) / (1 - prior)
        best = (counts.orderBy(F.desc("gain"), "feature").limit(most_features)
                .filter((F.col("gain") > 6) & (F.col("in_toxic") >= max(3, 0.01 * n_toxic)) & (share > 5 * in_clean)))
        model.chosen = np.array(sorted(r.feature for r in best.select("feature").collect()), np.int64)
        has = F.array_intersect("features", F.lit(model.chosen.tolist()).cast("array<int>"))
        known = texts.select("toxic", has.alias("has")).toArrow().combine_chunks()
        lists = known["has"].combine_chunks()
        inputs = np.zeros((len(known), len(model.chosen)))
        inputs[np.repeat(np.arange(len(known)), lists.value_lengths().to_numpy()), np.searchsorted(model.chosen, lists.flatten().to_numpy())] = 1
        toxic = known["toxic"].to_numpy()
        model.weights, model.bias = non_negative_fit(inputs[toxic], inputs[~toxic], prior)
    scratch.drop("sample")
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from one half on) of every whole text; a null text counts as empty."""
    def score(batches):
        table = model.table()
        for whole in batches:
            for batch in slices(whole, "text"):
                scores = model.scores(batch.column("text"), table)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        score, "doc_id long, score double, predicted int")
