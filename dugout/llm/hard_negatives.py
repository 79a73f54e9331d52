"""Hard negatives: for each anchor vector and positive, the most similar vectors of other labels that aren't too similar.

Vectors are dealt into blocks, and every block receives all anchors as a
stream.  Inside a block, vectors lie in buckets of similar length.  Once an
anchor has a least score to beat, a bucket's longest vector gives the least
cosine a partner needs, and that bounds the values it can have in the
coordinates where the anchor is largest.  Those value ranges are looked up in
sorted lists of the bucket's coordinates, their vectors are intersected, and
only what is left is scored in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.llm.tables import Scratch

BLOCK_ROWS = 262_144
LEAST_BLOCK_ROWS = 4_096
BUCKET_ROWS = 4_096
FOCUS = 3
#: Room for rounding in bounds; exact comparisons follow.
SLACK = 1e-9


class Bucket:
    """Vectors of similar length with, for each coordinate, their order by its value."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.longest = lengths.max()
        self.unit = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(self.unit, axis=0).T
        self.values = np.sort(self.unit, axis=0).T

    def candidates(self, unit: np.ndarray, cosine: np.ndarray) -> list[np.ndarray | None]:
        """For each anchor the rows that can reach its least cosine; None stands for the whole bucket."""
        found: list[np.ndarray | None] = [None] * len(unit)
        usable = np.flatnonzero(cosine > 0)
        if not unit.shape[1] or not len(usable):
            return found
        focus = np.argsort(-np.abs(unit[usable]), axis=1)[:, :FOCUS]
        at, c = np.take_along_axis(unit[usable], focus, 1), np.minimum(cosine[usable], 1)[:, None]
        spread = np.sqrt(np.maximum(1 - at * at, 0) * (1 - c * c))
        low = np.where(-at >= c, -1, at * c - spread) - SLACK
        high = np.where(at >= c, 1, at * c + spread) + SLACK
        begin, end = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
        for f in np.unique(focus):
            here = focus == f
            begin[here] = np.searchsorted(self.values[f], low[here], "left")
            end[here] = np.searchsorted(self.values[f], high[here], "right")
        best = np.argmin(end - begin, axis=1)
        for i, (anchor, b) in enumerate(zip(usable, best)):
            if 4 * (end[i, b] - begin[i, b]) < len(self.ids):
                rows = self.order[focus[i, b], begin[i, b]: end[i, b]]
                inside = (self.unit[rows[:, None], focus[i]] >= low[i]) & (self.unit[rows[:, None], focus[i]] <= high[i])
                found[anchor] = rows[inside.all(1)]
        return found


def buckets_of(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> list[Bucket]:
    """Buckets from the longest vectors to the shortest."""
    lengths = np.sqrt((vectors * vectors).sum(1))
    order = np.argsort(-lengths, kind="stable")
    return [Bucket(ids[part], labels[part], vectors[part], lengths[part])
            for part in (order[i: i + BUCKET_ROWS] for i in range(0, len(order), BUCKET_ROWS))]


def best_partners(buckets: list[Bucket], ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, tops: np.ndarray,
                  same: bool, least_percent: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor and each of its ``tops``, the ``k`` best partners that score at most that.

    ``tops`` has a row for each anchor, padded with NaN.  ``same`` asks for
    partners of the anchor's label, which have no least score, otherwise for
    those of other labels with ``least_percent`` of the top or more.  Returns
    places in ``tops`` (flattened), partner ids and scores.
    """
    lengths, width = np.sqrt((vectors * vectors).sum(1)), tops.shape[1]
    unit = vectors / np.maximum(lengths, 1e-300)[:, None]
    used = ~np.isnan(tops)
    least = np.where(used, -np.inf if same else least_percent * tops / 100, np.inf)
    place, partner, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    for bucket in buckets:
        to_beat = least.min(1)
        reach = lengths * bucket.longest
        open_ = np.flatnonzero((to_beat <= reach * (1 + SLACK)) & used.any(1))
        cosine = np.where(reach[open_] > 0, to_beat[open_] / np.where(reach[open_] > 0, reach[open_], 1), 0) - SLACK
        rows = bucket.candidates(unit[open_], cosine)
        hits = []
        whole = open_[[r is None for r in rows]]
        if len(whole):
            scores = vectors[whole] @ bucket.vectors.T
            a, b = np.nonzero((scores >= to_beat[whole, None] - SLACK * reach[whole, None])
                              & ((bucket.labels == labels[whole, None]) == same))
            hits.append((whole[a], b, scores[a, b]))
        for anchor, some in zip(open_, rows):
            if some is not None and len(some):
                some = some[(bucket.labels[some] == labels[anchor]) == same]
                hits.append((np.full(len(some), anchor), some, bucket.vectors[some] @ vectors[anchor]))
        if not hits:
            continue
        a, b, s = (np.concatenate(x) for x in zip(*hits))
        other = bucket.ids[b] != ids[a]
        a, b, s = a[other], b[other], s[other]
        places, partners, all_scores = [place], [partner], [score]
        for w in range(width):
            top = tops[a, w]
            fits = used[a, w] & (s <= top) & (s >= least[a, w] - SLACK * np.abs(s))
            if not same:
                fits &= 100 * s >= least_percent * top
            places.append(a[fits] * width + w)
            partners.append(bucket.ids[b[fits]])
            all_scores.append(s[fits])
        place, partner, score = map(np.concatenate, (places, partners, all_scores))
        order = np.lexsort((partner, -score, place))
        place, partner, score = place[order], partner[order], score[order]
        first = np.searchsorted(place, place, "left")
        rank = np.arange(len(place)) - first
        place, partner, score, rank = (x[rank < k] for x in (place, partner, score, rank))
        full = rank == k - 1
        least.reshape(-1)[place[full]] = np.maximum(least.reshape(-1)[place[full]], score[full])
    return place, partner, score


def search_blocks(vectors: DataFrame, anchors: DataFrame, blocks: int, same: bool, least_percent: int, k: int) -> DataFrame:
    """``anchor_id``, ``top``, ``partner_id`` and ``score``: the best partners of each anchor in each block."""
    def search(batches):
        key, parts, buckets = None, [], None
        for batch in batches:
            size, block, kind, ids, labels = (batch.column(i).to_numpy() for i in range(5))
            cuts = np.flatnonzero((np.diff(size) != 0) | (np.diff(block) != 0) | (np.diff(kind) != 0)) + 1
            for start, end in zip(np.append(0, cuts), np.append(cuts, len(size))):
                if end == start:
                    continue
                if key != (size[start], block[start]):
                    key, parts, buckets = (size[start], block[start]), [], None
                piece = batch.slice(start, end - start)
                flat = piece.column(5).flatten().to_numpy().reshape(end - start, size[start])
                if kind[start] == 0:
                    parts.append((ids[start:end], labels[start:end], flat))
                    continue
                if buckets is None:
                    buckets = buckets_of(*(np.concatenate(x) for x in zip(*parts))) if parts else []
                    parts = []
                tops = piece.column(6).to_pylist()
                width = max(map(len, tops))
                padded = np.array([t + [np.nan] * (width - len(t)) for t in tops])
                for i in range(0, end - start, 512):
                    own, some = ids[start + i: end][:512], padded[i: i + 512]
                    place, partner, score = best_partners(buckets, own, labels[start + i: end][:512], flat[i: i + 512], some, same, least_percent, k)
                    yield pa.RecordBatch.from_arrays([pa.array(own[place // width]), pa.array(some.reshape(-1)[place]), pa.array(partner), pa.array(score)],
                                                     ["anchor_id", "top", "partner_id", "score"])

    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    columns = ["id", "label", "vector"]
    sent = (vectors.select(F.size("vector").alias("size"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(0).alias("kind"),
                           *columns, F.lit(None).cast("array<double>").alias("tops"))
            .union(anchors.select(F.size("vector"), every, F.lit(1), *columns, "tops")))
    return (sent.repartition(blocks, "block").sortWithinPartitions("size", "block", "kind")
            .mapInArrow(search, "anchor_id long, top double, partner_id long, score double"))


def best_of(found: DataFrame, by: list[str], k: int) -> DataFrame:
    """The ``k`` best of the partners that the blocks found, with their ``rank``."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "partner_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """Mine negatives for every anchor among all rows, by inner product.

    An anchor's positives are the ``positives`` best other rows of its label.
    For each of them, its negatives are the ``negatives`` best rows of other
    labels that score at most as much and at least ``least_percent`` per cent
    of it.  Equal scores are ordered by id.  Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``; positives without negatives have no rows, so a table
    without anchors or with one label gives none.

    Rows with a null id, label or vector, or a component that is null or not
    finite, take no part.  Vectors of different lengths never meet.  Scores are
    exact if components are whole numbers.  Ids must be unique integers, and
    other columns are not read.
    """
    scratch = Scratch(rows.sparkSession)
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = scratch.write(rows.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")), "vectors")
    n = vectors.count()
    blocks = max(1, -(-n // BLOCK_ROWS), min(rows.sparkSession.sparkContext.defaultParallelism, n // LEAST_BLOCK_ROWS))
    anchors = vectors.filter("is_anchor").drop("is_anchor")

    near = search_blocks(vectors, anchors.withColumn("tops", F.array(F.lit(float("inf")))), blocks, True, 0, positives)
    chosen = scratch.write(best_of(near, ["anchor_id"], positives).select(
        "anchor_id", F.col("partner_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    tops = chosen.filter("positive_score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("tops"))
    far = search_blocks(vectors, anchors.join(tops, "id"), blocks, False, least_percent, negatives)
    ranked = best_of(far, ["anchor_id", "top"], negatives).select(
        "anchor_id", F.col("top").alias("positive_score"), "rank", F.col("partner_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return chosen.join(ranked, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
