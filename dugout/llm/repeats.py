"""Removal of passages that an earlier document already has, found with sharded full-text indexes.

A window is a fixed number of consecutive words.  Of the short word runs inside
a window, the one with the smallest hash is its anchor, so equal windows have
equal anchors wherever they stand.  Documents first exchange only their anchors.
Around anchors that two or more documents share, the text is cut into segments,
which go to index shards by anchor; all equal windows thus meet in one shard.
Each shard indexes its distinct segments once (``fm_index``), and backward
search tells in which smallest document each window starts.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dugout.llm.fm_index import FMIndex
from dugout.llm.tables import Scratch
from dugout.llm.words import Words, slices, words_of

ANCHOR_WORDS = 5
#: Distinct segments that one shard indexes, about.
SHARD_SEGMENTS = 60_000
#: With more distinct segments than this, an anchor's windows are dealt out one by one.
HOT_SEGMENTS = 2000


def anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window: its first word's index, its anchor's index, and the anchor's hash."""
    n = min(ANCHOR_WORDS, window)
    runs, where = words.runs(words.hashes(), n)
    every = np.full(len(words.starts), np.iinfo(np.uint64).max)
    every[where] = runs
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    starts = np.flatnonzero(text[: max(0, len(text) - window + 1)] == text[window - 1:])
    best, value = starts.copy(), every[starts]
    for i in range(1, window - n + 1):
        other = every[starts + i]
        less = other < value
        best[less], value[less] = starts[less] + i, other[less]
    return starts, best, value


def without_repeats(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by a window that also starts in a document with a smaller id.

    Windows are judged on the input as it is, so the order of removal does not
    matter.  All columns stay; ``n_words`` and ``n_removed`` are added (or
    replaced).  A text that loses words becomes its other words joined by single
    spaces; any other text stays as it is.  Null, empty and short texts have no
    window and lose nothing.  Ids must be unique integers.
    """
    scratch = Scratch(docs.sparkSession)
    names = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    id_col, text_col = (f"c{names.index(c)}" for c in (id_col, text_col))
    docs = docs.select(*[F.col(f"`{c}`") for c in names]).toDF(*[f"c{i}" for i in range(len(names))])  # so that no name clashes
    keep = docs.columns
    plain = docs.select(F.col(id_col).cast("long").alias("_doc"), F.col(text_col).cast("string").alias("_text"))

    def find_anchors(batches):
        for whole in batches:
            ids = whole.column(0)
            for batch in slices(whole, "_text"):
                words = words_of(batch.column("_text"))
                _, best, value = anchors(words, window)
                best, once = np.unique(best, return_index=True)
                docs_of = batch.column(0).to_numpy()[words.text_of(best)]
                yield pa.RecordBatch.from_arrays([pa.array(value[once].view(np.int64)), pa.array(docs_of, ids.type)], ["anchor", "_doc"])

    found = plain.mapInArrow(find_anchors, "anchor long, _doc long")
    shared = scratch.write(found.groupBy("anchor").agg(F.min("_doc").alias("a"), F.max("_doc").alias("b"))
                           .filter("a < b").select("anchor"), "shared")
    scratch.release()
    per_doc = found.join(shared, "anchor", "left_semi").groupBy("_doc").agg(F.collect_set("anchor").alias("_anchors"))
    per_doc = scratch.write(per_doc, "per_doc")
    scratch.drop("shared")
    scratch.release()

    def cut(batches):
        """Segments: the words of all windows that share one anchor."""
        for whole in batches:
            for batch in slices(whole, "_text"):
                words = words_of(batch.column("_text"))
                starts, best, value = anchors(words, window)
                lists = batch.column("_anchors").combine_chunks() if isinstance(batch.column("_anchors"), pa.ChunkedArray) else batch.column("_anchors")
                owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
                wanted = np.unique(pair_keys(owner, lists.flatten().to_numpy().view(np.uint64)))
                text = words.text_of(starts)
                use = np.isin(pair_keys(text, value), wanted)
                starts, best, value, text = starts[use], best[use], value[use], text[use]
                head = np.flatnonzero(np.diff(best, prepend=-1) != 0)
                counts = np.diff(np.append(head, len(best)))
                first, last = starts[head], starts[head] + counts + window - 2
                content = [words.data[a:b].tobytes() for a, b in zip(words.starts[first], words.starts[last] + words.lengths[last])]
                content = [b" ".join(c.split()) for c in content]
                yield pa.RecordBatch.from_arrays([
                    pa.array(value[head].view(np.int64)), pa.array(content, pa.binary()),
                    pa.array([hashlib.blake2b(c, digest_size=12).digest() for c in content], pa.binary()),
                    pa.array(batch.column("_doc").to_numpy()[text[head]], pa.int64()),
                    pa.array(first - words.first[text[head]], pa.int64())], ["anchor", "content", "digest", "_doc", "start"])

    segments = scratch.write(plain.join(per_doc, "_doc").select("_doc", "_text", "_anchors")
                             .mapInArrow(cut, "anchor long, content binary, digest binary, _doc long, start long"), "segments")
    scratch.drop("per_doc")
    scratch.release()

    def single_windows(batches):
        """The same windows, each as a segment of its own that is its own anchor."""
        for batch in batches:
            rows = []
            for content, doc, start in zip(*(batch.column(c).to_pylist() for c in ("content", "_doc", "start"))):
                own = content.split(b" ")
                for i in range(len(own) - window + 1):
                    part = b" ".join(own[i: i + window])
                    digest = hashlib.blake2b(part, digest_size=12).digest()
                    rows.append((int.from_bytes(digest[:8], "little", signed=True), part, digest, doc, start + i))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, (
                pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64()))], batch.schema.names)

    # A passage that very many documents put into other surroundings would fill one shard with segments around its anchors.
    hot = scratch.write(segments.groupBy("anchor").agg(F.approx_count_distinct("digest").alias("n"))
                        .filter(F.col("n") > HOT_SEGMENTS).select("anchor"), "hot")
    apart = scratch.write(segments.join(hot, "anchor").mapInArrow(single_windows, segments.schema), "apart")
    segments = segments.join(hot, "anchor", "left_anti").unionByName(apart)
    distinct = scratch.write(segments.groupBy("digest").agg(F.first("anchor").alias("anchor"), F.first("content").alias("content"),
                                                            F.min("_doc").alias("_doc")), "distinct")
    # From here on each text is needed once, so the table with all copies makes room.
    places = scratch.write(segments.select("digest", "_doc", "start"), "places")
    scratch.drop("segments", "hot", "apart")
    scratch.release()
    shards = max(1, -(-distinct.count() // SHARD_SEGMENTS))

    def search(batches):
        shard = pa.Table.from_batches(batches).combine_chunks() if (batches := list(batches)) else None
        if shard is None or not len(shard):
            return
        words = words_of(shard["content"].combine_chunks().cast(pa.string()) if shard["content"].num_chunks != 1 else shard["content"].chunk(0).cast(pa.string()))
        symbols = np.unique(words.hashes(), return_inverse=True)[1] + 1
        text = np.insert(symbols, words.first[1:], 0)  # a zero closes each segment
        owner = np.repeat(np.arange(len(shard)), np.diff(words.first) + 1)
        counts = np.diff(words.first) - window + 1
        begins = words.first[:-1] + np.arange(len(shard))
        starts = np.arange(counts.sum()) + np.repeat(begins - (np.cumsum(counts) - counts), counts)
        index = FMIndex(text, window)
        docs_in_order = shard["_doc"].to_numpy()[owner[index.order]]
        earliest = np.repeat(shard["_doc"].to_numpy(), counts)
        which, low, high = index.repeated(text, starts, window)
        if len(which):
            ranges, back = np.unique(low, return_inverse=True)
            ends = np.zeros(len(ranges), np.int64)
            ends[back] = high
            edges = np.stack([ranges, np.minimum(ends, len(text) - 1)], 1).reshape(-1)
            smallest = np.minimum.reduceat(docs_in_order, edges)[::2]
            smallest = np.where(ends == len(text), np.minimum(smallest, docs_in_order[-1]), smallest)
            earliest[which] = smallest[back]
        yield pa.RecordBatch.from_arrays([
            shard["digest"].combine_chunks() if shard["digest"].num_chunks != 1 else shard["digest"].chunk(0),
            pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(earliest))], ["digest", "earliest"])

    matches = distinct.select("anchor", "content", "digest", "_doc").repartition(shards, "anchor").mapInArrow(search, "digest binary, earliest array<long>")
    repeats = (places.join(matches, "digest")
               .filter(F.exists("earliest", lambda d: d < F.col("_doc")))
               .select("_doc", F.struct("start", F.transform("earliest", lambda d: d < F.col("_doc")).alias("hit")).alias("r"))
               .groupBy("_doc").agg(F.collect_list("r").alias("_repeats")))
    repeats = scratch.write(repeats, "repeats")
    scratch.drop("distinct", "places")
    scratch.release()

    def remove(batches):
        for batch in batches:
            texts, all_words, gone = [], [], []
            found = batch.column("_repeats")
            segment, hits = found.flatten(), found.flatten().field("hit")
            sizes = hits.value_lengths().to_numpy()
            within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            hit = hits.flatten().to_numpy(zero_copy_only=False).astype(bool)
            starts = (np.repeat(segment.field("start").to_numpy(), sizes) + within)[hit]
            rows = np.repeat(np.repeat(np.arange(len(found)), found.value_lengths().fill_null(0).to_numpy()), sizes)[hit]
            bounds = np.searchsorted(rows, np.arange(len(found) + 1))
            for text, a, b in zip(batch.column("_text").to_pylist(), bounds[:-1], bounds[1:]):
                words = text.encode().split() if text else []
                all_words.append(len(words))
                if a == b:
                    texts.append(text)
                    gone.append(0)
                    continue
                cover = np.zeros(len(words) + 1, np.int64)
                np.add.at(cover, starts[a:b], 1)
                np.add.at(cover, starts[a:b] + window, -1)
                drop = np.cumsum(cover)[:-1] > 0
                texts.append(b" ".join(w for w, d in zip(words, drop) if not d).decode())
                gone.append(int(drop.sum()))
            columns = [pa.array(texts, pa.string()) if c == text_col else batch.column(c) for c in keep]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(all_words, pa.int64()), pa.array(gone, pa.int64())], [*keep, "n_words", "n_removed"])

    schema = StructType([StructField(c, StringType() if c == text_col else docs.schema[c].dataType) for c in keep]
                        + [StructField(c, LongType()) for c in ("n_words", "n_removed")])
    others = [F.col(c) for c in keep if c != text_col]
    # Texts are shuffled once more here rather than kept in a table meanwhile, which would take as much disk as the input.
    found_in = docs.withColumn("_doc", F.col(id_col).cast("long")).join(repeats, "_doc", "left")
    return (found_in.select(*others, F.col(text_col).cast("string").alias("_text"), "_repeats")
            .mapInArrow(remove, schema).toDF(*names, "n_words", "n_removed"))


def pair_keys(text: np.ndarray, value: np.ndarray) -> np.ndarray:
    """One number for each text and anchor."""
    return value + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
