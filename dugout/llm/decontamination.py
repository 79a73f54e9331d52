"""Benchmark decontamination: every passage of every document queries a BM25 index of test items.

Long items are indexed in parts, long documents asked in overlapping passages,
so that any part lies whole in some passage.  Scores are relative to what a part
scores against itself, so one threshold fits all.  A block-max bound, summed for
many passages at once, rules out nearly all passages; the rest are searched by
WAND, which skips items that can't reach the threshold and misses none that do.
A hit counts only if both the item's question and its answer occur there; what
a part of a long item lacks of them must occur within one item's length of it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.tables import Scratch
from dugout.llm.words import Words, slices, words_of

#: Words of a part of an item.  A passage is two steps of this length, and each step begins one.
PART = 64
#: Parts per block of the index, and items that are indexed at once (the index goes to all tasks, so it is bounded).
BLOCK = 4
ITEMS_AT_ONCE = 1000
K1, B = 1.2, 0.75


@dataclass
class Posting:
    """The parts that hold a term, in order, with the term's share of their score, its maximum, and that of each block."""

    parts: np.ndarray
    weights: np.ndarray
    most: float
    block_most: dict[int, float]


@dataclass
class Spread:
    """How many parts of all items there are, their mean length, and how many hold each term (sorted)."""

    parts: int
    mean: float
    terms: np.ndarray
    held: np.ndarray


class ItemIndex:
    """Inverted index of item parts.  If these are not all items, ``spread`` describes all of them."""

    def __init__(self, ids: list[int], texts: list[str], spread: Spread | None = None):
        words = words_of(pa.array(texts, pa.string())).bare()
        hashes = words.hashes()
        #: Of each part: its item, its words of the question, and the item's number; of each item: question, answer, and length.
        self.items, self.runs, self.whole, self.sides, lists = [], [], [], [], []
        for i, (item, text) in enumerate(zip(ids, texts)):
            own = hashes[words.first[i]: words.first[i + 1]]
            answer = len(own) - len(last_sentence(text).split())
            answer = max(answer, 0)
            self.sides.append((word_runs(own[:answer]), word_runs(own[answer:]), len(own)))
            for at, part in parts_of(own):
                self.items.append(item)
                split = min(max(answer - at, 0), len(part))
                self.runs.append(word_runs(part[:split]))
                self.whole.append(i)
                lists.append(np.unique(part, return_counts=True))
        sizes = np.array([c.sum() for _, c in lists])
        part = np.repeat(np.arange(len(lists)), [len(t) for t, _ in lists])
        term = np.concatenate([t for t, _ in lists]) if lists else np.zeros(0, np.uint64)
        count = np.concatenate([c for _, c in lists]) if lists else np.zeros(0)
        self.terms, which, here = np.unique(term, return_inverse=True, return_counts=True)
        if spread is None:
            spread = Spread(len(lists), sizes.mean() if len(sizes) else 1, self.terms, here)
        held = spread.held[np.searchsorted(spread.terms, self.terms)]
        rarity = np.log1p((spread.parts - held + 0.5) / (held + 0.5))[which]
        weight = rarity * count * (K1 + 1) / (count + K1 * (1 - B + B * sizes[part] / max(1, spread.mean)))
        weight /= np.bincount(part, weight, len(lists))[part]
        self.block_most = np.zeros((len(self.terms) + 1, -(-len(lists) // BLOCK)), np.float32)
        np.maximum.at(self.block_most, (which, part // BLOCK), weight.astype(np.float32))
        self.postings = []
        order = np.lexsort((part, which))
        for rows in np.split(order, np.cumsum(here)[:-1]) if len(order) else []:
            blocks = part[rows] // BLOCK
            self.postings.append(Posting(part[rows], weight[rows], float(weight[rows].max()),
                                         {int(b): float(weight[rows][blocks == b].max()) for b in np.unique(blocks)}))

    def shares(self, part: int, hashes: np.ndarray, a: int, b: int, first: int, end: int) -> tuple[float, float]:
        """How much of the question and of the answer a text (words ``first`` to ``end``) has at or near its passage ``a`` to ``b``."""
        question, answer, length = self.sides[self.whole[part]]
        near = hashes[max(first, a - length): min(end, b + length)].tolist()
        own = self.runs[part]
        return share_inside(own, hashes[a:b].tolist()) if own else share_inside(question, near), share_inside(answer, near)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Term numbers of word hashes; words that no item has get the number after the last."""
        at = np.searchsorted(self.terms, hashes)
        return np.where(self.terms[np.minimum(at, len(self.terms) - 1)] == hashes, at, len(self.terms))

    def possible(self, words: Words, terms: np.ndarray, threshold: float) -> list[tuple[int, int, int]]:
        """Passages (text, first word, end) for which some block's bound reaches the threshold."""
        lengths = np.diff(words.first)
        steps = -(-lengths // PART)
        text = np.repeat(np.arange(len(lengths)), steps)
        first = words.first[text] + (np.arange(len(text)) - np.repeat(np.cumsum(steps) - steps, steps)) * PART
        known = np.flatnonzero(terms < len(self.terms))
        pairs = np.unique((np.searchsorted(first, known, side="right") - 1) * (len(self.terms) + 1) + terms[known])
        step, term = pairs // (len(self.terms) + 1), pairs % (len(self.terms) + 1)
        bound = np.zeros((len(text) + 1, self.block_most.shape[1]), np.float32)
        for at in range(0, len(step), 200_000):
            some = slice(at, at + 200_000)
            heads = np.flatnonzero(np.diff(step[some], prepend=-1))
            bound[step[some][heads]] += np.add.reduceat(self.block_most[term[some]], heads)
        follows = np.append(text[1:] == text[:-1], False)
        both = bound[:-1] + bound[1:] * follows[:, None] + 1e-4  # single precision
        found = []
        for i in np.flatnonzero((both >= threshold).any(1)):
            a, b = int(first[i]), int(min(first[i] + 2 * PART, words.first[text[i] + 1]))
            # The steps' bounds count shared terms twice; here each counts once.
            if self.block_most[np.unique(terms[a:b])].sum(0).max() >= threshold - 1e-4:
                found.append((int(text[i]), a, b))
        return found

    def search(self, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """All parts that score ``threshold`` or more for a set of terms, by block-max WAND."""
        cursors = [[self.postings[t], 0] for t in np.unique(terms[terms < len(self.terms)])]
        found = []
        while cursors:
            cursors.sort(key=lambda c: c[0].parts[c[1]])
            total, pivot = 0.0, None
            for posting, at in cursors:
                total += posting.most
                if total >= threshold - 1e-9:
                    pivot = posting.parts[at]
                    break
            if pivot is None:
                break
            upto = [c for c in cursors if c[0].parts[c[1]] <= pivot]
            block = int(pivot) // BLOCK
            if sum(c[0].block_most.get(block, 0.0) for c in upto) < threshold - 1e-9:
                # No part of this block that the lists up to the pivot share can do; parts of later lists still may.
                later = [c[0].parts[c[1]] for c in cursors if c[0].parts[c[1]] > pivot]
                goal = min([(block + 1) * BLOCK, *later])
            else:
                for c in upto:
                    c[1] = int(np.searchsorted(c[0].parts, pivot))
                score = sum(c[0].weights[c[1]] for c in upto if c[1] < len(c[0].parts) and c[0].parts[c[1]] == pivot)
                if score >= threshold - 1e-9:
                    found.append((int(pivot), float(score)))
                goal = pivot + 1
            for c in upto:
                c[1] = int(np.searchsorted(c[0].parts, goal))
            cursors = [c for c in cursors if c[1] < len(c[0].parts)]
        return found


def parts_of(own: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Parts of an item's words and where each starts; the last one of a long item is whole and overlaps the one before."""
    starts = [min(at, max(0, len(own) - PART)) for at in range(0, len(own), PART)]
    return [(at, own[at: at + PART]) for at in starts]


def count_terms(items: DataFrame) -> DataFrame:
    """For each item (``group``, ``text``) and term the number of parts that hold it; a null term has all parts and their words."""
    def count(batches):
        for batch in batches:
            words = words_of(batch.column("text")).bare()
            hashes = words.hashes()
            for i, group in enumerate(batch.column("group").to_pylist()):
                parts = [part for _, part in parts_of(hashes[words.first[i]: words.first[i + 1]])]
                if parts:
                    terms, held = np.unique(np.concatenate([np.unique(part) for part in parts]), return_counts=True)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([group] * (len(terms) + 1), pa.int64()), pa.array([None, *terms.view(np.int64).tolist()], pa.int64()),
                        pa.array([len(parts), *held.tolist()], pa.int64()), pa.array([sum(map(len, parts))] + [0] * len(terms), pa.int64())],
                        ["group", "term", "parts", "words"])

    return items.select("group", "text").mapInArrow(count, "group long, term long, parts long, words long")


def last_sentence(text: str) -> str:
    """The answer of a test item: its last line or sentence; the whole text if there is only one."""
    return re.split(r"(?<=[.?!:])\s+|\n+", text.strip())[-1]


def word_runs(hashes: np.ndarray) -> set[tuple]:
    """Runs of three words, or all words if there are fewer."""
    own = hashes.tolist()
    return {tuple(own[i: i + 3]) for i in range(max(1, len(own) - 2))} if own else set()


def share_inside(runs: set[tuple], passage: list[int]) -> float:
    if not runs:
        return 1.0
    size = len(next(iter(runs)))
    return len(runs & {tuple(passage[i: i + size]) for i in range(len(passage) - size + 1)}) / len(runs)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.5,
                    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Find the documents that contain test items.

    Returns one row per document and item found: ``doc_id``, ``item_id``, the
    best ``score`` (1: as the item itself), and the shares of the item's
    ``question`` and ``answer`` that occur there, both at least ``overlap``.
    Null and empty texts, of documents or items, are never found; letter case
    and signs around words don't matter.  Items are taken in groups of bounded size, each of which
    reads all documents once; scores don't depend on the grouping.
    """
    plain = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.lower(F.col(text_col).cast("string")).alias("text"))
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.lower(F.col(item_text_col).cast("string")).alias("text")).filter(
        F.length(F.btrim("text")) > 0).distinct()
    groups = max(1, -(-items.count() // ITEMS_AT_ONCE))
    schema = "doc_id long, item_id long, score double, question double, answer double"
    items = items.withColumn("group", F.pmod(F.xxhash64("id", "text"), F.lit(groups)))
    scratch, result = Scratch(docs.sparkSession), None
    if groups > 1:
        counted = scratch.write(count_terms(items), "counted")
        n_parts, n_words = counted.filter("term is null").agg(F.sum("parts"), F.sum("words")).first()
        terms = counted.filter("term is not null")
        held = scratch.write(terms.select("group", "term").distinct().join(terms.groupBy("term").agg(F.sum("parts").alias("held")), "term"), "held")
    for group in range(groups):
        rows = items.filter(F.col("group") == group).toPandas().sort_values(["id", "text"])
        spread = None
        if groups > 1:
            own = held.filter(F.col("group") == group).toPandas()
            terms, order = np.unique(own["term"].to_numpy(np.int64).view(np.uint64), return_index=True)
            spread = Spread(n_parts, n_words / n_parts, terms, own["held"].to_numpy()[order])
        index = ItemIndex(rows["id"].tolist(), rows["text"].tolist(), spread)

        def find(batches, index=index):
            for whole in batches:
                for batch in slices(whole, "text"):
                    words = words_of(batch.column("text")).bare()
                    hashes = words.hashes()
                    best: dict[tuple, tuple] = {}
                    terms = index.look_up(hashes) if index.items else np.zeros(0, int)
                    for text, a, b in index.possible(words, terms, threshold) if len(terms) else ():
                        for part, score in index.search(terms[a:b], threshold):
                            question, answer = index.shares(part, hashes, a, b, words.first[text], words.first[text + 1])
                            key = text, index.items[part]
                            if min(question, answer) >= overlap and best.get(key, (0,))[0] < score:
                                best[key] = score, question, answer
                    ids = batch.column("doc_id").to_pylist()
                    columns = zip(*((ids[t], item, *values) for (t, item), values in best.items())) if best else [()] * 5
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 2 + [pa.float64()] * 3)],
                                                     ["doc_id", "item_id", "score", "question", "answer"])

        found = plain.mapInArrow(find, schema)
        result = found if result is None else result.union(found)
    if groups > 1:
        scratch.drop("counted", "held")
    return result
