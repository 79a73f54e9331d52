"""Stretches of words that repeat over and over inside one text, found by uniting its suffixes.

The suffixes of a text are sorted by their words.  Neighbours are then united
in the order of how many leading words they share, most first, so that at any
moment a class holds the positions whose next words agree for that many words.
The positions of a class are kept in order.  Two positions that become
neighbours in a class lie one smallest period apart if the words they share
reach at least from one to the other, and the shared words also say where the
stretch ends.
"""

from __future__ import annotations

from bisect import bisect, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.words import constants, joined, mixed, slices, words_of


def shared_beginnings(codes: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in an order that keeps equal beginnings together, and how many words each shares with the next.

    ``codes`` are word codes that differ between texts, ``ends`` the end of each
    word's text.  Suffixes that share fewer than ``least`` words with every
    other one are left out.
    """
    n = len(codes)
    live = np.argsort(codes, kind="stable")
    fresh = np.append(True, codes[live][1:] != codes[live][:-1])
    rank = np.empty(n, np.int64)
    rank[live] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    ranks, size = [], 1                    # ranks[k] is equal where the first 2 ** k words are
    chosen = None
    while True:
        ranks.append(rank.astype(np.int32 if n < 2**31 else np.int64))
        live = live[~(fresh & np.append(fresh[1:], True))]
        if chosen is None and (2 * size > least or not len(live)):
            chosen = live
        if not len(live):
            break
        after = live + size
        follows = np.where(after < ends[live], rank[np.minimum(after, n - 1)], -1)
        key = rank[live] * (n + 1) + follows + 1
        order = np.argsort(key, kind="stable")
        live, key = live[order], key[order]
        old, at = rank[live], np.arange(len(live))
        fresh = np.append(True, key[1:] != key[:-1])
        group = np.append(True, old[1:] != old[:-1])
        rank = rank.copy()
        rank[live] = old + np.maximum.accumulate(np.where(fresh, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
        size *= 2
    chosen = chosen[np.argsort(rank[chosen])]
    one, two = chosen[:-1], chosen[1:]
    shared = np.zeros(len(one), np.int64)
    for k in reversed(range(len(ranks))):
        x, y = one + shared, two + shared
        inside = (x < ends[one]) & (y < ends[two])
        shared += (inside & (ranks[k][np.minimum(x, n - 1)] == ranks[k][np.minimum(y, n - 1)])) * (1 << k)
    return chosen, shared


def find_runs(codes: np.ndarray, ends: np.ndarray, least_length: int, least_periods: int) -> np.ndarray:
    """Rows (start, length, period) of all stretches, by start and then period."""
    # A stretch of period d makes two positions share its length less d.
    least = min(max((least_periods - 1) * d, least_length - d) for d in range(1, least_length + 1))
    if not len(codes):
        return np.zeros((0, 3), np.int64)
    positions, shared = shared_beginnings(codes, ends, least)
    edges = np.flatnonzero(shared >= least)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    parent = list(range(len(positions)))
    members: list = positions.tolist()     # a number, or the ordered list of a class
    found = []

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for edge, common in zip(edges.tolist(), shared[edges].tolist()):
        a, b = top(edge), top(edge + 1)
        large, small = members[a], members[b]
        large = large if isinstance(large, list) else [large]
        small = small if isinstance(small, list) else [small]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        reach = common // (least_periods - 1)
        last = len(small) - 1
        for i, x in enumerate(small):
            place = bisect(large, x)
            if place and x - large[place - 1] <= reach and not (i and small[i - 1] > large[place - 1]):
                found.append((large[place - 1], x, common))
            if place < len(large) and large[place] - x <= reach and not (i < last and small[i + 1] < large[place]):
                found.append((x, large[place], common))
        if len(small) * 16 < len(large):
            for x in small:
                insort(large, x)
        else:
            large += small
            large.sort()
        parent[b], members[a], members[b] = a, large, None
    if not found:
        return np.zeros((0, 3), np.int64)
    start, then, common = np.array(found).T
    period = then - start
    # Only the first pair of a stretch can't be moved one word to the left.
    first = (start == 0) | (codes[start - 1] != codes[then - 1])
    keep = first & (common + period >= least_length)
    runs = np.stack([start, common + period, period], 1)[keep]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame, least_length: int = 6, least_periods: int = 4,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find words that repeat periodically in each text, and the text with one period of each stretch left.

    A run is a longest stretch of words in which words ``period`` apart are
    equal, for its smallest such period, of at least ``least_length`` words and
    ``least_periods`` (2 or more) periods.  Returns one row per row of ``docs``:
    ``doc_id``, ``n_words``, ``runs`` (structs of ``start``, ``length`` and
    ``period`` in words, by start and then period) and ``collapsed``: the words
    that no run has after its first period, with one space between them.  Null,
    empty and blank texts have no words.  Rows with equal ids are judged each
    on its own, and other columns are not read.
    """
    if least_periods < 2:
        raise ValueError("a repeated stretch has at least two periods")

    def search(batches):
        for whole in batches:
            for batch in slices(whole, "text"):
                words = words_of(batch.column("text"))
                counts = np.diff(words.first)
                text = np.repeat(np.arange(len(counts)), counts)
                codes = mixed(words.hashes() ^ constants(len(counts))[text])
                runs = find_runs(codes, words.first[1:][text], least_length, least_periods)
                cover = np.zeros(len(text) + 1, np.int64)
                np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
                np.add.at(cover, runs[:, 0] + runs[:, 1], -1)
                bounds = np.searchsorted(runs[:, 0], words.first)
                runs[:, 0] -= words.first[np.repeat(np.arange(len(counts)), np.diff(bounds))]
                found = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), found),
                     joined(words, np.cumsum(cover)[:-1] == 0)], ["doc_id", "n_words", "runs", "collapsed"])

    plain = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return plain.mapInArrow(search, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
