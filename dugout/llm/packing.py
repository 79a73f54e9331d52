"""Packing of tokenized documents into sequences of fixed length by a grouping genetic algorithm.

Pieces are dealt into groups of bounded size, and several islands evolve
packings of each group.  A crossover takes whole well-filled sequences from one
parent, drops those of the other parent that hold the same pieces, and puts the
displaced pieces back by best fit.  Between epochs each island hands its best
packing to the next island.  Sequences that stay loosely filled are then dealt
anew, across groups, and packed again, until they fit into one group.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.llm import tokens
from dugout.llm.tables import Scratch

GROUP_PIECES = 6000
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 12
POPULATION = 4


def best_fit(sizes: np.ndarray, fills: list[int], capacity: int) -> np.ndarray:
    """Put each piece, in the given order, into the fullest sequence with room; ``fills`` grows by new ones."""
    room: dict[int, list[int]] = {}
    mask = 0  # bit r is set if some sequence has room for exactly r tokens
    for i, fill in enumerate(fills):
        room.setdefault(capacity - fill, []).append(i)
        mask |= 1 << (capacity - fill)
    put = np.empty(len(sizes), np.int32)
    for k, size in enumerate(sizes.tolist()):
        fitting = mask >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            place = room[left].pop()
            if not room[left]:
                mask ^= 1 << left
        else:
            left, place = capacity, len(fills)
            fills.append(0)
        fills[place] += size
        room.setdefault(left - size, []).append(place)
        mask |= 1 << (left - size)
        put[k] = place
    return put


def renumbered(packing: np.ndarray) -> np.ndarray:
    return np.unique(packing, return_inverse=True)[1].astype(np.int32)


def fitness(packing: np.ndarray, sizes: np.ndarray, capacity: int) -> float:
    """Fewer sequences first; among equal numbers, the more uneven filling, which leaves room to close one."""
    fills = np.bincount(packing, sizes)
    return float(-len(fills) + np.mean((fills / capacity) ** 2))


def crossover(one: np.ndarray, other: np.ndarray, sizes: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """A child of ``one`` with about half of the best-filled sequences of ``other``."""
    fills = np.bincount(other, sizes)
    injected = (fills >= np.quantile(fills, 0.3)) & (rng.random(len(fills)) < 0.5)
    inside = injected[other]
    broken = np.bincount(one[inside], minlength=one.max() + 1) > 0
    emptiest = np.argsort(np.bincount(one, sizes))[: 3]
    broken[emptiest] = True
    loose = np.flatnonzero(broken[one] & ~inside)
    child = np.where(inside, other + len(broken), one)
    child[loose] = -1
    kept = child >= 0
    child[kept] = renumbered(child[kept])
    fills = np.bincount(child[kept], sizes[kept]).astype(int).tolist() if kept.any() else []
    loose = loose[np.argsort(-sizes[loose], kind="stable")]
    child[loose] = best_fit(sizes[loose], fills, capacity)
    return renumbered(child)


def evolve(sizes: np.ndarray, parents: list[np.ndarray], capacity: int, seed: int) -> np.ndarray:
    """The best packing found on one island."""
    rng = np.random.default_rng(seed)
    least = max(-(-int(sizes.sum()) // capacity), int((2 * sizes > capacity).sum()))
    people = list(parents)
    while len(people) < POPULATION:
        order = np.argsort(-(sizes + rng.integers(0, 1 + 8 * len(people), len(sizes))), kind="stable")
        packing = np.empty(len(sizes), np.int32)
        packing[order] = best_fit(sizes[order], [], capacity)
        people.append(packing)
    scores = [fitness(p, sizes, capacity) for p in people]
    for _ in range(GENERATIONS):
        if max(people[int(np.argmax(scores))]) + 1 <= least:
            break
        a, b = rng.permutation(len(people))[:2]
        child = crossover(people[a], people[b], sizes, capacity, rng)
        worst = int(np.argmin(scores))
        score = fitness(child, sizes, capacity)
        if score >= scores[worst]:
            people[worst], scores[worst] = child, score
    return people[int(np.argmax(scores))]


def cut_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Encode whole texts; those over ``capacity`` ids become full pieces, after a first piece of what is left over."""
    def cut(batches):
        encoder = tokens.encoder(tokenizer_path)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in tokens.batches(texts):
                ids, sizes = encoder.encode(texts[start:end])
                stops, rows = np.cumsum(sizes), []
                for doc, a, b in zip(batch.column(0).slice(start, end - start).to_pylist(), stops - sizes, stops):
                    own = np.append(ids[a:b], end_id).astype("<u4")
                    at, piece, size = 0, 0, len(own) % capacity or capacity
                    while at < len(own):
                        rows.append((doc, piece, at, size, zlib.crc32(own[at: at + size].tobytes())))
                        at, piece, size = at + size, piece + 1, capacity
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))], ["doc_id", "piece", "start", "length", "ids_crc32"])

    plain = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return plain.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_groups(items: DataFrame, groups: int, capacity: int, scratch: Scratch, name: str) -> DataFrame:
    """Pack ``items`` (doc_id, piece, length, bin) group by group; ``bin`` is the packing so far, or null.

    Returns the items with new numbers in ``bin`` and the filling of their sequence in ``fill``.
    """
    def island(batches, guests: bool):
        for frame in batches:
            found = []
            for row in frame.itertuples():
                sizes = np.frombuffer(row.sizes, np.int64)
                parents = [renumbered(np.frombuffer(p, np.int64)) for p in (row.best, row.guest if guests else None) if p is not None]
                seed = (row.grp * ISLANDS + row.island) * EPOCHS + guests
                found.append(evolve(sizes, parents, capacity, seed).astype(np.int64))
            yield pd.DataFrame({"grp": frame["grp"], "island": frame["island"], "sizes": frame["sizes"], "best": [f.tobytes() for f in found],
                                "score": [fitness(f, np.frombuffer(s, np.int64), capacity) for f, s in zip(found, frame["sizes"])]})

    def gather(batches):
        for frame in batches:
            rows = [sorted(m, key=lambda r: (-r["length"], r["doc_id"], r["piece"])) for m in frame["members"]]
            yield pd.DataFrame({"grp": frame["grp"], "doc_ids": [[r["doc_id"] for r in m] for m in rows], "pieces": [[r["piece"] for r in m] for m in rows],
                                "sizes": [np.array([r["length"] for r in m], np.int64).tobytes() for m in rows],
                                "best": [None if m[0]["bin"] is None else np.array([r["bin"] for r in m], np.int64).tobytes() for m in rows]})

    deal = F.pmod(F.xxhash64(F.coalesce("bin", F.col("doc_id")), F.when(F.col("bin").isNull(), F.col("piece"))), F.lit(groups))
    members = (items.withColumn("grp", deal).groupBy("grp").agg(F.collect_list(F.struct("doc_id", "piece", "length", "bin")).alias("members")))
    grouped = scratch.write(members.mapInPandas(gather, "grp long, doc_ids array<long>, pieces array<int>, sizes binary, best binary"), f"{name}_groups")
    state_type = "grp long, island int, sizes binary, best binary, score double"
    tasks = grouped.select("grp", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), "sizes", "best")
    state = tasks.repartition(max(1, groups * ISLANDS // 2), "grp", "island").mapInPandas(lambda b: island(b, False), state_type)
    for epoch in range(1, EPOCHS):
        state = scratch.write(state, f"{name}_{epoch}")
        guest = state.select("grp", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).cast("int").alias("island"), F.col("best").alias("guest"))
        state = state.join(guest, ["grp", "island"]).select("grp", "island", "sizes", "best", "guest").mapInPandas(lambda b: island(b, True), state_type)
    best = state.groupBy("grp").agg(F.max_by("best", F.struct("score", "island")).alias("found"))

    def spread(batches):
        for frame in batches:
            for row in frame.itertuples():
                sizes, packing = np.frombuffer(row.sizes, np.int64), np.frombuffer(row.found, np.int64)
                yield pd.DataFrame({"doc_id": row.doc_ids, "piece": row.pieces, "length": sizes, "bin": row.grp * 2**20 + packing,
                                    "fill": np.bincount(packing, sizes)[packing].astype(np.int64)})

    return scratch.write(grouped.drop("best").join(best, "grp").mapInPandas(spread, "doc_id long, piece int, length long, bin long, fill long"), name)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as the search finds.

    Each text is encoded whole and closed by ``end_id``; a null text counts as
    empty.  Only texts of over ``capacity`` tokens are cut.  Returns one row per
    piece: ``doc_id``, ``piece``, ``start`` (in the document), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset`` (in the sequence, without
    gaps).  Ids must be unique integers; other columns are not read.  An empty
    table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession)
    pieces = scratch.write(cut_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col), "pieces")
    loose = pieces.filter(F.col("length") < capacity).select("doc_id", "piece", "length", F.lit(None).cast("long").alias("bin"))
    settled, level, left = [], 0, loose.count()
    while left:
        groups = -(-left // GROUP_PIECES)
        packed = pack_groups(loose, groups, capacity, scratch, f"level_{level}")
        well = F.lit(groups == 1) | (F.col("fill") >= capacity - capacity // 500)
        settled.append(packed.filter(well).select("doc_id", "piece", (F.col("bin") + level * 2**56).alias("sequence_id")))
        loose = packed.filter(~well).select("doc_id", "piece", "length", "bin")
        before, left, level = left, loose.count(), level + 1
        if left > 0.8 * before:  # the pieces themselves leave gaps: another deal would not close them
            settled.append(loose.select("doc_id", "piece", (F.col("bin") + level * 2**56).alias("sequence_id")))
            break
    full = pieces.filter(F.col("length") == capacity).withColumn("sequence_id", -1 - F.monotonically_increasing_id())
    result = full
    if settled:
        places = settled[0]
        for more in settled[1:]:
            places = places.union(more)
        result = result.union(pieces.filter(F.col("length") < capacity).join(places, ["doc_id", "piece"]).select(*full.columns))
    inside = Window.partitionBy("sequence_id").orderBy("doc_id", "piece").rowsBetween(Window.unboundedPreceding, -1)
    return result.withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0)))
