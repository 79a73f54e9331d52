"""Near-duplicate documents by a forest of sorted MinHash signatures.

Every distinct shingle set gets a MinHash signature per tree.  Each tree sorts
the signatures, so that similar sets stand close together.  Sets that share the
first few values form a group.  In a small group every set is a candidate of
every other.  In a crowded one, the depth at which sets meet adapts to the
region: a set's candidates are the neighbour it shares the longest prefix with
and the first set of every deeper group, so a group of thousands of copies
never forms all of its pairs.

That can miss sets which are only a little more alike than their whole crowd,
such as pages of one template.  So the sets of crowded groups are searched once
more, by the shingles that few of them share (``crowded_candidates``).
Candidates count as links only after their full shingle sets have been compared.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.tables import Scratch
from dugout.llm.words import constants, mixed, slices, words_of

TREES = 16
DEPTH = 6
#: Two sets meet in a tree if they share this many leading values.
LEAST_DEPTH = 3
#: Groups of more sets than this are crowded.
CROWD = 16
#: A shingle of so many crowded sets at most is rare.
RARE = 100
#: Sets to compare are picked out of the texts by a bit for each hash of an id: 8 MB at most.
PICK_BITS = 2**26
#: Every so many-th value of a signature is compared, by its lowest byte, when two sets meet.
SKETCH_STEP = 2


def shingle_sets(column: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``n`` lower-cased words.

    A text of fewer words has all of them as its one run, a text without words none.
    """
    words = words_of(column)
    hashes = words.hashes(lower=True)
    runs, where = words.runs(hashes, n)
    bounds = np.searchsorted(where, words.first)
    found = [np.unique(runs[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    for i in np.flatnonzero((np.diff(words.first) > 0) & (np.diff(bounds) == 0)):
        short = words.data[words.offsets[i]: words.offsets[i + 1]].tobytes().lower().split()
        found[i] = np.frombuffer(hashlib.blake2b(b" ".join(short), digest_size=8).digest(), np.uint64)
    return found


def signatures(sets: list[np.ndarray], n: int) -> np.ndarray:
    """``n`` MinHash values of 32 bits for each set that isn't empty."""
    sizes = np.array([len(s) for s in sets])
    flat, starts = np.concatenate(sets), np.cumsum(sizes) - sizes
    out = np.empty((len(sets), n), ">u4")
    for k, (a, b) in enumerate(zip(constants(n, 1000), constants(n, 9000))):
        out[:, k] = np.minimum.reduceat((flat ^ b) * a, starts) >> np.uint64(32)
    return out


def label_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of the links ``a``, ``b``.

    Each round, every node takes the smallest label around it and then that
    label's own label.  All of it is joins and grouped minima; only the number
    of labels still changing reaches the driver.
    """
    both = scratch.write(links.select("a", "b").union(links.select("b", "a")).distinct(), f"{name}_links")
    labels = scratch.write(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), f"{name}_0")
    turn = 0
    while True:
        around = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near")))
        nearer = labels.join(around, labels.node == around.a).select("node", F.col("component").alias("old"), F.least("component", "near").alias("near"))
        top = labels.select(F.col("node").alias("near"), F.col("component").alias("top"))
        new = scratch.write(nearer.join(top, "near", "left").select("node", "old", F.least("near", "top").alias("component")), f"{name}_{turn + 1}")
        scratch.drop(f"{name}_{turn}")
        turn += 1
        labels = new.select("node", "component")
        if not new.filter("component < old").limit(1).count():
            scratch.drop(f"{name}_links")
            return labels


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` or more of their union.

    Returns one row per document: its id, ``n_shingles``, ``component_id`` (the
    smallest id that links lead to) and ``kept`` (it is that smallest one).
    Null, empty and blank texts have no shingles and link with nothing.  Ids
    must be unique integers; other columns are not read.  An empty table gives
    an empty result.
    """
    scratch = Scratch(docs.sparkSession)
    n_hashes = TREES * DEPTH

    def sign(batches):
        for whole in batches:
            for batch in slices(whole, "text"):
                sets = shingle_sets(batch.column("text"), shingle_words)
                full = [i for i, s in enumerate(sets) if len(s)]
                signs = signatures([sets[i] for i in full], n_hashes) if full else []
                sign_of = {i: s.tobytes() for i, s in zip(full, signs)}
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([sign_of.get(i) for i in range(len(sets))], pa.binary())],
                    ["doc_id", "n_shingles", "digest", "signature"])

    plain = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    signed = scratch.write(plain.mapInArrow(sign, "doc_id long, n_shingles long, digest binary, signature binary"), "signed")
    classes = scratch.write(signed.filter("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.first("signature").alias("signature"), F.first("n_shingles").alias("size")), "classes")

    met = scratch.write(forest_candidates(classes, percent), "met")
    candidates, crowded = met.filter("b is not null"), met.filter("b is null").select(F.col("a").alias("doc_id"))
    wanted = candidates.select(F.col("a").alias("doc_id")).union(candidates.select("b")).union(crowded).distinct()
    picked = docs.sparkSession.sparkContext.broadcast(id_bits(wanted))

    def sets_of(batches):
        bits = picked.value
        for whole in batches:
            ids = whole.column("doc_id").fill_null(0).to_numpy().astype(np.uint64)
            at = mixed(ids) % np.uint64(64 * len(bits))
            for batch in slices(whole.filter(pa.array(bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1) == 1)), "text"):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(
                    [s.tobytes() for s in shingle_sets(batch.column("text"), shingle_words)], pa.binary())], ["doc_id", "shingles"])

    # A few sets that nobody asked for come along, as several ids can have one bit.
    sets = scratch.write(plain.mapInArrow(sets_of, "doc_id long, shingles binary"), "sets")

    scratch.release()
    # First one likely link for each set, to the candidate that most others share: this joins most copies at once.
    # Then whatever still leads from one component to another is compared in full.
    popular = candidates.groupBy("b").agg(F.count("*").alias("n"))
    directed = candidates.filter(F.col("alike") >= percent / 100).select("a", "b").join(popular, "b")
    first = (directed.groupBy("a").agg(F.max_by("b", F.struct("n", -F.col("b"))).alias("b")))
    links = scratch.write(compared(first, sets, percent), "links_1")
    joined = label_components(links, scratch, "joined")
    rest = candidates.join(first.withColumn("done", F.lit(True)), ["a", "b"], "left").filter("done is null").select("a", "b")
    for side in "ab":
        rest = rest.join(joined.select(F.col("node").alias(side), F.col("component").alias(f"c{side}")), side, "left")
    rest = rest.filter("ca is null or cb is null or ca != cb").select("a", "b")
    more = scratch.write(compared(rest, sets, percent), "links_2")
    links = links.union(more)
    if crowded.limit(1).count():
        labels = label_components(links, scratch, "known")
        again = crowded_candidates(sets.join(crowded.distinct(), "doc_id"), labels, percent, scratch)
        links = links.union(scratch.write(compared(again, sets, percent), "links_3"))
    final = label_components(links, scratch, "final")
    scratch.drop("sets", "met")
    picked.unpersist()

    groups = classes.join(final, classes.first_id == final.node, "left").select(
        "digest", F.coalesce("component", "first_id").alias("component"))
    return (signed.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left")
            .withColumn("component_id", F.coalesce("component", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def id_bits(ids: DataFrame) -> np.ndarray:
    """One bit at the hash of each ``doc_id``, in 32 times as many bits up to ``PICK_BITS``."""
    n = min(PICK_BITS, 2 ** max(10, (32 * ids.count()).bit_length()))

    def places(batches):
        for batch in batches:
            at = mixed(batch.column(0).to_numpy().astype(np.uint64)) % np.uint64(n)
            bit = np.uint64(1) << (at & np.uint64(63))
            yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).astype(np.int64)), pa.array(bit.view(np.int64))], ["place", "bit"])

    found = ids.mapInArrow(places, "place long, bit long").groupBy("place").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(n // 64, np.int64)
    bits[found["place"].to_numpy()] = found["bits"].to_numpy()
    return bits.view(np.uint64)


def forest_candidates(classes: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` > ``b`` of set ids that meet in a tree, with the share of equal MinHash values, ``alike``.

    Pairs whose share lies more than five standard errors below ``percent`` are
    left out.  Sets of crowded groups also have a row without ``b``.
    """
    n, s, head = TREES * DEPTH // SKETCH_STEP, percent / 100, 2 + 4 * LEAST_DEPTH
    least = s - 5 * (s * (1 - s) / n) ** 0.5

    def meet(batches):
        """Walk one range of the sorted rows; ``open_at[d]`` is the first set of the current group of depth d."""
        last, open_at = None, [None] * (DEPTH + 1)
        group: list[tuple] = []            # the first sets of the current group
        size = groups = 0
        ends: list[tuple] = []
        for batch in batches:
            pairs, crowded = [], []
            for row in zip(*(batch.column(i).to_pylist() for i in range(3))):
                key, shared = row[0], 0
                if last is not None and last[0][:head] == key[:head]:
                    shared = LEAST_DEPTH
                    while shared < DEPTH and last[0][2 + 4 * shared: 6 + 4 * shared] == key[2 + 4 * shared: 6 + 4 * shared]:
                        shared += 1
                else:
                    if groups == 1:
                        ends += group
                    group, size, groups = [], 0, groups + 1
                if size < CROWD:
                    pairs += [(row, other) for other in group]
                else:
                    crowded += [g[1] for g in group[:CROWD]] * (size == CROWD) + [row[1]]
                    pairs += [(row, other) for other in {o[1]: o for o in (last, *open_at[LEAST_DEPTH: shared + 1])}.values()]
                open_at = [*open_at[: shared + 1], *[row] * (DEPTH - shared)] if shared else [row] * (DEPTH + 1)
                size += 1
                if size <= CROWD + 1:
                    group.append(row)
                last = row
            yield rows_of([], pairs, crowded)
        yield rows_of(ends + group, [], [])

    def rows_of(ends, pairs, crowded):
        if pairs:
            one, two = (np.frombuffer(b"".join(p[side][2] for p in pairs), np.uint8).reshape(-1, n) for side in (0, 1))
            alike = (one == two).mean(1)
            kept = np.flatnonzero(alike >= least)
            pairs, alike = [pairs[i] for i in kept], alike[kept].tolist()
        else:
            alike = []
        blank = [None] * len(crowded)
        return pa.RecordBatch.from_arrays([
            pa.array([k for k, _, _ in ends] + [None] * len(pairs) + blank, pa.binary()),
            pa.array([d for _, d, _ in ends] + [max(x[1], y[1]) for x, y in pairs] + crowded, pa.int64()),
            pa.array([None] * len(ends) + [min(x[1], y[1]) for x, y in pairs] + blank, pa.int64()),
            pa.array([b for _, _, b in ends] + [None] * len(pairs) + blank, pa.binary()),
            pa.array([None] * len(ends) + alike + blank, pa.float64())], ["key", "a", "b", "low", "alike"])

    def low_bytes(batches):
        """Each tree's part of the signature, with a sketch of all of it for comparing."""
        for batch in batches:
            signs = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(len(batch), -1)
            low = signs[:, 3::4 * SKETCH_STEP].tobytes()
            keys = signs.reshape(len(batch), TREES, 4 * DEPTH)
            yield pa.RecordBatch.from_arrays([
                pa.array([t.to_bytes(2, "big") + keys[i, t].tobytes() for i in range(len(batch)) for t in range(TREES)], pa.binary()),
                pa.array(np.repeat(batch.column(0).to_numpy(), TREES)),
                pa.array([low[i * n: i * n + n] for i in range(len(batch)) for _ in range(TREES)], pa.binary())], ["key", "doc_id", "low"])

    scratch = Scratch(classes.sparkSession)
    trees = classes.select("first_id", "signature").mapInArrow(low_bytes, "key binary, doc_id long, low binary")
    found = scratch.write(trees.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id").mapInArrow(
        meet, "key binary, a long, b long, low binary, alike double"), "neighbours")
    # A group may go on in the next range: the first and last groups of all ranges, a few sets of each, are walked once more.
    borders = found.filter("key is not null").select("key", F.col("a").alias("doc_id"), "low").coalesce(1).sortWithinPartitions("key", "doc_id")
    across = borders.mapInArrow(meet, "key binary, a long, b long, low binary, alike double")
    return found.union(across).filter("key is null and (b is null or a != b)").groupBy("a", "b").agg(F.max("alike").alias("alike"))


def crowded_candidates(crowd: DataFrame, labels: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Pairs ``a``, ``b`` of crowded sets in different components that can overlap by ``percent``.

    Shingles of up to ``RARE`` sets are rare.  Two sets can only reach the
    overlap with the rare shingles that they share and as many others as the
    smaller has, so most sets of a crowd never meet.  Sets without a common
    rare shingle can still be alike if the rest is: of those with the same
    rest, all that link with any link with the smallest.
    """
    def combine(batches):
        """For each shingle of a batch: how many sets have it, and which, if it can be rare."""
        for batch in batches:
            sizes = np.array([len(x) // 8 for x in batch.column("shingles").to_pylist()], np.int64)
            flat = np.frombuffer(b"".join(batch.column("shingles").to_pylist()), np.int64)
            order = np.argsort(flat, kind="stable")
            flat, row = flat[order], np.repeat(np.arange(len(batch)), sizes)[order]
            first = np.flatnonzero(np.append(True, flat[1:] != flat[:-1])) if len(flat) else np.zeros(0, np.int64)
            n = np.diff(np.append(first, len(flat)))
            keep = np.repeat(n <= RARE, n)
            sets = pa.StructArray.from_arrays([batch.column(c).take(pa.array(row[keep])) for c in ("component", "doc_id")], ["component", "doc_id"])
            yield pa.RecordBatch.from_arrays([pa.array(flat[first]), pa.array(n), pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(np.where(n <= RARE, n, 0))), pa.int32()), sets)], ["shingle", "n", "sets"])

    def summarise(batches):
        for batch in batches:
            sets = [np.frombuffer(x, np.int64) for x in batch.column("shingles").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()),
                                              pa.array([int(np.bitwise_xor.reduce(x)) for x in sets], pa.int64())], ["doc_id", "size", "digest"])

    def pair_up(batches):
        """Sets that share a rare shingle, unless they are in one component."""
        for batch in batches:
            a, b = [], []
            for sets in batch.column(0).to_pylist():
                if len({s["component"] for s in sets}) > 1:
                    found = [(max(x["doc_id"], y["doc_id"]), min(x["doc_id"], y["doc_id"])) for i, x in enumerate(sets) for y in sets[:i] if x["component"] != y["component"]]
                    a += [x for x, _ in found]
                    b += [y for _, y in found]
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    known = crowd.join(labels, crowd.doc_id == labels.node, "left").select("doc_id", F.coalesce("component", "doc_id").alias("component"), "shingles")
    parts = scratch.write(known.mapInArrow(combine, "shingle long, n long, sets array<struct<component: long, doc_id: long>>"), "parts")
    few = parts.groupBy("shingle").agg(F.sum("n").alias("total")).filter(F.col("total") <= RARE)
    rare = scratch.write(parts.join(few, "shingle").select("shingle", "total", "sets"), "rare")
    in_set = rare.select("shingle", F.explode("sets.doc_id").alias("doc_id")).groupBy("doc_id").agg(F.count("*").alias("n"), F.bit_xor("shingle").alias("x"))
    rest = scratch.write(
        crowd.mapInArrow(summarise, "doc_id long, size long, digest long").join(in_set, "doc_id", "left")
        .select("doc_id", "size", (F.col("size") - F.coalesce("n", F.lit(0))).alias("rest"), F.col("digest").bitwiseXOR(F.coalesce("x", F.lit(0))).alias("digest")), "rest")
    shared = (rare.filter("total > 1").groupBy("shingle").agg(F.flatten(F.collect_list("sets")).alias("sets")).select("sets")
              .mapInArrow(pair_up, "a long, b long").groupBy("a", "b").agg(F.count("*").alias("shared")))
    smallest = rest.groupBy("rest", "digest").agg(F.min(F.struct("size", "doc_id")).alias("least"))
    alone = rest.join(smallest, ["rest", "digest"]).select(F.col("doc_id").alias("a"), F.col("least.doc_id").alias("b"), F.lit(0).alias("shared")).filter("a != b")
    side = lambda name: rest.select(F.col("doc_id").alias(name), F.col("size").alias(f"size_{name}"), F.col("rest").alias(f"rest_{name}"))
    reach = (100 + percent) * (F.col("shared") + F.least("rest_a", "rest_b")) >= percent * (F.col("size_a") + F.col("size_b"))
    return scratch.write(shared.union(alone).join(side("a"), "a").join(side("b"), "b").filter(reach).select("a", "b").distinct(), "again")


def compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs ``a``, ``b`` whose full sets overlap by ``percent`` or more of their union."""
    def check(batches):
        for batch in batches:
            kept = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                kept.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(kept, pa.bool_()))

    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    two = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "x", "y").mapInArrow(check, "a long, b long")
