"""Token-id files: frequency-ranked ids in a byte-aligned code of variable length.

Ids are replaced by their rank in the corpus, so frequent ones take one byte.
Each rank is written in 1 to 4 bytes, low byte first.  Its length goes to a
separate stream of control bytes, two bits each and four to a byte, so that
numpy decodes many documents at once by table lookups without a loop.

A folder of token files holds two Parquet tables, which Spark commits whole and
reads from any store:

* ``documents``: one row per document in ascending order of id, over files in
  that order: ``part`` (number of the file), ``before`` (ids of the file's
  earlier documents), ``n_tokens``, ``control`` and ``data``;
* ``vocabulary``: ``rank`` and ``id``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.llm import tokens
from dugout.llm.tables import Scratch
from dugout.llm.words import slices

#: The lengths of the four ranks that a control byte stands for.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
#: Which bits of four bytes belong to a rank of each length.
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def bounds_of(sizes: np.ndarray) -> np.ndarray:
    """Where each of several adjacent lists starts, and the end."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def pack_ranks(ranks: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Control bytes and data bytes of adjacent lists of unsigned 32-bit numbers, and the data bytes of each list.

    Each list starts a control byte of its own, so a list of ``n`` numbers has ``ceil(n / 4)``.
    """
    ranks = ranks.astype("<u4")
    code = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    starts, padded = bounds_of(sizes), bounds_of(-(-sizes // 4) * 4)
    four = np.zeros(padded[-1], np.uint8)
    four[np.arange(len(code)) + np.repeat(padded[:-1] - starts[:-1], sizes)] = code
    control = (four.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    used = np.arange(4, dtype=np.uint8) <= code[:, None]
    return control, ranks.view(np.uint8).reshape(-1, 4)[used], np.diff(bounds_of(code + 1)[starts])


def unpack_ranks(control: np.ndarray, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the adjacent lists that ``pack_ranks`` wrote."""
    starts, padded = bounds_of(sizes), bounds_of(-(-sizes // 4) * 4)
    lengths = LENGTHS[control].reshape(-1)[np.arange(starts[-1]) + np.repeat(padded[:-1] - starts[:-1], sizes)]
    at = np.cumsum(lengths, dtype=np.int64) - lengths
    room = np.append(data, np.zeros(4, np.uint8))
    from_each_byte = np.ndarray(len(data) + 1, "<u4", room, strides=(1,))  # the four bytes from every place on
    return from_each_byte[at] & MASKS[lengths]


def bytes_of(column: pa.Array) -> np.ndarray:
    """The bytes of a binary column without nulls, one value after another."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    raw = column.buffers()[2]
    return np.frombuffer(raw, np.uint8)[offsets[0]: offsets[-1]] if raw is not None else np.zeros(0, np.uint8)


def binary_column(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A binary column whose values are the next ``sizes`` bytes of ``data`` each."""
    offsets = bounds_of(sizes)
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id`` to each, and write token files to ``path``.

    A null text counts as empty and gives ``end_id`` alone; rows with equal ids
    all stay, next to each other.  An empty table gives empty files.  Other
    columns are not read.  ``path`` must not exist yet.

    Texts are encoded once, into an intermediate table; ranks come from counts
    over all of it.  Only those counts, at most one per id of the vocabulary,
    reach the driver.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession)

    def encode(batches):
        encoder = tokens.encoder(tokenizer_path)
        kind = np.dtype("<u2" if max(encoder.tokenizer.get_vocab_size(), end_id) < 65536 else "<u4")
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in tokens.batches(texts):
                ids, sizes = encoder.encode(texts[start:end])
                ids = np.insert(ids.astype(kind), np.cumsum(sizes), end_id)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array(np.full(len(sizes), kind.itemsize, np.int32)),
                     binary_column(ids.view(np.uint8), (sizes + 1) * kind.itemsize)], ["doc_id", "width", "ids"])

    def ids_of(batch):
        return bytes_of(batch.column("ids")).view(f"<u{batch.column('width')[0].as_py()}")

    def count(batches):
        total = np.zeros(0, np.int64)
        for whole in batches:
            for batch in slices(whole, "ids"):
                found = np.bincount(ids_of(batch))
                if len(found) > len(total):
                    found, total = total, found.astype(np.int64)
                total[: len(found)] += found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    plain = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    encoded = scratch.write(plain.mapInArrow(encode, "doc_id long, width int, ids binary"), "encoded")
    counts = (encoded.select("width", "ids").mapInArrow(count, "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")).toPandas().sort_values(["n", "id"], ascending=[False, True]))
    scratch.release()
    by_rank = counts["id"].to_numpy(np.int64)
    spark.createDataFrame([(r, int(i)) for r, i in enumerate(by_rank)], "rank int, id long").coalesce(1).write.parquet(f"{path}/vocabulary")
    rank_of = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))

    def code(batches):
        part, before = TaskContext.get().partitionId(), 0
        for whole in batches:
            for batch in slices(whole, "ids"):
                ids = ids_of(batch)
                sizes = pa.compute.binary_length(batch.column("ids")).to_numpy() // ids.itemsize
                control, data, data_sizes = pack_ranks(rank_of[ids], sizes)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(sizes), part, np.int32)), batch.column("doc_id"), pa.array(before + bounds_of(sizes)[:-1]),
                    pa.array(sizes.astype(np.int64)), binary_column(control, -(-sizes // 4)), binary_column(data, data_sizes)],
                    ["part", "doc_id", "before", "n_tokens", "control", "data"])
                before += len(ids)

    (encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(code, "part int, doc_id long, before long, n_tokens long, control binary, data binary")
     .write.option("compression", "zstd").parquet(f"{path}/documents"))
    scratch.drop("encoded")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids of all earlier documents), ``n_tokens``, ``ids`` (binary).

    ``ids`` holds little-endian unsigned 32-bit integers.  The only sums taken
    in one place are those of the files' totals, one number per file.
    """
    vocabulary = spark.read.parquet(f"{path}/vocabulary").toPandas().sort_values("rank")
    by_rank = np.append(vocabulary["id"].to_numpy(np.int64), 0).astype("<u4")
    documents = spark.read.parquet(f"{path}/documents")
    totals = documents.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))

    def decode(batches):
        for whole in batches:
            for batch in slices(whole, "data"):
                sizes = batch.column("n_tokens").to_numpy()
                ids = by_rank[unpack_ranks(bytes_of(batch.column("control")), bytes_of(batch.column("data")), sizes)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], binary_column(ids.view(np.uint8), 4 * sizes)],
                                                 ["doc_id", "start", "n_tokens", "ids"])

    return (documents.join(starts, "part")
            .select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "control", "data")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary"))
