"""Language identification by a convolutional network over bytes.

Texts are cut into windows of a fixed number of bytes.  Filters of several
widths slide over a window's byte embeddings, each keeps its largest response,
and a softmax over these maxima gives the window's language.  A text's language
has the highest mean log-probability over all of its windows.  The network is
trained in numpy on the driver, from a bounded sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

UNKNOWN = "und"
WINDOW = 192
WIDTHS = (2, 3, 4)


@dataclass
class ByteNetwork:
    """Weights: byte embeddings, filters by width (width, embedding, filter), their biases, and the softmax layer."""

    labels: list[str]
    embedding: np.ndarray
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def tables(self) -> dict[int, list[np.ndarray]]:
        """Responses by byte pair or single byte: a filter's response is the sum of a few table rows."""
        found = {}
        for width, weights in self.filters.items():
            single = [self.embedding @ w for w in weights]
            found[width] = [(single[i][:, None] + single[i + 1]).reshape(65536, -1) if i + 1 < width else single[i]
                            for i in range(0, width, 2)]
        return found

    def log_probabilities(self, windows: np.ndarray, tables: dict[int, list[np.ndarray]] | None = None) -> np.ndarray:
        """One row of log-probabilities for each window (a row of bytes)."""
        tables = tables or self.tables()
        pairs = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
        pooled = []
        for width, parts in tables.items():
            n = windows.shape[1] - width + 1
            total = parts[0][pairs[:, :n]]
            for i, part in enumerate(parts[1:], 1):
                total += part[(pairs if len(part) == 65536 else windows)[:, 2 * i: 2 * i + n]]
            pooled.append(total.max(1))
        hidden = np.maximum(np.concatenate(pooled, 1) + self.bias, 0)
        return log_softmax(hidden @ self.out + self.out_bias)


def log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(1, keepdims=True)
    return x - np.log(np.exp(x).sum(1, keepdims=True))


def windows_of(text: bytes, size: int = WINDOW) -> np.ndarray:
    """All bytes of a text as rows of ``size``, the last one filled up with spaces."""
    return np.frombuffer(text.ljust(-(-len(text) // size) * size), np.uint8).reshape(-1, size)


def train(windows: np.ndarray, languages: np.ndarray, labels: list[str], filters: int = 12, embedding: int = 8,
          epochs: int = 6, rate: float = 0.004, seed: int = 7) -> ByteNetwork:
    """Fit the network by Adam on windows whose languages are indices into ``labels``."""
    rng = np.random.default_rng(seed)
    hidden = filters * len(WIDTHS)
    weights = [rng.normal(0, 0.5, (256, embedding))]
    weights += [rng.normal(0, (w * embedding) ** -0.5, (w * embedding, filters)) for w in WIDTHS]
    weights += [np.zeros(hidden), rng.normal(0, hidden ** -0.5, (hidden, len(labels))), np.zeros(len(labels))]
    weights = [w.astype(np.float32) for w in weights]
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs if len(windows) else 0):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), 64):
            rows = order[at: at + 64]
            x, y = windows[rows], languages[rows]
            table, convs, bias, out, out_bias = weights[0], weights[1:-3], *weights[-3:]
            vectors, pooled, kept = table[x], [], []
            for width, w in zip(WIDTHS, convs):
                n = x.shape[1] - width + 1
                columns = np.concatenate([vectors[:, i: i + n] for i in range(width)], 2)
                response = columns @ w
                best = response.argmax(1)
                pooled.append(np.take_along_axis(response, best[:, None], 1)[:, 0])
                kept.append((columns, best))
            raw = np.concatenate(pooled, 1) + bias
            active = np.maximum(raw, 0)
            error = np.exp(log_softmax(active @ out + out_bias))
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = (error @ out.T) * (raw > 0)
            grads = [np.zeros_like(table)]
            for k, (width, w) in enumerate(zip(WIDTHS, convs)):
                columns, best = kept[k]
                part = back[:, k * filters: (k + 1) * filters]
                chosen = np.take_along_axis(columns, best[:, :, None], 1)
                grads.append(np.einsum("bfc,bf->cf", chosen, part))
                to_bytes = (part[:, :, None] * w.T).reshape(len(x), filters, width, -1)
                which = x[np.arange(len(x))[:, None, None], best[:, :, None] + np.arange(width)]
                np.add.at(grads[0], which.reshape(-1), to_bytes.reshape(-1, to_bytes.shape[-1]))
            grads += [back.sum(0), active.T @ error, error.sum(0)]
            step += 1
            for i, g in enumerate(grads):
                mean[i] = 0.9 * mean[i] + 0.1 * g
                square[i] = 0.99 * square[i] + 0.01 * g * g
                weights[i] = weights[i] - (rate * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(square[i] / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
    return ByteNetwork(labels, weights[0], {w: f.reshape(w, embedding, filters) for w, f in zip(WIDTHS, weights[1:-3])},
                       *weights[-3:])


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                       texts_per_language: int = 600, windows_per_text: int = 6) -> ByteNetwork:
    """Train on at most ``texts_per_language`` texts of each language, chosen by a hash of their ids.

    From each, up to ``windows_per_text`` windows at random places reach the
    driver.  Rows with a null text or language are not used; with no usable
    row, the model knows no language and every text gets ``und``.
    """
    def draw(batches):
        for batch in batches:
            taken, langs = [], []
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = windows_of(text.encode())
                rng = np.random.default_rng(len(text))
                for i in rng.permutation(len(rows))[:windows_per_text]:
                    taken.append(rows[i].tobytes())
                    langs.append(lang)
            yield pa.RecordBatch.from_arrays([pa.array(taken, pa.binary()), pa.array(langs, pa.string())], ["bytes", "lang"])

    plain = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"),
                            F.xxhash64(F.col(id_col)).alias("lot")).filter("text is not null and lang is not null")
    chosen = plain.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("lot")))
    sample = (chosen.filter(F.col("place") <= texts_per_language).select("text", "lang")
              .mapInArrow(draw, "bytes binary, lang string").toPandas().sort_values(["lang", "bytes"]))
    labels = sorted(sample["lang"].unique())
    windows = np.frombuffer(b"".join(sample["bytes"]), np.uint8).reshape(-1, WINDOW)
    return train(windows, np.searchsorted(labels, sample["lang"]) if labels else np.zeros(0, int), labels)


def predict_language(docs: DataFrame, model: ByteNetwork, text_col: str = "text", lang_col: str = "lang_pred",
                     score_col: str = "score") -> DataFrame:
    """Add the language of each whole text and its probability, between 0 and 1.

    A text that is null or has no letter gets ``und`` and score 0.  All other
    columns stay; a column with a result's name is replaced.
    """
    def predict(batches):
        tables = model.tables()
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).to_pylist()
            langs, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            group: list[int] = []
            size = 0
            for i, text in enumerate(texts):
                if model.labels and text and any(map(str.isalpha, text)):
                    group.append(i)
                    size += len(text)
                if group and (size > 100_000 or i == len(texts) - 1):
                    rows = [windows_of(texts[k].encode()) for k in group]
                    for k, p in zip(group, mean_log_probabilities(model, tables, rows)):
                        best = int(p.argmax())
                        langs[k], scores[k] = model.labels[best], float(np.exp(log_softmax(p[None])[0, best]))
                    group, size = [], 0
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names[:-1], lang_col, score_col])

    keep = [c for c in docs.columns if c not in (lang_col, score_col)]
    schema = StructType([*(docs.schema[c] for c in keep), StructField(lang_col, StringType()), StructField(score_col, DoubleType())])
    read = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(text_col).cast("string").alias("_text_read"))
    return read.mapInArrow(predict, schema)


def mean_log_probabilities(model: ByteNetwork, tables, texts: list[np.ndarray]):
    """For each text (its windows), the mean of the windows' log-probabilities, a few hundred windows at a time."""
    windows = np.concatenate(texts)
    found = np.concatenate([model.log_probabilities(windows[i: i + 128], tables) for i in range(0, len(windows), 128)])
    sizes = np.array([len(t) for t in texts])
    return np.add.reduceat(found, np.cumsum(sizes) - sizes) / sizes[:, None]
