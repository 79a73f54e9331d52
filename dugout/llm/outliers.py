"""Quality rules: fixed limits first, then robust multivariate outliers within each language and source.

Every text becomes a vector of transformed statistics.  For each language and
source, the minimum-covariance-determinant estimate gives the centre and spread
of its most concentrated half: starting from medians, each step keeps the rows
nearest to the current estimate and estimates again from those, until the
determinant stops falling.  All rows take part in every step, as grouped sums;
the rows themselves never meet.  A group too small to estimate is measured by
its language over all sources or, if that is small too, by all texts.
A text far from its group's centre, by Mahalanobis distance, is rejected.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.repeats import pair_keys
from dugout.llm.tables import Scratch
from dugout.llm.words import BLANK, slices, words_of

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
VECTOR = ("x0", "x1", "x2", "x3")
#: Share of each group's rows that estimates are made from: just over half, so that any smaller share of junk stays outside.
CORE = 0.51
#: Spread of all rows over that of the nearest ``CORE`` of them, for normal values in four dimensions.
WIDER = 2.08
#: Fall of the determinant's logarithm below which a group's estimate has settled.
SETTLED = 1e-3
#: Smallest spread of each statistic; below it, a group of near-equal texts would reject any other.
FLOOR = (0.25, 0.12, 0.12, 0.25)
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """Statistics of each whole text, as named in ``COUNTS``."""
    words = words_of(column)
    n = len(words.first) - 1
    texts = words.offsets

    def per_text(flags):
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[texts[1:]] - sums[texts[:-1]]

    runs, where = words.runs(words.hashes(), 5)
    _, which, times = np.unique(pair_keys(words.text_of(where), runs), return_inverse=True, return_counts=True)
    cover = np.zeros(len(words.starts) + 6, np.int64)
    again = where[times[which] > 1] if len(where) else where
    np.add.at(cover, again, 1)
    np.add.at(cover, again + 5, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(cover)[: len(words.starts)] > 0)])
    dup = np.zeros(n, np.int64)
    for i in range(n):
        lines = [s for s in words.data[texts[i]: texts[i + 1]].tobytes().split(b"\n") if s.strip()]
        dup[i] = len(lines) - len(set(lines))
    return {"n_words": np.diff(words.first), "word_chars": per_text(~BLANK[words.data] & (words.data & 0xC0 != 0x80)),
            "n_symbols": per_text(SYMBOLS[words.data]), "n_dup_lines": dup,
            "n_repeat_words": covered[words.first[1:]] - covered[words.first[:-1]]}


def quality(docs: DataFrame, cutoff: float = 40.0, least_group: int = 40, id_col: str = "doc_id",
            text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Judge every document by fixed limits and by its distance from its language and source.

    Returns ``doc_id``, the counts of ``COUNTS``, ``base_failed`` (fewer than 10
    words, or over a fifth of them in repeated five-word runs), ``distance``
    (squared Mahalanobis distance) and ``kept`` (base passed, and distance at
    most ``cutoff``).  Null languages and sources form groups of their own.  A
    group with fewer than ``least_group`` texts that pass the limits takes the
    estimate of its language, and a language with fewer that of all texts.
    Distances are null only if no text at all passes the limits.
    """
    scratch = Scratch(docs.sparkSession)

    def count(batches):
        for whole in batches:
            for batch in slices(whole, "_text"):
                counts = text_counts(batch.column("_text"))
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], *(pa.array(counts[c], pa.int64()) for c in COUNTS)],
                                                 ["doc_id", "_lang", "_source", *COUNTS])

    n = F.greatest(F.col("n_words"), F.lit(1))
    statistics = (F.log(F.greatest(F.col("word_chars") / n, F.lit(0.5))) * 2, F.sqrt(F.col("n_symbols") / n),
                  F.sqrt(F.col("n_repeat_words") / n), F.log1p("n_dup_lines") / F.log(n + 2) * 2)
    plain = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(lang_col).cast("string").alias("_lang"),
                        F.col(source_col).cast("string").alias("_source"), F.col(text_col).cast("string").alias("_text"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = scratch.write(
        plain.mapInArrow(count, "doc_id long, _lang string, _source string, " + ", ".join(f"{c} long" for c in COUNTS))
        .withColumns(dict(zip(VECTOR, statistics))).withColumn("base_failed", failed)
        .withColumn("_group", F.to_json(F.struct("_lang", "_source"))), "counted")
    language = F.concat(F.lit("language "), F.to_json(F.struct("_lang")))
    groups = counted.groupBy("_group", language.alias("language")).agg(F.count_if(~F.col("base_failed")).alias("n"))
    languages = groups.groupBy("language").agg(F.sum("n").alias("n_language"))
    homes = scratch.write(groups.join(languages, "language").select("_group", F.when(F.col("n") >= least_group, F.col("_group")).when(
        F.col("n_language") >= least_group, F.col("language")).otherwise("all").alias("home")), "homes")
    # Each text counts for every estimate it belongs to, of those that some group takes.
    passed = (counted.filter("not base_failed").select(F.explode(F.array("_group", language, F.lit("all"))).alias("home"), *VECTOR)
              .join(homes.select("home").distinct(), "home", "left_semi"))

    p = range(len(VECTOR))
    pairs = [(i, j) for i in p for j in p if i <= j]

    def invert(batches):
        """Centre, inverse covariance and its determinant for each group, from its sums."""
        for frame in batches:
            centres, inverses, sizes = [], [], []
            for row in frame.itertuples():
                centre = np.array(row.s) / row.n
                spread = np.zeros((len(p), len(p)))
                for (i, j), value in zip(pairs, row.q):
                    spread[i, j] = spread[j, i] = value / row.n - centre[i] * centre[j]
                spread = spread * WIDER + np.diag(np.square(FLOOR))
                centres.append(centre.tolist())
                inverses.append(np.linalg.inv(spread).reshape(-1).tolist())
                sizes.append(np.linalg.slogdet(spread)[1])
            yield pd.DataFrame({"home": frame["home"], "c": centres, "p": inverses, "size": sizes})

    def distances(rows: DataFrame, fits: DataFrame, key: str, how: str) -> DataFrame:
        from_centre = [F.col(VECTOR[i]) - F.col("c")[i] for i in p]
        total = sum(F.col("p")[i * len(p) + j] * from_centre[i] * from_centre[j] for i in p for j in p)
        return rows.join(fits.select(key, "c", "p"), key, how).withColumn("distance", total).drop("c", "p")

    medians = passed.groupBy("home").agg(*[F.percentile_approx(x, 0.5).alias(x) for x in VECTOR])
    floor = np.linalg.inv(np.diag(np.square(FLOOR))).reshape(-1).tolist()
    fits = scratch.write(medians.select("home", F.array(*VECTOR).alias("c"), F.array(*map(F.lit, floor)).alias("p"),
                                        F.lit(float("inf")).alias("size"), F.lit(True).alias("falling")), "fit_0")
    step = 0
    while fits.filter("falling").limit(1).count():
        step += 1
        near = distances(passed, fits.filter("falling"), "home", "inner")
        limits = scratch.write(near.groupBy("home").agg(F.percentile_approx("distance", CORE, 1000).alias("limit")), f"limit_{step}")
        core = near.join(limits, "home").filter("distance <= limit")
        sums = core.groupBy("home").agg(F.count("*").alias("n"), F.array(*[F.sum(x) for x in VECTOR]).alias("s"),
                                        F.array(*[F.sum(F.col(VECTOR[i]) * F.col(VECTOR[j])) for i, j in pairs]).alias("q"))
        new = sums.mapInPandas(invert, "home string, c array<double>, p array<double>, size double").alias("new")
        better = F.coalesce(F.col("new.size") < F.col("old.size"), F.lit(False))
        fits = scratch.write(fits.alias("old").join(new, "home", "left").select(
            "home", *[F.when(better, F.col(f"new.{x}")).otherwise(F.col(f"old.{x}")).alias(x) for x in ("c", "p", "size")],
            (better & (F.col("new.size") < F.col("old.size") - SETTLED)).alias("falling")), f"fit_{step}")
        scratch.drop(f"limit_{step}", f"fit_{step - 1}")
    return distances(counted, homes.join(fits, "home"), "_group", "left").select(
        "doc_id", *COUNTS, "base_failed", "distance", (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)).alias("kept"))
