"""Secrets in texts: fixed patterns, and strings near words like "key" that don't compress.

A name or a word costs few bytes once a compressor knows the words of the
corpus and the text around it.  A random key costs nearly as many bytes as it
has.  So each long string that follows a telling word is compressed together
with its surroundings, by zstandard primed with a dictionary of widespread
words, and is reported if the bytes it adds are too many for a name.
"""

from __future__ import annotations

import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.tables import Scratch
from dugout.llm.words import constants, joined, mixed, slices, words_of

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: In the order of equal starts.  "novel" strings are those that don't compress.
KINDS = ("assign", "access", "hex", "novel")

TELLING = re.compile(r"pass|secret|token|key|auth|credential|bearer|private|signature", re.ASCII | re.IGNORECASE)
STRING = re.compile(r"[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{10,}[A-Za-z0-9+/_-]={0,2}")
WORD = re.compile(r"[A-Za-z][a-z]*[.-]?|[A-Z]+")
#: A string starts at most this many characters after the telling word.
REACH = 60
#: Characters on either side that the string is compressed with.
AROUND = 200
#: Texts without any of these have no secret.
POSSIBLE = r"(?i:pass|secret|token|key|auth|credential|bearer|private|signature)|AKIA[A-Z0-9]|[0-9a-f]{24}"
#: Where a name in mixed case or with signs has its words.
WORD_BORDER = re.compile(r"(?<=[a-z])(?=[A-Z])|[^A-Za-z0-9]+")
#: A dictionary of this many bytes at most is kept by the compressor.
DICTIONARY_BYTES = 65_536


def widespread_words(docs: DataFrame, text_col: str = "text") -> list[str]:
    """Words of 3 to 20 plain letters in the most texts, as many as fit the dictionary, most widespread first.

    All texts are counted.  Keys rarely have letters alone, so one that many
    texts copy doesn't become a word.
    """
    def count(batches):
        for whole in batches:
            for batch in slices(whole, "text"):
                words = words_of(batch.column("text"))
                plain = (words.lengths >= 3) & (words.lengths <= 20)
                hashes = words.hashes(lower=True)[plain]
                text = np.repeat(np.arange(len(batch)), np.diff(words.first))[plain]
                once = np.unique(mixed(hashes ^ constants(len(batch))[text]), return_index=True)[1]
                _, first, counts = np.unique(hashes[once], return_index=True, return_counts=True)
                some = np.flatnonzero(plain)[once[first]]
                each = replace(words, starts=words.starts[some], lengths=words.lengths[some], first=np.arange(len(some) + 1))
                found = pa.RecordBatch.from_arrays([pc.ascii_lower(joined(each, np.ones(len(some), bool))), pa.array(counts, pa.int64())], ["word", "n"])
                yield found.filter(pc.match_substring_regex(found.column("word"), "^[a-z]+$"))

    counts = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "word string, n long")
    scratch = Scratch(docs.sparkSession)
    totals = scratch.write(counts.groupBy("word").agg(F.sum("n").alias("n")), "words")
    # Only words as widespread as the last that fits, to the next power of two, go to the driver.
    size, least = 0, 0
    for row in totals.groupBy(F.floor(F.log2("n")).alias("level")).agg(F.sum(F.length("word") + 1).alias("bytes")).orderBy(F.desc("level")).collect():
        size, least = size + row.bytes, 2**row.level
        if size >= DICTIONARY_BYTES:
            break
    top = totals.filter(F.col("n") >= least).orderBy(F.desc("n"), "word").limit(DICTIONARY_BYTES // 4)
    chosen, room = [], DICTIONARY_BYTES
    for row in top.collect():
        room -= len(row.word) + 1
        if room < 0:
            break
        chosen.append(row.word)
    scratch.drop("words")
    return chosen


class Novelty:
    """Bytes that a string adds to its surroundings, for each of its characters."""

    def __init__(self, words: list[str]):
        # The end of a dictionary is the cheapest to refer to.
        content = " ".join(reversed(words)).encode().rjust(8)
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=9, dict_data=known, write_content_size=False, write_dict_id=False)

    def __call__(self, text: str, start: int, end: int) -> float:
        string = text[start:end]
        before, after = (part.replace(string, "") for part in (text[max(0, start - AROUND): start], text[end: end + AROUND]))
        size = lambda s: len(self.compressor.compress(WORD_BORDER.sub(" ", s).lower().encode()))
        return (size(f"{before} {string} {after}") - size(f"{before} {after}")) / (end - start)


def secrets_in(text: str, novelty: Novelty, least_novelty: float) -> list[tuple[int, int, int]]:
    """(start, place of the kind in ``KINDS``, end) of all secrets, sorted."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    base, seen = sorted(found), -1
    covered = iter(base)
    span, reached = next(covered, None), -1          # spans that start before a string reach up to here
    for telling in TELLING.finditer(text):
        at = max(telling.end(), seen)
        while (m := STRING.search(text, at, telling.end() + REACH + 12)) and m.start() <= telling.end() + REACH:
            m = STRING.match(text, m.start())        # the whole string, also beyond the reach
            at = seen = m.end()
            while span and span[0] < m.end():
                reached, span = max(reached, span[2]), next(covered, None)
            # What goes on from the telling word itself is a name, and letters in one case are a word.
            if (m.start() >= reached and m.start() > telling.end() and not WORD.fullmatch(m[0]) and novelty(text, m.start(), m.end()) >= least_novelty):
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def find_secrets(docs: DataFrame, words: list[str] | None = None, least_novelty: float = 0.68,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find passwords, keys and tokens in each text.

    Returns one row per row of ``docs``: ``doc_id`` and ``secrets``, structs of
    ``kind`` (one of ``KINDS``), ``start`` and ``end`` in characters, sorted by
    start and then kind.  Spans of different patterns can overlap; strings that
    don't compress are reported where no pattern has found anything.  They add
    ``least_novelty`` bytes or more for each character.  ``words`` is the
    dictionary, by default the widespread words of ``docs``.  Null and empty
    texts have no secrets, and other columns are not read.
    """
    words = widespread_words(docs, text_col) if words is None else words

    def scan(batches):
        novelty = Novelty(words)
        for whole in batches:
            for batch in slices(whole, "text"):
                texts = batch.column("text")
                maybe = pc.match_substring_regex(texts, POSSIBLE).fill_null(False).to_numpy(zero_copy_only=False)
                counts, found = np.zeros(len(texts), np.int64), []
                for i in np.flatnonzero(maybe):
                    spans = secrets_in(texts[i].as_py(), novelty, least_novelty)
                    counts[i] = len(spans)
                    found += spans
                starts, kinds, ends = zip(*found) if found else ((), (), ())
                spans = pa.StructArray.from_arrays([pa.array([KINDS[k] for k in kinds], pa.string()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
                                                   ["kind", "start", "end"])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), spans)],
                                                 ["doc_id", "secrets"])

    plain = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return plain.mapInArrow(scan, "doc_id long, secrets array<struct<kind: string, start: long, end: long>>")
