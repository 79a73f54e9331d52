"""Periodic stretches against a search of every start and period.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from dugout.llm import periodic

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_by_search(words: list[str], least_length: int, least_periods: int) -> list[tuple[int, int, int]]:
    """All (start, length, period) by comparing words at every distance."""
    n, found = len(words), []
    for period in range(1, n):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            stretch = words[start:end]
            smaller = any(all(a == b for a, b in zip(stretch, stretch[q:])) for q in range(1, period))
            if end - start >= max(least_length, least_periods * period) and not smaller:
                found.append((start, end - start, period))
            start = end - period + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic_texts() -> list[str | None]:
    rng, texts = random.Random(5), []
    for _ in range(300):
        words = rng.choices("ab cde fg".split(), k=rng.randint(0, 25))
        at, period, n = rng.randint(0, len(words)), rng.randint(1, 5), rng.randint(2, 30)
        unit = rng.choices("ab x yy".split(), k=period)
        texts.append(" \n".join(words[:at] + [unit[i % period] for i in range(n)] + words[at:]))
    return [*texts, None, "", " \t ", "one", " é é é é é é ", "same " * 20_000, " ".join(f"w{i % 1000}" for i in range(5000)), texts[0]]


def test_runs_and_collapsed_texts(spark):
    texts = periodic_texts()
    docs = spark.createDataFrame([(i, t, "kept", i) for i, t in enumerate(texts)], "doc_id long, text string, runs string, start int").repartition(3)
    for least_length, least_periods in ((6, 4), (2, 2)):
        found = {r.doc_id: r for r in periodic.collapse_runs(docs, least_length, least_periods).collect()}
        assert len(found) == len(texts)
        for i, text in enumerate(texts):
            words = WORD.findall(text or "")
            assert found[i].n_words == len(words)
            if len(words) > 1000:
                period = len(set(words))
                expected = [(0, len(words), period)]
            else:
                expected = runs_by_search(words, least_length, least_periods)
            assert [tuple(r) for r in found[i].runs] == expected
            gone = {k for start, length, period in expected for k in range(start + period, start + length)}
            assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_empty_table_and_odd_settings(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert periodic.collapse_runs(empty).collect() == []
    with pytest.raises(ValueError):
        periodic.collapse_runs(empty, least_periods=1)
