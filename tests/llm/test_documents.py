"""Operators on documents, against brute force over small tables with odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dugout.llm import decontamination, fm_index, language, near_duplicates, outliers, packing, repeats, token_files, tokens, toxicity
from dugout.llm.tables import lowest_lots

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


def odd_texts() -> list[str | None]:
    """Plain texts, exact and near copies, a shared passage, blanks, nulls, one word, and a very long text."""
    base, passage = words(120, 1), words(30, 2)
    near = base[:60] + ["changed"] + base[61:]
    texts = [" ".join(w) for w in (base, base, near, words(90, 3), words(40, 4) + passage + words(9, 5), passage + words(50, 6), words(30000, 7))]
    return [*texts, None, "", " \n\t ", "one", "One", "é ü　x \x85 !?", " ".join(["again and"] * 40)]


@pytest.fixture(scope="module")
def docs(spark):
    """Ids out of order, and other columns whose names the operators use for their own results."""
    rows = [(7 * i % 101, t, "kept", 0.5, i) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string, score double, n_words int").repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string, toxic int")


@pytest.fixture(scope="module")
def tokenizer_path():
    try:
        return tokens.tokenizer_file()
    except KeyError:
        pytest.skip("TOKENIZER_DIR is not set")


def texts_of(df) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in df.select("doc_id", "text").collect()}


def test_chunks_give_the_ids_of_whole_texts(tokenizer_path):
    rng, encoder = random.Random(0), tokens.ChunkEncoder(tokenizer_path)
    parts = [" ", "  ", "\n", "\r\n", "\t", "\x1c", "\x85", " ", "word", "Éa", "né…", ".", "'s", "12", "<|endoftext|>", "!?", "don't", "ʃx"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(2000)]
    ids, sizes = encoder.encode(texts)
    for text, own in zip(texts, np.split(ids, np.cumsum(sizes)[:-1])):
        assert encoder.tokenizer.encode(text, add_special_tokens=False).ids == own.tolist(), text


def test_ranks_survive_packing():
    ranks = np.array([0, 1, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 5], np.uint32)
    for n in range(len(ranks) + 1):
        for sizes in ([n], [0, n, 0], [n // 2, 0, n - n // 2], [1] * n):
            control, data, data_sizes = token_files.pack_ranks(ranks[:n], np.array(sizes, np.int64))
            assert len(data) == sum(data_sizes) and len(data_sizes) == len(sizes)
            assert (token_files.unpack_ranks(control, data, np.array(sizes, np.int64)) == ranks[:n]).all()


def test_token_files_round_trip(spark, docs, empty, tokenizer_path, tmp_path):
    token_files.write_token_files(docs, f"{tmp_path}/t", tokenizer_path, end_id=0)
    found = sorted(token_files.read_token_files(spark, f"{tmp_path}/t").collect())
    encoder, start = tokens.encoder(tokenizer_path), 0
    for row, (doc, text) in zip(found, sorted(texts_of(docs).items()), strict=True):
        ids = [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, row.n_tokens) == (doc, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    token_files.write_token_files(empty, f"{tmp_path}/e", tokenizer_path)
    assert token_files.read_token_files(spark, f"{tmp_path}/e").count() == 0


def test_packing_keeps_every_token_once(docs, empty, tokenizer_path):
    rows = packing.pack_documents(docs, tokenizer_path, capacity=64, end_id=2).toPandas()
    encoder = tokens.encoder(tokenizer_path)
    for doc, text in texts_of(docs).items():
        ids = np.append(encoder.encode([text])[0], 2).astype("<u4")
        own = rows[rows.doc_id == doc].sort_values("piece")
        assert own.length.sum() == len(ids) and len(own) == -(-len(ids) // 64)
        for p in own.itertuples():
            assert zlib.crc32(ids[p.start: p.start + p.length].tobytes()) == p.ids_crc32
    ordered = rows.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 64
    assert packing.pack_documents(empty, tokenizer_path).count() == 0


def test_evolved_packings_beat_or_match_best_fit():
    sizes = np.random.default_rng(3).integers(100, 700, 400)
    fills: list[int] = []
    packing.best_fit(np.sort(sizes)[::-1], fills, 1024)
    found = packing.evolve(sizes, [], 1024, seed=1)
    assert np.bincount(found, sizes).max() <= 1024 and found.max() + 1 <= len(fills)


def test_language_of_whole_texts(spark, empty):
    rng = random.Random(1)
    make = {"aa": "lorum ipso datta", "bb": "szcz wrzy kszt"}
    rows = [(i, " ".join(rng.choices(make[lang].split(), k=40)), lang) for i in range(200) for lang in [rng.choice("ab") * 2]]
    model = language.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = [(0, "lorum " * 5000, "aa"), (1, "wrzy szcz kszt " * 9, "bb"), (2, None, "und"), (3, "12 ?!", "und"), (4, "", "und")]
    found = language.predict_language(spark.createDataFrame(tests, "doc_id long, text string, score string"), model).collect()
    assert all(r.lang_pred == t[2] and 0 <= r.score <= 1 for r, t in zip(sorted(found), tests, strict=True))
    nothing = language.fit_language_model(empty)
    assert language.predict_language(empty, nothing).count() == 0


def test_near_duplicates_match_brute_force(docs, empty):
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, shingle_words=4).collect()}
    sets = {}
    for doc, text in texts_of(docs).items():
        w = WORD.findall(text.lower() if text.isascii() else text)
        sets[doc] = {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    component = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    assert {d: (r.n_shingles, r.component_id, r.kept) for d, r in found.items()} == {d: (len(s), component[d], component[d] == d) for d, s in sets.items()}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_index_counts_patterns():
    text = np.append(np.random.default_rng(0).integers(1, 5, 600), 0)
    index = fm_index.FMIndex(text, 6)
    counts = Counter(tuple(text[i:i + 6]) for i in range(594))
    which, low, high = index.repeated(text, np.arange(594), 6)
    assert dict(zip(which.tolist(), (high - low).tolist())) == {i: counts[tuple(text[i:i + 6])] for i in range(594) if counts[tuple(text[i:i + 6])] > 1}


@pytest.mark.parametrize("hot", [0, 2000])
def test_repeats_match_brute_force(docs, empty, monkeypatch, hot):
    monkeypatch.setattr(repeats, "HOT_SEGMENTS", hot)
    found = {r.doc_id: r for r in repeats.without_repeats(docs).collect()}
    seen: dict[tuple, int] = {}
    for doc, text in sorted(texts_of(docs).items()):
        w, gone = WORD.findall(text), set()
        for i in range(len(w) - 12):
            if seen.setdefault(tuple(w[i:i + 13]), doc) < doc:
                gone.update(range(i, i + 13))
        assert (found[doc].n_words, found[doc].n_removed, found[doc].component_id) == (len(w), len(gone), "kept")
        assert WORD.findall(found[doc].text or "") == [x for i, x in enumerate(w) if i not in gone]
    assert repeats.without_repeats(empty).count() == 0


def test_repeats_are_searched_without_a_table_of_all_copies(docs, monkeypatch):
    held, write = {}, repeats.Scratch.write
    monkeypatch.setattr(repeats.Scratch, "write", lambda self, df, name: held.update({name: set(self.made)}) or write(self, df, name))
    repeats.without_repeats(docs)
    assert held["repeats"] == {"distinct", "places"}


def test_text_counts_match_brute_force():
    texts = [*odd_texts(), "a b\na b\n\n \nc", "x | y | z"]
    counts = outliers.text_counts(pa.array(texts))
    for i, text in enumerate(texts):
        w = WORD.findall(text or "")
        runs = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        again = {k + j for k in range(len(w) - 4) if runs[tuple(w[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert [counts[c][i] for c in outliers.COUNTS] == [
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)], text


def test_quality_rejects_what_differs_from_its_group(spark, empty):
    rows = [(i, " ".join(words(80 + i % 40, i)), None if i % 2 else "xx", "s") for i in range(200)]
    rows += [(900, " | ".join(words(80, 900)), "xx", "s"), (901, None, "xx", None), (902, "too short", "yy", "s")]
    found = {r.doc_id: r for r in outliers.quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert [d for d, r in found.items() if not r.kept] == [d for d in found if d >= 900]
    assert not found[900].base_failed and found[901].base_failed
    assert outliers.quality(empty).count() == 0


def test_quality_judges_small_groups_by_wider_ones(spark):
    rows = [(i, " ".join(words(80 + i % 40, i)), "xx" if i % 3 else f"rare{i}", f"s{i % 20}") for i in range(120)]
    rows += [(900, " | ".join(words(80, 900)), "xx", "s1"), (901, " | ".join(words(80, 901)), "rare", None)]
    found = outliers.quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert all(r.distance is not None for r in found)
    assert sorted(r.doc_id for r in found if not r.kept) == [900, 901]


def test_quality_rejects_junk_that_fills_much_of_a_group(spark):
    junk = " | ".join(words(80, 900))
    rows = [(i, junk if i % 5 < 2 else " ".join(words(80 + i % 40, i)), "xx", "s") for i in range(300)]
    found = outliers.quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert all(r.kept == (r.doc_id % 5 >= 2) for r in found)


def test_toxicity_on_texts_not_trained_on(spark, empty):
    def text(i):
        w = words(60, i)
        return " ".join(w[:20] + ["vilething"] + w[20:] if i % 5 == 0 else w)  # a made-up insult
    rows = [(i, text(i), 1 if i % 5 == 0 and i % 3 else None) for i in range(600)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    tests = [(i, text(i)) for i in range(1000, 1100)] + [(1, None), (2, "")]
    for r in toxicity.score_toxicity(spark.createDataFrame(tests, "doc_id long, text string"), model).collect():
        assert r.predicted == (r.doc_id >= 1000 and r.doc_id % 5 == 0) == (r.score >= 0.5)
    assert toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty)).count() == 0


def test_labels_in_a_table_of_their_own(spark):
    text = lambda i: " ".join(words(40, i) + ["vilething"] * (i % 4 == 0))  # a made-up insult
    docs = spark.createDataFrame([(i, text(i)) for i in range(400)] * 2 + [(None, "vilething"), (500, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0) if i % 3 else None) for i in range(300)] + [(9000, 1)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).filter("doc_id is not null").collect()
    assert len(found) == 801 and all(r.predicted == (r.doc_id < 400 and r.doc_id % 4 == 0) for r in found)


def test_lowest_lots_are_the_smallest_hashes(spark):
    ids = spark.range(20000)
    hashes = sorted((r.h, r.id) for r in ids.selectExpr("id", "xxhash64(id) as h").collect())
    assert {r.id for r in lowest_lots(ids, 20000, 500).collect()} == {i for _, i in hashes[:500]}
    assert lowest_lots(ids, 20000, 30000).count() == 20000


def test_toxicity_where_much_is_toxic(spark):
    vile = " ".join(words(60, 5000) + ["vilething"])  # a made-up insult
    rows = [(i, vile if i % 3 == 0 else " ".join(words(60, i)), int(i % 3 == 0) if i % 5 < 2 else None) for i in range(900)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    tests = [(0, vile)] + [(i, " ".join(words(60, i))) for i in range(1000, 1050)]
    for r in toxicity.score_toxicity(spark.createDataFrame(tests, "doc_id long, text string"), model).collect():
        assert r.predicted == (r.doc_id == 0)


def test_search_finds_all_that_plain_scoring_finds():
    index = decontamination.ItemIndex(list(range(60)), [" ".join(random.Random(i).choices(words(50, 0), k=20 + i)) for i in range(60)])
    rng = np.random.default_rng(2)
    for _ in range(200):
        terms, threshold = np.unique(rng.integers(0, len(index.terms), 15)), rng.choice([0.05, 0.2, 0.4])
        scores = np.zeros(len(index.items))
        for t in terms:
            scores[index.postings[t].parts] += index.postings[t].weights
        assert {p for p, _ in index.search(terms, threshold)} == set(np.flatnonzero(scores >= threshold))


def test_leaks_need_question_and_answer(spark, empty):
    items = [(i, " ".join(words(25, 50 + i)) + ". " + " ".join(words(5, 80 + i)) + ".") for i in range(8)] + [(8, None), (9, ""), (0, " ".join(words(25, 50)) + ".")]
    around = " ".join(words(300, 99))
    rows = [(1, f"{around} {items[3][1].upper()} {around}"), (2, around), (3, items[5][1].split(". ")[0]), (4, None), (5, items[6][1]), (6, "")]
    benchmark = spark.createDataFrame(items[:-1], "item_id long, text string")
    found = decontamination.benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 3), (5, 6)]
    assert decontamination.benchmark_leaks(empty, benchmark).count() == 0
    assert decontamination.benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark.limit(0)).count() == 0


def test_leaks_of_long_items_need_the_answer_too(spark):
    context, question, answer = " ".join(words(150, 1)), " ".join(words(12, 2)), " ".join(words(6, 3))
    long_answer, around = " ".join(words(150, 4)), " ".join(words(400, 5))
    items = [(1, f"{context}. {question}? {answer}."), (2, f"{question}! {long_answer}.")]
    rows = [(1, f"{around} {context}. {around}"), (2, f"{around} {items[0][1]} {around}"), (3, f"{around} {long_answer} {around}"),
            (4, items[1][1]), (5, f"{context}. {around} {answer}.")]
    found = decontamination.benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(2, 1), (4, 2)]


def test_leak_scores_do_not_depend_on_groups_of_items(spark, monkeypatch):
    items = [(i, " ".join(random.Random(i).choices(words(50, 0), k=20 + 2 * i)) + ". " + " ".join(words(4, i)) + ".") for i in range(40)]
    rows = [(i, " ".join(text.split()[i % 9:])) for i, text in items]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")

    def found():
        return {(r.doc_id, r.item_id): round(r.score, 9) for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    at_once = found()
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 10)
    assert len(at_once) >= 30 and found() == at_once


@pytest.mark.parametrize("common, pair", [(350, 358)])
def test_near_duplicates_inside_a_crowd(spark, common, pair):
    """Texts of one template that are almost alike; only the two of a pair, on ids far apart, are alike enough."""
    rng, template = random.Random(common), words(400, 11)
    own = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    texts, n_pairs = [], 100
    for _ in range(n_pairs):
        both = own(pair - common)
        texts += [template[:common] + both + own(400 - pair), template[:common] + both + own(400 - pair)]
    texts += [template[:common] + own(400 - common) for _ in range(2000)]
    ids = rng.sample(range(10**6), len(texts))
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in zip(ids, texts)], "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(table).collect()}
    expected = {i: i for i in ids} | {i: min(ids[k: k + 2]) for k in range(0, 2 * n_pairs, 2) for i in ids[k: k + 2]}
    assert found == expected
