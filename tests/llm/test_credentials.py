"""Secret detection.  All keys and passwords are made up for the tests."""

from __future__ import annotations

import random
import string

from dugout.llm import credentials

NAMES = "get user account name max connection pool size configuration properties authentication manager factory".split()


def spans(spark, texts, **settings):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, secrets string").repartition(2)
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start: s.end]) for s in r.secrets] for r in credentials.find_secrets(docs, **settings).collect()}
    return [found[i] for i in range(len(texts))]


def test_fixed_patterns(spark):
    texts = ["password=abcdef", "PassWD : 'a.b/c+d'", "secret = short", "secret: five5", "api_key=\"=\" apikey=123456", "AKIA" + "B" * 16 + "!", "AKIA" + "B" * 15,
             "é " + "0af3" * 6 + "g", "0" * 23, "token = \"" + "ab12" * 10 + "\"", "token \n= abcdefgh", None, "", "password=" + "x" * 200_000, "ſecret=abcdefg"]
    found = spans(spark, texts, words=NAMES, least_novelty=9)
    assert found == [[("assign", "password=abcdef")], [("assign", "PassWD : 'a.b/c+d")], [], [], [("assign", "apikey=123456")], [("access", "AKIA" + "B" * 16)], [],
                     [("hex", "0af3" * 6)], [], [("assign", "token = \"" + "ab12" * 10), ("hex", "ab12" * 10)], [], [], [], [("assign", "password=" + "x" * 200_000)], []]


def test_random_strings_are_novel_and_names_are_not(spark):
    rng = random.Random(2)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=36)) for _ in range(40)]
    names = ["getUserAccountName", "max_connection_pool_size", "configuration.properties", "AuthenticationManagerFactory", "internationalisation"]
    filler = "the pool gives every user a connection, and the manager keeps the size of it in the properties "
    found = spans(spark, [f"{filler} the private key is {k} {filler} {k}" for k in keys] + [f"{filler} the key is {n} {filler}" for n in names]
                  + [f"{filler} {k} {filler}" for k in keys[:5]], words=NAMES)
    assert sum(f == [("novel", k)] for f, k in zip(found, keys)) >= 38
    assert all(f == [] for f in found[40:])


def test_words_are_counted_by_text(spark):
    docs = spark.createDataFrame([(1, "Alpha beta beta beta x1y2z3"), (2, "alpha, alpha gamma"), (3, None), (4, "gamma ALPHA")], "doc_id long, text string").repartition(2)
    assert credentials.widespread_words(docs) == ["alpha", "gamma", "beta"]
    assert credentials.widespread_words(docs.limit(0)) == []
    assert credentials.find_secrets(docs.limit(0)).collect() == []
