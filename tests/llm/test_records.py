"""Chat records and web archives.  All turns and pages are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import json

from hypothesis import given
from hypothesis import strategies as st

from dugout.llm import chat, warc

pieces = st.lists(st.sampled_from(["[INST]", "[/INST]", "<s>", "</s>", "\\", "[", "<", "/INST]", "/s>", " ", "x", "é"]), max_size=12).map("".join)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "", "</s>"]), pieces), max_size=5))
def test_turns_survive_formatting(turns):
    formatted, spans = chat.render(turns)
    assert chat.parse(formatted) == turns
    assert [chat.unescape(formatted[a:b]) for a, b in spans] == [text for role, text in turns if role == "assistant"]


def test_layouts_give_the_same_turns(spark):
    question, answer = "a </s> b", "c"
    same = [{"messages": [{"role": "user", "content": question}, {"role": "assistant", "content": answer}]},
            {"conversations": [{"from": "human", "value": question}, {"from": "gpt", "value": answer}]},
            {"prompt": question, "response": answer}, {"instruction": question, "input": "", "output": answer}]
    odd = [None, "not json", "[]", json.dumps({"other": 1}), json.dumps({"messages": []}), json.dumps({"messages": [{"role": None, "content": None}]})]
    rows = [(i, 0, json.dumps(r), "x") for i, r in enumerate(same)] + [(10 + i, 0, r, "x") for i, r in enumerate(odd)]
    formatted = chat.format_records(spark.createDataFrame(rows, "conv_id long, part long, record string, layout string"))
    found = {r.conv_id: r for r in formatted.collect()}
    assert len({found[i].formatted for i in range(4)}) == 1
    assert [found[10 + i].layout for i in range(6)] == [None] * 4 + ["messages"] * 2
    digests = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    assert digests[0].turns_sha256 == hashlib.sha256(f"user\n{question}\nassistant\n{answer}\n".encode()).hexdigest()
    assert (digests[0].loss_chars, digests[10].n_turns, digests[15].n_turns) == (1, 0, 1)


def test_parts_of_a_conversation_are_read_in_order(spark):
    rows = [(5, p, json.dumps({"messages": [{"role": "assistant", "content": str(p)}]})) for p in range(40)]
    found = chat.conversation_digests(chat.format_records(spark.createDataFrame(rows, "conv_id long, part long, record string").repartition(7))).collect()
    assert [(r.n_turns, r.loss_sha256) for r in found] == [(40, hashlib.sha256("".join(map(str, range(40))).encode()).hexdigest())]


def response(page: str, name: str) -> bytes:
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Id: 7\r\n\r\n{page}".encode()
    return warc.serialized({"WARC-Type": "response", "WARC-Record-ID": name, "WARC-Target-URI": "http://a.example/", "Content-Length": str(len(block))}, block)


def test_derivatives_of_archive_files(spark, tmp_path):
    page = "<title>A &amp; B</title><script>no()</script><p>One<br>two <a href='/x'>three</a><!-- no --> WARC/1.1 é"
    (tmp_path / "a.warc").write_bytes(response(page, "<one>") + b"damaged\r\n" + response("", "<two>"))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(gzip.compress(response(page, f"<z{i}>")) for i in range(3)))
    derived = warc.derivatives(warc.read_warc(spark, str(tmp_path)))
    warc.write_warc(derived, f"{tmp_path}/out")
    again = warc.read_warc(spark, f"{tmp_path}/out")
    assert sorted((sorted(r.headers.items()), r.block) for r in again.collect()) == sorted((sorted(r.headers.items()), r.block) for r in derived.collect())
    texts = {r.headers["WARC-Refers-To"]: bytes(r.block).decode() for r in again.collect() if r.headers["WARC-Type"] == "conversion"}
    assert texts == {"<two>": "", **{n: "A & B\nOne\ntwo three WARC/1.1 é" for n in ("<one>", "<z0>", "<z1>", "<z2>")}}
    rows = warc.derivative_summary(again, "X-Id").collect()
    assert all(r["X-Id"] == 7 and r.linked for r in rows) and len(rows) == 5
    assert warc.derivatives(again).count() == 0


def test_odd_chat_records_end_no_job(spark):
    turn = {"role": "user", "content": "hi"}
    odd = [{"messages": [{"role": "user", "content": 5}]}, {"messages": [{"role": "user"}, turn]}, {"id": 7, "source": {"a": [1]}, "messages": [turn]},
           {"id": "x", "prompt": "hi", "response": None}, {"id": 1, "messages": [turn, 3]}]
    raw = [json.dumps(r) for r in odd] + ['{"prompt": "\\ud800", "response": "x"}', '{"messages": ' + "[" * 100_000 + "]" * 100_000 + "}"]
    table = spark.createDataFrame([(i, 0, r) for i, r in enumerate(raw)], "conv_id long, part long, record string")
    formatted = {r.conv_id: r for r in chat.format_records(table).collect()}
    assert [formatted[i].layout for i in range(7)] == ["messages"] * 3 + ["prompt_response", None, "prompt_response", None]
    assert [chat.parse(formatted[i].formatted) for i in range(4)] == [[("user", "5")], [("user", ""), ("user", "hi")], [("user", "hi")], [("user", "hi"), ("assistant", "")]]


def test_archives_with_odd_headers_and_encoded_bodies(spark, tmp_path):
    page = b"<p>one</p><p>two"
    packed = gzip.compress(page)
    chunked = b"%x\r\n%b\r\n%x;x=y\r\n%b\r\n0\r\n\r\n" % (5, packed[:5], len(packed) - 5, packed[5:])
    answers = {"plain": (b"Content-Type: TEXT/HTML", page), "both": (b"content-type: text/html\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip", chunked),
               "picture": (b"Content-Type: image/png", b"\x89PNG\x00"), "note": (b"Content-Type: text/plain", b"a < b")}
    records = []
    for name, (head, body) in answers.items():
        block = b"HTTP/1.1 200 OK\r\n" + head + b"\r\n\r\n" + body
        records.append(f"WARC/1.0\r\nwarc-type: response\r\nwarc-record-id: <{name}>\r\ncontent-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n")
    records.append(b"WARC/1.0\r\nContent-Length: 1\r\n\r\nx\r\n\r\n")
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"x" * 100)[:20] + b"damaged")
    read = warc.read_warc(spark, str(tmp_path))
    assert read.count() == 5
    texts = {r.headers["WARC-Refers-To"]: bytes(r.block) for r in warc.derivatives(read).collect() if r.headers["WARC-Type"] == "conversion"}
    assert texts == {"<plain>": b"one\ntwo", "<both>": b"one\ntwo", "<picture>": b"", "<note>": b"a < b"}
    assert warc.derivative_summary(read, "x").count() == 1
