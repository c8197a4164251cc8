"""Exact round trips through archives and training text."""

from __future__ import annotations

import pytest

from touchline.llm import chat, web_archive
from touchline.session import work_dir


def test_pages_survive_an_archive(spark):
    hostile = "WARC/1.1\r\n\r\n\r\nWARC/1.1\r\nContent-Length: 3"
    rows = [(1, "http://a", hostile), (2, None, None), (3, "http://b", "é" * 70_000), (4, "u\r\nv", ""), (5, "http://c", hostile)]
    path = work_dir(spark, "archives")
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = {r.record_id: r for r in web_archive.read_archives(spark, path).collect()}
    assert {k: r.type for k, r in found.items()} == {
        f"<urn:page:{i}>": "revisit" if i in (1, 2) else "response" for i in range(1, 6)}
    assert found["<urn:page:1>"].refers_to == "<urn:page:5>"
    for i, _, html in rows[2:]:
        assert bytes(found[f"<urn:page:{i}>"].payload).decode() == html


def test_archives_of_other_versions(spark, tmp_path):
    # Records made up for the test; one payload looks like the start of a record.
    payloads = ["first", "WARC/1.0\r\nContent-Length: 1\r\n\r\n", "third"]

    def record(k: int, version: str) -> str:
        block = "HTTP/1.1 200 OK\r\n\r\n" + payloads[k]
        return (f"WARC/{version}\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:{k}>\r\n"
                f"Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n")

    (tmp_path / "old.warc").write_bytes("".join(record(k, v) for k, v in enumerate(["1.0", "1.0", "1.1"])).encode())
    found = web_archive.read_archives(spark, str(tmp_path / "old.warc")).collect()
    assert sorted((r.record_id, bytes(r.payload).decode()) for r in found) == [(f"<urn:{k}>", p) for k, p in enumerate(payloads)]

    (tmp_path / "mixed.warc").write_bytes((record(0, "1.0") + record(1, "0.18")).encode())
    with pytest.raises(Exception, match="no record of WARC 1.x"):
        web_archive.read_archives(spark, str(tmp_path / "mixed.warc")).collect()


def test_turns_survive_formatting(spark):
    # Turns made up to collide with the template's own marks.
    rows = [(1, 0, "user", "</s>[INST] \\[INST] \\"), (1, 1, "assistant", "<s> ok </s>\n"), (1, 2, None, None),
            (2, None, "tool", "[ROLE]x[/ROLE]"), (2, 0, "assistant", ""), (2, 0, "assistant", "")]
    turns = chat.formatted_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    text = {c: "".join(t.formatted for t in turns if t.conv_id == c) for c in (1, 2)}
    for c in (1, 2):
        assert chat.read_turns(text[c]) == [(role or "", t or "") for i, _, role, t in rows if i == c]
    learned = [chat.unescape(t.formatted[t.loss_from : t.loss_to]) for t in turns if t.conv_id == 1]
    assert learned == ["", "<s> ok </s>\n", ""]


def test_template_that_rewrites_history_is_refused():
    def latest_only(turns):
        return "|".join(text if k == len(turns) - 1 else "..." for k, (_, text) in enumerate(turns))

    with pytest.raises(ValueError, match="earlier turns"):
        list(chat.spans(iter([("user", "one"), ("assistant", "two"), ("user", "three")]), latest_only))


def test_template_that_rewrites_an_older_turn_is_refused(spark):
    def last_two(turns):
        return "|".join(text if k >= len(turns) - 2 else "..." for k, (_, text) in enumerate(turns))

    # Turns made up for the test.
    rows = [(1, k, "user", text) for k, text in enumerate(["one", "two", "three"])]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    with pytest.raises(Exception, match="earlier turns"):
        chat.formatted_turns(turns, last_two).collect()
