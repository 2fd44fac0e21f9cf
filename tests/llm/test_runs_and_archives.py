"""Repetitions against brute force, and web archives by round trips, on made-up rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm import warc
from tidemark.llm.periodic_runs import Repeats, find_runs, periodic_runs, summarize_runs


def brute_force_runs(words, repeats):
    found = []
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            smaller = any(
                all(words[i] == words[i + p] for i in range(at, at + length - p)) for p in range(1, period)
            )
            if end > at and length >= repeats.least(period) and not smaller:
                found.append((at, length, period))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("repeats", [Repeats(), Repeats(2, 2), Repeats(6, 3)])
def test_runs_match_brute_force(repeats):
    pick = random.Random(12)
    for _ in range(600):
        words = [b"%d" % pick.randrange(pick.choice([1, 2, 5])) for _ in range(pick.randint(0, 40))]
        if words and pick.random() < 0.6:
            start = pick.randrange(len(words))
            period = pick.randint(1, max(1, (len(words) - start) // 3))
            words[start:] = [words[start + i % period] for i in range(len(words) - start)]
        assert find_runs(words, repeats) == brute_force_runs(words, repeats), words


def test_runs_of_awkward_rows(spark):
    texts = [None, "", " \n", "one", "no no no no no no yes", "a b c " * 30_000, "x\x1cy " * 6, "Wörter 漢字 " * 4]
    rows = [(i, t, "old") for i, t in enumerate([*texts, texts[4]])]
    docs = spark.createDataFrame([*rows, (None, "z " * 7, None)], "doc_id long, text string, runs string")
    found = {r["doc_id"]: r for r in summarize_runs(docs).collect()}
    assert [found[i]["n_runs"] for i in range(9)] == [0, 0, 0, 0, 1, 1, 1, 1, 1]
    assert found[5]["length"] == 90_000 and found[5]["exponent_milli"] == 30_000_000
    assert found[4][1:] == found[8][1:] and found[None]["length"] == 7
    assert found[4]["collapsed_sha256"] == hashlib.sha256(b"no yes").hexdigest()
    assert found[4]["runs_sha256"] == hashlib.sha256(b"0,6,1\n").hexdigest()
    collapsed = docs.where("doc_id = 7").select(periodic_runs(F.col("text"))["collapsed"]).first()[0]
    assert collapsed == "Wörter 漢字" and summarize_runs(docs.limit(0)).count() == 0


def pages(spark):
    long = "<p>" + "long page " * 50_000
    rows = [(1, "http://a/1", "same"), (2, "http://a/2", "same"), (3, None, None), (4, "http://b/\r\nX: y", ""), (5, "http://b/5", long),
            (6, "http://b/6", "same"), (6, "http://b/6", "same"), (None, "http://c", "same"), (7, "http://c/ü", "Größe 漢字")]
    return spark.createDataFrame([(*r, "old") for r in rows], "page_id long, url string, html string, payload string")


def archived(spark, path, rows, **settings):
    payload = F.col("html").cast("binary")
    warc.write_archives(warc.records_of(rows, "page_id", payload, F.col("url"), "urn:p:", **settings), path)
    return warc.read_archives(spark, path)


def test_archives_restore_every_page(spark, tmp_path):
    rows = pages(spark)
    found = archived(spark, str(tmp_path / "a"), rows).collect()
    assert len(found) == rows.count()
    kinds = sorted((r["record_id"] or "", r["record_type"], r["refers_to"]) for r in found)
    assert kinds == [("", "response", None), *[(f"urn:p:{i}", "revisit", "urn:p:6") for i in (1, 2)],
                     ("urn:p:3", "revisit", "urn:p:4"), *[(f"urn:p:{i}", "response", None) for i in (4, 5, 6, 6, 7)]]
    html = {f"urn:p:{r['page_id']}": (r["html"] or "").encode() for r in rows.collect()}
    for r in found:
        body = html.get(r["record_id"], b"same")
        assert r["payload"] == (body if r["record_type"] == "response" else None)
        assert r["payload_bytes"] == len(body)
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(body).digest()).decode()
    assert archived(spark, str(tmp_path / "b"), rows.limit(0)).count() == 0
    few = archived(spark, str(tmp_path / "c"), rows, least_bytes=5)
    assert few.where("record_type = 'revisit'").count() == 0


def test_filters_on_headers_keep_payloads_packed(spark, tmp_path):
    found = archived(spark, str(tmp_path / "a"), pages(spark)).where("record_type = 'response' and target_uri like 'http://b/%'")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Filter (" not in plan and "BatchScan warc" in plan
    assert sorted(r["record_id"] for r in found.collect()) == ["urn:p:4", "urn:p:5", "urn:p:6", "urn:p:6"]
    # A payload that would fail to decompress is never touched.
    row = dict.fromkeys(warc.SCHEMA.fieldNames()) | {"record_type": "response", "payload": bytes(random.Random(1).randbytes(9000))}
    broken = bytearray(warc.gzip_member(warc.record_bytes(row, "2026-01-01T00:00:00Z")))
    broken[-4000:] = bytes(4000)
    good = warc.gzip_member(warc.record_bytes(row | {"record_type": "revisit"}, "2026-01-01T00:00:00Z"))
    file = io.BufferedReader(io.BytesIO(bytes(broken) + good))
    assert [r["record_type"] for r in warc.read_records(file, lambda r: r["record_type"] == "revisit")] == ["revisit"]


def test_stepped_over_records_may_end_anywhere_in_the_read_buffer():
    payload = random.Random(1).randbytes(3000)
    row = dict.fromkeys(warc.SCHEMA.fieldNames()) | {"record_type": "response", "payload": payload}
    member = warc.gzip_member(warc.record_bytes(row, "2026-01-01T00:00:00Z"))
    for size in range(len(member) - 3, len(member) + 4):
        file = io.BufferedReader(io.BytesIO(member * 3), size)
        assert [r["payload_bytes"] for r in warc.read_records(file, with_payload=False)] == [3000] * 3, size


def test_archives_of_other_tools(spark, tmp_path):
    # Made-up archive in the layouts that crawlers write: plain, and one member per record.
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:i>\r\nContent-Length: 5\r\n\r\na: b\n\r\n\r\n"
    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>Text"
    page = (b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a/\r\nWARC-Record-ID: <urn:1>\r\n"
            b"Content-Type: application/http; msgtype=response\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(http), http))
    (tmp_path / "one.warc").write_bytes(info + page + page)
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(info) + gzip.compress(page))
    (tmp_path / "notes.txt").write_text("no archive")
    rows = warc.read_archives(spark, f"file://{tmp_path}").collect()
    assert sorted((r["record_id"], bytes(r["payload"])) for r in rows) == [*[("urn:1", b"<p>Text")] * 3, *[("urn:i", b"a: b\n")] * 2]


def test_files_of_failed_tasks_are_never_read(spark, tmp_path):
    path = tmp_path / "a"
    before = archived(spark, str(path), pages(spark)).count()
    row = dict.fromkeys(warc.SCHEMA.fieldNames()) | {"record_type": "response"}
    (path / "part-lost.warc.gz").write_bytes(warc.gzip_member(warc.record_bytes(row, "2026-01-01T00:00:00Z")))
    assert warc.read_archives(spark, str(path)).count() == before
