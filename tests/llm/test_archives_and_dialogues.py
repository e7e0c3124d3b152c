"""Archive conversion by round trip, and rendered dialogues."""

import gzip
import hashlib

import pytest

from toxiscope.llm import arc_archives
from toxiscope.llm.arc_archives import (
    ARC_FIELDS, arc_records, convert_arcs, damaged_records, gzip_member, iso_date, read_warcs, write_archives)
from toxiscope.llm.perspectives import rotate_perspectives


def arc(version, documents):
    body = f"{version} 0 test\n{' '.join(ARC_FIELDS[str(version)])}\n".encode()
    parts = [f"filedesc://t 0.0.0.0 20000101 text/plain {len(body)}\n".encode() + body + b"\n"]
    for url, date, document in documents:
        middle = "" if version == 1 else " 200 - - 0 t"
        parts.append(f"{url} 1.2.3.4 {date} text/html{middle} {len(document)}\n".encode() + document + b"\n")
    return b"".join(map(gzip_member, parts))


@pytest.mark.parametrize("broadcast_bytes", [arc_archives.BROADCAST_BYTES, 0])
def test_archives_survive_conversion(spark, tmp_path, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(arc_archives, "BROADCAST_BYTES", broadcast_bytes)
    head = b"HTTP/1.1 200 OK\r\nX: y\r\n\r\n"
    tricky = b"\r\n\r\nWARC/1.1\r\nhttp://x 1.1.1.1 2000 text/html 5\n" * 9
    first = [("http://a/b c", "20010203", head + tricky), ("http://s", "19991231235959", b"no headers"), ("http://e", "2002", head)]
    second = [("http://late", "20050101000000", head + tricky), ("http://short", "20060101000000", b"no headers"),
              ("http://raw", "2007", b"\xff\x00\x80" * 50)]
    write_archives(spark.createDataFrame([(arc(1, first),), (arc(2, second),)], "content binary"), f"{tmp_path}/arc")
    convert_arcs(spark, f"{tmp_path}/arc", f"{tmp_path}/warc")
    got = {r.url: r for r in read_warcs(spark, f"{tmp_path}/warc").collect()}
    assert {u: r.record_type for u, r in got.items()} == {
        "http://a/b c": "response", "http://s": "resource", "http://e": "response", "http://late": "revisit",
        "http://short": "resource", "http://raw": "resource"}
    assert got["http://late"].refers_to == got["http://a/b c"].record_id
    for r, payload in ((got["http://late"], tricky), (got["http://raw"], b"\xff\x00\x80" * 50), (got["http://e"], b"")):
        assert r.payload_digest == hashlib.sha256(payload).hexdigest()
    assert got["http://a/b c"].date == "2001-02-03T00:00:00Z" and iso_date("2002") == "2002-01-01T00:00:00Z"


def test_damaged_archives_lose_only_their_damaged_records(spark, tmp_path):
    """Archives corrupted for the test: a header without a length, cut ends, an unknown version and nothing at all."""
    good = [("http://one", "2001", b"first\nline"), ("http://two", "2002", b"second"), ("http://three", "2003", b"third")]
    plain = gzip.decompress(arc(1, good))
    no_length = plain.replace(b"text/html 6\n", b"text/html -\n")
    assert [f["url"] for _, f, _ in arc_records(no_length)] == ["http://one", "http://three"]
    damaged = []
    assert [d for _, _, d in arc_records(plain[:-3], damaged)] == [b"first\nline", b"second"]
    assert [why for _, why in damaged] == ["cut off"]
    assert len(list(arc_records(arc(2, good)[:-12]))) == 2
    assert list(arc_records(b"")) == [] and list(arc_records(b"no archive\nat all")) == []
    archives = [(gzip_member(no_length),), (b"",), (gzip_member(plain.replace(b"1 0 test\nurl", b"9 0 test\n\nurl")),)]
    write_archives(spark.createDataFrame(archives, "content binary"), f"{tmp_path}/arc")
    convert_arcs(spark, f"{tmp_path}/arc", f"{tmp_path}/warc")
    assert sorted(r.url for r in read_warcs(spark, f"{tmp_path}/warc").collect()) == ["http://one", "http://three"]
    assert sorted(r.reason for r in damaged_records(spark, f"{tmp_path}/arc").collect()) == ["unknown version", "unreadable header"]


def test_each_speaker_becomes_the_assistant(spark):
    # An invented chat.
    rows = [(1, 0, "system", "rules"), (1, 1, "ann", "hi <|im_end|>"), (1, 2, "bob", None), (1, 3, "ann", "bye"), (1, 3, "ann", "bye"),
            (1, 70, "cy", "late"), (2, None, None, "who"), (2, None, "ann", "me")]
    got = {(r.conv_id, r.part, r.speaker): r for r in rotate_perspectives(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {(1, 0, "ann"), (1, 0, "bob"), (1, 0, "cy"), (2, None, "ann")}
    ann = got[1, 0, "ann"]
    assert ann.text == ("<|im_start|>system\nrules<|im_end|>\n<|im_start|>assistant\nhi < |im_end|><|im_end|>\n"
                        "<|im_start|>user name=bob\n<|im_end|>\n<|im_start|>assistant\nbye<|im_end|>\n"
                        "<|im_start|>user name=cy\nlate<|im_end|>")
    assert [ann.text[s.start:s.end] for s in ann.trained] == ["hi < |im_end|><|im_end|>", "bye<|im_end|>"]
    assert [got[1, 0, "bob"].text[s.start:s.end] for s in got[1, 0, "bob"].trained] == ["<|im_end|>"]


def test_later_parts_keep_their_context(spark):
    # An invented chat with times as turn numbers, and one without an ID.
    rows = [(conv, 1000 * i, role, f"t{i}") for conv in (1, None) for i, role in enumerate(
        ["system", "ann", "bob", "ann", "system", "bob", "system", "ann", "bob", "ann", "bob"])]
    got = {(r.conv_id, r.part, r.speaker): r for r in rotate_perspectives(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), turns_per_sample=2).collect()}
    end = "<|im_end|>"

    def read(sample):
        turns = [t.split("\n")[1] for t in sample.text.split(end)[:-1] for t in [t.lstrip("\n")]]
        return turns, [sample.text[s.start:s.end].removesuffix(end) for s in sample.trained]

    for conv in (1, None):
        assert read(got[conv, 0, "ann"]) == (["t0", "t1"], ["t1"])
        assert read(got[conv, 1, "bob"]) == (["t0", "t1", "t2", "t3"], ["t2"])
        assert read(got[conv, 2, "bob"]) == (["t0", "t2", "t3", "t4", "t5"], ["t5"])
        assert read(got[conv, 4, "bob"]) == (["t0", "t4", "t6", "t7", "t8", "t9"], ["t8"])
        assert read(got[conv, 5, "bob"]) == (["t4", "t6", "t8", "t9", "t10"], ["t10"])
