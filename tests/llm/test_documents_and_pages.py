"""Licenses, fingerprints, archives, languages and quality on small made-up rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import re
import uuid

from pyspark.sql import functions as F

from tillroll.llm.fingerprints import add_fingerprints, lexicon, likeness
from tillroll.llm.languages import fit_languages, identify
from tillroll.llm.licenses import PHRASES, scan_licenses
from tillroll.llm.quality import score_held_out
from tillroll.llm.warc import archive_pages, read_warc


def test_phrases_are_counted_where_their_words_stand(spark):
    texts = [None, "", "MIT-License, mit license", "cc/by cc by-nc", "apache", "the Apache\nLICENSE.",
             "GNU general public license gnu General", "éapache license", "x " * 500 + "cc by"]
    got = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for r in got.collect():
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (texts[r.doc_id] or "").lower())
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))


def test_changed_notice_is_found_by_its_diagonals(spark):
    text = ("Permission is hereby granted, free of any charge, to any person obtaining a copy of "
            "this software and its associated documentation files")
    row = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.labels == "mit" and row.base_labels == "" and 0.7 <= row.score < 1


def test_fingerprints_follow_likeness(spark):
    draw = random.Random(2)
    texts = [" ".join(f"t{draw.randint(0, 400)}" for _ in range(120)) for _ in range(200)]
    rows = [(i, t, t.replace("t1", "u1", 2), texts[i - 1]) for i, t in enumerate(texts)]
    rows.append((200, None, "", ""))
    docs = spark.createDataFrame(rows, "doc_id long, text string, near string, far string")
    got = add_fingerprints(docs, lexicon(docs, 0.01, 0.9), {"text": "a", "near": "b", "far": "c"})
    scores = got.select("doc_id", likeness(F.col("a"), F.col("b")).alias("near"),
                        likeness(F.col("a"), F.col("c")).alias("far")).collect()
    assert sum(r.near for r in scores) / 201 > 0.8 > 0.4 > sum(r.far for r in scores) / 201
    assert next(r for r in scores if r.doc_id == 200).near == 1


def test_archives_give_every_page_back(spark, scratch):
    magic = "WARC/1.1\r\n"
    false = magic + "WARC-Record-ID: <urn:page:99>\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
    pages = [(1, "plain"), (2, false), (3, "x" + false * 2 + "é"), (4, None), (5, ""), (6, "plain"),
             (7, magic), (8, magic * 3 + "\r\n\r\n"), (1, "plain"), (None, "lost")]
    df = spark.createDataFrame([(i, "http://a.example/", h) for i, h in pages],
                               "page_id long, url string, html string")
    first = {}
    for page_id, html in sorted((i, h or "") for i, h in pages if i):
        first.setdefault(html, page_id)
    expected = set()
    for page_id, html in pages[:-1]:
        data, source = (html or "").encode(), first[html or ""]
        expected.add((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                      "response" if source == page_id else "revisit",
                      None if source == page_id else source))
    got = archive_pages(df.coalesce(1), f"{scratch}/{uuid.uuid4().hex}").collect()
    assert len(got) == 8 and set(map(tuple, got)) == expected


def test_likeness_follows_the_share_of_common_terms_at_any_length(spark):
    draw, rows, shares = random.Random(8), [], {}
    for i, words in enumerate([150, 1500, 15_000, 150_000] * 8):
        # Longer made-up texts use more different words, as real ones do.
        a, b, c = ([f"w{draw.randrange(int(24 * words ** 0.6))}" for _ in range(words // 2)]
                   for _ in range(3))
        rows.append((words, i, " ".join(a + b), " ".join(a + c)))
        own, other = set(a + b), set(a + c)
        shares[words] = shares.get(words, 0) + len(own & other) / len(own | other) / 8
    docs = spark.createDataFrame(rows, "words long, doc_id long, text string, edited string")
    got = add_fingerprints(docs, lexicon(docs, 0, 1), {"text": "a", "edited": "b"}).groupBy(
        "words").agg(F.avg(likeness(F.col("a"), F.col("b"))), F.max(F.length("a"))).collect()
    for words, score, size in got:
        # A part with several terms matches only if all do, so the likeness is a little lower.
        assert -0.15 < score - shares[words] < 0.05 and size < 1500, (words, score, shares[words])


def _record(version, header, block):
    lines = [f"WARC/{version}", *header, f"content-length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def test_archives_of_other_writers_are_read_whole(spark, scratch):
    """A made-up crawl: both versions, other names and kinds, and a record inside a payload."""
    html = "<p>é WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n</p>".encode()
    http = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(html)
    kind = "Content-Type: application/http; msgtype=response"
    records = [
        _record("1.0", ["WARC-Type: warcinfo", "WARC-Record-ID: <urn:uuid:a>",
                        "Content-Type: application/warc-fields"], b"software: x\r\n"),
        _record("1.1", ["warc-type:response", "WARC-RECORD-ID: <urn:uuid:b>", kind,
                        "WARC-Target-URI: http://a.example/?q=1",
                        "WARC-Payload-Digest: sha1:ABC"], http + html),
        _record("1.0", ["WARC-Type: revisit", "WARC-Record-ID: <urn:uuid:c>", kind,
                        "WARC-Refers-To: <urn:uuid:b>"], http),
        _record("1.0", ["WARC-Type: resource", "WARC-Record-ID: <urn:uuid:d>",
                        "Content-Type: text/plain"], b"")]
    with open(f"{scratch}/crawl.warc", "wb") as file:
        file.write(b"".join(records))
    with gzip.open(f"{scratch}/again.warc.gz", "wb") as file:
        file.write(b"".join(records) + records[0][:-9])
    got = read_warc(spark, scratch).collect()
    text, size = html.decode(), len(html)
    expected = [("urn:uuid:a", None, "warcinfo", None, None, 13, "software: x\r\n"),
                ("urn:uuid:b", "http://a.example/?q=1", "response", "ABC", None, size, text),
                ("urn:uuid:c", None, "revisit", None, "urn:uuid:b", size, None),
                ("urn:uuid:d", None, "resource", None, None, 0, "")]
    assert sorted(map(tuple, got), key=repr) == sorted(expected * 2, key=repr)


def test_written_records_have_the_headers_that_the_format_requires(spark, scratch):
    pages = spark.createDataFrame([(1, None, "x"), (2, "u", "x")], "page_id long, url string, html string")
    archive_pages(pages, f"{scratch}/out")
    text = "\n".join(r.value for r in spark.read.text(f"{scratch}/out").collect())
    assert len(re.findall(r"WARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", text)) == 2
    assert text.count("WARC-Profile: http") == text.count("WARC-Type: revisit") == 1


def test_language_of_text_outweighs_a_wrong_declaration(spark):
    known = [("the cat and the dog of the house " * 3, "en"), ("der hund und die katze im " * 3, "de")]
    docs = spark.createDataFrame(known * 20 + [(None, "en"), ("x", None)], "text string, lang string")
    records = spark.createDataFrame(
        [(1, "the house and the dog of the cat " * 9, "de", "h", "com"), (2, None, None, None, None)],
        "id long, text string, declared string, host string, suffix string")
    got = {r.id: r for r in identify(records, *fit_languages(docs)).collect()}
    assert got[1].text_language == got[1].language == "en"
    assert got[2].text_language is None
    assert identify(records, *fit_languages(docs.limit(0))).count() == 2


def test_quality_on_held_out_documents(spark):
    draw = random.Random(4)
    rows = []
    for i in range(400):
        words = [draw.choice(["lamp", "river", "of", "green", "stone"]) for _ in range(60)]
        rows.append((i, " ".join(words) if i % 4 else "!! ".join(words).upper(), int(i % 4 > 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    docs = table.select("doc_id", "text").unionAll(spark.createDataFrame(
        [(None, None), (900, "")], "doc_id long, text string"))
    got = score_held_out(docs, table.select("doc_id", "quality")).collect()
    held = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id < 400]
    assert len(got) == 402 and all(0 <= r.score <= 1 for r in got)
    assert sum(r.predicted == int(r.doc_id % 4 > 0) for r in held) >= 0.95 * len(held)
    assert score_held_out(docs, table.select("doc_id", "quality").limit(0)).count() == 402
