"""Similarity joins and repeated passages against brute force on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from tillroll.llm import repeated_passages as passages
from tillroll.llm.near_duplicates import _compare, keep_one_of_each, near_duplicates
from tillroll.llm.repeated_passages import repeated_passages, without_repeats

SCHEMA = "doc_id long, text string"


def brute_components(rows, size, percent):
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}
                    if words else set())
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in range(len(rows)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                root[top(a)] = top(b)
    first = {}
    for i, (doc_id, _) in enumerate(rows):
        first[top(i)] = min(first.get(top(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), first[top(i)]) for i, (doc_id, _) in enumerate(rows))


@pytest.mark.parametrize("size, percent", [(4, 85), (2, 80)])
def test_components_match_brute_force(spark, size, percent):
    draw = random.Random(size)
    rows = [(1000, None), (1001, ""), (1002, " \n"), (1003, "One"), (1004, "one"), (1004, "one")]
    for length in (2, 5, 9, 20, 60, 150):
        base = [f"w{draw.randint(0, 99)}" for _ in range(length)]
        for _ in range(40):
            words = list(base)
            for _ in range(draw.randint(0, max(1, length // 18))):
                at = draw.randrange(len(words))
                words[at:at + 1] = draw.choice([[], [f"x{draw.randint(0, 99)}"], [words[at], "y"]])
            rows.append((3 * len(rows), " ".join(words)))
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3), size, percent)
    assert sorted(map(tuple, got.collect())) == brute_components(rows, size, percent)


def test_one_of_each_group_stays(spark):
    text = " ".join(f"a{i}" for i in range(40))
    rows = [(1, text, "x"), (2, text + " b", "y"), (3, "other words", None), (4, None, "z"),
            (None, text, "n"), (1, text, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0 for r in kept.collect())) == [0, 1, 3, 4]
    assert keep_one_of_each(docs.limit(0)).count() == 0


def test_repeated_passages_are_found_wherever_they_begin(spark):
    draw = random.Random(3)

    def words(n):
        return [f"{draw.choice('bcdfg')}{draw.randint(0, 9999)}" for _ in range(n)]

    passages = [words(n) for n in (30, 45, 51, 55, 70, 120)]
    rows, again, seen = [(900, None), (901, "")], set(), set()
    for i in range(80):
        k = draw.randrange(12)
        middle = passages[k] if k < len(passages) else []
        if k in seen and len(middle) > 50:
            again.add((i, len(middle)))
        seen.add(k)
        rows.append((i, " ".join(words(draw.randint(0, 90)) + middle) + "\n" + " ".join(words(20))))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {(r.doc_id, r.n_words) for r in repeated_passages(docs).collect()}
    assert got == again
    left = {r.doc_id: r.text for r in without_repeats(docs).collect()}
    for doc_id, text in rows:
        gone = dict(again).get(doc_id, 0)
        assert len((left[doc_id] or "").split()) == len((text or "").split()) - gone
    assert repeated_passages(docs.limit(0)).count() == 0


def test_passages_are_found_if_an_earlier_document_has_a_part_of_them(spark):
    draw = random.Random(4)

    def words(n):
        return [f"{draw.choice('bcdfg')}{draw.randint(0, 99999)}" for _ in range(n)]

    rows, again = [], set()
    for i in range(0, 120, 3):
        passage = words(60)
        part = passage[30:] if i % 2 else passage[:30]
        rows += [(i, " ".join(words(40) + part + words(40) + part)),
                 (i + 1, " ".join(words(40) + passage + words(40))),
                 (i + 2, " ".join(words(7) + passage + words(40)))]
        again.add((i + 2, 7, 60, i + 1))
    got = repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(3)).select(
        "doc_id", "start_word", "n_words", "source_id")
    assert set(map(tuple, got.collect())) == again


def test_paragraphs_with_added_or_missing_words_are_found(spark):
    draw = random.Random(5)

    def words(n):
        return [f"{draw.choice('bcdfg')}{draw.randint(0, 99999)}" for _ in range(n)]

    base = words(98)
    edits = {2: base[:49] + ["new"] + base[49:], 3: base[:49] + base[50:],
             4: base[:47] + ["x", "y", "z"] + base[50:]}
    rows = [(1, " ".join(words(20)) + "\n" + " ".join(base))]
    rows += [(i, " ".join(words(7)) + "\n" + " ".join(p) + "\n" + " ".join(words(9)))
             for i, p in edits.items()]
    # Short lines up to a blank line are one paragraph.
    rows.append((5, "\n".join(" ".join(edits[2][i:i + 10]) for i in range(0, 99, 10)) + "\n\nend"))
    # Less than 0.8 alike.
    rows.append((6, " ".join(w if i % 20 else "other" for i, w in enumerate(base))))
    got = repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(tuple, got.collect())) == [
        (2, 7, 99, 1, 1), (3, 7, 97, 1, 1), (4, 7, 98, 1, 1), (5, 0, 99, 1, 1)]


def test_verbatim_passages_match_brute_force(spark):
    draw = random.Random(6)

    def words(n):
        return [f"{draw.choice('bcdfg')}{draw.randint(0, 999999)}" for _ in range(n)]

    known = [words(draw.randint(60, 200)) for _ in range(12)]
    texts = []
    for _ in range(80):
        text = words(5)
        for passage in draw.sample(known, 3):
            start = draw.randint(0, len(passage) - 40)
            text += passage[start:start + draw.randint(40, 200)] + words(draw.randint(3, 30))
        texts.append(text)
    expected, seen = set(), set()
    for i, text in enumerate(texts):
        runs = [tuple(text[at:at + 50]) for at in range(len(text) - 49)]
        expected |= {(i, at + k) for at, run in enumerate(runs) if run in seen for k in range(50)}
        seen.update(runs)
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    got = repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {(r.doc_id, r.start_word + k) for r in got for k in range(r.n_words)} == expected


def test_runs_of_words_in_many_copies_are_looked_up_once(spark, monkeypatch):
    draw = random.Random(7)

    def words(n):
        return [f"{draw.choice('bcdfg')}{draw.randint(0, 999999)}" for _ in range(n)]

    tables, save = {}, passages.saved
    monkeypatch.setattr(passages, "saved",
                        lambda df, name: tables.setdefault(name, save(df, name)))
    passage = words(300)
    rows = [(i, " ".join(words(90) + passage + words(90))) for i in range(20)]
    got = repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(tuple, got.collect())) == [(i, 90, 300, 0, 0) for i in range(1, 20)]
    # The passage has 251 runs of 50 words.
    assert 0 < tables["runs"].count() < 251


def test_one_call_compares_many_groups_each_by_itself():
    sets = [np.arange(i, i + 10) for i in (0, 0, 0, 50, 51, 70)]
    queries = pd.DataFrame({"group": [1, 1, 2, 3, 3, 3], "block": 0, "same": range(6),
                            "shingles": sets})
    members = pd.DataFrame({"of": [1, 1, 2, 3, 3, 3], "part": 0, "member": range(6), "set": sets})
    links = _compare(queries, members, 80)
    assert {tuple(sorted(link)) for link in links.to_numpy().tolist()} == {(0, 1), (3, 4)}
