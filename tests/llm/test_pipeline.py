"""The corpus pipeline keeps what its stages should keep, from documents to sequences."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline
from tests.conftest import data_dir
from tillroll.llm.languages import keep_identified
from tillroll.llm.near_duplicates import keep_one_of_each
from tillroll.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, source string"
ENGLISH = "the weather in the north was mild and the people of the town went for a walk"
GERMAN = "das Wetter im Norden war mild und die Leute aus der Stadt gingen gern spazieren"


def test_spelling_of_a_declared_language_does_not_matter(spark):
    rows = [(i, f"{text} {i}", lang, "x") for i, (text, lang) in enumerate(
        [(ENGLISH, "en"), (GERMAN, "de")] * 10 + [
            (ENGLISH, "EN"), (ENGLISH, " en"), (GERMAN, "De "), (ENGLISH, ""), (ENGLISH, None),
            (GERMAN, "EN")])]
    kept = {r.doc_id for r in keep_identified(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == set(range(25))


def test_texts_that_share_a_doc_id_are_judged_one_by_one(spark):
    words = [" ".join(f"{letter}{i}" for i in range(30)) for letter in "abcd"]
    rows = [(1, words[0]), (2, words[1]), (2, words[0] + " end"), (2, words[2]), (3, words[3]),
            (3, words[3]), (4, words[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(map(tuple, keep_one_of_each(docs).collect()))
    assert kept == sorted([(1, words[0]), (2, words[1]), (2, words[2]), (3, words[3])])


def test_pipeline_packs_what_its_stages_keep(spark):
    folder = data_dir("sf0.001")
    docs = read_table(spark, folder, "documents")
    packed = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in docs.collect()}
    assert packed and {r.doc_id for r in packed} < ids
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
