"""Exact search, packing and token ids against plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from tillroll.llm.byte_bpe import token_ids, tokenizer_path
from tillroll.llm.packing import pack_documents, plan
from tillroll.llm.sentencepiece import PieceEncoder, decode_texts, encode_texts
from tillroll.llm.vector_search import quantised, top_k

# Made-up texts with the spacing and letters that tokenizers treat specially.
ODD_TEXTS = ["", " ", "a", "  a  b ", "a \n b", "x<|endoftext|> y", "é漢字😀 don't", "\t\n 12 34's",
             "aaaa " * 900, "the of and " * 1500]


def test_top_k_matches_brute_force(spark):
    draw = random.Random(1)
    rows = [(i, [draw.uniform(-1, 1) for _ in range(6)]) for i in range(300)]
    rows += [(i, [0.5] * 6) for i in range(300, 420)]  # many equal vectors
    odd = [(500, None), (501, [None] * 6), (550, [math.nan] * 6), (600, [math.inf] * 6), rows[0]]
    vectors = quantised(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    whole = {r.vec_id: r.components for r in vectors.collect()}
    assert set(whole) == {i for i, _ in rows}
    got = defaultdict(list)
    for r in top_k(vectors.where("vec_id % 50 = 0"), vectors, 5).orderBy("rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    for q in range(0, 420, 50):
        scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q]
        assert got[q] == [(i, -s) for s, i in sorted(scores)[:5]]
    assert top_k(vectors.limit(0), vectors).count() == 0


@pytest.mark.parametrize("n", [0, 1, 50, 3000])
def test_plan_places_every_piece(n):
    draw = random.Random(n)
    counts = Counter(min(2048, 1 + int(draw.expovariate(1 / 700))) for _ in range(n))
    placed, sequences = Counter(), 0
    for times, lengths in plan(dict(counts)):
        assert times > 0 and sum(lengths) <= 2048
        sequences += times
        for length in lengths:
            placed[length] += times
    assert placed == counts
    assert sequences <= 1.02 * sum(k * v for k, v in counts.items()) / 2048 + 3


def test_packed_documents_fill_sequences_without_gaps(spark):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS * 3)] + [(None, None), (1, "a")]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    assert sum(r.length for r in got) == sum(len(token_ids(t or "", path)) + 1 for _, t in rows)


def test_ids_equal_those_of_the_tokenizer_libraries():
    import sentencepiece
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    pieces = tokenizer_path("piece_bpe_32k.model")
    model, own = sentencepiece.SentencePieceProcessor(model_file=pieces), PieceEncoder(pieces)
    for text, ids in zip(ODD_TEXTS, own.encode(ODD_TEXTS)):
        assert token_ids(text, tokenizer_path("byte_bpe_50k.tiktoken")).tolist() == whole.encode(
            text, add_special_tokens=False).ids
        assert ids.tolist() == model.encode(text)


def test_a_word_is_encoded_once_whatever_stands_behind_it():
    import sentencepiece

    pieces = tokenizer_path("piece_bpe_32k.model")
    own, text = PieceEncoder(pieces), "Orbel, Orbel. Orbel\nOrbel?! (Orbel) 12Orbel \u043eOrbel"
    ids = own.encode([text])[0].tolist()
    assert ids == sentencepiece.SentencePieceProcessor(model_file=pieces).encode(text)
    assert [word for word in own._words if "Orbel" in word] == ["Orbel", "\u2581Orbel"]


def test_pieces_restore_every_text(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([None, *ODD_TEXTS])],
                                 "doc_id long, text string")
    got = {r.doc_id: r.text for r in decode_texts(encode_texts(docs)).collect()}
    assert got == {i: t or "" for i, t in enumerate([None, *ODD_TEXTS])}
