"""Token alignment, SimHash groups and whitening against plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tillroll.llm.byte_bpe import tokenizer_path
from tillroll.llm.simhash import block_masks, close_pairs, simhash_groups
from tillroll.llm.token_alignment import Aligner, align_tokens
from tillroll.llm.whitening import eigenvectors, whiten

WORDS = "the river Ran past an unpredictable straße 漢字 don't 1998 x1 naïve".split()

# Made-up texts with the spacing and letters that tokenizers treat specially.
ODD_TEXTS = [None, "", " ", "a", "  two   spaces ", "tab\tand\nline\r\n", "<|endoftext|> </s> <s>",
             "a ▁ mark", "漢字かな交じり文 😀😀", "\x00 nul", "zz" * 3000, "A b c", "<0x41>"]


def _texts(n: int, seed: int = 3) -> list[str]:
    draw = random.Random(seed)
    return [" ".join(draw.choices(WORDS, k=draw.randint(1, 60))) for _ in range(n)]


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in kept]
    return {chr(b): b for b in kept} | {chr(256 + i): b for i, b in enumerate(others)}


def _aligned_by_hand(texts: list[str | None]) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = _byte_letters()

    def ends(pieces: list[bytes]) -> list[int]:
        return np.cumsum(list(map(len, pieces))).tolist()

    rows = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + (text or "")).encode():
            a, b, bytes_a, bytes_b = [], [], [], []
        ends_a, ends_b = ends(bytes_a), ends(bytes_b)
        groups, at = [], 0
        for cut in sorted(set(ends_a) & set(ends_b)):
            groups.append(([i for i, e in zip(a, ends_a) if at < e <= cut],
                           [i for i, e in zip(b, ends_b) if at < e <= cut]))
            at = cut
        rows.append((len(a), len(b), groups, [(x, y) for g in groups for x in g[0] for y in g[1]]))
    counts = Counter(pair for row in rows for pair in set(row[3]))
    highest: dict[int, int] = defaultdict(int)
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    return [(n_a, n_b, len(groups), len(links), sum(counts[p] == highest[p[0]] for p in links),
             sum(counts[p] for p in links), hashlib.sha256(";".join(
                 f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups).encode()
             ).hexdigest() if groups else "") for n_a, n_b, groups, links in rows]


@pytest.mark.parametrize("frequent", [1, 40, 2**19])
def test_alignment_matches_brute_force(spark, frequent):
    texts = ODD_TEXTS + _texts(60) + ["the river", "the river"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_a string")
    got = align_tokens(docs, frequent=frequent).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == _aligned_by_hand(texts)
    assert align_tokens(docs.limit(0)).count() == 0


def test_large_groups_are_stored_by_distinct_pairs(monkeypatch):
    files = tokenizer_path("byte_bpe_50k.tiktoken"), tokenizer_path("piece_bpe_32k.model")
    texts = _texts(30) + ODD_TEXTS
    small = Aligner(*files).aligned(pa.array(range(len(texts))), texts)
    monkeypatch.setattr("tillroll.llm.token_alignment.LARGE", 1)
    large = Aligner(*files, keep=10)
    assert large.aligned(pa.array(range(len(texts))), texts).equals(small)
    assert large.aligned(pa.array(range(len(texts))), texts).equals(small)


def _simhash_by_hand(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64)
               if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(prints: dict[int, int], bits: int) -> dict[int, int]:
    found = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            low = min(found[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= bits)
            if low < found[i]:
                found[i], changed = low, True
    return found


def test_simhash_groups_match_brute_force(spark):
    texts = _texts(40, 5) + [t + " end" for t in _texts(40, 5)] + ODD_TEXTS + ["A b c", "a B\tc"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, fingerprint string")
    prints = {i: _simhash_by_hand(t) for i, t in enumerate(texts)}
    groups = _components(prints, 4)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}
    assert simhash_groups(docs.limit(0)).count() == 0
    nameless = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "a b")],
                                     "doc_id long, text string")
    assert {r.component_id for r in simhash_groups(nameless).collect()} == {3}


def test_close_fingerprints_are_all_connected_in_large_buckets(spark, monkeypatch):
    monkeypatch.setattr("tillroll.llm.simhash.TILE", 16)
    draw = random.Random(2)
    prints = {draw.getrandbits(64) for _ in range(100)}
    for _ in range(500):  # many that agree in most blocks, as copies with small edits do
        one = draw.choice(sorted(prints)[:5])
        for bit in draw.sample(range(64), draw.randint(1, 6)):
            one ^= 1 << bit
        prints.add(one)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = close_pairs(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 4 for a, b in links)
    up = {p: p for p in signed}

    def top(p: int) -> int:
        while up[p] != p:
            p = up[p]
        return p

    for a, b in links:
        up[top(a)] = top(b)
    expected = _components(dict(enumerate(prints)), 4)
    got: dict[int, set[int]] = defaultdict(set)
    for i, p in enumerate(signed):
        got[expected[i]].add(top(p))
    assert all(len(tops) == 1 for tops in got.values())
    assert len({top(p) for p in signed}) == len(got)


@pytest.mark.parametrize("n", [0, 10, 10**7, 10**10])
def test_block_masks_leave_enough_blocks_untouched(n):
    masks = [m & (2**64 - 1) for m in block_masks(n, 4)]
    draw = random.Random(n)
    for _ in range(200):
        differing = sum(1 << bit for bit in draw.sample(range(64), 4))
        assert any(not mask & differing for mask in masks)


def test_whitening_matches_a_direct_solution(spark):
    draw = np.random.default_rng(4)
    points = (draw.standard_normal((300, 20)) @ draw.standard_normal((20, 20)) / 9).astype("f4")
    rows = [(i, v.tolist(), "x") for i, v in enumerate(points)]
    rows += [(None, points[0].tolist(), "x")] * 150  # one vector holds a third of all rows
    odd = [None, [], [None] * 20, [math.nan] * 20, [math.inf] * 20, [0.5] * 3, [3e38] * 20]
    schema = "vec_id long, embedding array<float>, component string"
    vectors = spark.createDataFrame(rows + [(-1, v, "x") for v in odd], schema)
    got = whiten(vectors).toPandas()
    assert len(got) == 450 * 16 and -1 not in set(got["vec_id"])

    whole = np.floor(points.astype(float) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(whole, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    for component, part in got.dropna(subset="vec_id").groupby("component"):
        part = part.sort_values("vec_id")
        expected = (whole - sums / n) @ axes[:, component - 1] / math.sqrt(values[component - 1])
        sign = np.sign(expected @ part["whitened"])
        assert np.allclose(part["whitened"] * sign, expected, atol=1e-8)
        assert np.allclose(part["explained"], values[component - 1] / values.sum())
        assert part["deviation"].tolist() == ((n * whole - sums)**2).sum(axis=1).tolist()


def test_whitening_without_variance_gives_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], schema)).count() == 0
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    line = whiten(spark.createDataFrame([(1, [0.5, 1.0]), (2, [1.0, 1.0])], schema)).collect()
    assert [(r.component, abs(r.whitened)) for r in line] == [(1, 1.0)] * 2


@pytest.mark.parametrize("values", [[3, 3, 3, 1, 1, 0, 0], [5], [1e9, 1, 1e-9], [2] * 6,
                                    [-4, 0, 4, 4], list(range(40))])
def test_eigenvectors_of_repeated_and_spread_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))[0]
    matrix = turn @ np.diag(values) @ turn.T
    axes = eigenvectors((matrix + matrix.T) / 2, np.linalg.norm(matrix))
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-13)
    inner = axes.T @ matrix @ axes
    assert np.allclose(np.sort(np.diag(inner)), np.sort(values), atol=1e-13 * max(map(abs, values)))
    assert np.abs(inner - np.diag(np.diag(inner))).max() <= 1e-13 * max(map(abs, values))
