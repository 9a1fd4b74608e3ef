"""Which tokens of two tokenizers cover the same bytes, and how usual each match is.

Texts are tokenized whole by both tokenizers.  Where tokens of both end at the
same byte and the next ones begin with a space, the text is cut into windows,
mostly of one word.  Equal windows align in the same way, so each is aligned
once and then looked up by its ids.

How many documents have a pair of ids linked is counted over the whole corpus.
The most frequent pairs, a bounded number, go to all tasks; the others, none of
which can be frequent, are joined.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.byte_bpe import byte_level_bpe, tokenizer_path
from tillroll.llm.storage import saved, whole_texts

FREQUENT = 2**19
# More ids than either tokenizer has: a pair of ids is kept as a * IDS + b.
IDS = 2**21
# Groups with more links than this are stored by distinct pairs.
LARGE = 1000
_ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "pairs array<long>, times array<long>")


def align_tokens(docs: DataFrame, byte_ranks: str | None = None, pieces: str | None = None,
                 frequent: int = FREQUENT) -> DataFrame:
    """How a byte-level BPE (A) and a SentencePiece model (B) align on each text.

    ``docs`` is (doc_id, text); ``byte_ranks`` and ``pieces`` are the tokenizers'
    files, and a space precedes each text.  Byte offsets where tokens of both end
    cut them into groups, and every A token of a group is linked with every B
    token of it.  The count of an id pair is the number of documents that have it
    linked.  Returns one row for each row of ``docs``: doc_id, n_a, n_b, n_groups,
    n_links, n_best (links whose count is the highest of their A id, ties
    included), count_sum (the counts summed over links) and groups_sha256, of
    the groups written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts have no tokens, and neither have texts that a tokenizer
    doesn't keep byte for byte; their numbers are zero and their groups_sha256 is
    empty.  Special tokens inside texts are plain text.  Repeated rows count as
    documents of their own.  Other columns are not read.
    """
    files = (byte_ranks or tokenizer_path("byte_bpe_50k.tiktoken"),
             pieces or tokenizer_path("piece_bpe_32k.model"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield aligner(*files).aligned(batch.column("doc_id"), batch.column("text").to_pylist())

    aligned = saved(whole_texts(docs).select(
        F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, _ALIGNED), "aligned")
    return _with_counts(aligned, pair_counts(aligned), frequent)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, docs, best): in how many documents each pair is, and if its A id has no better."""
    counts = saved(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(
        F.count("*").alias("docs")), "pairs").withColumn("a", F.floor(F.col("pair") / IDS))
    highest = counts.groupBy("a").agg(F.max("docs").alias("highest"))
    return counts.join(highest, "a").select(
        "pair", "docs", (F.col("docs") == F.col("highest")).alias("best"))


def _with_counts(aligned: DataFrame, counts: DataFrame, frequent: int) -> DataFrame:
    counts = saved(counts, "counts")
    top = counts.orderBy(F.desc("docs"), "pair").limit(frequent).toPandas()
    if len(top) < frequent:
        rest = counts.limit(0)
    else:
        docs, pair = (int(top[c].iloc[-1]) for c in ("docs", "pair"))
        rest = counts.where((F.col("docs") < docs) | ((F.col("docs") == docs) & (
            F.col("pair") > pair)))
    top = top.sort_values("pair")
    known = aligned.sparkSession.sparkContext.broadcast(
        (top["pair"].to_numpy(np.int64), top["docs"].to_numpy(np.int64), top["best"].to_numpy(bool)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, docs, best = known.value
        for batch in batches:
            own = batch.column("pairs").flatten().to_numpy()
            times = batch.column("times").flatten().to_numpy()
            row = np.repeat(np.arange(len(batch)), batch.column("pairs").value_lengths())
            at = np.minimum(np.searchsorted(pairs, own), max(len(pairs) - 1, 0))
            here = pairs[at] == own if len(pairs) else np.zeros(len(own), bool)
            sums = np.zeros((2, len(batch)), np.int64)
            np.add.at(sums[0], row[here], times[here] * docs[at[here]])
            np.add.at(sums[1], row[here], times[here] * best[at[here]])
            ends = np.searchsorted(row[~here], np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept),
                 pa.ListArray.from_arrays(ends, pa.array(own[~here])),
                 pa.ListArray.from_arrays(ends, pa.array(times[~here])),
                 pa.array(sums[0]), pa.array(sums[1])],
                names=[*kept, "pairs", "times", "count_sum", "n_best"])

    kept = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    found = saved(aligned.mapInArrow(look_up, _ALIGNED + ", count_sum long, n_best long").withColumn(
        "row", F.monotonically_increasing_id()), "looked_up")
    others = found.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")).join(
        rest, "pair").groupBy("row").agg(
        F.sum(F.col("times") * F.col("docs")).alias("more"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"))
    zero = F.lit(0).cast("long")
    return found.join(others, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", zero)).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", zero)).alias("count_sum"), "groups_sha256")


class Aligner:
    """Aligns the tokens of two tokenizers, remembering windows by their ids.

    Windows stay in memory until they hold ``keep`` pairs; then the store starts anew.
    """

    def __init__(self, byte_ranks: str, pieces: str, keep: int = 3_000_000):
        import sentencepiece

        self._bytes = byte_level_bpe(byte_ranks)
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=pieces)
        model = self._pieces
        n_b = model.get_piece_size()
        self._a = [self._bytes.decode_single_token_bytes(i) for i in range(self._bytes.n_vocab)]
        self._b = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                   else model.id_to_piece(i).replace("▁", " ").encode() for i in range(n_b)]
        self._sizes = [np.array(list(map(len, t)), np.int64) for t in (self._a, self._b)]
        self._spaced = [np.array([w[:1] == b" " for w in t]) for t in (self._a, self._b)]
        self._signed = [f"{i}{sign}" for sign in ",|;" for t in (self._a, self._b)
                        for i in range(len(t))]
        self._keep = keep
        self._forget()

    def _forget(self) -> None:
        self._known: dict[tuple[bytes, bytes], int] = {}
        self._texts: list[str] = []
        self._counts = array("q")  # groups, links and stored pairs of each window
        self._pairs, self._times = array("q"), array("q")

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both tokenizers, or none if one of them doesn't keep the text."""
        whole = (" " + text).encode("utf-8", "replace")
        a = self._bytes.encode_to_numpy(" " + text, allowed_special=set(), disallowed_special=())
        b = self._pieces.encode(text, num_threads=1)
        if text and b"".join(map(self._b.__getitem__, b)) == whole == b"".join(
                map(self._a.__getitem__, a.tolist())):
            return a.astype(np.int32), np.array(b, np.int32)
        return np.empty((2, 0), np.int32)

    def aligned(self, doc_ids: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
        """One row for each text, as ``align_tokens`` needs it."""
        tokens = [self.tokens(text or "") for text in texts]
        n_a, n_b = (np.array([len(t[side]) for t in tokens]) for side in (0, 1))
        numbers, first = self._windows(*(np.concatenate([t[side] for t in tokens])
                                         for side in (0, 1)))
        # Texts begin with a space, so each begins a window of its own.
        to = np.searchsorted(first, np.cumsum(n_a))
        at = np.concatenate([[0], to[:-1]])
        groups = ["".join(map(self._texts.__getitem__, numbers[i:j]))[:-1] for i, j in zip(at, to)]
        numbers = np.array(numbers, np.int64)
        row = np.repeat(np.arange(len(texts)), to - at)
        counts = np.array(self._counts, np.int64).reshape(-1, 3)
        sums = np.zeros((len(texts), 2), np.int64)
        np.add.at(sums, row, counts[numbers, :2])

        # The pairs of all windows, then summed within each text.
        n = counts[numbers, 2]
        place = _ranges((np.cumsum(counts[:, 2]) - counts[:, 2])[numbers], n)
        keys = np.repeat(row, n) * IDS**2 + np.frombuffer(self._pairs, np.int64)[place]
        order = np.argsort(keys)
        keys, times = keys[order], np.frombuffer(self._times, np.int64)[place][order]
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        pairs = keys[starts]
        offsets = np.searchsorted(pairs, np.arange(len(texts) + 1) * IDS**2).astype(np.int32)
        if len(self._pairs) > self._keep:
            self._forget()
        return pa.RecordBatch.from_arrays([
            doc_ids, pa.array(n_a), pa.array(n_b), pa.array(sums[:, 0]), pa.array(sums[:, 1]),
            pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]),
            pa.ListArray.from_arrays(offsets, pa.array(pairs % IDS**2)),
            pa.ListArray.from_arrays(offsets, pa.array(
                np.add.reduceat(times, starts) if len(starts) else times))],
            names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    def _windows(self, a: np.ndarray, b: np.ndarray) -> tuple[list[int], np.ndarray]:
        """The number of each window of two token runs over the same bytes, and its first A token."""
        if not len(a):
            return [], np.empty(0, np.int64)
        ends_a, ends_b = (np.cumsum(sizes[ids]) for sizes, ids in zip(self._sizes, (a, b)))
        after = np.zeros(ends_a[-1] + 1, np.int64)  # the B token that follows a B token's end
        after[ends_b] = np.arange(1, len(b) + 1)
        cut = np.flatnonzero(after[ends_a])
        groups = np.array([np.append(0, cut + 1), np.append(0, after[ends_a[cut]])])
        spaced = self._spaced[0][a[groups[0, :-1]]] & self._spaced[1][b[groups[1, :-1]]]
        bounds = np.append(np.flatnonzero(spaced), len(cut))

        raw_a, raw_b, known, numbers, fresh = a.tobytes(), b.tobytes(), self._known, [], []
        at_a, at_b = (4 * groups[:, bounds]).tolist()
        for i, j, k, m in zip(at_a, at_a[1:], at_b, at_b[1:]):
            key = raw_a[i:j], raw_b[k:m]
            number = known.get(key)
            if number is None:
                number = known[key] = len(known)
                fresh.append(len(numbers))
            numbers.append(number)
        if fresh:
            fresh = np.array(fresh)
            self._align(a, b, groups, bounds[fresh], bounds[fresh + 1] - bounds[fresh])
        return numbers, groups[0, bounds[:-1]]

    def _align(self, a: np.ndarray, b: np.ndarray, groups: np.ndarray, first: np.ndarray,
               n: np.ndarray) -> None:
        """Store the text and pairs of new windows, each of the ``n`` groups from ``first`` on."""
        chosen = _ranges(first, n)
        (from_a, from_b), (n_a, n_b) = groups[:, chosen], np.diff(groups)[:, chosen]

        # A group's text is its A tokens, then its B tokens, each with the sign after it.
        n_both, offset = n_a + n_b, len(self._a)
        place = _ranges(np.zeros_like(n_both), n_both)
        rest = np.repeat(n_a, n_both) - place  # above zero for A tokens
        ids = np.where(rest > 0, a[np.minimum(np.repeat(from_a, n_both) + place, len(a) - 1)],
                       b[np.maximum(np.repeat(from_b, n_both) - rest, 0)] + offset)
        last = np.cumsum(n_both) - 1
        ids[rest == 1] += len(self._signed) // 3
        ids[last] += len(self._signed) // 3 * 2
        signed = list(map(self._signed.__getitem__, ids.tolist()))
        ends = (last[np.cumsum(n) - 1] + 1).tolist()
        self._texts += ["".join(signed[i:j]) for i, j in zip([0, *ends], ends)]

        window, links = np.repeat(np.arange(len(n)), n), n_a * n_b
        large = links > LARGE
        n_small = np.where(large, 0, links)
        place = _ranges(np.zeros_like(n_small), n_small)
        x, y = np.divmod(place, np.repeat(n_b, n_small))
        pairs = [a[np.repeat(from_a, n_small) + x] * np.int64(IDS) + b[np.repeat(
            from_b, n_small) + y]]
        times, owner = [np.ones(len(place), np.int64)], [np.repeat(window, n_small)]
        for g in np.flatnonzero(large):
            x, n_x = np.unique(a[from_a[g]:from_a[g] + n_a[g]], return_counts=True)
            y, n_y = np.unique(b[from_b[g]:from_b[g] + n_b[g]], return_counts=True)
            pairs.append(np.add.outer(x * np.int64(IDS), y).ravel())
            times.append(np.outer(n_x, n_y).ravel())
            owner.append(np.full(len(pairs[-1]), window[g]))
        owner = np.concatenate(owner)
        order = np.argsort(owner, kind="stable")
        self._pairs.frombytes(np.concatenate(pairs)[order].tobytes())
        self._times.frombytes(np.concatenate(times)[order].tobytes())
        self._counts.frombytes(np.stack([n, np.add.reduceat(links, np.cumsum(n) - n), np.bincount(
            owner, minlength=len(n))], axis=1).tobytes())


def _ranges(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """``n`` whole numbers from ``first`` on for each entry, one after the other."""
    return np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())


@lru_cache(maxsize=2)
def aligner(byte_ranks: str, pieces: str) -> Aligner:
    """One aligner per process, so that tasks of a worker share its windows."""
    return Aligner(byte_ranks, pieces)
