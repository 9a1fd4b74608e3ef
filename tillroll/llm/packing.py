"""Best-fit packing of documents into token sequences of a fixed capacity.

Lengths are whole numbers up to the capacity, so the whole packing follows
from the number of pieces of each length: a table of at most ``capacity`` rows,
whatever the size of the corpus.  ``plan`` works on that table alone, by linear
grouping: large lengths are rounded up to the largest of their group, patterns
of the few rounded sizes are chosen, real lengths take the places, and small
pieces go where they fit best.  Spark then gives every piece its place.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.byte_bpe import token_ids, tokenizer_path
from tillroll.llm.storage import saved, whole_texts

CAPACITY = 2048
GROUPS = 2048
END_ID = 0


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY,
                   groups: int = GROUPS) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    A document is its token ids and then the end id 0; a null text counts as
    empty.  Only documents longer than the capacity are cut, into full pieces
    and a shorter first one.  Returns a row per piece: doc_id, piece, start,
    length, ids_crc32, sequence_id, offset.  Repeated rows and null doc_ids are
    packed like any other row; other columns are ignored.
    """
    pieces = saved(token_pieces(docs, tokenizer, capacity), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    return _place(pieces, plan(counts, capacity, groups))


def token_pieces(docs: DataFrame, tokenizer: str | None = None,
                 capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document, with the CRC-32 of each piece's ids."""
    path = tokenizer or tokenizer_path("byte_bpe_50k.tiktoken")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(token_ids(text or "", path), END_ID).astype("<u4")
                n = len(ids)
                edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                         for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return whole_texts(docs).select(F.col("doc_id").cast("long"), "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def plan(counts: dict[int, int], capacity: int = CAPACITY,
         groups: int = GROUPS) -> list[tuple[int, tuple[int, ...]]]:
    """Runs of equal sequences, as (how many, the piece lengths in each).

    ``counts`` says how many pieces have each length; every one gets a place.
    """
    small = capacity // 8
    runs = []
    sizes, stock = _grouped({n: c for n, c in counts.items() if n > small}, groups)
    while sizes:
        times, pattern = _fullest(sizes, stock, capacity)
        runs += _substituted(times, pattern, stock)
        sizes = [size for size in sizes if stock[size]]
    return _best_fit(runs, {n: c for n, c in counts.items() if n <= small}, capacity)


def _grouped(counts: dict[int, int], groups: int) -> tuple[list[int], dict[int, list]]:
    """Rounded sizes, largest first, and the real (length, count) lots of each."""
    per_group = -(-sum(counts.values()) // groups)
    stock: dict[int, list] = {}
    size, room = 0, 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not room:
                size, room = length, per_group
            taken = min(left, room)
            stock.setdefault(size, []).append([length, taken])
            left, room = left - taken, room - taken
    return sorted(stock, reverse=True), stock


def _fullest(sizes: list[int], stock: dict[int, list], capacity: int) -> tuple[int, list[int]]:
    """The fullest pattern that holds the largest size, and how often it can be used."""
    have = {size: sum(count for _, count in stock[size]) for size in sizes}
    largest = sizes[0]
    have[largest] -= 1
    gap = capacity - largest
    usable = [size for size in sizes if size <= gap and have[size]]
    sums = [1]  # bit n: the sizes so far can fill n tokens
    for size in usable:
        reach = sums[-1]
        for _ in range(min(have[size], gap // size)):
            reach |= sums[-1] | reach << size
        sums.append(reach & (1 << gap + 1) - 1)
    fill, pattern = sums[-1].bit_length() - 1, [largest]
    for size, before in zip(reversed(usable), reversed(sums[:-1])):
        while not before >> fill & 1:
            pattern.append(size)
            fill -= size
    have[largest] += 1
    return min(have[size] // pattern.count(size) for size in set(pattern)), pattern


def _substituted(times: int, pattern: list[int], stock: dict[int, list]) -> list[tuple]:
    """``times`` sequences of ``pattern`` with real lengths in place of the rounded sizes."""
    runs = []
    while times:
        uses = {size: pattern.count(size) for size in pattern}
        together = min([times, *(max(1, stock[size][0][1] // uses[size]) for size in uses)])
        lengths = []
        for size in pattern:
            need = together
            lot = stock[size][0]
            if lot[1] < need:  # only when a single sequence spans two lots
                stock[size].pop(0)
                lot = stock[size][0]
            lengths.append(lot[0])
            lot[1] -= need
            if not lot[1]:
                stock[size].pop(0)
        runs.append((together, tuple(lengths)))
        times -= together
    return runs


def _best_fit(runs: list[tuple], counts: dict[int, int], capacity: int) -> list[tuple]:
    """Put the small pieces, longest first, where the least room stays."""
    by_gap: dict[int, list] = {}
    for count, lengths in runs:
        by_gap.setdefault(capacity - sum(lengths), []).append((count, lengths))
    gaps = sorted(by_gap)

    def add(count: int, lengths: tuple[int, ...]) -> None:
        gap = capacity - sum(lengths)
        if gap not in by_gap:
            bisect.insort(gaps, gap)
            by_gap[gap] = []
        by_gap[gap].append((count, lengths))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect.bisect_left(gaps, length)
            if at == len(gaps):
                each = min(left, capacity // length)
                add(left // each, (length,) * each)
                left %= each
                continue
            gap = gaps[at]
            count, lengths = by_gap[gap].pop()
            if not by_gap[gap]:
                del by_gap[gap], gaps[at]
            each = min(gap // length, left)
            used = min(count, left // each)
            add(used, lengths + (length,) * each)
            if used < count:
                add(count - used, lengths)
            left -= used * each
    return [run for gap in gaps for run in by_gap[gap]]


def _place(pieces: DataFrame, runs: list[tuple[int, tuple[int, ...]]]) -> DataFrame:
    """Give the n-th piece of each length the n-th place for that length.

    Pieces of a length are numbered in as many shares as there are shuffle
    partitions, so a length that most documents have is still spread out.
    """
    spark = pieces.sparkSession
    places, taken, first = [], {}, 0
    for count, lengths in runs:
        offset = 0
        for length in lengths:
            rank = taken.get(length, 0)
            places.append((length, rank, rank + count, first - rank, offset))
            taken[length] = rank + count
            offset += length
        first += count
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    row = ["doc_id", "piece", "ids_crc32"]
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64(*row), F.lit(shares)))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = pieces.groupBy("length", "share").count().select(
        "length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    ranked = pieces.withColumn("nth", F.row_number().over(
        Window.partitionBy("length", "share").orderBy(*row, "start"))).join(
            starts, ["length", "share"]).withColumn("rank", F.col("before") + F.col("nth") - 1)
    # At most a few places per pattern and length: their number depends on the
    # capacity, not on the corpus.
    table = spark.createDataFrame(
        places, "length long, low long, high long, shift long, offset long")
    return ranked.join(F.broadcast(table), "length").where("rank >= low and rank < high").select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("rank") + F.col("shift")).alias("sequence_id"), "offset")
