"""Near duplicates by SimHash: 64-bit fingerprints that differ in few bits.

Fingerprints are cut into more blocks than bits may differ, so linked ones have
some blocks in common.  They meet in the buckets of those blocks and are
compared bit by bit there.  Large buckets are dealt into tiles, and every two
tiles are compared in a place of their own.  Only links between parts that no
earlier link of the place connects go on, never all pairs of a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.components import connected_components
from tillroll.llm.storage import saved, whole_texts

WORDS = 4
BITS = 4
SEED = 42
TILE = 2048
ROWS_AT_ONCE = 20_000
_SHINGLES_AT_ONCE = 100_000


def simhash_groups(docs: DataFrame, words: int = WORDS, bits: int = BITS) -> DataFrame:
    """Which documents are linked, directly or through others, by their fingerprints.

    Two rows of ``docs`` (doc_id, text) are linked if their fingerprints differ
    in at most ``bits`` bits.  Returns doc_id, fingerprint (16 hexadecimal digits)
    and component_id, the smallest doc_id that can be reached by links.  Null
    texts and texts without words have the fingerprint zero, which is linked like
    any other.  Repeated rows are linked; a null doc_id takes part, and names a
    component only if all its doc_ids are null.  Other columns are not read.
    """
    rows = saved(fingerprints(docs, words), "fingerprints")
    distinct = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    found = connected_components(close_pairs(distinct.select("fingerprint"), bits))
    grouped = distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint",
                            "left").withColumn("component", F.coalesce("component", "fingerprint"))
    first = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(first, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id")


def fingerprints(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """(doc_id, fingerprint as a signed long) for every row of ``docs``."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "fingerprint": np.array(
                [simhash(text or "", words) for text in batch["text"]], np.uint64).view(np.int64)})

    return whole_texts(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text"
                                    ).mapInPandas(add, "doc_id long, fingerprint long")


def simhash(text: str, words: int = WORDS) -> int:
    """The bits that are set in over half of the hashes of the text's shingles.

    A-Z count as lower case, words end at ASCII white space, and repeated shingles
    count each time.  A text with fewer than ``words`` words has one shingle of
    them all, and a text without words has the fingerprint zero.
    """
    found = text.encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(words, len(found))
    set_bits, n = np.zeros(64, np.int64), len(found) - size + 1
    for at in range(0, n, _SHINGLES_AT_ONCE):
        to = min(n, at + _SHINGLES_AT_ONCE)
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(
            starts[at:to].tolist(), ends[at + size - 1:to + size - 1].tolist())], ">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(
            axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > n).tobytes(), "big")


def close_pairs(prints: DataFrame, bits: int = BITS) -> DataFrame:
    """Links (a, b) that connect all distinct ``prints`` (fingerprint) within ``bits`` bits.

    Links that would close a circle in one place are left out, so the components
    are whole while the number of links stays in proportion to the buckets' rows.
    """
    masks = block_masks(prints.count(), bits)
    listed = saved(prints.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("block"))
        for i, m in enumerate(masks)])).alias("at")).select("fingerprint", "at.*"), "blocks")
    sizes = listed.groupBy("mask", "block").agg(F.count("*").alias("n")).where("n > 1")
    tile = F.pmod(F.xxhash64("fingerprint"), "tiles")
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1),
                      lambda other: (other != tile) | (F.col("tiles") == 1))
    met = listed.join(sizes.withColumn("tiles", F.ceil(F.col("n") / TILE)), ["mask", "block"]).select(
        "fingerprint", "mask", "block", tile.alias("tile"), F.explode(others).alias("other"))
    place = F.xxhash64("mask", "block", F.least("tile", "other"), F.greatest("tile", "other"))
    met = saved(met.select("fingerprint", place.alias("place")), "places")
    tasks = -(-met.count() // ROWS_AT_ONCE) or 1
    return met.groupBy(F.pmod("place", F.lit(tasks)).alias("task")).applyInPandas(
        lambda rows: _links(rows, bits), "a long, b long")


def block_masks(n: int, bits: int) -> list[int]:
    """Bit masks (signed) such that ``n`` fingerprints within ``bits`` bits agree on one of them.

    With k more blocks than bits, linked fingerprints agree on k blocks.  More
    blocks make smaller buckets but more rows; the cheapest number is taken,
    a row costing as much as about 200 comparisons.
    """
    def cost(blocks: int) -> float:
        agreed = 64 * (blocks - bits) // blocks
        return comb(blocks, bits) * n * (200 + n / 2.0**agreed)

    blocks = min(range(bits + 1, bits + 7), key=cost)
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _links(rows: pd.DataFrame, bits: int) -> pd.DataFrame:
    """Links between the fingerprints of each place; each row is compared with all after it."""
    rows = rows.drop_duplicates(["place", "fingerprint"]).sort_values(["place", "fingerprint"])
    places, prints = rows["place"].to_numpy(), rows["fingerprint"].to_numpy()
    part = np.arange(len(rows))  # rows that links connect have one part
    at, found, apart = part.copy(), [], 1
    while len(at := at[at + apart < len(rows)]) and len(at := at[places[at] == places[at + apart]]):
        new = at[part[at] != part[at + apart]]
        new = new[np.bitwise_count((prints[new] ^ prints[new + apart]).view(np.uint64)) <= bits]
        if len(new):
            found.append(_joined(part, new, new + apart))
        apart += 1
    a, b = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
    return pd.DataFrame({"a": prints[a], "b": prints[b]})


def _joined(part: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Connect the parts of rows ``a`` with those of ``b``, and return the links that did so."""
    up: dict[int, int] = {}

    def top(one: int) -> int:
        while one in up:
            up_one = up[one]
            if up_one in up:
                up[one] = up[up_one]
            one = up_one
        return one

    used = []
    for i, (x, y) in enumerate(zip(part[a].tolist(), part[b].tolist())):
        x, y = top(x), top(y)
        if x != y:
            up[max(x, y)] = min(x, y)
            used.append(i)
    final = np.arange(len(part))
    for one in list(up):
        final[one] = top(one)
    part[:] = final[part]
    return np.array([a[used], b[used]])
