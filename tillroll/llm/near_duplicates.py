"""Documents with similar sets of word shingles, by an exact Jaccard join.

A document's tokens are bands of the smallest hashes of its shingles, so many
that linked documents share at least one.  Similar documents are put into small
groups, and a token-group matrix has the union of each group's tokens.  A
document that shares no token with a group's union is linked with none of its
members; only the other groups are opened, and their members compared with the
document by their whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.shingles import mixed, shingle_hashes
from tillroll.llm.storage import saved, whole_texts

WORDS = 5
PERCENT = 80
GROUP_SIZE = 256
QUERIES_AT_ONCE = 2000
QUERIES_A_CALL = 500
BANDS = 40
ROWS = 4
_FACTORS = np.random.default_rng(5).integers(2**62, 2**63, BANDS * ROWS, dtype=np.uint64) * \
    np.uint64(2) + np.uint64(1)


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Which documents are linked, directly or through others.

    Two rows of ``docs`` (doc_id, text) are linked if their sets of shingles of
    ``words`` words share at least ``percent`` hundredths of their union.
    Returns doc_id, n_shingles and component_id, the smallest doc_id that can be
    reached by links.  Null and empty texts have no shingles and no links; rows
    with equal sets are linked, repeated rows included.  A null doc_id takes
    part, and names a component only if all its doc_ids are null.
    """
    rows = _grouped(docs, words, percent)
    first = rows.where("n_shingles > 0").groupBy("component").agg(
        F.min("doc_id").alias("component_id"))
    return rows.join(first, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
            F.col("doc_id")).alias("component_id"))


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Every row's doc_id, text_hash, n_shingles, and component: a number for linked sets."""
    described = saved(_described(docs, words), "signatures")
    links, _ = links_between(
        described, lambda groups: _sets(docs, described, groups, words), percent)
    found = connected_components(links)
    return described.select("doc_id", "text_hash", "n_shingles", "same").join(
        found.withColumnRenamed("node", "same"), "same", "left").withColumn(
        "component", F.coalesce("component", "same"))


def signatures(shingles: np.ndarray) -> np.ndarray:
    """A token for each band of smallest hashes of a shingle set.

    Sets with a similarity of 0.8 have no token in common once in 10**9 times,
    and more similar ones more seldom still.
    """
    if not len(shingles):
        return shingles
    smallest = np.array([(shingles * factor).min() for factor in _FACTORS])
    bands = mixed(smallest).reshape(BANDS, ROWS) * _FACTORS[:ROWS]
    return np.unique(mixed(bands.sum(axis=1) + np.arange(BANDS, dtype=np.uint64)))


def _described(docs: DataFrame, words: int) -> DataFrame:
    """Each row's set size and set hash; signatures once per distinct set and task."""
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            rows = []
            for doc_id, text, text_hash in zip(batch["doc_id"], batch["text"], batch["text_hash"]):
                shingles = np.unique(shingle_hashes(text or "", words))
                same = int(mixed(mixed(shingles).sum(keepdims=True)).view(np.int64)[0])
                fresh = len(shingles) and same not in seen
                seen.add(same)
                rows.append((doc_id, text_hash, len(shingles), same,
                             signatures(shingles).view(np.int64) if fresh else None))
            yield pd.DataFrame(rows, columns=["doc_id", "text_hash", "n_shingles", "same",
                                              "signatures"]).astype({"doc_id": "Int64"})

    return whole_texts(docs).select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")).mapInPandas(
        describe,
        "doc_id long, text_hash long, n_shingles long, same long, signatures array<long>")


def links_between(described: DataFrame, sets_of: Callable[[DataFrame], DataFrame],
                  percent: int) -> tuple[DataFrame, DataFrame]:
    """Enough links (a, b) between distinct sets to connect all that are linked, and the sets.

    ``described`` is (same, signatures), and ``sets_of`` returns (same, shingles)
    for the sets of a table.  If it also returns ``first``, where a set stands
    first, the links of each set include one with the linked set that stands
    before all others.
    """
    listed = described.select("same", F.explode("signatures").alias("token"))
    shared = listed.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    tokens = saved(listed.join(shared, "token").distinct(), "tokens")

    # Similar documents tend to have the same most frequent token, so that the
    # relatives of a document are in few groups.
    near = tokens.groupBy("same").agg(F.max(F.struct("n", "token"))["token"].alias("near"))
    sizes = near.groupBy("near").agg(F.ceil(F.count("*") / GROUP_SIZE).alias("blocks"))
    groups = saved(near.join(sizes, "near").select("same", F.xxhash64(
        "near", F.pmod(F.xxhash64("same"), "blocks")).alias("group")), "groups")

    owned = tokens.join(groups, "same")
    matrix = owned.select("token", "group").distinct()
    queries = owned.withColumnRenamed("group", "own").join(matrix, "token").where(
        "own <= group").select("same", "group").distinct()
    # Members ask their own group too, so one query alone is a set without others.
    blocks = queries.groupBy("group").agg(F.count("*").alias("n")).where("n > 1").select(
        "group", F.ceil(F.col("n") / QUERIES_AT_ONCE).alias("blocks"))
    queries = saved(queries.join(blocks, "group").withColumn(
        "block", F.pmod(F.xxhash64("same"), "blocks")), "queries")
    opened = queries.select("group", "block").distinct()

    sets = saved(sets_of(queries.select("same").distinct()), "sets")
    first = [c for c in sets.columns if c == "first"]
    member_first = [F.col(c).alias("member_first") for c in first]
    members = sets.join(groups, "same").join(opened, "group").select(
        F.col("group").alias("of"), F.col("block").alias("part"), F.col("same").alias("member"),
        F.col("shingles").alias("set"), *member_first)
    asked = sets.join(queries, "same").select("group", "block", "same", "shingles", *first)
    # Most groups are small, and a call for each would take longer than comparing its sets.
    calls = queries.count() // QUERIES_A_CALL + 1
    return asked.groupBy(F.pmod(F.xxhash64("group", "block"), F.lit(calls))).cogroup(
        members.groupBy(F.pmod(F.xxhash64("of", "part"), F.lit(calls)))).applyInPandas(
        lambda a, b: _compare(a, b, percent), "a long, b long"), sets


def _sets(docs: DataFrame, described: DataFrame, groups: DataFrame, words: int) -> DataFrame:
    """The shingles of one document for each set that is in a group."""
    ids = described.where("signatures is not null").join(groups, "same", "left_semi").groupBy(
        "same").agg(F.min(F.coalesce("doc_id", F.lit(-2**63))).alias("id")).select("id").distinct()

    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [np.unique(shingle_hashes(text or "", words)) for text in batch["text"]]
            yield pd.DataFrame({
                "same": [int(mixed(mixed(s).sum(keepdims=True)).view(np.int64)[0]) for s in sets],
                "shingles": [s.view(np.int64) for s in sets]})

    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("id"),
                       "text").join(ids, "id", "left_semi").select("text").mapInPandas(
        shingle, "same long, shingles array<long>")


def _compare(queries: pd.DataFrame, members: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between the queries and the members of each group."""
    links: list[tuple[int, int]] = []
    asked = [queries[c].to_numpy() for c in ("same", "shingles", "first") if c in queries]
    owned = [members[c].to_numpy() for c in ("member", "set", "member_first") if c in members]
    inside = members.groupby(["of", "part"]).indices
    for group, rows in queries.groupby(["group", "block"]).indices.items():
        if group in inside:
            links += _links([c[rows] for c in asked], [c[inside[group]] for c in owned], percent)
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _links(queries: list[np.ndarray], members: list[np.ndarray],
           percent: int) -> list[tuple[int, int]]:
    """Links between queries and members (id, set), without those that close a circle.

    If it is given where they stand first, the link of each with the first of its partners stays.
    """
    links: list[tuple[int, int]] = []
    ids, sets = members[:2]
    firsts = members[2] if len(members) > 2 else None
    sizes = np.array([len(s) for s in sets])
    union = np.concatenate(sets)
    order = np.argsort(union, kind="stable")
    union, owner = union[order], np.repeat(np.arange(len(ids)), sizes)[order]
    starts = np.flatnonzero(np.r_[True, union[1:] != union[:-1]])
    distinct, times = union[starts], np.diff(np.r_[starts, len(union)])
    before = np.full(len(ids), np.iinfo(np.int64).max)
    partner = ids.copy()
    root: dict[int, int] = {}

    def top(node: int) -> int:
        while (up := root.get(node, node)) != node:
            root[node] = root.get(up, up)
            node = up
        return node

    for same, shingles, first in zip(*queries[:2], queries[-1]):
        at = np.minimum(np.searchsorted(distinct, shingles), len(distinct) - 1)
        at = at[distinct[at] == shingles]
        counts = times[at]
        places = np.repeat(starts[at] + counts - np.cumsum(counts), counts) + np.arange(
            counts.sum())
        common = np.bincount(owner[places], minlength=len(ids))
        linked = 100 * common >= percent * (len(shingles) + sizes - common)
        for other in ids[linked]:
            a, b = top(same), top(other)
            if a != b:
                root[a] = b
                links.append((same, other))
        if firsts is not None and (linked := linked & (ids != same)).any():
            links.append((same, ids[linked][firsts[linked].argmin()]))
            earlier = linked & (first < before)
            before[earlier], partner[earlier] = first, same
    return links + [(a, b) for a, b in zip(ids, partner) if a != b]


def keep_one_of_each(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row for each group of near duplicates, with all its columns.

    The row with the smallest doc_id stays.  Rows that share a doc_id are judged
    each by its own text.  Rows without a doc_id stay, as do all texts without words.
    """
    own = ["doc_id", "text_hash"]
    rows = saved(_grouped(docs, words, percent).where(
        "n_shingles > 0 and doc_id is not null").select(*own, "component"), "grouped")
    kept = rows.groupBy("component").agg(F.min(F.struct(*own)).alias("kept"))
    dropped = saved(rows.join(kept, "component").where(F.struct(*own) != F.col("kept")).select(
        *own).distinct(), "dropped")
    repeated = saved(rows.groupBy(*own).count().where("count > 1").join(
        dropped, own, "left_anti").select(*own), "repeated")

    # The names can't clash with columns of ``docs``.
    doc_id, text_hash = F.col("doc_id").cast("long"), F.xxhash64("text")
    marked = docs.select(F.struct(*docs.columns).alias("row"), doc_id.alias("doc_id"),
                         text_hash.alias("text_hash")).join(dropped, own, "left_anti")
    if repeated.isEmpty():
        return marked.select("row.*")
    nth = F.row_number().over(Window.partitionBy(*own).orderBy("doc_id"))
    one = marked.join(repeated, own, "left_semi").withColumn("nth", nth).where("nth = 1")
    return marked.join(repeated, own, "left_anti").select("row.*").unionAll(one.select("row.*"))
