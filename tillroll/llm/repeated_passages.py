"""Passages that stand in more than one document, wherever they begin.

Every stretch of words keeps the smallest of its shingle hashes, as MinHash
does for a whole text.  A passage has several such stretches, each a band of
its own, so documents that share it collide on one of them even if some words
differ or it stands in the middle of other text.  Colliding stretches are laid
side by side and compared word by word.

Verbatim passages don't depend on which two documents are laid side by side:
where all stretches are known from other documents, every run of words of the
least length is looked up in all of them.

Paragraphs with added, missing or other words are found by banded MinHash, and
those that collide are compared by their whole sets of shingles.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.near_duplicates import links_between
from tillroll.llm.shingles import (joint_hashes, mixed, run_hashes, shingle_hashes,
                                   word_hashes)
from tillroll.llm.storage import saved, whole_texts

LEAST_WORDS = 50
SHINGLE = 5
STRETCH = 24
SIMILAR = 0.8
REGIONS = 200
CHUNK = 32
BANDS = 24
ROWS = 3
_FACTORS = np.random.default_rng(7).integers(2**62, 2**63, BANDS * ROWS, dtype=np.uint64) * \
    np.uint64(2) + np.uint64(1)
_WORD = re.compile(r"[^\t-\r ]+")


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The passages of at least ``least_words`` words that an earlier document has too.

    ``docs`` is (doc_id, text); earlier means a smaller doc_id, so one copy of
every passage is never listed.  All verbatim passages are found, and so are
    paragraphs if the Jaccard similarity of their 5-word shingles is 0.8 or more
    (one in 10**7 is missed at 0.8, fewer above).  Passages across paragraphs may
    have some words replaced, but an added or missing word ends them.  Returns
    doc_id, start_word, n_words, source_id (an earlier document with the
    passage, or with the longest part of it) and cluster_id (the smallest doc_id among all documents linked by
    passages).  Rows with a null text or doc_id have no passages; rows that
    share a doc_id aren't compared with each other.
    """
    rows = whole_texts(docs).where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text")
    stretches = saved(rows.mapInPandas(_smallest_hashes, "doc_id long, hash long, at int"),
                      "stretches")
    first = stretches.groupBy("hash").agg(
        F.min(F.struct("doc_id", "at")).alias("first"), F.max("doc_id").alias("last")).where(
        "first.doc_id < last").select("hash", F.col("first.doc_id").alias("source_id"),
                                      F.col("first.at").alias("source_at"))
    shared = saved(stretches.join(first, "hash"), "shared")
    beside = saved(shared.where("doc_id > source_id").groupBy(
        "doc_id", "source_id", (F.col("at") - F.col("source_at")).alias("shift")).agg(
        (F.min("at") - STRETCH).alias("low"), (F.max("at") + SHINGLE + STRETCH).alias("high")),
        "beside")
    here = _words_between(rows, beside.withColumn("of", F.col("doc_id")), 0)
    there = _words_between(rows, beside.withColumn("of", F.col("source_id")), 1)
    pair = ["doc_id", "source_id", "shift"]
    # One after the other, so that the disk holds the shuffles of one step at a time.
    same = saved(here.join(there, pair).mapInPandas(
        lambda batches: _compare(batches, least_words),
        "doc_id long, source_id long, start_word int, end_word int"), "same").unionByName(
        saved(_verbatim(rows, shared, least_words), "verbatim"))
    paragraphs, links = _similar_paragraphs(rows, least_words)
    same = same.unionByName(paragraphs)
    clusters = connected_components(same.select(
        F.col("doc_id").alias("a"), F.col("source_id").alias("b")).unionByName(links))
    # A document has at most a few passages for each of its own stretches.
    merged = same.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct(
        "start_word", "end_word", "source_id"))).alias("spans")).select(
        "doc_id", F.explode(_merged("spans")).alias("span"))
    return merged.join(clusters.withColumnRenamed("node", "doc_id"), "doc_id").select(
        "doc_id", "span.start_word", (F.col("span.end_word") - F.col("span.start_word")).alias(
            "n_words"), "span.source_id", F.col("component").alias("cluster_id"))


def _merged(spans: str):
    """Sorted spans with those that overlap or touch made one."""
    @F.pandas_udf("array<struct<start_word:int,end_word:int,source_id:long>>")
    def merge(lists: pd.Series) -> pd.Series:
        out = []
        for rows in lists:
            kept: list[dict] = []
            longest = 0
            for row in rows:
                length = row["end_word"] - row["start_word"]
                if kept and row["start_word"] <= kept[-1]["end_word"]:
                    kept[-1]["end_word"] = max(kept[-1]["end_word"], row["end_word"])
                    if length > longest:
                        kept[-1]["source_id"], longest = row["source_id"], length
                else:
                    kept.append(dict(row))
                    longest = length
            out.append(kept)
        return pd.Series(out)

    return merge(spans)


def _distinct(ordered: np.ndarray) -> np.ndarray:
    """The values of an ascending array, each once."""
    new = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    return ordered[new]


def _smallest(shingles: np.ndarray) -> np.ndarray:
    """The place of the first smallest hash in every stretch of STRETCH shingles."""
    at, width = np.arange(len(shingles)), 1
    while width < STRETCH:
        step = min(width, STRETCH - width)
        left, right = at[:-step], at[step:]
        at = np.where(shingles[right] < shingles[left], right, left)
        width += step
    return at


def _smallest_hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Where the smallest shingle hash of each stretch of STRETCH shingles is."""
    for batch in batches:
        ids, hashes, places = [], [], []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            shingles = shingle_hashes(text, SHINGLE)
            if len(shingles) < STRETCH:
                continue
            at = _distinct(_smallest(shingles))
            # In a run of one repeated word the same hash would be listed at every place.
            new = np.r_[True, (shingles[at[1:]] != shingles[at[:-1]]) | (np.diff(at) >= STRETCH)]
            at = at[new]
            ids.append(np.full(len(at), doc_id))
            hashes.append(shingles[at].view(np.int64))
            places.append(at.astype(np.int32))
        if ids:
            yield pd.DataFrame({"doc_id": np.concatenate(ids), "hash": np.concatenate(hashes),
                                "at": np.concatenate(places)})


def _verbatim(rows: DataFrame, shared: DataFrame, least_words: int) -> DataFrame:
    """Where documents have the same ``least_words`` words or more as an earlier one.

    ``shared`` has the stretch hashes (doc_id, hash) that other documents have
    too.  A run of words with any other stretch stands in one document only.
    Runs that follow each other are kept in chunks that end where the text says
    so, so copies have the same chunks, and the runs of each are looked up once.
    """
    stretches = max(0, least_words - SHINGLE - STRETCH + 2)

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc_id, text, known in zip(batch["doc_id"], batch["text"], batch["known"]):
                words = word_hashes(text)
                shingles = run_hashes(words, SHINGLE)
                if len(shingles) < max(STRETCH, least_words - SHINGLE + 1):
                    continue
                smallest = _smallest(shingles)
                places = _distinct(smallest)
                is_known = np.isin(shingles[places].view(np.int64), known)
                count = np.cumsum(np.r_[0, is_known[np.searchsorted(places, smallest)]])
                at = np.flatnonzero(count[stretches:] - count[:len(count) - stretches] == stretches)
                at = at[at <= len(words) - least_words]
                if not len(at):
                    continue
                runs = run_hashes(words, least_words)[at]
                starts = np.flatnonzero(np.r_[
                    True, (np.diff(at) > 1) | (runs[1:] % np.uint64(CHUNK) == 0)])
                ends = np.r_[starts[1:], len(at)]
                found += zip([doc_id] * len(starts), joint_hashes(runs, starts, ends).view(np.int64),
                             at[starts], np.split(runs.view(np.int64), starts[1:]))
            if found:
                yield pd.DataFrame(found, columns=["doc_id", "chunk", "at", "runs"])

    def spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc_id, source_id, places in zip(*(batch[c] for c in batch)):
                # Runs that begin at one word after another are one passage.
                ends = np.flatnonzero(np.r_[np.diff(places) > 1, True])
                found += [(doc_id, source_id, places[i], places[j] + least_words)
                          for i, j in zip(np.r_[0, ends[:-1] + 1], ends)]
            yield pd.DataFrame(found, columns=["doc_id", "source_id", "start_word", "end_word"])

    known = shared.groupBy("doc_id").agg(F.collect_set("hash").alias("known"))
    found = saved(rows.join(known, "doc_id").select("doc_id", "text", "known").mapInPandas(
        chunks, "doc_id long, chunk long, at int, runs array<long>"), "chunks")
    runs = saved(found.groupBy("chunk").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
        F.first("runs").alias("runs")), "runs").select(
        "chunk", "first", "last", F.posexplode("runs").alias("nth", "hash"))
    # Stored, so that Spark can split the join where one run stands in very many chunks.
    earliest = saved(runs.groupBy("hash").agg(
        F.min("first").alias("source_id"), F.max("last").alias("last")).where(
        "source_id < last").select("hash", "source_id"), "earliest")
    sources = saved(runs.select("chunk", "nth", "hash").join(earliest, "hash").groupBy(
        "chunk", "source_id").agg(F.collect_list("nth").alias("places")), "sources")
    return found.select("doc_id", "chunk", "at").join(sources, "chunk").where(
        "doc_id > source_id").groupBy("doc_id", "source_id").agg(F.array_sort(F.flatten(
            F.collect_set(F.transform("places", lambda nth: nth + F.col("at"))))).alias(
            "places")).mapInPandas(
        spans, "doc_id long, source_id long, start_word int, end_word int")


def _similar_paragraphs(rows: DataFrame, least_words: int) -> tuple[DataFrame, DataFrame]:
    """Paragraphs that are like one of an earlier document, and links (a, b) of documents.

    The links connect all documents that have similar paragraphs.  Words at either
    end of a paragraph that the earlier one lacks are left out, unless less than
    ``least_words`` would remain.
    """
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(doc_id, *paragraph) for doc_id, text in zip(batch["doc_id"], batch["text"])
                     for paragraph in _paragraphs(text, least_words)]
            if found:
                out = pd.DataFrame(found, columns=["doc_id", "start_word", "end_word", "same",
                                                   "signatures"])
                out["signatures"] = list(_signatures(out["signatures"].to_list()).view(np.int64))
                yield out

    def sets_of(groups: DataFrame) -> DataFrame:
        wanted = sets.join(groups, "same", "left_semi").groupBy("first").agg(
            F.collect_set("same").alias("wanted"))
        return rows.withColumnRenamed("doc_id", "first").join(wanted, "first").select(
            "first", "text", "wanted").mapInPandas(
            shingle, "same long, first long, shingles array<long>, ordered array<int>")

    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for first, text, wanted in zip(batch["first"], batch["text"], batch["wanted"]):
                own = {row[2]: row for row in _paragraphs(text, least_words)}
                ordered = shingle_hashes(text, SHINGLE).astype(np.uint32).view(np.int32)
                for start, end, same, shingles in (own[s] for s in wanted if s in own):
                    found.append((same, first, shingles.view(np.int64),
                                  ordered[start:end - SHINGLE + 1]))
            yield pd.DataFrame(found, columns=["same", "first", "shingles", "ordered"])

    def trim(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                common = np.flatnonzero(np.isin(row.ordered, row.other))
                lead, tail = common[0], len(row.ordered) - 1 - common[-1]
                if len(row.ordered) + SHINGLE - 1 - lead - tail < least_words:
                    lead = tail = 0
                found.append((row.same, row.source_id, lead, tail))
            yield pd.DataFrame(found, columns=["same", "source_id", "lead", "tail"])

    paragraphs = saved(rows.mapInPandas(
        describe, "doc_id long, start_word int, end_word int, same long, signatures array<long>"),
        "paragraphs")
    sets = saved(paragraphs.groupBy("same").agg(
        F.min("doc_id").alias("first"), F.first("signatures").alias("signatures")), "distinct")
    links, compared = links_between(sets, sets_of, round(100 * SIMILAR))
    links = saved(links, "similar")
    firsts = sets.select("same", "first")
    ends = saved(links.join(firsts.toDF("a", "a_first"), "a").join(
        firsts.toDF("b", "b_first"), "b"), "ends")
    earliest = ends.select(F.col("a").alias("same"), F.struct(
        F.col("b_first").alias("source_id"), F.col("b").alias("partner")).alias("source")).unionAll(
        ends.select("b", F.struct("a_first", "a"))).groupBy("same").agg(
        F.min("source").alias("source")).select("same", "source.*")
    likes = earliest.join(compared.select("same", "ordered"), "same").join(
        compared.select(F.col("same").alias("partner"), F.col("ordered").alias("other")),
        "partner").select("same", "source_id", "ordered", "other").mapInPandas(
        trim, "same long, source_id long, lead int, tail int")
    repeated = paragraphs.join(likes, "same").where("source_id < doc_id").select(
        "doc_id", "source_id", (F.col("start_word") + F.col("lead")).alias("start_word"),
        (F.col("end_word") - F.col("tail")).alias("end_word"))
    copies = paragraphs.join(firsts, "same").where("first < doc_id").select(
        "doc_id", F.col("first").alias("source_id"), "start_word", "end_word")
    repeated = saved(repeated.unionByName(copies), "repeated")
    return repeated, ends.select(
        F.col("a_first").alias("a"), F.col("b_first").alias("b"))


def _paragraphs(text: str, least_words: int) -> list[tuple[int, int, int, np.ndarray]]:
    """First word, end, set hash and shingle set of each paragraph of ``least_words`` or more.

    A line is a paragraph.  Shorter lines are one together up to a blank line.
    """
    places, start, at, short = [], 0, 0, True
    for line in [*text.encode("utf-8", "surrogatepass").split(b"\n"), b""]:
        n = len(line.split())
        if n >= least_words:
            places.append((at, at + n))
            short = False
        elif not n:
            if short and at - start >= least_words:
                places.append((start, at))
            start, short = at, True
        at += n
    if not places:
        return []
    shingles = shingle_hashes(text, SHINGLE)
    sets = [_distinct(np.sort(shingles[start:max(start, end - SHINGLE) + 1]))
            for start, end in places]
    sums = np.add.reduceat(mixed(np.concatenate(sets)), np.cumsum([0, *map(len, sets[:-1])]))
    return [(*place, same, own) for place, same, own in zip(
        places, mixed(sums).view(np.int64).tolist(), sets)]


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of BANDS tokens for each set, from its smallest hashes."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    hashes = np.concatenate(sets)
    smallest = np.array([np.minimum.reduceat(hashes * factor, starts) for factor in _FACTORS])
    bands = mixed(smallest).reshape(BANDS, ROWS, -1) * _FACTORS[:ROWS, None]
    return np.ascontiguousarray(
        mixed(bands.sum(axis=1) + np.arange(BANDS, dtype=np.uint64)[:, None]).T)


def _words_between(rows: DataFrame, beside: DataFrame, side: int) -> DataFrame:
    """Hashes of the words of document ``of`` that lie beside the other document's.

    A text travels once for each REGIONS places asked of it, not once for each.
    """
    name = "there" if side else "here"

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["doc_id", "source_id", "shift", f"{name}_at", name]
        found: list[tuple] = []
        for batch in batches:
            for text, regions in zip(batch["text"], batch["regions"]):
                words = word_hashes(text).astype(np.uint32).view(np.int32)
                for region in regions:
                    moved = region["shift"] * side
                    start = max(0, region["low"] - moved)
                    found.append((region["doc_id"], region["source_id"], region["shift"], start,
                                  words[start:max(0, region["high"] - moved)]))
                if len(found) >= REGIONS:
                    yield pd.DataFrame(found, columns=columns)
                    found = []
        if found:
            yield pd.DataFrame(found, columns=columns)

    parts = beside.groupBy("of").agg(F.ceil(F.count("*") / REGIONS).alias("parts"))
    asked = beside.join(parts, "of").groupBy("of", F.pmod(
        F.xxhash64("doc_id", "source_id", "shift"), "parts").alias("part")).agg(F.collect_list(
            F.struct("doc_id", "source_id", "shift", "low", "high")).alias("regions"))
    return asked.join(rows.withColumnRenamed("doc_id", "of"), "of").select(
        "text", "regions").mapInPandas(
        cut, f"doc_id long, source_id long, shift int, {name}_at int, {name} array<int>")


def _compare(batches: Iterator[pd.DataFrame], least_words: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for row in batch.itertuples(index=False):
            # Word i of one document stands beside word i - shift of the other.
            start = max(row.here_at, row.there_at + row.shift)
            a, b = row.here[start - row.here_at:], row.there[start - row.shift - row.there_at:]
            n = min(len(a), len(b))
            found += [(row.doc_id, row.source_id, start + i, start + j)
                      for i, j in _alike(a[:n], b[:n], least_words)]
        yield pd.DataFrame(found, columns=["doc_id", "source_id", "start_word", "end_word"])


def _alike(a: np.ndarray, b: np.ndarray, least_words: int) -> list[tuple[int, int]]:
    """Where two rows of words are alike for ``least_words`` words or more."""
    edges = np.flatnonzero(np.diff(np.r_[False, a == b, False]))
    runs = [(i, j) for i, j in zip(edges[::2], edges[1::2]) if j - i >= SHINGLE]
    spans: list[tuple[int, int]] = []
    shingles: list[list[bytes]] = []
    sets: list[set[bytes]] = []
    done = 0
    for i, j in runs:
        if spans and i - spans[-1][1] <= 2:
            # The sets of a passage grow with it, so each word is added once.
            shingles = shingles or [_shingles(a), _shingles(b)]
            for own, listed in zip(sets, shingles):
                own.update(listed[done:j - SHINGLE + 1])
                sets[2].update(listed[done:j - SHINGLE + 1])
            done = j - SHINGLE + 1
            if (len(sets[0]) + len(sets[1]) - len(sets[2])) / len(sets[2]) >= SIMILAR:
                spans[-1] = (spans[-1][0], j)
                continue
        spans.append((i, j))
        sets, done = [set(), set(), set()], i
    return [(i, j) for i, j in spans if j - i >= least_words]


def _shingles(words: np.ndarray) -> list[bytes]:
    """The bytes of every run of SHINGLE words."""
    size, data = SHINGLE * words.itemsize, words.tobytes()
    return [data[at:at + size] for at in range(0, len(data) - size + 1, words.itemsize)]


def without_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without the passages that an earlier document has, with all its columns.

    ``n_chars``, if there is such a column, is counted anew.  Documents of which
    nothing is left go; all others keep the rest of their text as it is.
    """
    spans = repeated_passages(docs, least_words).groupBy("doc_id").agg(
        F.collect_list(F.struct("start_word", "n_words")).alias("_spans"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, lists: pd.Series) -> pd.Series:
        return pd.Series([_without(text, rows) for text, rows in zip(texts, lists)])

    spans = saved(spans, "spans")
    joined = docs.join(spans, "doc_id", "left").withColumn(
        "_rest", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(
            cut("text", "_spans"))).where("_spans is null or trim(_rest) <> ''")
    changed = {"text": F.col("_rest"), "n_chars": F.when(
        F.col("_spans").isNull(), F.col("n_chars")).otherwise(
        F.length("_rest").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns
        else None}
    return joined.select(*(changed[c].alias(c) if c in changed else F.col(c)
                           for c in docs.columns))


def _without(text: str | None, spans) -> str | None:
    if text is None or spans is None or not len(spans):
        return text
    places = [(m.start(), m.end()) for m in _WORD.finditer(text)]
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: s["start_word"]):
        end = span["start_word"] + span["n_words"]
        parts.append(text[at:places[span["start_word"]][0]])
        at = places[end][0] if end < len(places) else len(text)
    return "".join([*parts, text[at:]])
