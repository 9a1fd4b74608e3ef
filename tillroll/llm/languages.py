"""Language identification that weighs a text against what its surroundings say.

The likelihood of the text's letter sequences is combined, as Bayes' rule has
it, with how often a declared language goes with each spoken one and with how
often a host's texts are in each language.  A host with few texts leans on its
address suffix, and a suffix on all texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import saved, whole_texts

BUCKETS = 1 << 14
# Neighbouring letter sequences overlap, so each says less than it would alone.
WEIGHT = 0.3
PSEUDO_TEXTS = 5.0


def _sequences(text: str) -> np.ndarray:
    """Buckets of all runs of three bytes of the lower-case text."""
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.empty(0, np.int64)
    codes = data[:-2] * 65536 + data[1:-1] * 256 + data[2:]
    return (codes * np.uint32(2654435761) >> np.uint32(18)).astype(np.int64)


def language_code(declared: str) -> Column:
    """A declared language in lower case without spaces around it; null if nothing is left."""
    return F.nullif(F.trim(F.lower(declared)), F.lit(""))


def fit_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log-likelihood of each bucket in them, from all of ``docs``.

    ``docs`` is (text, lang); rows without either are ignored, and ``EN`` is the
    same language as ``en``.  The result has a row per language and a column per
    bucket, whatever the number of texts.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                totals[lang] = totals.get(lang, 0) + np.bincount(_sequences(text),
                                                                 minlength=BUCKETS)
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": at, "n": total[at]})

    known = whole_texts(docs).select("text", language_code("lang").alias("lang")).where(
        "text is not null and lang is not null")
    rows = known.mapInPandas(count, "lang string, bucket int, n long").groupBy(
        "lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.ones((len(languages), BUCKETS))
    counts[rows["lang"].map(languages.index).astype(int), rows["bucket"]] += rows["n"]
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def identify(records: DataFrame, languages: list[str], likelihoods: np.ndarray) -> DataFrame:
    """The language of every record (text, declared, host, suffix, and any others).

    Returns the other columns, then declared, text_language (by the text
    alone), language and probability.  Null texts count as empty, and null
    evidence as a value of its own.  A text without three letters in a row has no
    text_language, and all its evidence is what surrounds it.  Without any known
    language both are null.
    """
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([WEIGHT * likelihoods[:, _sequences(t or "")].sum(axis=1)
                          for t in texts])

    others = [c for c in records.columns if c not in ("text", "declared", "host", "suffix")]
    if not languages:
        nothing = F.lit(None).cast("string")
        return records.select(*others, "declared", nothing.alias("text_language"),
                              nothing.alias("language"), F.lit(0.0).alias("probability"))
    names = F.array(*map(F.lit, languages))
    heard = F.col("_text")
    rows = saved(whole_texts(records).select(
        *others, "declared", *(F.coalesce(F.trim(F.lower(c)), F.lit("")).alias(f"_{c}")
                               for c in ("declared", "host", "suffix")),
        F.pandas_udf(score, "array<double>")("text").alias("_text")), "scored").withColumn(
        "_best", F.when(F.array_min(heard) < 0, F.array_position(heard, F.array_max(heard))))
    n = range(len(languages))

    def counts(*by: str) -> DataFrame:
        return rows.groupBy(*by).agg(F.array(*(F.count_if(F.col("_best") == i + 1) for i in n))
                                     .alias("_n_" + (by[-1] if by else "")))

    def smoothed(own: Column, wider: Column) -> Column:
        total = F.aggregate(own, F.lit(0).cast("long"), lambda a, b: a + b)
        return F.zip_with(own, wider, lambda a, b: (a + PSEUDO_TEXTS * b) / (total + PSEUDO_TEXTS))

    overall = np.array(counts().first()[0], float) + 1
    everywhere = F.array(*map(F.lit, map(float, overall / overall.sum())))
    hosts = counts("_suffix", "_host").join(counts("_suffix"), "_suffix").select(
        "_suffix", "_host", smoothed(F.col("_n__host"), smoothed(F.col("_n__suffix"), everywhere))
        .alias("_prior"))
    # How often texts in a language carry this declaration.
    declared = counts("_declared").select("_declared", F.zip_with(
        "_n__declared", F.array(*map(F.lit, map(float, overall))),
        lambda a, b: (a + 0.5) / (b + 1)).alias("_claim"))
    joined = rows.join(saved(hosts, "hosts"), ["_suffix", "_host"]).join(
        saved(declared, "declared"), "_declared")
    evidence = F.zip_with("_text", F.zip_with("_prior", "_claim", lambda a, b: F.log(a * b)),
                          lambda a, b: a + b)
    best = F.array_max("_evidence")
    return joined.withColumn("_evidence", evidence).select(
        *others, "declared", F.get(names, F.col("_best").cast("int") - 1).alias("text_language"),
        F.element_at(names, F.array_position("_evidence", best).cast("int")).alias("language"),
        (1 / F.aggregate(F.transform("_evidence", lambda e: F.exp(e - best)), F.lit(0.0),
                         lambda a, b: a + b)).alias("probability"))


def identify_all(docs: DataFrame, pages: DataFrame) -> DataFrame:
    """The language of every document and every page.

    Documents (doc_id, text, lang, source) have their source as host; pages
    (page_id, url, html) have the language of their markup, and the host and
    suffix of their address.  Returns doc_id or page_id, the other being null,
    and the columns of ``identify``.
    """
    languages, likelihoods = fit_languages(docs)
    host = F.regexp_extract("url", r"^[a-z]+://([^/:?#]+)", 1)
    visible = F.regexp_replace(
        "html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&\w+;", " ")
    return identify(_documents(docs).withColumn("page_id", F.lit(None).cast("long")).unionByName(
        pages.select(F.lit(None).cast("long").alias("doc_id"),
                     F.col("page_id").cast("long"), visible.alias("text"),
                     F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([a-z]+)", 1).alias(
                         "declared"),
                     host.alias("host"), F.substring_index(host, ".", -1).alias("suffix"))),
        languages, likelihoods)


def _documents(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), "text", F.col("lang").alias("declared"),
                       F.col("source").alias("host"), F.lit("").alias("suffix"))


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language is the one they declare, with all their columns.

    Documents without a text to tell by go as well; those that declare no
    language stay if they have one, and rows without a doc_id always stay.
    """
    found = identify(_documents(docs), *fit_languages(docs))
    other = F.col("text_language").isNull() | (F.col("language") != language_code("declared"))
    rejected = saved(found.where(F.col("doc_id").isNotNull() & other).select(
        "doc_id").distinct(), "rejected")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
