"""License phrases and notices in whole texts, found by diagonal voting.

Every pair of neighbouring words in a text is joined with the pairs of all
templates.  A match at word ``i`` of the text and ``j`` of a template votes for
the diagonal ``i - j``, where that template would begin.  Diagonals a few words
apart are the same notice with words added or left out; votes are merged over
them and checked against the template's length.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Phrases count wherever their words stand consecutively.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Opening words of well-known notices; these may be slightly changed in a text.
NOTICES = {
    "this program is free software you can redistribute it and or modify it under the terms of "
    "the gnu general public license as published by the free software foundation": "gpl",
    "licensed under the apache license version 2 0 the license you may not use this file except "
    "in compliance with the license": "apache",
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
}
SLACK = 3
SHARE = 0.7
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_words(text: Column) -> Column:
    """Words of digits, letters and non-ASCII characters, with A-Z in lower case."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase,
                          string.ascii_lowercase)
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def _word_pairs(words: Column) -> Column:
    return F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
                      lambda a, b: F.xxhash64(a, b))


def _templates(spark: SparkSession) -> DataFrame:
    """A row per word pair of every template: a few hundred, whatever the corpus."""
    rows = [(i, label, text, text in PHRASES)
            for i, (text, label) in enumerate([*PHRASES.items(), *NOTICES.items()])]
    table = spark.createDataFrame(rows, "template int, label string, text string, phrase boolean")
    words = table.withColumn("words", F.split("text", " "))
    return words.select("template", "label", "phrase", (F.size("words") - 1).alias("pairs"),
                        F.posexplode(_word_pairs(F.col("words"))).alias("place", "pair")).where(
        "place < pairs")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License labels of every row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, n_base (places of phrases), first_word and
    last_word (the first and last such place, words from 0, or null),
    base_labels (of phrases), labels (of phrases and notices), both sorted and
    comma-joined, and score: the largest share of a found template that is
    there, 0 without any.  A null text counts as empty; repeated rows get equal
    results; other columns are ignored.
    """
    # A row is known by its id and its text, so copies of a row share one result.
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row"),
                        ascii_words(F.col("text")).alias("words"))
    pairs = texts.select("row", F.posexplode(_word_pairs(F.col("words"))).alias("at", "pair"))
    votes = pairs.join(F.broadcast(_templates(docs.sparkSession)), "pair").groupBy(
        "row", "template", "label", "phrase", "pairs",
        (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.expr("bit_or(shiftleft(1L, place))").alias("matched"))
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > SLACK, F.lit(True))
    whole = F.col("phrase") & (F.bit_count("matched") == F.col("pairs"))
    found = votes.withColumn("apart", apart.cast("int")).withColumn(
        "notice", F.sum("apart").over(along)).groupBy(
        "row", "label", "phrase", "pairs", "template", "notice").agg(
        F.count_if(whole).alias("places"), F.min(F.when(whole, F.col("diagonal"))).alias("first"),
        F.max(F.when(whole, F.col("diagonal"))).alias("last"),
        F.bit_count(F.expr("bit_or(matched)")).alias("votes")).withColumn(
        "share", F.col("votes") / F.col("pairs")).where(
        (F.col("phrase") & (F.col("places") > 0)) | (~F.col("phrase") & (F.col("share") >= SHARE)))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    summary = found.groupBy("row").agg(
        F.sum("places").alias("n_base"), F.min("first").alias("first_word"),
        F.max("last").alias("last_word"),
        joined(F.when(F.col("phrase"), F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"), F.max("share").alias("score"))
    return texts.select("doc_id", "row", F.size("words").cast("long").alias("n_words")).join(
        summary, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
