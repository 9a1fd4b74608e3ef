"""I-Match fingerprints: texts that share their telling terms share their hashes.

The lexicon holds the terms within a band of inverse document frequency: terms
rare enough to tell texts apart and common enough to matter.  A fingerprint
hashes the sorted terms that a text has from each of many random parts of the
lexicon.  Small edits leave most parts untouched, so the share of equal hashes
measures how alike two texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import saved

MOST_COMMON = 0.1
LEAST_COMMON = 0.002
PARTS = 48
SCALES = 3
# Scales and parts are written as characters from this one on.
_FIRST = 48
_BETWEEN_TERMS = r"[^\p{L}\p{N}]+"


def _terms(text: Column) -> Column:
    """Hashes of the distinct lower-case terms."""
    words = F.array_distinct(F.split(F.lower(text), _BETWEEN_TERMS))
    return F.transform(F.array_remove(words, ""), lambda word: F.xxhash64(word))


def lexicon(docs: DataFrame, least: float = LEAST_COMMON, most: float = MOST_COMMON) -> DataFrame:
    """Hashes of the terms that between ``least`` and ``most`` of all texts have.

    It has at most (mean number of distinct terms in a text) / ``least`` rows,
    however many texts there are.
    """
    n = docs.count()
    return docs.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy(
        "term").count().where(F.col("count").between(least * n, most * n)).select("term")


def add_fingerprints(rows: DataFrame, terms: DataFrame, names: dict[str, str]) -> DataFrame:
    """``rows`` with each text column of ``names`` replaced by its fingerprint.

    ``names`` maps text columns to fingerprint columns and ``terms`` is a
    lexicon.  A null text counts as empty.  Equal texts have equal
    fingerprints; a text without any lexicon term in the parts gets a hash of
    its own.
    """
    kept = [c for c in rows.columns if c not in names]
    texts = {out: F.coalesce(F.col(text), F.lit("")) for text, out in names.items()}
    drawn = saved(rows.select(
        *kept, F.monotonically_increasing_id().alias("_row"),
        *(F.struct(F.md5(text).alias("digest"), _drawn(text).alias("drawn")).alias(out)
          for out, text in texts.items())), "terms")
    # Which text a term comes from is kept beside it, so one join serves all columns.
    sides = F.concat(*(_labelled(out, F.col(out)["drawn"]["terms"]) for out in texts))
    listed = drawn.select("_row", F.explode(sides).alias("side")).select(
        "_row", "side.of", "side.term").join(F.broadcast(terms), "term").groupBy("_row").agg(
        *(F.array_sort(F.collect_set(F.when(F.col("of") == out, F.col("term")))).alias(f"_{out}")
          for out in texts))
    return drawn.join(listed, "_row", "left").select(
        *kept, *(_hashed(F.col(out)["drawn"]["scale"], F.coalesce(F.col(f"_{out}"), F.array().cast(
            "array<bigint>")), F.col(out)["digest"]).alias(out) for out in texts))


def _labelled(name: str, terms: Column) -> Column:
    return F.transform(terms, lambda term: F.struct(F.lit(name).alias("of"), term.alias("term")))


def _scale(terms: Column) -> Column:
    """Texts with more terms draw from smaller parts: about one term for each."""
    return F.greatest(F.lit(5), F.ceil(F.log2(F.greatest(F.size(terms), F.lit(1))))).cast("int")


def _part(term: Column, scale: Column) -> Column:
    """Which of the 2 ** scale random parts of the lexicon a term is in."""
    return F.pmod(term, F.call_function("shiftleft", F.lit(1).cast("long"), scale))


def _drawn(text: Column) -> Column:
    """The scale of a text and its terms in the parts that count."""
    # Arrays of one hold the terms and the scale, so that each is worked out once.
    scaled = F.transform(F.array(_terms(text)), lambda terms: F.struct(
        terms.alias("terms"), _scale(terms).alias("scale")))
    return F.transform(scaled, lambda own: F.struct(own["scale"].alias("scale"), F.filter(
        own["terms"], lambda term: _part(term, own["scale"]) < PARTS).alias("terms")))[0]


def _hashed(scale: Column, terms: Column, digest: Column) -> Column:
    """A hash for each part that has terms, at the text's own scale and the next two.

    Each next scale's parts are halves of the last one's, so texts with up to four
    times as many terms can still be compared at a scale they share.
    """
    def token(level: Column, part: Column) -> Column:
        own = F.filter(terms, lambda term: _part(term, level) == part)
        return F.when(F.size(own) > 0, F.concat(
            F.char(level + _FIRST), F.char(part + _FIRST),
            F.substring(F.lower(F.hex(F.xxhash64(own))), -5, 5)))

    def tokens(level: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda part: token(level, part))

    found = F.array_join(F.concat(*(tokens(scale + i) for i in range(SCALES))), " ")
    return F.when(found == "", digest).otherwise(found)


def likeness(a: Column, b: Column) -> Column:
    """The share of equal hashes among the parts that either text has terms in (0 to 1)."""
    def at_shared_scales(own: Column, other: Column) -> Column:
        scales = F.transform(F.split(other, " "), lambda token: F.substring(token, 1, 1))
        return F.filter(F.split(own, " "),
                        lambda token: F.array_contains(scales, F.substring(token, 1, 1)))

    def parts(tokens: Column) -> Column:
        return F.transform(tokens, lambda token: F.substring(token, 1, 2))

    left, right = at_shared_scales(a, b), at_shared_scales(b, a)
    either = F.size(F.array_union(parts(left), parts(right)))
    return F.when(a == b, 1.0).when(either == 0, 0.0).otherwise(
        F.size(F.array_intersect(left, right)) / either)
