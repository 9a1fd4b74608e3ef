"""WARC archives: written as text, read in parallel and checked by their boundaries.

An archive may hold the words that start a record inside a payload.  Reading
therefore takes every such place as a candidate and computes where the record
that begins there would end.  Candidates that no chain of ends from the start
of the file reaches lie inside payloads, and are joined back to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import saved

# What every record of the versions 1.0 and 1.1 begins with.
MAGIC = "WARC/1."
_VERSION = "1\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = "\r\n\r\n"
_HEX32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of ``data`` in upper-case base32, as archives write digests."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), i, 5), 16, 32), 4, "0")
              for i in range(1, 41, 5)]
    return F.translate(F.concat(*digits), _HEX32, _BASE32)


def write_warc(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) under ``path``.

    Of the pages with equal html of at least ``least_bytes`` bytes, the one
    with the smallest page_id is a response and the others are revisits of it,
    without the payload.  A null html counts as empty and a null url as
    unknown.  Rows without a page_id are left out, and rows that share one
    count once, with the smallest html.
    """
    rows = pages.where("page_id is not null").select(
        F.col("page_id").cast("long"), F.coalesce("url", F.lit("urn:unknown")).alias("url"),
        F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", base32_sha1(F.col("html"))).withColumn(
        "size", F.octet_length("html"))
    # Digests decide, so the payloads themselves need no shuffle for repeated pages.
    repeated = saved(rows.where(F.col("size") >= least_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.max("page_id").alias("last")).where(
        "first < last").select("digest", "first"), "repeated")
    again = (F.col("first") < F.col("page_id")) & (F.col("size") >= least_bytes)
    header = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("size"), F.lit(_END))
    block = F.when(F.col("revisit"), header).otherwise(F.concat(header, F.col("html")))
    once = rows.groupBy("page_id").agg(F.count("*").alias("n")).where("n > 1")
    if not once.isEmpty():
        rows = rows.groupBy("page_id").agg(F.min(F.struct("html", "url", "digest", "size")).alias(
            "row")).select("page_id", "row.*")
    written = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                            "yyyy-MM-dd'T'HH:mm:ss'Z'")
    records = rows.join(repeated, "digest", "left").withColumn(
        "revisit", F.coalesce(again, F.lit(False))).select(F.concat(
            F.lit(MAGIC + _VERSION), F.lit("WARC-Type: "),
            F.when(F.col("revisit"), "revisit").otherwise("response"),
            F.lit("\r\nWARC-Record-ID: <urn:page:"), F.col("page_id"),
            F.lit(">\r\nWARC-Date: "), written, F.lit("\r\nWARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", " "),
            F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
            F.when(F.col("revisit"), F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"),
                                              F.col("first"), F.lit(
                                                  f">\r\nWARC-Profile: {_SAME_PAYLOAD}"))
                                              ).otherwise(""),
            F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
            F.octet_length(block), F.lit(_END), block).alias("value"))
    records.write.option("lineSep", _END).text(path)


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` to archives under ``path`` and list what reading them back gives.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to;
    a response's digest and size are those of the payload as read.
    """
    write_warc(pages, path)
    def page(record_id: str) -> Column:
        return F.substring_index(record_id, "urn:page:", -1).cast("long")

    return read_warc(pages.sparkSession, path).select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.coalesce(base32_sha1(F.col("payload")), "payload_digest").alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))


def _field(header: str | Column, name: str, pattern: str) -> Column:
    """The value of a header field, whose name may be in any case; null if it is missing."""
    return F.nullif(F.regexp_extract(header, rf"(?i)(?:^|\n){name}:[ \t]*{pattern}", 1), F.lit(""))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``, of any kind and by any writer.

    Returns record_id and refers_to (as written, without the angle brackets), url,
    record_type, payload_digest (of SHA-1 digests, without their label),
    payload_bytes (of the full payload; for revisits as their HTTP header states
    it) and payload.  The payload is what follows the HTTP header in records of
    HTTP messages, the whole block in others, and null for revisits.  What a
    record doesn't state is null.  Bytes that follow a record without being one
    are ignored, as is a record that its file cuts short.
    """
    parts = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("nth"), "value")
    inside = _inside_payloads(parts)
    joined = parts.join(inside, ["file", "block", "nth"], "left")
    whole = joined.where("owner is null").select("value")
    pieces = joined.where("owner >= 0").groupBy("file", "owner").agg(F.array_join(
        F.transform(F.array_sort(F.collect_list(F.struct("start", "value"))),
                    lambda piece: piece["value"]), MAGIC).alias("value")).select("value")
    return _parsed(whole.unionAll(pieces))


def _parsed(records: DataFrame) -> DataFrame:
    ends = F.locate(_END, F.col("value"))
    rows = records.where((ends > 0) & F.col("value").rlike(r"^[01]\r\n")).select(
        F.substring("value", F.lit(1), ends - 1).alias("header"),
        F.substring("value", ends + len(_END), F.length("value")).alias("block"))
    size = _field("header", "Content-Length", r"(\d{1,9})\b").cast("int")
    rows = rows.withColumn("size", size).where(F.octet_length("block") >= F.col("size"))
    kind = F.lower(_field("header", "WARC-Type", r"([\w-]+)"))
    body = F.substring(F.col("block").cast("binary"), F.lit(1), F.col("size")).cast("string")
    # An HTTP message without an empty line is all header.
    http = F.locate(_END, F.col("block"))
    content = F.when(http > 0, F.substring(body, http + len(_END), F.length("block"))).otherwise("")
    is_http = F.coalesce(F.lower(_field("header", "Content-Type", r"([^\s;]+)"))
                         == "application/http", F.lit(False))
    payload = F.when(kind == "revisit", None).when(is_http, content).otherwise(body)
    identifier = r"<?([^\s>]+)"
    return rows.select(
        _field("header", "WARC-Record-ID", identifier).alias("record_id"),
        _field("header", "WARC-Target-URI", r"<?([^\r\n>]*)").alias("url"),
        kind.alias("record_type"),
        _field("header", "WARC-Payload-Digest", r"sha1:(\w+)").alias("payload_digest"),
        _field("header", "WARC-Refers-To", identifier).alias("refers_to"),
        F.when(kind == "revisit", _field(F.substring_index("block", _END, 1), "Content-Length",
                                         r"(\d{1,18})\b").cast("long")).otherwise(
            F.octet_length(payload)).alias("payload_bytes"), payload.alias("payload"))


def _inside_payloads(parts: DataFrame) -> DataFrame:
    """The parts of records that are split by their own payloads.

    Returns (file, block, nth, start, owner), where ``owner`` is the offset of
    the record that a part belongs to; records in one part aren't listed.
    """
    header = F.substring_index("value", _END, 1)
    length = _field(header, "Content-Length", r"(\d{1,18})\b")
    sizes = saved(parts.select(
        "file", "block", "nth", (F.octet_length("value") + len(MAGIC)).cast("long").alias("size"),
        F.when(length.isNotNull() & (F.octet_length(header) < F.octet_length("value")),
               length.cast("long") + F.octet_length(header) + len(MAGIC) + 2 * len(_END)).alias(
            "span")), "boundaries")
    # Offsets add up within a block and then over the blocks of a file, so no
    # task needs all records of a large file.
    blocks = sizes.groupBy("file", "block").agg(F.sum("size").alias("bytes")).select(
        "file", "block", F.coalesce(F.sum("bytes").over(Window.partitionBy("file").orderBy(
            "block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    along = Window.partitionBy("file", "block").orderBy("nth")
    # The text before a file's first record is a part without the starting words.
    places = sizes.join(blocks, ["file", "block"]).withColumn("start", F.col("before") + F.sum(
        "size").over(along.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") - len(
        MAGIC)).withColumn("end", F.col("start") + F.col("span"))
    return _split_records(_reached(places))


def _reached(places: DataFrame) -> DataFrame:
    """``places`` with a flag for those that a chain of ends from offset 0 reaches.

    Neighbours where one ends as the next starts form a run, entered only at
    its head.  Pointer jumping then has to follow runs, not records: about one
    for each block of a file and two for each false start.
    """
    along = Window.partitionBy("file", "block").orderBy("nth")
    places = saved(places.where("start >= 0").withColumn("last_end", F.lag("end").over(along))
                   .withColumn("next_start", F.lead("start").over(along)), "places")
    landings = places.where("end is not null and not end <=> next_start").select(
        "file", F.col("end").alias("start"), F.lit(True).alias("landing")).distinct()
    runs = saved(places.join(landings, ["file", "start"], "left").withColumn("run", F.sum(
        F.when(F.col("landing") | ~F.col("last_end").eqNullSafe(F.col("start")), 1).otherwise(0)
    ).over(along)).select("file", "block", "nth", "start", "end", "run"), "runs")
    heads = runs.groupBy("file", "block", "run").agg(
        F.min("start").alias("start"), F.max_by("end", "start").alias("next"))
    jumps = saved(heads.select("file", "start", "next"), "jumps")
    reached, before = jumps.where("start = 0").select("file", "start"), 0
    while (now := reached.count()) > before:
        before = now
        step = jumps.join(reached, ["file", "start"]).select("file", F.col("next").alias("start"))
        reached = saved(reached.unionAll(step.join(jumps.select("file", "start"), [
            "file", "start"])).distinct(), "reached")
        after = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("after"))
        jumps = saved(jumps.join(after, ["file", "next"], "left").select(
            "file", "start", F.col("after").alias("next")), "jumps")
    good = heads.join(reached, ["file", "start"]).select("file", "block", "run",
                                                         F.lit(True).alias("reached"))
    return runs.join(good, ["file", "block", "run"], "left")


def _split_records(places: DataFrame) -> DataFrame:
    """The parts of records with false starts inside, each with its record's offset.

    Parts that follow no record at all have the offset -1.
    """
    false = places.where("reached is null").select("file").distinct()
    along = Window.partitionBy("file").orderBy("start")
    owned = places.join(false, "file", "left_semi").withColumn("owner", F.coalesce(F.last(
        F.when(F.col("reached"), F.col("start")), ignorenulls=True).over(along), F.lit(-1)))
    return saved(owned.withColumn("parts", F.count("*").over(Window.partitionBy(
        "file", "owner"))).where("parts > 1 or owner < 0").select(
        "file", "block", "nth", "start", "owner"), "split")
