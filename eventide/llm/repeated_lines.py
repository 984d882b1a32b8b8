"""Removal of lines that many documents share, all but those of one document.

Lines are compared by a 128-bit hash of their key (stripped, A-Z lower-cased).  Hashes
are range-partitioned and sorted by document, and one pass over the sorted rows tells
which document comes first and whether enough others follow.  A very common line is
dealt over ``LANES`` neighbouring ranges: what a range can decide by itself is decided
there, and at most ``least_docs - 1`` rows a range go on to be compared with those of the
other ranges.  Everything runs as DataFrame functions, and no text is shuffled: the
result is one keep bitmap for every document that loses lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LANES = 64


def text_lines(text: Column) -> Column:
    """The lines of a text; NULL and the empty text have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def text_version(text: Column) -> Column:
    """Tells apart different texts that share a document id."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _folded(key: Column) -> Column:
    """A-Z in lower case and nothing else; plain ASCII takes the faster function."""
    return F.when(F.octet_length(key) == F.char_length(key), F.lower(key)).otherwise(F.translate(key, UPPER, LOWER))


def long_lines(docs: DataFrame, least_length: int) -> DataFrame:
    """One row per line whose key has ``least_length`` code points: its hash and its place."""
    lines = text_lines(F.col("text"))
    rows = docs.where("doc_id is not null").select("doc_id", text_version(F.col("text")).alias("version"), F.posexplode(lines).alias("line", "key"))
    rows = rows.withColumn("key", F.btrim("key", F.lit(SPACES))).where(F.char_length("key") >= least_length)
    rows = rows.withColumn("key", _folded(F.col("key")))
    lane = F.pmod(F.xxhash64("doc_id"), F.lit(LANES)).alias("lane")
    return rows.select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), lane, "doc_id", "version", "line")


def repeated_lines(docs: DataFrame, least_length: int = 40, least_docs: int = 5) -> DataFrame:
    """(doc_id, version, lines): the sorted numbers of the lines that each text loses.

    A line is lost if its key is long enough, stands in at least ``least_docs``
    documents, and some document with a greater id has it too.
    """
    ranged = long_lines(docs, least_length).repartitionByRange("h1", "h2", "lane")
    held = ranged.groupBy("h1", "h2", "lane", "doc_id").agg(F.collect_set(F.struct("version", "line")).alias("places"))
    stream = Window.partitionBy("h1", "h2", "lane").orderBy(F.desc("doc_id"))
    ahead = F.count(F.lit(1)).over(stream.rowsBetween(0, least_docs - 1))
    held = held.withColumn("place", F.row_number().over(stream)).withColumn("seen", F.col("place") - 1 + ahead)
    # not the first document of its range, and the range alone has enough: lost whatever the other ranges hold
    lost = (F.col("place") > 1) & (F.col("seen") >= least_docs)
    held = held.withColumn("lost", lost).withColumn("apart", F.when(F.col("lost"), F.col("doc_id")))
    rest = Window.partitionBy("h1", "h2", "apart")
    held = held.withColumn("total", F.sum(F.when(F.col("place") == 1, F.col("seen"))).over(rest)).withColumn("last", F.max("doc_id").over(rest))
    gone = held.where((F.col("total") >= least_docs) & (F.col("doc_id") < F.col("last")) | F.col("lost"))
    places = gone.select("doc_id", F.explode("places").alias("at"))
    return places.groupBy("doc_id", "at.version").agg(F.array_sort(F.collect_list("at.line")).alias("lines"))


def keep_bitmap(lost: Column, n_lines: Column) -> Column:
    """The lines that stay as a run-length compressed bitmap: (start, length) of every run of kept lines."""
    ends = F.concat(F.array(F.lit(-1)), lost, F.array(n_lines))
    runs = F.transform(F.sequence(F.lit(0), F.size(lost)), lambda k: F.struct((ends[k] + 1).alias("start"), (ends[k + 1] - ends[k] - 1).alias("length")))
    return F.filter(runs, lambda run: run["length"] > 0)


def kept_text(text: Column, keep: Column) -> Column:
    """The kept lines joined by newlines."""
    return F.array_join(F.flatten(F.transform(keep, lambda run: F.slice(text_lines(text), run["start"] + 1, run["length"]))), "\n")


def with_keep_bitmaps(docs: DataFrame, least_length: int = 40, least_docs: int = 5) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped, keep) for every row; ``keep`` is NULL where every line stays.

    Rows without an id keep all lines and do not count.  A repeated row loses the
    lines that its first copy loses; different texts under one id count as one document.
    """
    rows = docs.select("doc_id", "text", text_version(F.col("text")).alias("version"))
    joined = rows.join(repeated_lines(docs, least_length, least_docs), ["doc_id", "version"], "left")
    n_lines = F.size(text_lines(F.col("text")))
    return joined.select(
        "doc_id",
        "text",
        n_lines.cast("long").alias("n_lines"),
        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("lines").isNotNull(), keep_bitmap(F.col("lines"), n_lines)).alias("keep"),
    )
