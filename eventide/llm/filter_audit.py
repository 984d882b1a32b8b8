"""What each of several quality filters removes, in every order in which they can be applied.

With five filters a document's outcome under all 32 subsets of them fits one 32-bit
word: bit s is set if the document survives the filters of subset s.  Adding up
these words bit by bit gives the survivors of every subset, and every figure of the
audit is a difference of such counts.  Tasks return one row of counts per batch and
part, so the work after the scan does not grow with the number of orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
# bit s of SURVIVES[f]: a document that fails the filters f survives the subset s
SURVIVES = np.array([sum(1 << s for s in range(SUBSETS) if not s & f) for f in range(SUBSETS)], dtype=np.uint32)
GROUPS = ("all", "good", "toxic")
REPORT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def positional_popcounts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set, by carry-save addition.

    Three words of one weight become a sum word of that weight and a carry word of
    twice the weight, until at most two words of each weight are left to count.
    """
    counts, weight, bits = np.zeros(32, dtype=np.int64), 1, np.arange(32, dtype=np.uint32)
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third : 2 * third], words[2 * third : 3 * third]
            half = a ^ b
            carries.append(a & b | half & c)
            words = np.concatenate([half ^ c, words[3 * third :]])
        counts += weight * (words[:, None] >> bits & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def text_failures(docs: DataFrame) -> DataFrame:
    """(doc_id, part, digest, fails): bit k of ``fails`` is set if the text fails filter k of A to D.

    A: under 200 words.  B: fewer than half of the words are distinct.  C: over 3 % of
    the characters are A-Z.  D: holds one of ``#$%&*|``.  ``part`` is the language, NULL
    read as empty, and a NULL text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"))
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    rows = rows.select("*", F.sha2("text", 256).alias("digest"), words.alias("words"))
    upper = F.char_length("text") - F.char_length(F.regexp_replace("text", "[A-Z]+", ""))
    failures = [
        F.size("words") < 200,
        100 * F.size(F.array_distinct("words")) < 50 * F.size("words"),
        100 * upper > 3 * F.char_length("text"),
        F.col("text").rlike("[#$%&*|]"),
    ]
    return rows.select("doc_id", "part", "digest", _bits(failures).alias("fails"))


def _bits(conditions: list[Column], first: int = 0) -> Column:
    return sum((c.cast("int") * (1 << first + k) for k, c in enumerate(conditions)), F.lit(0))


def filter_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, fails, good, toxic) of every document, with filter E: a smaller id has the same text.

    First copies are joined by id and digest, so a text with any number of copies
    spreads over all tasks.  Of rows that repeat an id all count, and none is a copy of
    another; a row without an id is a copy of any row that has one.  A document is good
    (toxic) if one of its labels says so.
    """
    rows = text_failures(docs)
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first_id")).withColumnRenamed("digest", "first_digest")
    same = rows["doc_id"].eqNullSafe(first["first_id"]) & (rows["digest"] == first["first_digest"])
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("labelled"))
    known = known.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    joined = rows.join(first, same, "left").join(known, F.col("doc_id") == F.col("labelled"), "left")
    fails = F.col("fails") + _bits([F.col("first_digest").isNull()], 4)
    flag = lambda name: F.coalesce(name, F.lit(False)).alias(name)
    return joined.select("part", fails.alias("fails"), flag("good"), flag("toxic"))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = batch.column(0).dictionary_encode()
        code, words = parts.indices.to_numpy(), SURVIVES[batch.column(1).to_numpy()]
        every = np.ones(len(words), dtype=bool)
        marks = [every] + [batch.column(k).to_numpy(zero_copy_only=False) for k in (2, 3)]
        counts = [np.concatenate([positional_popcounts(words[(code == k) & m]) for m in marks]) for k in range(len(parts.dictionary))]
        yield pa.RecordBatch.from_arrays([parts.dictionary, pa.array([c.tolist() for c in counts], pa.list_(pa.int64()))], ["part", "survivors"])


def subset_survivors(failures: DataFrame) -> DataFrame:
    """One row per part: the survivors of every subset among all, good and toxic documents, in one list."""
    counted = failures.select("part", "fails", "good", "toxic").mapInArrow(_count_words, "part string, survivors array<long>")
    totals = [F.sum(F.col("survivors")[k]) for k in range(SUBSETS * len(GROUPS))]
    return counted.groupBy("part").agg(F.array(*totals).alias("survivors"))


def order_report(part: str, survivors: np.ndarray) -> pd.DataFrame:
    """The audit of one part: a row for every order of the filters and step of it."""
    every, good, toxic = np.asarray(survivors).reshape(len(GROUPS), SUBSETS)
    rows, shares = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            after = before | bit
            removed = every[before] - every[after]
            only = every[SUBSETS - 1 - bit] - every[SUBSETS - 1]
            lost = every[0] - every[bit] - removed
            rows.append((part, "".join(order), step, every[after], removed, lost, only, good[before] - good[after], toxic[before] - toxic[after], name))
            shares[name] += removed
            before = after
    names = [field.split()[0] for field in REPORT.split(", ")]
    report = pd.DataFrame(rows, columns=names)
    report["shapley"] = report["shapley"].map(shares)
    return report


def audit_filters(failures: DataFrame) -> DataFrame:
    """Survivors and losses per part, order of the five filters and step; no rows for an empty table.

    ``kept`` and ``removed`` count documents after and at the step, ``redundant`` those
    that fail its filter but were removed before, ``unique_fails`` those that fail no
    other filter, ``good_lost`` and ``toxic_lost`` the labelled ones removed here, and
    ``shapley`` what the filter removes summed over all orders.
    """

    def reports(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part, survivors in zip(frame["part"], frame["survivors"]):
                yield order_report(part, survivors)

    return subset_survivors(failures).mapInPandas(reports, REPORT)
