"""Drawing documents whose words are distributed like those of a target text set.

Every run of 1 to ``longest`` words is a feature, counted in one of a fixed number of
CRC-32 buckets.  A bucket's gain is the log ratio of its share in the target texts to
its share in the corpus; a document's weight is the sum over its features.  Adding
Gumbel noise, seeded by the document id, and taking the highest scores draws without
replacement in proportion to the weights.  Only bucket counts reach the driver; their
number is a parameter and does not grow with the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.crc import crc32_spans
from eventide.llm.rolling import LOWER, Chunk, split_words, text_chunks
from eventide.session import stored

BUCKETS = 10_000
_separator = np.ones(256, dtype=bool)
_separator[48:58] = _separator[97:123] = _separator[128:] = False


def feature_buckets(chunk: Chunk, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and row of every feature of a chunk, and the number of words of every row."""
    data = LOWER[chunk.data]
    words = split_words(Chunk(chunk.first, data, chunk.bounds), _separator)
    start, end, row = words.start, words.end, words.rows()
    if longest > 1:  # the words again, each followed by one space, so that runs of words are stretches of bytes
        size = end - start + 1
        begin = np.cumsum(size) - size
        offset = np.arange(int(size.sum())) - np.repeat(begin, size)
        spaced = data[np.minimum(np.repeat(start, size) + offset, len(data) - 1)] if len(data) else data
        spaced[begin + size - 1] = 32
        data, start, end = spaced, begin, begin + size - 1
    found, rows = [], []
    for n in range(1, longest + 1):
        last = len(start) - n + 1
        whole = np.flatnonzero(row[:last] == row[n - 1 :]) if last > 0 else np.zeros(0, dtype=np.int64)
        found.append(crc32_spans(data, start[whole], end[whole + n - 1]) % np.uint32(buckets))
        rows.append(row[whole])
    return np.concatenate(found), np.concatenate(rows), np.diff(words.bounds)


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket, over all rows."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                total += np.bincount(feature_buckets(chunk, longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, dtype=np.int64)
    for row in rows.collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """floor(1000 ln(target share / corpus share)) of every bucket, each count raised by one."""
    n, whole, aimed = len(corpus), int(corpus.sum()), int(target.sum())
    ratio = lambda s, t: (t + 1.0) * (whole + n) / ((s + 1.0) * (aimed + n))
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def weighted_documents(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every row; NULL and wordless texts have weight 0."""

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                bucket, row, words = feature_buckets(chunk, longest, len(gains))
                features = np.bincount(row, minlength=chunk.rows)
                weight = np.zeros(chunk.rows, dtype=np.int64)
                np.add.at(weight, row, gains[bucket])
                ids = batch.column(0).slice(chunk.first, chunk.rows)
                yield pa.RecordBatch.from_arrays([ids, pa.array(words), pa.array(features), pa.array(weight)], ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(weighed, "doc_id long, n_words long, n_features long, weight long")


def with_ranks(rows: DataFrame, chosen: str, order: list, percent: int) -> DataFrame:
    """Add ``rank`` to the first ``percent`` of the rows where ``chosen`` holds, in ``order``; NULL elsewhere.

    Rows are sorted over all tasks, numbered within each range and shifted by the sizes
    of the ranges before, so no task ranks them all.  Only one row per range is broadcast.
    """
    ranged = rows.orderBy(F.desc(chosen), *order).withColumn("_at", F.monotonically_increasing_id())
    ranged = stored(ranged, "ranked")
    piece = F.shiftright("_at", 33)
    sizes = ranged.groupBy(piece.alias("_piece")).agg(F.count_if(chosen).alias("_n"))
    before = Window.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("_piece", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(Window.partitionBy()).alias("_all"))
    joined = ranged.withColumn("_piece", piece).join(F.broadcast(sizes), "_piece")
    rank = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1
    drawn = F.col(chosen) & (rank <= F.expr(f"{percent} * _all div 100"))
    return joined.withColumn("rank", F.when(drawn, rank)).drop("_at", "_piece", "_before", "_all")


def sample_like(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = BUCKETS, least_words: int = 20, seed: int = 2024
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document; the drawn ones are those with a rank.

    ``percent`` of the documents with ``least_words`` words are drawn.  Ties go to the
    smaller id, and rows that repeat an id are drawn one by one.  Rows without an id count
    as part of the corpus but have no score and are not drawn.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    rows = weighted_documents(docs, gains, longest).withColumn("score", F.col("weight") + noise)
    enough = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    rows = stored(rows.withColumn("_enough", enough), "scored")
    ranked = with_ranks(rows, "_enough", [F.desc("score"), F.col("doc_id")], percent)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")
