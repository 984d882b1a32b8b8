"""Which stretches of a corpus repeat: the distributed part of both repeat removers.

Every fixed-length window of a text is anchored at its least-hashed short gram.
Equal windows have equal anchors, and neighbouring windows mostly share one, so a
text shrinks to a few runs of windows.  A window can repeat only where its anchor
does; all other runs are dropped after one count.  Of equal runs the first one in
the corpus stands for all, the later ones repeat as a whole.  What is left, the
first runs that share an anchor but differ around it, is compared window by
window by the operator.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.rolling import Chunk, PrefixHash, scramble, text_chunks
from eventide.session import stored

# Turns a chunk into the codes of its elements (bytes or words) and each row's first element.
Codes = Callable[[Chunk], tuple[np.ndarray, np.ndarray]]
RUNS = "doc_id long, anchor long, context long, start int, windows int"


def anchored_runs(codes: np.ndarray, bounds: np.ndarray, window: int, gram: int):
    """Row, anchor hash, context hash, first window and number of windows of every run.

    The context hash covers all elements under the run's windows and the place of
    the anchor, so runs with equal contexts have the same windows in the same order.
    """
    sums = PrefixHash(codes)
    lengths = np.diff(bounds)
    if len(codes) < window or lengths.max(initial=0) < window:
        none = np.zeros(0, dtype=np.int64)
        return none, none.astype(np.uint64), none.astype(np.uint64), none, none
    n = len(codes) - gram + 1
    least = (sums._sum[gram:] - sums._sum[:n]) * sums._inverse[:n]
    grams, place = least, np.arange(n, dtype=np.int32)
    span, width = 1, window - gram + 1
    while span < width:  # the leftmost least gram of ever wider stretches
        step = min(span, width - span)
        later = least[step:] < least[:-step]
        place = np.where(later, place[step:], place[:-step])
        least = np.where(later, least[step:], least[:-step])
        span += step
    usable = np.repeat(bounds[1:], lengths)[: len(place)] - np.arange(len(place)) >= window
    at = np.flatnonzero(usable)
    anchor = place[at]
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)])
    first = np.flatnonzero(new)
    count = np.diff(np.concatenate([first, [len(at)]]))
    start, anchor = at[first], anchor[first].astype(np.int64)
    context = scramble(sums.of(start, start + count - 1 + window)) + scramble(((anchor - start) * 65536 + count).astype(np.uint64))
    row = np.searchsorted(bounds, start, side="right") - 1
    return row, scramble(grams[anchor]), context, start - bounds[row], count


def runs(docs: DataFrame, codes: Codes, window: int, gram: int) -> DataFrame:
    """The runs of all texts; ``docs`` is (doc_id, text)."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for chunk in text_chunks(batch.column(1)):
                row, anchor, context, start, count = anchored_runs(*codes(chunk), window, gram)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (ids[chunk.first + row], anchor.view(np.int64), context.view(np.int64), start.astype(np.int32), count.astype(np.int32))],
                    ["doc_id", "anchor", "context", "start", "windows"],
                )

    return docs.mapInArrow(listed, RUNS)


def compared_runs(found: DataFrame, within: bool) -> DataFrame:
    """Runs whose anchor repeats, with ``whole``, ``contexts`` and ``first``.

    ``whole``: the same run stands earlier in the corpus, so all its windows repeat.
    ``contexts``: how many different runs have this anchor.  With ``within``, an
    earlier place in the same document counts, otherwise only a smaller id does.
    """
    counts = found.groupBy("anchor").agg(F.count("*").alias("_n"), F.min("doc_id").alias("_a"), F.max("doc_id").alias("_b"))
    repeated = counts.where("_n > 1" if within else "_a < _b").select("anchor")
    shared = stored(found.join(repeated, "anchor"), "shared-runs")
    firsts = shared.groupBy("anchor", "context").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    several = firsts.groupBy("anchor").agg(F.count("*").alias("contexts"))
    here = F.struct("doc_id", "start") if within else F.col("doc_id")
    earliest = F.col("first") if within else F.col("first.doc_id")
    joined = shared.join(firsts, ["anchor", "context"]).join(several, "anchor")
    return stored(joined.withColumn("whole", here > earliest).select("doc_id", "anchor", "start", "windows", "contexts", "whole"), "compared-runs")


def whole_spans(compared: DataFrame, window: int) -> DataFrame:
    """(doc_id, start, end) of the runs that repeat as a whole."""
    return compared.where("whole").select("doc_id", "start", (F.col("start") + F.col("windows") - 1 + window).alias("end"))


def with_lists(docs: DataFrame, rows: DataFrame, *columns: str) -> DataFrame:
    """Texts with the list of their rows (at most a few per element of the text)."""
    lists = rows.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("rows"))
    return docs.join(lists, "doc_id").select("doc_id", "text", "rows")


def repeated_windows(windows: DataFrame, length: int, within: bool) -> DataFrame:
    """(doc_id, start, end) of hashed windows that also start earlier; ``windows`` is (window, doc_id, start)."""
    here = F.struct("doc_id", "start") if within else F.col("doc_id")
    firsts = windows.groupBy("window").agg(F.min(here).alias("first"), F.max(here).alias("last"))
    later = windows.join(firsts.where("first < last").drop("last"), "window").where(here > F.col("first"))
    return later.select("doc_id", "start", (F.col("start") + length).alias("end"))


def listed_windows(opened: DataFrame, codes: Codes, length: int) -> DataFrame:
    """Rabin-Karp hashes of the windows in the listed runs; ``opened`` comes from with_lists(..., start, windows)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(), batch.column(2)
            for chunk in text_chunks(batch.column(1)):
                elements, bounds = codes(chunk)
                some = lists.slice(chunk.first, chunk.rows)
                per_row = some.value_lengths().to_numpy(zero_copy_only=False)
                start, count = (some.flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
                row = np.repeat(np.repeat(np.arange(chunk.rows), per_row), count)
                ends = np.cumsum(count)
                start = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - count), count)
                at = bounds[row] + start
                window = scramble(PrefixHash(elements).of(at, at + length))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(window.view(np.int64)), pa.array(ids[chunk.first + row]), pa.array(start.astype(np.int32))],
                    ["window", "doc_id", "start"],
                )

    return opened.mapInArrow(hashed, "window long, doc_id long, start int")


def covered(start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` elements lie in any of the spans."""
    change = np.bincount(start, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.cumsum(change[:size]) > 0
