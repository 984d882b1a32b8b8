"""Removal of byte strings that already stand earlier in the corpus, by suffix arrays.

Runs of windows that share an anchor are gathered in shards.  A shard's texts form
one string, whose suffix array is induced; neighbours that share at least a window's
length start with the same string, and all but the earliest are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm import repeats
from eventide.llm.pieces import ragged
from eventide.llm.rolling import BYTE_CODES, Chunk, text_chunks
from eventide.llm.suffixes import common_prefixes, suffix_array

WINDOW, GRAM = 100, 32
SHARD_RUNS = 8000
# An anchor with more different surroundings than this, such as a very common line, would
# crowd a shard: its windows are compared by their own hashes instead, spread over all tasks.
CROWD = 500


def _byte_codes(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    return BYTE_CODES[chunk.data], chunk.bounds


def _run_texts(opened: DataFrame, window: int) -> DataFrame:
    """The bytes under each listed run: anchor, doc_id, start, windows, piece."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(), batch.column(2)
            for chunk in text_chunks(batch.column(1)):
                some = lists.slice(chunk.first, chunk.rows)
                row = np.repeat(np.arange(chunk.rows), some.value_lengths().to_numpy(zero_copy_only=False))
                start, count, anchor = (some.flatten().field(k).to_numpy().astype(np.int64) for k in range(3))
                size = count - 1 + window
                data = chunk.data[ragged(chunk.bounds[row] + start, size)]
                offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                pieces = pa.BinaryArray.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                arrays = [anchor, ids[chunk.first + row], start.astype(np.int32), count.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, arrays), pieces], ["anchor", "doc_id", "start", "windows", "piece"])

    return opened.mapInArrow(cut, "anchor long, doc_id long, start int, windows int, piece binary")


def earlier_strings(ids: np.ndarray, start: np.ndarray, count: np.ndarray, pieces: list[bytes], window: int):
    """(id, start, end) of the windows in a shard's runs that also start in an earlier run or place of it."""
    order = np.lexsort((start, ids))
    ids, start, count = ids[order], start[order], count[order]
    size = np.array([len(pieces[k]) for k in order])
    # Symbols: 0 ends the string, 1 stands between runs, bytes follow.
    text = np.frombuffer(b"".join(pieces[k] + b"\0" for k in order), dtype=np.uint8).astype(np.int64) + 2
    first = np.cumsum(size + 1) - size - 1
    text[first + size] = 1
    text = np.append(text, 0)
    suffixes = suffix_array(text)
    group = np.cumsum(common_prefixes(text, suffixes, window) < window)
    run = np.searchsorted(first, suffixes, side="right") - 1
    starts_window = suffixes - first[run] < count[run]
    group, at, run = group[starts_window], suffixes[starts_window], run[starts_window]
    heads = np.flatnonzero(np.diff(group, prepend=-1))
    earliest = np.repeat(np.minimum.reduceat(at, heads), np.diff(np.append(heads, len(at)))) if len(at) else at
    later = np.sort(at[at > earliest])
    run = np.searchsorted(first, later, side="right") - 1
    place = start[run] + later - first[run]
    # Neighbouring windows of a run form one span.
    new = np.flatnonzero(np.append(True, (np.diff(place) != 1) | (np.diff(run) != 0))) if len(later) else later
    last = np.append(new[1:], len(later)) - 1 if len(later) else later
    return ids[run[new]], place[new], place[last] + window


def repeated_strings(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, start, end) in bytes of strings of ``window`` bytes that also start earlier in the corpus."""
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    compared = repeats.compared_runs(repeats.runs(texts, _byte_codes, window, min(GRAM, window)), within=True)
    single = compared.where("not whole and contexts > 1")
    opened = repeats.with_lists(texts, single.where(F.col("contexts") <= CROWD), "start", "windows", "anchor")
    shards = single.count() // SHARD_RUNS + 1
    pieces = _run_texts(opened, window).withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))

    def searched(shard: pa.Table) -> pa.Table:
        ids, start, count = (shard.column(c).to_numpy().astype(np.int64) for c in ("doc_id", "start", "windows"))
        found = earlier_strings(ids, start, count, shard.column("piece").to_pylist(), window)
        return pa.table({"doc_id": found[0], "start": found[1].astype(np.int32), "end": found[2].astype(np.int32)})

    spans = pieces.groupBy("shard").applyInArrow(searched, "doc_id long, start int, end int")
    crowded = repeats.with_lists(texts, single.where(F.col("contexts") > CROWD), "start", "windows")
    windows = repeats.listed_windows(crowded, _byte_codes, window)
    return repeats.whole_spans(compared, window).unionAll(spans).unionAll(repeats.repeated_windows(windows, window, within=True))


def without_repeated_strings(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Replace ``text`` by ``kept`` (its remaining UTF-8 bytes); add ``n_bytes``, ``n_removed`` and ``n_spans``.

    Strings are judged on the given texts and never cross documents.  Kept bytes
    may end inside a character, hence the binary column.  NULL texts are empty; rows
    without an id lose nothing.
    """
    names = [c for c in docs.columns if c not in ("text", "kept", "n_bytes", "n_removed", "n_spans")]
    spans = repeated_strings(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    rows = docs.join(spans, "doc_id", "left").select(*names, "text", "_spans")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lists = batch.column(len(names)), batch.column(len(names) + 1)
            for chunk in text_chunks(texts):
                some = lists.slice(chunk.first, chunk.rows)
                base = np.repeat(chunk.bounds[:-1], some.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                start, end = (base + some.flatten().field(k).to_numpy() for k in (0, 1))
                gone = repeats.covered(start, end, len(chunk.data))
                opens = gone & ~np.append(False, gone[:-1])[: len(gone)]
                edges = chunk.bounds[:-1][np.diff(chunk.bounds) > 0]
                opens[edges] = gone[edges]
                total = lambda flags: np.concatenate([[0], np.cumsum(flags)])[chunk.bounds]
                left = pa.BinaryArray.from_buffers(
                    pa.binary(), chunk.rows, [None, pa.py_buffer(total(~gone).astype(np.int32)), pa.py_buffer(chunk.data[~gone])]
                )
                counts = [pa.array(np.diff(x)) for x in (chunk.bounds, total(gone), total(opens))]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(chunk.first, chunk.rows).columns[: len(names)], left, *counts], [*names, "kept", "n_bytes", "n_removed", "n_spans"]
                )

    counts = [T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")]
    return rows.mapInArrow(kept, T.StructType([*[docs.schema[c] for c in names], T.StructField("kept", T.BinaryType()), *counts]))
