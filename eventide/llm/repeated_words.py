"""Removal of word passages that an earlier document already has.

Windows of 50 words are grouped into runs around their least-hashed short gram, and
runs are compared in Spark.  Only where runs share that gram but differ around it are
their windows hashed (Rabin-Karp) and counted one by one; the result is that of
counting every window.  Overlapping repeated windows merge into maximal intervals,
which are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm import repeats
from eventide.llm.rolling import Chunk, split_words, text_chunks, word_hashes

WINDOW, GRAM = 50, 6


def _word_codes(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(chunk)
    return word_hashes(chunk.data, words), words.bounds


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, start, end) in words: windows that also start in a document with a smaller id."""
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    compared = repeats.compared_runs(repeats.runs(texts, _word_codes, window, min(GRAM, window)), within=False)
    opened = repeats.with_lists(texts, compared.where("not whole and contexts > 1"), "start", "windows")
    windows = repeats.listed_windows(opened, _word_codes, window)
    return repeats.whole_spans(compared, window).unionAll(repeats.repeated_windows(windows, window, within=False))


def without_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Replace ``text`` by its kept words, joined by one space; add ``n_words`` and ``n_removed``.

    Windows are judged on the given texts.  Texts shorter than a window and NULL
    texts lose nothing (NULL becomes empty); rows without an id neither lose words nor
    take part.  Rows that repeat an id are judged alike.
    """
    names = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    spans = repeated_passages(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    rows = docs.join(spans, "doc_id", "left").select(*names, "text", "_spans")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lists = batch.column(len(names)), batch.column(len(names) + 1)
            for chunk in text_chunks(texts):
                words, some = split_words(chunk), lists.slice(chunk.first, chunk.rows)
                spans = some.flatten()
                base = np.repeat(words.bounds[:-1], some.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                start, end = (base + spans.field(k).to_numpy() for k in (0, 1))
                stays = ~repeats.covered(start, end, len(words.start))
                yield pa.RecordBatch.from_arrays(
                    [
                        *batch.slice(chunk.first, chunk.rows).columns[: len(names)],
                        _joined(chunk, words, stays),
                        pa.array(np.diff(words.bounds)),
                        pa.array(np.diff(np.concatenate([[0], np.cumsum(~stays)])[words.bounds])),
                    ],
                    [*names, "text", "n_words", "n_removed"],
                )

    fields = [docs.schema[c] for c in names] + [T.StructField("text", T.StringType())]
    return rows.mapInArrow(kept, T.StructType([*fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]))


def _joined(chunk: Chunk, words, stays: np.ndarray) -> pa.Array:
    """Per row, the words that stay with one space between them."""
    start, end, row = words.start[stays], words.end[stays], words.rows()[stays]
    size = end - start + 1
    ends = np.cumsum(size)
    index = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - size), size)
    data = np.append(chunk.data, np.uint8(32))[index]
    data[ends - 1] = 32
    keep = np.ones(len(data), dtype=bool)
    last = np.flatnonzero(np.diff(row, append=-1) != 0)
    keep[ends[last] - 1] = False
    per_row = np.bincount(row, weights=size, minlength=chunk.rows).astype(np.int64) - (np.bincount(row, minlength=chunk.rows) > 0)
    offsets = np.concatenate([[0], np.cumsum(per_row)]).astype(np.int32)
    return pa.StringArray.from_buffers(chunk.rows, pa.py_buffer(offsets), pa.py_buffer(data[keep]))
