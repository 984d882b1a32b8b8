"""Quality scores by nearest-neighbour voting in a latent-semantic space.

A text is described by how often each pair of neighbouring bytes occurs and how
often a word repeats the one before it.  A
bounded sample of labelled documents spans the latent space (truncated singular
value decomposition of its weighted counts), and the sample's latent vectors are
broadcast.  Every document is then compared with all of them by blocked cosine
products, and its nearest labelled neighbours vote, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.rolling import Chunk, scramble, split_words, text_chunks, word_hashes

FEATURES = 1024
_PAIR_SLOT = (scramble(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(FEATURES - 1)).astype(np.int32)
# A repeated word stands for several repeated byte pairs.
REPEAT_WEIGHT = 8.0


def describe(chunk: Chunk) -> np.ndarray:
    """Damped counts of hashed byte pairs and, in the last place, of repeated words: a row per text."""
    lengths = np.diff(chunk.bounds)
    row = np.repeat(np.arange(chunk.rows, dtype=np.int64), lengths)
    data = chunk.data.astype(np.int32)
    if len(data) < 2:
        return np.zeros((chunk.rows, FEATURES), dtype=np.float32)
    slots = _PAIR_SLOT[data[:-1] * 256 + data[1:]] + row[:-1] * FEATURES
    slots = slots[row[:-1] == row[1:]]
    counts = np.bincount(slots, minlength=chunk.rows * FEATURES).reshape(chunk.rows, FEATURES)
    words = split_words(chunk)
    hashes, owner = word_hashes(chunk.data, words), words.rows()
    again = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    counts[:, -1] = np.bincount(owner[1:][again], minlength=chunk.rows)
    out = np.sqrt(counts).astype(np.float32)
    out[:, -1] *= REPEAT_WEIGHT
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


@dataclass
class QualityVotes:
    """Labelled latent vectors and the projection into their space."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray, dimensions: int = 32, neighbours: int = 15) -> QualityVotes:
        """Without any labelled row the model is empty and scores everything 0.5."""
        weights = np.log1p(len(counts) / (1 + (counts > 0).sum(axis=0))).astype(np.float32)
        weighted = _unit(counts * weights)
        _, vectors = np.linalg.eigh((weighted.T @ weighted).astype(np.float64))
        axes = vectors[:, ::-1][:, :dimensions].astype(np.float32)
        return cls(weights, axes, _unit(weighted @ axes), labels.astype(np.float64), neighbours)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among the nearest labelled rows, in [0, 1].

        A text without a byte pair has no direction, hence no neighbour, and scores 0.
        """
        out = np.zeros(len(counts))
        if not len(self.labels):
            return out + 0.5
        k = min(self.neighbours, len(self.labels))
        latent = _unit(_unit(counts * self.weights) @ self.axes)
        for at in range(0, len(counts), 512):
            cosine = latent[at : at + 512] @ self.vectors.T
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            vote = np.clip(np.take_along_axis(cosine, near, axis=1), 0, 1).astype(np.float64) ** 4
            total = vote.sum(axis=1)
            out[at : at + 512] = np.where(total > 0, (vote * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-300), 0)
        return np.clip(out, 0, 1)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 3000, label: str = "quality") -> QualityVotes:
    """Fit on at most ``sample`` labelled documents, chosen by hash of the id.

    ``labels`` has ``doc_id`` and the 0/1 column ``label``; rows with a NULL in
    either are ignored, and of repeated ids one label counts.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col(label).cast("int")).alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    labelled = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "_label", "text")

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(2)):
                rows = slice(chunk.first, chunk.first + chunk.rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], batch.column(1)[rows], pa.array([x.tobytes() for x in describe(chunk)], pa.binary())],
                    ["doc_id", "_label", "counts"],
                )

    rows = labelled.mapInArrow(described, "doc_id long, _label int, counts binary").collect()
    unique = {r.doc_id: r for r in rows}
    rows = [unique[k] for k in sorted(unique)]
    counts = np.frombuffer(b"".join(r.counts for r in rows), dtype=np.float32).reshape(-1, FEATURES)
    return QualityVotes.fit(counts, np.array([r._label for r in rows], dtype=np.float64))


def score_quality(docs: DataFrame, model: QualityVotes, column: str = "quality_score") -> DataFrame:
    """Add the score of every row's whole text; NULL reads as empty.  Other columns are kept."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(column)
    place = docs.columns.index("text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [held.value.scores(describe(chunk)) for chunk in text_chunks(batch.column(place))]
            values = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], [*batch.schema.names, column])

    return docs.mapInArrow(scored, T.StructType([*docs.schema.fields, T.StructField(column, T.DoubleType())]))
