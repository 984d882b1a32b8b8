"""SentencePiece encoding and decoding of a corpus with a given vocabulary.

A text is cut into marked words (a run of spaces, written as marks, with the word
after it).  Only the distinct words of a batch are encoded: sorted, they are the
depth-first traversal of their trie, and the forward states of a prefix that two
words share are computed once.  A state holds the best way to end a piece at that
character.  With a unigram vocabulary that is the Viterbi path of the highest sum of
scores.  A merge (BPE) vocabulary has no sum to maximise: there a path is
admissible when each pair of neighbouring pieces is what merging their joined text
gives, which exactly one path fulfils, and it is the one that the reference
implementation of SentencePiece returns.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.rolling import Chunk, Words, text_chunks, word_hashes

MARK = "▁"
CACHED_WORDS = 500_000
CACHED_PAIRS = 200_000


@dataclass
class Vocabulary:
    """Pieces with their scores; ``first_byte`` is the id of the piece for byte 0.

    ``_endings`` holds every ending of a piece and whether it is a piece itself.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    first_byte: int
    merges: bool
    surfaces: list[bytes]
    _endings: dict[str, bool] = field(default_factory=dict)
    _fits: dict[tuple[str, str], bool] = field(default_factory=dict)

    def __post_init__(self):
        self._endings = {piece[k:]: False for piece in self.ids for k in range(1, len(piece))} | dict.fromkeys(self.ids, True)

    @classmethod
    def load(cls, path: str, merges: bool = True) -> Vocabulary:
        """Read a .model file; ``merges`` tells a BPE from a unigram model."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids, scores, surfaces, first_byte = {}, {}, [], -1
        for k in range(model.get_piece_size()):
            piece = model.id_to_piece(k)
            if model.is_byte(k):
                value = int(piece[3:5], 16)
                first_byte = k - value
                surfaces.append(bytes([value]))
            elif model.is_control(k) or model.is_unknown(k):
                surfaces.append(b"")
            else:
                ids[piece], scores[piece] = k, model.get_score(k)
                surfaces.append(piece.replace(MARK, " ").encode())
        return cls(ids, scores, first_byte, merges, surfaces)

    def merged(self, text: str) -> list[str]:
        """Repeatedly join the neighbours whose union has the best score, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            best = max(
                ((self.scores[a + b], -k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores), default=None
            )
            if best is None:
                break
            k = -best[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _follows(self, before: str, piece: str) -> bool:
        key = (before, piece)
        fits = self._fits.get(key)
        if fits is None:
            if len(self._fits) >= CACHED_PAIRS:
                self._fits.clear()
            fits = self._fits[key] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return fits

    def _state(self, text: str, end: int, states: list[tuple[float, int, str]]) -> tuple[float, int, str]:
        """(score, start, text) of the last piece on the best path that covers text[:end]."""
        start, piece, endings = end - 1, text[end - 1], self._endings
        known = endings.get(piece)
        choices = [(start, piece)]
        score = self.scores[piece] if known else -1e6
        while known is not None and start:
            start -= 1
            piece = text[start:end]
            known = endings.get(piece)
            if known:
                choices.append((start, piece))
        if self.merges:
            while len(choices) > 1:
                start, piece = choices.pop()
                if self._follows(states[start][2], piece):
                    return 0.0, start, piece
            return 0.0, *choices[0]
        totals = [states[end - 1][0] + score, *(states[start][0] + self.scores[piece] for start, piece in choices[1:])]
        best = max(range(len(totals)), key=totals.__getitem__)
        return totals[best], *choices[best]

    def encode_words(self, words: list[str]) -> dict[str, list[int]]:
        """Piece ids of distinct marked words, traversed as a trie."""
        out: dict[str, list[int]] = {}
        states, previous = [(0.0, 0, "")], ""
        for word in sorted(words):
            shared, most = 0, min(len(previous), len(word))
            while shared < most and previous[shared] == word[shared]:
                shared += 1
            del states[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                states.append(self._state(word, end, states))
            ids, end = [], len(word)
            while end:
                _, end, piece = states[end]
                known = self.ids.get(piece)
                if known is None:
                    ids.extend(self.first_byte + b for b in reversed(piece.encode()))
                else:
                    ids.append(known)
            ids.reverse()
            out[word] = ids
            previous = word
        return out


def marked_words(chunk: Chunk) -> tuple[np.ndarray, Words]:
    """The bytes with a space before every text that is not empty, cut before spaces and around line ends."""
    filled = np.diff(chunk.bounds) > 0
    data = np.insert(chunk.data, chunk.bounds[:-1][filled], 32)
    bounds = chunk.bounds + np.concatenate([[0], np.cumsum(filled)])
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[bounds] = True
    space, line = data == 32, data == 10
    cut[1:-1] |= (space[1:] & ~space[:-1]) | line[1:] | line[:-1]
    at = np.flatnonzero(cut)
    return data, Words(at[:-1], at[1:], np.searchsorted(at, bounds))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the concatenation of [start, start + length) for every pair."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class Encoder:
    """Encodes chunks of texts and remembers words between them, sorted by hash."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, dtype=np.uint64)
        self._starts = self._lengths = np.zeros(0, dtype=np.int64)
        self._ids = np.zeros(0, dtype=np.int32)

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        """Encode words that are not known yet; their hashes are sorted."""
        encoded = self.vocabulary.encode_words(texts)
        own = [encoded[text] for text in texts]
        lengths = np.fromiter(map(len, own), np.int64, len(own))
        place = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, place, hashes)
        self._starts = np.insert(self._starts, place, len(self._ids) + np.cumsum(lengths) - lengths)
        self._lengths = np.insert(self._lengths, place, lengths)
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(own), np.int32, int(lengths.sum()))])

    def encode(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """All piece ids of the chunk and the place of every text's first one."""
        data, words = marked_words(chunk)
        if not len(words.start):
            return np.zeros(0, dtype=np.int32), np.zeros(chunk.rows + 1, dtype=np.int64)
        hashes, first, which = np.unique(word_hashes(data, words), return_index=True, return_inverse=True)
        if len(self._hashes) > CACHED_WORDS:
            self._forget()
        new = np.flatnonzero(np.searchsorted(self._hashes, hashes) == np.searchsorted(self._hashes, hashes, side="right"))
        if len(new):
            raw = data.tobytes()
            stretches = zip(words.start[first[new]].tolist(), words.end[first[new]].tolist())
            self._learn(hashes[new], [raw[s:e].decode().replace(" ", MARK) for s, e in stretches])
        place = np.searchsorted(self._hashes, hashes)[which]
        lengths = self._lengths[place]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return self._ids[ragged(self._starts[place], lengths)], ends[words.bounds]


class Decoder:
    """Turns piece ids back into texts."""

    def __init__(self, vocabulary: Vocabulary):
        self._lengths = np.array([len(s) for s in vocabulary.surfaces], dtype=np.int64)
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._bytes = np.frombuffer(b"".join(vocabulary.surfaces), dtype=np.uint8)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """One text per stretch of ids, without the space that encoding put before it."""
        lengths = self._lengths[ids]
        data = self._bytes[ragged(self._starts[ids], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[bounds]
        keep = np.ones(len(data), dtype=bool)
        filled = np.diff(ends) > 0
        keep[ends[:-1][filled]] = data[ends[:-1][filled]] != 32
        offsets = np.concatenate([[0], np.cumsum(keep)])[ends]
        raw = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[keep]))
        return raw.cast(pa.string())


def _added(docs: DataFrame, **columns: T.DataType) -> T.StructType:
    return T.StructType([*docs.schema.fields, *(T.StructField(name, kind) for name, kind in columns.items())])


def encoded(docs: DataFrame, vocabulary: Vocabulary, column: str = "piece_ids", checked: str | None = None) -> DataFrame:
    """Add the piece ids of every text; none for a NULL or empty one.  Other columns and repeated rows are kept.

    ``checked`` names a further column that tells whether decoding the ids gives
    the text again; it is worked out in the same pass, without a second copy of
    the texts.
    """
    docs = docs.drop(column, *([checked] if checked else []))
    held, place = docs.sparkSession.sparkContext.broadcast(vocabulary), docs.columns.index("text")
    added = {column: T.ArrayType(T.IntegerType())} | ({checked: T.BooleanType()} if checked else {})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(held.value), Decoder(held.value)
        for batch in batches:
            for chunk in text_chunks(batch.column(place)):
                ids, bounds = encoder.encode(chunk)
                some = batch.slice(chunk.first, chunk.rows)
                new = [pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))]
                if checked:
                    new.append(pc.equal(decoder.decode(ids, bounds), some.column(place).fill_null("")))
                yield pa.RecordBatch.from_arrays([*some.columns, *new], [*batch.schema.names, *added])

    return docs.mapInArrow(run, _added(docs, **added))


def decoded(rows: DataFrame, vocabulary: Vocabulary, ids: str = "piece_ids", column: str = "decoded") -> DataFrame:
    """Add the text that the piece ids stand for; empty for NULL or no ids.

    It equals the encoded text, but for mark characters (U+2581), which return as spaces.
    """
    rows = rows.drop(column)
    held, place = rows.sparkSession.sparkContext.broadcast(vocabulary), rows.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(held.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                lists = some.column(place)
                lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
                texts = decoder.decode(lists.flatten().to_numpy(zero_copy_only=False), bounds)
                yield pa.RecordBatch.from_arrays([*some.columns, texts], [*batch.schema.names, column])

    return rows.mapInArrow(run, _added(rows, **{column: T.StringType()}))
