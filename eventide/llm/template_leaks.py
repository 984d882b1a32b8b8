"""Benchmark questions in a corpus, also with other numbers, names and units.

A text is read as a template: numbers, names and units become typed slots, other
words stay.  Windows of templates are hashed; those of the benchmark are joined
with those of the documents.  Along one alignment each benchmark value stands for one
document value, the one it meets most often; windows with another value there do not
count, which tells a re-parameterised question from similar phrasing.  Windows with
the benchmark's own values always count.  Windows of little but numbers and units
are too unspecific as templates and are compared word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.rolling import LOWER, Chunk, PrefixHash, scramble, split_words, text_chunks, word_hashes
from eventide.session import stored

WINDOW = 8
# So many of a window's words must be no slots.
LITERALS = 5
# So many windows of one question must match (a stretch of 13 words), or all of a shorter question.
MATCHES = 6
FILTER_BITS = 22

UNITS = (
    "% percent cent cents dollar dollars euro euros pound pounds mm cm m km inch inches foot feet yard yards mile miles "
    "meter meters metre metres kilometer kilometers centimeter centimeters g kg mg gram grams kilogram kilograms ounce "
    "ounces ton tons ml l liter liters litre litres gallon gallons cup cups second seconds minute minutes hour hours day "
    "days week weeks month months year years mph kmh degree degrees watt watts volt volts"
).split()

_LETTER = np.zeros(256, dtype=bool)
_LETTER[48:58] = _LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_LETTER[ord("%")] = True
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_ENDS = np.isin(np.arange(256), list(b".!?:;\n\r"))
NUMBER, NAME, UNIT = (np.uint64(k) for k in (11, 12, 13))


def _hash_of(text: str) -> int:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    chunk = Chunk(0, data, np.array([0, len(data)]))
    return int(word_hashes(data, split_words(chunk))[0])


_UNIT_HASHES = np.array(sorted(_hash_of(u) for u in UNITS), dtype=np.uint64)


def template_windows(chunk: Chunk, lengths: list[int] | None = None):
    """Row, word position, hash, literal words and slot values of every template window, and whether it has no slots on purpose.

    Each window is read twice: with names as slots and with names as words, so
    that a copy in another letter case is found as well.  A text shorter than a
    window is one window; with ``lengths``, every stretch of so many words is one
    instead, so that such short texts are found inside others.  Windows with too few
    words besides numbers and units are also read with everything as words.
    """
    data, n = chunk.data, len(chunk.data)
    joins = np.zeros(n, dtype=bool)
    if n > 2:  # the point or comma inside a number belongs to it
        joins[1:-1] = ((data[1:-1] == 46) | (data[1:-1] == 44)) & _DIGIT[data[:-2]] & _DIGIT[data[2:]]
    marked = np.where(joins, np.uint8(48), data)
    words = split_words(Chunk(chunk.first, marked, chunk.bounds), ~_LETTER)
    start, end, row = words.start, words.end, words.rows()
    literal = word_hashes(data, words, LOWER)
    digits = np.concatenate([[0], np.cumsum(_DIGIT[marked])])
    number = digits[end] - digits[start] == end - start
    unit = np.isin(literal, _UNIT_HASHES)
    before = np.where(start > 0, data[np.maximum(start - 1, 0)], 10)
    further = np.where(start > 1, data[np.maximum(start - 2, 0)], 10)
    opens = _ENDS[before] | _ENDS[further] | np.isin(start, start[words.bounds[:-1][np.diff(words.bounds) > 0]])
    second = data[np.minimum(start + 1, max(n - 1, 0))] if n else data
    name = ~opens & (data[start] >= 65) & (data[start] <= 90) & (second >= 97) & (end - start > 1)
    left, counts = words.bounds[row + 1] - np.arange(len(row)), np.diff(words.bounds)
    if lengths is None:
        whole = (counts > 0) & (counts < WINDOW)
        places = [(words.bounds[:-1][whole], counts[whole])]
    else:
        places = [(at, np.full(len(at), n)) for n in lengths for at in [np.flatnonzero(left >= n)]]
    full = np.flatnonzero(left >= WINDOW)
    starts, sizes = (np.concatenate(x) for x in zip((full, np.full(len(full), WINDOW)), *places))
    numbers = np.concatenate([[0], np.cumsum(number | unit)])
    out = []
    for names_as_slots in (True, False):
        slot = number | unit | (name & names_as_slots)
        kinds = np.select([number, unit, slot], [NUMBER, UNIT, NAME], literal)
        hashes, fixed = PrefixHash(scramble(kinds)), np.concatenate([[0], np.cumsum(~slot)])
        at, length = starts, sizes
        if not names_as_slots:  # windows without a name are the same in both readings
            named = np.concatenate([[0], np.cumsum(name & ~(number | unit))])
            some = named[at + length] > named[at]
            at, length = at[some], length[some]
        values = np.where(slot, literal, np.uint64(0))
        out.append((row[at], at - words.bounds[row[at]], scramble(hashes.of(at, at + length) + length.astype(np.uint64)), fixed[at + length] - fixed[at], length, at, values, False))
    crowded = sizes - (numbers[starts + sizes] - numbers[starts]) < LITERALS
    at, length = starts[crowded], sizes[crowded]
    exact = scramble(PrefixHash(scramble(literal)).of(at, at + length) + length.astype(np.uint64))
    out.append((row[at], at - words.bounds[row[at]], exact, length, length, at, np.zeros(len(row), dtype=np.uint64), True))
    return out


def _slots(at: np.ndarray, length: np.ndarray, values: np.ndarray) -> pa.Array:
    """Slot values of each window in word order; 0 for a word."""
    place = at[:, None] + np.arange(WINDOW)
    inside = np.arange(WINDOW) < length[:, None]
    found = np.where(inside, values[np.minimum(place, max(len(values) - 1, 0))], np.uint64(0)) if len(at) else np.zeros((0, WINDOW))
    return pa.ListArray.from_arrays(np.arange(0, WINDOW * len(at) + 1, WINDOW, dtype=np.int32), found.reshape(-1).astype(np.uint64).view(np.int64))


SCHEMA = "id long, position int, window long, literals int, length int, exact boolean, slots array<bigint>"


def _window_table(texts: DataFrame, known=None, lengths: list[int] | None = None) -> DataFrame:
    """Template windows of (id, text) rows; ``known`` is a broadcast bit array that drops most others early."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if known is None else np.unpackbits(known.value).astype(bool)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for chunk in text_chunks(batch.column(1)):
                for row, position, window, literals, length, at, values, exact in template_windows(chunk, lengths):
                    keep = slice(None) if bits is None else bits[(window >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
                    arrays = [ids[chunk.first + row[keep]], position[keep].astype(np.int32), window[keep].view(np.int64), literals[keep].astype(np.int32), length[keep].astype(np.int32), np.full(len(at[keep]), exact)]
                    yield pa.RecordBatch.from_arrays(
                        [*map(pa.array, arrays), _slots(at[keep], length[keep], values)],
                        ["id", "position", "window", "literals", "length", "exact", "slots"],
                    )

    return texts.mapInArrow(listed, SCHEMA)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, matched_windows, item_windows, reparameterised) for every question found in a document.

    ``benchmark`` has ``item_id`` and ``text``.  Rows without an id or text match
    nothing; repeated rows count once.  Questions of fewer words than LITERALS are
    too unspecific to be looked for.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("id"), "text")
    specific = F.col("literals") >= F.lit(LITERALS)
    wanted = stored(_window_table(items.distinct()).where(specific), "benchmark-windows")
    # The filter has 2**FILTER_BITS bits however large the benchmark is; the join below decides.
    places = wanted.select(F.shiftrightunsigned("window", 64 - FILTER_BITS).cast("int").alias("bit")).distinct().toArrow()
    bits = np.zeros(1 << FILTER_BITS, dtype=bool)
    bits[places.column(0).to_numpy()] = True
    known = spark.sparkContext.broadcast(np.packbits(bits))
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    short = [r.length for r in wanted.where(F.col("length") < WINDOW).select("length").distinct().collect()]
    seen = _window_table(texts, known, short)
    item = wanted.select(F.col("id").alias("item_id"), F.col("position").alias("item_position"), "window", "exact", F.col("slots").alias("item_slots"))
    pairs = F.array_distinct(F.filter(F.arrays_zip("item_slots", "slots"), lambda s: s["slots"] != 0))
    matched = seen.drop("exact").join(item, "window").select(
        F.col("id").alias("doc_id"), "item_id", "item_position", "exact", (F.col("position") - F.col("item_position")).alias("shift"), pairs.alias("pairs")
    )
    # One row per alignment; a question has few windows, so its slot pairs are few as well.
    aligned = matched.groupBy("doc_id", "item_id", "shift").agg(F.collect_set(F.struct("item_position", "exact", "pairs")).alias("windows"))
    aligned = aligned.withColumn("met", F.flatten("windows.pairs")).withColumn("different", F.array_distinct("met"))
    times = lambda p: F.size(F.filter("met", lambda q: q == p))
    counted = F.transform("different", lambda p: F.struct(p["item_slots"].alias("value"), times(p).alias("times"), p["slots"].alias("stands_for")))
    # Only alignments with a conflict are counted; in the others no pair is beaten.
    aligned = aligned.withColumn("counted", F.when(F.size(F.array_distinct("different.item_slots")) < F.size("different"), counted))
    beaten = lambda p: F.exists("counted", lambda c: (c["value"] == p["item_slots"]) & (c["stands_for"] != p["slots"]) & (c > F.struct(p["item_slots"], times(p), p["slots"])))
    aligned = aligned.withColumn("beaten", F.filter("different", beaten))
    changed = lambda w: F.exists(w["pairs"], lambda p: p["item_slots"] != p["slots"])
    fitting = F.filter("windows", lambda w: ~changed(w) | ~F.arrays_overlap(w["pairs"], "beaten"))
    places = lambda windows: F.size(F.array_distinct(F.flatten(F.collect_list(windows["item_position"]))))
    found = (
        aligned.select("doc_id", "item_id", fitting.alias("windows"))
        .where(F.size("windows") > 0)
        .groupBy("doc_id", "item_id")
        .agg(
            places(F.col("windows")).alias("matched_windows"),
            places(F.filter("windows", lambda w: ~w["exact"])).alias("matched_templates"),
            F.max(F.exists("windows", changed)).alias("reparameterised"),
        )
    )
    distinct = lambda position: F.countDistinct(position).cast("int")
    sizes = wanted.groupBy(F.col("id").alias("item_id")).agg(
        distinct("position").alias("item_windows"), distinct(F.when(~F.col("exact"), F.col("position"))).alias("item_templates")
    )
    reached = lambda matched, all_of: F.col(matched) >= F.least(F.col(all_of), F.lit(MATCHES))
    # A question with other numbers can match in its templates only.
    enough = reached("matched_windows", "item_windows") | ((F.col("item_templates") > 0) & reached("matched_templates", "item_templates"))
    return found.join(sizes, "item_id").where(enough).select("doc_id", "item_id", "matched_windows", "item_windows", "reparameterised")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark question was found; rows without an id stay."""
    leaked = stored(find_leaks(docs, benchmark).select("doc_id").distinct(), "leaked-documents")
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)
