"""Personal data in texts: email and IP addresses, card and phone numbers.

Patterns with checks (digit counts, Luhn sums, number ranges) find the usual
spellings.  A character tagger, trained on labelled spans of the corpus and on
other spellings of them, adds spans that the patterns miss, such as phone numbers
without a plus sign or addresses with a spelled-out at.  It reads every text in
overlapping windows; spans from all windows of a text are reconciled together, and
pattern spans always stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.llm.char_tagger import CharTagger

KINDS = ("email", "ip", "card", "phone")
# Neighbouring windows share more characters than the longest address has (254), so one of them sees all of it.
WINDOW, STRIDE = 2048, 1792
# Length of the windows that the tagger learns from.
LESSON = 80
# So many windows are sorted by length and then tagged in groups.
WAITING, GROUP = 4096, 512
Span = tuple[int, int, int]  # start, end, number of the kind

# Surroundings with one of these may hold personal data that no pattern labels.
_UNSURE = re.compile(r"[0-9@]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Later starts inside a run of digits cannot match where its first digit does not.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def luhn(digits: str) -> bool:
    doubled = [d - 9 if d > 9 else d for d in (2 * int(x) for x in digits[-2::-2])]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _small_parts(text: str) -> bool:
    return all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in text.split("."))


def is_card(text: str) -> bool:
    digits = _digits(text)
    return 14 <= len(digits) <= 19 and luhn(digits)


def is_phone(text: str) -> bool:
    return 10 <= len(_digits(text)) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Around every at sign, so that long runs of letters are read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """Checked matches of all kinds, by start, then kind."""
    found = [(start, end, 0) for start, end in _emails(text)]
    for kind, pattern, valid in ((1, _IP, _small_parts), (2, _CARD, is_card), (3, _PHONE, is_phone)):
        found += [(*m.span(), kind) for m in pattern.finditer(text) if valid(m[0])]
    return sorted(found, key=lambda s: (s[0], s[2], s[1]))


# Character classes: 0 padding, 1 lower case, 2 upper case, 3 digit, 4 white space, 5 other, then ASCII signs.
_CLASS = np.full(128, 5, dtype=np.uint8)
_CLASS[[9, 10, 11, 12, 13, 32]] = 4
_CLASS[48:58], _CLASS[65:91], _CLASS[97:123] = 3, 2, 1
_signs = [c for c in range(33, 127) if _CLASS[c] == 5]
_CLASS[_signs] = np.arange(6, 6 + len(_signs))
CLASSES = 6 + len(_signs)


def _classes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return np.where(points < 128, _CLASS[np.minimum(points, 127)], np.where(points == 160, np.uint8(4), np.uint8(1)))


def _tags(length: int, spans: list[Span]) -> np.ndarray:
    """0 outside, 1 + 2 kind at the start of a span, 2 + 2 kind inside it."""
    tags = np.zeros(length, dtype=np.int64)
    for start, end, kind in spans:
        tags[start:end] = 2 + 2 * kind
        tags[start] = 1 + 2 * kind
    return tags


def _windows(text: str) -> tuple[list[int], list[np.ndarray]]:
    """Starts and character classes of the overlapping windows that cover the text."""
    classes = _classes(text)
    starts = list(range(0, max(len(text) - (WINDOW - STRIDE), 1), STRIDE))
    return starts, [classes[s : s + WINDOW] for s in starts]


def _tagged(windows: list[np.ndarray], tagger: CharTagger) -> list[np.ndarray]:
    """Tags of every window; windows of like length are read together, so that little is padded."""
    order = sorted(range(len(windows)), key=lambda k: len(windows[k]))
    tags: list[np.ndarray] = [None] * len(windows)
    for at in range(0, len(order), GROUP):
        some = order[at : at + GROUP]
        rows = np.zeros((len(some), len(windows[some[-1]])), dtype=np.uint8)
        for row, k in zip(rows, some):
            row[: len(windows[k])] = windows[k]
        for row, k in zip(tagger.decode(rows), some):
            tags[k] = row[: len(windows[k])]
    return tags


def _reconcile(text: str, starts: list[int], tags: list[np.ndarray], base: list[Span]) -> list[Span]:
    """One set of disjoint spans for the whole text.

    A span counts once per window that saw all of it; of overlapping ones those
    with the most windows, then the longest, stay.  Pattern spans are kept and
    nothing is added on top of them.  Added numbers pass the checks of their kind.
    """
    votes: dict[Span, int] = {}
    for offset, row in zip(starts, tags):
        opened = np.flatnonzero(row % 2 == 1)
        for at in opened:
            end = at + 1
            while end < len(row) and row[end] == row[at] + 1:
                end += 1
            if (at > 0 or offset == 0) and (end < len(row) or offset + end == len(text)):
                span = (int(offset + at), int(offset + end), int(row[at] // 2))
                votes[span] = votes.get(span, 0) + 1
    checks = {0: lambda s: "@" in s or "at" in s.lower(), 1: lambda s: s.count(".") == 3 and _small_parts(s), 2: is_card, 3: is_phone}
    taken = sorted((s, e) for s, e, _ in base)
    added: list[Span] = []
    for start, end, kind in sorted(votes, key=lambda s: (-votes[s], s[0] - s[1], s)):
        piece = text[start:end]
        clear = all(end <= s or e <= start for s, e in taken)
        if clear and (kind != 1 or re.fullmatch(r"[0-9.]+", piece)) and checks[kind](piece):
            taken.append((start, end))
            added.append((start, end, kind))
    return sorted([*base, *added], key=lambda s: (s[0], s[2], s[1]))


def find_spans(texts: list[str], tagger: CharTagger | None) -> list[tuple[list[Span], list[Span]]]:
    """(pattern spans, all spans) of every text."""
    base = [pattern_spans(t) for t in texts]
    out = [(b, b) for b in base]
    if tagger is None:
        return out
    waiting: list[tuple[int, list[int]]] = []
    windows: list[np.ndarray] = []

    def flush() -> None:
        tags = iter(_tagged(windows, tagger))
        for k, starts in waiting:
            out[k] = (base[k], _reconcile(texts[k], starts, [next(tags) for _ in starts], base[k]))
        waiting.clear(), windows.clear()

    for k, text in enumerate(texts):
        if text:
            starts, own = _windows(text)
            waiting.append((k, starts))
            windows += own
            if len(windows) >= WAITING:
                flush()
    flush()
    return out


def _respelled(piece: str, kind: int, rng: np.random.Generator) -> str:
    """Another spelling of a found span, as people write it and patterns miss it."""
    digits = _digits(piece)
    if kind == 0:
        return piece.replace("@", ("(at)", "[at]", " @ ")[rng.integers(3)])
    if kind == 2:
        return (".", "/", "  ")[rng.integers(3)].join(digits[k : k + 4] for k in range(0, len(digits), 4))
    if kind == 3 and len(digits) >= 10:
        area, rest, last = digits[-10:-7], digits[-7:-4], digits[-4:]
        return (f"({area}) {rest}-{last}", f"{area}-{rest}-{last}", f"{area}.{rest}.{last}", f"00{digits}")[rng.integers(4)]
    return piece


def _longer(address: str, rng: np.random.Generator) -> str:
    """The address with longer names before and after its at sign."""
    name, host = address.split("@", 1)
    more = lambda: "".join("abcdefghijklmnopqrstuvwxyz"[k] for k in rng.integers(0, 26, int(rng.integers(0, 30))))
    return f"{name}{more()}@{more()}{host}"


def training_windows(texts: list[str], seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Windows around labelled spans, half of them respelled, and number-like text without any."""
    rng = np.random.default_rng(seed)
    rows, tags = [], []

    def add(text: str, spans: list[Span]) -> None:
        padded = np.concatenate([_classes(text)[:LESSON], np.zeros(LESSON, dtype=np.int64)])[:LESSON]
        rows.append(padded), tags.append(_tags(max(len(text), LESSON), spans)[:LESSON])

    for text in texts:
        for start, end, kind in pattern_spans(text):
            lead = int(rng.integers(1, 30))
            before, after = text[max(0, start - lead) : start], text[end : end + LESSON]
            if _UNSURE.search(before + after):
                continue
            for piece in (text[start:end], _respelled(text[start:end], kind, rng)):
                add(before + piece + after, [(len(before), len(before) + len(piece), kind)])
            if kind == 0:
                piece = _respelled(_longer(text[start:end], rng), kind, rng)
                add(before + piece + after, [(len(before), len(before) + len(piece), kind)])
            token = "".join("0123456789abcdefABCDEF-:/"[k] for k in rng.integers(0, 25, int(rng.integers(2, 24))))
            add(f"{before}{token}{after}", [])
            number = str(rng.integers(0, 10 ** int(rng.integers(1, 8))))
            add(f"{before}{number}{after}", [])
            add(before + after, [])
    return np.array(rows).reshape(-1, LESSON), np.array(tags).reshape(-1, LESSON)


def fit_tagger(docs: DataFrame, sample: int = 350, size: int = 16, seed: int = 3) -> CharTagger | None:
    """Train on at most ``sample`` short surroundings of pattern matches, chosen by hash.

    None when the corpus has no match to learn from.
    """
    first = F.regexp_instr("text", F.lit("@|[0-9]{3}"))
    around = F.substring("text", F.greatest(first - 60, F.lit(1)), F.lit(160))
    pieces = docs.where(first > 0).select(around.alias("text")).distinct()
    rows = pieces.orderBy(F.xxhash64("text"), "text").limit(sample).collect()
    windows, tags = training_windows([r.text for r in rows], seed)
    if not len(windows):
        return None
    rng = np.random.default_rng(seed)
    tagger = CharTagger.new(CLASSES, 1 + 2 * len(KINDS), size, rng)
    tagger.fit(windows, tags, rng, epochs=14, rate=0.02)
    return tagger


SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _by_row(texts: pa.Array, tagger: CharTagger | None) -> tuple[list[str], dict[int, tuple[list[Span], list[Span]]]]:
    """Texts that are not NULL, and their spans by row."""
    hits = pc.indices_nonzero(pc.is_valid(texts)).to_pylist()
    strings = texts.take(pa.array(hits, pa.int64())).to_pylist()
    return strings, dict(zip(hits, find_spans(strings, tagger)))


def with_spans(docs: DataFrame, tagger: CharTagger | None) -> DataFrame:
    """Add ``pattern_spans`` and ``spans``: kind, start and end (exclusive) in characters.

    NULL and empty texts have none; other columns and repeated rows are kept.
    """
    docs = docs.drop("pattern_spans", "spans")
    held, place = docs.sparkSession.sparkContext.broadcast(tagger), docs.columns.index("text")
    named = lambda spans: [{"kind": KINDS[k], "start": s, "end": e} for s, e, k in spans]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, spans = _by_row(batch.column(place), held.value)
            columns = [pa.array([named(spans[r][w]) if r in spans else [] for r in range(batch.num_rows)], _ARROW_SPANS) for w in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "pattern_spans", "spans"])

    added = [T.StructField("pattern_spans", SPANS), T.StructField("spans", SPANS)]
    return docs.mapInArrow(found, T.StructType([*docs.schema.fields, *added]))


def redact(text: str, spans: list[Span]) -> str:
    """Put ``<kind>`` in the place of every span; overlapping spans become one, named after the first."""
    out, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            out += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join(out) + text[done:]


def redacted(docs: DataFrame, tagger: CharTagger | None) -> DataFrame:
    """The same rows and columns with personal data in ``text`` replaced by placeholders."""
    held, place = docs.sparkSession.sparkContext.broadcast(tagger), docs.columns.index("text")

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place)
            strings, spans = _by_row(texts, held.value)
            if spans:
                chosen = np.zeros(batch.num_rows, dtype=bool)
                chosen[list(spans)] = True
                new = pa.array([redact(t, s[1]) for t, s in zip(strings, spans.values())], texts.type)
                texts = pc.replace_with_mask(texts, pa.array(chosen), new)
            yield batch.set_column(place, batch.schema.field(place), texts)

    return docs.mapInArrow(cleaned, docs.schema)
