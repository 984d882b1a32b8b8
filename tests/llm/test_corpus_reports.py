"""Filter audit, shared lines and target sampling against brute force over texts made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import crc, filter_audit, queries, repeated_lines, target_sampling
from eventide.session import ship_library

# lane, place and keep clash with names that the operators use themselves
SCHEMA = "doc_id long, lang string, text string, lane int, place string, keep int, score double"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rows_of(texts, langs=("en", "de", None, "")):
    return [(k, langs[k % len(langs)], text, 1, "x", 2, 0.5) for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def session(spark):
    ship_library(spark)
    return spark


def test_popcounts_match_plain_sums():
    words = np.random.default_rng(1).integers(0, 1 << 32, 1001, dtype=np.uint32)
    for n in (0, 1, 2, 3, 1001):
        assert filter_audit.positional_popcounts(words[:n]).tolist() == [sum(int(w) >> b & 1 for w in words[:n]) for b in range(32)]


def audit_texts():
    rng = random.Random(3)
    words = lambda n, kinds: " ".join(f"w{rng.randrange(kinds)}" for _ in range(n))
    texts = [words(250, 9999), words(250, 20), words(5, 9), words(250, 9999) + " #", "ABC " * 210, "", None, " \n", "é" * 3]
    texts += [words(300, 9999).upper()] * 3 + [texts[0], texts[0], texts[1], "ABC $"] + [words(rng.randrange(150, 260), 150) for _ in range(20)]
    return texts + ["", None, "a " * 30000]


def brute_audit(rows, quality, toxic):
    first, fails, parts = {}, {}, defaultdict(list)
    for doc, lang, text, *_ in rows:
        text, words = text or "", words_of(text)
        failed = {"A"} if len(words) < 200 else set()
        failed |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
        failed |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 3 * len(text) else set()
        failed |= {"D"} if re.search("[#$%&*|]", text) else set()
        failed |= {"E"} if text in first else set()
        first.setdefault(text, doc)
        fails[doc] = failed
        parts[lang or ""].append(doc)
    want = {}
    for part, docs in parts.items():
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = list(docs)
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in fails[d]]
                left = [d for d in left if name not in fails[d]]
                shapley[name] += len(gone)
                redundant = sum(name in fails[d] for d in docs) - len(gone)
                only = sum(fails[d] == {name} for d in docs)
                want[part, "".join(order), step] = [len(left), len(gone), redundant, only, len(quality & set(gone)), len(toxic & set(gone))]
        for (p, order, step), row in want.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return want


def test_filter_audit_matches_brute_force(session):
    rows = rows_of(audit_texts())
    labels = [(k, k % 3 % 2, int(k % 5 == 0)) for k in range(0, 30)] + [(3, None, None), (None, 1, 1), (999, 1, 1)]
    table = session.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(filter_audit.filter_failures(session.createDataFrame(rows, SCHEMA).repartition(3), table))
    good, toxic = {d for d, q, _ in labels if q}, {d for d, _, t in labels if t}
    assert {tuple(r)[:3]: list(r)[3:] for r in got.collect()} == brute_audit(rows, good, toxic)


def test_filter_audit_of_odd_tables(session):
    labels = session.createDataFrame([], "doc_id long, quality int, toxic int")
    audit = lambda rows: filter_audit.audit_filters(filter_audit.filter_failures(session.createDataFrame(rows, SCHEMA), labels))
    assert audit([]).collect() == []
    repeated = [r for r in audit([(1, "en", "x", 1, "", 1, 1.0)] * 2 + [(None, "en", "x", 1, "", 1, 1.0)]).collect() if r.filter_order == "EABCD" and r.step == 1]
    assert [(r.kept, r.removed) for r in repeated] == [(2, 1)]


def line_texts():
    rng = random.Random(4)
    common = ["Terms and conditions apply to every single order" + " x" * k for k in range(4)]
    texts = []
    for k in range(400):
        lines = [f"only here {k} " + "y" * rng.randrange(60) for _ in range(rng.randrange(4))]
        lines += [f" {common[0].upper()}\t"] * (k % 3) + [common[1]] * (k % 100 == 0) + [common[2]] * (k % 80 == 0) + ["short line"]
        rng.shuffle(lines)
        texts.append("\n".join(lines))
    return texts + ["", None, "\n\n", common[3] + "Ä", (common[0] + "\n") * 3000]


def brute_lines(rows):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})
    held = defaultdict(set)
    for doc, _, text, *_ in rows:
        for line in (text or "").split("\n"):
            held[key(line)].add(doc)
    out = {}
    for doc, _, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(held[key(x)]) < 5 or doc == max(held[key(x)])]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


@pytest.mark.parametrize("lanes", [1, 3, 64])
def test_shared_lines_match_brute_force(session, monkeypatch, lanes):
    monkeypatch.setattr(repeated_lines, "LANES", lanes)
    rows = rows_of(line_texts())
    out = repeated_lines.with_keep_bitmaps(session.createDataFrame(rows, SCHEMA))
    text = F.when(F.col("keep").isNull(), F.coalesce("text", F.lit(""))).otherwise(repeated_lines.kept_text(F.col("text"), F.col("keep")))
    assert {r[0]: tuple(r)[1:] for r in out.select("doc_id", "n_lines", "n_dropped", text).collect()} == brute_lines(rows)


def test_shared_lines_of_repeated_and_missing_ids(session):
    line = "a line that is certainly long enough to be compared"
    rows = rows_of([line] * 5) + [(0, "en", line, 1, "", 1, 1.0), (0, "en", "other\n" + line, 1, "", 1, 1.0), (None, "en", line, 1, "", 1, 1.0)]
    out = repeated_lines.with_keep_bitmaps(session.createDataFrame(rows, SCHEMA)).collect()
    dropped = Counter((r.doc_id, r.n_lines, r.n_dropped) for r in out)
    assert dropped == {(0, 1, 1): 2, (0, 2, 1): 1, (1, 1, 1): 1, (2, 1, 1): 1, (3, 1, 1): 1, (4, 1, 0): 1, (None, 1, 0): 1}
    assert repeated_lines.with_keep_bitmaps(session.createDataFrame([], SCHEMA)).count() == 0


def test_checksums_match_zlib():
    data = np.random.default_rng(2).integers(0, 256, 5000, dtype=np.uint8)
    start = np.array([0, 0, 1, 7, 63, 100, 0, 4999])
    end = np.array([1, 64, 66, 8, 191, 229, 5000, 5000])
    assert crc.crc32_spans(data, start, end).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(start, end)]


@pytest.mark.parametrize("longest", [1, 3])
def test_target_sampling_matches_brute_force(session, longest):
    rng = random.Random(6)
    words = lambda n: "".join(rng.choice(["Rain", "sun", "é漢", "x1", "{a}", "b" * 200]) + rng.choice([" ", "-", ", ", "\n"]) for _ in range(n))
    texts = [words(rng.randrange(0, 60)) for _ in range(150)] + ["", None, "... !", "q" * 5000, words(5000)]
    rows, target = rows_of(texts + texts[:9]), ["rain rain b", None, "X1 sun", ""]
    features = lambda text: [
        " ".join(found[k : k + n])
        for found in [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))]
        for n in range(1, longest + 1)
        for k in range(len(found) - n + 1)
    ]
    bucket = lambda feature: zlib.crc32(feature.encode()) % 50
    corpus = Counter(bucket(f) for r in rows for f in features(r[2]))
    aimed = Counter(bucket(f) for t in target for f in features(t))
    gain = lambda b: math.floor(1000 * math.log((aimed[b] + 1) * (corpus.total() + 50) / ((corpus[b] + 1) * (aimed.total() + 50))))
    want, enough = {}, []
    for doc, _, text, *_ in rows:
        found = features(text)
        weight = sum(gain(bucket(f)) for f in found)
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want[doc] = [len(found), weight, score, None]
        if len(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")) >= 20:
            enough.append((-score, doc))
    for rank, (_, doc) in enumerate(sorted(enough)[: 30 * len(enough) // 100], 1):
        want[doc][3] = rank
    docs = session.createDataFrame(rows, SCHEMA).repartition(4)
    got = target_sampling.sample_like(docs, session.createDataFrame([(t,) for t in target], "text string"), 30, longest, 50)
    assert {r[0]: list(r)[1:] for r in got.collect()} == want


def test_target_sampling_of_odd_tables(session):
    target = session.createDataFrame([], "text string")
    assert target_sampling.sample_like(session.createDataFrame([], SCHEMA), target).collect() == []
    rows = [(None, "en", "word " * 30, 1, "", 1, 1.0)] + [(1, "en", "word " * 30, 1, "", 1, 1.0)] * 10
    ranks = [(r.doc_id, r.rank) for r in target_sampling.sample_like(session.createDataFrame(rows, SCHEMA), target).collect()]
    assert Counter(ranks) == {(None, None): 1, (1, None): 9, (1, 1): 1}


def test_saved_queries_match_brute_force_on_stored_tables(session, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = [(r.doc_id, r.lang, r.text) for r in session.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect()]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    lines = queries.shared_lines(session, folder)
    assert lines.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
    assert {r[0]: tuple(r)[1:] for r in lines.collect()} == {d: (n, gone, digest(kept)) for d, (n, gone, kept) in brute_lines(docs).items()}
    labels = session.read.parquet(f"{folder}/labels.parquet").collect()
    good, toxic = {r.doc_id for r in labels if r.quality == 1}, {r.doc_id for r in labels if r.toxic == 1}
    audit = queries.filter_interactions(session, folder).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in audit} == brute_audit(docs, good, toxic)
    drawn = [r for r in queries.documents_like_benchmark(session, folder).collect() if r["rank"]]
    enough = sum(len(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")) >= 20 for _, _, t in docs)
    assert sorted(r["rank"] for r in drawn) == list(range(1, enough // 10 + 1))
    assert [r.doc_id for r in sorted(drawn, key=lambda r: r["rank"])] == [r.doc_id for r in sorted(drawn, key=lambda r: (-r.score, r.doc_id))]
