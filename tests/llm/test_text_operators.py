"""Text operators against brute force over small corpora made up for the tests."""

import os
import random
import re

import pyarrow as pa
import pytest

from eventide.llm import personal_data, pieces, quality_votes, repeated_bytes, repeated_words, similar_documents, template_leaks
from eventide.session import ship_library

SCHEMA = "doc_id long, text string, node string, start int"


@pytest.fixture(scope="module")
def corpus(spark):
    """Random words with copies, shared passages, a long text and odd rows; two columns have clashing names."""
    ship_library(spark)
    rng = random.Random(5)
    words = lambda n: " ".join(rng.choice(["the", "Of", "rain", "sun", "é漢", "x1"]) + str(rng.randrange(40)) for _ in range(n))
    passage, base = words(70), words(120)
    near = base.split()
    near[60] = "changed"
    rows = [base, base, " ".join(near), f"{words(20)} {passage}\n{words(9)}", f"{passage} {words(30)}", words(3), "", None, "   \n", "aa " * 400, words(4000)]
    rows += [f"{words(5)} {passage} {words(5)} {passage}"]
    return [(k, text, "n", 1) for k, text in enumerate(rows)] + [(None, base, None, None)]


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def first_places(docs, elements, length):
    first = {}
    for doc, text, *_ in docs:
        items = elements(text)
        for k in range(len(items) - length + 1):
            first.setdefault(tuple(items[k : k + length]), (doc, k))
    return first


def test_repeated_words_match_brute_force(spark, corpus):
    rows = repeated_words.without_repeated_passages(spark.createDataFrame(corpus, SCHEMA)).collect()
    known = [r for r in corpus if r[0] is not None]
    first, got = first_places(known, split, 50), {r.doc_id: r for r in rows}
    assert len(rows) == len(corpus)
    for doc, text, *_ in known:
        words = split(text)
        gone = {j for k in range(len(words) - 49) if first[tuple(words[k : k + 50])][0] < doc for j in range(k, k + 50)}
        assert (got[doc].n_words, got[doc].n_removed) == (len(words), len(gone))
        assert got[doc].text == " ".join(w for j, w in enumerate(words) if j not in gone)
    assert got[None].n_removed == 0


@pytest.mark.parametrize("crowd", [0, 500])
def test_repeated_bytes_match_brute_force(spark, corpus, monkeypatch, crowd):
    monkeypatch.setattr(repeated_bytes, "CROWD", crowd)
    rows = repeated_bytes.without_repeated_strings(spark.createDataFrame(corpus, SCHEMA)).collect()
    known = [r for r in corpus if r[0] is not None]
    data = lambda text: (text or "").encode()
    first, got = first_places(known, data, 100), {r.doc_id: r for r in rows}
    for doc, text, *_ in known:
        raw = data(text)
        gone = {j for k in range(len(raw) - 99) if first[tuple(raw[k : k + 100])] < (doc, k) for j in range(k, k + 100)}
        assert bytes(got[doc].kept) == bytes(b for j, b in enumerate(raw) if j not in gone)
        assert (got[doc].n_bytes, got[doc].n_removed) == (len(raw), len(gone))
        assert got[doc].n_spans == sum(j - 1 not in gone for j in gone)


def test_similar_documents_match_brute_force(spark, corpus):
    rows = similar_documents.similar_documents(spark.createDataFrame(corpus, SCHEMA)).collect()
    sets = {}
    for doc, text, *_ in corpus:
        words = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {doc: doc for doc in sets if doc is not None}
    for _ in component:
        for a in component:
            for b in component:
                if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {d: (len(s), component.get(d)) for d, s in sets.items()}
    assert component[1] == component[2] == 0


def test_one_document_of_each_group_stays(spark, corpus):
    kept = similar_documents.one_of_each(spark.createDataFrame(corpus + corpus[:1], SCHEMA))
    ids = sorted(r.doc_id for r in kept.where("doc_id is not null").collect())
    assert ids[:2] == [0, 3] and len(ids) == len(set(ids))
    assert kept.columns == ["doc_id", "text", "node", "start"] and kept.where("doc_id is null").count() == 1


def test_different_texts_with_one_id_are_no_copies(spark):
    ship_library(spark)
    words = lambda mark: " ".join(f"{mark}{k}" for k in range(30))
    rows = [(3, words("a")), (7, words("a")), (7, words("b")), (7, words("b").upper()), (7, words("c")), (9, words("c"))]
    kept = similar_documents.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text.lower()) for r in kept) == [(3, words("a")), (7, words("b")), (7, words("c"))]


def test_empty_tables_give_empty_results(spark):
    ship_library(spark)
    none = spark.createDataFrame([], SCHEMA)
    assert repeated_words.without_repeated_passages(none).count() == 0
    assert repeated_bytes.without_repeated_strings(none).count() == 0
    assert similar_documents.similar_documents(none).count() == 0
    assert personal_data.with_spans(none, personal_data.fit_tagger(none)).count() == 0
    assert template_leaks.find_leaks(none, spark.createDataFrame([], "item_id long, text string")).count() == 0


# The question, its variants and the names in them are made up for the test.
QUESTION = "If Alice walks 12 km in 3 hours and then rests for 3 hours how far does she walk per hour on average"


def test_reworded_numbers_names_and_units_are_found(spark):
    ship_library(spark)
    docs = spark.createDataFrame(
        [
            (1, f"Some words before. {QUESTION} and after."),
            (2, QUESTION.replace("Alice", "Robert").replace("12 km", "20 miles").replace("3", "5")),
            (3, QUESTION.replace("3", "5", 1)),  # a copy with one of two equal numbers changed
            (4, "If it rains in the morning and then stops how far does the water run per hour"),
            (5, QUESTION.upper()),
            (6, None),
            (7, QUESTION.replace("12", "5").replace("3", "5")),  # two numbers became equal
        ],
        "doc_id long, text string",
    )
    found = template_leaks.find_leaks(docs, spark.createDataFrame([(9, QUESTION), (9, QUESTION), (8, None)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.reparameterised) for r in found.collect()} == {(1, 9, False), (2, 9, True), (3, 9, False), (5, 9, False), (7, 9, True)}
    assert {r.doc_id for r in template_leaks.without_leaks(docs, spark.createDataFrame([(9, QUESTION)], "item_id long, text string")).collect()} == {4, 6}


def test_short_questions_are_found_inside_longer_documents(spark):
    ship_library(spark)
    texts = ["He asked: What is the capital of France? Nobody in the room knew it.", "What is the capital of France", "The capital of France is what he saw on that day"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    questions = spark.createDataFrame([(1, "What is the capital of France?"), (2, "who saw the old red barn"), (3, "is what he saw on")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in template_leaks.find_leaks(docs, questions).collect()} == {(0, 1), (1, 1), (2, 3)}


def test_questions_of_mostly_numbers_are_found_word_for_word(spark):
    ship_library(spark)
    sums, heap = "What is 15 % of 240 plus 3 % of 90", "Add 3 kg 4 kg 5 kg 6 kg 7 kg and tell how much the whole heap of apples"
    texts = [f"The first task was this one. {sums}? It took long.", sums.replace("240", "250").replace("90", "70"), heap, heap.translate(str.maketrans("34567", "45678"))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = template_leaks.find_leaks(docs, spark.createDataFrame([(1, sums), (2, heap), (3, "Is 7 plus 12 19")], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.reparameterised) for r in found.collect()} == {(0, 1, False), (2, 2, False), (3, 2, True)}


# Addresses and numbers below are made up for the test.
def test_pattern_spans_and_their_checks():
    found = lambda text: [(personal_data.KINDS[k], text[s:e]) for s, e, k in personal_data.pattern_spans(text)]
    assert found("write a.b@mail.example.com, or c@x") == [("email", "a.b@mail.example.com")]
    assert found("10.0.0.255 10.0.0.256 1.2.3") == [("ip", "10.0.0.255")]
    assert found("4539 1488 0343 6467 and 4539148803436468") == [("card", "4539 1488 0343 6467")]
    assert found("call +1 (555) 010-9999 or +12") == [("phone", "+1 (555) 010-9999")]
    assert found("a" * 200_000 + "1" * 200_000) == []


def test_tagger_learns_other_spellings():
    rng = random.Random(2)
    lines = [f"please call {rng.choice(['me', 'him', 'us'])} at +1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)} before noon or later" for _ in range(120)]
    windows, tags = personal_data.training_windows(lines)
    np = pytest.importorskip("numpy")
    tagger = personal_data.CharTagger.new(personal_data.CLASSES, 9, 12, np.random.default_rng(1))
    tagger.fit(windows, tags, np.random.default_rng(1), epochs=10, rate=0.02)
    held_out, wanted = personal_data.training_windows([line.replace("noon", "six") for line in lines[:30]], seed=8)
    assert (tagger.decode(held_out) == wanted).all(axis=1).mean() > 0.85
    (base, spans), = personal_data.find_spans([lines[0]], tagger)
    assert set(base) <= set(spans) and personal_data.redact("a +1 b", [(2, 4, 3)]) == "a <phone> b"


def test_spelled_out_addresses_are_found_wherever_they_stand():
    np = pytest.importorskip("numpy")
    rng = random.Random(4)
    name = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(3, 9)))
    lines = [f"{name()} {name()} write to {name()}.{name()}@{name()}.example.org before noon or later" for _ in range(150)]
    tagger = personal_data.CharTagger.new(personal_data.CLASSES, 9, 16, np.random.default_rng(1))
    tagger.fit(*personal_data.training_windows(lines), np.random.default_rng(1), epochs=10, rate=0.02)
    address = "maria.winterbottom(at)correspondence.example.org"  # made up for the test
    texts = [f"{'so it is ' * words}write to {address} before noon or later" for words in (0, 1, 3, 40, 190, 195, 199, 222, 226, 500)]
    for text, (base, spans) in zip(texts, personal_data.find_spans(texts, tagger)):
        assert base == [] and [text[s:e] for s, e, _ in spans] == [address]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_equal_the_library_and_decode_to_the_text(spark, corpus, vocabulary):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = corpus + [(90, "  two  spaces \n\n<s> 😀 aaaaaaaaaaaaaaa\ttab ", None, None)]
    both = pieces.decoded(pieces.encoded(spark.createDataFrame(rows, SCHEMA), vocabulary), vocabulary).collect()
    for row in both:
        assert row.piece_ids == model.encode(row.text or "") and row.decoded == (row.text or "")
    checked = pieces.encoded(spark.createDataFrame([*rows, (91, "a▁b", None, None)], SCHEMA), vocabulary, checked="same").collect()
    assert {row.doc_id for row in checked if not row.same} == {91}  # a mark in a text returns as a space


def test_unigram_path_has_the_highest_score():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.0, "ab": -2.5, "▁a": -3.5, "aba": -3.0, "ba": -3.2}
    words = pieces.Vocabulary({p: k for k, p in enumerate(scores)}, scores, 100, False, [p.encode() for p in scores])

    def best(text):
        return max(((scores[text[:k]] + best(text[k:])) for k in range(1, len(text) + 1) if text[:k] in scores), default=0.0 if not text else -1e9)

    names = list(scores)
    for text, ids in words.encode_words(["▁abab", "▁aba", "▁abba", "▁b"]).items():
        assert "".join(names[k] for k in ids) == text and abs(sum(scores[names[k]] for k in ids) - best(text)) < 1e-9


def test_quality_is_learned_from_labels(spark, data_root):
    ship_library(spark)
    folder = f"{data_root}/sf0.01"
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    model = quality_votes.fit_quality(docs, labels.where("doc_id % 3 != 1"))
    scored = quality_votes.score_quality(docs, model).join(labels, "doc_id").where("doc_id % 3 = 1").collect()
    assert sum((r.quality_score >= 0.5) == (r.quality == 1) for r in scored) / len(scored) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (2, "a")], "doc_id long, text string")
    assert all(0 <= r.quality_score <= 1 for r in quality_votes.score_quality(odd, model).collect())
