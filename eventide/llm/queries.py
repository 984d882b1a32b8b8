"""Saved queries over the training-data tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import filter_audit, page_text, personal_data, pieces, quality_votes, repeated_bytes, repeated_lines, repeated_words
from eventide.llm import target_sampling, template_leaks, url_rules, vector_tree
from eventide.llm import similar_documents as similarity
from eventide.session import ship_library

URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_library(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return vector_tree.search(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def held_out(doc_id="doc_id"):
    """Rows kept apart for measuring: a third of all ids, by checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out third."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(~held_out())
    scored = quality_votes.score_quality(docs, quality_votes.fit_quality(docs, labels), "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length."""
    pages = page_text.extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and checksum of the pattern matches, and all spans found."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.with_spans(docs, personal_data.fit_tagger(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(listed("pattern_spans"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark questions found in documents, word for word or with other numbers, names and units."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return template_leaks.find_leaks(docs, _table(spark, folder, "benchmark"))


def piece_model(folder: str | None = None) -> pieces.Vocabulary:
    """The merge vocabulary in the tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return pieces.Vocabulary.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text again."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    rows = pieces.encoded(docs, piece_model(), checked="round_trip")
    return rows.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "round_trip", "piece_ids")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that an earlier document already has, in passages of 50 words or more."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    kept = repeated_words.without_repeated_passages(docs)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that lie in a 100-byte string standing earlier in the corpus."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    kept = repeated_bytes.without_repeated_strings(docs)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by at least 80 % common five-word shingles."""
    return similarity.similar_documents(_table(spark, folder, "documents").select("doc_id", "text"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes from every language, in every order of the filters."""
    docs = _table(spark, folder, "documents").select("doc_id", "lang", "text")
    return filter_audit.audit_filters(filter_audit.filter_failures(docs, _table(spark, folder, "labels")))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many of them go because many documents share them, and what stays."""
    rows = repeated_lines.with_keep_bitmaps(_table(spark, folder, "documents"))
    text = F.coalesce(F.when(F.col("keep").isNull(), F.col("text")).otherwise(repeated_lines.kept_text(F.col("text"), F.col("keep"))), F.lit(""))
    return rows.select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words are distributed like those of the benchmark."""
    return target_sampling.sample_like(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
