"""The operators of this package applied to whole document tables: jobs of (spark, data_dir).

``data_dir`` is a folder of ``<table>.parquet`` exports: ``documents`` (doc_id, text, lang, source,
n_chars), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding, label).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (
    language_id, lattice_lm, manifest, ngram_join, packing, quality_fm, quality_rules, source_mixing, token_counts, tokens, url_cascade,
    vector_codes, warc,
)
from cohortlens.sources.tables import fresh_path, materialize


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def id_fold(id_col: str, folds: int) -> Column:
    """A fold number that depends on the id alone, so train and test rows never mix between runs."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a third of the ids (``held_out``) never trains the model."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", id_fold("doc_id", 3) == 1)
    model = language_id.train_language_model(docs.where(~F.col("held_out")))
    return language_id.identify_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def document_rule_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and the standard policy's verdict for every document."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    ledger = quality_rules.apply_policy(quality_rules.rule_ledger(docs))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.BASE.keeps(F.col("failed_rules"))).alias("base_failed"), "kept", "failed_rules",
    )


def near_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates and the number of links of every document."""
    return ngram_join.ngram_jaccard_join(_read(spark, data_dir, "documents").select("doc_id", "text"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix with source weights 5, 2, 1 in turn takes."""
    sized = materialize(source_mixing.sized_documents(_read(spark, data_dir, "documents")))
    taken = source_mixing.with_copies(sized, source_mixing.mixing_plan(sized, weights=(5, 2, 1)))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("n_copies")).alias("taken"), "source")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in windows of 2048 token ids: its pieces, with a checksum of their ids."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    pieces = packing.pack_documents(docs, tokens.tokenizer_path("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of every document; a seventh of the ids (``held_out``) is never learned from."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text").withColumn("held_out", id_fold("doc_id", 7) == 2)
    vocabulary = tokens.tokenizer_path("byte_bpe_50k.tiktoken")
    return lattice_lm.score_texts(docs, docs.where(~F.col("held_out")), vocabulary)


def document_quality(spark: SparkSession, data_dir: str, accept: float = 0.3) -> DataFrame:
    """The quality score of every document; a fifth of the ids (``held_out``) never trains it."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    labels = _read(spark, data_dir, "labels").where(id_fold("doc_id", 5) != 0)
    scored = quality_fm.score_quality(docs, quality_fm.train_quality_model(docs, labels))
    return scored.select("doc_id", (id_fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= accept).cast("int").alias("predicted"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used: by address rules, unwanted hosts and addresses known for junk."""
    pages = _read(spark, data_dir, "pages")
    unwanted = url_cascade.hosts_named(pages, ("adult", "ads", "bets", "casino", "pills", "spam"))
    judged = url_cascade.judge_urls(
        pages.select("page_id", "url"), block=("net/", "example.com/de/"), allow=("example.net/en/", "org/fr/"),
        blocked_hosts=unwanted, blocked_addresses=url_cascade.junk_addresses(pages),
    )
    return judged.select("page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every page to WARC archives in a new folder and lists what the archives hold."""
    warc.register(spark)
    folder = fresh_path(spark, "page_archives")
    warc.page_records(_read(spark, data_dir, "pages").select("page_id", "url", "html")).write.format("warc").mode("append").save(folder)
    records = spark.read.format("warc").option("payload", "false").load(folder).where(F.col("record_type").isin("response", "revisit"))
    page = lambda uri: F.substring_index(uri, ":", -1).cast("long")
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proof for every document, and whether it would show a change of letter case.

    Of a third of the ids (by checksum), the text is put in lower case before its proof is checked.
    """
    docs = _read(spark, data_dir, "documents").select("doc_id", "text", "lang", "source", "n_chars")
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    checked = F.when(id_fold("doc_id", 3) == 0, lower).otherwise(F.col("text"))
    record = lambda text: manifest.row_digest("doc_id", "source", "lang", "n_chars", text)
    proved = manifest.merkle_manifest(docs.select("doc_id", "lang", record("text").alias("leaf"), record(checked).alias("found")), "leaf", "lang", "doc_id")
    proved = proved.withColumn("folded_root", manifest.folded_root("found", "siblings"))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", manifest.digest(manifest.proof_text("siblings")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in 16 bytes, with its squared error and that of all vectors of its label."""
    rows = _read(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    books = vector_codes.train_codebooks(rows)
    coded = vector_codes.with_key_sum(materialize(vector_codes.encode_vectors(rows, books)), "label", "error", "label_error")
    return coded.select("vec_id", "code", "error", "label_error", F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str, most: int = 512) -> DataFrame:
    """The number of tokens of every document, and whether it exceeds a limit."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    n_tokens = token_counts.token_count("text", tokens.tokenizer_path("byte_bpe_50k.json"))
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), n_tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > most)
