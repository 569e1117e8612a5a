"""The operators applied to the standard corpus tables ``documents``, ``pages``, ``benchmark`` and
``labels``: each function takes the session and the folder of the tables and returns one result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import byte_bpe, decontamination, language_id, license_scan, lm_scoring, piece_bpe, quality, secret_scan, simhash, token_blocks, warc
from cohortkit.workspace import run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _id_bucket(n: int) -> Column:
    """CRC-32 of the document id's digits modulo ``n``; a null id counts as an empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % n


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    scanned = license_scan.scan_licenses(_table(spark, folder, "documents").select("doc_id", "text"))
    found = F.col("license")
    return scanned.select(
        "doc_id",
        found["n_words"].alias("n_words"),
        found["n_phrases"].alias("n_base"),
        found["first_word"].alias("first_word"),
        found["last_word"].alias("last_word"),
        F.array_join(found["phrase_labels"], ",").alias("base_labels"),
        F.array_join(found["labels"], ",").alias("labels"),
        found["score"].alias("score"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a third of the documents is held out of training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", _id_bucket(3) == 1)
    model = language_id.train(docs.where(~F.col("held_out")))
    found = language_id.predict_languages(docs.select("doc_id", "text", "held_out"), model)
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in documents: one row per document and passage."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, _table(spark, folder, "benchmark"))
    return found.select("doc_id", F.col("leak.item").alias("item_id"), "leak.start", "leak.end", "leak.edits")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Known and random-looking secrets of every document."""
    found = secret_scan.scan_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    known = secret_scan.span_list(F.col("secrets.known"))
    return found.select(
        "doc_id",
        "secrets.n_assign",
        "secrets.n_access",
        "secrets.n_hex",
        F.sha2(known.cast("binary"), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("secrets.spans")).alias("spans"),
    )


def archive_revisits(spark: SparkSession, folder: str) -> DataFrame:
    """The records of deduplicated web archives of all pages, read back from the archives."""
    archives = run_dir(spark, "warc-archives")
    warc.write_archives(_table(spark, folder, "pages").select("page_id", "url", "html"), archives)
    return warc.read_archives(spark, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(_table(spark, folder, "documents").select("doc_id", "text"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), F.col("component").alias("component_id"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document, and whether the rules keep it."""
    docs = _table(spark, folder, "documents").select("doc_id", "lang", "text")
    counts = [f"quality.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return quality.judge(docs, _table(spark, folder, "labels")).select("doc_id", *counts, "base_failed", "kept")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from their block files."""
    files = run_dir(spark, "token-blocks")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_blocks.write_token_blocks(_table(spark, folder, "documents"), files, tokenizer, end_id=2)
    return token_blocks.read_documents(spark, files)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document; a tenth of the documents is held out of training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", (_id_bucket(10) != 0).alias("training"))
    return lm_scoring.score(docs, "training").select("doc_id", (~F.col("training")).alias("held_out"), "lm.*")


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's tokens and of the text decoded from them."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = byte_bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return byte_bpe.decode(encoded.select("doc_id", "ids"), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(byte_bpe.packed(F.col("ids"), ranks), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def piece_encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's SentencePiece ids and of the text decoded from them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    encoded = piece_bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), model)
    return piece_bpe.decode(encoded.select("doc_id", "ids"), model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
