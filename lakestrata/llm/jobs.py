"""Corpus jobs over a folder of tables: one function per report, (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.llm import (chat, code_search, decontaminate, language, lines, mixing, negatives, repeats, simhash,
                            token_files, toxicity, url_filter, vector_codes, vectors)
from lakestrata.session import scratch_path
from lakestrata.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_TEXT = 2
TOXIC_SCORE = 0.7
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
             "net/fr/": "block"}


def share(key: str, parts: int) -> Column:
    """A fixed number from 0 to ``parts`` - 1 for every key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def held_out(key: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the part that models don't learn from; false without a key."""
    return F.coalesce(share(key, parts) == part, F.lit(False)).alias("held_out")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document consists of passages of 400 bytes that occur elsewhere too."""
    found = repeats.repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", (F.size("spans") / 2).cast("long").alias("n_spans"),
                        "kept_sha256")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and return where each one lies, with a checksum."""
    return token_files.checksums(write_tokens(read_table(spark, data_dir, "documents")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten rows with the nearest sign codes for every twentieth embedding."""
    rows = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("key"), code_search.sign_code(F.col("embedding")).alias("code"))
    return code_search.nearest_codes(rows, rows.where(F.col("key") % 20 == 0)).withColumnRenamed("query", "vec_id")


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations as training texts, without snapshots that longer ones contain."""
    return chat.format_chats(read_table(spark, data_dir, "conversations"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; the held-out fifth took no part in the profiles."""
    docs = read_table(spark, data_dir, "documents")
    profiles = language.learn_profiles(docs.where(share("doc_id", 5) != 0))
    found = language.identify(docs.select("doc_id", "text"), profiles)
    return found.select("row.doc_id", F.col("out.lang").alias("lang_pred"), "out.score").select(
        "doc_id", held_out("doc_id", 5, 0), "lang_pred", "score")


def write_tokens(docs: DataFrame) -> DataFrame:
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return token_files.write_token_files(docs, scratch_path(docs.sparkSession, "tokens"), tokenizer,
                                         END_OF_TEXT)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    marked = decontaminate.find_benchmark_text(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        read_table(spark, data_dir, "benchmark"))
    return marked.select("row.doc_id", "out.n_words", "out.n_hit",
                         F.size("out.items").cast("long").alias("n_items"), "out.items_sha256",
                         (F.col("out.n_hit") > 0).alias("contaminated"))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.Model | None:
    """Trained on labelled documents outside the held-out third."""
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"),
                                 read_table(spark, data_dir, "labels"), share("doc_id", 3) != 1)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; the held-out third took no part in training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, data_dir))
    return scored.select("row.doc_id", "out.score").select(
        "doc_id", held_out("doc_id", 3, 1), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that repeats an earlier one, equal or nearly so, with the line it repeats."""
    return lines.repeated_lines(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the mix of all sources takes every document."""
    return mixing.mix_report(read_table(spark, data_dir, "documents"))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, some of whose labels are shifted by one."""
    key, label = F.col("vec_id"), F.col("label")
    rows = read_table(spark, data_dir, "embeddings").select(
        key.alias("key"), F.when(key % 7 == 0, (label + 1) % 10).otherwise(label).alias("label"),
        vectors.integer_vector(F.col("embedding")).alias("vector"), (key % 100 == 0).alias("anchor"))
    return negatives.mine_hard_negatives(rows).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("negative").alias("negative_id"), "positive_score", "negative_score")


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings with their errors, and a hash of the codebooks."""
    rows = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("key"), "label", vectors.integer_vector(F.col("embedding")).alias("vector"))
    coded, codebooks = vector_codes.compress_vectors(rows)
    return coded.select(F.col("key").alias("vec_id"), "code", "error", "label_error",
                        F.lit(vector_codes.codebook_hash(codebooks)).alias("codebooks_sha256"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's URL by URL_RULES, then by words in its host."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = url_filter.rule_table(pages, URL_RULES).unionByName(url_filter.unwanted_sites(pages))
    return url_filter.judge_urls(pages, rules).select("row.page_id", "host", "path", "rule", "verdict")
