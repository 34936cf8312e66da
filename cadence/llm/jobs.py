"""Jobs over a folder of input tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm import byte_level, filter_audit, language, packing, passages, repeated_bytes, secrets, subword, top_k, url_rules
from cadence.llm import fill_in_middle as middle
from cadence.llm import near_documents as near
from cadence.llm.near_vectors import near_duplicate_vectors

#: (host, path, verdict)
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def byte_level_tokenizer() -> str:
    """Path of the byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.pack_documents(table(spark, root, "documents"), byte_level_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, root, "documents").withColumn("held_out", language.held_out(F.col("doc_id")))
    model = language.fit_on_documents(docs.where(~F.col("held_out")))
    return language.identify(docs.select("doc_id", "held_out", "text"), model, keep_text=False)


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts by kind, a checksum of the known forms, and all spans."""
    found = secrets.find_secrets(table(spark, root, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *map(count, secrets.KINDS),
        F.sha2(secrets.listed(known), 256).alias("base_sha256"),
        secrets.listed(F.col("secrets")).alias("spans"),
    )


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = table(spark, root, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches, by whole-number inner product, of every hundredth vector among all others."""
    vectors = table(spark, root, "embeddings").where(top_k.usable(F.col("embedding")))
    scaled = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(1024 * x.cast("double"))).alias("values"))
    return top_k.top_k(scaled.where(F.col("vec_id") % 100 == 0), scaled)


def encode_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document as SentencePiece ids with merge dropout, and whether they decode to its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return subword.encode_documents(table(spark, root, "documents"), model)


def near_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates of every document, and which one of each class is kept."""
    return near.near_duplicate_classes(table(spark, root, "documents"))


def find_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Where documents hold passages that others hold too, and which document keeps each."""
    return passages.repeated_passages(table(spark, root, "documents"))


def remove_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without strings of 100 bytes that occur earlier in the corpus."""
    found = repeated_bytes.remove_repeated_bytes(table(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """How many near-duplicates of its own label every vector has, and its group of them."""
    return near_duplicate_vectors(table(spark, root, "embeddings"))


def fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged for training to fill in the middle, as checksums of the result and of the text rebuilt from it."""
    docs = table(spark, root, "documents").select("doc_id", middle.fill_in_middle(F.col("text"), F.col("doc_id")).alias("parts"))
    return docs.select("doc_id", "parts.*").select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def encode_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Every document as byte-level BPE ids, and as the text decoded from them: counts and checksums."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return byte_level.encode_and_decode(table(spark, root, "documents"), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def audit_filters(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove per language, in every order in which they can be applied."""
    docs = table(spark, root, "documents").select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part"))
    return filter_audit.audit_orders(filter_audit.failed_filters(docs), table(spark, root, "labels"))
