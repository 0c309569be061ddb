"""The operators with production settings, each over its whole table.

Each function takes a session and the folder that holds the tables as
``<name>.parquet``, and returns one row per input row with digests that are
easy to compare between runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    byte_bpe,
    chunk_dedup,
    contamination,
    html_text,
    language_scores,
    merkle,
    periodic_runs,
    record_files,
    secret_scan,
    sharding,
    simhash,
    toxicity,
    url_rules,
)
from salesmart.llm.batches import tokenizer_file
from salesmart.session import shared_dir

#: The id written after each document.
END_OF_DOCUMENT = 2
#: Documents with at least this toxicity score count as toxic.
TOXIC_FROM = 0.7
#: Shards that documents are dealt to.
SHARDS = 16
#: Which sites to take pages from: verdict, host and path.
SITE_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records, read them back and sum up each record."""
    target = shared_dir(spark, "records", uuid.uuid4().hex)
    documents = _table(spark, folder, "documents")
    record_files.write_records(documents, target, tokenizer_file("byte_bpe_50k.json"), END_OF_DOCUMENT)
    return record_files.read_records(spark, target, as_bytes=True).select(
        "doc_id",
        "start",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to take each page, by the site rules."""
    return url_rules.judge_urls(_table(spark, folder, "pages"), SITE_RULES)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and the groups that they form."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, distance=3)


def held_out(doc_id: Column) -> Column:
    """A third of all documents, whose labels are only for measuring."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, folder: str) -> dict:
    """The toxicity network, trained on labelled documents that aren't held out."""
    labels = _table(spark, folder, "labels")
    return toxicity.learn(_table(spark, folder, "documents"), labels, ~held_out(F.col("doc_id")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document."""
    weights = toxicity_model(spark, folder)
    scored = _table(spark, folder, "documents").select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        toxicity.toxicity_score(spark, weights, F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, by its id."""
    placed = sharding.assign_shards(_table(spark, folder, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = contamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.col("passages.item_id")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        contamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which of equal documents stays."""
    return chunk_dedup.exact_duplicates(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, folder, "pages")
    texts = html_text.extract_text(pages, html_text.learn(pages))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How predictable each document is, given the whole corpus."""
    return language_scores.language_scores(_table(spark, folder, "documents"))


def manifest_proofs(documents: DataFrame) -> DataFrame:
    """Check each document, with the text as it was ``seen_text`` later, against the manifest of all documents."""
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaf, claimed = merkle.leaf_hash(*fields, "text"), merkle.leaf_hash(*fields, "seen_text")
    return merkle.verify_rows(documents, leaf, claimed).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"
    )


def repeated_words(documents: DataFrame) -> DataFrame:
    """The periodic runs of every document, the strongest one, and a digest of what is left without repetitions."""
    found = periodic_runs.find_runs(documents).withColumn("best", periodic_runs.strongest(F.col("runs")))
    length, period = F.col("best.length"), F.col("best.period")
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.concat_ws("", F.transform(line, lambda text: F.concat(text, F.lit("\n"))))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("best.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets stand in every document: those of fixed patterns, and strings that look random."""
    documents = _table(spark, folder, "documents")
    model = secret_scan.learn(secret_scan.labelled_samples(documents))
    fixed = F.filter("secrets", lambda s: s["kind"] != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(secrets: Column) -> Column:
        return F.concat_ws(",", F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    return secret_scan.find_secrets(documents, model).select(
        "doc_id",
        *map(count, ["assign", "access", "hex"]),
        F.sha2(listed(fixed), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents by byte-level BPE, decode the ids and digest both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode(_table(spark, folder, "documents"), ranks).drop("token_ends")
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
