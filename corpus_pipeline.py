"""Prepare documents for training a language model, stage by stage.

Each stage reads what the one before it kept, and its result is written before
the next one starts, so that a stage can be repeated on its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import byte_bpe, chunk_dedup, contamination, queries, simhash, toxicity
from salesmart.llm.batches import tokenizer_file
from salesmart.llm.staging import few_rows_at_once, only_rows, with_row_key
from salesmart.operators.staging import Staged
from salesmart.session import shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that the toxicity network rejects; null and empty texts stay."""
    weights = queries.toxicity_model(spark, sf_dir)
    name = "toxicity"
    while name in docs.columns:
        name += "_"
    scored = docs.withColumn(name, toxicity.toxicity_score(spark, weights, F.col("text")))
    return scored.where(F.col(name) < queries.TOXIC_FROM).drop(name)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each set of equal texts, the one with the smallest id; repeated rows go too.

    Null texts are equal to empty ones. A document without an id stays only if all of its set have none.
    """
    rows, key = with_row_key(docs)
    found = chunk_dedup.exact_duplicates(rows, id_col=key)
    return only_rows(rows, key, found.where(~F.col("kept")).select(key))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints link up, the one with the smallest id.

    Null, empty and blank texts form one group or join one. A document without
    an id stays only if all of its group have none.
    """
    rows, key = with_row_key(docs)
    found = simhash.near_duplicates(rows, shingle=3, distance=3, id_col=key)
    return only_rows(rows, key, found.where(F.col(key) != F.col("component_id")).select(key))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those of which benchmark passages make up a twentieth or more.

    Null and empty texts stay, and ids don't matter.
    """
    rows, key = with_row_key(docs)
    found = contamination.find_passages(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col=key)
    hit = contamination.is_contaminated(F.col("n_hit"), F.col("n_words"))
    return only_rows(rows, key, found.where(hit).select(key))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``token_ids``, ``token_ends`` and ``text``, as the ids decode to it, of every document.

    Null and empty texts have no tokens and decode to an empty text; null ids are kept.
    Encoding and decoding are jobs of their own. In one job, each task would need
    a Python worker for either at the same time.
    """
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    stage = Staged(spark, "tokens")
    with few_rows_at_once(spark):
        encoded = stage.write(byte_bpe.encode(docs, ranks), compression="zstd")
        decoded = byte_bpe.decode(encoded, ranks, out_col="text")
        stored = stage.write(decoded.withColumn("text", F.col("text").cast("string")), compression="zstd")
    stage.drop(1)  # the ids are in the second table too
    return stored


#: The stages in order. Each function takes a session, the documents so far and
#: the folder with the other tables.
STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark contamination", drop_contaminated),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    target = shared_dir(spark, "pipeline", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
