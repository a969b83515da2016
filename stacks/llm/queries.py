"""One job per operator over the tables in a folder, as flat results.

Each takes a session and a folder holding ``{table}.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stacks.llm import conversations, first_fit, importance, inner_product, language, licenses, main_text, mixing, packing, personal_data, sharding, shingle_join, vector_dedup
from stacks.session import materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings with equal labels, with their links and components."""
    return vector_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens stand in sequences of 2048, with checksums of the ids."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), tokenizer_file())
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "_task", "_turn"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of near equal size."""
    return sharding.shard_documents(_table(spark, folder, "documents"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return shingle_join.near_duplicates(_table(spark, folder, "documents"))


def top_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector."""
    return inner_product.top_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def _learned_from(docs: DataFrame) -> DataFrame:
    return docs.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model trained on four fifths of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = language.train(_learned_from(docs))
    return language.identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def _place(kind: str):
    return lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    places = {kind: F.transform(kind, _place(kind)) for kind in [*personal_data.FORMATS, personal_data.FOUND]}
    base = F.concat(*(places[kind] for kind in personal_data.FORMATS))
    counts = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in personal_data.FORMATS]
    return found.select("doc_id", *counts, F.sha2(F.array_join(base, ",").cast("binary"), 256).alias("base_sha256"),
                        F.array_join(F.concat(base, places[personal_data.FOUND]), ",").alias("spans"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.with_copies(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_articles(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def representative_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twentieth of the documents that is most like the benchmark, with every document's weight."""
    drawn = importance.importance_sample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """The faults of each conversation, the cheapest edits that mend them, and a checksum of the result.

    Takes rows of (conv_id, turn, role, text).  A conversation of which nothing
    is left has the checksum of an empty text.
    """
    audits = materialize(conversations.audit(turns))
    digests = conversations.digests(conversations.repair(turns, audits)).toDF("_id", "_sha256")
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    joined = audits.join(digests, F.col("conv_id").eqNullSafe(F.col("_id")), "left")
    return joined.select(*audits.columns, F.coalesce("_sha256", nothing).alias("repaired_sha256"))


def first_fit_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens stand in sequences of 1024, with checksums of the ids."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), tokenizer_file(), 1024)
    return first_fit.pack_in_groups(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))
