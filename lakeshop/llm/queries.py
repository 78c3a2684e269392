"""Runnable jobs of the corpus operators: `(spark, folder)` to a DataFrame over the whole table.

The tables are `documents` (`doc_id`, `text`, `lang`, `source`), `embeddings`
(`vec_id`, `embedding`) and `pages` (`page_id`, `url`, `html`).  Tokenizer files
are looked up in the folder that the environment variable TOKENIZER_DIR names,
unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshop.llm.byte_pairs import decoded, encoded, read_ranks
from lakeshop.llm.exact_search import highest_products
from lakeshop.llm.language import identified, train
from lakeshop.llm.main_text import extracted_text
from lakeshop.llm.mixing import mixed_sources
from lakeshop.llm.near_duplicates import near_duplicate_classes
from lakeshop.llm.near_search import nearest_vectors
from lakeshop.llm.packing import packed_sequences
from lakeshop.llm.repeated_lines import without_repeated_lines
from lakeshop.llm.tables import read_table
from lakeshop.llm.tokens import token_counts


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of `limit` tokens."""
    counts = token_counts(read_table(spark, folder, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def document_packing(spark: SparkSession, folder: str, tokenizer: str | None = None, capacity: int = 4096) -> DataFrame:
    """Every document's token pieces, packed into as few training sequences as possible."""
    return packed_sequences(read_table(spark, folder, "documents"), tokenizer or tokenizer_file("word_bpe_49k.json"), capacity)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's lines before and after dropping those that others repeat, with a digest of the rest."""
    cleaned = without_repeated_lines(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def top_inner_products(spark: SparkSession, folder: str, k: int = 20, every: int = 20, scale: int = 64) -> DataFrame:
    """The `k` best matches of every `every`-th vector among all others, on components scaled to integers."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.when(finite, F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))))
    return highest_products(vectors.withColumn("embedding", whole), F.col("vec_id") % every == 0, k)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the sources at target weights takes from every document."""
    mix = mixed_sources(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; one document in five is held out from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs.where(~held_out))
    return identified(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.coalesce("found.lang", F.lit("und")).alias("lang_pred"), "found.score", "found.rejected"
    )


def nearest_neighbours(spark: SparkSession, folder: str, k: int = 10, every: int = 100) -> DataFrame:
    """The `k` nearest vectors of every `every`-th one among all others."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % every == 0, k)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extracted_text(read_table(spark, folder, "pages"))


def document_byte_pairs(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Every document encoded by ranked merges and decoded again: number of tokens, digests of the ids and of the bytes."""
    vocabulary = read_ranks(ranks or tokenizer_file("byte_bpe_50k.tiktoken"))
    return encoded(read_table(spark, folder, "documents"), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2(decoded("ids", vocabulary), 256).alias("decoded_sha256"),
    )
