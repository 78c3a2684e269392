"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept.  `run` writes every
stage's result under the shared checkpoint folder and reads it back, so a lost
executor or a restarted stage never repeats earlier ones.  Every stage treats
each row as a document of its own, whatever its `doc_id`, and returns the
columns that it was given; a null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshop.llm.language import identified, train
from lakeshop.llm.mixing import mixed_sources
from lakeshop.llm.near_duplicates import near_duplicate_classes
from lakeshop.llm.packing import packed_sequences
from lakeshop.llm.queries import tokenizer_file
from lakeshop.llm.repeated_lines import without_repeated_lines
from lakeshop.llm.tables import kept, read_table


#: Rows per Arrow batch between Spark and Python; whole texts are long, and both sides hold a batch at a time.
BATCH_ROWS = 2_000


def _rows(docs: DataFrame) -> DataFrame:
    """Every row with a `key` of its own, by which the stages decide, and all its columns as the struct `row`.

    Null and repeated `doc_id`s are therefore told apart, and no column name
    can clash.  `docs` must come in the same partitions whenever it is read, as
    stored tables do.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row"))


def _named(rows: DataFrame, *columns: str) -> DataFrame:
    """The keys as `doc_id`, with the given columns of the documents."""
    return rows.select(F.col("key").alias("doc_id"), *(F.col(f"row.{c}").alias(c) for c in columns))


def _with(rows: DataFrame, decisions: DataFrame) -> DataFrame:
    """Rows joined with a table of one decision per key, whose other columns arrive as the struct `decided`."""
    found = decisions.select(F.col("doc_id").alias("decided_key"), F.struct(*(c for c in decisions.columns if c != "doc_id")).alias("decided"))
    return rows.join(found, F.col("key") == F.col("decided_key"))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language of the corpus; those without letters or far from every known language go."""
    rows = _rows(docs)
    texts = rows.select("row", F.col("row.text").alias("text"))
    return identified(texts, train(_named(rows, "text", "lang"))).where(~F.col("found.rejected")).select("row.*")


def distinct_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that others repeat; those of which nothing is left go."""
    rows = _rows(docs)
    changed = _with(rows, without_repeated_lines(_named(rows, "text")))
    text = F.col("decided.text")
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    left = changed.where(F.btrim(text, F.lit(" \t\n\x0b\x0c\r")) != "")
    return left.select(*((new[c] if c in new else F.col("row").getField(c)).alias(c) for c in docs.columns))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate class: the first one in the table."""
    rows = _rows(docs)
    first = near_duplicate_classes(_named(rows, "text")).where("doc_id = class_id").select(F.col("doc_id").alias("kept_key"))
    return rows.join(first, F.col("key") == F.col("kept_key"), "left_semi").select("row.*")


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: some not at all, others up to three times."""
    rows = _rows(docs)
    taken = _with(rows, mixed_sources(_named(rows, "text", "source")).where("copies > 0").select("doc_id", "copies"))
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("decided.copies").cast("int")))).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents and their places in sequences of 4096 tokens.

    Rows are packed one by one: a document that comes three times has three
    sets of pieces, and one without a `doc_id` has pieces without one.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return packed_sequences(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("lines", distinct_lines),
    ("near duplicates", distinct_documents),
    ("source mix", weighted_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
