"""Removal of lines that many documents repeat.

What the corpus holds is kept as sorted runs of line hashes, one for each batch
of documents, in levels: once a level has enough runs they are merged into one
run of the next.  Adding a batch therefore never rewrites the whole index.
Documents are cleaned by an anti-join of their lines with the runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshop.llm.tables import kept

SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HASH = ["hash_a", "hash_b"]


def lines(text: Column) -> Column:
    """A text's lines; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """What makes two lines equal: the line without outer white space, ASCII letters in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACE)), UPPER, LOWER)


def _hashes(key: Column) -> list[Column]:
    """128 bits, so that different lines do not meet even among trillions."""
    return [F.xxhash64(key).alias("hash_a"), F.xxhash64(F.lit(1), key).alias("hash_b")]


class LineRuns:
    """Levels of sorted runs; a run has each line's hash, its number of documents and the last of them."""

    def __init__(self, runs_per_level: int = 4):
        self.runs_per_level = runs_per_level
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, run: DataFrame, level: int = 0) -> None:
        """Add a run, and merge its level into one run of the next when the level is full."""
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.runs_per_level:
            full, self.levels[level] = self.levels[level], []
            self.add(kept(merged(full).sortWithinPartitions(*HASH), "line-runs"), level + 1)

    def repeated(self, min_documents: int) -> DataFrame:
        """Lines that at least `min_documents` documents hold, with the last of these documents."""
        runs = [run for level in self.levels for run in level]
        return (runs[0] if len(runs) == 1 else merged(runs)).where(F.col("documents") >= min_documents)


def merged(runs: list[DataFrame]) -> DataFrame:
    """One run with the totals of several."""
    return reduce(DataFrame.union, runs).groupBy(*HASH).agg(F.sum("documents").alias("documents"), F.max("last_id").alias("last_id"))


def batch_runs(docs: DataFrame, min_chars: int, batches: int) -> list[DataFrame]:
    """One sorted run for each of `batches` parts of the documents, all written in one pass over them."""
    keys = F.array_distinct(F.transform(lines(F.col("text")), line_key))
    found = docs.select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("batch"), F.explode(keys).alias("key")).where(F.char_length("key") >= min_chars)
    runs = found.select("batch", "doc_id", *_hashes(F.col("key"))).groupBy("batch", *HASH).agg(F.count("*").alias("documents"), F.max("doc_id").alias("last_id"))
    stored = kept(runs.sortWithinPartitions("batch", *HASH), "line-batches")
    return [stored.where(F.col("batch") == i).drop("batch") for i in range(batches)]


def without_repeated_lines(docs: DataFrame, min_chars: int = 40, min_documents: int = 5, batches: int = 4) -> DataFrame:
    """Documents without the lines that at least `min_documents` of them repeat.

    A repeated line stays in the document with the largest doc_id that holds
    it, as often as it occurs there, and goes everywhere else.  Only lines of
    at least `min_chars` characters count.  Returns `doc_id`, `text` (the
    remaining lines), `n_lines` (before) and `n_dropped`.

    Every row is a document of its own, so repeated rows count each; those
    with the largest doc_id all keep their lines.  Null doc_ids come last: their
    rows lose a line that `min_documents` hold, unless only they hold it.
    """
    index = LineRuns()
    for run in batch_runs(docs, min_chars, batches):
        index.add(run)
    repeated = index.repeated(min_documents).select(*(F.col(c).alias(f"seen_{c}") for c in HASH), "last_id")
    row = ["doc_id", "text_hash"]  # a repeated doc_id can have another text
    numbered = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(lines(F.col("text"))).alias("line_no", "line"))
    long_lines = numbered.withColumn("key", line_key(F.col("line"))).where(F.char_length("key") >= min_chars).select(*row, "line_no", *_hashes(F.col("key")))
    elsewhere = [F.col(c) == F.col(f"seen_{c}") for c in HASH] + [~F.col("doc_id").eqNullSafe(F.col("last_id"))]
    dropped = long_lines.join(repeated, elsewhere, "left_semi").groupBy(*row).agg(F.collect_set("line_no").alias("dropped"))
    dropped = dropped.select(*(F.col(c).alias(f"dropped_{c}") for c in row), "dropped")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    both = texts.join(dropped, [F.col(c).eqNullSafe(F.col(f"dropped_{c}")) for c in row], "left").withColumn("lines", lines(F.col("text")))
    stays = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    rest = F.array_join(F.transform(stays, lambda i: F.get("lines", i)), "\n")
    return both.select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(rest).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
