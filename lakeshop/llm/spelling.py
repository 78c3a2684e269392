"""Group the spelling variants of words: near words found in a trie of letter-group counts.

Letters fall into sixteen groups, and a word's counts per group, taken group
after group, are its path in a trie.  One inserted, deleted or replaced letter
raises at most one count by one and lowers at most one.  A depth-first search
that may spend one surplus and one deficit therefore meets every word at one
edit's distance; the words in the leaves it reaches are compared letter by letter.

The counts of the first groups are the key by which Spark deals the trie out.
A word visits the subtrees that it can reach, and a subtree with many words or
visitors is dealt in blocks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshop.llm.tables import kept

GROUPS = 16
#: Groups whose counts make the key of a subtree.
KEY_GROUPS = 4
#: Words of a subtree, and visitors to it, that one task handles at a time.
BLOCK_WORDS = 20_000
BLOCK_VISITORS = 200_000
#: Rounds in which forms are followed to their roots; each doubles the length covered.
ROOT_ROUNDS = 5
LETTERS = r"[A-Za-zÀ-ÿ]+"


def letter_runs(docs: DataFrame) -> DataFrame:
    """Every run of Latin letters in every text, A to Z in lower case: `doc_id`, `word`, one row per occurrence."""
    runs = F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", F.explode(runs).alias("run")).select("doc_id", F.translate("run", upper, upper.lower()).alias("word"))


def word_counts(words: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """How often each word of at least `min_length` letters occurs: `word`, `n` (`min_count` at least).  Null words are left out."""
    counted = words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= min_count)


def path(word: str) -> bytes:
    """The word's letters per group, in the order of the groups."""
    counts = bytearray(GROUPS)
    for letter in word:
        counts[ord(letter) % GROUPS] = min(counts[ord(letter) % GROUPS] + 1, 255)
    return bytes(counts)


def reachable(key: bytes) -> Iterator[tuple[bytes, int, int]]:
    """Keys at or after `key` that one edit may lead to, and the surplus and deficit left to spend."""
    yield key, 1, 1
    for up in range(-1, len(key)):
        for down in range(-1, len(key)):
            if up == down:
                continue
            other = bytearray(key)
            if up >= 0 and key[up] < 255:
                other[up] += 1
            if down >= 0:
                if not key[down]:
                    continue
                other[down] -= 1
            if other > key:  # the pair is found once, from its smaller key
                yield bytes(other), int(up < 0), int(down < 0)


def one_edit(a: str, b: str) -> bool:
    """Whether the words differ by exactly one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    if len(a) == len(b):
        return i < len(a) and a[i + 1 :] == b[i + 1 :]
    return len(a) + 1 == len(b) and a[i:] == b[i + 1 :]


def _visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word once as a member of its own subtree and once as a visitor of every subtree it may reach."""
    for whole in batches:
        for start in range(0, whole.num_rows, 2_000):
            batch = whole.slice(start, 2_000)
            rows = []
            for i, word in enumerate(batch.column(0).to_pylist()):
                key = path(word)[:KEY_GROUPS]
                rows.append((i, key, -1, -1))
                rows.extend((i, *reached) for reached in reachable(key))
            at, keys, up, down = zip(*rows)
            words = batch.take(pa.array(at))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(up, pa.int32()), pa.array(down, pa.int32()), *words.columns], ["key", "up", "down", "word", "n"])


def _search(node, rest: bytes, level: int, up: int, down: int, leaves: list) -> None:
    """Add the leaves below `node` whose counts differ from `rest` by at most the given surplus and deficit."""
    if level == len(rest):
        leaves.append(node)
        return
    count = rest[level]
    if count in node:
        _search(node[count], rest, level + 1, up, down, leaves)
    if up and count + 1 in node:
        _search(node[count + 1], rest, level + 1, 0, down, leaves)
    if down and count and count - 1 in node:
        _search(node[count - 1], rest, level + 1, up, 0, leaves)


def _near_pairs(cell: pa.Table) -> pa.Table:
    """The pairs of one block: every visitor with the members one edit away, in both directions."""
    trie: dict = {}
    visitors = defaultdict(list)
    for up, down, word, n in zip(*(cell.column(c).to_pylist() for c in ("up", "down", "word", "n"))):
        whole = path(word)
        if up >= 0:
            visitors[whole, up, down].append((word, n))
            continue
        node = trie
        for count in whole[KEY_GROUPS:-1]:
            node = node.setdefault(count, {})
        node.setdefault(whole[-1], []).append((word, n))
    key = cell.column("key")[0].as_py()
    found = []
    for (whole, up, down), words in visitors.items():
        leaves: list[list] = []
        _search(trie, whole[KEY_GROUPS:], 0, up, down, leaves)
        inside = whole[:KEY_GROUPS] == key
        for word, n in words:
            found += [(word, n, other, m) for leaf in leaves for other, m in leaf if (not inside or word < other) and one_edit(word, other)]
    a, n, b, m = zip(*found) if found else ((), (), (), ())
    return pa.table({"word": pa.array(a + b, pa.string()), "near": pa.array(b + a, pa.string()), "near_n": pa.array(m + n, pa.int64())})


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one edit apart, in both directions: `word`, `near`, `near_n`.

    `words` holds distinct words and their counts `n`.
    """
    visits = words.select("word", "n").mapInArrow(_visits, "key binary, up int, down int, word string, n long")
    member = F.col("up") < 0
    sizes = visits.groupBy("key").agg(F.count_if(member).alias("members"), F.count_if(~member).alias("visitors")).where("members > 0")
    blocks = sizes.select(
        "key", F.ceil(F.col("members") / BLOCK_WORDS).cast("int").alias("member_blocks"), F.ceil(F.col("visitors") / BLOCK_VISITORS).cast("int").alias("visitor_blocks")
    )
    own = lambda count: F.array(F.pmod(F.xxhash64("word"), F.col(count)).cast("int"))
    every = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    dealt = visits.join(blocks, "key").select(
        "key", "up", "down", "word", "n",
        F.explode(F.when(member, own("member_blocks")).otherwise(every("member_blocks"))).alias("member_block"),
        F.when(member, every("visitor_blocks")).otherwise(own("visitor_blocks")).alias("visitor_block"),
    ).withColumn("visitor_block", F.explode("visitor_block"))
    return dealt.groupBy("key", "member_block", "visitor_block").applyInArrow(_near_pairs, "word string, near string, near_n long")


def spelling_forms(words: DataFrame, ratio: int = 5) -> DataFrame:
    """The usual spelling of every word: `word`, `form`, `root`, `n`, `n_near`, `form_n`.

    `words` holds distinct words and their counts `n`.  A word's `form` is the
    most frequent word one edit away (ties: the first in code-point order) if
    that occurs `ratio` times as often, else null; `root` is where following
    forms ends.  Counts grow by `ratio` with each step, so with a ratio of five
    and counts below 10^22 a chain has fewer than the 32 links that are followed.
    """
    words = kept(words.select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best"))
    known = F.coalesce(-F.col("best.n") >= ratio * F.col("n"), F.lit(False))
    found = kept(
        words.join(best, "word", "left").select(
            "word", F.when(known, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(known, -F.col("best.n")).alias("form_n")
        ),
        "word-forms",
    )
    links = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(ROOT_ROUNDS):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = kept(links.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")
    return found.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
