"""Join of documents whose sets of word shingles are similar.

A MinHash signature is cut into trees.  Within a tree, documents that agree on
a prefix of their values are neighbours, as in a trie over the sorted
signatures.  Long prefixes find only the closest texts, so the prefix is
shortened until a pair at the threshold is found with the wanted probability.
Neighbours are then compared exactly, on their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshop.functions.graph import components
from lakeshop.llm.tables import kept
from lakeshop.llm.words import mixed, run_hashes, small_batches, word_hashes

LONG, LONGS = T.LongType(), T.ArrayType(T.LongType())
TREES = 12
LONGEST_PREFIX = 10
#: Members of one neighbourhood that a task compares at a time.
BLOCK = 100


def prefix_length(threshold: float, recall: float, trees: int = TREES) -> int:
    """The longest prefix at which some tree holds a pair of `threshold` similarity with probability `recall`."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of `size` words; a shorter text is one run."""
    return np.unique(run_hashes(words, min(size, len(words)))) if len(words) else np.zeros(0, "u8")


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    hashes, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    for start, end in zip((ends - counts).tolist(), ends.tolist()):
        yield shingles(hashes[start:end], size)


def _schema(docs: DataFrame, **fields: T.DataType) -> T.StructType:
    return T.StructType([docs.schema["doc_id"], *(T.StructField(k, v) for k, v in fields.items())])


def signatures(docs: DataFrame, size: int, trees: int, prefix: int) -> DataFrame:
    """Per document: `set_a` and `set_b`, which identify its shingle set, and `keys`, its prefix in every tree.

    Documents without words have nulls in all three.
    """
    odd = mixed(np.arange(1, trees * prefix + 1, dtype="u8")).reshape(trees, prefix) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in small_batches(whole):
                sets = list(_shingle_sets(batch.column(1), size))
                filled = np.array([len(s) > 0 for s in sets])
                a, b, keys = (np.zeros(n, "i8") for n in (len(sets), len(sets), (len(sets), trees)))
                if filled.any():
                    flat = np.concatenate(sets)
                    sizes = np.array([len(s) for s in sets])[filled]
                    starts = np.cumsum(sizes) - sizes
                    a[filled] = np.bitwise_xor.reduceat(flat, starts).view("i8")
                    b[filled] = np.add.reduceat(mixed(flat), starts).view("i8")
                    for tree in range(trees):
                        key = np.zeros(len(starts), "u8")
                        for multiplier in odd[tree]:  # multiplying by an odd number permutes the hashes
                            key = mixed(key + np.minimum.reduceat(flat * multiplier, starts))
                        keys[filled, tree] = key.view("i8")
                arrays = [pa.array(x, mask=~filled) for x in (a, b)]
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype="i4") * trees), pa.array(keys.ravel()), mask=pa.array(~filled))
                yield pa.RecordBatch.from_arrays([batch.column(0), *arrays, lists], ["doc_id", "set_a", "set_b", "keys"])

    return docs.select("doc_id", "text").mapInArrow(sign, _schema(docs, set_a=LONG, set_b=LONG, keys=LONGS))


def neighbourhoods(sets: DataFrame) -> DataFrame:
    """Pairs of blocks to compare: `tree`, `key`, `low`, `high`, `own` (the document's block) and `doc_id`.

    A neighbourhood of up to BLOCK documents is one block.  A larger one is
    dealt into blocks, and each pair of blocks is compared by a task of its
    own, so none is ever cut off or held by one task.
    """
    members = sets.select("doc_id", F.posexplode("keys").alias("tree", "key"))
    sizes = members.groupBy("tree", "key").count().where("count > 1").select("tree", "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    dealt = members.join(sizes, ["tree", "key"]).withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    return dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "doc_id", "tree", "key", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    )


def overlaps(sets: list[np.ndarray], chunk: int = 1 << 13) -> np.ndarray:
    """Number of shingles that each two of the sets share."""
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, times = np.unique(flat, return_inverse=True, return_counts=True)
    shared = times[place] > 1
    owner, place = owner[shared], np.unique(place[shared], return_inverse=True)[1]
    out = np.zeros((len(sets), len(sets)), "f4")
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, chunk):
        a, b = np.searchsorted(place, [start, start + chunk])
        part = np.zeros((len(sets), chunk), "f4")
        part[owner[a:b], place[a:b] - start] = 1
        out += part @ part.T
    return out.astype("i8")


def linked(doc: np.ndarray, copies: np.ndarray, own: np.ndarray, tree: int, keys: np.ndarray, sets: list[np.ndarray], low: int, high: int, threshold: float):
    """Verified links of one pair of blocks: documents with one, their links, and the first document of their group.

    A pair that an earlier tree also holds is left to that tree, so each link
    counts once.
    """
    sizes = np.array([len(s) for s in sets])
    common = overlaps(sets)
    close = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-9
    if low != high:
        close &= own[:, None] != own[None, :]
    for earlier in range(tree):
        close &= keys[:, None, earlier] != keys[None, :, earlier]
    np.fill_diagonal(close, False)
    root = np.arange(len(doc))
    while True:  # the smallest reachable position, by repeated spreading
        spread = np.minimum(root, np.where(close, root[None, :], len(doc)).min(1))
        spread = spread[spread]
        if (spread == root).all():
            break
        root = spread
    with_link = np.flatnonzero(close.any(1))
    return doc[with_link], close[with_link] @ copies, doc[root[with_link]]


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5, recall: float = 0.995) -> DataFrame:
    """Near-duplicate class of every document: `doc_id`, `class_id`, `n_links`.

    Two documents are linked if the Jaccard similarity of their sets of
    `shingle_words`-word shingles is at least `threshold`.  `n_links` counts a
    document's links, copies included.  A class holds all documents joined by
    links, directly or through others, and is named for its smallest doc_id.

    Rows with equal shingle sets are handled as one text, however many there
    are.  A text of fewer words than a shingle is one shingle.  Documents with
    no words (null and empty texts included) link to nothing.  Rows that
    repeat a doc_id are one document if their texts are equal.  Rows without
    doc_id link to nothing and keep a null class.
    """
    prefix = prefix_length(threshold, recall)
    signed = kept(signatures(docs, shingle_words, TREES, prefix), "near-duplicate-signatures")
    known = signed.where("keys is not null and doc_id is not null")
    same = ["set_a", "set_b"]
    sets = known.groupBy(same).agg(F.min("doc_id").alias("first_id"), F.count_distinct("doc_id").alias("copies"), F.max("keys").alias("keys"))
    sets = kept(sets, "near-duplicate-sets")
    places = kept(neighbourhoods(sets.withColumnRenamed("first_id", "doc_id")), "near-duplicate-places")
    wanted = places.select("doc_id").distinct().join(sets.withColumnRenamed("first_id", "doc_id"), "doc_id").select(F.col("doc_id").alias("wanted_id"), *same, "copies", "keys")
    found = links_between(places, with_shingles(docs, wanted, shingle_words), threshold)
    found = kept(found, "near-duplicate-links")
    groups = components(found.select("doc_id", "group_id"))
    per_set = found.groupBy("doc_id").agg(F.sum("links").alias("links")).join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "right")
    classes = sets.join(per_set.withColumnRenamed("doc_id", "first_id"), "first_id", "left").select(
        *(F.col(c).alias(f"class_{c}") for c in same),
        F.coalesce("component", "first_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return signed.join(classes, [F.col(c) == F.col(f"class_{c}") for c in same], "left").select(
        "doc_id",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("class_id"),
        F.when(F.col("doc_id").isNotNull(), F.col("n_links")).otherwise(0).alias("n_links"),
    ).na.fill(0, ["n_links"])


def with_shingles(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The wanted documents with their shingles packed into `shingles`."""
    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id") == F.col("wanted_id")).select("doc_id", "text", "set_a", "set_b", "copies", "keys")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in small_batches(whole):
                sets = list(_shingle_sets(batch.column(1), size))
                a = np.array([np.bitwise_xor.reduce(s) for s in sets], "u8").view("i8")
                same = a == batch.column("set_a").to_numpy()  # a repeated doc_id can have another text
                columns = [batch.column(0), pa.array([s.tobytes() for s in sets], pa.binary()), batch.column("copies"), batch.column("keys")]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "shingles", "copies", "keys"]).filter(pa.array(same))

    return texts.mapInArrow(pack, _schema(texts, shingles=T.BinaryType(), copies=LONG, keys=LONGS))


def links_between(places: DataFrame, contents: DataFrame, threshold: float) -> DataFrame:
    """Verified links from every pair of blocks: `doc_id`, `links`, `group_id`."""
    unit = ["tree", "key", "low", "high"]

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        doc, own = group["doc_id"].to_numpy(), group["own"].to_numpy()
        doc, first = np.unique(doc, return_index=True)
        keys = group["keys"].combine_chunks().flatten().to_numpy().reshape(-1, TREES)[first]
        sets = [np.frombuffer(group["shingles"][int(i)].as_py(), "u8") for i in first]
        tree, low, high = (group[c][0].as_py() for c in ("tree", "low", "high"))
        ids, links, root = linked(doc, group["copies"].to_numpy()[first], own[first], tree, keys, sets, low, high, threshold)
        return pa.table({"doc_id": ids, "links": pa.array(links, pa.int64()), "group_id": root})

    kind = places.schema["doc_id"].dataType.simpleString()
    return places.join(contents, "doc_id").groupBy(*unit).applyInArrow(compare, f"doc_id {kind}, links long, group_id {kind}")
