"""Near-duplicate documents by BagMinHash signatures, banding and exact verification.

A document is the multiset of its runs of five words.  BagMinHash (Ertl, 2018)
draws a Poisson process over every shingle's weight and time: the weight axis is
discretised to whole repeats and halved hierarchically into bands of 1, 1, 2, 4, ...
repeats, each with a process of its own, so a shingle with weight w visits about
log w bands.  Each point falls into one of the signature's components, and the
earliest point of each component is its value.  Two signatures agree in a component
with a probability equal to the weighted Jaccard similarity.

Documents that agree in a whole band of components meet in a bucket.  There they are
compared with one pivot, not all with all, and the links are joined to classes.  What is left
are buckets whose members are not all in one class.  Their members are matched exactly by
prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
2008): with the shingles of each document in one order, rarest first, two similar documents
share one near the beginning of both, and its places bound how many they can share in all.
So variants of one text that are not similar enough are told apart without being compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.llm.words import hashed_words, mix, shingle_hashes, slices
from spokewise.operators.graphs import connected_components
from spokewise.operators.lineage import cut

SHINGLE = 5
BANDS, ROWS = 24, 6
#: So many documents can be named to every task.
BROADCAST_NODES = 4_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _bags(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, hash and weight of every distinct shingle of each document."""
    doc = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    both = np.sort((doc << np.uint64(44)) | (hashes >> np.uint64(20)))
    first = np.flatnonzero(np.r_[True, both[1:] != both[:-1]]) if len(both) else np.empty(0, np.int64)
    weight = np.diff(np.r_[first, len(both)])
    return (both[first] >> np.uint64(44)).astype(np.int64), both[first] & np.uint64((1 << 44) - 1), weight


def bag_min_hash(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_docs: int,
                 size: int) -> np.ndarray:
    """Signatures of ``size`` components, one row per document; infinite where it has no shingle.

    Points are drawn up to a time by which a document's components are likely
    to be filled, and up to twice that time again for those that are not.
    """
    earliest = np.full((n_docs, size), np.inf)
    total = np.bincount(doc, weights=weight, minlength=n_docs)
    until = size * (np.log(size) + 3) / np.maximum(total, 1)
    todo = total > 0
    # Bands [0, 1), [1, 2), [2, 4), ... of each shingle's weight.
    n_bands = 1 + np.ceil(np.log2(weight)).astype(np.int64)
    item = np.repeat(np.arange(len(doc)), n_bands)
    band = np.arange(len(item)) - np.repeat(np.cumsum(n_bands) - n_bands, n_bands)
    low = np.where(band > 0, 1 << np.maximum(band - 1, 0), 0)
    width = np.maximum(low, 1)
    seed = mix(shingle[item] + _STEP * (band + 1).astype(np.uint64))
    while todo.any():
        live = np.flatnonzero(todo[doc[item]])
        at = np.zeros(len(live))
        turn = np.zeros(1, np.uint64)
        while len(live):
            turn += _STEP
            draw = mix(seed[live] + turn)
            at = at - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / width[live]
            soon = at < until[doc[item[live]]]
            live, at, draw = live[soon], at[soon], mix(draw[soon])
            level = low[live] + ((draw >> np.uint64(32)) % width[live].astype(np.uint64)).astype(np.int64)
            under = level < weight[item[live]]
            place = doc[item[live]] * size + ((draw & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64)
            np.minimum.at(earliest.reshape(-1), place[under], at[under])
        todo &= np.isinf(earliest).any(axis=1)
        until *= 2
    return earliest


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's signature, 16 bits of every component; null where it has no word."""
    for batch in batches:
        texts = batch.column("text")
        for a, b in slices(texts):
            part = batch.slice(a, b - a)
            doc, shingle, weight = _bags(*shingle_hashes(*hashed_words(texts.slice(a, b - a)), SHINGLE))
            times = bag_min_hash(doc, shingle, weight, b - a, BANDS * ROWS)
            short = mix(times.view(np.uint64)).astype(np.uint16)
            own = [None if empty else row.tobytes() for row, empty in zip(short, np.isinf(times[:, 0]))]
            yield pa.RecordBatch.from_arrays([part.column("node"), part.column("copy"), pa.array(own, pa.binary())],
                                             names=["node", "copy", "sketch"])


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every document and band; equal buckets mean equal components."""
    salt = mix(np.arange(1, BANDS + 1, dtype=np.uint64) + np.full(BANDS, ROWS, np.uint64) * _STEP)
    for batch in batches:
        sketch = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint16).reshape(-1, BANDS, ROWS)
        keys = np.broadcast_to(salt, (batch.num_rows, BANDS))
        for k in range(ROWS):
            keys = mix(keys + sketch[:, :, k])
        nodes = batch.column("node").take(pa.array(np.repeat(np.arange(batch.num_rows), BANDS)))
        yield pa.RecordBatch.from_arrays([pa.array(keys.reshape(-1).view(np.int64)), nodes], names=["bucket", "node"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's shingles, a repeated one hashed anew at each repeat, sorted."""
    for batch in batches:
        texts = batch.column("text")
        for a, b in slices(texts):
            doc, shingle, weight = _bags(*shingle_hashes(*hashed_words(texts.slice(a, b - a)), SHINGLE))
            again = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
            marked = mix(np.repeat(shingle, weight) + again.astype(np.uint64) * _STEP)
            ends = np.searchsorted(np.repeat(doc, weight), np.arange(b - a + 1))
            sets = [np.sort(marked[i:j]).tobytes() for i, j in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("node").slice(a, b - a), pa.array(sets, pa.binary())],
                                             names=["node", "shingles"])


def _each_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for every shingle of each document, with the number of them."""
    for batch in batches:
        for node, own in zip(batch.column("node"), batch.column("shingles")):
            own = np.frombuffer(own.as_buffer(), np.int64)
            yield pa.RecordBatch.from_arrays([pa.repeat(node, len(own)), pa.array(np.full(len(own), len(own))),
                                              pa.array(own)], names=["node", "size", "shingle"])


def _may_reach(threshold: float, rest: Column, size: Column, other_size: Column) -> Column:
    """Whether documents of these sizes can be similar if they share at most ``rest`` shingles."""
    return (1 + threshold) * rest >= threshold * (size + other_size) - 1e-6


def leading_shingles(sets: DataFrame, threshold: float) -> DataFrame:
    """``shingle, node, size, rest``: the shingles by which a document meets all similar ones.

    A document's shingles are ordered by the number of documents that hold them, and ``rest``
    counts those from this one on.  Two similar documents meet in the first that they
    share, and share no more than the lesser ``rest``.
    """
    each = sets.mapInArrow(_each_shingle, f"node {sets.schema['node'].dataType.simpleString()}, size bigint, shingle bigint")
    # Shingles of one document come first in its order and meet nobody.
    shared = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    onward = Window.partitionBy("node").orderBy(F.col("_n").desc(), F.col("shingle").desc())
    return (each.join(shared, "shingle").withColumn("rest", F.row_number().over(onward))
            .filter(_may_reach(threshold, F.col("rest"), F.col("size"), threshold * F.col("size")))
            .select("shingle", "node", "size", "rest"))


def _similar(threshold: float):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                if min(len(x), len(y)) < threshold * max(len(x), len(y)):
                    keep.append(False)
                    continue
                both = np.sort(np.concatenate([x, y]), kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(shared >= threshold * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(keep, pa.bool_())],
                                             names=["a", "b", "linked"])
    return check


def classes(docs: DataFrame, key: str = "doc_id", text: str = "text", *,
            threshold: float = 0.8) -> DataFrame:
    """``key, class_id, is_first`` for every row: documents linked by similarity, transitively.

    ``class_id`` is the smallest key of the class and ``is_first`` marks its row.  Two
    documents are linked if the weighted Jaccard similarity of their five-word
    shingles, in lower case, is at least ``threshold``; a shorter text is one shingle.
    Bands find a pair at the default threshold with a probability above 0.999.  Texts without
    a word, null ones included, are never linked, and rows with a null key get a null
    class.  Rows that share a key count as one document.
    """
    rows = docs.select(F.col(f"`{key}`").alias("node"), F.md5(F.col(f"`{text}`")).alias("copy"),
                       F.col(f"`{text}`").alias("text"))
    node_type = docs.schema[key].dataType.simpleString()
    signed = cut(rows.mapInArrow(_sketches, f"node {node_type}, copy string, sketch binary"))
    # Equal texts are one member from here on, under their smallest key.
    texts = cut(signed.filter("sketch IS NOT NULL AND node IS NOT NULL").groupBy("copy").agg(
        F.min("node").alias("node"), F.any_value("sketch").alias("sketch")))
    no_pairs = f"a {node_type}, b {node_type}, linked boolean"
    seen = rows.sparkSession.createDataFrame([], no_pairs)
    found = seen.select(F.col("a").alias("node"), F.col("b").alias("component"))

    def with_part(members: DataFrame) -> DataFrame:
        """Members with their class as ``part``."""
        return members.join(found, "node", "left").withColumn("part", F.coalesce("component", "node")).drop("component")

    def link(pairs: DataFrame) -> None:
        """Compare the pairs that are new and join the classes of those that are similar."""
        nonlocal seen, found
        # Stored first, so that few pairs are sent to the shingles and not the shingles to them.
        new = cut(pairs.distinct().join(seen.select("a", "b"), ["a", "b"], "left_anti"))
        x = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")).join(new.select("a"), "a", "left_semi")
        y = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
        new = cut(new.join(y, "b").join(x, "a").select("a", "b", "x", "y").mapInArrow(_similar(threshold), no_pairs))
        seen = seen.unionByName(new)
        known = found.select(F.col("node").alias("a"), F.col("component").alias("b"))
        found = connected_components(known.unionByName(new.filter("linked").select("a", "b")))

    dealt = texts.select("node", "sketch").mapInArrow(_buckets, f"bucket bigint, node {node_type}")
    pivots = dealt.groupBy("bucket").agg(F.min("node").alias("pivot"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    members = cut(dealt.join(pivots.drop("_n"), "bucket"))
    nodes = cut(members.select("node").distinct())
    if nodes.count() <= BROADCAST_NODES:
        nodes = F.broadcast(nodes)
    sets = cut(rows.select("node", "text").join(nodes, "node", "left_semi")
               .mapInArrow(_shingle_sets, f"node {node_type}, shingles binary").dropDuplicates(["node"]))
    link(members.filter("pivot <> node").select(F.col("pivot").alias("a"), F.col("node").alias("b")))

    def in_parts(members: DataFrame, key: str, *more: Column) -> DataFrame:
        """Members of groups that hold more than one class."""
        named = with_part(members)
        mixed = named.groupBy(key).agg(F.min("part").alias("_lo"), F.max("part").alias("_hi"), *more)
        return named.join(mixed.filter("_lo < _hi").drop("_lo", "_hi"), key)

    def still_open(members: DataFrame) -> DataFrame:
        """``shingle, x``: members that may be similar to one of another class."""
        size = F.col("size")
        return in_parts(members, "shingle", F.min("size").alias("_least")).filter(
            _may_reach(threshold, F.col("rest"), size, F.greatest(F.col("_least"), threshold * size))).select(
            "shingle", F.struct("node", "part", "size", "rest").alias("x"))

    def meeting(pairs: DataFrame) -> DataFrame:
        """The pairs ``x, y`` of different classes that may be similar."""
        x, y = F.col("x"), F.col("y")
        rest = F.least(x["rest"], y["rest"])
        return pairs.filter((x["part"] != y["part"]) & _may_reach(threshold, rest, x["size"], y["size"])).select(
            F.least(x["node"], y["node"]).alias("a"), F.greatest(x["node"], y["node"]).alias("b"))

    rest = in_parts(members.select("bucket", "node"), "bucket").select("node").distinct()
    shingles = cut(leading_shingles(sets.join(rest, "node", "left_semi"), threshold))
    # Members with a high ``rest`` have the least of their own.  Each member meets the first and the one
    # at half its place, which joins most classes before all that are left in a group meet.
    order = Window.partitionBy("shingle").orderBy(F.col("x.rest").desc(), F.xxhash64("shingle", "x.node"), "x.node")
    placed = cut(still_open(shingles).withColumns({"place": F.row_number().over(order), "first": F.first("x").over(order)}))
    half = placed.select("shingle", F.col("x").alias("y"), F.col("place").alias("_half"))
    link(meeting(placed.withColumn("_half", F.expr("place div 2")).join(half, ["shingle", "_half"]))
         .union(meeting(placed.withColumnRenamed("first", "y"))))
    members = cut(still_open(placed.select("shingle", "x.node", "x.size", "x.rest")))
    link(meeting(members.join(members.withColumnRenamed("x", "y"), "shingle").filter("x.node < y.node")))
    texts = texts.join(found, "node", "left").select("copy", F.coalesce("component", "node").alias("class_id"))
    # A text's smallest key may be another row's, so copies are named by text.
    return (signed.join(texts, "copy", "left")
            .select(F.col("node").alias(key), F.when(F.col("node").isNotNull(), F.coalesce("class_id", "node"))
                    .alias("class_id"))
            .withColumn("is_first", F.coalesce(F.col(f"`{key}`") == F.col("class_id"), F.lit(True))))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document of ``documents``."""
    return classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
