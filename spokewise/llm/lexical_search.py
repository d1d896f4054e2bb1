"""Ranked search for the documents that share the telling words of a query.

A term counts more the rarer it is, and its repeats count less and less, the more so in short
documents.  Document length enters the score only through a whole number, the normaliser, so
the index is layered by it: all documents of a stratum share one, and what a term adds there
depends on its count alone and is looked up.  The most that a stratum can give a query orders
the visits; strata that can't reach the query's k-th best score are passed over.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.llm.words import mix, slices
from spokewise.operators.lineage import cut

#: Queries whose terms travel to the tasks at once; more are answered in several blocks.
BLOCK = 1 << 14
#: Queries scored together within a task.
GROUP = 256
#: Documents of one stratum scored together, and documents that a task holds at a time.
STRATUM, HELD = 2048, 1 << 16
SCALE = 1000

# Terms consist of ASCII letters and digits and of everything beyond ASCII; A-Z count as a-z.
_TERM = np.zeros(256, np.bool_)
_TERM[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = True
_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_VALUE[ord("A"):ord("Z") + 1] = _VALUE[ord("a"):ord("z") + 1]
_BASE = 0xA24BAED4963EE407


def hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the terms of all texts, and for each the text it stands in."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or bounds[-1] == bounds[0]:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    at = np.flatnonzero(_TERM[raw])
    if not len(at):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    text = np.searchsorted(bounds, at, side="right") - 1
    first = np.flatnonzero(np.r_[True, (np.diff(at) > 1) | (np.diff(text) > 0)])
    size = np.diff(np.r_[first, len(at)])
    place = np.arange(len(at)) - np.repeat(first, size)
    powers = np.full(size.max(), _BASE, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    return mix(np.add.reduceat(_VALUE[raw[at]] * powers[place], first) + size.astype(np.uint64)), text[first]


def _count(vocabulary):
    """Number of terms of each document, and how often each term of the vocabulary occurs there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            for a, b in slices(batch.column("text")):
                hashes, doc = hashed_terms(batch.column("text").slice(a, b - a))
                term = np.searchsorted(known, hashes)
                term[term == len(known)] = 0
                hit = known[term] == hashes if len(known) else np.zeros(len(hashes), np.bool_)
                pairs, times = np.unique(doc[hit] * max(len(known), 1) + term[hit], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(b - a + 1) * max(len(known), 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(a, b - a), pa.array(np.bincount(doc, minlength=b - a)),
                    pa.ListArray.from_arrays(ends, pa.array((pairs % max(len(known), 1)).astype(np.int32))),
                    pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32)))], names=["id", "n", "term", "tf"])
    return run


def _impact(tf: np.ndarray, m: np.ndarray | int) -> np.ndarray:
    return SCALE**3 * tf // (SCALE * tf + 8 * m)


def _first_best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the earlier place."""
    near = np.flatnonzero(scores >= np.partition(scores, -k)[-k]) if len(scores) > k else np.arange(len(scores))
    return near[np.argsort(-scores[near], kind="stable")][:k]


class _Best:
    """The k highest-scoring documents of every query of a group so far."""

    def __init__(self, weights: np.ndarray, k: int):
        self.weights, self.k = weights, k
        self.score = np.zeros((weights.shape[1], k), np.int64)
        self.id = np.full((weights.shape[1], k), np.iinfo(np.int64).max)

    def products(self, term: np.ndarray, impact: np.ndarray, starts: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Weighted sums of the impacts from each start to the next, per query."""
        out = np.empty((len(starts), len(queries)), np.int64)
        ends = np.r_[starts[1:], len(term)]
        step = 0
        while step < len(starts):  # parts of about a million products
            stop = max(step + 1, int(np.searchsorted(ends, starts[step] + (1 << 20) // len(queries), side="right")))
            own = slice(starts[step], ends[stop - 1])
            part = self.weights[term[own]][:, queries] if len(queries) < self.weights.shape[1] else self.weights[term[own]]
            out[step:stop] = np.add.reduceat(part * impact[own, None], starts[step:stop] - starts[step], axis=0)
            step = stop
        return out

    def visit(self, ids: np.ndarray, scores: np.ndarray, queries: np.ndarray) -> None:
        """Take in the scores of documents, which come by rising id."""
        for column in np.flatnonzero((scores.max(axis=0) >= self.score[queries, -1]) & (scores.max(axis=0) > 0)):
            q, own = queries[column], scores[:, column]
            top = _first_best(own, self.k)
            score, id_ = np.r_[self.score[q], own[top]], np.r_[self.id[q], ids[top]]
            order = np.lexsort((id_, -score))[:self.k]
            self.score[q], self.id[q] = score[order], id_[order]


def _search(queries, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, term, weight, n_terms = queries.value
        groups = []
        for a in range(0, int(query.max()) + 1 if len(query) else 0, GROUP):
            own = (query >= a) & (query < a + GROUP)
            groups.append((term[own], query[own] - a, weight[own], min(GROUP, int(query.max()) + 1 - a)))
        best: list[_Best] = []
        for own_terms, own_query, own_weight, size in groups:
            weights = np.zeros((n_terms, size), np.int64)
            weights[own_terms, own_query] = own_weight
            best.append(_Best(weights, k))

        def take(held: list[pa.RecordBatch]) -> None:
            docs = pa.Table.from_batches(held)
            ids, m = docs.column("id").to_numpy(), docs.column("m").to_numpy()
            size = pc.list_value_length(docs.column("term")).to_numpy()
            term = docs.column("term").combine_chunks().flatten().to_numpy()
            tf = docs.column("tf").combine_chunks().flatten().to_numpy().astype(np.int64)
            ends = np.r_[0, np.cumsum(size)]
            # Documents come by normaliser, so a stratum is a run of them; large ones are cut.
            edge = np.r_[0, np.flatnonzero(np.diff(m)) + 1, len(m)]
            strata = [(x, min(x + STRATUM, b)) for a, b in zip(edge, edge[1:]) for x in range(a, b, STRATUM)]
            stratum = np.repeat(np.arange(len(strata)), [ends[b] - ends[a] for a, b in strata])
            order = np.lexsort((tf, term, stratum))
            last = order[np.r_[(np.diff(stratum[order]) > 0) | (np.diff(term[order]) > 0), True]]
            bound_of = np.searchsorted(stratum[last], np.arange(len(strata)))
            highest = _impact(tf[last], np.repeat(m, size)[last])
            for group in best:
                every = np.arange(group.weights.shape[1])
                bounds = group.products(term[last], highest, bound_of, every)
                for s in np.argsort(-bounds.max(axis=1), kind="stable"):
                    asked = np.flatnonzero((bounds[s] >= group.score[:, -1]) & (bounds[s] > 0))
                    if len(asked):
                        a, b = strata[s]
                        own = slice(ends[a], ends[b])
                        by_count = _impact(np.arange(tf[own].max() + 1), m[a])
                        scores = group.products(term[own], by_count[tf[own]], ends[a:b] - ends[a], asked)
                        group.visit(ids[a:b], scores, asked)

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= HELD:
                take(held)
                held = []
        if held:
            take(held)
        for i, group in enumerate(best):
            q, place = np.nonzero(group.score)
            yield pa.RecordBatch.from_arrays([pa.array(q + i * GROUP), pa.array(group.id[q, place]),
                                              pa.array(group.score[q, place])], names=["query", "doc_id", "score"])
    return run


def _answer(docs: DataFrame, ids: list, texts: list, k: int) -> DataFrame:
    """The best documents of one block of queries, with each query's place in ``ids``."""
    spark = docs.sparkSession
    hashes, query = hashed_terms(pa.array(texts, pa.string()))
    vocabulary, term = np.unique(hashes, return_inverse=True)
    pairs = np.unique(query * max(len(vocabulary), 1) + term)
    query, term = pairs // max(len(vocabulary), 1), pairs % max(len(vocabulary), 1)

    counted = cut(docs.mapInArrow(_count(spark.sparkContext.broadcast(vocabulary)),
                                  "id bigint, n bigint, term array<int>, tf array<int>").filter("n > 0"))
    totals = counted.agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("terms")).first()
    # One count per term of the queries.
    found = counted.select(F.explode("term").alias("t")).groupBy("t").count().collect()
    weight = np.zeros(len(vocabulary), np.int64)
    for t, df in found:
        weight[t] = math.floor(SCALE * math.log((2 * totals["docs"] + 2) / (2 * df + 1)))
    asked = spark.sparkContext.broadcast((query, term, weight[term], len(vocabulary)))
    normaliser = F.expr(f"10 + (90 * n * {totals['docs']}) div {totals['terms'] or 1}")
    # Ranges of strata; a large stratum may span several tasks.
    return (counted.filter(F.size("term") > 0).select("id", normaliser.alias("m"), "term", "tf")
            .repartitionByRange("m", "id").sortWithinPartitions("m", "id")
            .mapInArrow(_search(asked, k), "query bigint, doc_id bigint, score bigint"))


def search(docs: DataFrame, queries: DataFrame, *, key: str = "doc_id", text: str = "text", query_key: str = "item_id",
           query_text: str = "text", k: int = 10) -> DataFrame:
    """``<query_key>, rank, <key>, score``: the ``k`` best documents of each query, best first.

    A term of a query adds ``w * (10**9 * tf div (1000 * tf + 8 * m))``, where ``tf`` counts it in
    the document, ``m`` is 10 plus 90 times the document's length over the mean, and ``w`` is 1000
    times the log of its rarity.  Ties go to the smaller key; documents that score 0 are left
    out.  A null or empty text has no terms.  Documents without a key take no part; rows that
    repeat a document or a query are each one of their own.  Other columns don't matter.
    """
    docs = docs.select(F.col(f"`{key}`").cast("bigint").alias("id"), F.col(f"`{text}`").alias("text")).filter("id IS NOT NULL")
    asked = cut(queries.select(F.col(f"`{query_key}`").alias("id"), F.col(f"`{query_text}`").alias("text")))
    id_type = asked.schema["id"].dataType.simpleString()
    spark, blocks, out = docs.sparkSession, max(1, -(-asked.count() // BLOCK)), None
    for n in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == n).collect()
        names = spark.createDataFrame([(i, r["id"]) for i, r in enumerate(rows)], f"query bigint, name {id_type}")
        best = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
        found = (_answer(docs, [r["id"] for r in rows], [r["text"] for r in rows], k)
                 .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).join(F.broadcast(names), "query")
                 .select(F.col("name").alias(query_key), "rank", F.col("doc_id").alias(key), "score"))
        out = found if out is None else out.unionByName(found)
    return out


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten ``documents`` that come closest to each ``benchmark`` item."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
