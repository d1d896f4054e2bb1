"""Exact search for the largest inner products, bucketed by vector length.

Vectors are scaled to whole numbers and grouped into buckets of similar length (after LEMP,
Teflioudi et al., 2015).  The longest vectors give each query a first threshold: its
k-th best product so far.  Divided by the lengths it is a cosine that a vector of
another bucket must reach.  Where no vector can, the bucket is passed over; a high
cosine prunes by the query's largest coordinate, a low one by length.  What is left is
verified by its exact product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.operators.lineage import cut

#: Vectors from this length on are stored as doubles, shorter ones as 32-bit integers.
LONG = 2.0**31
#: Scaled components count as at most this, more than any single-precision one.
LARGEST = 1e45
BLOCK = 8192
INTEGERS = -(1 << 63), (1 << 63) - 1
_FIELDS = "id bigint, vector binary, length double"
_FOUND = "query_id bigint, vec_id bigint, score bigint"


def _scaled(factor: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out, lengths = [], [], []
            for key, row in zip(batch.column("id").to_pylist(), batch.column("v")):
                if key is None or not row.is_valid or row.values.null_count:
                    continue
                v = np.floor(factor * row.values.to_numpy(zero_copy_only=False).astype(np.float64))
                if np.isfinite(row.values.to_numpy(zero_copy_only=False)).all():
                    v = np.clip(v, -LARGEST, LARGEST)
                    length = float(np.sqrt((v * v).sum()))
                    ids.append(key)
                    out.append((v if length >= LONG else v.astype(np.int32)).tobytes())
                    lengths.append(length)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(out, pa.binary()),
                                              pa.array(lengths, pa.float64())], names=["id", "vector", "length"])
    return run


def _components(table: pa.Table) -> list[np.ndarray]:
    """The whole numbers that make up each vector."""
    return [np.frombuffer(v.as_buffer(), np.float64 if length >= LONG else np.int32)
            for v, length in zip(table.column("vector"), table.column("length").to_numpy())]


def _matrix(vectors: list[np.ndarray], width: int, kind: type) -> np.ndarray:
    """One row per vector; missing components of shorter vectors are 0."""
    out = np.zeros((len(vectors), width), kind)
    for row, own in zip(out, vectors):
        row[:len(own)] = [int(c) for c in own] if kind is object else own
    return out


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:k]


def _search(k: int):
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if queries.num_rows and rows.num_rows:
            order = np.argsort(-rows.column("length").to_numpy(), kind="stable")
            ids, length = rows.column("id").to_numpy()[order], rows.column("length").to_numpy()[order]
            vectors, asked = _components(rows), _components(queries)
            vectors, width = [vectors[i] for i in order], max(map(len, vectors + asked))
            q_id, q_length = queries.column("id").to_numpy(), queries.column("length").to_numpy()
            floor = queries.column("floor").to_numpy()
            # Products are compared with a little less than the floor, as lengths are rounded.
            least = floor - 1e-9 * np.abs(floor.astype(float)) - 1e-6
            cosine = least / (np.maximum(q_length, 1e-9) * max(length[0], 1e-9))

            def keep(i: int, at: np.ndarray, scores: np.ndarray) -> None:
                scores = np.clip(scores, *INTEGERS).astype(np.int64) if scores.dtype == object else scores.astype(np.int64)
                other = (ids[at] != q_id[i]) & (scores >= floor[i])
                at, scores = at[other], scores[other]
                top = _best(scores, ids[at], k)
                found.append((np.full(len(top), q_id[i]), ids[at[top]], scores[top]))

            # Doubles hold products up to 2**53 exactly, integers up to 2**63, and Python's own any.
            need_kind = np.digitize(q_length * length[0], [2.0**52, 2.0**62])
            for kind, those in ((t, np.flatnonzero(need_kind == n)) for n, t in enumerate((float, np.int64, object))):
                if not len(those):
                    continue
                x, q = _matrix(vectors, width, kind), _matrix([asked[i] for i in those], width, kind)
                near = np.flatnonzero((cosine[those] >= 0.7) & (cosine[those] <= 1))
                for j in near:
                    # Within this angle of the query, a unit vector's coordinate lies in a range.
                    i, f = those[j], np.abs(q[j]).argmax()
                    own, wide = np.arccos(np.clip(float(q[j, f]) / q_length[i], -1, 1)), np.arccos(cosine[i])
                    low, high = np.cos(min(np.pi, own + wide)) - 1e-9, np.cos(max(0.0, own - wide)) + 1e-9
                    unit = x[:, f].astype(float) / np.maximum(length, 1e-9)
                    at = np.flatnonzero((unit >= low) & (unit <= high))
                    keep(i, at, x[at] @ q[j])
                wide = np.flatnonzero(cosine[those] < 0.7)
                for part in np.array_split(wide, max(1, -(-len(wide) // 256))):
                    if len(part):
                        own = those[part]
                        ends = np.searchsorted(-length, -np.maximum(least[own], 0) / np.maximum(q_length[own], 1e-9), side="right")
                        ends[least[own] <= 0] = len(length)
                        for i, end, scores in zip(own, ends, q[part] @ x[:ends.max()].T):
                            keep(i, np.arange(end), scores[:end])
        columns = zip(*found) if found else ([np.empty(0, np.int64)] for _ in range(3))
        return pa.table([pa.array(np.concatenate(c).astype(np.int64)) for c in columns],
                        names=["query_id", "vec_id", "score"])
    return run


def top_products(vectors: DataFrame, queries: DataFrame, *, key: str = "vec_id", vector: str = "embedding",
                 k: int = 5, factor: float = 256.0) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest products of each query with other rows.

    Components are scaled by ``factor`` and rounded down; the product is a whole number, and
    ties go to the smaller key.  Rows whose key, vector or any component is null or not finite
    take no part.  A product beyond 64 bits counts as the largest or smallest such number.  Missing components of shorter vectors count as 0.  Rows that share a query's key
    are not its results.
    """
    def read(df: DataFrame) -> DataFrame:
        return df.select(F.col(f"`{key}`").cast("bigint").alias("id"), F.col(f"`{vector}`").alias("v")).mapInArrow(
            _scaled(factor), _FIELDS)

    # Lengths lie in a bounded range, so there are at most some 600 buckets.
    rows = cut(read(vectors).withColumn("bucket", F.floor(F.log(F.greatest("length", F.lit(1.0))) / 0.2).cast("int")))
    asked = cut(read(queries).dropDuplicates(["id"]))
    sizes = {r["bucket"]: r["count"] for r in rows.groupBy("bucket").count().collect()}
    n_queries = max(1, -(-asked.count() // BLOCK))
    blocks, first = 0, {}
    for bucket in sorted(sizes, reverse=True):
        first[bucket] = (blocks, -(-sizes[bucket] // BLOCK))
        blocks += first[bucket][1]
    if not blocks:
        return rows.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    places = F.create_map(*[F.lit(x) for b, (at, n) in first.items() for x in (b, at)])
    counts = F.create_map(*[F.lit(x) for b, (at, n) in first.items() for x in (b, n)])
    rows = rows.withColumn("block", places[F.col("bucket")] + F.pmod(F.xxhash64("id"), counts[F.col("bucket")]))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(n_queries).cast("bigint")))

    def search(these: DataFrame, queries_: DataFrame, start: int, end: int) -> DataFrame:
        """Meet each block of queries with each block of rows in a group of its own."""
        left = queries_.withColumn("block", F.explode(F.sequence(
            F.lit(start).cast("bigint"), F.lit(end - 1).cast("bigint"))))
        right = these.filter(F.col("block").between(start, end - 1)).withColumn(
            "part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_queries - 1).cast("bigint"))))
        return (left.select("part", "block", "id", "vector", "length", "floor").groupBy("part", "block")
                .cogroup(right.select("part", "block", "id", "vector", "length").groupBy("part", "block"))
                .applyInArrow(_search(k), _FOUND))

    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    seed = cut(search(rows, asked.withColumn("floor", F.lit(INTEGERS[0])), 0, 1))
    found = seed
    if blocks > 1:
        floors = seed.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("floor"))
        known = asked.join(floors, asked["id"] == floors["query_id"], "left").drop("query_id").withColumn(
            "floor", F.coalesce("floor", F.lit(INTEGERS[0])))
        found = seed.unionByName(search(rows, known, 1, blocks))
    return (found.distinct().withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest products of every fiftieth vector of ``embeddings`` with all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return top_products(vectors, vectors.filter("vec_id % 50 = 0"))
