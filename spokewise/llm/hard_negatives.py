"""Hard negatives for contrastive training: rows of other labels that score close to the positives.

Each block of vectors is packed into an R-tree (sort-tile-recursive, Leutenegger et al., 1997).
A bounding box limits every coordinate, so it gives an interval for the inner product of an
anchor with any vector inside.  Boxes are opened best first.  One is left closed if its
interval misses every wanted range of scores or stays below the k-th best found in each.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.operators.lineage import cut

#: Vectors per tree, anchors that meet a tree at once, vectors per leaf, boxes per parent.
BLOCK, ANCHORS, LEAF, FAN = 8192, 2048, 64, 8
LONGEST = (1 << 63) - 1
_ROWS = "id bigint, label string, vector array<double>"
_FOUND = "anchor_id bigint, range int, id bigint, score bigint"


def _scaled(factor: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, out = [], []
            for i, row in enumerate(batch.column("vector")):
                if row.is_valid and not row.values.null_count:
                    v = np.floor(factor * row.values.to_numpy(zero_copy_only=False).astype(np.float64))
                    if np.isfinite(v).all():
                        keep.append(i)
                        out.append(v)
            at = pa.array(keep, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id").take(at), batch.column("label").take(at),
                                              pa.array(out, pa.list_(pa.float64()))], names=["id", "label", "vector"])
    return run


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector; missing components of shorter vectors are 0."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:len(v)] = v.values.to_numpy()
    return out


def _whole(x: np.ndarray) -> np.ndarray:
    """The same whole numbers without a limit on their size."""
    return np.array([int(v) for v in x.ravel()], dtype=object).reshape(x.shape)


class Tree:
    """A packed R-tree: ``order`` lists the vectors leaf by leaf, ``low`` and ``high`` bound each box.

    Level 0 has a box for every ``leaf`` vectors, each further level one for every ``fan`` boxes
    of the level below.
    """

    def __init__(self, x: np.ndarray, leaf: int, fan: int):
        spread = x.max(axis=0) - x.min(axis=0)
        first, second = np.argsort(-spread, kind="stable")[[0, min(1, x.shape[1] - 1)]]
        slab = leaf * int(np.ceil(np.sqrt(-(-len(x) // leaf))))
        by_first = np.argsort(x[:, first], kind="stable")
        self.order = np.concatenate([own[np.argsort(x[own, second], kind="stable")]
                                     for own in np.split(by_first, range(slab, len(x), slab))])
        starts = np.arange(0, len(x), leaf)
        self.low, self.high = [np.minimum.reduceat(x[self.order], starts)], [np.maximum.reduceat(x[self.order], starts)]
        while len(self.low[-1]) > fan:
            starts = np.arange(0, len(self.low[-1]), fan)
            self.low.append(np.minimum.reduceat(self.low[-1], starts))
            self.high.append(np.maximum.reduceat(self.high[-1], starts))

    def intervals(self, q: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per level, the least and greatest product of each row of ``q`` with a vector in each box."""
        up, down = np.maximum(q, 0), np.minimum(q, 0)
        return [(up @ low.T + down @ high.T, up @ high.T + down @ low.T) for low, high in zip(self.low, self.high)]


def _search(same_label: bool, k: int):
    """The k best scores in each wanted range, for every anchor of one part with one block of rows."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int, int]] = []
        width = max((len(v) for t in (anchors, rows) for v in t.column("vector")), default=0)
        if anchors.num_rows and rows.num_rows:
            x, q = _matrix(rows.column("vector"), max(width, 1)), _matrix(anchors.column("vector"), max(width, 1))
            tree = Tree(x, LEAF, FAN)
            x, ids = x[tree.order], rows.column("id").to_numpy()[tree.order]
            label = np.array(rows.column("label").to_pylist(), dtype=object)[tree.order]
            if np.abs(x).max() * np.abs(q).max() * width >= 2**52:  # doubles would round the sums
                x, q = _whole(x), _whole(q)
                tree.low, tree.high = [_whole(b) for b in tree.low], [_whole(b) for b in tree.high]
            intervals = tree.intervals(q)
            for i, anchor in enumerate(anchors.select(["id", "label", "ranges"]).to_pylist()):
                fits = (label == anchor["label"]) == same_label
                fits &= ids != anchor["id"]
                low, high = (np.array([r[side] for r in anchor["ranges"]]) for side in ("low", "high"))
                best: list[list[tuple[int, int]]] = [[] for _ in low]
                kth = low.copy()  # nothing below it is of use
                top = len(intervals) - 1
                heap = [(-score, top, box) for box, score in enumerate(intervals[top][1][i])]
                heapq.heapify(heap)
                while heap:
                    reach, level, box = heapq.heappop(heap)
                    if not ((-reach >= kth) & (intervals[level][0][i, box] <= high)).any():
                        if (-reach < kth).all():
                            break
                        continue
                    if level:
                        for child in range(box * FAN, min(box * FAN + FAN, len(tree.low[level - 1]))):
                            heapq.heappush(heap, (-intervals[level - 1][1][i, child], level - 1, child))
                        continue
                    at = np.arange(box * LEAF, min(box * LEAF + LEAF, len(x)))
                    at = at[fits[at]]
                    scores = x[at] @ q[i]
                    for r in range(len(low)):
                        hit = np.flatnonzero((scores >= kth[r]) & (scores <= high[r]))
                        if len(hit):
                            best[r] = sorted(best[r] + [(-int(scores[h]), int(ids[at[h]])) for h in hit])[:k]
                            if len(best[r]) == k:
                                kth[r] = min(-best[r][-1][0], LONGEST)
                found += [(anchor["id"], r, id_, max(-LONGEST, min(-score, LONGEST)))
                          for r, own in enumerate(best) for score, id_ in own]
        columns = list(zip(*found)) or [()] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                        names=["anchor_id", "range", "id", "score"])
    return run


def _best(rows: DataFrame, anchors: DataFrame, parts: int, blocks: int, same_label: bool, k: int) -> DataFrame:
    """The k best rows per anchor and wanted range over all blocks, with their ``rank``."""
    def each(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = anchors.withColumn("block", each(blocks)).groupBy("part", "block")
    right = rows.withColumn("part", each(parts)).select("part", "block", "id", "label", "vector").groupBy("part", "block")
    order = Window.partitionBy("anchor_id", "range").orderBy(F.col("score").desc(), "id")
    return (left.cogroup(right).applyInArrow(_search(same_label, k), _FOUND)
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k))


def mine(vectors: DataFrame, anchors: DataFrame, *, key: str = "vec_id", vector: str = "embedding",
         label: str = "label", positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
         factor: float = 256.0) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are the ``positives`` other rows of its label with the highest inner
    products.  Each comes with the first ``negatives`` rows of other labels that score from
    ``least`` to ``most`` percent of the positive.  Ties go to the smaller key.  Components are
    scaled by ``factor`` and rounded down, so scores are whole numbers; those beyond 64 bits
    count as the largest one.  Rows without key, label or vector, or with a component that is
    null or not finite, take no part.  Missing components of shorter vectors count as 0.  Rows
    that share an anchor's key are neither its positives nor its negatives.  An anchor that
    repeats counts once, any other row that repeats counts each time.  Other columns don't matter.
    """
    def read(df: DataFrame) -> DataFrame:
        df = df.select(F.col(f"`{key}`").cast("bigint").alias("id"), F.col(f"`{label}`").cast("string").alias("label"),
                       F.col(f"`{vector}`").alias("vector"))
        return df.filter("id IS NOT NULL AND label IS NOT NULL").mapInArrow(_scaled(factor), _ROWS)

    rows = cut(read(vectors))
    blocks = max(1, -(-rows.count() // BLOCK))
    # Neighbours along the first coordinate share a block: the tree's topmost level.
    along = rows.withColumn("at", F.coalesce(F.get("vector", F.lit(0)), F.lit(0.0)))
    rows = cut(along.repartitionByRange(blocks, "at", "id").withColumn("block", F.spark_partition_id()).drop("at"))
    blocks = (rows.agg(F.max("block")).first()[0] or 0) + 1
    asked = cut(read(anchors).dropDuplicates(["id"]))
    parts = max(1, -(-asked.count() // ANCHORS))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))

    every = F.array(F.struct(F.lit(-LONGEST).alias("low"), F.lit(LONGEST).alias("high")))
    near = cut(_best(rows, asked.withColumn("ranges", every), parts, blocks, True, positives))
    # From percent to whole scores: the smallest and the largest that lie within.
    ranges = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("own")).select(
        "anchor_id", F.transform("own", lambda p: F.struct(
            F.ceil(p["score"].cast("decimal(38,0)") * least / 100).cast("bigint").alias("low"),
            F.floor(p["score"].cast("decimal(38,0)") * most / 100).cast("bigint").alias("high"))).alias("ranges"))
    far = _best(rows, asked.join(ranges, asked["id"] == ranges["anchor_id"]).drop("anchor_id"),
                parts, blocks, False, negatives)
    pairs = near.select("anchor_id", (F.col("rank") - 1).alias("range"), F.col("id").alias("positive_id"),
                        F.col("score").alias("positive_score"))
    return far.join(pairs, ["anchor_id", "range"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
