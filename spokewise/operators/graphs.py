"""Iterative graph algorithms as DataFrame joins.

Each round is a few joins and aggregations.  The state is stored in the
shared checkpoint folder every round, which keeps lineage short and lets a
lost executor's work be recomputed from the last round rather than from the
start.  Round counts are logarithmic in chain length or component diameter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.operators.lineage import cut as _cut
from spokewise.operators.lineage import forget


# Management chains -----------------------------------------------------------

def management_chains(staffs: DataFrame) -> DataFrame:
    """Chain of every staff member up to the top, by pointer jumping.

    Returns ``staff_id, depth, top_id, path, broken, in_cycle``.  A chain ends at
    a row without manager, or (broken) at a manager id no row holds; ``path``
    lists ids from the top down to the staff member joined by ``>``.  Members of
    a cycle, and everyone whose chain runs into one, get ``in_cycle``.

    State rows are either finished (``top_id`` set) or pending: ``anc`` is the
    ancestor ``dist`` steps up and ``below`` the path from just under ``anc``
    down to the member.  Each round, a pending row whose ancestor is finished
    finishes, one whose ancestor is missing finishes as broken, and the rest
    jump to their ancestor's ancestor, doubling ``dist``.  Chains of length L
    finish within log2(L) + 1 rounds; a pending chain longer than the staff
    count has entered a cycle and is dropped.
    """
    s = staffs.filter(F.col("staff_id").isNotNull()).select("staff_id", "manager_id") \
        .dropDuplicates(["staff_id"])
    s = _cut(s)
    n = s.count()
    ids = s.select(F.col("staff_id").alias("anc"))
    none_l = F.lit(None).cast("long")
    none_s = F.lit(None).cast("string")
    state = s.select(
        "staff_id",
        F.col("manager_id").alias("anc"),
        F.when(F.col("manager_id").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
        F.col("staff_id").cast("string").alias("below"),
        F.when(F.col("manager_id").isNull(), F.col("staff_id")).alias("top_id"),
        F.when(F.col("manager_id").isNull(), F.col("staff_id").cast("string")).alias("path"),
        F.lit(False).alias("broken"))
    state = _cut(state)
    cols = state.columns
    while True:
        pend = state.filter(F.col("top_id").isNull())
        if pend.isEmpty():
            break
        done = state.filter(F.col("top_id").isNotNull())
        anc = state.select(F.col("staff_id").alias("anc"), F.col("anc").alias("_a"),
                           F.col("dist").alias("_d"), F.col("below").alias("_b"),
                           F.col("top_id").alias("_t"), F.col("path").alias("_p"),
                           F.col("broken").alias("_broken"))
        j = pend.join(anc, "anc", "left")
        finished = j.filter(F.col("_t").isNotNull()).select(
            "staff_id", none_l.alias("anc"), (F.col("dist") + F.col("_d")).alias("dist"),
            none_s.alias("below"), F.col("_t").alias("top_id"),
            F.concat_ws(">", "_p", "below").alias("path"), F.col("_broken").alias("broken"))
        jumped = j.filter(F.col("_d").isNotNull() & F.col("_t").isNull()).select(
            "staff_id", F.col("_a").alias("anc"), (F.col("dist") + F.col("_d")).alias("dist"),
            F.concat_ws(">", "_b", "below").alias("below"), none_l.alias("top_id"),
            none_s.alias("path"), F.lit(False).alias("broken")).filter(F.col("dist") <= n)
        dangling = j.filter(F.col("_d").isNull()).join(ids, "anc", "left_anti").select(
            "staff_id", none_l.alias("anc"), (F.col("dist") - 1).alias("dist"),
            none_s.alias("below"), F.substring_index("below", ">", 1).cast("long").alias("top_id"),
            F.col("below").alias("path"), F.lit(True).alias("broken"))
        state = _cut(done.select(cols).unionByName(finished).unionByName(jumped)
                     .unionByName(dangling))
    done = state.filter(F.col("top_id").isNotNull())
    return (s.select("staff_id").join(done, "staff_id", "left")
            .select("staff_id", F.col("dist").cast("int").alias("depth"), "top_id", "path",
                    F.coalesce("broken", F.lit(False)).alias("broken"),
                    F.col("top_id").isNull().alias("in_cycle")))


def team_members(chains: DataFrame) -> DataFrame:
    """(manager, member) for every manager on a member's chain, the member included."""
    return (chains.filter(~F.col("in_cycle"))
            .select(F.explode(F.split("path", ">")).alias("_id"), F.col("staff_id").alias("member_id"))
            .select(F.col("_id").cast("long").alias("manager_id"), "member_id"))


def manager_team_sales(staffs: DataFrame, lines: DataFrame, chains: DataFrame) -> DataFrame:
    """Direct reports, team size, team lines and team revenue of every manager."""
    s = staffs.filter(F.col("staff_id").isNotNull()).dropDuplicates(["staff_id"])
    direct = (s.filter(F.col("manager_id").isNotNull()).groupBy("manager_id")
              .agg(F.count(F.lit(1)).alias("direct_reports"))
              .join(s.select(F.col("staff_id").alias("manager_id")), "manager_id", "left_semi"))
    per_staff = (lines.filter(F.col("staff_id").isNotNull()).groupBy("staff_id")
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("revenue")))
    teams = (team_members(chains)
             .join(per_staff.withColumnRenamed("staff_id", "member_id"), "member_id", "left")
             .groupBy("manager_id").agg(F.count(F.lit(1)).alias("team_size"),
                                        F.sum("lines").alias("team_lines"),
                                        F.sum("revenue").alias("team_revenue")))
    return (direct.join(teams, "manager_id", "left")
            .select("manager_id", "direct_reports",
                    F.coalesce("team_size", F.lit(0)).cast("long").alias("team_size"),
                    F.coalesce("team_lines", F.lit(0)).cast("long").alias("team_lines"),
                    F.col("team_revenue").cast("double").alias("team_revenue")))


# Connected components --------------------------------------------------------

#: Edges that one task links on its own.
EDGES_PER_TASK = 1 << 20


def _linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the edges but the smallest of its component, and that smallest node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while (root[x] != root[y]).any():
        np.minimum.at(root, np.maximum(root[x], root[y]), np.minimum(root[x], root[y]))
        while (root[root] != root).any():
            root = root[root]
    inner = root != np.arange(len(nodes))
    return nodes[inner], nodes[root[inner]]


def _stars(edges_per_task: int):
    """Replace each run of up to ``edges_per_task`` edges by one star per component of the run."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def linked() -> pa.RecordBatch:
            ends = (pa.chunked_array([x.column(k) for x in held]) for k in "ab")
            return pa.RecordBatch.from_arrays(
                [pa.array(x, held[0].schema.field(0).type) for x in _linked(*(e.to_numpy() for e in ends))], names=["a", "b"])

        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= edges_per_task:
                yield linked()
                held, n = [], 0
        if held:
            yield linked()
    return run


def _undirected(e: DataFrame) -> DataFrame:
    return (e.filter(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    sym = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    m = sym.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    out = sym.join(m, "a").filter(F.col("b") > F.col("a")).select(
        F.col("b").alias("a"), F.col("m").alias("b"))
    return _undirected(out)


def _small_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("a").agg(F.min("b").alias("m"))  # ``e`` has a > b: these are smaller neighbours
    out = (e.join(m, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
           .unionByName(m.select("a", F.col("m").alias("b"))))
    return _undirected(out)


def _fingerprint(e: DataFrame) -> tuple:
    h = F.xxhash64("a", "b")
    return tuple(e.agg(F.count(F.lit(1)), F.bit_xor(h), F.sum(h % (1 << 31))).first())


def connected_components(edges: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """``node, component`` (the smallest node of its component) for every node on an edge.

    Every task first links its own edges, which leaves at most one edge per node
    and task.  Alternating large-star and small-star steps (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014) then link what the tasks
    found, in O(log^2 n) rounds, until a round changes no edge or one task can link
    all that is left.  Edges with a null end, or from a node to itself, are ignored.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    ends = edges.select(a.alias("a"), b.alias("b")).filter("a <> b")
    kind = ", ".join(f"{c} {t}" for c, t in ends.dtypes)
    link = _stars(edges_per_task)
    e = _cut(ends.mapInArrow(link, kind))
    before, now = None, _fingerprint(e)
    while now != before:
        tasks = 1 + now[0] // edges_per_task
        stars = e.coalesce(tasks).mapInArrow(link, kind)
        last, e = e, _cut(stars if tasks == 1 else _small_star(_large_star(stars)))
        forget(last)
        if tasks == 1:
            break
        before, now = now, _fingerprint(e)
    return (e.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(e.select(F.col("b").alias("node"), F.col("b").alias("component")))
            .groupBy("node").agg(F.min("component").alias("component")))


def star_edges(df: DataFrame, node: str, key: str) -> DataFrame:
    """Edges linking every node with a non-null ``key`` to the smallest node sharing it.

    This links each group as a star, not as all pairs, so a large group costs
    one edge per member.
    """
    k = df.filter(F.col(key).isNotNull()).select(node, key)
    first = k.groupBy(key).agg(F.min(node).alias("_root"))
    return (k.join(first, key).filter(F.col(node) != F.col("_root"))
            .select(F.col(node).alias("a"), F.col("_root").alias("b")))


# Damped random walk rank ------------------------------------------------------

# Up to so many products, every task holds all their ranks (some 50 bytes each).
BROADCAST_PRODUCTS = 5_000_000


def basket_rank(baskets: DataFrame, damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    """PageRank of the co-purchase graph, iterated through the baskets.

    ``baskets`` holds distinct ``(order_id, product_id)``.  The graph weight
    w(i, j) is the number of baskets holding both products, so the walk's
    inflow to i is ``sum over baskets b holding i of (S_b - r(i)/W(i))`` with
    ``S_b = sum over j in b of r(j)/W(j)``.  No round lists product pairs, so a
    very large basket costs its size, not its size squared.  The baskets are dealt to
    tasks and sorted once; a round then reads them in place and shuffles only one
    partial inflow per product and task.
    """
    of_order = Window.partitionBy("order_id")
    # Stored first, as finding the baskets can cost more than all rounds.
    member = _cut(baskets.select("order_id", "product_id", F.count(F.lit(1)).over(of_order).alias("_size"))
                  .filter("_size >= 2"))
    weights = _cut(member.groupBy("product_id").agg(F.sum(F.col("_size") - 1).alias("W")))
    n = weights.count()
    if n == 0:
        return weights.select("product_id", F.lit(0.0).alias("rank"))
    tasks = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    member = (member.select("order_id", "product_id").repartition(tasks, "order_id")
              .sortWithinPartitions("order_id").persist(StorageLevel.MEMORY_AND_DISK))
    basket_share = F.sum("_share").over(of_order)
    rank = stored = _cut(weights.select("product_id", "W", F.lit(1.0 / n).alias("rank")))
    last = math.inf
    while True:
        share = rank.select("product_id", (F.col("rank") / F.col("W")).alias("_share"))
        if n <= BROADCAST_PRODUCTS:
            share = F.broadcast(share)
        inflow = (member.join(share, "product_id")
                  .select("product_id", (basket_share - F.col("_share")).alias("_in"))
                  .groupBy("product_id").agg(F.sum("_in").alias("_in")))
        nxt = rank.join(inflow, "product_id", "left").select(
            "product_id", "W",
            (F.lit((1 - damping) / n) + F.lit(damping) * F.coalesce("_in", F.lit(0.0)))
            .alias("rank"), F.col("rank").alias("_old"))
        nxt = _cut(nxt)
        forget(stored)
        stored = nxt
        delta = nxt.agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0]
        rank = nxt.drop("_old")
        # Rounding may keep the change above the tolerance; then it stops shrinking.
        if delta < tol or delta >= last:
            break
        last = delta
    member.unpersist()
    return rank.select("product_id", "rank")
