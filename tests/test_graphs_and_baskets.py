"""Hierarchy, identity components, baskets and rank against brute-force versions."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokewise.operators import baskets, graphs
from spokewise.operators import reference_sql as R
from spokewise.plans import jobs
from tests.helpers import assert_same_rows, data_dir, duck


def _walk(managers):
    """Brute-force chain walk: {staff: (depth, top, path, broken, in_cycle)}."""
    out = {}
    for s in managers:
        seen, cur, chain = set(), s, [s]
        while True:
            m = managers[cur]
            if m is None:
                out[s] = (len(chain) - 1, cur, ">".join(map(str, reversed(chain))), False, False)
                break
            if m not in managers:
                out[s] = (len(chain) - 1, cur, ">".join(map(str, reversed(chain))), True, False)
                break
            if m in seen or m == s:
                out[s] = (None, None, None, False, True)
                break
            seen.add(cur)
            cur = m
            chain.append(cur)
    return out


def test_chains_on_made_up_staff(spark):
    # Made-up staff: a chain 1 <- 2 <- 3, a dangling manager, a 2-cycle and a tail into it.
    rows = [(1, None), (2, 1), (3, 2), (4, 99), (5, 4), (6, 7), (7, 6), (8, 6)]
    df = spark.createDataFrame(rows, "staff_id long, manager_id long")
    got = {r.staff_id: (r.depth, r.top_id, r.path, r.broken, r.in_cycle)
           for r in graphs.management_chains(df).collect()}
    assert got == _walk(dict(rows))
    assert got[3] == (2, 1, "1>2>3", False, False)
    assert got[5] == (1, 4, "4>5", True, False)
    assert got[8] == (None, None, None, False, True)


def test_staff_hierarchy_matches_walk(spark):
    d = data_dir("odd")
    staff = spark.read.parquet(d + "/staffs.parquet").select("staff_id", "manager_id").collect()
    want = _walk({r.staff_id: r.manager_id for r in staff})
    got = {r.staff_id: (r.depth, r.top_id, r.path, r.broken, r.in_cycle)
           for r in jobs.staff_hierarchy(spark, d).collect()}
    assert got == want


def test_manager_team_sales_matches_brute_force(spark):
    d = data_dir("odd")
    staff = {r.staff_id: r.manager_id for r in
             spark.read.parquet(d + "/staffs.parquet").select("staff_id", "manager_id").collect()}
    chains = _walk(staff)
    per = {r[0]: (r[1], r[2]) for r in duck(d).execute(
        R.CLEAN + "SELECT staff_id, COUNT(*), SUM(amount) FROM sales_lines "
                  "WHERE staff_id IS NOT NULL GROUP BY 1").fetchall()}
    teams = defaultdict(list)
    for s, (_, _, path, _, cyc) in chains.items():
        if not cyc:
            for m in path.split(">"):
                teams[int(m)].append(s)
    got = {r.manager_id: r for r in jobs.manager_team_sales(spark, d).collect()}
    managers = {m for m in staff.values() if m is not None and m in staff}
    assert set(got) == managers
    for m in managers:
        members = teams.get(m, [])
        assert got[m].direct_reports == sum(1 for v in staff.values() if v == m)
        assert got[m].team_size == len(members)
        assert got[m].team_lines == sum(per.get(x, (0, None))[0] for x in members)
        rev = [per[x][1] for x in members if x in per and per[x][1] is not None]
        want = float(sum(rev)) if rev else None
        assert (got[m].team_revenue is None and want is None) or \
            got[m].team_revenue == pytest.approx(want, rel=1e-9)


def test_identity_components_match_union_find(spark):
    d = data_dir("odd")
    rows = duck(d).execute(
        "SELECT DISTINCT ON (customer_id) customer_id, NULLIF(lower(trim(email)), ''), "
        "regexp_replace(phone, '[^0-9]', '', 'g') FROM customers "
        "WHERE customer_id IS NOT NULL").fetchall()
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(list)
    for cid, email, phone in rows:
        if email:
            groups[("e", email)].append(cid)
        if phone and len(phone) >= 7:
            groups[("p", phone)].append(cid)
    for ids in groups.values():
        for x in ids[1:]:
            a, b = find(ids[0]), find(x)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = defaultdict(list)
    for cid in parent:
        comp[find(cid)].append(cid)
    want = {c: (min(ids), len(ids)) for ids in comp.values() for c in ids}
    got = {r.customer_id: (r.component_id, r.component_size)
           for r in jobs.customer_identity_components(spark, d).collect()}
    assert got == want
    assert any(size > 1 for _, size in want.values())


def test_components_on_a_long_chain(spark):
    # Made-up chain 1-2-...-60 given in scrambled orientation.
    edges = [(i + 1, i) if i % 2 else (i, i + 1) for i in range(1, 60)]
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: r.component for r in graphs.connected_components(df).collect()}
    assert got == {i: 1 for i in range(1, 61)}


@pytest.mark.parametrize("name", ["product_pair_counts", "association_rules"])
def test_pairs_match_reference_sql(spark, name):
    d = data_dir("odd")
    assert_same_rows(getattr(jobs, name)(spark, d), duck(d), getattr(R, name.upper()))


def test_frequent_itemsets_complete_and_exact(spark):
    d = data_dir("odd")
    con = duck(d)
    bk = con.execute(R.CLEAN + "SELECT DISTINCT order_id, product_id FROM sales_lines").fetchall()
    by_order = defaultdict(set)
    for o, p in bk:
        by_order[o].add(p)
    n = len(by_order)
    min_count = 0.002 * n
    got = {tuple(r["items"]): (r["size"], r["orders"])
           for r in jobs.frequent_itemsets(spark, d).collect()}
    # Every reported set has the stated count and size.
    for items, (size, orders) in got.items():
        assert size == len(items) and list(items) == sorted(items)
        assert orders == sum(1 for b in by_order.values() if set(items) <= b)
        assert orders >= min_count
    # Completeness for sizes 1 and 2, by brute force.
    singles = defaultdict(int)
    pairs = defaultdict(int)
    for b in by_order.values():
        s = sorted(b)
        for i, x in enumerate(s):
            singles[x] += 1
            for y in s[i + 1:]:
                pairs[(x, y)] += 1
    want1 = {(x,) for x, c in singles.items() if c >= min_count}
    want2 = {p for p, c in pairs.items() if c >= min_count}
    assert {k for k in got if len(k) == 1} == want1
    assert {k for k in got if len(k) == 2} == want2


@pytest.mark.parametrize("per_task", [5, 40, 1 << 20])
def test_components_across_tasks(spark, per_task):
    # Made-up random graph, with a self-link, a null end and repeated edges.
    rng = random.Random(3)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    root = {i: i for e in edges for i in e if e[0] != e[1]}
    for _ in root:
        for a, b in edges:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    df = spark.createDataFrame([*edges, *edges[:20], (7, 7), (None, 3)], "a long, b long").repartition(7)
    got = {r.node: r.component for r in graphs.connected_components(df, per_task).collect()}
    assert got == root


def test_copurchase_rounds_leave_the_baskets_in_place(spark, monkeypatch):
    plans, cut = [], graphs._cut

    def seen(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return cut(df)

    monkeypatch.setattr(graphs, "_cut", seen)
    graphs.basket_rank(spark.range(400).selectExpr("id div 4 AS order_id", "abs(hash(id)) % 30L AS product_id").distinct())
    assert not re.search(r"hashpartitioning\(order_id#\d+L, \d+\), ENSURE_REQUIREMENTS", plans[-1])
