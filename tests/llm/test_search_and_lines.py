"""Line removal, ranked search and hard negatives against brute-force versions, on made-up rows."""

import math
import random
import re
from collections import Counter

import pytest

from spokewise.llm import hard_negatives, lexical_search, line_dedup

NOTICE = "All rights are reserved."


# Line removal ------------------------------------------------------------------

def kept_lines(rows, min_chars=10):
    """Number of lines, lines dropped and text left of every row, in order."""
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))

    last, first = math.inf, {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(first.get(key(line), last), last if i is None else i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        own = [x for x in lines if len(key(x)) < min_chars or first[key(x)] == (last if i is None else i)]
        out.append((i, "\n".join(own), len(lines), len(lines) - len(own)))
    return sorted(out, key=repr)


LINE_CASES = {
    "copies": [(3, f"{NOTICE}\nnew in three"), (1, f"one\n {NOTICE.upper()}\t\n{NOTICE}"), (2, f"{NOTICE}\r\n\n")],
    "one document": [(1, f"{NOTICE}\n{NOTICE}")],
    "short lines and accents": [(1, "123456789\n1234567890\nÉCOLE DE VILLE"), (2, "123456789\n1234567890\nécole de ville")],
    "null, empty and repeated rows": [(1, None), (2, ""), (3, NOTICE), (3, NOTICE), (None, NOTICE), (None, f"x\n{NOTICE}")],
    "only without a key": [(None, NOTICE), (None, f"{NOTICE}\nand more")],
    "white space within": [(1, "a" + " " * 50_000 + "b"), (2, "a" + " " * 50_000 + "b"), (3, " " * 50_000)],
    "long": [(1, "\n".join(f"line number {n}" for n in range(60_000))),
             (2, "\n".join(f"line number {n}" for n in range(0, 120_000, 2)))]}


@pytest.mark.parametrize("case", LINE_CASES)
def test_lines_of_earlier_documents_go(spark, case):
    rows = LINE_CASES[case]
    df = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id bigint, text string, n_lines int, hash int")
    assert sorted(map(tuple, line_dedup.drop_repeated_lines(df).collect()), key=repr) == kept_lines(rows)


def test_crowded_filters_change_nothing(spark):
    rnd = random.Random(3)
    rows = [(i, "\n".join(f"some line {rnd.randrange(300)}" for _ in range(8))) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    for filters in (line_dedup.Filters(2, 64, 50), line_dedup.Filters(3, 1024)):
        got = line_dedup.drop_repeated_lines(df, filters=filters).collect()
        assert sorted(map(tuple, got), key=repr) == kept_lines(rows)


# Ranked search -----------------------------------------------------------------

def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text or "")]


def best_documents(docs, queries, k):
    counts = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    counts = [(i, c) for i, c in counts if c]
    n, total = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for q, text in queries:
        scores = []
        for i, c in counts:
            m = 10 + 90 * c.total() * n // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                                * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t]), i))
        out += [(q, r, i, -s) for r, (s, i) in enumerate(sorted(x for x in scores if x[0])[:k], 1)]
    return sorted(out)


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "GROUP", 3)
    monkeypatch.setattr(lexical_search, "STRATUM", 7)
    monkeypatch.setattr(lexical_search, "HELD", 40)
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["Ünder", "ÜNDER", "X1", "x1", "日本"]
    docs = [(i, rnd.choice(" -_/\n").join(rnd.choice(words) for _ in range(rnd.randrange(1, 30)))) for i in range(150)]
    docs += [(200 + i, "w1 w2 w3") for i in range(40)] + [(300, None), (301, ""), (302, "?! --"), (None, "w1 w2")]
    docs += [(303, "w5 " * 20_000 + "w6")]
    queries = [(i, " ".join(rnd.choice(words) for _ in range(6))) for i in range(8)]
    queries += [(10, "w1, W2; w3"), (11, None), (12, ""), (13, "unseen"), (14, "w5 w5 w6 unseen")]
    df = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id bigint, text string, m int, n int").repartition(4)
    got = lexical_search.search(df, spark.createDataFrame(queries, "item_id int, text string"), k=4)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == best_documents(docs, queries, 4)


def test_queries_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK", 2)
    docs, queries = [(1, "red bike"), (2, "blue bike"), (3, "red shoe")], [(i, t) for i, t in enumerate(("red", "blue", "bike", "shoe"))]
    got = lexical_search.search(spark.createDataFrame(docs, "doc_id bigint, text string"),
                                spark.createDataFrame(queries, "item_id int, text string"))
    assert sorted(map(tuple, got.collect())) == best_documents(docs, queries, 10)


# Hard negatives ----------------------------------------------------------------

def mined(rows, anchors, positives, negatives):
    usable = {i: ([math.floor(256 * c) for c in v], label) for i, v, label in rows
              if i is not None and label is not None and v is not None and all(c is not None and math.isfinite(c) for c in v)}
    out = []
    for a in (a for a in anchors if a in usable):
        own, label = usable[a]
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i, other) for i, (v, other) in usable.items() if i != a)
        for ps, p, _ in [x for x in scored if x[2] == label][:positives]:
            near = [(s, i) for s, i, other in scored if other != label and 30 * -ps <= 100 * -s <= 90 * -ps]
            out += [(a, p, r, i, -ps, -s) for r, (s, i) in enumerate(near[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1.0, 70_000.0, 1e6])
def test_negatives_equal_scoring_every_pair(spark, monkeypatch, scale):
    for name, value in (("BLOCK", 100), ("ANCHORS", 4), ("LEAF", 5), ("FAN", 2)):
        monkeypatch.setattr(hard_negatives, name, value)
    rnd = random.Random(11)
    rows = [(i, [scale * round(rnd.gauss(0.3, 1), 1) for _ in range(6)], i % 3) for i in range(300)]
    rows += [(400 + i, rows[7][1], i % 3) for i in range(20)]  # ties
    rows += [(500, None, 1), (501, [1.0, None], 1), (502, [math.nan, 1.0], 1), (503, [math.inf], 1), (504, [1.0] * 6, None),
             (505, [], 1), (506, [scale], 2), (None, [1.0] * 6, 1)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<double>, label int, rank string")
    anchors = [*range(0, 300, 30), 400, 500, 504, 505]
    got = hard_negatives.mine(df, df.filter(df.vec_id.isin(anchors)), positives=3, negatives=4)
    assert sorted(map(tuple, got.collect())) == mined(rows, anchors, 3, 4)


def test_boxes_bound_every_product():
    import numpy as np
    rnd = np.random.default_rng(2)
    x, q = np.floor(rnd.normal(size=(500, 8)) * 50), np.floor(rnd.normal(size=(20, 8)) * 50)
    tree = hard_negatives.Tree(x, 16, 4)
    assert sorted(tree.order) == list(range(500))
    products, size = q @ x[tree.order].T, 16
    for low, high in tree.intervals(q):
        for box in range(low.shape[1]):
            own = products[:, box * size:(box + 1) * size]
            assert (own.min(axis=1) >= low[:, box]).all() and (own.max(axis=1) <= high[:, box]).all()
        size *= 4


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert line_dedup.drop_repeated_lines(docs).count() == 0
    assert lexical_search.search(docs, docs.withColumnRenamed("doc_id", "item_id")).count() == 0
    some = spark.createDataFrame([(1, "red")], "item_id int, text string")
    assert lexical_search.search(docs, some).count() == 0
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert hard_negatives.mine(vectors, vectors).count() == 0
