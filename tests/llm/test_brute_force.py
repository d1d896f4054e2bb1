"""Counts, spans, products and records compared with plain Python over made-up rows."""

import re
import time

import pytest

from spokewise.llm import private, quality, vector_search, warc

# Made-up texts: addresses and numbers of no real person, odd spaces, wide characters and repeats.
TEXTS = [None, "", " \n\t ", "a@b.example,c@d.example;e@@f.g h@i..j k@l.m-n.o", "😀 jo@x.example é 10.0.0.256 10.0.0.25 010.1.2.3",
         "4111 1111 1111 1111 and 4111-1111-1111-1112, +1 (394) 555-4006 +12 +999999999999999999",
         "1.2.3.4.5.6.7.8 5500 0000 0000 0004 mail@4111111111111111.example", "so it goes on and on again \n" * 9 + "end\n\n end",
         "x " * 3000 + "q@r.example " * 400 + "#$%&|<>*", "\x0b one\x0ctwo\x85three four " * 12]


def luhn(digits):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def base_spans(text):
    """Leftmost matches of each kind that pass their check."""
    def digits(m):
        return re.sub("[^0-9]", "", m)

    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    found = [(m.start(), k, m.end(), name) for k, (name, pattern, valid) in enumerate(kinds)
             for m in re.finditer(pattern, text) if valid(m[0])]
    return [(name, start, end) for start, _, end, name in sorted(found)]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, t, "en") for i, t in enumerate(TEXTS)], "doc_id int, text string, lang string")


def test_spans(texts):
    for r in private.find(texts).collect():
        got = [(s.kind, s.start, s.end) for s in r.spans if s.kind in private.BASE_KINDS]
        assert got == base_spans(r.text or ""), r.doc_id


def test_hidden_spans(texts):
    found = private.find(texts)
    hidden = {r.doc_id: r.text for r in private.redact(found).collect()}
    for r in found.collect():
        out, at = [], 0
        for s in r.spans:
            if s.start >= at:
                out.append(r.text[at:s.start] + f"<{s.kind.upper()}>")
            at = max(at, s.end)
        assert hidden[r.doc_id] == (r.text if r.text is None else "".join(out) + r.text[at:])


def test_many_spans_take_time_in_proportion(spark):
    df = spark.createDataFrame([(" ".join(f"n{i}@mail.example" for i in range(40_000)),)], "text string")
    start = time.perf_counter()
    hidden = private.redact(private.find(df)).first().text
    assert hidden == " ".join(["<EMAIL>"] * 40_000)
    assert time.perf_counter() - start < 20


def test_quality_counts(texts):
    for r in quality.assess(texts, columns=["doc_id"]).collect():
        text = TEXTS[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)} if len(words) < 1000 else None
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert repeated is None or r.n_repeat_words == len(repeated)


def test_products_of_long_vectors(spark):
    rows = [(1, [1.0, 0.5]), (2, [70000.0, 1.0]), (3, [3e38, 3e38]), (4, [-3e38, 1.0]), (5, [2.0**31, 2.0**31]),
            (6, [2.0**31, -2.0**31]), (7, [1.0, 1.0]), (8, [1.0, 1.0]), (9, [float("inf"), 1.0])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = {}
    for r in vector_search.top_products(df, df, k=3).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    scaled = {k: [int(256 * x) for x in v] for k, v in rows[:-1]}

    def product(a, b):
        return max(-2**63, min(2**63 - 1, sum(x * y for x, y in zip(a, b))))

    for q, own in scaled.items():
        best = sorted((-product(own, v), k) for k, v in scaled.items() if k != q)[:3]
        assert got[q] == [(k, -s) for s, k in best], q
    assert sorted(got) == sorted(scaled)


def test_a_damaged_record_does_not_stop_the_reader(spark, tmp_path):
    df = spark.createDataFrame([(i, "http://h.example", f"page {i} " * 400) for i in range(9)], "page_id int, url string, html string")
    warc.write(df.coalesce(1), str(tmp_path))
    file, = tmp_path.glob("*.warc.gz")
    raw = bytearray(file.read_bytes())
    fourth = [m.start() for m in re.finditer(b"\x1f\x8b\x08", raw)][3]
    fifth = raw.index(b"\x1f\x8b\x08", fourth + 3)
    raw[fifth - 8] ^= 0xFF  # the checksum at the end of the fourth record
    (tmp_path / "crc.warc.gz").write_bytes(raw)
    file.unlink()
    types = [r.record_type for r in warc.read(spark, str(tmp_path), most_tasks=2, split_bytes=300).collect()]
    assert sorted(types) == ["damaged"] + ["response"] * 8


def test_prose_of_every_script_is_kept_and_strays_are_not(spark):
    """Made-up sentences of usual words in changing order, and one text of symbols per language."""
    words = {"ar": "في من على إلى هذا التي كان البحر المدينة القديمة الكتاب يوم",
             "hi": "और के में है की से यह था शहर पुराना समुद्र किताब", "en": "the of and in it was old town sea book day that"}
    rows = []
    for lang, usual in words.items():
        usual = usual.split()
        rows += [(lang, " ".join(usual[(i * i * k + i + k) % 12] + usual[i % 7] * (i % 3 == 0) for i in range(90)), True) for k in range(1, 25)]
        rows.append((lang, " ".join(f"{i}#{i * 37 % 101}@=" for i in range(90)), False))
    rows += [(None, rows[0][1], True), ("xx", rows[0][1], True)]
    docs = spark.createDataFrame(rows, "lang string, text string, good boolean")
    for r in quality.assess(docs).collect():
        assert r.base_failed or r.kept == r.good, (r.lang, r.class_distance, r.word_distance)
    assert not any(r.base_failed for r in quality.assess(docs).filter("good").collect())
