"""The training-data operators on small made-up rows, odd ones among them."""

import math
import os
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from spokewise.llm import (fluency, language, mixture, near_duplicates, packing, page_text, private, quality,
                           vector_search, warc)

PROSE = " ".join(f"the word{i % 37} of stone{i} and water{i * 7 % 101}" for i in range(40))
DOCS = "doc_id bigint, text string, lang string, source string, n_words string, spans string"


@pytest.fixture(scope="module")
def docs(spark):
    """Null and empty texts, a copy, a near copy, white space only and clashing column names."""
    near = PROSE.replace("stone20", "changed")
    rows = [(1, PROSE, "en", "a", "x", "y"), (2, PROSE, "en", "a", "x", "y"), (3, near, "en", None, None, None),
            (4, None, None, "b", "x", "y"), (5, "", "en", "b", "x", "y"), (6, " \n\t", None, None, "x", "y"),
            (7, "write to jo@mail.example.com or +1 (394) 555-4006 from 10.0.0.1", "en", "b", "x", "y"),
            (8, "once upon a time " * 60, "en", "a", "x", "y")]
    return spark.createDataFrame(rows, DOCS)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_quality(docs):
    r = by_id(quality.assess(docs))
    assert r[1].kept and r[3].kept and not r[4].kept and not r[6].kept
    assert r[8].base_failed and r[8].n_repeat_words == 240
    assert (r[4].n_words, r[7].n_words) == (0, 9)


def test_personal_data(docs):
    found = private.find(docs)
    assert [s.kind for s in by_id(found)[7].spans] == ["email", "phone", "ip"]
    clean = by_id(private.redact(found))
    assert clean[7].text == "write to <EMAIL> or <PHONE> from <IP>"
    assert clean[4].text is None and clean[1].text == PROSE


@pytest.mark.parametrize("text, kinds", [
    ("4111 1111 1111 1111", ["card"]), ("4111 1111 1111 1112", []), ("GB82 WEST 1234 5698 7654 32", ["iban"]),
    ("999.1.1.1 1.2.3.4.5", ["ip"]), ("a@b c@d.e", ["email"]), ("social security 123-45-6789", ["ssn"])])
def test_checksums_and_context_decide(spark, text, kinds):
    # Made-up numbers of the usual published test forms.
    df = spark.createDataFrame([(1, text)], "doc_id int, text string")
    assert [s.kind for s in private.find(df).first().spans] == kinds


@pytest.mark.parametrize("text, end", [
    ("DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", 27), ("GB82 WEST 1234 5698 7654 32 2024", 27)])
def test_an_account_number_ends_where_its_country_says(spark, text, end):
    # Published sample numbers, with made-up words after them.
    spans = private.find(spark.createDataFrame([(text,)], "text string")).first().spans
    assert [(s.start, s.end) for s in spans if s.kind == "iban"] == [(0, end)]


def test_mixture(docs):
    r = by_id(mixture.mix(docs, block_words=4))
    assert all(x.taken <= 2 * x.size for x in r.values())
    total = sum(x.size for x in r.values())
    assert abs(sum(x.taken for x in r.values()) - 1.5 * total) < 20
    assert r == by_id(mixture.mix(docs, block_words=4))
    words = {}
    for x in mixture.mixed_texts(docs, block_words=4).collect():
        words[x.doc_id] = words.get(x.doc_id, 0) + len((x.text or "").split())
    assert {k: x.taken for k, x in r.items() if x.taken} == {k: n for k, n in words.items() if n}


def test_near_duplicates(docs):
    r = by_id(near_duplicates.classes(docs))
    assert [r[k].class_id for k in range(1, 9)] == [1, 1, 1, 4, 5, 6, 7, 8]
    assert sorted(k for k in r if r[k].is_first) == [1, 4, 5, 6, 7, 8]


def test_one_of_each_document_stays(spark):
    other, third = (" ".join(f"{w}{i}" for i in range(30)) for w in ("other", "third"))
    rows = [(1, PROSE), (1, PROSE), (2, PROSE), (None, PROSE), (None, other), (None, other), (3, third)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted(kept, key=lambda r: r.text) == sorted([(1, PROSE), (None, other), (3, third)], key=lambda r: r[1])


def test_packing_keeps_every_token(docs):
    encode = packing._encoder(packing.default_tokenizer(), 2)
    texts = {r.doc_id: encode([r.text])[0] for r in docs.collect()}
    pieces = packing.pack(docs, packing.default_tokenizer(), length=256).collect()
    for k, ids in texts.items():
        own = sorted((p for p in pieces if p.doc_id == k), key=lambda p: p.start)
        assert sum(p.length for p in own) == own[0].doc_tokens == len(ids) // 4
        assert all(zlib.crc32(ids[4 * p.start:4 * (p.start + p.length)]) == p.ids_crc32 for p in own)
    used = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == used.get(p.sequence_id, 0)
        used[p.sequence_id] = p.offset + p.length
    assert max(used.values()) <= 256


def test_patterns_hold_every_piece():
    need = {3: 100, 5: 41, 9: 17, 16: 2}
    held = dict.fromkeys(need, 0)
    for own, times in packing.patterns(need, 16):
        assert sum(s * n for s, n in own.items()) <= 16
        for s, n in own.items():
            held[s] += n * times
    assert held == need


def test_language(spark):
    known = [(i, t * 8, lang) for i in range(20) for t, lang in (
        (f"the ship and the shore {i} with them", "en"), (f"der Schiffer und das Ufer {i} mit ihnen", "de"))]
    models = language.fit(spark.createDataFrame(known, "doc_id int, text string, lang string"))
    new = spark.createDataFrame([(1, "then the shore"), (2, "und das Schiff"), (3, None), (4, "12 !")], "doc_id int, text string")
    r = by_id(language.identify(new, models))
    assert [r[k].lang_pred for k in range(1, 5)] == ["en", "de", "und", "und"]
    assert language.fit(new.selectExpr("doc_id", "text", "CAST(NULL AS STRING) AS lang")) is None


def test_fluency(docs):
    r = by_id(fluency.score(docs))
    assert r[4].log_score is None and r[6].n_words == 0
    assert r[1].log_score > r[7].log_score


@pytest.mark.parametrize("usual", [0, 20, 1 << 20])
def test_every_word_keeps_its_own_counts(spark, monkeypatch, usual):
    monkeypatch.setattr(fluency, "USUAL", usual)
    texts = [PROSE, PROSE.replace("stone", "brick"), "rare odd words", "rare odd stone3 and", "the", ""]
    pairs = [list(zip(["", *t.split()], t.split())) for t in texts]
    both, before = Counter(p for own in pairs for p in own), Counter(a for own in pairs for a, _ in own if not a)
    single = Counter(w for t in texts for w in t.split())
    total, before = single.total(), before + single
    r = by_id(fluency.score(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")))
    for k, own in enumerate(pairs):
        logs = [math.log(both[p] / before[p[0]] if both[p] > 1 else 0.4 * single[p[1]] / total) for p in own]
        assert (r[k].n_words, r[k].n_backed_off) == (len(own), sum(both[p] < 2 for p in own))
        assert r[k].log_score == (pytest.approx(sum(logs) / len(own)) if own else None)


def test_vectors(spark):
    rows = [(i, [float(i % 5), 1.0, -float(i % 3)]) for i in range(1, 30)]
    rows += [(100, None), (101, [1.0, None, 0.0]), (102, [float("nan"), 0.0, 0.0]), (103, [])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = [(r.vec_id, r.score) for r in vector_search.top_products(df, df.filter("vec_id = 4")).orderBy("rank").collect()]
    scaled = {k: [int(256 * x) for x in v] for k, v in rows[:29]} | {103: []}
    want = sorted(((sum(a * b for a, b in zip(scaled[4], v)), -k) for k, v in scaled.items() if k != 4), reverse=True)[:5]
    assert got == [(-k, s) for s, k in want]


def test_archives_in_small_splits(spark, tmp_path):
    rows = [(i, f"http://h.example/{i} x", os.urandom(900).hex()) for i in range(30)]
    rows += [(40, None, rows[0][2]), (41, "http://h.example", None), (42, "http://h.example", "")]
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(2)
    assert warc.write(df, str(tmp_path)) == 33
    found = warc.read(spark, str(tmp_path), split_bytes=700).collect()
    assert len(found) == len({r.record_id for r in found}) == 33
    r = {x.record_id.rpartition(":")[2]: x for x in found}
    assert bytes(r["7"].payload).decode() == rows[7][2]
    assert r["40"].refers_to == "urn:page:0" and r["42"].refers_to == "urn:page:41"


def test_page_text(spark):
    menu = "<div><p>All our shops</p></div>"
    rows = [(i, "http://h.example/x", f"<body>{menu}<p>Story &amp; {i}<br>ends<p><b>here</body>") for i in range(6)]
    rows += [(10, None, None), (11, "odd", ""), (12, "http://h.example/y", "<nav>a</nav><article><h1>T</h1><div class='ad'>b</div>c</article>")]
    r = by_id(page_text.extract(spark.createDataFrame(rows, "page_id int, url string, html string")), "page_id")
    assert r[3].text == "Story & 3 ends here"
    assert r[10].text == r[11].text == "" and r[12].text == "T c" and r[12].n_chars == 3


def test_what_a_few_pages_share_is_not_the_template(spark):
    menu, table = "<div><ul><li>Home<li>Shops</ul></div>", "<table><tr><td>Sizes S to XL</table>"
    story = "<div><div>A long text that was published at several addresses of the site.</div></div>"
    rows = [(i, "http://h.example/x", f"<body>{menu}<article>{table * (i < 6)}<p>Story {i} of the many that this site tells"
                                      f"</article></body>") for i in range(40)]
    rows += [(100 + i, "http://copies.example/x", f"<body><h1>Title {i}</h1>{story}</body>") for i in range(6)]
    r = by_id(page_text.extract(spark.createDataFrame(rows, "page_id int, url string, html string")), "page_id")
    assert r[3].text == "Sizes S to XL Story 3 of the many that this site tells"
    assert r[102].text == "Title 2 A long text that was published at several addresses of the site."


@pytest.mark.parametrize("html, text", [
    ("<div class='content-with-sidebar'><article>Story</article><div class='sidebar'>b</div></div>", "Story"),
    ("<main><div class='no-comments'><article>Story</article></div></main>", "Story"),
    ("<article><header class='entry-header'><h1>Title</h1></header>Story</article>", "Title Story"),
    ("<main><article>Story</article><div id='comments'><article>Yes</article></div></main>", "Story")])
def test_names_do_not_remove_the_article(html, text):
    assert page_text.Page(html).text(set()) == text


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for df in (quality.assess(none), private.find(none), mixture.mix(none), near_duplicates.classes(none),
               packing.pack(none, packing.default_tokenizer()), fluency.score(none), language.identify(none, language.fit(none))):
        assert df.count() == 0
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert vector_search.top_products(vectors, vectors).count() == 0


@pytest.mark.parametrize("html, text", [
    ("<form id='aspnet'><nav>Menu</nav><article>Story</article><form><input>Search</form></form>", "Story"),
    ("<form><p>A page that has no article of its own</p></form><form>Log in</form>", "A page that has no article of its own"),
    ("<article>Story<section id='related-work'>Others</section><section class='social-impact'>Good</section></article>",
     "Story Others Good"),
    ("<article>Story<div class='related-posts'>More</div><ul class='share buttons'>Tell</ul></article>", "Story")])
def test_forms_around_a_page_and_sections_of_an_article_stay(html, text):
    assert page_text.Page(html).text(set()) == text


def test_unclosed_elements_take_time_in_proportion():
    import time
    start = time.perf_counter()
    page = page_text.Page("<article>" + "<b>a</i>" * 40_000 + "<div>x</div></u>" * 20_000)
    assert len(page.text(set())) == 40_000 + 2 * 20_000
    assert time.perf_counter() - start < 10


def test_what_goes_anyway_is_not_counted():
    page = page_text.Page("<nav><ul><li>Home</li></ul></nav><div>Shops</div><article>Story</article>")
    assert len(page.candidates()) == 1


def _edited(words, places, mark):
    return " ".join(f"{mark}{i}" if i in places else w for i, w in enumerate(words))


def test_large_groups_keep_every_link(spark):
    """Edited copies of one text, half of them too far from it, texts that share a passage, and odd rows."""
    base, rest = [f"base{i}" for i in range(120)], [f"rest{i}" for i in range(60)]
    texts = [_edited(base, {(7 * k) % 120}, f"one{k}x") for k in range(60)]
    texts += [_edited(base, {(7 * k) % 120, (7 * k + 40) % 120, (7 * k + 80) % 120}, f"three{k}x") for k in range(60)]
    texts += [" ".join(rest + [f"own{k}x{i}" for i in range(20 + k % 7)]) for k in range(60)]
    texts += [texts[0], "a b", "a b", "A  b", "", None]

    def shingles(t):
        w = t.lower().split()
        return Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()

    own, root = [shingles(t or "") for t in texts], list(range(len(texts)))
    for i, x in enumerate(own):
        for j, y in enumerate(own[:i]):
            if x and y and (x & y).total() >= 0.8 * (x | y).total() and root[i] != root[j]:
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    r = by_id(near_duplicates.classes(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    assert [r[k].class_id for k in range(len(texts))] == root


def test_variants_of_one_text_are_not_compared_with_each_other(spark, monkeypatch):
    """Made-up variants, too far from each other to be similar, but near one text."""
    base = [f"base{i}" for i in range(120)]
    texts = [_edited(base, {(7 * k + 30 * j) % 120 for j in range(1 + 2 * (k % 2))}, f"v{k}x") for k in range(400)]
    compared, store = [], near_duplicates.cut

    def counting(df):
        stored = store(df)
        if df.columns == ["a", "b", "linked"]:
            compared.append(stored.count())
        return stored

    monkeypatch.setattr(near_duplicates, "cut", counting)
    found = near_duplicates.classes(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert found.filter("class_id = 0").count() >= 200
    assert sum(compared) < 12 * len(texts)


def test_mixing_shuffles_the_texts_once(spark):
    docs = spark.createDataFrame([(k, "a b c d", "x") for k in range(9)], "doc_id bigint, text string, source string")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = mixture.mixed_texts(docs, block_words=2)._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    texts = next(k for k, line in enumerate(plan) if "first(_doc" in line)
    assert "Exchange" not in plan[texts - 1]


def test_stages_keep_columns_of_any_name(spark):
    names = ["spans", "size", "kept", "n_words", "_key", "copies", "document", "_name"]
    texts = [PROSE, PROSE, " ".join(f"the other{i} and that" for i in range(40)), None, ""]
    rows = [(i, t, "en", "ab"[i % 2], len(t or ""), *[f"{n}{i}" for n in names]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"{n} string" for n in names))
    for name, stage in corpus_pipeline.STAGES[:4]:
        for own in (docs, docs.limit(0)):
            out = stage(spark, own, "")
            assert out.columns == docs.columns
            got = out.collect()
            assert bool(got) == (own is docs), name
            assert all(r[n] == f"{n}{r.doc_id}" for r in got for n in names), name


def test_repeated_rows_are_mixed_one_by_one(spark):
    docs = spark.createDataFrame([(1, "a b c d", "x")] * 7 + [(None, "e f", None)] * 3, "doc_id bigint, text string, source string")
    taken = sum(r.taken for r in mixture.mix(docs, block_words=2).collect())
    assert sum(len(r.text.split()) for r in mixture.mixed_texts(docs, block_words=2).collect()) == taken > 0
