"""Quality rules: how far a document's characters and words stray from its language's usual ones.

The reference of a language is learned from its own documents: the short words that most of
them hold, and the mean share of each of these words and of each character class.  A
document is compared with the reference of its language by the Jensen-Shannon distance; each
comparison only counts from a minimum length on, as short texts stray by chance.  Repetition
is judged by rules on the counts themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.llm.columns import let
from spokewise.llm.words import words
from spokewise.operators.lineage import cut

#: How many common words a language's reference has, and their most characters.
COMMON, SHORT = 12, 5
#: Character classes counted within words; what is left are other symbols.  Letters of scripts
#: without capitals, and the marks that belong to letters, count as small ones.
CHARACTER_CLASSES = (r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", r"\p{Lu}+", r"\p{Nd}+", r"""[.,;:'"()?!-]+""")

WINDOW = 8


def _covered(hashes: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more."""
    def neighbours(s):
        return F.zip_with(s, F.slice(s, 2, F.size(s)), lambda a, b: F.when(
            a["h"] == b["h"], F.array(a["i"], b["i"])))

    def total(at):
        gaps = F.zip_with(at, F.slice(at, 2, F.size(at)),
                          lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0), lambda x, y: x + y)

    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = let(placed, lambda s: F.array_distinct(F.flatten(F.array_compact(neighbours(s)))))
    return let(F.sort_array(repeated), total)


def common_words(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``_of, _common``: the short words that most documents of each language hold."""
    short = F.filter(words(F.lower(F.col(f"`{text}`"))), lambda w: F.char_length(w) <= SHORT)
    held = (docs.select(F.col(f"`{lang}`").alias("_of"), F.explode(F.array_distinct(short)).alias("word"))
            .filter("_of IS NOT NULL").groupBy("_of", "word").agg(F.count(F.lit(1)).alias("n")))
    first = Window.partitionBy("_of").orderBy(F.col("n").desc(), "word")
    return (held.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= COMMON)
            .groupBy("_of").agg(F.sort_array(F.collect_list("word")).alias("_common")))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with its counts and histograms in one column ``_q``; ``_common`` holds the words to count."""
    raw = F.coalesce(F.col(text), F.lit(""))
    step = docs.withColumn("_words", words(raw))
    n = F.size("_words")
    step = (step
            .withColumn("_windows", F.when(n >= WINDOW, F.transform(
                F.sequence(F.lit(1), n - WINDOW + 1),
                lambda i: F.xxhash64(F.slice("_words", i, WINDOW)))).otherwise(F.array().cast("array<bigint>")))
            .withColumn("_joined", F.array_join("_words", ""))
            .withColumn("_lines", F.filter(F.split(raw, "\n"),
                                           lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
            # Common words are short, and short words a small part of a text.
            .withColumn("_short", F.concat(F.lit(" "), F.lower(F.array_join(F.filter(
                "_words", lambda w: F.char_length(w) <= SHORT), "  ")), F.lit(" "))))
    rest, sizes = F.col("_joined"), [F.char_length("_joined")]
    for pattern in CHARACTER_CLASSES:
        rest = F.regexp_replace(rest, pattern, "")
        sizes.append(F.char_length(rest))
    step = step.withColumn("_left", F.array(*sizes))
    found = F.transform("_common", lambda w: (
        F.octet_length("_short") - F.octet_length(F.replace("_short", F.concat(F.lit(" "), w, F.lit(" ")), F.lit(""))))
        / (F.octet_length(w) + 2))
    classes = [F.col("_left")[k] - F.col("_left")[k + 1] for k in range(len(CHARACTER_CLASSES))]
    return step.select(*[F.col(f"`{c}`") for c in docs.columns], F.struct(
        n.cast("long").alias("n_words"),
        F.col("_left")[0].cast("long").alias("word_chars"),
        (F.char_length(raw) - F.char_length(F.regexp_replace(raw, r"[#*$%&|<>]+", "")))
        .cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), _covered(F.col("_windows")))
        .otherwise(0).cast("long").alias("n_repeat_words"),
        F.array(*classes, F.col("_left")[len(CHARACTER_CLASSES)]).cast("array<double>").alias("classes"),
        found.alias("common")).alias("_q"))


def _shares(q: str = "_q") -> tuple[Column, Column]:
    """A document's share of each character class, and of each common word and all others."""
    chars, n = F.col(f"{q}.word_chars"), F.col(f"{q}.n_words")
    others = n - F.aggregate(F.col(f"{q}.common"), F.lit(0.0), lambda x, y: x + y)
    return (F.transform(F.col(f"{q}.classes"), lambda c: c / chars),
            F.transform(F.concat(F.col(f"{q}.common"), F.array(others)), lambda c: c / n))


def references(measured: DataFrame, min_words: int) -> DataFrame:
    """``_named, _classes, _words``: the mean shares of every language's documents."""
    classes, common = _shares()

    def means(shares: str, n: int) -> Column:
        return F.array_compact(F.array(*[F.avg(F.get(shares, F.lit(k))) for k in range(n)]))

    return (measured.filter(F.col("_of").isNotNull() & (F.col("_q.n_words") >= min_words))
            .select(F.col("_of").alias("_named"), classes.alias("c"), common.alias("w")).groupBy("_named")
            .agg(means("c", len(CHARACTER_CLASSES) + 1).alias("_classes"), means("w", COMMON + 1).alias("_words")))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Square root of the Jensen-Shannon divergence in bits, from 0 (equal) to 1 (disjoint)."""
    def half(a, b):
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: half(a, b) + half(b, a))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda x, y: x + y) / 2))


def assess(docs: DataFrame, text: str = "text", lang: str = "lang", *, min_chars: int = 100,
           min_words: int = 50, max_class_distance: float = 0.16,
           max_word_distance: float = 0.25, columns: list[str] | None = None) -> DataFrame:
    """Add the quality counts and verdict of every document to its columns.

    A document is kept unless it fails the counts or strays from its language in
    both its characters and its words: either alone also happens to good text,
    such as a table or a list of names.  ``columns`` names those to return
    beside the added ones; leaving out the text saves storing it on the way.

    Added: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` (long); ``base_failed``, true under 20 words or if over
    30% of the words lie in repeated windows of eight; ``class_distance`` and
    ``word_distance`` to the reference of the document's language, null below ``min_chars``
    characters or ``min_words`` words; and ``kept``.  Columns of the same names
    are replaced.  A null text counts as empty and fails.  Documents without a language,
    or of one that has no short words, have no reference; only the counts decide on them.
    """
    added = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "base_failed", "class_distance", "word_distance", "kept")
    keep = [c for c in (docs.columns if columns is None else columns) if c not in added]
    own = [F.col(f"`{c}`") for c in keep]
    # Both tables of languages are stored, so Spark knows their size when it plans the joins.
    usual = cut(common_words(docs, text, lang))
    measured = cut(measure(docs.join(usual, F.col(f"`{lang}`") == F.col("_of"), "left"), text).select(*own, "_of", "_q"))
    known = cut(references(measured, min_words))
    classes, common = _shares()

    q = F.col("_q")
    failed = (q["n_words"] < 20) | (100 * q["n_repeat_words"] > 30 * q["n_words"])
    judged = measured.join(known, F.col("_of") == F.col("_named"), "left").select(
        *own, *[q[c].alias(c) for c in added[:5]], failed.alias("base_failed"),
        F.when(q["word_chars"] >= min_chars, jensen_shannon(classes, F.col("_classes"))).alias("class_distance"),
        F.when(q["n_words"] >= min_words, jensen_shannon(common, F.col("_words"))).alias("word_distance"))
    strays = (F.coalesce(F.col("class_distance") > max_class_distance, F.lit(False))
              & F.coalesce(F.col("word_distance") > max_word_distance, F.lit(False)))
    return judged.withColumn("kept", ~F.col("base_failed") & ~strays)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document of ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    return assess(docs, columns=["doc_id"])
