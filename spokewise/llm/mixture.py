"""Mixing sources to target weights by apportioning equal blocks of words.

Every source gets a target number of words.  Its documents, in seeded order, form
a line of words that is cut into blocks of equal size, and Sainte-Lague
apportionment hands blocks to the shards of all sources by highest quotients.  A
shard repeats its whole line as often as its quota allows and takes the rest as
a run of blocks from a seeded place, so only documents at the ends of such a
run are taken in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from spokewise.llm.words import SPACE_CLASS, SPACES, count_words
from spokewise.operators.lineage import cut

WEIGHTS = (3, 1, 2)


def _all() -> WindowSpec:
    """All rows: only used on tables of one row per source or shard."""
    return Window.partitionBy(F.lit(0))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], total_share: float,
                   max_repeats: int) -> DataFrame:
    """``source, source_size, target`` from one row per source.

    Sources in code-point order, null last, take the weights in turn.  A target stops
    at ``max_repeats`` times its source's size and the excess goes to the others by
    weight: filled in the order in which they reach their limits, those before the
    first that doesn't reach it are full.
    """
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    rows = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    rows = rows.withColumn("limit", max_repeats * F.col("source_size").cast("double"))
    filling = _all().orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((total_share * F.sum("source_size").over(_all()) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    rows = rows.withColumn("level", level).withColumn("open", F.col("limit") > F.col("level") * F.col("weight"))
    first = F.min(F.when(F.col("open"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(_all())["level"]
    return rows.select("source", "source_size",
                       F.when(F.col("open"), first * F.col("weight")).otherwise(F.col("limit")).alias("target"))


def apportion(cells: DataFrame, block_words: int) -> DataFrame:
    """Add ``blocks`` to rows with a ``goal`` in words: whole blocks by highest quotients.

    The k-th block of a cell has the quotient goal / (2k - 1).  Blocks that a cell gets
    under any divisor the total allows are given at once; only the few around the
    margin are ranked.
    """
    total = F.sum("goal").over(_all())
    blocks = F.round(total / block_words)
    due = F.when(total > 0, F.col("goal") / total * blocks).otherwise(0.0)
    # With C cells, rounding moves the divisor by at most C / 2 blocks in all.
    slack = due * F.count(F.lit(1)).over(_all()) / (2 * F.greatest(blocks, F.lit(1.0))) + 2
    rows = cells.withColumns({"_all": blocks.cast("long"), "_due": due, "_slack": slack}).withColumn(
        "_sure", F.greatest(F.lit(0), F.floor(F.col("_due") - F.col("_slack"))).cast("long"))
    rows = rows.withColumn("_rest", F.col("_all") - F.sum("_sure").over(_all()))
    margin = (rows.filter("goal > 0").select(
        "source", "shard", "_rest", "goal",
        F.explode(F.sequence(F.col("_sure") + 1, F.ceil(F.col("_due") + F.col("_slack")))).alias("_k"))
        .withColumn("_place", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(
            (F.col("goal") / (2 * F.col("_k") - 1)).desc(), F.col("source").asc_nulls_last(), "shard", "_k")))
        .filter(F.col("_place") <= F.col("_rest"))
        .groupBy(F.col("source").alias("_s"), F.col("shard").alias("_h")).agg(F.count(F.lit(1)).alias("_more")))
    return (rows.join(margin, F.col("source").eqNullSafe(F.col("_s")) & (F.col("shard") == F.col("_h")), "left")
            .select(*cells.columns, (F.col("_sure") + F.coalesce("_more", F.lit(0))).alias("blocks")))


def mix(docs: DataFrame, *, key: str = "doc_id", text: str = "text", source: str = "source",
        weights: tuple[int, ...] = WEIGHTS, total_share: float = 1.5, max_repeats: int = 2,
        block_words: int = 64, shard_words: int = 1 << 22, seed: int = 42,
        columns: list[str] | None = None) -> DataFrame:
    """Say how much of every document the mixture takes.

    Returns ``columns`` (by default the key) and ``size`` (words; 0 for null),
    ``source_size``, ``target`` (of the source), ``taken`` (words taken, repeats
    counted), ``copies`` (whole copies) and ``part_from``, ``part_words`` (the words
    taken once more).  The mixture holds ``total_share`` times all words;
    ``weights`` go to the sources in turn.  A null source is a source of its own.
    Equal rows share a place in the order, so reruns agree.
    """
    own = [F.col(f"`{c}`") for c in (columns or [key])]
    place = F.xxhash64(F.lit(seed), F.col(f"`{key}`"), F.col(f"`{text}`"))
    rows = cut(docs.select(F.struct(*own).alias("_row"), F.col(f"`{source}`").alias("source"),
                           count_words(F.col(f"`{text}`")).alias("size"), place.alias("_place")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = cut(source_targets(sizes, weights, total_share, max_repeats))

    def by_source(left: DataFrame, right: DataFrame) -> DataFrame:
        other = right.withColumnRenamed("source", "_s")
        return left.join(other, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")

    # Large sources are cut into shards, so that no task orders more than one shard.
    shards = F.ceil(F.greatest(F.col("source_size"), F.lit(1)) / shard_words)
    rows = by_source(rows, targets).withColumn("shard", F.pmod(F.xxhash64("_place"), shards))
    cells = (rows.groupBy("source", "shard", "source_size", "target").agg(F.sum("size").alias("shard_size"))
             .withColumn("goal", F.when(F.col("source_size") > 0, F.col("target") * F.col("shard_size")
                                        / F.col("source_size")).otherwise(0.0)))
    quotas = apportion(cells.select("source", "shard", "shard_size", "goal"), block_words)
    quota = F.least(F.col("blocks") * block_words, max_repeats * F.col("shard_size")).cast("long")
    start = F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.greatest(F.col("shard_size"), F.lit(1)))
    quotas = quotas.select(
        F.col("source").alias("_s"), F.col("shard").alias("_h"), "shard_size",
        F.when(F.col("shard_size") > 0, F.floor(quota / F.col("shard_size"))).otherwise(0).alias("copies"),
        F.when(F.col("shard_size") > 0, quota % F.col("shard_size")).otherwise(0).alias("_run"),
        (start - start % block_words).alias("_from"))
    line = Window.partitionBy("source", "shard").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_at", F.coalesce(F.sum("size").over(line), F.lit(0)))
    rows = rows.join(quotas, F.col("source").eqNullSafe(F.col("_s")) & (F.col("shard") == F.col("_h")))

    # The run may pass the end of the line and go on from its beginning.
    end = F.col("_from") + F.col("_run")

    def overlap(a: Column, b: Column) -> Column:
        return F.greatest(F.lit(0), F.least(F.col("_at") + F.col("size"), b) - F.greatest(F.col("_at"), a))

    ahead = overlap(F.col("_from"), F.least(end, F.col("shard_size")))
    around = overlap(F.lit(0), end - F.col("shard_size"))
    part = ahead + around
    return rows.select(
        "_row.*", "size", "source_size", "target",
        (F.col("copies") * F.col("size") + part).cast("long").alias("taken"), F.col("copies").cast("long"),
        # Where both ends of the run lie in one document, its words from the later piece on come first.
        F.when(ahead > 0, F.greatest(F.lit(0), F.col("_from") - F.col("_at"))).otherwise(0).cast("long")
        .alias("part_from"), part.cast("long").alias("part_words"))


def mixed_texts(docs: DataFrame, *, key: str = "doc_id", text: str = "text", source: str = "source",
                **options) -> DataFrame:
    """The mixture itself: the rows of ``docs``, repeated or with a part of the text as it takes them.

    What to take is decided on narrow rows that name each row by a 128-bit hash, so the texts
    are shuffled once.  Equal rows have one name and are interchangeable.  Columns may
    have any name and any type but a map.
    """
    own = [F.col(f"`{c}`") for c in docs.columns]
    name = F.struct(*[F.xxhash64(F.lit(k), *own, *[c.isNull() for c in own]).alias(f"h{k}") for k in (1, 2)])
    parts = mix(docs.select(*dict.fromkeys([key, text, source]), name.alias("_name")),
                key=key, text=text, source=source, columns=["_name"], **options)
    # Joined by the hashes themselves: as a struct, the stored name has another type and the texts are shuffled again.
    names = ["h1", "h2"]
    parts = parts.select("_name.*", "size", "copies", "part_from", "part_words")
    texts = docs.select(name.alias("_name"), F.struct(*own).alias("_doc")).select("_name.*", "_doc").dropDuplicates(names)
    whole = F.col("copies") + F.when((F.col("part_words") == F.col("size")) & (F.col("size") > 0), 1).otherwise(0)
    cut_off = F.when((F.col("part_words") > 0) & (F.col("part_words") < F.col("size")), 1).otherwise(0)
    rows = (parts.join(texts, names).withColumn("_cut", F.explode(F.concat(
        F.array_repeat(F.lit(False), whole.cast("int")), F.array_repeat(F.lit(True), cut_off)))))
    # Cutting before each word keeps the white space that follows the words.
    full = F.col("_doc")[text]
    pieces = F.split(F.btrim(full, F.lit(SPACES)), f"(?<={SPACE_CLASS})(?!{SPACE_CLASS})")
    start, n = F.col("part_from").cast("int"), F.col("part_words").cast("int")
    around = F.greatest(F.lit(0), start + n - F.col("size").cast("int"))
    later, first = F.slice(pieces, start + 1, n), F.slice(pieces, F.lit(1), around)
    taken = F.concat(F.array_join(later, ""), F.when(around > 0, F.concat(
        F.lit(" "), F.array_join(first, ""))).otherwise(""))
    return rows.select(*[(F.when(F.col("_cut"), taken).otherwise(full) if c == text else F.col("_doc")[c]).alias(c)
                         for c in docs.columns])


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mixture takes of every document of ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix(docs).drop("copies", "part_from", "part_words")
