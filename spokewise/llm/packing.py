"""Packing documents into training sequences by cutting-stock column generation.

A document is cut at every full sequence, and its remainder has a length class.  Which
classes go together is a cutting-stock problem over the histogram of the classes: a linear
program finds how often to use each pattern, and a knapsack over the program's prices
finds the next pattern worth adding, until none is.  The patterns, rounded down, are dealt
to the documents by their rank within their class.  Remainders left without a full pattern
are cut into powers of two, which fill sequences without a gap.

Only the histogram, at most 256 numbers, passes through the driver.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.llm.word_bpe import WordEncoder
from spokewise.llm.words import slices
from spokewise.operators.lineage import cut

#: Tokens per length class, and free tokens up to which a pattern counts as full.
CLASS_TOKENS, SPARE = 16, 64
#: Words whose ids a process remembers, in some 200 MB.
CACHE = 1_000_000
_KNOWN: dict[str, tuple[WordEncoder, dict[str, bytes]]] = {}


def _encoder(path: str, end_id: int):
    """Token ids of a text as bytes of unsigned 32-bit integers.

    The tokenizer treats white space as a boundary, so each distinct word is encoded
    once and remembered, from one task of a process to the next.
    """
    if path not in _KNOWN:
        _KNOWN[path] = WordEncoder(path), {}
    (encoder, known), end = _KNOWN[path], np.uint32(end_id).tobytes()

    def encode(texts: list[str | None]) -> list[bytes]:
        parted = [(t or "").replace("\n", " ").split(" ") for t in texts]
        new = list(set().union(*parted).difference(known))
        if len(known) + len(new) > CACHE:
            known.clear()
            new = list(set().union(*parted))
        known.update(zip(new, encoder.encode(new)))
        return [b"".join(map(known.__getitem__, words)) + end for words in parted]
    return encode


def _measured(path: str, end_id: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(path, end_id)
        for batch in batches:
            for a, b in slices(batch.column("text"), 1 << 22):
                totals, full, rests, bits = [], [], [], []
                for ids in encode(batch.column("text").slice(a, b - a).to_pylist()):
                    n, view = len(ids) // 4, memoryview(ids)
                    whole = n - n % length
                    totals.append(n)
                    full.append([zlib.crc32(view[4 * i:4 * (i + length)]) for i in range(0, whole, length)])
                    rests.append(zlib.crc32(view[4 * whole:]))
                    at, own = whole, []
                    for k in reversed(range(length.bit_length() - 1)):
                        own.append(zlib.crc32(view[4 * at:4 * (at + (1 << k))]) if (n - whole) >> k & 1 else None)
                        at += ((n - whole) >> k & 1) << k
                    bits.append(own[::-1])
                longs = pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(a, b - a), pa.array(totals, pa.int64()), pa.array(full, longs),
                     pa.array(rests, pa.int64()), pa.array(bits, longs)],
                    names=["key", "doc_tokens", "full", "rest", "bits"])
    return run


def _knapsack(prices: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern that fits, each size as often as it likes."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    for w in range(1, room + 1):
        fit = sizes <= w
        if fit.any():
            values = np.where(fit, best[w - np.minimum(sizes, w)] + prices, -1)
            k = values.argmax()
            if values[k] > best[w - 1]:
                best[w], last[w] = values[k], k
            else:
                best[w] = best[w - 1]
    pattern, w = np.zeros(len(sizes)), room
    while w > 0:
        if last[w] >= 0:
            pattern[last[w]] += 1
            w -= sizes[last[w]]
        else:
            w -= 1
    return best[room], pattern


def patterns(histogram: dict[int, int], room: int) -> list[tuple[dict[int, int], int]]:
    """``({size: pieces per sequence}, sequences)`` that together hold every piece of the histogram.

    The program is solved by the revised simplex method to within half a percent of its
    bound.  What rounding leaves, at most a sequence per size, is packed largest first.
    """
    sizes = np.array(sorted(s for s, n in histogram.items() if n), dtype=np.int64)
    if not len(sizes):
        return []
    need = np.array([histogram[s] for s in sizes], float)
    # Slightly uneven needs keep the method from circling among equal solutions.
    uneven = need + 1e-3 * np.modf(np.arange(1, len(need) + 1) * 0.6180339887)[0]
    basis = np.diag(room // sizes).astype(float)
    turn = 0
    while True:
        if turn % 50 == 0:  # updates gather rounding errors
            inverse = np.linalg.inv(basis)
            used = np.maximum(inverse @ uneven, 0)
        turn += 1
        prices = inverse.sum(axis=0)
        value, new = _knapsack(prices, sizes, room)
        if value <= 1.005:
            break
        step = inverse @ new
        ratio = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        out = ratio.argmin()
        used = used - ratio[out] * step
        used[out] = ratio[out]
        basis[:, out] = new
        pivot = inverse[out] / step[out]
        inverse = inverse - np.outer(step, pivot)
        inverse[out] = pivot
    found, left = [], need.copy()
    for k in np.argsort(-used):
        times = int(min([used[k] + 1e-6, *(left / np.maximum(basis[:, k], 1e-9))[basis[:, k] > 0]]))
        if times > 0:
            left -= times * basis[:, k]
            found.append(({int(s): int(n) for s, n in zip(sizes, basis[:, k]) if n}, times))
    rest = Counter()
    while left.any():
        own, free = {}, room
        for k in reversed(range(len(sizes))):
            n = int(min(left[k], free // sizes[k]))
            if n:
                own[int(sizes[k])], free = n, free - n * int(sizes[k])
                left[k] -= n
        rest[tuple(own.items())] += 1
    return found + [(dict(own), n) for own, n in rest.items()]


def ranked(df: DataFrame, group: str, shards: int) -> DataFrame:
    """Add ``rank`` from 0 within each group, though no task holds a whole group.

    Rows are ranked in hashed shards, and a shard's ranks start where the one before ends.
    """
    df = df.withColumn("_shard", F.pmod(F.xxhash64("key", "doc_tokens", "rest"), F.lit(shards)))
    order = Window.partitionBy(group, "_shard").orderBy("key", "start", "crc")
    sizes = df.groupBy(F.col(group).alias("_g"), F.col("_shard").alias("_h")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_g").orderBy("_h").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("_g", "_h", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    return (df.withColumn("_r", F.row_number().over(order) - 1)
            .join(firsts, (F.col(group) == F.col("_g")) & (F.col("_shard") == F.col("_h")))
            .withColumn("rank", F.col("_r") + F.col("_first")).drop("_shard", "_g", "_h", "_r", "_first"))


def _tail(used: int, first: int, within: Column) -> tuple[Column, Column]:
    """Sequence and offset in the last, partly filled one, itself cut into powers of two."""
    sequence, offset, at = F.lit(first), within, 0
    for k in reversed(range(used.bit_length())):
        if used >> k & 1:
            sequence = F.when(within >= at, F.lit(first)).otherwise(sequence)
            offset = F.when(within >= at, within - at).otherwise(offset)
            at, first = at + (1 << k), first + 1
    return sequence, offset


def pack(docs: DataFrame, tokenizer: str, *, key: str = "doc_id", text: str = "text", end_id: int = 2,
         length: int = 4096, shard_rows: int = 1 << 18) -> DataFrame:
    """One row per piece of a document: where it comes from and where it goes.

    Returns the key, ``start`` (the document's tokens before the piece), ``length``,
    ``ids_crc32`` (of the piece's ids), ``doc_tokens``, ``sequence_id`` and ``offset``.
    ``tokenizer`` is the path of a tokenizer file that every executor can read; ``end_id`` ends each
    document, so an empty or null text has one token.  ``length`` is a power of two.
    A sequence is filled up to its length or holds a power of two of tokens.  Rows with equal
    keys are documents of their own.
    """
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    key_type = docs.schema[key].dataType.simpleString()
    counted = cut(rows.mapInArrow(_measured(tokenizer, end_id, length), (
        f"key {key_type}, doc_tokens bigint, full array<bigint>, rest bigint, bits array<bigint>")))
    shards = max(1, -(-counted.count() // shard_rows))
    over = F.col("doc_tokens") % length
    rests = counted.filter(over > 0).select(
        "key", "doc_tokens", "rest", "bits", (F.col("doc_tokens") - over).alias("start"), over.alias("length"),
        F.col("rest").alias("crc"), F.ceil(over / CLASS_TOKENS).alias("class"))
    room = length // CLASS_TOKENS
    histogram = {r["class"]: r["count"] for r in rests.groupBy("class").count().collect()}  # at most ``room`` rows
    plan, filled, sequences = [], Counter(), 0
    for own, times in patterns(histogram, room):
        spare = (room - sum(s * n for s, n in own.items())) * CLASS_TOKENS
        for s, n in own.items():
            plan.append((s, filled[s], filled[s] + n * times, n, sequences if spare <= SPARE else -1))
            filled[s] += n * times
        sequences += times if spare <= SPARE else 0
    # A few rows per pattern, and no more patterns than twice the classes.
    plan = docs.sparkSession.createDataFrame(plan or [(0, 0, 0, 1, -1)],
                                             "class_ bigint, from_ bigint, to_ bigint, each_ bigint, first_ bigint")
    dealt = cut(ranked(rests, "class", shards).join(F.broadcast(plan), (F.col("class") == F.col("class_"))
                                                    & (F.col("rank") >= F.col("from_")) & (F.col("rank") < F.col("to_"))))
    order = (Window.partitionBy("sequence_id").orderBy(F.col("class").desc(), "rank")
             .rowsBetween(Window.unboundedPreceding, -1))
    whole = dealt.filter("first_ >= 0").withColumn(
        "sequence_id", F.col("first_") + F.floor((F.col("rank") - F.col("from_")) / F.col("each_"))).withColumn(
        "offset", F.coalesce(F.sum("length").over(order), F.lit(0)))

    # Full sequences and powers of two, largest first: each begins at a multiple of its size.
    top = length.bit_length() - 1
    full = counted.select("key", "doc_tokens", "rest", F.posexplode("full").alias("_i", "crc")).select(
        "key", "doc_tokens", "rest", (F.col("_i") * length).cast("bigint").alias("start"), "crc", F.lit(top).alias("k"))
    parts = (dealt.filter("first_ < 0").select("key", "doc_tokens", "rest", "start", "length", F.posexplode("bits").alias("k", "crc"))
             .filter("crc IS NOT NULL").withColumn("start", F.col("start") + F.expr(
                 "shiftleft(shiftright(length, k + 1), k + 1)")).drop("length"))
    aligned = cut(ranked(full.unionByName(parts), "k", shards))
    sizes = {r["k"]: r["count"] for r in aligned.groupBy("k").count().collect()}
    at, starts = 0, {}
    for k in range(top, -1, -1):
        starts[k], at = at, at + (sizes.get(k, 0) << k)
    base = F.element_at(F.array(*[F.lit(starts[k]).cast("bigint") for k in range(top + 1)]), F.col("k") + 1)
    size = F.element_at(F.array(*[F.lit(1 << k).cast("bigint") for k in range(top + 1)]), F.col("k") + 1)
    place, last = base + F.col("rank") * size, at - at % length
    sequence, offset = _tail(at % length, sequences + last // length, F.col("_at") - last)
    aligned = aligned.withColumn("length", size).withColumn("_at", place).withColumn(
        "sequence_id", F.when(F.col("_at") >= last, sequence).otherwise(sequences + F.floor(F.col("_at") / length))).withColumn(
        "offset", F.when(F.col("_at") >= last, offset).otherwise(F.col("_at") % length))
    columns = [F.col("key").alias(key), "start", "length", F.col("crc").alias("ids_crc32"), "doc_tokens",
               F.col("sequence_id").cast("bigint"), F.col("offset").cast("bigint")]
    return whole.select(*columns).unionByName(aligned.select(*columns))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all ``documents`` into sequences of at most 4096 tokens, by the tokenizer in ``TOKENIZER_DIR``."""
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet"), default_tokenizer())


def default_tokenizer() -> str:
    """The word-end tokenizer in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
