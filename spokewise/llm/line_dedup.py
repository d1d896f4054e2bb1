"""Removal of lines that an earlier document holds already: menus, notices, shared passages.

Two Bloom filters find the lines worth a closer look (Bloom, 1970): one marks bits set by
any line, the other bits set by two or more.  A line whose bits are all in the second one
may be a repeat.  Only such lines are shuffled, as hashes, to be confirmed and to find the
first document of each.

The filters have a fixed size, so they fit every task whatever the input.  They never miss a
repeat.  Beyond some 10^8 lines they suspect ever more lines that are none; the result is the
same, and at worst 24 bytes for every line are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.words import SPACES
from spokewise.operators.lineage import cut

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: A line found in very many documents is confirmed in this many groups.
SALTS = 16


def line_key(line: Column) -> Column:
    """What two lines must share to count as the same: white space around them and A-Z don't matter."""
    return F.translate(F.btrim(line, F.lit(SPACES)), UPPER, LOWER)


@dataclass(frozen=True)
class Filters:
    """Both Bloom filters: ``slices`` times ``slice_bits`` bits each, 64 MB if not said otherwise."""

    slices: int = 128
    slice_bits: int = 1 << 22
    #: Lines whose bits a task gathers before it hands them on.
    chunk: int = 1 << 21

    def bits(self, hashes: np.ndarray) -> np.ndarray:
        """The two bits of each 64-bit hash: those of the first kind, then those of the second."""
        h, size = hashes.view(np.uint64), np.uint64(self.slices * self.slice_bits)
        return np.concatenate([h % size, (h >> np.uint64(32)) % size]).astype(np.int64)

    def pack(self, places: np.ndarray) -> bytes:
        """Set bits of a slice, as places while they are few, else as a bitmap."""
        if len(places) < self.slice_bits // 32:
            return places.astype(np.uint32).tobytes()
        bits = np.zeros(self.slice_bits, np.bool_)
        bits[places] = True
        return np.packbits(bits).tobytes()

    def places(self, packed: bytes) -> np.ndarray:
        """The set bits of a packed slice."""
        if len(packed) < self.slice_bits // 8:
            return np.frombuffer(packed, np.uint32)
        return np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8)))

    def gather(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Bits that the lines of a task set, and those that they set again, by slice."""
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch.column(0).to_numpy())
            size += len(waiting[-1])
            if size >= self.chunk:
                yield self._slices(np.concatenate(waiting))
                waiting, size = [], 0
        if size:
            yield self._slices(np.concatenate(waiting))

    def _slices(self, hashes: np.ndarray) -> pa.RecordBatch:
        bits, times = np.unique(self.bits(hashes), return_counts=True)
        edges = np.searchsorted(bits, np.arange(self.slices + 1) * self.slice_bits)
        found = [(s, bits[a:b] - s * self.slice_bits, times[a:b])
                 for s, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
        return pa.RecordBatch.from_arrays([
            pa.array([s for s, _, _ in found], pa.int32()),
            pa.array([self.pack(own) for _, own, _ in found], pa.binary()),
            pa.array([self.pack(own[n > 1]) for _, own, n in found], pa.binary())], names=["slice", "once", "twice"])

    def merge(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Slices of the second filter: a bit is in it if one task set it twice or two tasks set it."""
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            for s, seen, again in zip(*(c.to_pylist() for c in batch.columns)):
                if s not in once:
                    once[s], twice[s] = (np.zeros(self.slice_bits // 8, np.uint8) for _ in range(2))
                own = self.places(seen)
                add(twice[s], own[held(once[s], own)])
                add(once[s], own)
                add(twice[s], self.places(again))
        for s, bits in twice.items():
            packed = self.pack(np.flatnonzero(np.unpackbits(bits)))
            yield pa.RecordBatch.from_arrays([pa.array([s], pa.int32()), pa.array([packed], pa.binary())],
                                             names=["slice", "twice"])


def _bit(places: np.ndarray) -> np.ndarray:
    return np.uint8(128) >> (places & 7).astype(np.uint8)


def held(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which ``places`` are set in a bitmap."""
    return (bits[places >> 3] & _bit(places)) > 0


def add(bits: np.ndarray, places: np.ndarray) -> None:
    """Set ``places`` in a bitmap."""
    np.bitwise_or.at(bits, places >> 3, _bit(places))


def _suspects(lines: DataFrame, filters: Filters) -> DataFrame:
    """Lines whose bits other lines set too; every repeat is among them."""
    slices = (lines.select("hash").mapInArrow(filters.gather, "slice int, once binary, twice binary")
              .repartition("slice").mapInArrow(filters.merge, "slice int, twice binary"))
    # One row per slice, of half a megabyte at most.
    twice = lines.sparkSession.sparkContext.broadcast({r["slice"]: bytes(r["twice"]) for r in slices.collect()})

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(filters.slices * filters.slice_bits // 8, np.uint8)
        for s, packed in twice.value.items():
            add(bits, filters.places(packed).astype(np.int64) + s * filters.slice_bits)
        for batch in batches:
            set_ = held(bits, filters.bits(batch.column("hash").to_numpy()))
            yield batch.filter(pa.array(set_[:batch.num_rows] & set_[batch.num_rows:]))

    return lines.mapInArrow(keep, lines.schema)


def drop_repeated_lines(docs: DataFrame, *, key: str = "doc_id", text: str = "text", min_chars: int = 10,
                        filters: Filters = Filters()) -> DataFrame:
    """``<key>, <text>, n_lines, n_dropped`` of every row, its text without lines of earlier documents.

    A line goes if its :func:`line_key` has at least ``min_chars`` characters and a document
    with a smaller key holds it; within the first document all its copies stay.  ``n_lines``
    counts the lines before that.  A null text is one empty line.  Rows with the same key
    are one document, and those without a key are one that comes last.  Other columns are
    left out.
    """
    rows = docs.select(F.col(f"`{key}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    rows = rows.withColumn("own", F.xxhash64("text"))
    split = rows.select("id", "own", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    line = line_key(F.col("line"))
    hashed = split.withColumn("line", line).filter(F.char_length("line") >= min_chars).select(
        "id", "own", "place", F.xxhash64("line").alias("hash"), F.xxhash64("line", F.lit(1)).alias("more"))
    suspects = cut(_suspects(hashed, filters))

    # A line is in two documents if their keys differ or if only some have one.
    shared = (F.min("id") < F.max("id")) | F.count("id").between(1, F.count(F.lit(1)) - 1)
    first = suspects.groupBy("hash", "more").agg(F.min("id").alias("first"), shared.alias("shared")).filter("shared")
    first = first.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = suspects.withColumn("salt", F.pmod(F.xxhash64("id", "own"), F.lit(SALTS)).cast("int"))
    dropped = (salted.join(first, ["hash", "more", "salt"]).filter("NOT id <=> first")
               .groupBy(F.col("id").alias("_id"), F.col("own").alias("_own")).agg(F.collect_set("place").alias("places")))

    # The lines are split before the join, so that they are split once per text and not per line.
    whole = rows.select("id", "own", F.split("text", "\n").alias("lines"))
    joined = whole.join(dropped, F.col("id").eqNullSafe(F.col("_id")) & (F.col("own") == F.col("_own")), "left")
    n_lines = F.size("lines")
    places = F.array_except(F.sequence(F.lit(0), n_lines - 1), F.coalesce("places", F.array().cast("array<int>")))
    kept = F.when(F.col("places").isNull(), F.array_join("lines", "\n")).otherwise(
        F.array_join(F.transform(places, lambda i: F.get(F.col("lines"), i)), "\n"))
    return joined.select(F.col("id").alias(key), kept.alias(text), n_lines.cast("bigint").alias("n_lines"),
                         F.coalesce(F.size("places"), F.lit(0)).cast("bigint").alias("n_dropped"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every text of ``documents``, as a digest."""
    kept = drop_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
