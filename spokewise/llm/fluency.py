"""Scoring documents with a word language model by stupid backoff, computed relationally.

The counts of all documents' word pairs are partitioned by hash.  Every document's own pairs
go to the same partitions, are scored there and summed per document.  A pair seen once, which
may be the document's own, backs off to the frequency of its second word.

Every word and every pair keeps a count of its own.  All pairs that begin with the same word
go to the same partition, which so also counts that word, unless it is one of the
``USUAL`` most frequent: their counts are sent to every task and their pairs
spread over all partitions.  A pair that backs off to a word not among them is joined to
the table of word counts.  So no key holds more than one in ``USUAL`` of all words, and
what tasks are sent has a fixed size.  Pairs of the most frequent words occur in nearly
every document; their counts, at most 4096, are also sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.words import count_words, hashed_words, mix, slices
from spokewise.operators.lineage import cut

USUAL = 1 << 16
FREQUENT = 64
BACKOFF = 0.4
PAIRS_PER_PARTITION = 1 << 21
#: Stand before each text's first word and after its last; START is counted once for each text with words.
START, END = 0, 1
#: Set in the hashes of words, so that they differ from the numbers of usual words.
_HASH = np.uint64(1 << 63)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        found, starts = [], 0
        for a, b in slices(texts):
            words, bounds = hashed_words(texts.slice(a, b - a))
            found.append(words)
            starts += int((np.diff(bounds) > 0).sum())
        if starts:
            words, n = np.unique(np.concatenate(found) | _HASH, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.r_[START, words.view(np.int64)]), pa.array(np.r_[starts, n])],
                                             names=["word", "n"])


class Vocabulary:
    """Numbers of the usual words by falling frequency, from 2 on, and their counts."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int, starts: int):
        order = np.lexsort((words, -counts))
        self.counts = np.r_[max(1, starts), 0, counts[order]].astype(np.float64)
        self.total = total
        by_hash = np.argsort(words[order])
        self.words, self.numbers = words[order][by_hash], (by_hash + 2).astype(np.uint64)

    def pairs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word and the one before it, as numbers or else hashes, and its text's index.

        Pairs of a text's last word and END come after all others.
        """
        words, bounds = hashed_words(texts)
        words = words | _HASH
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            words = np.where(self.words[at] == words, self.numbers[at], words)
        filled = np.flatnonzero(np.diff(bounds))
        before = np.roll(words, 1)
        before[bounds[filled]] = START
        last = words[bounds[filled + 1] - 1]
        return (np.r_[before, last], np.r_[words, np.full(len(last), END, np.uint64)],
                np.r_[np.repeat(np.arange(len(texts)), np.diff(bounds)), filled])

    def scores(self, before: np.ndarray, word: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of pairs seen so often, and whether they back off.

        All pairs of a first word that isn't usual must be given.  Backing off to a word that isn't usual adds 0.
        """
        of, backed = np.ones(len(before)), np.ones(len(before))
        usual = before < _HASH
        of[usual] = self.counts[before[usual].astype(np.int64)]
        _, which, n = np.unique(before[~usual], return_inverse=True, return_counts=True)
        of[~usual] = n[which]
        known = word < _HASH
        backed[known] = BACKOFF * np.maximum(self.counts[word[known].astype(np.int64)], 1) / self.total
        off = count < 2
        return np.log(np.where(off, backed, np.maximum(count, 1) / of)), off


def _square(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (before * np.uint64(FREQUENT) + word).astype(np.int64)


def _frequent(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (before < FREQUENT) & (word < FREQUENT)


def _frequent_counts(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FREQUENT * FREQUENT, np.int64)
        for batch in batches:
            texts = batch.column("text")
            for a, b in slices(texts):
                before, word, _ = vocabulary.pairs(texts.slice(a, b - a))
                both = _frequent(before, word)
                total += np.bincount(_square(before[both], word[both]), minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["pair", "n"])
    return run


def _dealt(vocabulary: Vocabulary, frequent: np.ndarray, parts: int):
    """Each run of texts' pairs by partition, with what frequent pairs add to each text's score."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for a, b in slices(texts, 1 << 22):
                before, word, doc = vocabulary.pairs(texts.slice(a, b - a))
                known = _frequent(before, word) & (word != END)
                logs, off = vocabulary.scores(before[known], word[known], frequent[_square(before[known], word[known])])
                sums = [np.bincount(doc[known], weights=w, minlength=b - a) for w in (logs, off)]
                # The ends of texts only matter to the counts of words that are not usual.
                rest = ~known & ((word != END) | (before >= _HASH))
                before, word, doc = before[rest], word[rest], doc[rest].astype(np.int32)
                part = (mix(np.where(before < _HASH, mix(before) + word, before)) % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                ends = np.searchsorted(part[order], np.arange(parts + 1))
                keys = batch.column("key").slice(a, b - a)
                first = int(mix(np.array([a + len(texts)], np.uint64))[0] % np.uint64(parts))
                for p in range(parts):
                    at = order[ends[p]:ends[p + 1]]
                    if len(at) or p == first:
                        # One partition gets all texts of the run, with their sums so far.
                        own = np.arange(b - a) if p == first else np.unique(doc[at])
                        extra = sums if p == first else [np.zeros(len(own))] * 2
                        index = np.searchsorted(own, doc[at]).astype(np.int32)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([p]), pa.array([keys.take(pa.array(own)).to_pylist()], pa.list_(keys.type)),
                             *[pa.array([x.tobytes()]) for x in (index, before[at], word[at], np.concatenate(extra))]],
                            names=["part", "keys", "index", "before", "word", "extra"])
    return run


def _summed(vocabulary: Vocabulary, key_type: pa.DataType):
    """Each text's sums over a partition's pairs, and a row for each word to look up."""
    def run(table: pa.Table) -> pa.Table:
        before, word = (np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table.column(c)])
                        for c in ("before", "word"))
        _, which, counts = np.unique(mix(before) + word, return_inverse=True, return_counts=True)
        logs, off = vocabulary.scores(before, word, counts[which])
        logs[word == END], off[word == END] = 0, False
        unknown = off & (word >= _HASH)
        keys, sums, backed, words, at = [], [], [], [], 0
        for own, index, extra in zip(table.column("keys"), table.column("index"), table.column("extra")):
            index, more = np.frombuffer(index.as_buffer(), np.int32), np.frombuffer(extra.as_buffer()).reshape(2, -1)
            here = slice(at, at + len(index))
            look_up = unknown[here]
            n, n_more = more.shape[1], int(look_up.sum())
            keys += [own.values, own.values.take(pa.array(index[look_up]))]
            sums += [more[0] + np.bincount(index, weights=logs[here], minlength=n), np.zeros(n_more)]
            backed += [more[1] + np.bincount(index, weights=off[here], minlength=n), np.zeros(n_more)]
            words += [np.full(n, START), word[here][look_up].view(np.int64)]
            at += len(index)
        return pa.table([pa.chunked_array(keys, key_type), *[pa.array(np.concatenate(x)) for x in (sums, backed, words)]],
                        names=["key", "log_sum", "backed_off", "word"])
    return run


def score(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_words, n_backed_off, log_score`` of every document.

    ``log_score`` is the mean natural logarithm of the words' stupid-backoff scores; usual text
    scores higher.  It is null for a text without words or a null text.  Words are compared in lower
    case.  Rows that share a key count as one document.
    """
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    key_type = docs.schema[key].dataType.simpleString()
    counts = cut(rows.select("text").mapInArrow(_word_counts, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")))
    is_start = F.col("word") == START
    starts, total = counts.agg(F.sum(F.when(is_start, F.col("n"))), F.sum(F.when(~is_start, F.col("n")))).first()
    total = max(1, total or 0)
    usual = counts.filter(~is_start).orderBy(F.desc("n"), "word").limit(USUAL).toPandas()
    vocabulary = Vocabulary(usual.word.to_numpy().astype(np.int64).view(np.uint64), usual.n.to_numpy().astype(np.int64),
                            total, starts or 0)
    frequent = np.zeros(FREQUENT * FREQUENT)
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)
    for r in (rows.select("text").mapInArrow(lambda b: _frequent_counts(shared.value)(b), "pair bigint, n bigint")
              .groupBy("pair").agg(F.sum("n").alias("n")).collect()):
        frequent[r["pair"]] = r["n"]
    parts = -(-total // PAIRS_PER_PARTITION)
    dealt = rows.mapInArrow(lambda b: _dealt(shared.value, frequent, parts)(b),
                            f"part bigint, keys array<{key_type}>, index binary, before binary, word binary, extra binary")
    arrow_type = pa.int64() if key_type == "bigint" else pa.int32() if key_type == "int" else pa.string()
    sums = cut(dealt.groupBy("part").applyInArrow(lambda t: _summed(shared.value, arrow_type)(t),
                                                  f"key {key_type}, log_sum double, backed_off double, word bigint"))
    looked_up = (sums.filter(~is_start).select("key", "word").join(counts, "word")
                 .select("key", F.log(BACKOFF * F.col("n") / total).alias("log_sum"), F.lit(0.0).alias("backed_off")))
    sums = sums.filter(is_start).drop("word").unionByName(looked_up)
    sizes = rows.select("key", F.lit(0.0).alias("log_sum"), F.lit(0.0).alias("backed_off"), count_words(F.col("text")).alias("n_words"))
    both = sums.withColumn("n_words", F.lit(0).cast("bigint")).unionByName(sizes).groupBy("key").agg(
        F.sum("n_words").alias("n_words"), F.sum("backed_off").alias("backed_off"), F.sum("log_sum").alias("log_sum"))
    return both.select(F.col("key").alias(key), "n_words", F.round("backed_off").cast("bigint").alias("n_backed_off"),
                       F.when(F.col("n_words") > 0, F.col("log_sum") / F.col("n_words")).alias("log_score"))


def document_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language-model score of every document of ``documents``."""
    return score(spark.read.parquet(f"{data_dir}/documents.parquet"))
