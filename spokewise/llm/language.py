"""Language identification by character language models with Kneser-Ney smoothing.

Each language has an interpolated Kneser-Ney model of four letters, fitted on
a bounded sample of labelled documents.  All models share one sorted array of packed
n-grams per order, with a column of log probabilities per language, so one binary
search scores a position under every language.  A text gets the language of lowest
cross-entropy per character; what lies beyond the entropies seen in held-back
documents of that language is marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.llm.words import slices

ORDER = 4
DISCOUNT = 0.75
UNKNOWN = "und"
_LETTERS: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """Whether each code point is a letter; made once per process."""
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _LETTERS[0]


def letter_grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Every run of four letters in each text, packed into 64 bits, and its text's index.

    Letters are in lower case, all else between them counts as one blank, and a text begins
    after blanks.  A position without a letter in reach of its last character is left out.
    """
    lower = [(t or "").lower() for t in texts]
    doc = np.repeat(np.arange(len(lower)), [len(t) for t in lower])
    code = np.frombuffer("".join(lower).encode("utf-32-le", "replace"), np.uint32)
    code = np.where(_letters()[code], code & 0xFFFF, 0).astype(np.uint64)
    keep = code > 0
    keep[1:] |= (code[:-1] > 0) & (doc[1:] == doc[:-1])
    code, doc = code[keep], doc[keep]
    grams = code.copy()
    for back in range(1, ORDER):
        same = doc[back:] == doc[:-back]
        grams[back:] |= np.where(same, code[:-back], 0) << np.uint64(16 * back)
    return grams, doc


@dataclass
class Models:
    """Log probabilities of all languages, by order from 1 to four letters."""

    languages: list[str]
    keys: list[np.ndarray] = field(default_factory=list)
    logs: list[np.ndarray] = field(default_factory=list)
    #: Sorted contexts of each order and the log weight that each leaves to the lower order.
    contexts: list[np.ndarray] = field(default_factory=list)
    left: list[np.ndarray] = field(default_factory=list)
    limits: np.ndarray | None = None

    def log_probabilities(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Natural logarithms, one row per n-gram and one column per language."""
        if order == 0:
            return np.full((len(grams), len(self.languages)), -np.log(len(self.keys[0]) + 1), np.float32)
        keys = self.keys[order - 1]
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        out = self.logs[order - 1][at]
        new = np.flatnonzero(keys[at] != grams)
        if len(new):
            out[new] = self._lower(grams[new], order)
        return out

    def _lower(self, grams: np.ndarray, order: int) -> np.ndarray:
        context, weights = grams >> np.uint64(16), self.left[order - 1]
        known = self.contexts[order - 1]
        at = np.minimum(np.searchsorted(known, context), len(known) - 1)
        rest = np.where((known[at] == context)[:, None], weights[at], 0)
        return rest + self.log_probabilities(grams & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy in bits per character of each text and language, and the characters."""
        grams, doc = letter_grams(texts)
        n = np.bincount(doc, minlength=len(texts))
        logs = self.log_probabilities(grams)
        sums = np.stack([np.bincount(doc, weights=logs[:, k], minlength=len(texts))
                         for k in range(len(self.languages))], axis=1)
        return -sums / np.maximum(n, 1)[:, None] / np.log(2), n


def fit_counts(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> Models:
    """Models from each language's distinct four-letter runs and their counts."""
    models = Models(sorted(counts))
    each = [counts[x] for x in models.languages]
    by_order = [each]
    for order in range(ORDER - 1, 0, -1):
        # A lower order counts in how many ways a run is continued to the left.
        mask = np.uint64((1 << 16 * order) - 1)
        each = [np.unique(keys & mask, return_counts=True) for keys, _ in each]
        by_order.insert(0, each)
    for order, each in enumerate(by_order, 1):
        keys = np.unique(np.concatenate([k for k, _ in each]))
        known = np.unique(keys >> np.uint64(16))
        total, kinds = (np.zeros((len(known), len(each))) for _ in range(2))
        own = np.zeros((len(keys), len(each)))
        for k, (grams, n) in enumerate(each):
            own[np.searchsorted(keys, grams), k] = n
            at = np.searchsorted(known, grams >> np.uint64(16))
            np.add.at(total[:, k], at, n)
            np.add.at(kinds[:, k], at, 1)
        share = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        models.keys.append(keys)
        models.contexts.append(known)
        models.left.append(np.log(share).astype(np.float32))
        lower = np.exp(models.log_probabilities(keys & np.uint64((1 << 16 * (order - 1)) - 1), order - 1))
        at = np.searchsorted(known, keys >> np.uint64(16))
        seen = np.maximum(own - DISCOUNT, 0) / np.maximum(total[at], 1)
        models.logs.append(np.log(seen + share[at] * lower).astype(np.float32))
    return models


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in slices(batch.column("text"), 1 << 20):
            langs = np.array(batch.column("lang").slice(a, b - a).to_pylist(), object)
            texts = batch.column("text").slice(a, b - a).to_pylist()
            for lang in set(langs):
                keys, n = np.unique(letter_grams([t for t, x in zip(texts, langs) if x == lang])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys)), pa.array(keys.view(np.int64)),
                                                  pa.array(n)], names=["lang", "gram", "n"])


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", *,
        sample: int = 500) -> Models | None:
    """Fit models on at most ``sample`` labelled documents per language, the first by a hash of the key.

    Every fifth of them is held back to set the entropy beyond which a text isn't
    accepted as its language.  Returns None if no document has a text and a language.
    """
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"),
                       F.col(f"`{lang}`").alias("lang")).filter("text IS NOT NULL AND lang IS NOT NULL")
    rows = rows.withColumn("place", F.xxhash64("key"))
    first = Window.partitionBy("lang").orderBy("place")
    chosen = rows.select("lang", "place").withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= sample)
    # One row per language tells how far its sample reaches, so no text needs to move.
    reach = chosen.groupBy("lang").agg(F.max("place").alias("_last"))
    rows = rows.join(F.broadcast(reach), "lang").filter(F.col("place") <= F.col("_last"))
    grams = (rows.filter("pmod(place, 5) <> 0").select("lang", "text")
             .mapInArrow(_counted, "lang string, gram bigint, n bigint")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())  # bounded by the sample
    if grams.empty:
        return None
    models = fit_counts({x: (np.sort(g.gram.to_numpy().view(np.uint64)),
                             g.n.to_numpy()[np.argsort(g.gram.to_numpy().view(np.uint64))])
                         for x, g in grams.groupby("lang")})
    held = rows.filter("pmod(place, 5) = 0").select("lang", "text").mapInArrow(
        _own_entropies(models), "lang string, bits double").groupBy("lang").agg(
        F.max("bits").alias("most")).collect()
    most = {r["lang"]: r["most"] for r in held}
    models.limits = np.array([1.1 * most.get(x, np.inf) for x in models.languages])
    return models


def _own_entropies(models: Models):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column("text"), 1 << 20):
                langs = batch.column("lang").slice(a, b - a)
                bits, n = models.entropies(batch.column("text").slice(a, b - a).to_pylist())
                at = [models.languages.index(x) if x in models.languages else 0 for x in langs.to_pylist()]
                own = np.where(n >= 100, bits[np.arange(len(at)), at], 0.0)
                yield pa.RecordBatch.from_arrays([langs, pa.array(own)], names=["lang", "bits"])
    return run


def identify(docs: DataFrame, models: Models | None, text: str = "text") -> DataFrame:
    """Replace the text of every document by ``lang_pred``, ``score`` and ``accepted``.

    ``score`` is the best language's share of the likelihood per character.  Texts that are null
    or have no letter get ``und``, 0 and false, as do all if there is no model.
    """
    others = [f for f in docs.schema.fields if f.name not in (text, "lang_pred", "score", "accepted")]
    rows = docs.select(*[F.col(f"`{f.name}`") for f in others], F.col(f"`{text}`").alias("_text"))
    if models is None:
        return rows.drop("_text").withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "accepted": F.lit(False)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*models.languages, UNKNOWN], object)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for a, b in slices(texts, 1 << 20):
                bits, n = models.entropies(texts.slice(a, b - a).to_pylist())
                best, some = bits.argmin(axis=1), n > 0
                least = bits.min(axis=1)
                score = np.where(some, 1 / np.exp2(least[:, None] - bits).sum(axis=1), 0.0)
                columns = [c.slice(a, b - a) for c in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(names[np.where(some, best, len(names) - 1)], pa.string()),
                     pa.array(score), pa.array(some & (least <= models.limits[best]))],
                    names=[*batch.schema.names[:-1], "lang_pred", "score", "accepted"])

    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in others],
                        "lang_pred string, score double, accepted boolean"])
    return rows.mapInArrow(run, schema)


def held_out(key: Column) -> Column:
    """Whether a document is kept from all fitting: a quarter, by a checksum of its key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document of ``documents``, learned from those not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    models = fit(docs.filter(~held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), models)
