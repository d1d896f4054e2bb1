"""The training corpus, from raw documents to packed sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; its result is written before the
next stage reads it.  All stages but the last keep the columns of the documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm import mixture, near_duplicates, packing, private, quality
from spokewise.plans.lake import checkpoint_dir


def _whole(docs: DataFrame) -> Column:
    """All columns as one, so that those an operator adds can't clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of ``document``, with the new ``text`` and its length."""
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("bigint")}
    return docs.select(*[new.get(c, F.col("document")[c]).alias(c) for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject, null and empty texts among them.

    Repeated rows all stay or all go.
    """
    rows = docs.select(_whole(docs), "text", "lang")
    return quality.assess(rows, columns=["document"]).filter("kept").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each class of near-duplicates, and one of rows that repeat it.

    Documents without an id go by their text, after all that have one.  Texts without a
    word are no duplicates of others.
    """
    by_text = F.xxhash64("text").bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62)
    named = docs.select(_whole(docs), "text", F.coalesce("doc_id", by_text).alias("_key"),
                        F.coalesce(F.md5("text"), F.lit("")).alias("_copy"))
    first = near_duplicates.classes(named, "_key").filter("is_first").select("_key").distinct()
    kept = named.select("_key", "_copy").distinct().join(first, "_key", "left_semi")
    once = named.drop("text").dropDuplicates(["_key", "_copy"])
    return once.join(kept, ["_key", "_copy"], "left_semi").select("document.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind; null texts stay null."""
    return _with_text(private.redact(private.find(docs.select(_whole(docs), "text"))), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or cut the sources' documents until each has its share of the words.

    Documents without a source are a source of their own; repeated rows count one by one.
    """
    mixed = mixture.mixed_texts(docs)
    return _with_text(mixed.select(_whole(mixed), "text"), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal the documents' tokens to training sequences."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("personal data", hide_personal_data),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
