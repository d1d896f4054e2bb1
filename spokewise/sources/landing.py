"""Scans of the landing area.

The shop system delivers one file set per table, as Parquet or as headered CSV.
Columns are bound to the declared schema by position (extra stored columns are
ignored, missing ones become typed nulls), values that do not convert become
null, and empty text counts as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise.functions.text import blank_to_null
from spokewise.schemas import ALL_LANDED

LANDING_FORMAT_CONF = "spokewise.landing.format"

# Stands for an empty field without quotes while a CSV file is read.  It consists of
# private-use characters, so that no text of a shop can equal it.
_NO_VALUE = "\ue000\ue001\ue000"


def landing_format(spark: SparkSession) -> str:
    """Format of the landed files: the session's setting, else Parquet."""
    return spark.conf.get(LANDING_FORMAT_CONF, "parquet")


def bind_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind the columns of ``df`` to ``schema`` by position."""
    stored = df.columns
    cols = []
    for i, field in enumerate(schema.fields):
        if i < len(stored):
            c = F.col(f"`{stored[i]}`")
            if df.schema.fields[i].dataType != field.dataType:
                c = c.try_cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        if isinstance(field.dataType, T.StringType):
            c = blank_to_null(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of headered CSV files, each value as it was written.

    An empty field is null and a quoted empty one is empty text; quotes inside text are
    doubled.  Text may hold line breaks, so a file with text columns is read by one
    task: deliver large tables as a folder of files.  Files of numbers and times alone
    are split like any other.
    """
    has_text = any(isinstance(f.dataType, T.StringType) for f in schema.fields)
    return (spark.read.schema(schema)
            .options(header=True, escape='"', nullValue=_NO_VALUE, emptyValue="", multiLine=has_text)
            .csv(path))


def read_files(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """The rows of landed files, unchanged.  Only CSV takes its columns from ``schema``."""
    return read_csv(spark, path, schema) if fmt == "csv" else spark.read.format(fmt).load(path)


def read_raw(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Typed scan of one landed table.

    ``fmt`` is ``"parquet"``, ``"csv"`` or any other Spark file format whose columns
    come in the declared order.
    """
    return bind_schema(read_files(spark, path, schema, fmt), schema)


def landed_path(landing_dir: str, table: str, fmt: str = "parquet") -> str:
    """Location of a landed table: ``<landing_dir>/<table>.<fmt>``."""
    return f"{landing_dir.rstrip('/')}/{table}.{fmt}"


def read_as_landed(spark: SparkSession, landing_dir: str, table: str, fmt: str | None = None) -> DataFrame:
    """Landed table ``table`` with every value unchanged, as the bronze copies keep it."""
    fmt = fmt or landing_format(spark)
    return read_files(spark, landed_path(landing_dir, table, fmt), ALL_LANDED[table], fmt)


def read_landed(spark: SparkSession, landing_dir: str, table: str, fmt: str | None = None) -> DataFrame:
    """Landed table ``table`` bound to its declared schema."""
    return bind_schema(read_as_landed(spark, landing_dir, table, fmt), ALL_LANDED[table])
