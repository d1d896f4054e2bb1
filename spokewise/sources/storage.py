"""Table reads and writes.

Tables are addressed by path.  ``fmt`` is ``"parquet"`` or ``"delta"``; Delta
is used only when its connector is installed, and asking for it without the
connector fails with a clear message.  A Parquet overwrite is not atomic:
readers may see a partial table while it runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def delta_available(spark: SparkSession) -> bool:
    """Whether the Delta Lake data source can be loaded in this session."""
    try:
        jvm = spark.sparkContext._jvm
        jvm.java.lang.Class.forName("io.delta.sql.DeltaSparkSessionExtension")
        return True
    except Exception:
        return False


def _check_format(spark: SparkSession, fmt: str) -> None:
    if fmt == "delta" and not delta_available(spark):
        raise RuntimeError(
            "format 'delta' was requested but the Delta Lake connector is not installed; "
            "install delta-spark or use fmt='parquet'")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written at ``path``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return False
    if fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_delta_log")):
        return True
    statuses = fs.listStatus(p)
    # Spark's own rule: hidden names start with "_" or ".", except partition
    # folders ("name=value").
    return any(not n.startswith(".") and (not n.startswith("_") or "=" in n)
               for n in (st.getPath().getName() for st in statuses))


def read_table(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: T.StructType | None = None) -> DataFrame:
    """Scan the current contents of a stored table."""
    _check_format(spark, fmt)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def _merged_frame(spark: SparkSession, df: DataFrame, path: str, fmt: str) -> DataFrame:
    """``df`` widened with the stored columns it lacks, stored columns first."""
    if not table_exists(spark, path):
        return df
    stored = read_table(spark, path, fmt).schema
    new = {f.name: f for f in df.schema.fields}
    for f in stored.fields:
        if f.name in new and new[f.name].dataType != f.dataType:
            raise ValueError(
                f"column {f.name!r} is stored as {f.dataType.simpleString()} but the new rows "
                f"hold {new[f.name].dataType.simpleString()}; refusing to change its type")
    cols = [F.col(f"`{f.name}`") if f.name in new else F.lit(None).cast(f.dataType).alias(f.name)
            for f in stored.fields]
    cols += [F.col(f"`{n}`") for n in df.columns if n not in {f.name for f in stored.fields}]
    return df.select(*cols)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                merge_schema: bool = True, partition_by: Iterable[str] = ()) -> None:
    """Write ``df`` as the table at ``path``.

    With ``mode="overwrite"`` all rows are replaced.  With ``merge_schema`` the
    stored columns that the new rows lack are kept (as nulls) and new columns are
    added; a column whose type would change is an error.
    """
    spark = df.sparkSession
    _check_format(spark, fmt)
    if merge_schema:
        if fmt == "parquet":
            df = _merged_frame(spark, df, path, fmt)
    writer = df.write.format(fmt).mode(mode)
    if merge_schema and fmt == "delta":
        writer = writer.option("mergeSchema", "true")
    parts = list(partition_by)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.save(path)


def publish(df: DataFrame, targets: Iterable[tuple[str, str, bool]],
            keep_order: bool = False) -> DataFrame:
    """Store one result in several places, computing it once.

    ``targets`` holds ``(fmt, path, merge_schema)`` triples, written in turn.  With
    ``keep_order`` the rows go to one ordered file, which is meant for small,
    already aggregated and sorted marts.  Returns ``df``.
    """
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Only finished rows meet in one task.  Were it to sort every part itself, it would
        # hold the sort memory of all of them at once.
        rows = out.coalesce(1) if keep_order else out
        for fmt, path, merge in targets:
            write_table(rows, path, fmt=fmt, merge_schema=merge)
    finally:
        out.unpersist()
    return df


def query(spark: SparkSession, statement: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The result of a SQL statement over ``tables``, which it may use by name.

    The names exist only for the statement.  Views of the session that have the same
    names are back afterwards.
    """
    own = {t.name: spark.table(t.name) for t in spark.catalog.listTables(pattern="|".join(tables)) if t.isTemporary}
    try:
        for name, frame in tables.items():
            frame.createOrReplaceTempView(name)
        return spark.sql(statement)
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)
        for name, frame in own.items():
            frame.createOrReplaceTempView(name)
