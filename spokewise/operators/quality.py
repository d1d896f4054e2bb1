"""Data quality audits of the landed tables and of the clean lines.

The audits read the landed tables as they are, with their stored column
names.  Per-table results are unioned and re-grouped, never cross-joined.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise.functions.dates import utc_timestamp_text
from spokewise.operators.reports import product_dim

# Key of each landed table, as reported by ``duplicate_keys``.
KEYS = {
    "brands": ("brand_id",),
    "categories": ("category_id",),
    "customers": ("customer_id",),
    "store_orders": ("order_id",),
    "order_items": ("order_id", "item_id"),
    "products": ("product_id",),
    "staffs": ("staff_id",),
    "stocks": ("store_id", "product_id"),
    "stores": ("store_id",),
}

# Referential links checked by ``orphan_keys``: (child, column, parent, column).
LINKS = (
    ("products", "brand_id", "brands", "brand_id"),
    ("products", "category_id", "categories", "category_id"),
    ("staffs", "store_id", "stores", "store_id"),
    ("staffs", "manager_id", "staffs", "staff_id"),
    ("store_orders", "customer_id", "customers", "customer_id"),
    ("store_orders", "store_id", "stores", "store_id"),
    ("store_orders", "staff_id", "staffs", "staff_id"),
    ("order_items", "order_id", "store_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("stocks", "store_id", "stores", "store_id"),
    ("stocks", "product_id", "products", "product_id"),
)


def _double_text(c: F.Column) -> F.Column:
    """Decimal text of a double that reads back to the same value, with no exponent.

    Spark renders a double as its shortest round-trip digits, in scientific
    notation outside [1e-3, 1e7); the digits are shifted into plain positional
    form here, and a trailing ``.0`` is dropped.
    """
    txt = c.cast("string")
    sci = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(txt, sci, 1)
    digits = F.regexp_replace(F.concat(F.regexp_extract(txt, sci, 2),
                                       F.regexp_extract(txt, sci, 3)), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    exp = F.regexp_extract(txt, sci, 4).cast("int")
    n = F.length(digits)
    big = F.when(n <= exp + 1, F.concat(digits, F.repeat(F.lit("0"), exp + 1 - n))).otherwise(
        F.concat(F.substr(digits, F.lit(1), exp + 1), F.lit("."), F.substr(digits, exp + 2)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    positional = F.concat(sign, F.when(exp >= 0, big).otherwise(small))
    plain = F.regexp_replace(txt, r"\.0$", "")
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(txt.rlike("E"), positional).otherwise(plain))


def _as_text(c: F.Column, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return _double_text(c.cast("double"))
    if isinstance(dtype, T.TimestampType):
        return utc_timestamp_text(c)
    if isinstance(dtype, T.TimestampNTZType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def profile(name: str, df: DataFrame) -> DataFrame:
    """Rows, nulls, distinct values, minimum and maximum of every column, as text.

    Two passes: one of counts and extremes, one of distinct counts alone.  Mixing
    the two kinds in one aggregate would make Spark copy every column into each
    distinct group; kept apart, each distinct group carries only its column.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs += [F.count(c).alias(f"_n{i}"), F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
    basic = df.agg(*aggs)
    cols = [F.struct(F.lit(f.name).alias("column_name"),
                     (F.col("_rows") - F.col(f"_n{i}")).alias("nulls"),
                     _as_text(F.col(f"_lo{i}"), f.dataType).alias("min_value"),
                     _as_text(F.col(f"_hi{i}"), f.dataType).alias("max_value"))
            for i, f in enumerate(fields)]
    basic = (basic.select("_rows", F.explode(F.array(*cols)).alias("_c"))
             .select("_c.column_name", F.col("_rows").alias("rows"), "_c.nulls", "_c.min_value",
                     "_c.max_value"))
    distinct = df.agg(*[F.countDistinct(F.col(f"`{f.name}`")).alias(f"_d{i}")
                        for i, f in enumerate(fields)])
    distinct = distinct.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"_d{i}").alias("distinct_values"))
        for i, f in enumerate(fields)])).alias("_c")).select("_c.*")
    return (basic.join(distinct, "column_name")
            .select(F.lit(name).alias("table_name"), "column_name", "rows", "nulls",
                    "distinct_values", "min_value", "max_value"))


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`profile` of every table, in one result."""
    parts = [profile(n, df) for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _all_not_null(cols: Sequence[str]) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def duplicate_keys(name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repeated key values, rows holding them, exact repeated rows and null keys."""
    schema = "table_name string, repeated_keys long, rows_in_repeats long, exact_repeats long, " \
             "null_keys long, _rows long, _distinct long"
    per_key = (df.filter(_all_not_null(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
               .agg(F.count_if(F.col("n") > 1).alias("repeated_keys"),
                    F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("rows_in_repeats")))
    totals = df.agg(F.count(F.lit(1)).alias("_rows"),
                    F.count_if(~_all_not_null(keys)).alias("null_keys"))
    distinct = df.distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    parts = [per_key, totals, distinct]
    cols = [f.split()[0] for f in schema.split(", ")]
    unioned = None
    for p in parts:
        p = p.select([F.col(c).cast("long").alias(c) if c in p.columns
                      else F.lit(None).cast("long").alias(c) for c in cols if c != "table_name"])
        unioned = p if unioned is None else unioned.unionByName(p)
    g = unioned.agg(*[F.max(c).alias(c) for c in cols if c != "table_name"])
    return g.select(
        F.lit(name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
        F.coalesce("repeated_keys", F.lit(0)).cast("long").alias("repeated_keys"),
        F.coalesce("rows_in_repeats", F.lit(0)).cast("long").alias("rows_in_repeats"),
        (F.col("_rows") - F.col("_distinct")).alias("exact_repeats"),
        F.col("null_keys").cast("long"))


def orphan_link(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
                label: str) -> DataFrame:
    """Child rows whose non-null reference names no parent row, and null references."""
    parent_keys = (parent.select(F.col(parent_column).alias("_k"))
                   .filter(F.col("_k").isNotNull()).distinct())
    # Rows are counted per value first, so a frequent value reaches the join as one row.
    # A null reference names no parent and stays too.
    refs = child.groupBy(F.col(column).alias("_k")).agg(F.count(F.lit(1)).alias("_rows"))
    null, rows = F.col("_k").isNull(), F.col("_rows")
    return (refs.join(parent_keys, "_k", "left_anti")
            .agg(F.coalesce(F.sum(F.when(~null, rows)), F.lit(0)).alias("orphan_rows"),
                 F.count("_k").alias("orphan_values"),
                 F.coalesce(F.sum(F.when(null, rows)), F.lit(0)).alias("null_refs"))
            .select(F.lit(label).alias("link"), "orphan_rows", "orphan_values", "null_refs"))


def orphan_keys(tables: Mapping[str, DataFrame], links=LINKS) -> DataFrame:
    """:func:`orphan_link` for every link, labelled ``child.column->parent.column``."""
    out = None
    for child, col, parent, pcol in links:
        part = orphan_link(tables[child], col, tables[parent], pcol,
                           f"{child}.{col}->{parent}.{pcol}")
        out = part if out is None else out.unionByName(part)
    return out


def catalog_price_mismatch(clean_items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct clean lines sold at a price other than the product's catalogue price."""
    cat = product_dim(products, F.col("list_price").alias("catalog_price"))
    j = clean_items.distinct().join(cat, "product_id", "inner").filter(
        F.col("list_price") != F.col("catalog_price"))
    diff = (F.col("list_price") - F.col("catalog_price")).cast("double")
    return j.select(
        "order_id", "item_id", "product_id", "quantity", "discount", "landed_at",
        F.col("list_price").alias("line_price"), "catalog_price", diff.alias("difference"),
        F.when(F.col("catalog_price") != 0, diff / F.col("catalog_price").cast("double"))
        .alias("relative"))


def discount_outliers(clean_items: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Lines whose discount is more than ``sigmas`` population deviations from the product mean."""
    lines = clean_items.distinct().filter(F.col("discount").isNotNull())
    d = F.col("discount").cast("double")
    stats = lines.groupBy("product_id").agg(F.avg(d).alias("product_mean"),
                                            F.stddev_pop(d).alias("product_stddev"))
    j = lines.join(stats.filter(F.col("product_stddev") > 0), "product_id", "inner")
    z = (d - F.col("product_mean")) / F.col("product_stddev")
    return (j.filter(F.abs(d - F.col("product_mean")) > sigmas * F.col("product_stddev"))
            .select("order_id", "item_id", "product_id", "discount", "landed_at",
                    "product_mean", "product_stddev", z.alias("z")))
