"""Silver cleaning as data.

Each landed table has one :class:`TableSpec`: the columns it converts, the
columns that must be present after conversion, extra row rules, and the
columns it appends.  :func:`clean` applies a spec; the same specs drive the
audit of rejected rows (:func:`rejects_by_rule`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.dates import days_between, month_key, parse_date
from spokewise.functions.money import discount_pct, to_cents
from spokewise.functions.text import digits_to_int


@dataclass(frozen=True)
class Rule:
    """A row rule: rows where ``keep`` is false are rejected (null counts as the null rule's)."""

    name: str
    column: str
    keep: Callable[[Column], Column]


@dataclass(frozen=True)
class TableSpec:
    """How one landed table becomes its clean table."""

    table: str
    convert: dict[str, Callable[[Column], Column]] = field(default_factory=dict)
    required: Sequence[str] = ()
    rules: Sequence[Rule] = ()
    derive: Callable[[DataFrame], DataFrame] | None = None


def derive(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Append columns, or replace same-named ones in place, keeping column order."""
    return df.withColumns(exprs)


def _order_columns(df: DataFrame) -> DataFrame:
    return derive(df, {
        "delivery_span": days_between("order_date", "shipped_date"),
        "order_compet": month_key("order_date"),
    })


def _items_derive(df: DataFrame) -> DataFrame:
    return derive(df, {"discount_percentage": discount_pct("discount", "list_price")})


def converted(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply the spec's conversions and derived columns, dropping nothing."""
    if spec.convert:
        df = derive(df, {c: fn(F.col(c)) for c, fn in spec.convert.items()})
    if spec.derive is not None:
        df = spec.derive(df)
    return df


def kept_condition(spec: TableSpec) -> Column:
    """True for a converted row that breaks no rule of the spec.

    Rule predicates stay bare (a null result drops the row like false does), so
    Spark can push them into the file scan.
    """
    cond = F.lit(True)
    for c in spec.required:
        cond = cond & F.col(c).isNotNull()
    for r in spec.rules:
        cond = cond & r.keep(F.col(r.column))
    return cond


def clean(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Clean a bound landed table: convert, derive, then keep rows breaking no rule."""
    return converted(df, spec).filter(kept_condition(spec))


def orders_spec(required_from_shipped: bool = False) -> TableSpec:
    """Orders: strict dates, days to shipment and accounting month.

    ``required_from_shipped`` copies the shipped date into the required date, for
    compatibility with tables built that way.
    """
    convert = {
        "order_date": parse_date,
        "shipped_date": parse_date,
        "required_date": parse_date,
    }
    spec = TableSpec(
        table="store_orders",
        convert=convert,
        required=("order_id", "customer_id", "shipped_date", "store_id"),
        derive=_order_columns,
    )
    if required_from_shipped:
        def from_shipped(df: DataFrame) -> DataFrame:
            return _order_columns(derive(df, {"required_date": F.col("shipped_date")}))
        spec = TableSpec(spec.table, spec.convert, spec.required, spec.rules, from_shipped)
    return spec


SPECS: dict[str, TableSpec] = {
    "brands": TableSpec("brands", required=("brand_id", "brand_name")),
    "categories": TableSpec("categories", required=("category_id", "category_name")),
    "customers": TableSpec(
        "customers",
        convert={"zip_code": digits_to_int},
        required=("customer_id", "first_name", "email", "city", "state", "zip_code"),
    ),
    "store_orders": orders_spec(),
    "order_items": TableSpec(
        "order_items",
        convert={"list_price": to_cents, "discount": to_cents},
        required=("order_id", "item_id", "product_id", "quantity", "list_price"),
        rules=(
            Rule("quantity not positive", "quantity", lambda c: c > 0),
            Rule("list_price not positive", "list_price", lambda c: c > 0),
        ),
        derive=_items_derive,
    ),
    "products": TableSpec(
        "products",
        convert={"list_price": to_cents},
        required=("products_id", "product_name", "list_price"),
        rules=(Rule("list_price negative", "list_price", lambda c: c >= 0),),
    ),
    "staffs": TableSpec(
        "staffs",
        required=("staff_id", "first_name", "active", "store_id"),
        rules=(Rule("active not 1", "active", lambda c: c == 1),),
    ),
    "stocks": TableSpec("stocks", required=("store_id", "product_id", "quantity")),
    "stores": TableSpec(
        "stores",
        convert={"zip_code": digits_to_int},
        required=("store_id", "store_name", "city", "state"),
    ),
}


def clean_brands(raw: DataFrame) -> DataFrame:
    """Brands with both id and name; text unchanged, repeats kept."""
    return clean(raw, SPECS["brands"])


def clean_categories(raw: DataFrame) -> DataFrame:
    """Categories with both id and name; names not trimmed or case-folded."""
    return clean(raw, SPECS["categories"])


def clean_customers(raw: DataFrame) -> DataFrame:
    """Customers with id, first name, e-mail, city, state and a numeric postal code."""
    return clean(raw, SPECS["customers"])


def clean_orders(raw: DataFrame, required_from_shipped: bool = False) -> DataFrame:
    """Orders with id, customer, store and a valid shipped date; dates parsed strictly."""
    return clean(raw, orders_spec(required_from_shipped))


def clean_order_items(raw: DataFrame) -> DataFrame:
    """Lines with positive quantity and price, money in cents, plus the discount percentage."""
    return clean(raw, SPECS["order_items"])


def clean_products(raw: DataFrame) -> DataFrame:
    """Named products with a non-negative catalogue price (zero kept)."""
    return clean(raw, SPECS["products"])


def clean_staffs(raw: DataFrame) -> DataFrame:
    """Active sellers with a name and a home store; managers are not checked."""
    return clean(raw, SPECS["staffs"])


def clean_stocks(raw: DataFrame) -> DataFrame:
    """Stock rows with store, product and quantity; negative stock stays."""
    return clean(raw, SPECS["stocks"])


def clean_stores(raw: DataFrame) -> DataFrame:
    """Stores with id, name, city and state; postal code as a number."""
    return clean(raw, SPECS["stores"])


CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "brands": clean_brands,
    "categories": clean_categories,
    "customers": clean_customers,
    "store_orders": clean_orders,
    "order_items": clean_order_items,
    "products": clean_products,
    "staffs": clean_staffs,
    "stocks": clean_stocks,
    "stores": clean_stores,
}


def rejects_by_rule(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows each rule of ``spec`` rejects, plus ``input`` and ``kept`` counts, in one pass.

    A null value counts only under its null rule; a row breaking several rules
    counts under each.
    """
    df = converted(raw, spec)
    aggs = [F.count(F.lit(1)).alias("input")]
    names = ["input"]
    for c in spec.required:
        names.append(f"{c} null")
        aggs.append(F.count_if(F.col(c).isNull()).alias(names[-1]))
    for r in spec.rules:
        names.append(r.name)
        aggs.append(F.count_if(F.col(r.column).isNotNull() & ~r.keep(F.col(r.column)))
                    .alias(names[-1]))
    names.append("kept")
    aggs.append(F.count_if(F.coalesce(kept_condition(spec), F.lit(False))).alias("kept"))
    wide = df.agg(*aggs)
    return (wide.unpivot([], [F.col(f"`{n}`") for n in names], "rule", "rejected")
            .select(F.lit(spec.table).alias("table_name"), "rule",
                    F.col("rejected").cast("long")))
