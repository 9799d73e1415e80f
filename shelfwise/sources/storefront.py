"""Landed storefront payloads flattened into the five fixed tables.

Payloads are JSON objects stored as text, one per row, with the feed they
came from and the time they landed.  Orders can land several times as they
change: only the latest version of each order counts.  Payloads that are
not one valid JSON object, or orders without a readable creation time, are
set aside by ``payload_quarantine`` and reach no other output.

Two platforms are supported: ``shopify`` (a hosted storefront API) and
``woocommerce`` (a self-hosted shop plugin API).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.exprs import dec_lit, in_range, money, money_times_count, parse_instant_utc, parse_money
from shelfwise.params import Params
from shelfwise.schemas import MONEY

SHOP_ORDER = (
    "id BIGINT, created_at STRING, updated_at STRING, customer STRUCT<id: BIGINT>, financial_status STRING, "
    "total_shipping_price_set STRUCT<shop_money: STRUCT<amount: STRING>>, "
    "line_items ARRAY<STRUCT<id: BIGINT, title: STRING, sku: STRING, price: STRING, quantity: BIGINT>>"
)
SHOP_PRODUCT = "id BIGINT, title STRING, tags STRING, created_at STRING, variants ARRAY<STRUCT<id: BIGINT, sku: STRING, price: STRING>>"
SHOP_LEVEL = "inventory_item_id BIGINT, location_id BIGINT, sku STRING, available BIGINT"
WOO_ORDER = (
    "id BIGINT, status STRING, customer_id BIGINT, date_created STRING, date_modified STRING, shipping_total STRING, "
    "line_items ARRAY<STRUCT<id: BIGINT, name: STRING, sku: STRING, quantity: BIGINT, total: STRING>>"
)
WOO_PRODUCT = (
    "id BIGINT, type STRING, sku STRING, name STRING, date_created STRING, regular_price STRING, "
    "stock_quantity BIGINT, categories ARRAY<STRUCT<id: BIGINT, name: STRING>>, variations ARRAY<BIGINT>"
)
WOO_VARIATION = "product_id BIGINT, id BIGINT, sku STRING, regular_price STRING, stock_quantity BIGINT"

PLATFORMS = {"shopify": "shop_payloads", "woocommerce": "woo_payloads"}


#: Follows a payload when its end is looked for.
END = "end of the payload"


def is_json_object(payload: Column) -> Column:
    """True when the text is one valid JSON object and nothing else.

    Parsers stop at the closing brace; as the first of two elements of an
    array, the object must be followed by the second one directly.
    """
    pair = F.from_json(F.concat(F.lit("["), payload, F.lit(f', "{END}"]')), "array<string>")
    return F.coalesce(F.json_object_keys(payload).isNotNull() & (F.size(pair) == 2) & (F.try_element_at(pair, F.lit(2)) == END), F.lit(False))


def _valid(payloads: DataFrame, feed: str) -> DataFrame:
    return payloads.where((F.col("feed") == feed) & is_json_object(F.col("payload")))


def _parsed(payloads: DataFrame, feed: str, schema: str) -> DataFrame:
    return _valid(payloads, feed).select("landed_at", "payload", F.from_json("payload", schema).alias("j"))


def payload_quarantine(payloads: DataFrame, platform: str) -> DataFrame:
    """Rows that cannot be used, with the reason: ``unparseable`` or ``bad_created_at``."""
    created = "created_at" if platform == "shopify" else "date_created"
    ok = is_json_object(F.col("payload"))
    created_text = F.get_json_object("payload", f"$.{created}")
    reason = (
        F.when(~ok, F.lit("unparseable"))
        .when((F.col("feed") == "orders") & parse_instant_utc(created_text).isNull(), F.lit("bad_created_at"))
    )
    return payloads.select(
        F.lit(platform).alias("platform"), "feed", "landed_at", reason.alias("reason"), "payload"
    ).where(F.col("reason").isNotNull())


def latest_orders(payloads: DataFrame, platform: str) -> DataFrame:
    """The latest version of each landed order, one row per order id.

    Latest means the highest update time as an instant, then the later
    landing; identical re-landings are one version.  Columns: ``order_id``,
    ``order`` (the parsed payload), ``created``, ``updated``, ``landed_at``,
    ``versions`` (distinct payload texts) and ``last_landed_at``.
    """
    if platform == "shopify":
        parsed = _parsed(payloads, "orders", SHOP_ORDER)
        updated, created = F.col("j.updated_at"), F.col("j.created_at")
    else:
        parsed = _parsed(payloads, "orders", WOO_ORDER)
        updated, created = F.col("j.date_modified"), F.col("j.date_created")
    versions = parsed.select(
        F.col("j.id").alias("order_id"),
        "j",
        "payload",
        "landed_at",
        parse_instant_utc(updated).alias("updated"),
        parse_instant_utc(created).alias("created"),
    ).where(F.col("order_id").isNotNull())
    rank = F.struct("updated", "landed_at", "payload")
    return versions.groupBy("order_id").agg(
        F.max_by(F.struct(F.col("j").alias("order"), "created", "updated", "landed_at"), rank).alias("v"),
        F.count_distinct("payload").alias("versions"),
        F.max("landed_at").alias("last_landed_at"),
    ).select("order_id", "v.order", "v.created", "v.updated", "v.landed_at", "versions", "last_landed_at")


def _dated_in_period(orders: DataFrame, params: Params | None) -> DataFrame:
    dated = orders.where(F.col("created").isNotNull())
    return dated if params is None else dated.where(in_range(F.col("created"), params))


def _customer(order_id: Column, customer: Column) -> Column:
    guest = F.concat(F.lit("guest_"), order_id.cast("string"))
    return F.when(customer.isNull() | (customer == 0), guest).otherwise(customer.cast("string"))


def order_lines(latest: DataFrame, platform: str, params: Params) -> DataFrame:
    """Sales lines of each order's latest version: one row per line item, numbered from 1."""
    if platform == "shopify":
        shipping = F.col("order.total_shipping_price_set.shop_money.amount")
    else:
        shipping = F.col("order.shipping_total")
    items = latest.select(
        "order_id",
        "created",
        F.col("order.status").alias("status") if platform == "woocommerce" else F.col("order.financial_status").alias("status"),
        parse_money(shipping).alias("_ship"),
        F.size("order.line_items").alias("_n"),
        F.posexplode("order.line_items").alias("_pos", "item"),
    )
    units = F.coalesce(F.col("item.quantity"), F.lit(0).cast("bigint"))
    if platform == "shopify":
        revenue = money_times_count(parse_money(F.col("item.price")), units)
    else:
        revenue = parse_money(F.col("item.total"))
    fees = money(F.col("revenue") * dec_lit(params.fee_rate) + dec_lit(params.fee_fixed))
    share = money(F.col("_ship") / F.col("_n").cast("decimal(10,0)"))
    return items.select(
        "order_id",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        "status",
        F.col("item.sku").alias("sku"),
        F.col("created").alias("date"),
        revenue.alias("revenue"),
        units.alias("units"),
        share.alias("shipping_cost"),
    ).withColumn("fees", fees).withColumn("returns", F.lit(0).cast(MONEY))


SALES_COLUMNS = ["order_id", "sku", "date", "revenue", "units", "fees", "shipping_cost", "returns"]


def sales(payloads: DataFrame, platform: str, params: Params) -> DataFrame:
    """Sales lines for the period: any status on the hosted storefront, completed plugin orders only."""
    latest = _dated_in_period(latest_orders(payloads, platform), params)
    if platform == "woocommerce":
        latest = latest.where(F.col("order.status") == "completed")
    return order_lines(latest, platform, params).select(*SALES_COLUMNS)


def purchases(payloads: DataFrame, platform: str, params: Params) -> DataFrame:
    """Buyer lines for the period, any order status; guests are ``guest_<order id>``."""
    latest = _dated_in_period(latest_orders(payloads, platform), params)
    customer = F.col("order.customer.id") if platform == "shopify" else F.col("order.customer_id")
    return latest.select(
        _customer(F.col("order_id"), customer).alias("customer_id"),
        F.explode("order.line_items").alias("item"),
        F.col("created").alias("purchase_date"),
    ).select("customer_id", F.col("item.sku").alias("sku"), "purchase_date")


def shopify_inventory(payloads: DataFrame) -> DataFrame:
    """One row per inventory level (a SKU at two locations gives two rows)."""
    levels = _valid(payloads, "inventory_levels").select("payload").distinct()
    j = F.from_json("payload", SHOP_LEVEL)
    return levels.select(j.alias("j")).select(
        F.col("j.sku").alias("sku"),
        F.coalesce(F.col("j.available"), F.lit(0).cast("bigint")).alias("quantity_on_hand"),
        F.lit(0).cast(MONEY).alias("cost_per_unit"),
        F.lit(None).cast("double").alias("days_of_supply"),
    )


def _tags(raw: Column) -> Column:
    """Tags as given when text, or the array's elements joined by ", "."""
    as_array = F.from_json(raw, "array<string>")
    return F.when(raw.startswith("[") & as_array.isNotNull(), F.array_join(as_array, ", ")).otherwise(raw)


def shopify_products(payloads: DataFrame) -> DataFrame:
    """One product row per variant, named and dated by its parent product."""
    products = _valid(payloads, "products").select("payload").distinct()
    j = F.from_json("payload", SHOP_PRODUCT)
    return products.select(j.alias("j")).select(
        "j.title", "j.tags", "j.created_at", F.explode("j.variants").alias("v")
    ).select(
        F.col("v.sku").alias("sku"),
        F.col("title").alias("product_name"),
        _tags(F.col("tags")).alias("category"),
        parse_instant_utc(F.col("created_at")).alias("launch_date"),
        parse_money(F.col("v.price")).alias("price"),
    )


def _woo_rows(payloads: DataFrame) -> DataFrame:
    """Row sources of the plugin catalogue: products without variations, and resolved variations.

    Columns: the row's own ``sku``, ``regular_price`` and ``stock_quantity``,
    and the parent's ``name``, ``date_created`` and ``categories``.
    """
    products = _valid(payloads, "products").select("payload").distinct().select(F.from_json("payload", WOO_PRODUCT).alias("p"))
    variations = (
        _valid(payloads, "variations")
        .select("payload")
        .distinct()
        .select(F.from_json("payload", WOO_VARIATION).alias("v"))
        .select(F.col("v.product_id").alias("_pid"), F.col("v.id").alias("_vid"), "v")
    )
    parent = [F.col("p.name").alias("name"), F.col("p.date_created").alias("date_created"), F.col("p.categories").alias("categories")]
    simple = products.where(F.coalesce(F.size("p.variations"), F.lit(0)) <= 0).select(
        F.col("p.sku").alias("sku"), F.col("p.regular_price").alias("regular_price"),
        F.col("p.stock_quantity").alias("stock_quantity"), *parent,
    )
    listed = products.where(F.size("p.variations") > 0).select(
        F.col("p.id").alias("_pid"), F.explode("p.variations").alias("_vid"), *parent
    )
    resolved = listed.join(variations, ["_pid", "_vid"]).select(
        F.col("v.sku").alias("sku"), F.col("v.regular_price").alias("regular_price"),
        F.col("v.stock_quantity").alias("stock_quantity"), "name", "date_created", "categories",
    )
    return simple.unionByName(resolved)


def woo_inventory(payloads: DataFrame) -> DataFrame:
    """Stock rows: each simple product, and each resolved variation of a variable product."""
    return _woo_rows(payloads).select(
        "sku",
        F.coalesce("stock_quantity", F.lit(0).cast("bigint")).alias("quantity_on_hand"),
        parse_money(F.col("regular_price")).alias("cost_per_unit"),
        F.lit(None).cast("double").alias("days_of_supply"),
    )


def woo_products(payloads: DataFrame) -> DataFrame:
    """Product rows as in ``woo_inventory``, named, dated and categorized by the parent."""
    return _woo_rows(payloads).select(
        "sku",
        F.col("name").alias("product_name"),
        F.array_join(F.transform("categories", lambda c: c["name"]), ", ").alias("category"),
        parse_instant_utc(F.col("date_created")).alias("launch_date"),
        parse_money(F.col("regular_price")).alias("price"),
    )


def current_orders(shop: DataFrame, woo: DataFrame) -> DataFrame:
    """One row per (platform, order id) with its latest version's status and times."""
    def part(payloads: DataFrame, platform: str, status: str) -> DataFrame:
        return latest_orders(payloads, platform).select(
            F.lit(platform).alias("platform"),
            "order_id",
            F.col(f"order.{status}").alias("status"),
            F.col("created").alias("created_at"),
            F.col("updated").alias("updated_at"),
            F.size("order.line_items").cast("int").alias("line_count"),
            "versions",
            "last_landed_at",
        )

    return part(shop, "shopify", "financial_status").unionByName(part(woo, "woocommerce", "status"))
