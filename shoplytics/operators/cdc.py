"""Change capture of the shop database: entries to rows, images and orders.

A change entry holds one after-image (and before-image) per changed row, each a
list of ``(name, value)`` text pairs.  Entries may be delivered more than once
under the same ``entry_id``; each counts once, at its earliest arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shoplytics.functions.clock import order_date, order_hour
from shoplytics.functions.masking import mask_name, mask_phone
from shoplytics.functions.numbers import decimal_number

SHOP_SCHEMA = "shop"
ORDER_TABLE = "order_info"
LINE_TABLE = "order_detail"
ROUTED_TABLES = (ORDER_TABLE, LINE_TABLE)


def unique_entries(entries: DataFrame) -> DataFrame:
    """One row per ``entry_id``, the copy that arrived first.

    Narrow the entries (filter, prune) before calling this: the dedup shuffles
    what it is given.
    """
    rest = [c for c in entries.columns if c != "entry_id"]
    first = F.min_by(F.struct(*rest), F.col("arrival_ts")).alias("e")
    return entries.groupBy("entry_id").agg(first).select("entry_id", *[f"e.{c}" for c in rest])


def routed_entries(entries: DataFrame) -> DataFrame:
    """Non-empty INSERT entries on the order and order-line tables of the shop
    schema, narrowed to the columns routing needs.  Names compare exactly."""
    keep = ((F.col("schema_name") == F.lit(SHOP_SCHEMA)) & (F.col("entry_type") == F.lit("ROWDATA"))
            & (F.col("event_type") == F.lit("INSERT")) & F.col("table_name").isin(*ROUTED_TABLES)
            & (F.size("after_rows") > F.lit(0)))
    return entries.where(keep).select("entry_id", "table_name", "arrival_ts", "after_rows")


def routed_inserts(entries: DataFrame) -> DataFrame:
    """``routed_entries`` once per entry id, at the earliest arrival."""
    return unique_entries(routed_entries(entries))


def images_of(routed: DataFrame) -> DataFrame:
    """One after-image map per row of routed entries."""
    rows = routed.select("entry_id", F.col("table_name").alias("topic"), "arrival_ts",
                         F.posexplode("after_rows").alias("row_index", "row"))
    return rows.select("entry_id", F.col("row_index").cast("int").alias("row_index"), "topic",
                       "arrival_ts", F.map_from_entries("row").alias("image"))


def cdc_filter_route(entries: DataFrame) -> DataFrame:
    """``(entry_id, topic, rows, arrival_ts)`` per qualifying entry; the topic is
    the table name."""
    return routed_inserts(entries).select(
        "entry_id", F.col("table_name").alias("topic"),
        F.size("after_rows").cast("int").alias("rows"), "arrival_ts")


def cdc_explode_rows(entries: DataFrame) -> DataFrame:
    """One record per changed row of every non-empty ROWDATA entry."""
    keep = (F.col("entry_type") == F.lit("ROWDATA")) & (F.size("after_rows") > F.lit(0))
    narrow = entries.where(keep).select("entry_id", "schema_name", "table_name", "event_type",
                                        "arrival_ts", "after_rows")
    rows = unique_entries(narrow).select(
        "entry_id", "schema_name", "table_name", "event_type", "arrival_ts",
        F.posexplode("after_rows").alias("row_index", "row"))
    return rows.select("entry_id", F.col("row_index").cast("int").alias("row_index"), "schema_name",
                       "table_name", "event_type", "arrival_ts",
                       F.size("row").cast("int").alias("columns"))


def cdc_after_image(entries: DataFrame) -> DataFrame:
    """Each inserted row's after-image folded into a name-to-value map."""
    return images_of(routed_inserts(entries))


def as_messages(images: DataFrame) -> DataFrame:
    """After-images as topic messages: a JSON object of strings per row."""
    return images.select("entry_id", "row_index", "topic", F.to_json("image").alias("value"))


def cdc_messages(entries: DataFrame) -> DataFrame:
    """One message per inserted row of the order and order-line tables."""
    return as_messages(cdc_after_image(entries))


def keyless(images: DataFrame) -> DataFrame:
    """Images without an id, with the reason they are set aside."""
    bad = images.where(F.col("image")["id"].isNull() | (F.col("image")["id"] == F.lit("")))
    return bad.select("entry_id", "row_index", "topic", "arrival_ts",
                      F.to_json("image").alias("value"), F.lit("no_key").alias("reason"))


def table_images(entries: DataFrame, table: str) -> DataFrame:
    """After-images of one table.

    An entry id belongs to the copy that arrived first, whatever its table, so
    the other table's entries take part in that choice, but without their rows.
    """
    own = F.col("table_name") == F.lit(table)
    slim = routed_entries(entries).withColumn("after_rows", F.when(own, F.col("after_rows")))
    return images_of(unique_entries(slim).where(own)).withColumn("id", F.col("image")["id"])


def keyless_rows(entries: DataFrame) -> DataFrame:
    """Inserted order and line rows without an id, kept aside with a reason."""
    return keyless(cdc_after_image(entries))


def latest_by_id(images: DataFrame) -> DataFrame:
    """One image per non-empty id: earliest arrival, then smallest entry id."""
    keyed = images.where(F.col("id").isNotNull() & (F.col("id") != F.lit("")))
    first = F.min_by(F.struct("arrival_ts", "entry_id", "image"),
                     F.struct("arrival_ts", "entry_id", "row_index")).alias("f")
    return keyed.groupBy("id").agg(first).select("id", "f.arrival_ts", "f.entry_id", "f.image")


def order_images(entries: DataFrame) -> DataFrame:
    return latest_by_id(table_images(entries, ORDER_TABLE))


def line_images(entries: DataFrame) -> DataFrame:
    return latest_by_id(table_images(entries, LINE_TABLE))


def orders_from_images(images: DataFrame) -> DataFrame:
    """Typed orders from deduplicated order images, name and phone masked."""
    img = F.col("image")
    return images.select(
        "id",
        img["user_id"].alias("user_id"),
        img["province_id"].alias("province_id"),
        img["order_status"].alias("order_status"),
        mask_name(img["consignee"]).alias("consignee"),
        mask_phone(img["consignee_tel"]).alias("consignee_tel"),
        decimal_number(img["total_amount"]).alias("total_amount"),
        img["create_time"].alias("create_time"),
        order_date(img["create_time"]).alias("create_date"),
        order_hour(img["create_time"]).alias("create_hour"),
        "arrival_ts",
    )


def lines_from_images(images: DataFrame) -> DataFrame:
    img = F.col("image")
    return images.select(
        "id", *[img[c].alias(c) for c in ("order_id", "sku_id", "sku_name", "order_price",
                                           "sku_num", "img_url", "create_time")],
        "arrival_ts")


def parse_orders(entries: DataFrame) -> DataFrame:
    """Inserted orders, one per id (earliest arrival), typed and masked."""
    return orders_from_images(order_images(entries))


def parse_order_details(entries: DataFrame) -> DataFrame:
    """Inserted order lines, one per id (earliest arrival), as text."""
    return lines_from_images(line_images(entries))


def masked_names(entries: DataFrame) -> DataFrame:
    return order_images(entries).select("id", mask_name(F.col("image")["consignee"]).alias("consignee"))


def masked_phones(entries: DataFrame) -> DataFrame:
    return order_images(entries).select(
        "id", mask_phone(F.col("image")["consignee_tel"]).alias("consignee_tel"))


ORDER_STATE_COLUMNS = ["user_id", "order_status", "operate_time", "tracking_no", "province_id"]


def order_changes(entries: DataFrame) -> DataFrame:
    """Every insert, update and delete of a shop order as ``(id, op, image, ...)``.

    Inserts and updates are keyed by their after-image id, deletes by their
    before-image id.
    """
    keep = ((F.col("schema_name") == F.lit(SHOP_SCHEMA)) & (F.col("table_name") == F.lit(ORDER_TABLE))
            & F.col("event_type").isin("INSERT", "UPDATE", "DELETE"))
    narrow = entries.where(keep).select("entry_id", "event_type", "executed_at", "arrival_ts",
                                        "before_rows", "after_rows")
    images = F.when(F.col("event_type") == F.lit("DELETE"), F.col("before_rows")).otherwise(F.col("after_rows"))
    rows = unique_entries(narrow).select(
        "entry_id", "event_type", "executed_at", F.posexplode(images).alias("pos", "row"))
    rows = rows.withColumn("image", F.map_from_entries("row")).withColumn("id", F.col("image")["id"])
    return rows.where(F.col("id").isNotNull() & (F.col("id") != F.lit(""))).drop("row")


def order_current_state(changes: DataFrame) -> DataFrame:
    """The state of each order after applying its changes in order of
    (executed_at, entry_id, row position); deleted orders are absent."""
    last = F.max_by(F.struct("event_type", "entry_id", "image"),
                    F.struct("executed_at", "entry_id", "pos")).alias("last")
    state = changes.groupBy("id").agg(last).where(F.col("last.event_type") != F.lit("DELETE"))
    img = F.col("last.image")
    return state.select(
        "id", img["user_id"].alias("user_id"), img["order_status"].alias("order_status"),
        decimal_number(img["total_amount"]).alias("total_amount"),
        img["operate_time"].alias("operate_time"), img["tracking_no"].alias("tracking_no"),
        img["province_id"].alias("province_id"), F.col("last.entry_id").alias("last_entry_id"))


def order_history(changes: DataFrame) -> DataFrame:
    """Every version of each order with the time from which and until which it held.

    An insert or update starts a version, and the order's next change ends it;
    a delete only ends one.  The current version has no ``valid_to``.
    """
    order = Window.partitionBy("id").orderBy("executed_at", "entry_id", "pos")
    starts = F.col("event_type") != F.lit("DELETE")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    versions = changes.select("*", F.lead("executed_at").over(order).alias("valid_to"),
                              F.count(F.when(starts, 1)).over(so_far).cast("int").alias("version")).where(starts)
    img = F.col("image")
    return versions.select(
        "id", "version", F.col("executed_at").alias("valid_from"), "valid_to",
        img["user_id"].alias("user_id"), img["order_status"].alias("order_status"),
        decimal_number(img["total_amount"]).alias("total_amount"),
        img["operate_time"].alias("operate_time"), img["tracking_no"].alias("tracking_no"),
        img["province_id"].alias("province_id"), "entry_id")


def hourly_order_counts(orders: DataFrame) -> DataFrame:
    """Orders and their value per creation date and hour (exact cents)."""
    return orders.groupBy("create_date", "create_hour").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("total_amount").try_cast("decimal(18,2)")).try_cast("decimal(18,2)").alias("amount"))


def approx_order_amount_quantiles(orders: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of order value per day.

    ``percentile_approx`` keeps a mergeable summary per day with rank error
    about ``1/accuracy``.
    """
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (orders.where(F.col("total_amount").isNotNull()).groupBy("create_date")
            .agg(q.alias("q"))
            .select("create_date", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))
