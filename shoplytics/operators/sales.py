"""Sale detail: order lines joined to their orders and buyers, and its reports.

Lines and orders arrive separately, in either order.  A line matches its order
when the two arrive within thirty minutes of each other; the same condition
serves a batch join and the join of each streaming batch with the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shoplytics.functions.clock import order_date, order_hour, user_age
from shoplytics.functions.numbers import decimal_number, line_amount, whole_number

JOIN_BOUND_MINUTES = 30

SALE_COLUMNS = ["order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id",
                "sku_name", "sku_price", "sku_num", "province_id", "dt"]
ENRICHED_COLUMNS = SALE_COLUMNS + ["user_gender", "user_age", "user_level"]

PAGE_SIZES = (10, 20, 50, 100)
AGE_BANDS = ("under_20", "20_29", "30_over")


def _orders_side(orders: DataFrame) -> DataFrame:
    return orders.select(F.col("id").alias("o_id"), "order_status", "create_time", "user_id",
                         "province_id", F.col("arrival_ts").alias("o_arrival"))


def _lines_side(lines: DataFrame) -> DataFrame:
    return lines.select(F.col("id").alias("order_detail_id"), "order_id", "sku_id", "sku_name",
                        "order_price", "sku_num", F.col("arrival_ts").alias("l_arrival"))


def within_bound(bound_minutes: int = JOIN_BOUND_MINUTES):
    gap = F.expr(f"INTERVAL {bound_minutes} MINUTES")
    return ((F.col("l_arrival") >= F.col("o_arrival") - gap)
            & (F.col("l_arrival") <= F.col("o_arrival") + gap))


def order_line_interval_join(orders: DataFrame, lines: DataFrame,
                             bound_minutes: int = JOIN_BOUND_MINUTES,
                             keep_arrival: bool = False) -> DataFrame:
    """Lines joined to their order when both arrive within ``bound_minutes``.

    An inner join: lines and orders without a partner in time give nothing.
    The equality on the order id lets Spark hash-partition both sides; the
    time bound is a filter inside the join.
    """
    o, l = _orders_side(orders), _lines_side(lines)
    joined = l.join(o, (F.col("order_id") == F.col("o_id")) & within_bound(bound_minutes), "inner")
    return joined.select(
        "order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id",
        "sku_name", decimal_number("order_price").alias("sku_price"), "sku_num", "province_id",
        order_date("create_time").alias("dt"),
        *([F.col("l_arrival").alias("arrival_ts")] if keep_arrival else []))


def order_line_full_join(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders and lines sorted into matched, line-only and order-only rows."""
    o = orders.select(F.col("id").alias("o_id"))
    l = lines.select(F.col("id").alias("order_detail_id"), "order_id")
    joined = l.join(o, F.col("order_id") == F.col("o_id"), "full_outer")
    state = (F.when(F.col("o_id").isNull(), F.lit("line_only"))
             .when(F.col("order_detail_id").isNull(), F.lit("order_only"))
             .otherwise(F.lit("both")))
    return joined.select(F.coalesce("o_id", "order_id").alias("order_id"), "order_detail_id",
                         state.alias("state"))


def late_order_lines(orders: DataFrame, lines: DataFrame,
                     bound_minutes: int = JOIN_BOUND_MINUTES) -> DataFrame:
    """Lines the interval join drops: order never seen, or outside the bound."""
    o, l = _orders_side(orders), _lines_side(lines)
    joined = l.join(o, F.col("order_id") == F.col("o_id"), "left")
    dropped = joined.where(F.col("o_id").isNull() | ~within_bound(bound_minutes))
    return dropped.select("order_detail_id", "order_id", F.col("l_arrival").alias("arrival_ts"),
                          F.col("o_id").isNotNull().alias("order_seen"),
                          F.col("o_arrival").alias("order_arrival_ts"))


def user_ages(users: DataFrame, as_of: str) -> DataFrame:
    """``(id, user_age)`` by the shop's rule, for every user row."""
    return users.select("id", user_age("birthday", as_of).alias("user_age"))


def enrich_with_user(sales: DataFrame, users: DataFrame, as_of: str, extra: tuple = ()) -> DataFrame:
    """Add buyer gender, level and age; sales of unknown users are dropped.

    ``users`` is the user dimension with text ids.  Spark picks the join: a
    broadcast when the table's measured size is under the broadcast threshold
    (adaptive execution checks it at run time), a sort-merge join otherwise.
    """
    u = users.select(F.col("id").alias("user_id"), F.col("gender").alias("user_gender"),
                     "user_level", user_age("birthday", as_of).alias("user_age"))
    return sales.join(u, "user_id", "inner").select(*ENRICHED_COLUMNS, *extra)


def _keyword_tokens(keyword: str) -> list[str]:
    return [t for t in (keyword or "").split() if t]


def sale_search(sales: DataFrame, date: str, keyword: str) -> DataFrame:
    """Lines of ``date`` whose lower-cased name contains every keyword token."""
    cond = F.col("dt") == F.lit(date)
    name = F.lower(F.col("sku_name"))
    for token in _keyword_tokens(keyword):
        cond = cond & (F.instr(name, F.lower(F.lit(token))) > F.lit(0))
    return sales.where(cond).select(*sales.columns)


def _check_page(page: int, size: int) -> int:
    if page < 1:
        raise ValueError("pages start at 1")
    if size not in PAGE_SIZES:
        raise ValueError(f"page size must be one of {PAGE_SIZES}")
    return (page - 1) * size


def sale_search_page(matches: DataFrame, page: int, size: int) -> DataFrame:
    """One page of matches ordered by (create_time, order_detail_id).

    ``offset``/``limit`` after the sort plan as a distributed top-k, so only
    ``page * size`` rows per partition reach the final merge.
    """
    skip = _check_page(page, size)
    order = [F.col("create_time").asc_nulls_first(), F.col("order_detail_id").asc_nulls_first()]
    top = matches.orderBy(*order).offset(skip).limit(size)
    position = (F.row_number().over(Window.orderBy(*order)) + F.lit(skip)).cast("int")
    return top.withColumn("position", position)


def sales_by_gender(matches: DataFrame) -> DataFrame:
    """Matching lines per buyer gender, as stored, with their share."""
    counts = matches.groupBy(F.col("user_gender").alias("gender")).agg(F.count(F.lit(1)).alias("lines"))
    # One row per distinct gender value: a whole-result window over it is tiny.
    total = F.sum("lines").over(Window.partitionBy())
    return counts.withColumn("share", F.try_divide(F.col("lines").cast("double"), total))


def age_band():
    age = F.col("user_age")
    return (F.when(age < 20, F.lit(AGE_BANDS[0])).when(age < 30, F.lit(AGE_BANDS[1]))
            .when(age >= 30, F.lit(AGE_BANDS[2])))


def sales_by_age_band(spark: SparkSession, matches: DataFrame) -> DataFrame:
    """Matching lines in the three age bands (always three rows) with shares."""
    counts = matches.where(F.col("user_age").isNotNull()).groupBy(age_band().alias("band")) \
        .agg(F.count(F.lit(1)).alias("lines"))
    zeros = spark.createDataFrame([(b, 0) for b in AGE_BANDS], "band string, lines long")
    summed = counts.unionByName(zeros).groupBy("band").agg(F.sum("lines").alias("lines"))
    # Exactly three rows: a whole-result window over them is tiny.
    total = F.sum("lines").over(Window.partitionBy())
    return summed.withColumn("share", F.try_divide(F.col("lines").cast("double"), total))


def sale_search_response(spark: SparkSession, matches: DataFrame, page: int, size: int) -> DataFrame:
    """Total, both breakdowns and one page of a search, as a single row.

    The parts are unioned as tagged rows and folded by one global aggregate,
    whose input is bounded by the number of genders, three bands and the page.
    """
    total = matches.agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("total").alias("kind"), F.lit(None).cast("string").alias("name"), "value",
        F.lit(0).alias("pos"))
    genders = sales_by_gender(matches).select(F.lit("gender").alias("kind"), F.col("gender").alias("name"),
                                              F.col("lines").alias("value"), F.lit(0).alias("pos"))
    band_pos = F.when(F.col("band") == AGE_BANDS[0], 0).when(F.col("band") == AGE_BANDS[1], 1).otherwise(2)
    ages = sales_by_age_band(spark, matches).select(F.lit("age").alias("kind"), F.col("band").alias("name"),
                                                    F.col("lines").alias("value"), band_pos.alias("pos"))
    page_rows = sale_search_page(matches, page, size).select(
        F.lit("page").alias("kind"), F.col("order_detail_id").alias("name"),
        F.lit(None).cast("long").alias("value"), "position")
    tagged = total.unionByName(genders).unionByName(ages).unionByName(
        page_rows.withColumnRenamed("position", "pos"))
    tagged = tagged.select(F.col("kind").cast("string"), F.col("name").cast("string"),
                           F.col("value").cast("long"), F.col("pos").cast("int"))

    def pick(kind, item):
        return F.collect_list(F.when(F.col("kind") == F.lit(kind), item))

    folded = tagged.groupBy().agg(
        F.max(F.when(F.col("kind") == "total", F.col("value"))).alias("total"),
        F.array_sort(pick("gender", F.struct("name", "value"))).alias("genders"),
        F.array_sort(pick("age", F.struct("pos", "name", "value"))).alias("ages"),
        F.array_sort(pick("page", F.struct("pos", "name"))).alias("page"),
    )
    return folded.select(
        "total",
        F.col("genders").cast("array<struct<name:string,value:bigint>>").alias("genders"),
        F.transform("ages", lambda a: F.struct(a["name"].alias("name"), a["value"].alias("value"))).alias("ages"),
        F.transform("page", lambda p: p["name"]).alias("page"))


def _products(skus: DataFrame) -> DataFrame:
    return skus.select(F.col("id").cast("string").alias("sku_id"), F.col("sku_name").alias("p_sku_name"),
                       "spu_id", "tm_id", "category1_id", "category2_id", "category3_id",
                       "category1_name", "category2_name", "category3_name")


def user_sku_daily_summary(sales: DataFrame, skus: DataFrame) -> DataFrame:
    """Per day, buyer and product: quantity, orders, amount and highest price.

    Lines are aggregated first, then the (much smaller) result picks up the
    product's brand and categories.
    """
    qty = whole_number("sku_num")
    agg = sales.groupBy("dt", "user_id", "sku_id").agg(
        F.max("user_gender").alias("user_gender"),
        F.max("user_age").alias("user_age"),
        F.max("user_level").alias("user_level"),
        F.max("sku_price").alias("order_price"),
        F.coalesce(F.try_sum(qty), F.lit(0)).cast("long").alias("sku_num"),
        F.size(F.collect_set("order_id")).cast("long").alias("order_count"),
        F.coalesce(F.sum(line_amount("sku_price", qty)), F.lit(0)).try_cast("decimal(18,2)").alias("order_amount"),
    )
    out = agg.join(_products(skus), "sku_id", "left")
    return out.select("dt", "user_id", "sku_id", "user_gender", "user_age", "user_level", "order_price",
                      F.col("p_sku_name").alias("sku_name"), "spu_id", "tm_id", "category1_id",
                      "category2_id", "category3_id", "category1_name", "category2_name",
                      "category3_name", "sku_num", "order_count", "order_amount")


def sales_by_province(sales: DataFrame, provinces: DataFrame, band_width: int = 100) -> DataFrame:
    """Units sold per province with a map band of ``band_width`` units.

    Lines are summed per province before the join, so the join sees one row
    per province however skewed the sales are.
    """
    units = sales.groupBy("province_id").agg(F.try_sum(whole_number("sku_num")).alias("units"))
    p = provinces.select(F.col("id").cast("string").alias("province_id"), "name")
    value = F.coalesce(F.col("units"), F.lit(0)).cast("long")
    return (p.join(units, "province_id", "left")
            .select("province_id", "name", value.alias("value"),
                    F.floor(value / F.lit(band_width)).cast("long").alias("band")))


def sales_by_category(sales: DataFrame, skus: DataFrame) -> DataFrame:
    """Per day and top-level category: lines, units and amount."""
    qty = whole_number("sku_num")
    cats = skus.select(F.col("id").cast("string").alias("sku_id"), "category1_id", "category1_name")
    joined = sales.join(cats, "sku_id", "inner")
    return joined.groupBy("dt", "category1_id").agg(
        F.max("category1_name").alias("category1_name"),
        F.count(F.lit(1)).alias("lines"),
        F.try_sum(qty).cast("long").alias("units"),
        F.coalesce(F.sum(line_amount("sku_price", qty)), F.lit(0)).try_cast("decimal(18,2)").alias("amount"),
    ).select("dt", "category1_id", "category1_name", "lines", "units", "amount")


def bought_together(lines: DataFrame, k: int = 10) -> DataFrame:
    """Per product, the ``k`` products that share the most orders with it.

    Each pair is counted once, in id order, and mirrored after counting, which
    halves the rows that the join of an order's products gives.
    """
    baskets = lines.where((F.col("order_id") != F.lit("")) & (F.col("sku_id") != F.lit(""))) \
        .select("order_id", "sku_id").distinct()
    others = baskets.select("order_id", F.col("sku_id").alias("partner_id"))
    pairs = (baskets.join(others, "order_id").where(F.col("sku_id") < F.col("partner_id"))
             .groupBy("sku_id", "partner_id").agg(F.count(F.lit(1)).alias("orders")))
    both = pairs.unionByName(pairs.select(F.col("partner_id").alias("sku_id"), F.col("sku_id").alias("partner_id"), "orders"))
    order = Window.partitionBy("sku_id").orderBy(F.desc("orders"), "partner_id")
    return (both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= F.lit(k))
            .select("sku_id", "rank", "partner_id", "orders"))


def coupon_purchases(sales: DataFrame, events: DataFrame) -> DataFrame:
    """Each sale line with the latest coupon its buyer took for the product before ordering.

    Lines and coupons of one buyer and product are read in time order, so a
    line looks back at one coupon instead of being joined to all of them.
    """
    created = F.when(F.col("create_time").rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"),
                     F.unix_millis(F.concat("create_time", F.lit("Z")).try_cast("timestamp")))
    columns = ["order_detail_id", "order_id", "user_id", "sku_id", "create_time", "sku_price", "sku_num"]
    lines = sales.select(*columns, created.alias("at"), F.lit(None).cast("struct<ts:bigint,log_offset:bigint>").alias("coupon"))
    coupons = events.where((F.col("event_id") == F.lit("coupon")) & F.col("uid").isNotNull() & F.col("item_id").isNotNull()) \
        .select(F.col("uid").alias("user_id"), F.col("item_id").alias("sku_id"), F.col("ts").alias("at"),
                F.struct("ts", "log_offset").alias("coupon"))
    upto = Window.partitionBy("user_id", "sku_id").orderBy("at", F.col("coupon").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = lines.withColumn("is_line", F.lit(True)).unionByName(coupons, allowMissingColumns=True) \
        .withColumn("last", F.last("coupon", ignorenulls=True).over(upto))
    return seen.where("is_line").select(*columns, F.col("last.log_offset").alias("coupon_offset"), F.col("last.ts").alias("coupon_ts"))


def sale_hour():
    return order_hour("create_time")


def hourly_sales(sales: DataFrame) -> DataFrame:
    """Per date and hour of the order: sale lines, orders, buyers, units and amount."""
    qty = whole_number("sku_num")
    return sales.groupBy("dt", sale_hour().alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"), F.count_distinct("user_id").alias("buyers"),
        F.coalesce(F.try_sum(qty), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum(line_amount("sku_price", qty)), F.lit(0)).try_cast("decimal(18,2)").alias("amount"))
