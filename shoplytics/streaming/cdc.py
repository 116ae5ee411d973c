"""The change-capture job and the sale-detail jobs over the change-log topic.

Sale detail runs as three chained queries, like the shop's own pipeline of
change capture feeding order and line topics:

1. ``start_cdc_route``: change entries -> one message per inserted row, each
   entry once at its earliest arrival (the message table and the topics);
2. ``start_row_dedup``: messages -> order and line rows once per id, earliest
   arrival first, into the row table;
3. ``start_sale_join``: orders and lines from that table -> interval join ->
   buyer attributes -> the sale table, keyed by line id; after each batch the
   figures of the hours it touched are counted anew.

Copies are resolved inside ``foreachBatch`` with a key ledger
(``sinks/ledger.py``), so the earliest copy wins even within one micro-batch
and all work stays in Spark's own operators.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplytics.operators import cdc
from shoplytics.operators.sales import enrich_with_user, hourly_sales, order_line_interval_join, sale_hour
from shoplytics.sinks.ledger import KeyLedger, id_bucket, number_bucket
from shoplytics.sinks.store import BATCH, AppendTable, KeyedTable
from shoplytics.sinks.topics import TopicSink

MESSAGE_SCHEMA = "entry_id bigint, row_index int, topic string, value string, arrival_ts timestamp"
ROW_SCHEMA = ("entry_id bigint, row_index int, topic string, arrival_ts timestamp, "
              "image map<string,string>, id string, arrival_hour bigint")
SALE_SCHEMA = ("order_detail_id string, order_id string, order_status string, create_time string, "
               "user_id string, sku_id string, sku_name string, sku_price double, sku_num string, "
               "province_id string, dt string, user_gender string, user_age int, user_level string")
FIGURE_SCHEMA = "dt string, hour string, lines bigint, orders bigint, buyers bigint, units bigint, amount decimal(18,2)"
KEYLESS_SCHEMA = ("entry_id bigint, row_index int, topic string, arrival_ts timestamp, value string, "
                  "reason string")


def row_table(path: str) -> AppendTable:
    """Order and line rows by the hour of their arrival, so that a batch opens only the hours around its own."""
    return AppendTable(path, ROW_SCHEMA, partition_by=("arrival_hour",))


def sale_table(path: str) -> KeyedTable:
    """Sale lines keyed by line id, in folders by ``day``."""
    return KeyedTable(path, f"{SALE_SCHEMA}, day string", key="order_detail_id", partition_by="day")


def figure_table(path: str) -> KeyedTable:
    """Sales figures keyed by date and hour of the order."""
    return KeyedTable(path, FIGURE_SCHEMA, key=("dt", "hour"))


def day_folder(dt: Column) -> Column:
    """The date itself, or one common folder for texts that are no date."""
    return F.when(dt.rlike(r"^\d{4}-\d\d-\d\d$"), dt).otherwise(F.lit("other"))


def arrival_hour(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / 3600).cast("long")


def _trigger(trigger: dict | None, default: str) -> dict:
    return trigger or {"processingTime": default}


def start_cdc_route(entries: DataFrame, messages: AppendTable, topics: TopicSink, ledger_path: str,
                    checkpoint: str, *, trigger: dict | None = None) -> StreamingQuery:
    """Publish one message per inserted order or line row to its topic, and keep
    the messages (with their arrival time) in ``messages``.

    Each entry id is published once, from its earliest copy; copies resent
    later, however long after, are dropped.
    """
    spark = entries.sparkSession
    routed = cdc.routed_entries(entries)
    ledger = KeyLedger(ledger_path, ["entry_id"], number_bucket("entry_id"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        fresh = ledger.fresh(spark, batch, batch_id, ["arrival_ts"]).persist()
        rows = cdc.images_of(fresh).select("entry_id", "row_index", "topic",
                                           F.to_json("image").alias("value"), "arrival_ts")
        messages.append(rows, batch_id)
        topics.publish(rows, batch_id)
        ledger.record(fresh, batch_id)
        fresh.unpersist()
        batch.unpersist()

    return (routed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**_trigger(trigger, "2 seconds")).start())


def message_stream(spark: SparkSession, path: str) -> DataFrame:
    """The message table of ``start_cdc_route`` read as a stream."""
    rows = spark.readStream.schema(f"{MESSAGE_SCHEMA}, {BATCH} bigint").parquet(path)
    return rows.drop(BATCH)


def start_row_dedup(messages: DataFrame, rows: AppendTable, rejects: AppendTable, ledger_path: str,
                    checkpoint: str, *, trigger: dict | None = None) -> StreamingQuery:
    """Order and line rows once per (table, id), earliest arrival then smallest
    entry id, into the row table; rows without an id are quarantined."""
    spark = messages.sparkSession
    ledger = KeyLedger(ledger_path, ["topic", "id"], id_bucket("topic", "id"))

    def write(batch: DataFrame, batch_id: int) -> None:
        images = batch.withColumn("image", F.from_json("value", "map<string,string>")).drop("value").persist()
        rejects.append(cdc.keyless(images), batch_id)
        keyed = images.where(F.col("image")["id"].isNotNull() & (F.col("image")["id"] != F.lit(""))) \
            .withColumn("id", F.col("image")["id"])
        fresh = ledger.fresh(spark, keyed, batch_id, ["arrival_ts", "entry_id", "row_index"]).persist()
        rows.append(fresh.select("entry_id", "row_index", "topic", "arrival_ts", "image", "id",
                                 arrival_hour(F.col("arrival_ts")).alias("arrival_hour")), batch_id)
        ledger.record(fresh, batch_id)
        fresh.unpersist()
        images.unpersist()

    return (messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**_trigger(trigger, "3 seconds")).start())


def start_sale_join(spark: SparkSession, rows_path: str, load_users: Callable[[], DataFrame], as_of: str,
                    sales: KeyedTable, checkpoint: str, *, figures: KeyedTable | None = None,
                    trigger: dict | None = None) -> StreamingQuery:
    """Join order and line rows in either arrival order, add the buyer, store.

    Each batch of new rows meets the stored rows that arrived within thirty
    minutes of it, so no row is too late to match and no state is kept.
    ``load_users`` is called for every batch so the current user table is used.
    The sale table is keyed by line id, so a line found twice is stored once.
    ``figures`` stays current: distinct orders and buyers cannot be added up over
    batches, so the hours that a batch touched are counted anew from their days.
    """
    schema = f"{ROW_SCHEMA}, {BATCH} bigint"
    wait = F.expr("interval 30 minutes")

    def typed(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        return (cdc.orders_from_images(rows.where(F.col("topic") == F.lit(cdc.ORDER_TABLE))),
                cdc.lines_from_images(rows.where(F.col("topic") == F.lit(cdc.LINE_TABLE))))

    def write(batch: DataFrame, batch_id: int) -> None:
        near = batch.select(F.explode(F.array(arrival_hour(F.col("arrival_ts") - wait), "arrival_hour", arrival_hour(F.col("arrival_ts") + wait))))
        hours = [row[0] for row in near.distinct().collect()]
        if not hours:
            return
        stored = spark.read.schema(schema).parquet(rows_path).drop(BATCH).where(F.col("arrival_hour").isin(hours))
        new_orders, new_lines = typed(batch)
        all_orders, all_lines = typed(stored)
        joined = order_line_interval_join(all_orders, new_lines) \
            .unionByName(order_line_interval_join(new_orders, all_lines))
        found = enrich_with_user(joined, load_users(), as_of).withColumn("day", day_folder(F.col("dt"))).persist()
        sales.upsert(found, batch_id)
        if figures:
            touched = found.select("day", "dt", sale_hour().alias("hour")).distinct().persist()
            days = [row["day"] for row in touched.select("day").distinct().collect()]
            current = hourly_sales(sales.read(spark, days)).alias("f").join(
                touched.alias("t"), F.expr("f.dt <=> t.dt and f.hour <=> t.hour"), "left_semi")
            figures.upsert(current, batch_id)
            touched.unpersist()
        found.unpersist()

    rows = spark.readStream.schema(schema).parquet(rows_path).drop(BATCH)
    return (rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**_trigger(trigger, "3 seconds")).start())
