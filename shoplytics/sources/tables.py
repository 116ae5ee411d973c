"""Batch readers of the shop's raw and dimension tables.

Each table is one Parquet dataset ``<base>/<name>.parquet``.  Readers declare the
schema instead of inferring it, and return lazy DataFrames so that Catalyst
pushes filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

APP_LOGS_SCHEMA = "log_offset bigint, body string, received_at timestamp"

_NAME_VALUE_ROWS = "array<array<struct<name:string,value:string>>>"
CHANGE_LOG_SCHEMA = (
    "entry_id bigint, schema_name string, table_name string, entry_type string, "
    "event_type string, executed_at timestamp, arrival_ts timestamp, "
    f"before_rows {_NAME_VALUE_ROWS}, after_rows {_NAME_VALUE_ROWS}"
)
USER_INFO_SCHEMA = (
    "id bigint, login_name string, nick_name string, name string, phone_num string, "
    "email string, user_level string, birthday date, gender string, "
    "create_time timestamp, operate_time timestamp"
)
SKU_INFO_SCHEMA = (
    "id bigint, spu_id bigint, price decimal(10,2), sku_name string, sku_desc string, "
    "weight double, tm_id bigint, tm_name string, category3_id bigint, "
    "category3_name string, category2_id bigint, category2_name string, "
    "category1_id bigint, category1_name string, create_time timestamp"
)
BASE_PROVINCE_SCHEMA = "id bigint, name string, region_id bigint, area_code string, iso_code string"

SCHEMAS = {
    "app_logs": APP_LOGS_SCHEMA,
    "change_log": CHANGE_LOG_SCHEMA,
    "user_info": USER_INFO_SCHEMA,
    "sku_info": SKU_INFO_SCHEMA,
    "base_province": BASE_PROVINCE_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def stream_path(base: str, name: str) -> str:
    """The path of table ``name`` for a streaming read, which takes a single file only by a pattern.

    The pattern matches that name alone, be it a file or a folder of part files.
    """
    return table_path(base, f"{{{name}}}")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def app_logs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "app_logs")


def change_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "change_log")


def sku_info(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sku_info")


def base_province(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "base_province")


def user_dimension_scan(spark: SparkSession, base: str | None = None, *,
                        jdbc_url: str | None = None, jdbc_table: str = "user_info",
                        jdbc_properties: dict | None = None, num_partitions: int = 8,
                        lower_id: int | None = None, upper_id: int | None = None) -> DataFrame:
    """The whole user table as the join side of sale enrichment.

    Reads the Parquet table under ``base``, or a database table over JDBC split
    into ``num_partitions`` parallel range reads on ``id``.  Call it again for
    every batch to see the table as it stands.  ``id`` becomes text, ``birthday``
    ``yyyy-MM-dd`` text; nothing is dropped.
    """
    if jdbc_url:
        reader = spark.read.format("jdbc").option("url", jdbc_url).option("dbtable", jdbc_table)
        for key, value in (jdbc_properties or {}).items():
            reader = reader.option(key, value)
        if lower_id is not None and upper_id is not None:
            reader = (reader.option("partitionColumn", "id")
                      .option("lowerBound", str(lower_id)).option("upperBound", str(upper_id))
                      .option("numPartitions", str(num_partitions)))
        users = reader.load()
    else:
        users = read_table(spark, base, "user_info")
    return users.select(
        F.col("id").cast("string").alias("id"),
        "login_name",
        "user_level",
        F.date_format(F.col("birthday").cast("date"), "yyyy-MM-dd").alias("birthday"),
        "gender",
    )
