"""App-log ingest: stamping, routing, quarantine and typed startup/event rows.

Input rows have the raw log shape ``(log_offset, body, received_at)``.  Bodies are
parsed once into a VARIANT, which tells a JSON object from arrays, scalars and
malformed text and keeps every member's JSON type, so the typed readers below
need no Python code.  The same operators run on batch tables and on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shoplytics.functions.clock import epoch_millis, utc_date, utc_hour

STARTUP_TOPIC = "startup"
EVENT_TOPIC = "event"

# Wire names of the startup and event members and their column names.
STARTUP_FIELDS = [
    ("mid", "mid"), ("uid", "uid"), ("appId", "app_id"), ("area", "area"), ("os", "os"),
    ("channel", "channel"), ("logType", "log_type"), ("version", "version"),
]
EVENT_FIELDS = [
    ("mid", "mid"), ("uid", "uid"), ("appId", "app_id"), ("area", "area"), ("os", "os"),
    ("logType", "log_type"), ("eventId", "event_id"), ("pageId", "page_id"),
    ("nextPageId", "next_page_id"), ("itemId", "item_id"),
]

STARTUP_COLUMNS = ["log_offset"] + [c for _, c in STARTUP_FIELDS] + ["ts", "log_date", "log_hour"]
EVENT_COLUMNS = ["log_offset"] + [c for _, c in EVENT_FIELDS] + ["ts", "log_date", "log_hour"]


def member_text(variant: Column, name: str) -> Column:
    """Member ``name`` of a parsed object as text: numbers as decimal text,
    absent or JSON null as NULL.  Names match case-sensitively."""
    return F.try_variant_get(variant, f"$.{name}", "string")


def with_envelope(raw: DataFrame, route_on: str = "text") -> DataFrame:
    """Add the parsed body and the fields every ingest operator needs.

    ``doc`` is the body as a VARIANT (NULL when it is not valid JSON),
    ``is_object`` whether it is a JSON object, ``has_device`` whether member
    ``mid`` is a non-empty string, ``topic`` the routing decision and ``ts`` the
    receive time in epoch milliseconds.
    """
    # The parser stops after a value, so the body is parsed inside an object whose last member must follow it.
    raw.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    whole = F.try_parse_json(F.concat(F.lit('{"doc":['), F.col("body"), F.lit('],"end":1}')))
    alone = (F.try_variant_get("whole", "$.end", "int") == 1) & F.try_variant_get("whole", "$.doc[1]", "variant").isNull()
    # A filter on a parsed member would be pushed below the parse with a parse of its own; it cannot pass a generator.
    once = lambda value: F.explode(F.array(value))
    out = raw.select("*", once(whole).alias("whole")) \
        .select(*raw.columns, once(F.when(alone, F.try_variant_get("whole", "$.doc[0]", "variant"))).alias("doc"))
    is_object = F.col("doc").isNotNull() & F.col("body").rlike(r"^\s*\{")
    mid_type = F.schema_of_variant(F.try_variant_get(F.col("doc"), "$.mid", "variant"))
    mid_text = member_text(F.col("doc"), "mid")
    has_device = is_object & (mid_type == F.lit("STRING")) & (mid_text != F.lit(""))
    return (out.withColumn("is_object", F.coalesce(is_object, F.lit(False)))
            .withColumn("has_device", F.coalesce(has_device, F.lit(False)))
            .withColumn("topic", route_expr(route_on))
            .withColumn("ts", epoch_millis("received_at")))


def route_expr(route_on: str = "text") -> Column:
    """Topic of a log.

    ``text`` (the default): ``event`` when the raw body contains ``event``
    anywhere, case-sensitively, so a startup whose channel is ``event_promo``
    goes to the event topic.  ``log_type``: ``event`` only when member
    ``logType`` is exactly ``event``.  ``published``: column ``topic`` as it stands,
    for logs read back from the topics they were published to.
    """
    if route_on == "text":
        return F.when(F.col("body").contains(EVENT_TOPIC), F.lit(EVENT_TOPIC)).otherwise(F.lit(STARTUP_TOPIC))
    if route_on == "log_type":
        log_type = member_text(F.try_parse_json(F.col("body")), "logType")
        return F.when(log_type == F.lit(EVENT_TOPIC), F.lit(EVENT_TOPIC)).otherwise(F.lit(STARTUP_TOPIC))
    if route_on == "published":
        return F.col("topic")
    raise ValueError(f"unknown routing mode {route_on!r}")


def unique_offsets(raw: DataFrame) -> DataFrame:
    """One row per ``log_offset``; rows sharing an offset are copies."""
    return raw.dropDuplicates(["log_offset"])


def stamped_value() -> Column:
    """The body object with member ``ts`` set to the receive time (epoch ms).

    Every other member keeps its name, value and JSON type; of repeated members
    the last one counts.  Only evaluated for
    rows that parsed as objects.
    """
    members = F.col("doc").cast("map<string,variant>")
    kept = F.map_filter(members, lambda k, v: k != F.lit("ts"))
    stamp = F.create_map(F.lit("ts"), F.col("ts").cast("variant"))
    return F.to_json(F.map_concat(kept, stamp))


def stamp_receive_time(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """``(log_offset, value, ts)`` for every log whose body is a JSON object."""
    env = with_envelope(raw).where("is_object")
    out = env.select("log_offset", stamped_value().alias("value"), "ts")
    return out.dropDuplicates(["log_offset"]) if dedupe else out


def route_logs(raw: DataFrame, route_on: str = "text", dedupe: bool = True) -> DataFrame:
    """``(log_offset, topic)`` for every log whose body is a JSON object."""
    env = with_envelope(raw, route_on).where("is_object")
    out = env.select("log_offset", "topic")
    return out.dropDuplicates(["log_offset"]) if dedupe else out


def stamped_logs(raw: DataFrame, route_on: str = "text", dedupe: bool = True) -> DataFrame:
    """Stamped, routed logs: ``(log_offset, topic, value, log_date)``.

    ``log_date`` is the UTC date of the receive time, used to roll the archive.
    """
    env = with_envelope(raw, route_on).where("is_object")
    out = env.select("log_offset", "topic", stamped_value().alias("value"),
                     utc_date(F.col("ts")).alias("log_date"))
    return out.dropDuplicates(["log_offset"]) if dedupe else out


def log_rejects(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Logs that cannot be used, with a reason, so the jobs keep running.

    ``unparseable``: the body is not a JSON object (empty, truncated, malformed,
    an array or null).  ``no_device``: member ``mid`` is absent, null, not a
    string or empty.
    """
    env = with_envelope(raw)
    reason = (F.when(~F.col("is_object"), F.lit("unparseable"))
              .when(~F.col("has_device"), F.lit("no_device")))
    out = env.select("log_offset", "body", reason.alias("reason")).where(F.col("reason").isNotNull())
    return out.dropDuplicates(["log_offset"]) if dedupe else out


def _typed_rows(raw: DataFrame, topic: str, fields, columns, route_on: str, dedupe: bool,
                keep: tuple) -> DataFrame:
    env = with_envelope(raw, route_on).where(F.col("has_device") & (F.col("topic") == F.lit(topic)))
    members = [member_text(F.col("doc"), wire).alias(name) for wire, name in fields]
    out = env.select(
        "log_offset", *members, "ts",
        utc_date(F.col("ts")).alias("log_date"),
        utc_hour(F.col("ts")).alias("log_hour"),
        *keep,
    )
    out = out.select(*columns, *keep)
    return out.dropDuplicates(["log_offset"]) if dedupe else out


def parse_startup_logs(raw: DataFrame, route_on: str = "text", dedupe: bool = True,
                       keep: tuple = ()) -> DataFrame:
    """Typed startup rows from logs routed to the startup topic.

    Members are read as text exactly as given; client ``ts`` values are ignored
    in favour of the receive time.  ``dedupe=False`` skips the offset shuffle
    for callers whose result does not change under repeated rows; ``keep``
    carries raw columns along (a stream keeps its watermarked ``received_at``).
    """
    return _typed_rows(raw, STARTUP_TOPIC, STARTUP_FIELDS, STARTUP_COLUMNS, route_on, dedupe, keep)


def parse_event_logs(raw: DataFrame, route_on: str = "text", dedupe: bool = True,
                     keep: tuple = ()) -> DataFrame:
    """Typed event rows from logs routed to the event topic; page and item ids,
    JSON numbers on the wire, become text."""
    return _typed_rows(raw, EVENT_TOPIC, EVENT_FIELDS, EVENT_COLUMNS, route_on, dedupe, keep)


def messages_as_logs(messages: DataFrame) -> DataFrame:
    """Turn topic messages ``(log_offset, value, arrival_ts)`` into the raw log shape."""
    topic = ["topic"] if "topic" in messages.columns else []
    return messages.select("log_offset", F.col("value").alias("body"),
                           F.col("arrival_ts").alias("received_at"), *topic)


def ingest_audit(raw: DataFrame, archive: DataFrame, topics: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per day, the logs received and those found in what the ingest job wrote.

    ``missing`` is what neither topic nor the rejects hold; it is negative when
    logs were written twice.
    """
    received = raw.select("log_offset", utc_date(epoch_millis("received_at")).alias("log_date")).distinct()

    def written(rows: DataFrame, line: str, kind: Column) -> DataFrame:
        return rows.select(utc_date(F.get_json_object(line, "$.ts").cast("long")).alias("log_date"), kind.alias("kind"))

    unparsed = rejects.where(F.col("reason") == F.lit("unparseable")).join(received, "log_offset")
    found = received.select("log_date", F.lit("received").alias("kind")) \
        .unionByName(written(archive, "line", F.lit("archived"))).unionByName(written(topics, "value", F.col("topic"))) \
        .unionByName(unparsed.select("log_date", F.lit("rejected").alias("kind")))
    kinds = ["received", "archived", "startup", "event", "rejected"]
    counts = found.groupBy("log_date").agg(*[F.count_if(F.col("kind") == F.lit(kind)).alias(kind) for kind in kinds])
    return counts.withColumn("missing", F.expr("received - startup - event - rejected"))
