"""Bus messages to landing rows and back.

A message has the envelope of Spark's Kafka source (``topic, key, value,
partition, offset, timestamp``). The same functions serve a batch read of a
folder of messages and a streaming read of a topic: each is a per-row
projection and filter, with no shuffle and no row passing through Python.

A message is rejected, with the first reason that applies, as
``unknown_topic`` if its topic names no feed; ``empty`` if the value is NULL or
zero bytes; ``malformed`` if the value is not a JSON object in UTF-8, or its
``age`` is present, non-null and neither a JSON integer nor the text of a
decimal integer. Every other message lands in exactly one landing table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstream.sources.feeds import FEEDS, Feed, feed_named, topic_map

REASON_UNKNOWN_TOPIC = "unknown_topic"
REASON_EMPTY = "empty"
REASON_MALFORMED = "malformed"

_END = "_end_of_message"
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A JSON object starts with '{' after optional JSON whitespace.
_OBJECT_START = r"^[ \t\r\n]*\{"

# Strict JSON: no single quotes and no NaN/Infinity, unlike Spark's lenient defaults.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def _all_fields() -> list[str]:
    names: list[str] = []
    for f in FEEDS:
        for n in f.event_fields:
            if n not in names:
                names.append(n)
    return names


def _parse_schema() -> T.StructType:
    """Every event field as text, so a wrongly typed value is kept for checking, not lost."""
    return T.StructType(
        [T.StructField(n, T.StringType(), True) for n in _all_fields()]
        + [T.StructField(_END, T.StringType(), True)]
    )


def feed_of(topic: Column, topics: dict[str, str] | None = None) -> Column:
    """Feed name for a topic, exact and case-sensitive; NULL for any other topic."""
    topics = topics or topic_map()
    out = F.lit(None).cast("string")
    for name, feed in reversed(list(topics.items())):
        out = F.when(topic == F.lit(name), F.lit(feed)).otherwise(out)
    return out


def route_by_topic(messages: DataFrame, topics: dict[str, str] | None = None) -> DataFrame:
    """Each message with the feed its topic names, or NULL; the value is not inspected."""
    return messages.select("topic", "partition", "offset", feed_of(F.col("topic"), topics).alias("feed"))


def classify(messages: DataFrame, topics: dict[str, str] | None = None) -> DataFrame:
    """Add ``feed``, ``reason`` (NULL when the message lands), ``raw_json`` and ``__event``.

    ``__event`` is the value parsed as a struct of text fields.
    """
    text = F.col("value").cast("string")
    # The parser stops after one value. Inside an array, with a closing element of its
    # own, whatever follows the object is read too, and leaves other than two elements.
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"1"}}]'))
    parsed = F.from_json(wrapped, T.ArrayType(_parse_schema()), _JSON_OPTIONS)
    whole = (F.size("__parsed") == 2) & F.get("__parsed", F.lit(1))[_END].isNotNull()
    # Filters stay above explode, so each message is parsed once.
    staged = messages.select(
        "*", feed_of(F.col("topic"), topics).alias("feed"), text.alias("raw_json"), F.explode(F.array(parsed)).alias("__parsed")
    ).withColumn("__event", F.when(whole, F.get("__parsed", F.lit(0)))).drop("__parsed")
    age = F.col("__event.age")
    bad_age = age.isNotNull() & ~(age.rlike(_INTEGER_TEXT) & age.try_cast("int").isNotNull())
    not_object = (
        ~F.is_valid_utf8(F.col("raw_json"))
        | ~F.col("raw_json").rlike(_OBJECT_START)
        | F.col("__event").isNull()
    )
    reason = (
        F.when(F.col("feed").isNull(), F.lit(REASON_UNKNOWN_TOPIC))
        .when(F.col("value").isNull() | (F.length("value") == 0), F.lit(REASON_EMPTY))
        .when(not_object | bad_age, F.lit(REASON_MALFORMED))
    )
    return staged.withColumn("reason", reason)


def classified_feed(messages: DataFrame, feed: Feed, topics: dict[str, str] | None = None) -> DataFrame:
    """The messages of one feed, classified; those of other feeds aren't parsed.

    Parsed messages take many times the room of stored ones. So a batch that goes to several
    tables is read and parsed for each, and never held in memory as a whole.
    """
    return classify(messages.where(feed_of(F.col("topic"), topics) == F.lit(feed.name)), topics)


def landing_rows(classified: DataFrame, feed: Feed, loaded_at: Column | None = None) -> DataFrame:
    """Accepted messages of one feed as rows of its landing table.

    Fields are taken by name; a missing or null field is NULL except for the
    feed's defaults (name and description '', age 0). ``raw_json`` is the
    message text unchanged and ``source_offset`` the bus offset.
    """
    accepted = classified.where(F.col("reason").isNull() & (F.col("feed") == F.lit(feed.name)))
    stamp = F.current_timestamp() if loaded_at is None else loaded_at
    return accepted.select(
        *event_columns(feed),
        F.col("raw_json"),
        stamp.cast("timestamp").alias("loaded_at"),
        F.col("offset").alias("source_offset"),
    )


def event_columns(feed: Feed) -> list[Column]:
    """The event fields of a classified message, typed and with the feed's defaults."""
    cols = []
    for n in feed.event_fields:
        c = F.col(f"__event.{n}")
        if n in feed.int_fields:
            c = c.try_cast("int")
        if n in feed.defaults:
            c = F.coalesce(c, F.lit(feed.defaults[n]))
        cols.append(c.alias(n))
    return cols


def redecoded(landing: DataFrame, feed: Feed) -> DataFrame:
    """Landed rows with their event columns decoded again from ``raw_json``.

    Rows whose text would be rejected today keep the columns they have. Two flags are
    added: ``is_decodable``, and ``is_changed`` where an event column differs from before.
    """
    stored = F.struct(*feed.event_fields)
    messages = landing.select(
        F.struct(*landing.columns).alias("landed"), stored.alias("before"),
        F.lit(feed.topic).alias("topic"), F.encode("raw_json", "UTF-8").alias("value"),
    )
    after = F.when(F.col("reason").isNull(), F.struct(*event_columns(feed))).otherwise(F.col("before"))
    rows = classify(messages, {feed.topic: feed.name}).select("landed", "before", "reason", after.alias("after"))
    return rows.select(
        "after.*", *[F.col(f"landed.{c}") for c in landing.columns if c not in feed.event_fields],
        F.col("reason").isNull().alias("is_decodable"), (~F.col("before").eqNullSafe(F.col("after"))).alias("is_changed"),
    )


def decode_messages(
    messages: DataFrame, feed: str | Feed, topics: dict[str, str] | None = None, loaded_at: Column | None = None
) -> DataFrame:
    """Landing rows for one feed from raw bus messages (rejects are left out)."""
    f = feed if isinstance(feed, Feed) else feed_named(feed)
    return landing_rows(classify(messages, topics), f, loaded_at)


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Classified messages that cannot land, in quarantine columns."""
    return classified.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "reason", "value"
    )


def rejected_messages(messages: DataFrame, topics: dict[str, str] | None = None) -> DataFrame:
    """Messages that cannot land, with the reason and the value bytes unchanged."""
    return rejected_rows(classify(messages, topics))


def encode_messages(landing: DataFrame, feed: str | Feed, topic: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Landing rows as keyed bus messages: ``topic, key, value``, and any ``keep`` columns.

    The key is the feed's key field as UTF-8 (NULL stays NULL); the value is a
    JSON object of exactly the event fields, with NULLs written as ``null``.
    """
    f = feed if isinstance(feed, Feed) else feed_named(feed)
    body = F.to_json(F.struct(*[F.col(n) for n in f.event_fields]), {"ignoreNullFields": "false"})
    return landing.select(
        F.lit(topic or f.topic).alias("topic"),
        F.encode(F.col(f.key_field), "UTF-8").alias("key"),
        F.encode(body, "UTF-8").alias("value"),
        *keep,
    )


def publish_events(landing_tables: dict[str, DataFrame], topics: dict[str, str] | None = None) -> DataFrame:
    """Every landed row of the three tables as one message on its feed's topic."""
    by_feed = {v: k for k, v in (topics or topic_map()).items()}
    parts = [encode_messages(landing_tables[f.table], f, by_feed[f.name]) for f in FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_messages(messages: DataFrame, sink: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Send messages to a Kafka sink (``fmt='kafka'``) or append them to a folder of files."""
    writer = messages.write.options(**(options or {}))
    if fmt == "kafka":
        writer.format("kafka").save()
    else:
        writer.mode("append").format(fmt).save(sink)
