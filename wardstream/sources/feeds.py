"""The three hospital event feeds, described as data.

Each feed has a bus topic, a message key field, the event fields carried in
the JSON message, the landing (bronze) table it appends to, and the defaults
applied when a field is missing or null. Everything else in the package reads
these descriptions instead of repeating field lists.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Default bus topic names, one per feed.
ADMISSIONS_TOPIC = "hospital.admissions"
BED_EVENTS_TOPIC = "hospital.bed_events"
DIAGNOSES_TOPIC = "hospital.diagnoses"

# Columns every landing table carries after the event fields.
AUDIT_COLUMNS = ("raw_json", "loaded_at", "source_offset")


@dataclass(frozen=True)
class Feed:
    name: str
    topic: str
    table: str
    key_field: str
    event_fields: tuple[str, ...]
    time_field: str
    int_fields: tuple[str, ...] = ()
    defaults: dict = field(default_factory=dict)

    def event_schema(self) -> T.StructType:
        """Declared schema of one event: ints where typed, text elsewhere, all nullable."""
        return T.StructType(
            [
                T.StructField(f, T.IntegerType() if f in self.int_fields else T.StringType(), True)
                for f in self.event_fields
            ]
        )

    def landing_schema(self) -> T.StructType:
        """Schema of the feed's landing table: event fields plus the audit columns."""
        audit_types = {"raw_json": T.StringType(), "loaded_at": T.TimestampType(), "source_offset": T.LongType()}
        return T.StructType(
            list(self.event_schema().fields)
            + [T.StructField(c, audit_types[c], True) for c in AUDIT_COLUMNS]
        )


ADMISSIONS = Feed(
    name="admissions",
    topic=ADMISSIONS_TOPIC,
    table="bronze_admissions",
    key_field="patient_id",
    event_fields=(
        "event_id",
        "patient_id",
        "patient_name",
        "age",
        "gender",
        "ward",
        "admit_timestamp",
        "discharge_ts",
        "diagnosis_code",
        "physician_id",
        "insurance_type",
    ),
    time_field="admit_timestamp",
    int_fields=("age",),
    # A message without a name lands with '' and without an age with 0.
    defaults={"patient_name": "", "age": 0},
)

BED_EVENTS = Feed(
    name="bed_events",
    topic=BED_EVENTS_TOPIC,
    table="bronze_bed_events",
    key_field="bed_id",
    event_fields=("event_id", "bed_id", "ward", "status", "patient_id", "event_timestamp"),
    time_field="event_timestamp",
)

DIAGNOSES = Feed(
    name="diagnoses",
    topic=DIAGNOSES_TOPIC,
    table="bronze_diagnoses",
    key_field="patient_id",
    event_fields=(
        "event_id",
        "patient_id",
        "diagnosis_code",
        "diagnosis_desc",
        "icd10_category",
        "recorded_at",
    ),
    time_field="recorded_at",
    # A diagnosis message without a description lands with ''.
    defaults={"diagnosis_desc": ""},
)

FEEDS: tuple[Feed, ...] = (ADMISSIONS, BED_EVENTS, DIAGNOSES)


def feed_named(name: str) -> Feed:
    """The feed called ``name`` (admissions, bed_events or diagnoses)."""
    for f in FEEDS:
        if f.name == name:
            return f
    raise KeyError(f"unknown feed {name!r}; expected one of {[f.name for f in FEEDS]}")


def topic_map(
    admissions: str = ADMISSIONS_TOPIC,
    bed_events: str = BED_EVENTS_TOPIC,
    diagnoses: str = DIAGNOSES_TOPIC,
) -> dict[str, str]:
    """Feed name for each topic name; the names are parameters of every ingest job."""
    return {admissions: ADMISSIONS.name, bed_events: BED_EVENTS.name, diagnoses: DIAGNOSES.name}


# Envelope of a bus message, a subset of the columns of Spark's Kafka source,
# so a Parquet folder with these columns can stand in for a broker.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)

# Quarantine table of messages that cannot land.
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)
REJECTS_TABLE = "rejected"
