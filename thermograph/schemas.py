"""Fixed schemas of the stored tables and raw feeds."""

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

EQUIPMENT = StructType([
    StructField("equipment_id", LongType()),
    StructField("name", StringType()),
    StructField("max_temp_threshold", DoubleType()),
    StructField("location", StringType()),
    StructField("overheat_count", IntegerType()),
    StructField("created_at", TimestampType()),
])

LEGACY_EQUIPMENT = StructType([
    StructField("equipment_id", LongType()),
    StructField("name", StringType()),
    StructField("max_temp_threshold", DoubleType()),
    StructField("created_at", TimestampType()),
])

TELEMETRY = StructType([
    StructField("log_id", LongType()),
    StructField("equipment_id", LongType()),
    StructField("current_temp", DoubleType()),
    StructField("ts", TimestampType()),
])

# Raw request feeds: arrival order, arrival time and the JSON text as sent.
READING_PAYLOADS = StructType([
    StructField("seq", LongType()),
    StructField("ts", TimestampType()),
    StructField("body", StringType()),
])

REGISTRATIONS = READING_PAYLOADS

EQUIPMENT_PATCHES = StructType([
    StructField("seq", LongType()),
    StructField("ts", TimestampType()),
    StructField("equipment_id", LongType()),
    StructField("body", StringType()),
])

REGISTRY_DOCS = StructType([
    StructField("doc_id", LongType()),
    StructField("fetched_at", TimestampType()),
    StructField("body", StringType()),
])

REMOVALS = StructType([
    StructField("seq", LongType()),
    StructField("ts", TimestampType()),
    StructField("equipment_id", LongType()),
])

ID_CHANGES = StructType([
    StructField("seq", LongType()),
    StructField("ts", TimestampType()),
    StructField("old_id", LongType()),
    StructField("new_id", LongType()),
])

TABLES = {
    "equipment": EQUIPMENT,
    "legacy_equipment": LEGACY_EQUIPMENT,
    "telemetry": TELEMETRY,
    "reading_payloads": READING_PAYLOADS,
    "registrations": REGISTRATIONS,
    "equipment_patches": EQUIPMENT_PATCHES,
    "registry_docs": REGISTRY_DOCS,
    "removals": REMOVALS,
    "id_changes": ID_CHANGES,
}
