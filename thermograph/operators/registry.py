"""The equipment registry: requests to add and change machines, fetched documents, lookups.

Name clashes are decided on a case- and accent-insensitive collation.  Claims
on a name are settled with aggregates (first claim per name key) and joins,
never with a window over one name, so a name that many requests fight over
does not pile up in one task.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograph.functions import rules
from thermograph.sources import json_fields as jf

NAME, THRESHOLD, LOCATION = "name", "max_temp_threshold", "location"
# Defaults for registry documents that leave fields out.
DEFAULT_THRESHOLD = 80.0
DEFAULT_LOCATION = "Unknown"
UNNAMED_PREFIX = "Equipment #"
MIGRATED_LOCATION = "Not Specified"

REGISTRY_COLUMNS = ["equipment_id", "name", "max_temp_threshold", "location", "overheat_count",
                    "created_at"]


def parse_request_fields(requests: DataFrame, *keep: str) -> DataFrame:
    """Registration fields of each body, keeping an absent key apart from a null value."""
    v = F.col("_v")
    parsed = requests.select(*keep, jf.parse_body("body").alias("_v"))
    typed = parsed.select(
        *keep, jf.is_object(v).alias("is_object"),
        *[jf.describe(jf.field(v, key)).alias(f"_{key}") for key in (NAME, THRESHOLD, LOCATION)])
    obj = F.col("is_object")

    def flag(key):
        return obj & F.col(f"_{key}.t").isNotNull()
    return typed.select(
        *keep, "is_object",
        flag(NAME).alias("has_name"),
        F.when(obj, jf.text_value(F.col(f"_{NAME}"))).alias("name"),
        flag(THRESHOLD).alias("has_threshold"),
        F.when(obj, jf.finite_number(F.col(f"_{THRESHOLD}"))).alias("max_temp_threshold"),
        flag(LOCATION).alias("has_location"),
        F.when(obj, jf.text_value(F.col(f"_{LOCATION}"))).alias("location"),
        (obj & F.coalesce(F.col(f"_{THRESHOLD}.t") != F.lit("VOID"), F.lit(False)))
        .alias("_threshold_given"))


def parse_registrations(registrations: DataFrame) -> DataFrame:
    return parse_request_fields(registrations, "seq").drop("_threshold_given")


def parse_patches(patches: DataFrame) -> DataFrame:
    return parse_request_fields(patches, "seq", "equipment_id").drop("_threshold_given")


def name_error(stripped: Column) -> Column:
    return (F.when(stripped.isNull() | (F.char_length(stripped) == 0), F.lit("name_empty"))
            .when(F.char_length(stripped) > rules.MAX_TEXT_LENGTH, F.lit("name_too_long")))


def location_error(stripped: Column) -> Column:
    return (F.when(stripped.isNull() | (F.char_length(stripped) == 0), F.lit("location_empty"))
            .when(F.char_length(stripped) > rules.MAX_TEXT_LENGTH, F.lit("location_too_long")))


def threshold_error() -> Column:
    t = F.col("max_temp_threshold")
    return (F.when(~F.col("_threshold_given"), F.lit("threshold_missing"))
            .when(t.isNull(), F.lit("threshold_not_number"))
            .when(t < F.lit(rules.MIN_TEMP), F.lit("threshold_too_low"))
            .when(t > F.lit(rules.MAX_TEMP), F.lit("threshold_too_high")))


def with_usable_fields(parsed: DataFrame) -> DataFrame:
    """Parsed fields with name and location stripped; ``_name_usable`` tells a name from a blank one."""
    return (parsed.withColumn("name", rules.strip_text("name")).withColumn("location", rules.strip_text("location"))
            .withColumn("_name_usable", F.col("has_name") & F.coalesce(F.char_length("name") > 0, F.lit(False))))


def registration_field_error() -> Column:
    """First error of a registration that doesn't depend on other machines."""
    return F.coalesce(F.when(~F.col("is_object"), F.lit("invalid_body")), name_error(F.col("name")),
                      threshold_error(), location_error(F.col("location")))


def patch_field_error() -> Column:
    """First error in the fields of a patch whose machine exists."""
    return F.coalesce(
        F.when(F.col("has_name") & (F.char_length("name") > rules.MAX_TEXT_LENGTH), F.lit("name_too_long")),
        F.when(F.col("has_threshold"), threshold_error()),
        F.when(F.col("has_location"), location_error(F.col("location"))),
        F.when(~(F.col("_name_usable") | F.col("has_threshold") | F.col("has_location")),
               F.lit("nothing_to_update")))


def check_name(registrations: DataFrame) -> DataFrame:
    """Name verdict of each object-bodied registration; clashes are not checked here."""
    rows = parse_registrations(registrations).where("is_object")
    stripped = rules.strip_text("name")
    return rows.select("seq", stripped.alias("name"), name_error(stripped).alias("error"))


def check_location(registrations: DataFrame) -> DataFrame:
    """Location verdict of each object-bodied registration."""
    rows = parse_registrations(registrations).where("is_object")
    stripped = rules.strip_text("location")
    return rows.select("seq", stripped.alias("location"), location_error(stripped).alias("error"))


def _registered_keys(equipment: DataFrame) -> DataFrame:
    """One row per registered name key with the (lowest) machine holding it."""
    return (equipment.select(rules.name_key("name").alias("_key"), "equipment_id")
            .groupBy("_key").agg(F.min("equipment_id").alias("_holder")))


def judge_registrations(registrations: DataFrame, equipment: DataFrame) -> DataFrame:
    """Every registration with its first error, the clash partner and stripped fields."""
    f = with_usable_fields(parse_request_fields(registrations, "seq", "ts"))
    f = f.withColumn("_pre", registration_field_error()).withColumn("_key", rules.name_key("name"))
    # First request per name key among those passing every other check.
    firsts = (f.where(F.col("_pre").isNull()).groupBy("_key")
              .agg(F.min("seq").alias("_first_seq")))
    judged = (f.join(_registered_keys(equipment), "_key", "left")
              .join(firsts, "_key", "left"))
    taken = F.col("_pre").isNull() & (F.col("_holder").isNotNull()
                                      | (F.col("seq") != F.col("_first_seq")))
    return judged.select(
        "seq", "ts", "name", "max_temp_threshold", "location",
        F.coalesce(F.col("_pre"), F.when(taken, F.lit("name_taken"))).alias("error"),
        F.when(taken, F.col("_holder")).alias("clash_equipment_id"),
        F.when(taken & F.col("_holder").isNull(), F.col("_first_seq")).alias("earlier_seq"))


def name_conflicts(registrations: DataFrame, equipment: DataFrame) -> DataFrame:
    """Registrations refused because the name is taken, with what they clash with."""
    return (judge_registrations(registrations, equipment)
            .where(F.col("error") == F.lit("name_taken"))
            .select("seq", "name", F.col("clash_equipment_id").alias("equipment_id"),
                    "earlier_seq"))


def judge_patches(patches: DataFrame, equipment: DataFrame) -> DataFrame:
    """Every patch with its first error and the stripped values it supplies."""
    f = with_usable_fields(parse_request_fields(patches, "seq", "equipment_id"))
    reg = equipment.select("equipment_id", F.lit(True).alias("_exists"))
    f = f.join(reg, "equipment_id", "left")
    pre = F.coalesce(
        F.when(F.col("equipment_id") <= 0, F.lit("id_not_positive")),
        F.when(~F.col("is_object"), F.lit("invalid_body")),
        F.when(F.col("_exists").isNull(), F.lit("unknown_equipment")),
        patch_field_error())
    f = f.withColumn("_pre", pre).withColumn(
        "_key", F.when(F.col("_name_usable"), rules.name_key("name")))
    # Names held before the batch by another machine block a rename.
    holders = equipment.select(rules.name_key("name").alias("_key"),
                               F.col("equipment_id").alias("_holder"))
    blocked = (f.where(F.col("_pre").isNull() & F.col("_key").isNotNull())
               .select("seq", "equipment_id", "_key")
               .join(holders, "_key")
               .where(F.col("_holder") != F.col("equipment_id"))
               .select("seq").distinct().withColumn("_blocked", F.lit(True)))
    f = f.join(blocked, "seq", "left")
    # Among the remaining renames, the first patch per name key claims it for
    # its machine; later patches of that machine keep it, others are refused.
    contenders = f.where(F.col("_pre").isNull() & F.col("_key").isNotNull()
                         & F.col("_blocked").isNull())
    owners = (contenders.groupBy("_key")
              .agg(F.min_by("equipment_id", F.col("seq")).alias("_owner")))
    f = f.join(owners, "_key", "left")
    taken = (F.col("_pre").isNull() & F.col("_key").isNotNull()
             & (F.col("_blocked").isNotNull() | (F.col("_owner") != F.col("equipment_id"))))
    return f.select(
        "seq", "equipment_id", "has_threshold", "has_location", "_name_usable",
        "name", "max_temp_threshold", "location",
        F.coalesce(F.col("_pre"), F.when(taken, F.lit("name_taken"))).alias("error"))


def patch_outcomes(patches: DataFrame, equipment: DataFrame) -> DataFrame:
    return judge_patches(patches, equipment).select("seq", "equipment_id", "error")


def apply_patches(judged: DataFrame, equipment: DataFrame) -> DataFrame:
    """The registry after the accepted patches; the last supplied value of each field wins."""
    ok = judged.where(F.col("error").isNull())
    latest = ok.groupBy("equipment_id").agg(
        F.max_by("name", F.when(F.col("_name_usable"), F.col("seq"))).alias("_name"),
        F.max_by("max_temp_threshold", F.when(F.col("has_threshold"), F.col("seq"))).alias(
            "_threshold"),
        F.max_by("location", F.when(F.col("has_location"), F.col("seq"))).alias("_location"))
    return equipment.join(latest, "equipment_id", "left").select(
        "equipment_id",
        F.coalesce("_name", "name").alias("name"),
        F.coalesce("_threshold", "max_temp_threshold").alias("max_temp_threshold"),
        F.coalesce("_location", "location").alias("location"),
        "overheat_count", "created_at")


def patch_equipment(patches: DataFrame, equipment: DataFrame) -> DataFrame:
    return apply_patches(judge_patches(patches, equipment), equipment)


# ---- registry documents --------------------------------------------------

def _truthy(f: Column) -> Column:
    """Present and not null, 0, false, the empty string or an empty list or object."""
    t = jf.json_type(f)
    num = F.try_variant_get(f, "$", "double")
    text = F.try_variant_get(f, "$", "string")
    s = F.schema_of_variant(f)
    falsy = (F.is_variant_null(f)
             | (jf.is_number(f) & (num == F.lit(0.0)))
             | ((t == F.lit("BOOLEAN")) & (text == F.lit("false")))
             | ((t == F.lit("STRING")) & (text == F.lit("")))
             | s.isin("OBJECT<>", "ARRAY<VOID>") | ((t == F.lit("ARRAY")) & (
                 F.coalesce(F.size(F.try_variant_get(f, "$", "array<variant>")), F.lit(0)) == 0)))
    return F.coalesce(f.isNotNull() & ~falsy, F.lit(False))


def _first_truthy(item: Column, *keys: str) -> Column:
    out = F.lit(None).cast("variant")
    for key in reversed(keys):
        f = jf.field(item, key)
        out = F.when(_truthy(f), f).otherwise(out)
    return out


def normalize_registry(docs: DataFrame) -> DataFrame:
    """Uniform machine rows from registry documents of several shapes and key spellings."""
    v = jf.parse_body("body")
    parsed = docs.select("doc_id", v.alias("_v"))
    root = F.col("_v")
    t = jf.json_type(root)

    def listed(key):
        return jf.field(root, key)
    items = (F.when(t == F.lit("ARRAY"), root)
             .when(t == F.lit("OBJECT"),
                   F.when(listed("equipment").isNotNull(), listed("equipment"))
                   .when(listed("data").isNotNull(), listed("data"))
                   .when(listed("items").isNotNull(), listed("items"))
                   .otherwise(F.lit(None).cast("variant"))))
    as_list = F.when((t == F.lit("OBJECT")) & items.isNull(), F.array(root)).otherwise(
        F.try_variant_get(items, "$", "array<variant>"))
    exploded = parsed.select("doc_id", F.posexplode(as_list).alias("pos", "item"))
    item = F.col("item")
    idv = _first_truthy(item, "Equipment_ID", "equipment_id", "id")
    eid = jf.whole_number(jf.describe(idv))
    name = F.try_variant_get(_first_truthy(item, "Name", "name"), "$", "string")
    threshold = F.try_variant_get(_first_truthy(item, "Max_Temp_Threshold", "max_temp_threshold"),
                                  "$", "double")
    location = F.try_variant_get(_first_truthy(item, "Location", "location"), "$", "string")
    rows = exploded.select(
        "doc_id", F.col("pos").cast("int").alias("pos"),
        F.when(jf.json_type(item) == F.lit("OBJECT"), eid).alias("equipment_id"),
        name.alias("_name"), threshold.alias("_threshold"), location.alias("_location"))
    return rows.where(F.col("equipment_id").isNotNull()).select(
        "doc_id", "pos", "equipment_id",
        F.coalesce("_name", F.concat(F.lit(UNNAMED_PREFIX), F.col("equipment_id").cast("string")))
        .alias("name"),
        F.coalesce("_threshold", F.lit(DEFAULT_THRESHOLD)).alias("max_temp_threshold"),
        F.coalesce("_location", F.lit(DEFAULT_LOCATION)).alias("location"))


# ---- schema migration, listing, lookups ----------------------------------

def migrate_registry(registry: DataFrame) -> DataFrame:
    """Bring a registry to the six-column schema; only null locations are filled."""
    cols = set(registry.columns)
    location = F.col("location") if "location" in cols else F.lit(None).cast("string")
    count = F.col("overheat_count") if "overheat_count" in cols else F.lit(0)
    return registry.select(
        "equipment_id", "name", "max_temp_threshold",
        F.coalesce(location, F.lit(MIGRATED_LOCATION)).alias("location"),
        count.cast("int").alias("overheat_count"), "created_at")


def list_registry(equipment: DataFrame) -> DataFrame:
    return equipment.select("equipment_id", "name", "location", "overheat_count")


def lookup_equipment(equipment: DataFrame, requested: DataFrame) -> DataFrame:
    """Registry rows for requested ids (column ``requested_id``), reporting misses."""
    ids = requested.select(F.col("requested_id").cast("bigint")).distinct()
    reg = equipment.select(F.col("equipment_id").alias("requested_id"), F.lit(True).alias("_hit"),
                           "name", "max_temp_threshold", "location", "overheat_count",
                           "created_at")
    return ids.join(reg, "requested_id", "left").select(
        "requested_id", F.coalesce("_hit", F.lit(False)).alias("found"),
        "name", "max_temp_threshold", "location", "overheat_count", "created_at")


def search_equipment(equipment: DataFrame, term: str) -> DataFrame:
    """Machines whose name holds ``term`` ignoring case, or whose id equals an integer term."""
    hit = F.lower(F.col("name")).contains(F.lit(term.lower()))
    if re.fullmatch(r"[+-]?[0-9]+", term.strip()):
        hit = hit | (F.col("equipment_id").cast("string") == F.lit(term.strip().lstrip("+0") or "0"))
    return equipment.where(hit).select("equipment_id", "name", "location")


def check_registry(equipment: DataFrame) -> DataFrame:
    """One row per machine and broken registry constraint."""
    clash = (equipment.groupBy(rules.name_key("name").alias("_key"))
             .agg(F.count(F.lit(1)).alias("_holders")))
    rows = equipment.withColumn("_key", rules.name_key("name")).join(clash, "_key", "left")
    t = F.col("max_temp_threshold")
    problems = F.array(
        F.when(F.char_length(rules.strip_text("name")) == 0, F.lit("name_empty")),
        F.when(F.char_length("name") > rules.MAX_TEXT_LENGTH, F.lit("name_too_long")),
        F.when(F.col("_holders") > 1, F.lit("name_taken")),
        F.when((t < F.lit(rules.MIN_TEMP)) | (t > F.lit(rules.MAX_TEMP)) | F.isnan(t),
               F.lit("threshold_out_of_range")),
        F.when(F.char_length("location") > rules.MAX_TEXT_LENGTH, F.lit("location_too_long")))
    return (rows.select("equipment_id", F.explode(problems).alias("problem"))
            .where(F.col("problem").isNotNull()))
