"""Registry jobs: registrations, patches, documents, migration, listing and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.operators import registry as ops
from thermograph.session import cut_lineage, scratch_path
from thermograph.sources.tables import load


def parse_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_registrations(load(spark, data_dir, "registrations"))


def parse_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_patches(load(spark, data_dir, "equipment_patches"))


def check_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.check_name(load(spark, data_dir, "registrations"))


def check_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.check_location(load(spark, data_dir, "registrations"))


def name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.name_conflicts(load(spark, data_dir, "registrations"),
                              load(spark, data_dir, "equipment"))


def patch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.patch_outcomes(load(spark, data_dir, "equipment_patches"),
                              load(spark, data_dir, "equipment"))


def patch_equipment(spark: SparkSession, data_dir: str, registry_path: str | None = None,
                    outcomes_path: str | None = None) -> DataFrame:
    """Apply the patch batch; write outcomes as a side table and the new registry afresh."""
    equipment = load(spark, data_dir, "equipment")
    judged = cut_lineage(ops.judge_patches(load(spark, data_dir, "equipment_patches"),
                                           equipment))
    judged.select("seq", "equipment_id", "error").write.parquet(
        outcomes_path or scratch_path(spark, "patch-outcomes"))
    target = registry_path or scratch_path(spark, "registry")
    ops.apply_patches(judged, equipment).write.parquet(target)
    return spark.read.parquet(target)


def normalize_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.normalize_registry(load(spark, data_dir, "registry_docs"))


def migrate_registry(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Migrate the legacy registry and write it with the six-column schema."""
    out = target or scratch_path(spark, "migrated-registry")
    ops.migrate_registry(load(spark, data_dir, "legacy_equipment")).write.parquet(out)
    return spark.read.parquet(out)


def list_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.list_registry(load(spark, data_dir, "equipment"))


def lookup_equipment(spark: SparkSession, data_dir: str, ids: list[int] | DataFrame | None = None
                     ) -> DataFrame:
    """Registry rows for requested ids; by default the ids named in the delete requests."""
    if ids is None:
        requested = load(spark, data_dir, "removals").select(
            F.col("equipment_id").alias("requested_id"))
    elif isinstance(ids, DataFrame):
        requested = ids
    else:
        requested = spark.createDataFrame([(int(i),) for i in ids], "requested_id bigint")
    return ops.lookup_equipment(load(spark, data_dir, "equipment"), requested)


def search_equipment(spark: SparkSession, data_dir: str, term: str = "oven") -> DataFrame:
    return ops.search_equipment(load(spark, data_dir, "equipment"), term)


def check_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.check_registry(load(spark, data_dir, "equipment"))


# ---- reference SQL (DuckDB dialect, tables registered as views by name) ----

LIST_REGISTRY_SQL = """
SELECT equipment_id, name, location, overheat_count FROM equipment
"""

LOOKUP_EQUIPMENT_SQL = """
WITH ids AS (SELECT DISTINCT equipment_id AS requested_id FROM removals)
SELECT i.requested_id, e.equipment_id IS NOT NULL AS found, e.name, e.max_temp_threshold,
       e.location, e.overheat_count, timezone('UTC', e.created_at) AS created_at
FROM ids i LEFT JOIN equipment e ON e.equipment_id = i.requested_id
"""

SEARCH_EQUIPMENT_SQL = """
SELECT equipment_id, name, location FROM equipment WHERE contains(lower(name), 'oven')
"""

MIGRATE_REGISTRY_SQL = """
SELECT equipment_id, name, max_temp_threshold, 'Not Specified' AS location,
       0 AS overheat_count, timezone('UTC', created_at) AS created_at
FROM legacy_equipment
"""
