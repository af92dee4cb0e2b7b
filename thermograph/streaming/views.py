"""Fleet views kept current by the reading stream without rescanning history.

``start_overview`` keeps, per machine, only the readings that can still reach
the overview: the newest ``n`` by ``(ts, log_id)`` plus every reading tied on
the newest time.  Each micro-batch reloads the registry and renews the kept
readings and overview rows of the machines that sent readings or whose registry
row changed; it writes nothing for the others.  The result equals the overview
over the whole history.

``start_last_seen`` keeps the newest time per machine; a micro-batch upserts
the machines it touched, and late readings cannot lower a stored time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructField, StructType

from thermograph import schemas
from thermograph.operators import fleet
from thermograph.operators.latest import TREND_POINTS, latest_per_equipment, recent_history
from thermograph.session import cut_lineage, gather
from thermograph.sources.tables import read_table
from thermograph.streaming import tables
from thermograph.streaming.detection import readings_stream

POLL_INTERVAL = "3 seconds"
KEPT_SCHEMA = schemas.TELEMETRY
LAST_SEEN_SCHEMA = "equipment_id long, last_ts timestamp"
REGISTRY_SCHEMA = StructType([*schemas.EQUIPMENT.fields, StructField("listed", BooleanType())])
OVERVIEW_SCHEMA = ("equipment_id long, name string, max_temp_threshold double, location string, "
                   "overheat_count int, current_temp double, ts timestamp, status string, "
                   "health_score int, health_status string, trend_temps array<double>, "
                   "trend_timestamps array<string>")
KEY = "equipment_id"


def last_times(readings: DataFrame, n: int = TREND_POINTS) -> DataFrame:
    """All readings at each machine's newest ``n`` times, which hold all that ``keep_newest`` keeps.

    Found in one pass, so that only these few are looked at again.
    """
    newest_first = Window.partitionBy(KEY).orderBy(F.col("ts").desc())
    return readings.withColumn("_nth", F.dense_rank().over(newest_first)).where(F.col("_nth") <= n).drop("_nth")


def keep_newest(readings: DataFrame, n: int = TREND_POINTS) -> DataFrame:
    """Per machine: the newest ``n`` distinct readings and all readings at the newest time."""
    columns = schemas.TELEMETRY.names
    return (recent_history(readings, n).select(*columns)
            .unionByName(latest_per_equipment(readings).select(*columns)).dropDuplicates(["log_id"]))


def registry_changes(registry: DataFrame, known: DataFrame) -> DataFrame:
    """Rows that are new or different in ``registry``; machines gone from it come as not ``listed``."""
    gone = known.where("listed").join(registry, KEY, "left_anti").withColumn("listed", F.lit(False))
    return registry.withColumn("listed", F.lit(True)).subtract(known).unionByName(gone)


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str,
                registry_path: str, n: int = TREND_POINTS) -> None:
    """Fold one micro-batch of readings into the kept readings and refresh the overview."""
    def before(name, schema):
        return tables.read_table_at(spark, f"{out_dir}/{name}", schema, KEY, batch_id - 1)
    known = before("registry", REGISTRY_SCHEMA)
    changes = cut_lineage(gather(registry_changes(read_table(spark, registry_path, schemas.EQUIPMENT), known)))
    tables.upsert(spark, f"{out_dir}/registry", batch_id, changes, KEY)

    fresh = cut_lineage(gather(last_times(batch.select(*KEPT_SCHEMA.names).where("ts IS NOT NULL"), n)))
    touched = cut_lineage(gather(fresh.select(KEY).union(changes.select(KEY)).distinct()))
    kept = before("kept", KEPT_SCHEMA).join(touched, KEY, "left_semi").select(*KEPT_SCHEMA.names)
    kept = cut_lineage(gather(keep_newest(kept.unionByName(fresh), n)))
    tables.upsert(spark, f"{out_dir}/kept", batch_id, kept, KEY)

    registry = tables.read_table_at(spark, f"{out_dir}/registry", REGISTRY_SCHEMA, KEY, batch_id)
    rows = fleet.fleet_overview(registry.where("listed").drop("listed").join(touched, KEY, "left_semi"), kept, n)
    removed = changes.where("NOT listed").select(KEY)
    tables.upsert(spark, f"{out_dir}/overview", batch_id,
                  rows.unionByName(removed, allowMissingColumns=True), KEY)


def start_overview(spark: SparkSession, telemetry_path: str, registry_path: str, out_dir: str,
                   checkpoint: str, files_per_batch: int | None = None,
                   trigger: dict | None = None, n: int = TREND_POINTS) -> StreamingQuery:
    """Keep ``out_dir/overview`` equal to the fleet overview as readings stream in."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, batch_id, out_dir, registry_path, n)
    return (readings_stream(spark, telemetry_path, files_per_batch).writeStream
            .foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": POLL_INTERVAL})).start())


def current_overview(spark: SparkSession, out_dir: str) -> DataFrame:
    """The overview after the last micro-batch; machines gone from the registry left only their id."""
    rows = tables.read_latest(spark, f"{out_dir}/overview", OVERVIEW_SCHEMA, KEY)
    return rows.where("status IS NOT NULL").orderBy(KEY)


def start_last_seen(spark: SparkSession, telemetry_path: str, out_dir: str, checkpoint: str,
                    files_per_batch: int | None = None, trigger: dict | None = None
                    ) -> StreamingQuery:
    """Upsert each touched machine's newest reading time into ``out_dir``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        newest = batch.groupBy("equipment_id").agg(F.max("ts").alias("last_ts"))
        prev = tables.read_table_at(spark, out_dir, LAST_SEEN_SCHEMA, KEY, batch_id - 1)
        merged = (newest.join(prev.withColumnRenamed("last_ts", "_old"), "equipment_id", "left")
                  .select("equipment_id", F.greatest("last_ts", F.coalesce("_old", "last_ts"))
                          .alias("last_ts")))
        tables.upsert(spark, out_dir, batch_id, merged, KEY)
    return (readings_stream(spark, telemetry_path, files_per_batch).writeStream
            .foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": POLL_INTERVAL})).start())


def current_last_seen(spark: SparkSession, out_dir: str) -> DataFrame:
    return tables.read_latest(spark, out_dir, LAST_SEEN_SCHEMA, KEY)
