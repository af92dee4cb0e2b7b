"""Read stored tables with their fixed schemas.

Parquet files carry their own schema.  Reading with an explicit schema and no
inference keeps every job on the declared types; a file whose columns are
missing or of another type is refused up front instead of producing nulls or
silently widened values further down the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from thermograph import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds it with another type."""


def _check_footer(spark: SparkSession, path: str, expected: StructType) -> None:
    # Only the footer is read here (schema resolution, no job over the rows).
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(f"column {field.name} is {found[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with ``schema``; fail on a missing or mistyped column."""
    _check_footer(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (one of ``schemas.TABLES``) from folder ``data_dir``."""
    return read_table(spark, table_path(data_dir, name), schemas.TABLES[name])


def scan_telemetry(spark: SparkSession, path: str) -> DataFrame:
    """Stored readings exactly as written: repeats and null times included."""
    return read_table(spark, path, schemas.TELEMETRY)


def scan_equipment(spark: SparkSession, path: str) -> DataFrame:
    """The equipment registry exactly as written, nulls kept."""
    return read_table(spark, path, schemas.EQUIPMENT)


def scan_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The registry and the readings under ``data_dir``, both with their fixed schemas."""
    return (scan_equipment(spark, table_path(data_dir, "equipment")),
            scan_telemetry(spark, table_path(data_dir, "telemetry")))
