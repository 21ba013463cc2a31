"""Measurement point lists: parsed once with Spark's JSON reader (which also
accepts the single-quoted literal form) and read as arrays of structs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.payload import is_one_value
from tenantlens.sources.tables import SourceTables

POINT_LIST = "array<struct<x:double,y:double,z:double>>"


def parse_points(data: Column) -> Column:
    """The list of {x, y, z} points, or NULL for text that is no such list: a point or
    coordinate is missing or no number, or more text follows the list."""
    points = F.from_json(data, POINT_LIST, {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})
    whole = lambda p: p.isNotNull() & p["x"].isNotNull() & p["y"].isNotNull() & p["z"].isNotNull()
    return F.when(data.rlike(r"^\s*\[") & is_one_value(data) & F.forall(points, whole), points)


def _measurements(t: SourceTables) -> DataFrame:
    return (t.area_objects.where(F.col("kind") == "measurement")
            .select("id", parse_points(F.col("data")).alias("points"))
            .where(F.col("points").isNotNull()))


def build_measurement_heights(t: SourceTables, n_points: int = 8) -> DataFrame:
    """Measurements of exactly ``n_points`` points: id and the z values in order."""
    pts = _measurements(t).where(F.size("points") == n_points)
    return (pts.select("id", *[F.col("points")[i]["z"].alias(f"z{i + 1}") for i in range(n_points)])
            .orderBy("id"))


def measurement_heights(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_measurement_heights(SourceTables.from_folder(spark, source_dir))


def build_measurement_points(t: SourceTables) -> DataFrame:
    """One row per point with its 1-based position in the list."""
    return (_measurements(t).select("id", F.posexplode("points").alias("pos", "p"))
            .select("id", (F.col("pos") + 1).cast("int").alias("point_no"),
                    F.col("p.x").alias("x"), F.col("p.y").alias("y"), F.col("p.z").alias("z")))


def measurement_points(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_measurement_points(SourceTables.from_folder(spark, source_dir))
