"""The trip tables: enriched trips, cleaned trips and their variants, stages and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.columns import ENRICHED_COLUMNS
from ridelens.operators import cleaning
from ridelens.operators.lookup import coordinate_collisions, station_lookup_join as lookup_join
from ridelens.plans import pipeline
from ridelens.session import write_table
from ridelens.sources.tables import read_station_directory

# Columns whose missing values the missing-pattern audit tracks.
PATTERN_COLUMNS = [
    "start_station_name", "start_station_id", "end_station_name", "end_station_id", "end_lat", "end_lng",
]


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip row with calendar, duration and distance columns added."""
    return pipeline.enriched(spark, data_dir)


def load_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station id, name and point from the station directory, for the start-point lookup."""
    return pipeline.stations(spark, data_dir)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cleaned trips table every report reads."""
    return write_table(pipeline.cleaned(spark, data_dir), spark, "clean_trips")


def clean_trips_keep_dockless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return cleaned trips that keep marked electric rides without a start station."""
    return write_table(pipeline.cleaned(spark, data_dir, keep_dockless_starts=True), spark,
                       "clean_trips_keep_dockless")


def clean_trips_dedupe_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return cleaned trips where stations sharing a point no longer repeat trips."""
    return write_table(pipeline.cleaned(spark, data_dir, dedupe_stations=True), spark,
                       "clean_trips_dedupe_stations")


def clean_trips_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the enriched rows the cleaning drops, each with its first failed rule."""
    rejects = cleaning.clean_trips_rejects(pipeline.enriched(spark, data_dir), pipeline.stations(spark, data_dir))
    return write_table(rejects, spark, "clean_trips_rejects")


def impute_electric_no_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning stage alone: electric rides without a start station but with a full end station."""
    return cleaning.impute_electric_no_start(pipeline.positive(spark, data_dir))


def impute_electric_no_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning stage alone: electric rides without an end station."""
    return cleaning.impute_electric_no_end(pipeline.positive(spark, data_dir))


def impute_electric_no_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning stage alone: electric rides without a start station but with an end point."""
    return cleaning.impute_electric_no_station(pipeline.positive(spark, data_dir))


def impute_classic_no_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning stage alone: classic rides without an end name."""
    return cleaning.impute_classic_no_end(pipeline.positive(spark, data_dir))


def station_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer match of positive-duration trips and stations by exact start point."""
    return lookup_join(pipeline.positive(spark, data_dir), pipeline.stations(spark, data_dir))


def station_coordinate_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directory points held by more than one station; each makes the lookup repeat trips."""
    return coordinate_collisions(read_station_directory(spark, data_dir))


def _flag(c: str):
    return F.when(F.col(c).isNull(), F.lit("NA")).otherwise(F.lit("!NA"))


def shadow_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-duration trips with a ``<column>_NA`` flag (NA or !NA) after every column."""
    df = pipeline.positive(spark, data_dir)
    return df.select(*ENRICHED_COLUMNS, *[_flag(c).alias(f"{c}_NA") for c in ENRICHED_COLUMNS])


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per bike type and combination of missing station and end-point fields, before repair."""
    df = pipeline.positive(spark, data_dir)
    flags = [_flag(c).alias(f"{c}_NA") for c in PATTERN_COLUMNS]
    return df.select("rideable_type", *flags).groupBy("rideable_type", *[f"{c}_NA" for c in PATTERN_COLUMNS]).agg(
        F.count(F.lit(1)).alias("n")
    )


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the cleaned trips, all 22 columns."""
    df = pipeline.cleaned(spark, data_dir)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in ENRICHED_COLUMNS])
    return counts.unpivot([], ENRICHED_COLUMNS, "variable", "n_miss")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the cleaned trips with position and type, next to the table's size."""
    df = pipeline.cleaned(spark, data_dir)
    fields = [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    meta = spark.createDataFrame(fields, "column_name string, position int, data_type string")
    size = df.agg(F.count(F.lit(1)).alias("rows"))
    return meta.crossJoin(F.broadcast(size)).select(
        "column_name", "position", "data_type", "rows", F.lit(len(fields)).cast("int").alias("columns")
    )


def preview(spark: SparkSession, data_dir: str, rows: int = 6) -> DataFrame:
    """The first ``rows`` cleaned trips in start order, numbered from 1."""
    order = [F.asc_nulls_first(c) for c in ("started_at", "ride_id", "ended_at", "src_file")]
    head = pipeline.cleaned(spark, data_dir).orderBy(*order).limit(rows)
    return head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
