"""The station list as the start-point lookup uses it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_stations(directory: DataFrame) -> DataFrame:
    """Keep id (as decimal text), name and point of every directory station.

    No station is removed or merged; stations sharing a point all stay.
    """
    return directory.select(
        F.col("station_id").cast("string").alias("station_id"),
        F.col("station_name"),
        F.col("latitude"),
        F.col("longitude"),
    )
