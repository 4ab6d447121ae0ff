"""Readers for trip records, raw trip files and the station directory."""

from ridelens.sources.tables import read_station_directory, read_trip_lines, read_trip_records
from ridelens.sources.stations import load_stations

__all__ = [
    "read_station_directory",
    "read_trip_lines",
    "read_trip_records",
    "load_stations",
]
