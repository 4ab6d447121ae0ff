"""A downloaded folder of CSV files becomes the saved table of cleaned trips, and its reports."""

from ridelens.plans import analysis, pipeline
from tests.compare import assert_same_rows
from tests.fixture_trips import trip_file_lines


def download(folder):
    """The hand-built trip files and station file as files, one with carriage returns, and a stray copy."""
    texts = {}
    for name, _, line in trip_file_lines():
        texts.setdefault(name, []).append(line)
    texts["202101-tripdata.CSV.bak"] = texts["202101-tripdata.csv"][:3]
    for name, lines in texts.items():
        end = "\r\n" if name.startswith("202102") else "\n"
        (folder / name).write_bytes("".join(line + end for line in lines).encode())
    return str(folder)


def test_every_report_reads_the_saved_trips(spark, sf0001):
    stations = pipeline.stations(spark, sf0001)
    listing = analysis.write_reports(spark, analysis.save_trips(spark, pipeline.trips(spark, sf0001), stations))
    written = {r.report: r.location for r in listing.collect()}
    assert list(written) == list(analysis.REPORTS)
    for name, report in analysis.REPORTS.items():
        assert_same_rows(spark.read.parquet(written[name]).collect(), report(spark, sf0001).collect(), name)
