"""The JDBC reader's options and schema check, with a stand-in for the database reader.

No database is started: the stand-in records the options it is given and returns a real
DataFrame, standing for the rows a database would return.
"""

import pytest

from netkpi import schemas
from netkpi.sources.jdbc import load_inputs_jdbc, read_jdbc
from netkpi.sources.tables import SchemaMismatch


class RecordingReader:
    def __init__(self, frames):
        self.frames = frames
        self.options = {}

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        return self.frames[self.options["dbtable"]]


class StandInSession:
    def __init__(self, reader):
        self.read = reader


def test_partitioned_read_sets_range_options(spark):
    sites = spark.createDataFrame([("S1", "Riyadh")], schemas.SITES)
    reader = RecordingReader({"net.sites": sites})
    # Made-up connection URL and user name; nothing connects to them.
    df = read_jdbc(
        StandInSession(reader), "jdbc:example://db", "net.sites", schemas.SITES,
        {"user": "u"}, partition_column="id", lower_bound=1, upper_bound=100, num_partitions=4,
    )
    assert df.collect() == sites.collect()
    assert reader.options["format"] == "jdbc" and reader.options["url"] == "jdbc:example://db"
    assert (reader.options["partitionColumn"], reader.options["lowerBound"], reader.options["upperBound"],
            reader.options["numPartitions"]) == ("id", "1", "100", "4")
    assert reader.options["user"] == "u"
    assert reader.options["preferTimestampNTZ"] == "true"


def test_partitioned_read_needs_bounds(spark):
    with pytest.raises(ValueError):
        read_jdbc(StandInSession(RecordingReader({})), "jdbc:x", "t", schemas.SITES, partition_column="id")


def test_missing_column_fails_and_availability_is_cleaned(spark):
    bad = spark.createDataFrame([("S1",)], "site_id string")
    with pytest.raises(SchemaMismatch):
        read_jdbc(StandInSession(RecordingReader({"sites": bad})), "jdbc:x", "sites", schemas.SITES)
    frames = {
        "sites": spark.createDataFrame([("S1", "Riyadh")], schemas.SITES),
        "complaints": spark.createDataFrame([], schemas.COMPLAINTS),
        "outages": spark.createDataFrame([], schemas.OUTAGES),
        "availability": spark.createDataFrame(
            [("202501", "Riyadh", "4G", float("nan"), 1.0, 2.0, 3)], schemas.AVAILABILITY
        ),
    }
    inputs = load_inputs_jdbc(StandInSession(RecordingReader(frames)), "jdbc:x", {k: k for k in frames})
    assert inputs["availability"].first().availability_pct is None
