"""Stored tables: current-state merges, incremental refresh, resumable writes, snapshots,
streams and the parameterised statement."""

import os
from datetime import datetime

from pyspark.sql import functions as F

import golden
from netkpi import schemas
from netkpi.config import ReportConfig
from netkpi.operators.current_state import latest_versions
from netkpi.plans.current_state import merge_extract, range_of, read_state
from netkpi.plans.incremental import read_refreshed_report, refresh_report, report_history
from netkpi.plans.parts import PART, PartTable
from netkpi.plans.report import weekly_report
from netkpi.plans.resumable import read_weekly_table, remaining_weeks, saved_report, write_report_by_week, write_weeks
from netkpi.plans.snapshot import snapshot_report, stored_city_slice
from netkpi.plans.sql_report import weekly_report_sql
from netkpi.streaming import jobs as streams
from netkpi.operators.complaints import weekly_complaints
from support import multiset_diff, rows_of_spark


def _ticket(i, loaded, feedback):
    # A made-up complaint ticket for the test.
    return (i, datetime(2025, 1, 1), "S1", feedback, "LTE TDD", "r", loaded)


def test_current_state_is_order_independent_and_idempotent(spark, scratch):
    t0, t1 = datetime(2025, 1, 1), datetime(2025, 2, 1)
    a = spark.createDataFrame([_ticket(1, t0, "Congested"), _ticket(1, t0, "Congested"), _ticket(2, t0, "Covered")], schemas.COMPLAINTS)
    b = spark.createDataFrame([_ticket(1, t1, "Operation issue"), _ticket(3, t1, "Plan Site"), _ticket(3, t1, "Add Sector")], schemas.COMPLAINTS)
    forward, backward = scratch("fwd"), scratch("bwd")
    for batch in (a, b, a):
        merge_extract(spark, forward, batch, "complaint_id", schemas.COMPLAINTS)
    for batch in (b, a, b):
        merge_extract(spark, backward, batch, "complaint_id", schemas.COMPLAINTS)
    one = rows_of_spark(read_state(spark, forward, schemas.COMPLAINTS))
    two = rows_of_spark(read_state(spark, backward, schemas.COMPLAINTS))
    assert multiset_diff(one, two) == ""
    state = {r.complaint_id: r for r in read_state(spark, forward, schemas.COMPLAINTS).collect()}
    assert sorted(state) == [1, 2, 3]
    assert state[1].feedback == "Operation issue"
    assert state[3].feedback == "Plan Site"  # tie on loaded_at: the greatest row wins
    all_at_once = latest_versions(a.unionByName(b), "complaint_id")
    assert multiset_diff(one, rows_of_spark(all_at_once)) == ""


def _golden_batches(spark):
    i = golden.inputs(spark)
    # Made-up loading times: events of 2026 arrive in March, all others in January.
    def loaded(df, event):
        return df.withColumn(
            "loaded_at",
            F.when(F.col(event) >= F.lit("2026-01-01").cast("timestamp_ntz"), F.lit("2026-03-15").cast("timestamp_ntz")).otherwise(
                F.lit("2026-01-15").cast("timestamp_ntz")
            ),
        )
    return i, loaded(i["complaints"], "opened_at"), loaded(i["outages"], "started_at")


def _cut(df, start, end):
    return df.where((F.col("loaded_at") >= F.lit(start).cast("timestamp_ntz")) & (F.col("loaded_at") < F.lit(end).cast("timestamp_ntz")))


def _files(folder):
    found = {}
    for root, _, names in os.walk(folder.replace("file:", "")):
        for name in names:
            path = os.path.join(root, name)
            found[path] = os.stat(path).st_mtime_ns
    return found


def test_incremental_refresh_matches_full_report(spark, scratch):
    i, complaints, outages = _golden_batches(spark)
    store = scratch("refresh")
    batches = [("2026-01", "2026-01-01", "2026-02-01"), ("2026-03", "2026-03-01", "2026-04-01")]
    for label, start, end in batches:
        refresh_report(spark, store, label, _cut(complaints, start, end), _cut(outages, start, end), i["sites"], i["availability"])
    before = _files(store + "/report")
    label, start, end = batches[1]
    refresh_report(spark, store, label, _cut(complaints, start, end), _cut(outages, start, end), i["sites"], i["availability"])
    expected = weekly_report(i["complaints"], i["sites"], i["outages"], i["availability"])
    got = read_refreshed_report(spark, store)
    assert rows_of_spark(got) == rows_of_spark(expected)
    after = _files(store + "/report")
    assert after == before  # a repeated delivery writes nothing


def test_refresh_follows_corrected_batches_and_new_availability(spark, scratch):
    i, complaints, outages = _golden_batches(spark)
    store = scratch("refresh_corrected")
    newest = i["availability"].agg(F.max("yearweek")).first()[0]
    known = i["availability"].where(F.col("yearweek") < newest)
    none = complaints.limit(0), outages.limit(0)

    def check(complaints, outages, availability):
        expected = weekly_report(complaints, i["sites"], outages, availability)
        assert rows_of_spark(read_refreshed_report(spark, store)) == rows_of_spark(expected)

    refresh_report(spark, store, "all", complaints, outages, i["sites"], known)
    check(complaints, outages, known)
    # A batch without events still brings in a week that is new in the availability view.
    refresh_report(spark, store, "empty", *none, i["sites"], i["availability"])
    check(complaints, outages, i["availability"])
    # The corrected batch withdraws the events of 2026, then all of them.
    before_2026 = F.lit("2026-01-01").cast("timestamp_ntz")
    fewer = complaints.where(F.col("opened_at") < before_2026), outages.where(F.col("started_at") < before_2026)
    for corrected in (fewer, none):
        refresh_report(spark, store, "all", *corrected, i["sites"], i["availability"])
        check(*corrected, i["availability"])


def test_resumable_write_finishes_after_stop(spark, scratch):
    i = golden.inputs(spark)
    report = weekly_report(i["complaints"], i["sites"], i["outages"], i["availability"], sort=False)
    table, work = scratch("weekly"), scratch("weekly_work")
    # A run that stops after its first write job.
    saved = saved_report(spark, report, work)
    write_weeks(saved, table, work, remaining_weeks(spark, saved, work)[:2])
    copy = _files(work + "/report")
    first = _files(table)
    assert len(read_weekly_table(spark, table).select("yearweek").distinct().collect()) == 2
    write_report_by_week(spark, report, table, work, weeks_per_job=2)
    assert _files(work + "/report") == copy  # the restart reads the saved report
    assert multiset_diff(rows_of_spark(read_weekly_table(spark, table)), rows_of_spark(report)) == ""
    after = _files(table)
    assert all(after.get(p) == m for p, m in first.items() if "yearweek=" in p)


def test_snapshot_serves_city_slice(spark, scratch):
    i = golden.inputs(spark)
    report = weekly_report(i["complaints"], i["sites"], i["outages"], i["availability"], sort=False)
    path = scratch("snap")
    snapshot_report(spark, report, path)
    stored = stored_city_slice(spark, path, "Riyadh")
    assert multiset_diff(rows_of_spark(stored), rows_of_spark(report.where(F.col("city") == "Riyadh"))) == ""
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(city_part" in plan and "(city_part#" in plan.split("PartitionFilters:")[1]


def test_parameterised_statement(spark):
    i = golden.inputs(spark)
    args = (i["complaints"], i["sites"], i["outages"], i["availability"])
    assert rows_of_spark(weekly_report_sql(spark, *args)) == rows_of_spark(weekly_report(*args))
    later = ReportConfig(first_week="202501")
    got = rows_of_spark(weekly_report_sql(spark, *args, config=later))
    assert got == rows_of_spark(weekly_report(*args, config=later))
    assert [r[0] for r in got] == ["202501", "202502", "202502", "202502", "202502", "202601"]


def _land(df, folder, parts):
    for start, end in parts:
        _cut(df, start, end).coalesce(1).write.mode("append").parquet(folder)


def test_complaint_stream_survives_restart(spark, scratch):
    i, complaints, _ = _golden_batches(spark)
    landing, output, checkpoint = scratch("land"), scratch("out"), scratch("ckpt")

    def run():
        counts = streams.streaming_weekly_complaints(streams.read_landing(spark, landing, schemas.COMPLAINTS), i["sites"])
        streams.start_counts(counts, output, checkpoint).awaitTermination()

    _land(complaints, landing, [("2026-01-01", "2026-02-01")])
    run()
    _land(complaints, landing, [("2026-03-01", "2026-04-01")])
    run()
    run()  # nothing new arrived: nothing is recounted
    got = streams.read_counts(spark, output, "yearweek string, city string, technology string, complaint_count bigint")
    assert multiset_diff(rows_of_spark(got), rows_of_spark(weekly_complaints(i["complaints"], i["sites"]))) == ""


def test_report_stream_equals_batch_report(spark, scratch):
    i, complaints, outages = _golden_batches(spark)
    c_land, o_land, store, checkpoint = scratch("cl"), scratch("ol"), scratch("store"), scratch("ck")

    def run():
        streams.start_report_stream(
            spark,
            streams.read_landing(spark, c_land, schemas.COMPLAINTS),
            streams.read_landing(spark, o_land, schemas.OUTAGES),
            i["sites"], i["availability"], store, checkpoint,
        ).awaitTermination()

    _land(complaints, c_land, [("2026-01-01", "2026-02-01")])
    _land(outages, o_land, [("2026-01-01", "2026-02-01")])
    run()
    _land(complaints, c_land, [("2026-03-01", "2026-04-01")])
    _land(outages, o_land, [("2026-03-01", "2026-04-01")])
    run()
    expected = weekly_report(i["complaints"], i["sites"], i["outages"], i["availability"])
    assert rows_of_spark(read_refreshed_report(spark, store)) == rows_of_spark(expected)


def test_merge_rewrites_only_touched_ranges_and_splits_large_ones(spark, scratch):
    store = scratch("ranges")
    early, late = datetime(2025, 1, 1), datetime(2025, 2, 1)

    def merge(ids, loaded, feedback):
        batch = spark.createDataFrame([_ticket(i, loaded, feedback) for i in ids], schemas.COMPLAINTS)
        merge_extract(spark, store, batch, "complaint_id", schemas.COMPLAINTS, range_rows=10)

    merge([*range(50), None], early, "Congested")
    parts = PartTable(spark, store, schemas.COMPLAINTS).parts()
    assert len(parts) >= 5
    merge([7, 60], late, "Covered")  # the first range and the last
    now = PartTable(spark, store, schemas.COMPLAINTS)
    assert len([name for name in parts if now.parts().get(name) != parts[name]]) == 2
    merge(range(60, 90), late, "Covered")
    assert len(now.parts()) >= len(parts) + 3
    state = {r.complaint_id: r.feedback for r in read_state(spark, store, schemas.COMPLAINTS).collect()}
    assert state == {i: "Covered" if i == 7 or (i or 0) >= 60 else "Congested" for i in [None, *range(50), *range(60, 90)]}
    assert read_state(spark, store, schemas.COMPLAINTS).count() == len(state)


def test_merge_moves_only_rows_of_the_extract_and_skips_repeated_ones(spark, scratch):
    store = scratch("moves")

    def merge(ids, month):
        batch = spark.createDataFrame([_ticket(i, datetime(2025, month, 1), "Covered") for i in ids], schemas.COMPLAINTS)
        return merge_extract(spark, store, batch, "complaint_id", schemas.COMPLAINTS, merges_apart=2)

    def files():
        rows = read_state(spark, store, schemas.COMPLAINTS).groupBy("_metadata.file_path").agg(F.sort_array(F.collect_list("complaint_id")))
        return sorted(row[1] for row in rows.collect())

    merge([1, 2, 3, 4], 1)
    merge([2, 5], 2)
    assert files() == [[1, 3, 4], [2, 5]]  # rows that the extract leaves alone stay together
    before = _files(store)
    assert merge([5, 2], 2) == 2 and _files(store) == before  # a repeated extract writes nothing
    merge([6], 3)
    assert files() == [[1, 2, 3, 4, 5, 6]]  # after some merges, a range is gathered again


def test_range_of_finds_every_place(spark):
    for starts in ([], [5], [5, 9, 12], list(range(10, 80, 10))):
        rows = spark.range(-1, 90).select("id", range_of("id", starts).alias("place")).collect()
        assert all(place == sum(first <= i for first in starts) for i, place in rows)
        assert spark.sql("select cast(null as bigint) id").select(range_of("id", starts)).first()[0] == 0


def test_deliveries_of_all_inputs_match_full_reports(spark, scratch):
    """Sites that come late bring in their earlier complaints, and each delivery's report stays readable."""
    i, complaints, outages = _golden_batches(spark)
    store, mid = scratch("deliveries"), "2026-02-01"
    city, week = F.col("city").eqNullSafe(F.lit("Riyadh")), F.col("yearweek") < "202502"
    old, new = ("2026-01-01", mid), (mid, "2026-04-01")
    nothing = i["sites"].limit(0)
    deliveries = [
        (_cut(complaints, *old), _cut(outages, *old), i["sites"].where(~city), i["availability"].where(week)),
        (_cut(complaints, *new), _cut(outages, *new), nothing, i["availability"].where(~week)),
        (complaints.limit(0), outages.limit(0), i["sites"].where(city), i["availability"].limit(0)),
    ]
    versions, so_far = [], None
    for n, delivery in enumerate(deliveries):
        versions.append(refresh_report(spark, store, str(n), *delivery, whole_reference=False))
        so_far = [a.unionByName(b) for a, b in zip(so_far, delivery)] if so_far else delivery
        expected = rows_of_spark(weekly_report(so_far[0], so_far[2], so_far[1], so_far[3]))
        assert rows_of_spark(read_refreshed_report(spark, store)) == expected
        assert rows_of_spark(read_refreshed_report(spark, store, versions[-1])) == expected
    assert refresh_report(spark, store, "0", *deliveries[0], whole_reference=False) == versions[-1]
    assert refresh_report(spark, store, "1", *deliveries[0], whole_reference=False) > versions[-1]
    history = report_history(spark, store, {"first": versions[0], "last": versions[2]}, "name string")
    assert history.where("name = 'last'").count() == len(expected)


def test_expiry_spares_running_readers(spark, scratch):
    table = PartTable(spark, scratch("expiry"), schemas.SITES)
    row = spark.createDataFrame([("S1", "Riyadh")], schemas.SITES).withColumn(PART, F.lit("all"))
    table.replace(row, ["all"])
    with table.reading() as first:
        for _ in range(3):
            table.replace(row, ["all"])
        table.expire(keep=1)
        assert table.versions() == [1, 4] and first.count() == 1
    table.expire(keep=1)
    assert table.versions() == [4] and table.read().count() == 1


def test_fault_pivot_stream_equals_batch_pivot(spark, scratch):
    from netkpi.operators.outages import weekly_fault_pivot

    i, _, outages = _golden_batches(spark)
    landing, output, checkpoint = scratch("oland"), scratch("oout"), scratch("ockpt")

    def run():
        pivot = streams.streaming_fault_pivot(streams.read_landing(spark, landing, schemas.OUTAGES))
        streams.start_counts(pivot, output, checkpoint).awaitTermination()

    _land(outages, landing, [("2026-01-01", "2026-02-01")])
    run()
    _land(outages, landing, [("2026-03-01", "2026-04-01")])
    run()
    got = streams.read_counts(spark, output, schemas.FAULT_PIVOT)
    assert multiset_diff(rows_of_spark(got), rows_of_spark(weekly_fault_pivot(i["outages"]))) == ""


def test_small_landed_files_share_a_micro_batch(spark, scratch):
    i, _, outages = _golden_batches(spark)
    landing = scratch("small")
    _land(outages, landing, [("2026-01-01", "2026-02-01")] * 3)

    def batches(**limit):
        pivot = streams.streaming_fault_pivot(streams.read_landing(spark, landing, schemas.OUTAGES, **limit))
        query = streams.start_counts(pivot, scratch("small_out"), scratch("small_state"))
        query.awaitTermination()
        return len([p for p in query.recentProgress if p["numInputRows"]])

    assert batches() == 1
    assert batches(batch_bytes=1) == 3


def test_complaint_stream_takes_small_files_together(spark, scratch):
    i, complaints, _ = _golden_batches(spark)
    landing = scratch("few")
    _land(complaints, landing, [("2026-01-01", "2026-02-01")] * 3)
    counts = streams.streaming_weekly_complaints(streams.read_landing(spark, landing, schemas.COMPLAINTS), i["sites"])
    query = streams.start_counts(counts, scratch("few_out"), scratch("few_state"))
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == 1


def test_resumable_write_of_empty_report(spark, scratch):
    i = golden.inputs(spark)
    empty = weekly_report(i["complaints"], i["sites"], i["outages"], i["availability"].where(F.lit(False)), sort=False)
    table = scratch("empty")
    write_report_by_week(spark, empty, table, scratch("stage"))
    assert read_weekly_table(spark, table).count() == 0
