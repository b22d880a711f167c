import dataclasses
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from granary.functions.hashing import hash_parts
from granary.operators import staging as S
from granary.operators import vault as V
from granary.operators import vault_reports
from granary.plans import vault as PV
from tests.conftest import data_dir
from tests.oracle import rows_of

T = dt.datetime


def _plan(df):
    """The physical plan before it has run."""
    return df._jdf.queryExecution().executedPlan().toString()


def test_hash_vectors(spark):
    df = spark.createDataFrame([("1", " su9 ", None)], "a string, b string, c string")
    s = StringType()
    row = df.select(
        hash_parts([(F.col("a"), s)]).alias("one"),
        hash_parts([(F.col("b"), s)]).alias("su9"),
        hash_parts([(F.col("c"), s)]).alias("null"),
        hash_parts([(F.col("a"), s), (F.lit("su9"), s)]).alias("pair"),
        hash_parts([(F.col("a"), s), (F.col("c"), s)]).alias("pair_null")).collect()[0]
    assert row.one == "C4CA4238A0B923820DCC509A6F75849B"
    assert row.su9 == "7E3E88AC0503B5E2D6ABB3657903EADB"
    assert row.null == "D41D8CD98F00B204E9800998ECF8427E"
    assert row.pair == "AAD1239C9012B0A61BB9AAF72E928E9F"
    assert row.pair_null == "4603E61BEF0710B4258365BA29A3A659"


def _aircraft_states(spark, rows):
    return spark.createDataFrame(rows, "aircraft_code string, model string, range int, last_update timestamp_ntz, deleted timestamp_ntz")


def test_current_state_rules(spark):
    states = _aircraft_states(spark, [
        ("A1", "m", 1, T(2024, 1, 1), None), ("A1", "m", 1, T(2024, 1, 1), None),      # re-captured copy
        ("A1", "m", 1, T(2024, 1, 1), T(2024, 2, 15)),                                  # deletion keeps last_update
        ("B2", "m", 1, T(2024, 3, 1), None),                                            # exactly at the mark
        ("C3", "m", 1, T(1999, 5, 1), None),                                            # before 2000: never staged
        ("D4", "m", 1, T(2024, 4, 2), None),                                            # after the run
    ])
    got = {r.aircraft_code: r for r in S.incremental_extract(states, ["aircraft_code"], T(2024, 4, 1), T(2024, 1, 15)).collect()}
    assert set(got) == {"A1", "B2"} and got["A1"].deleted == T(2024, 2, 15)
    early = S.incremental_extract(states, ["aircraft_code"], T(2024, 2, 1), T(2024, 1, 1)).collect()
    assert [(r.aircraft_code, r.deleted) for r in early] == [("A1", None)]


def test_runs_staged_together_equal_runs_staged_alone(spark):
    # Made-up states: a repeat, a row deleted twice, an old state deleted after a newer one was written, unknown times,
    # a NULL key, and a state written exactly at a run.
    states = _aircraft_states(spark, [
        ("A1", "m", 1, T(2024, 1, 5), None), ("A1", "m", 1, T(2024, 1, 5), None), ("A1", "n", 1, T(2024, 3, 1), None),
        ("B2", "m", 1, T(2024, 1, 5), T(2024, 4, 5)), ("B2", None, None, T(2024, 2, 5), None),
        ("C3", "m", 1, T(2024, 1, 5), T(2024, 2, 5)), ("C3", "n", 2, T(2024, 1, 5), T(2024, 3, 5)),
        ("D4", "m", 1, None, None), ("D4", "m", 1, None, T(2024, 2, 5)), (None, "m", 1, T(2024, 2, 5), None),
        ("E5", "m", 1, T(1999, 5, 1), None), ("F6", "m", 1, T(2025, 1, 1), None)])
    snapshot = S.SOURCES["aircrafts_data"]
    changes = dataclasses.replace(snapshot, full_snapshot=False)
    for spec, rows in [(snapshot, states), (changes, states.where("aircraft_code IS NOT NULL"))]:
        together = S.stage(rows, spec, PV.STANDARD_RUNS)
        alone = [S.stage(rows, spec, [run]) for run in PV.STANDARD_RUNS]
        assert rows_of(together) == sorted((r for df in alone for r in rows_of(df)), key=repr)
        # States are told apart by run only after they were grouped, so they are not shuffled once per run.
        plan = together._jdf.queryExecution().optimizedPlan().toString()
        assert "Generate" in plan and "Generate" not in plan.split("Aggregate")[-1]


def _sat_run(spark, states, runs):
    staged = S.stage(states, S.SOURCES["aircrafts_data"], runs)
    spec = V.SPECS["sataircrafts"]
    empty = spark.createDataFrame([], V.sat_log_schema(spec, staged.schema))
    return V.satellite_history(V.sat_new_events(empty, staged, spec), spec)


def test_satellite_history_cases(spark):
    runs = S.monthly_runs(T(2024, 1, 1), 5)
    states = _aircraft_states(spark, [
        # A -> B -> A gives three versions
        ("X1", "a", 1, T(2023, 12, 1), None), ("X1", "b", 1, T(2024, 1, 15), None), ("X1", "a", 1, T(2024, 2, 15), None),
        # a case-only edit is no change
        ("Y1", "Boeing", 1, T(2023, 12, 1), None), ("Y1", "BOEING ", 1, T(2024, 1, 15), None),
        # deleted, then returns with a later state
        ("Z1", "z", 1, T(2023, 12, 1), None), ("Z1", "z", 1, T(2023, 12, 1), T(2024, 1, 20)),
        ("Z1", "z", 1, T(2024, 3, 10), None),
        # two codes differing in case share a key; the smaller text counts
        ("cr7", "lower", 1, T(2023, 12, 1), None), ("CR7", "upper", 1, T(2023, 12, 1), None),
    ])
    hist = _sat_run(spark, states, runs).collect()
    by = {}
    for r in hist:
        by.setdefault(r.aircraft_code.upper(), []).append((r.loaddate, r.loadenddate, r.model))
    for v in by.values():
        v.sort()
    assert by["X1"] == [(T(2024, 1, 1), T(2024, 2, 1), "a"), (T(2024, 2, 1), T(2024, 3, 1), "b"), (T(2024, 3, 1), None, "a")]
    assert by["Y1"] == [(T(2024, 1, 1), None, "Boeing")]
    assert by["Z1"] == [(T(2024, 1, 1), T(2024, 2, 1), "z"), (T(2024, 4, 1), None, "z")]
    assert by["CR7"] == [(T(2024, 1, 1), None, "upper")]


def test_satellite_versions_are_found_after_one_shuffle(spark, workdir):
    states = _aircraft_states(spark, [("A1", "m", 1, T(2024, 1, 5), None), ("a1 ", "n", 2, T(2024, 2, 5), None)])
    S.stage(states, S.SOURCES["aircrafts_data"], PV.STANDARD_RUNS).write.parquet(f"{workdir}/staged")
    events = V.sat_new_events(None, spark.read.parquet(f"{workdir}/staged"), V.SPECS["sataircrafts"])
    assert _plan(events).count("Exchange hashpartitioning") == 1
    assert [r.loaddate for r in events.collect()] == [T(2024, 2, 1)]


def test_hub_keeps_first_run_and_smallest_key(spark):
    runs = S.monthly_runs(T(2024, 1, 1), 3)
    states = _aircraft_states(spark, [("ab", "m", 1, T(2024, 1, 15), None), ("AB", "m", 1, T(2023, 1, 1), None),
                                      (" Ab", "m", 1, T(2024, 2, 20), None)])
    staged = S.stage(states, S.SOURCES["aircrafts_data"], runs)
    spec = V.SPECS["hubaircrafts"]
    empty = spark.createDataFrame([], V.hub_schema(spec, staged.schema["aircraft_code"].dataType))
    rows = V.hub_new_rows(empty, staged, spec).collect()
    assert [(r.aircraft_codeid, r.loaddate) for r in rows] == [("AB", T(2024, 1, 1))]
    again = V.hub_new_rows(spark.createDataFrame(rows, empty.schema), staged, spec)
    assert again.count() == 0


@pytest.fixture(scope="module")
def vault_root(spark):
    folder = data_dir("sf0.001")
    root = PV.run_folder(spark, "vault-test")
    sources = PV.read_sources(spark, folder)
    for run in PV.STANDARD_RUNS:
        PV.vault_run(spark, sources, root, run.run_ts)
    return root


REPORTS = {
    "hubflights": PV.hub_flights, "hubairports": PV.hub_airports, "hubtickets": PV.hub_tickets,
    "hubaircrafts": PV.hub_aircrafts, "hubbookings": PV.hub_bookings,
    "linkflightsairport": PV.link_flights_airport, "linkflightsaircrafts": PV.link_flights_aircrafts,
    "linkflightstickets": PV.link_flights_tickets, "linkticketsbookings": PV.link_tickets_bookings,
    "satflights": PV.sat_flights, "satflightsdeparturedate": PV.sat_flights_departure_date,
    "satflightsarrivaldate": PV.sat_flights_arrival_date, "satflightsairport": PV.sat_flights_airport,
    "satairports": PV.sat_airports, "sattickets": PV.sat_tickets, "satticketsbookings": PV.sat_tickets_bookings,
    "satbookings": PV.sat_bookings, "sataircrafts": PV.sat_aircrafts, "satflightsaircrafts": PV.sat_flights_aircrafts,
    "satflightstickets": PV.sat_flights_tickets,
}


@pytest.mark.parametrize("table", V.VAULT_TABLES)
def test_sequential_runs_equal_one_pass(spark, vault_root, table):
    stored = PV.vault_table(spark, vault_root, table)
    replay = REPORTS[table](spark, data_dir("sf0.001"))
    assert rows_of(stored.select(*replay.columns)) == rows_of(replay)


def test_rerun_adds_nothing_and_versions_do_not_overlap(spark, vault_root):
    before = {r.table_name: r.n_rows for r in PV.vault_counts(spark, vault_root).collect()}
    sources = PV.read_sources(spark, data_dir("sf0.001"))
    last = PV.STANDARD_RUNS[-1].run_ts
    PV.load_vault(spark, PV.stage_run(spark, sources, vault_root, last, marks={
        s.stage_table: PV.STANDARD_RUNS[-1].mark for s in S.SOURCES.values()}, log=False), vault_root)
    after = {r.table_name: r.n_rows for r in PV.vault_counts(spark, vault_root).collect()}
    assert before == after
    for spec in V.SATELLITES:
        if spec.effectivity:
            continue
        h = PV.vault_table(spark, vault_root, spec.table)
        open_twice = h.filter(F.col("loadenddate").isNull()).groupBy(spec.key).count().filter("count > 1")
        assert open_twice.count() == 0, spec.table
        assert h.filter(F.col("loadenddate") <= F.col("loaddate")).count() == 0


def test_integrity_report_finds_planted_faults(spark, vault_root):
    tables = {t: PV.vault_table(spark, vault_root, t) for t in V.VAULT_TABLES}

    def findings():
        rows = vault_reports.integrity_report(vault_reports.key_rows(tables)).collect()
        assert len(rows) == 39
        return {(r.table_name, r.rule): r.findings for r in rows}
    sound = findings()
    assert all(n == 0 for (_, rule), n in sound.items() if rule == "primary_key")
    # A hub row stored twice, a link row whose ticket is unknown, and a version without its key.
    tables["hubbookings"] = tables["hubbookings"].union(tables["hubbookings"].limit(1))
    link = tables["linkticketsbookings"]
    stray = link.limit(1).withColumn("hubticketshashkey", F.lit("NONE")).withColumn("linkticketsbookingshashkey", F.lit("NEW"))
    tables["linkticketsbookings"] = link.union(stray)
    tables["satbookings"] = tables["satbookings"].union(tables["satbookings"].limit(1).withColumn("hubbookingshashkey", F.lit(None)))
    changed = {rule: n - sound[rule] for rule, n in findings().items() if n != sound[rule]}
    assert changed == {("hubbookings", "primary_key"): 2, ("linkticketsbookings", "hubtickets"): 1,
                       ("satbookings", "primary_key"): 1, ("satbookings", "hubbookings"): 1}


def test_integrity_report_by_hand(spark):
    # Made-up keys, one of them no hash; every table has one row, and all keys exist but those.
    tables = {}
    for name, spec in V.SPECS.items():
        keys = {vault_reports._own_key(spec), *vault_reports._parent_keys(spec)}
        odd = {("linkticketsbookings", "hubticketshashkey"): "'NONE'", ("satbookings", "hubbookingshashkey"): "CAST(NULL AS STRING)"}
        tables[name] = spark.range(1).selectExpr("TIMESTAMP_NTZ'2024-01-01' AS loaddate", *(
            f"{odd.get((name, key), 'repeat(' + repr('ab') + ', 16)')} AS {key}" for key in keys))
    stored = vault_reports.key_rows(tables)
    assert dict(stored.dtypes)["key"] == "binary"
    found = {(r.table_name, r.rule): r.findings for r in vault_reports.integrity_report(stored).collect()}
    assert len(found) == 39
    assert {rule: n for rule, n in found.items() if n} == {
        ("linkticketsbookings", "hubtickets"): 1, ("satbookings", "primary_key"): 1, ("satbookings", "hubbookings"): 1}


def test_integrity_report_reads_keys_once_and_counts_unknown_and_repeated_ones(spark, workdir):
    # Made-up keys: two hub rows and two references without a key, and three versions of one load, one of them twice.
    tables = {name: spark.createDataFrame([], "loaddate timestamp_ntz, " + ", ".join(
        f"{key} string" for key in {vault_reports._own_key(spec), *vault_reports._parent_keys(spec)})) for name, spec in V.SPECS.items()}
    at = T(2024, 1, 1)
    tables["hubbookings"] = spark.createDataFrame([(at, None), (at, None), (at, "K")], tables["hubbookings"].schema)
    tables["satbookings"] = spark.createDataFrame(
        [(at, "K"), (at, "K"), (T(2024, 2, 1), "K"), (None, "K"), (at, None), (at, None)], tables["satbookings"].schema)
    vault_reports.key_rows(tables).write.parquet(f"{workdir}/keys")
    report = vault_reports.integrity_report(spark.read.parquet(f"{workdir}/keys"))
    assert _plan(report).count("FileScan") == 1
    assert {(r.table_name, r.rule): r.findings for r in report.collect() if r.findings} == {
        ("hubbookings", "primary_key"): 2, ("satbookings", "primary_key"): 5, ("satbookings", "hubbookings"): 2}


def test_route_mart_of_a_loaded_vault(spark, vault_root):
    root = PV.run_folder(spark, "mart-test")
    table = PV.store_route_mart(spark, lambda t: PV.stored_table(spark, vault_root, t), PV.open_warehouse(spark, root), root)
    assert rows_of(spark.table(table)) == rows_of(PV.route_performance_mart(spark, data_dir("sf0.001")))


def test_route_mart_by_hand(spark):
    def at(day, hour=0, minute=0):
        return T(2024, 3, day, hour, minute)
    flights = spark.createDataFrame(
        [("f1", "LED", "SVO", "Arrived"), ("f2", " led", "svo", "Cancelled "), ("f3", "LED", "SVO", "Arrived"), ("f4", "SVO", "LED", "Scheduled")],
        "hubflightshashkey string, departure_airport string, arrival_airport string, status string")
    departures = spark.createDataFrame(
        [("f1", at(1), at(1, 0, 31)), ("f2", at(2), None), ("f3", at(3, 9), at(3, 8, 50)), ("f4", at(4), None)],
        "hubflightshashkey string, scheduled_departure timestamp, actual_departure timestamp")
    tickets = spark.createDataFrame([("l1", "f1"), ("l2", "f1"), ("l3", "f2"), ("l4", "gone")],
                                    "linkflightsticketshashkey string, hubflightshashkey string")
    fares = spark.createDataFrame([("l1", 10), ("l2", 20), ("l3", 5), ("l4", 99), ("unlinked", 99)],
                                  "linkflightsticketshashkey string, amount int").withColumn("amount", F.col("amount").cast("decimal(10,2)"))
    got = sorted(map(tuple, vault_reports.route_performance(flights, departures, tickets, fares).collect()))
    march = dt.date(2024, 3, 1)
    assert got == [(march, "LED", "SVO", 3, 1, 10.5, 3, 35), (march, "SVO", "LED", 1, 0, None, 0, 0)]


def test_current_versions_leave_out_closed_ones(spark, vault_root):
    for table in ("satflights", "satflightsairport", "satflightstickets"):
        current = V.current_versions(PV.stored_table(spark, vault_root, table), V.SPECS[table])
        history = PV.vault_table(spark, vault_root, table).where("loadenddate IS NULL").drop("loadenddate")
        assert rows_of(current.select(*history.columns)) == rows_of(history)


def test_a_small_batch_shuffles_only_the_stored_rows_it_names(spark, vault_root):
    batch = spark.read.parquet(PV.stage_path(vault_root, "flights")).limit(5)
    for table, key in (("hubflights", "hubflightshashkey"), ("linkflightsaircrafts", "linkflightsaircraftshashkey")):
        stored = PV.stored_table(spark, vault_root, table)
        known = PV.stored_matches(stored, batch, key)
        assert known.count() == batch.select(key).distinct().count() < stored.count()
        new_rows = V.hub_new_rows if table.startswith("hub") else V.link_new_rows
        plan = new_rows(known, batch, V.SPECS[table])._jdf.queryExecution().executedPlan().toString()
        # The plan lists a step above its inputs: the stored table is reduced below its shuffle.
        stored_side = plan[plan.index("LeftAnti") + 1:]
        assert "LeftSemi, BuildRight" in stored_side
        below = stored_side[stored_side.index("LeftSemi"):]
        assert "Exchange" not in below[:below.index("FileScan")]
    assert V.hub_new_rows(PV.stored_matches(PV.stored_table(spark, vault_root, "hubflights"), batch, "hubflightshashkey"),
                          batch, V.SPECS["hubflights"]).count() == 0


def test_what_a_batch_sends_to_executors_does_not_grow_with_its_keys(spark, workdir):
    keys = spark.range(300_000).select(F.upper(F.md5(F.col("id").cast("string"))).alias("k"))
    keys.union(spark.createDataFrame([(None,)], "k string")).write.parquet(workdir + "/stored")
    keys.where("k < '8'").write.parquet(workdir + "/batch")
    stored, batch = spark.read.parquet(workdir + "/stored"), spark.read.parquet(workdir + "/batch")
    before = spark.conf.get("spark.sql.maxBroadcastTableSize")
    spark.conf.set("spark.sql.maxBroadcastTableSize", str(8 << 20))
    try:
        known = PV.stored_matches(stored, batch, "k").agg(F.count_if(F.col("k") < "8"), F.count("*")).first()
    finally:
        spark.conf.set("spark.sql.maxBroadcastTableSize", before)
    assert known[0] == batch.count()  # none is missed
    assert known[1] < 1.05 * known[0]


def test_a_repeated_run_is_logged_once(spark):
    root = PV.run_folder(spark, "log-test")
    for _ in range(2):
        PV.load_log_append(spark, root, ["stg.a", "stg.b"], T(2024, 1, 1))
    PV.load_log_append(spark, root, ["stg.a"], T(2024, 2, 1))
    assert PV.read_log(spark, root).count() == 3


def test_each_run_adds_one_file_to_the_log(spark):
    root = PV.run_folder(spark, "log-files")
    for month in (1, 2):
        PV.load_log_append(spark, root, ["stg.a", "stg.b", "stg.c"], T(2024, month, 1))
    PV.load_log_append(spark, root, [], T(2024, 3, 1))
    assert rows_of(PV.read_log(spark, root)) == rows_of(spark.createDataFrame(
        [(f"stg.{name}", T(2024, month, 1)) for name in "abc" for month in (1, 2)], PV.LOG_SCHEMA))
    assert len(PV.read_log(spark, root).where("update_dt < '2024-03-01'").select("_metadata.file_path").distinct().collect()) == 2


def test_a_later_run_does_not_shuffle_changed_keys_to_find_them(spark, workdir):
    _aircraft_states(spark, [("A1", "m", 1, T(2024, 1, 5), None)]).write.parquet(f"{workdir}/states")
    spec = dataclasses.replace(S.SOURCES["aircrafts_data"], full_snapshot=False)
    staged = S.stage(spark.read.parquet(f"{workdir}/states"), spec, [PV.REPORT_RUN])
    # One exchange joins the pieces of the bitmap, one the states of a key.
    assert _plan(staged).count("Exchange hashpartitioning") == 2


def test_load_log(spark):
    log = PV.load_log_append_report(spark, data_dir("sf0.001"))
    assert log.count() == 42 and log.select("update_dt").distinct().count() == 7
    latest = {r.table_name: r.mark for r in PV.load_log_latest_report(spark, data_dir("sf0.001")).collect()}
    assert latest["stg.flights"] == T(2024, 3, 1) and latest["stg.unknown"] == T(2000, 1, 1)
    assert len(latest) == 7


def test_env_has_data():
    assert os.path.isdir(data_dir("sf0.001"))


def test_literals_ignore_driver_time_zone(spark):
    import time

    from granary.functions.dates import ntz_literal

    old = os.environ.get("TZ")
    os.environ["TZ"] = "Asia/Tokyo"
    time.tzset()
    try:
        got = spark.range(1).select(ntz_literal(T(2024, 3, 1)).alias("t")).collect()[0].t
    finally:
        if old is None:
            del os.environ["TZ"]
        else:
            os.environ["TZ"] = old
        time.tzset()
    assert got == T(2024, 3, 1)


def test_timestamp_text_in_fingerprints(spark):
    from pyspark.sql.types import TimestampType

    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 5, 0, 0, 120000, tzinfo=dt.timezone.utc),
                                 dt.datetime(2024, 1, 1, 5, 0, tzinfo=dt.timezone.utc), None)],
                               "a timestamp, b timestamp, c timestamp")
    from granary.functions.hashing import norm
    row = df.select(norm(F.col("a"), TimestampType()).alias("a"), norm(F.col("b"), TimestampType()).alias("b"),
                    norm(F.col("c"), TimestampType()).alias("c")).collect()[0]
    assert (row.a, row.b, row.c) == ("2024-01-01 05:00:00.12+00", "2024-01-01 05:00:00+00", "")


def test_run_stopped_midway_is_repeated_without_duplicates(spark):
    folder = data_dir("sf0.001")
    root = PV.run_folder(spark, "vault-resume")
    sources = PV.read_sources(spark, folder)
    runs = PV.STANDARD_RUNS
    for run in runs[:2]:
        PV.vault_run(spark, sources, root, run.run_ts)
    # The third run stops after staging and the hubs: no links, satellites or log row yet.
    staged = PV.stage_run(spark, sources, root, runs[2].run_ts, log=False)
    for spec in V.HUBS:
        src = staged[spec.source]
        path = PV.vault_path(root, spec.table)
        hub = PV.store.read_or_empty(spark, path, V.hub_schema(spec, src.schema[spec.business_key].dataType))
        PV.store.append(V.hub_new_rows(hub, src, spec), path)
    assert PV.marks_for(spark, root)["stg.flights"] == runs[1].run_ts
    for run in runs[2:]:
        PV.vault_run(spark, sources, root, run.run_ts)
    for table in V.VAULT_TABLES:
        stored = PV.vault_table(spark, root, table)
        replay = REPORTS[table](spark, folder)
        assert rows_of(stored.select(*replay.columns)) == rows_of(replay), table
