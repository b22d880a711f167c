"""Airline Data Vault jobs: staging runs, the load log, hubs, links, satellites.

A *standard* schedule replays seven monthly runs (00:00 on the first of each
month from 2024-01-01); the first extracts from 2000-01-01, each later one
from the previous run's time.

``vault_run`` is the production job: stage the six sources under one run
time, append hubs, then links, then satellites, and write the load log last,
so a failed run is simply repeated from the old marks. Repeating a run adds
nothing. The ``hub_*``/``link_*``/``sat_*`` reports compute the same tables for
the whole schedule in one pass: every run's staged rows form one batch, which
the same loaders accept.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary.functions.dates import ntz_literal
from granary.functions.hashing import with_hash_diff, with_hub_key, with_link_key
from granary.functions.joins import rows_with_keys
from granary.operators import staging as S
from granary.operators import vault as V
from granary.operators import vault_reports
from granary.plans.warehouse import open_warehouse
from granary.session import run_folder
from granary.sources import partitions, store
from granary.sources.tables import read_table

STANDARD_RUNS = S.monthly_runs(dt.datetime(2024, 1, 1), 7)
REPORT_RUN = S.Run(dt.datetime(2024, 4, 1), dt.datetime(2024, 3, 1))
LOG_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("update_dt", T.TimestampNTZType())])


def read_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in S.SOURCES}


# Load log ---------------------------------------------------------------

def log_path(root: str) -> str:
    return f"{root}/stg/last_update"


def load_log_append(spark: SparkSession, root: str, table_names: list[str], run_ts: dt.datetime) -> None:
    """Append one (table_name, run time) row per table, unless logged before; earlier rows are never touched."""
    # One task makes these few rows, so a run adds one small file to the log and not one per core.
    rows = spark.range(0, 1, 1, 1).select(F.inline(F.array(*(F.struct(F.lit(n), ntz_literal(run_ts)) for n in table_names))
                                                   .cast(f"array<{LOG_SCHEMA.simpleString()}>")))
    store.append(rows.join(read_log(spark, root), LOG_SCHEMA.names, "left_anti"), log_path(root))


def load_log_latest(log: DataFrame, table_names: list[str], default: dt.datetime = S.INITIAL_MARK) -> DataFrame:
    """High-water mark per listed table: the latest logged time, else ``default``."""
    spark = log.sparkSession
    names = spark.createDataFrame([(n,) for n in table_names], "table_name string")
    latest = log.groupBy("table_name").agg(F.max("update_dt").alias("mark"))
    return names.join(latest, "table_name", "left").select(
        "table_name", F.coalesce("mark", ntz_literal(default)).alias("mark"))


def read_log(spark: SparkSession, root: str) -> DataFrame:
    return store.read_or_empty(spark, log_path(root), LOG_SCHEMA)


# Runs -------------------------------------------------------------------

def stage_path(root: str, source: str) -> str:
    return f"{root}/stg/{source}"


def vault_path(root: str, table: str) -> str:
    return f"{root}/datevault/{table}"


def marks_for(spark: SparkSession, root: str) -> dict[str, dt.datetime]:
    """Marks of the six staging tables (one small row each)."""
    names = [s.stage_table for s in S.SOURCES.values()]
    return {r.table_name: r.mark for r in load_log_latest(read_log(spark, root), names).collect()}


def _all(tasks) -> None:
    """Run independent Spark jobs concurrently; re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(tasks)))) as pool:
        for f in [pool.submit(t) for t in tasks]:
            f.result()


def stage_run(spark: SparkSession, sources: dict[str, DataFrame], root: str, run_ts: dt.datetime,
              marks: dict[str, dt.datetime] | None = None, log: bool = True) -> dict[str, DataFrame]:
    """Stage the six sources for one run: replace each staging table, then log the run."""
    marks = marks if marks is not None else marks_for(spark, root)

    def task(name, spec):
        return lambda: store.replace(S.stage(sources[name], spec, [S.Run(run_ts, marks[spec.stage_table])]),
                                     stage_path(root, name))
    _all([task(n, sp) for n, sp in S.SOURCES.items()])
    staged = {name: spark.read.parquet(stage_path(root, name)) for name in S.SOURCES}
    if log:
        load_log_append(spark, root, [s.stage_table for s in S.SOURCES.values()], run_ts)
    return staged


def _empty_hub(spark: SparkSession, spec: V.HubSpec, staged: DataFrame) -> DataFrame:
    bk_type = staged.schema[spec.business_key].dataType
    return spark.createDataFrame([], V.hub_schema(spec, bk_type))


def stored_matches(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Rows of a stored table whose key the batch has, and few others, found where they lie: no other row is shuffled."""
    return rows_with_keys(table, batch, [key])


def load_vault(spark: SparkSession, staged: dict[str, DataFrame], root: str) -> None:
    """Append hubs, then links, then satellites from staged batches.

    Tables of one kind do not depend on each other, so their appends run as
    concurrent Spark jobs; each kind waits for the one before. Of the stored
    tables, only rows that may have a key of the batch take part.
    """
    def known(table, spec, key):
        return stored_matches(table, staged[spec.source], key)

    def hub(spec):
        src = staged[spec.source]
        path = vault_path(root, spec.table)
        table = store.read_or_empty(spark, path, V.hub_schema(spec, src.schema[spec.business_key].dataType))
        return lambda: store.append(V.hub_new_rows(known(table, spec, spec.hash_key), src, spec), path)

    def link(spec):
        path = vault_path(root, spec.table)
        table = store.read_or_empty(spark, path, V.link_schema(spec))
        return lambda: store.append(V.link_new_rows(known(table, spec, spec.hash_key), staged[spec.source], spec), path)

    def sat(spec):
        src = staged[spec.source]
        path = vault_path(root, spec.table)
        table = known(spark.read.parquet(path), spec, spec.key) if store.exists(spark, path) else None
        return lambda: store.append(V.sat_new_events(table, src, spec), path)

    _all([hub(s) for s in V.HUBS])
    _all([link(s) for s in V.LINKS])
    _all([sat(s) for s in V.SATELLITES])


def vault_run(spark: SparkSession, sources: dict[str, DataFrame], root: str, run_ts: dt.datetime) -> None:
    """One full run: stage under one run time, load the vault, then write the load log."""
    staged = stage_run(spark, sources, root, run_ts, log=False)
    load_vault(spark, staged, root)
    load_log_append(spark, root, [s.stage_table for s in S.SOURCES.values()], run_ts)


def vault_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A vault table as users see it; satellites with ``loadenddate`` derived."""
    spec = V.SPECS[table]
    df = spark.read.parquet(vault_path(root, table))
    if isinstance(spec, V.SatSpec):
        return V.satellite_history(df, spec)
    return df


def vault_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every vault table, as one DataFrame."""
    parts = [vault_table(spark, root, t).groupBy().count().select(F.lit(t).alias("table_name"),
                                                                     F.col("count").cast("bigint").alias("n_rows"))
             for t in V.VAULT_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reports ----------------------------------------------------------------

def _staged_history(spark: SparkSession, folder: str, source: str, runs=STANDARD_RUNS) -> DataFrame:
    return S.stage(read_table(spark, folder, source), S.SOURCES[source], runs)


def _stage_report(spark: SparkSession, folder: str, source: str) -> DataFrame:
    root = run_folder(spark, f"stage-{source}")
    spec = S.SOURCES[source]
    rows = S.stage(read_table(spark, folder, source), spec, [REPORT_RUN])
    store.replace(rows, stage_path(root, source))
    load_log_append(spark, root, [spec.stage_table], REPORT_RUN.run_ts)
    return spark.read.parquet(stage_path(root, source))


def stage_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the airport delta since the last load with its hub key."""
    return _stage_report(spark, folder, "airports_data")


def stage_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the flight delta with hub keys, link keys and change fingerprints."""
    return _stage_report(spark, folder, "flights")


def stage_aircrafts(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the full aircraft snapshot with its hub key."""
    return _stage_report(spark, folder, "aircrafts_data")


def stage_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the booking delta with its hub key."""
    return _stage_report(spark, folder, "bookings")


def stage_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the ticket delta with ticket and booking hub keys and their link key."""
    return _stage_report(spark, folder, "tickets")


def stage_ticket_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the ticket-flight delta with flight and ticket hub keys and their link key."""
    return _stage_report(spark, folder, "ticket_flights")


def incremental_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Flights changed or deleted since the mark, as current at the run time."""
    return S.incremental_extract(read_table(spark, folder, "flights"), ["flight_id"], REPORT_RUN.run_ts, REPORT_RUN.mark)


def hub_hash_key(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft rows keyed by the hash of their code."""
    src = read_table(spark, folder, "aircrafts_data").select("aircraft_code")
    return with_hub_key(src, "aircraft_code", "hubaircraftshashkey")


def link_hash_key(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket-flight rows keyed by the hash of (flight_id, ticket_no)."""
    src = read_table(spark, folder, "ticket_flights").select("flight_id", "ticket_no")
    return with_link_key(src, ["flight_id", "ticket_no"], "linkflightsticketshashkey")


def hash_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Flight rows with the fingerprint of number, route, status and aircraft."""
    src = read_table(spark, folder, "flights")
    attrs = ["flight_no", "departure_airport", "arrival_airport", "status", "aircraft_code"]
    return with_hash_diff(src, attrs, "flightshashdiff").select("flight_id", "last_update", "flightshashdiff")


def staged_history_tables(spark: SparkSession, folder: str, sources: list[str]) -> dict[str, DataFrame]:
    """Stage the standard schedule of each source once into a new folder and read it back.

    Reports that need several vault tables of one source reuse the written
    batch instead of recomputing it, and their plans start from a table.
    """
    root = run_folder(spark, "staged-history")

    def task(src):
        return lambda: store.replace(_staged_history(spark, folder, src), stage_path(root, src))
    _all([task(src) for src in sources])
    return {src: spark.read.parquet(stage_path(root, src)) for src in sources}


def _hub_report(spark: SparkSession, folder: str, table: str, staged: DataFrame | None = None) -> DataFrame:
    spec = V.SPECS[table]
    staged = staged if staged is not None else _staged_history(spark, folder, spec.source)
    return V.hub_new_rows(_empty_hub(spark, spec, staged), staged, spec)


def _link_report(spark: SparkSession, folder: str, table: str, staged: DataFrame | None = None) -> DataFrame:
    spec = V.SPECS[table]
    staged = staged if staged is not None else _staged_history(spark, folder, spec.source)
    return V.link_new_rows(spark.createDataFrame([], V.link_schema(spec)), staged, spec)


def _sat_report(spark: SparkSession, folder: str, table: str, staged: DataFrame | None = None) -> DataFrame:
    spec = V.SPECS[table]
    staged = staged if staged is not None else _staged_history(spark, folder, spec.source)
    return V.satellite_history(V.sat_new_events(None, staged, spec), spec)


def hub_aircrafts(spark, folder):
    """Hub of aircraft over the standard runs."""
    return _hub_report(spark, folder, "hubaircrafts")


def hub_airports(spark, folder):
    """Hub of airports over the standard runs."""
    return _hub_report(spark, folder, "hubairports")


def hub_bookings(spark, folder):
    """Hub of bookings over the standard runs."""
    return _hub_report(spark, folder, "hubbookings")


def hub_flights(spark, folder):
    """Hub of flights over the standard runs."""
    return _hub_report(spark, folder, "hubflights")


def hub_tickets(spark, folder):
    """Hub of tickets over the standard runs."""
    return _hub_report(spark, folder, "hubtickets")


def link_flights_aircrafts(spark, folder):
    """Flight-aircraft link over the standard runs."""
    return _link_report(spark, folder, "linkflightsaircrafts")


def link_flights_airport(spark, folder):
    """Flight-departure-airport link over the standard runs."""
    return _link_report(spark, folder, "linkflightsairport")


def link_flights_tickets(spark, folder):
    """Flight-ticket link over the standard runs."""
    return _link_report(spark, folder, "linkflightstickets")


def link_tickets_bookings(spark, folder):
    """Ticket-booking link over the standard runs."""
    return _link_report(spark, folder, "linkticketsbookings")


def sat_flights(spark, folder):
    """History of a flight's number, route, status and aircraft."""
    return _sat_report(spark, folder, "satflights")


def sat_flights_departure_date(spark, folder):
    """History of a flight's scheduled and actual departure."""
    return _sat_report(spark, folder, "satflightsdeparturedate")


def sat_flights_arrival_date(spark, folder):
    """History of a flight's scheduled and actual arrival."""
    return _sat_report(spark, folder, "satflightsarrivaldate")


def sat_airports(spark, folder):
    """History of an airport's code, names, city and position."""
    return _sat_report(spark, folder, "satairports")


def sat_aircrafts(spark, folder):
    """History of an aircraft's code, model and range."""
    return _sat_report(spark, folder, "sataircrafts")


def sat_bookings(spark, folder):
    """History of a booking's date and total amount."""
    return _sat_report(spark, folder, "satbookings")


def sat_tickets(spark, folder):
    """History of a ticket's passenger and contact data."""
    return _sat_report(spark, folder, "sattickets")


def sat_flights_tickets(spark, folder):
    """History of the fare class and amount of a ticket on a flight."""
    return _sat_report(spark, folder, "satflightstickets")


def sat_flights_airport(spark, folder):
    """Validity periods of the flight-to-airport link."""
    return _sat_report(spark, folder, "satflightsairport")


def sat_flights_aircrafts(spark, folder):
    """Validity periods of the flight-to-aircraft link."""
    return _sat_report(spark, folder, "satflightsaircrafts")


def sat_tickets_bookings(spark, folder):
    """Validity periods of the ticket-to-booking link."""
    return _sat_report(spark, folder, "satticketsbookings")


def load_log_append_report(spark: SparkSession, folder: str) -> DataFrame:
    """The load log after staging the seven standard runs into an empty log."""
    root = run_folder(spark, "load-log")
    sources = read_sources(spark, folder)
    for run in STANDARD_RUNS:
        stage_run(spark, sources, root, run.run_ts)
    return read_log(spark, root)


def load_log_latest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Marks per staging table (plus an unknown one) after the first three standard runs."""
    root = run_folder(spark, "load-log")
    sources = read_sources(spark, folder)
    for run in STANDARD_RUNS[:3]:
        stage_run(spark, sources, root, run.run_ts)
    names = [s.stage_table for s in S.SOURCES.values()] + ["stg.unknown"]
    return load_log_latest(read_log(spark, root), names)


def vault_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the seven standard vault runs into an empty vault; rows per vault table."""
    root = run_folder(spark, "vault")
    sources = read_sources(spark, folder)
    for run in STANDARD_RUNS:
        vault_run(spark, sources, root, run.run_ts)
    return vault_counts(spark, root)


def vault_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per flight and standard run time, the valid version of each of the three flight satellites."""
    flights = staged_history_tables(spark, folder, ["flights"])["flights"]
    sats = ["satflights", "satflightsdeparturedate", "satflightsarrivaldate"]
    histories = {name: _sat_report(spark, folder, name, flights) for name in sats}
    return V.point_in_time(_hub_report(spark, folder, "hubflights", flights), "hubflightshashkey", histories,
                           [r.run_ts for r in STANDARD_RUNS])


def satellite_changes_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Versions opened and ended per satellite and standard run."""
    runs = spark.createDataFrame([(r.run_ts,) for r in STANDARD_RUNS], "run_ts timestamp_ntz")
    staged = staged_history_tables(spark, folder, sorted({spec.source for spec in V.SATELLITES}))
    parts = [V.changes_by_run(_sat_report(spark, folder, spec.table, staged[spec.source]), spec.table, runs)
             for spec in V.SATELLITES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def store_route_mart(spark: SparkSession, log: Callable[[str], DataFrame], database: str, root: str) -> str:
    """Build the route performance mart, replace its named table and refresh its statistics; returns the name.

    ``log(table)`` reads a vault table as it is stored; for a loaded vault that
    is ``stored_table`` of its folder.
    """
    def current(table):
        return V.current_versions(log(table), V.SPECS[table])

    mart = vault_reports.route_performance(current("satflights"), current("satflightsdeparturedate"),
                                           log("linkflightstickets").select("linkflightsticketshashkey", "hubflightshashkey"),
                                           current("satflightstickets"))
    table = f"{database}.route_performance"
    mart.write.format("parquet").mode("overwrite").option("path", f"{root}/route_performance").saveAsTable(table)
    partitions.analyze(spark, table)
    return table


def stored_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A vault table as it is stored: satellites as their event log."""
    return spark.read.parquet(vault_path(root, table))


def _replayed(spark: SparkSession, folder: str, tables: list[str]) -> Callable[[str], DataFrame]:
    """Vault tables as the standard runs store them, from one staging pass of their sources."""
    staged = staged_history_tables(spark, folder, sorted({V.SPECS[t].source for t in tables}))

    def log(table):
        spec = V.SPECS[table]
        if isinstance(spec, V.SatSpec):
            return V.sat_new_events(None, staged[spec.source], spec)
        report = _hub_report if isinstance(spec, V.HubSpec) else _link_report
        return report(spark, folder, table, staged[spec.source])
    return log


def route_performance_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Airline mart per month and route over the vault of the standard runs, stored as a table and read back."""
    root = run_folder(spark, "route-mart")
    log = _replayed(spark, folder, ["satflights", "satflightsdeparturedate", "linkflightstickets", "satflightstickets"])
    return spark.table(store_route_mart(spark, log, open_warehouse(spark, root), root))


def vault_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Findings per table and key rule over all tables of the vault of the standard runs."""
    log = _replayed(spark, folder, V.VAULT_TABLES)
    tables = {t: V.satellite_history(log(t), V.SPECS[t]) if isinstance(V.SPECS[t], V.SatSpec) else log(t)
              for t in V.VAULT_TABLES}
    path = f"{run_folder(spark, 'vault-keys')}/keys"
    store.replace(vault_reports.key_rows(tables), path)
    return vault_reports.integrity_report(spark.read.parquet(path))
