"""The airline staging and vault reports stated in SQL (DuckDB dialect).

Each statement recomputes its report from the raw change logs: the state of
every key current at each run (a VALUES list of run times and marks), the
delta filter, the hash keys, and for hubs, links and satellites the first
staging run or the sequence of versions. The tests compare the Spark jobs
with these statements.
"""

from __future__ import annotations

from granary.operators import staging as S
from granary.operators import vault as V

# Column types of the six sources, as far as hashing depends on them.
TS_COLUMNS = {"scheduled_departure", "scheduled_arrival", "actual_departure", "actual_arrival", "book_date"}
POINT_COLUMNS = {"coordinates"}
COLUMNS = {
    "airports_data": ["airport_id", "airport_code", "airport_name", "city", "coordinates", "timezone"],
    "flights": ["flight_id", "airport_id", "flight_no", "scheduled_departure", "scheduled_arrival",
                "departure_airport", "arrival_airport", "status", "aircraft_code", "actual_departure",
                "actual_arrival"],
    "aircrafts_data": ["aircraft_code", "model", "range"],
    "bookings": ["book_ref", "book_date", "total_amount"],
    "tickets": ["ticket_no", "book_ref", "passenger_id", "passenger_name", "contact_data"],
    "ticket_flights": ["ticket_no", "flight_id", "fare_conditions", "amount"],
}


def _text(c: str) -> str:
    if c in TS_COLUMNS:
        u = f"(epoch_us({c}) % 1000000)"
        frac = f"CASE WHEN {u} = 0 THEN '' ELSE '.' || rtrim(lpad(CAST({u} AS VARCHAR), 6, '0'), '0') END"
        return f"(strftime(timezone('UTC', {c}), '%Y-%m-%d %H:%M:%S') || {frac} || '+00')"
    if c in POINT_COLUMNS:
        def num(f):
            return f"regexp_replace(CAST({c}.{f} AS VARCHAR), '\\.0$', '')"
        return f"('(' || {num('x')} || ',' || {num('y')} || ')')"
    return f"CAST({c} AS VARCHAR)"


def _h(parts) -> str:
    joined = " || ';' || ".join(f"trim(coalesce({_text(p)}, ''))" for p in parts)
    return f"upper(md5(upper({joined})))"


def _runs(runs) -> str:
    rows = ", ".join(f"(TIMESTAMP '{r.run_ts:%Y-%m-%d %H:%M:%S}', TIMESTAMP '{r.mark:%Y-%m-%d %H:%M:%S}')" for r in runs)
    return f"(VALUES {rows}) AS r(run_ts, mark)"


def staged_sql(source: str, runs) -> str:
    """Staged rows of a source for the runs, with hashes and loaddate."""
    spec = S.SOURCES[source]
    cols = COLUMNS[source]
    keys = ", ".join(spec.keys)
    rest = [c for c in cols if c not in spec.keys]
    order = ", ".join(["last_update DESC", "(deleted IS NOT NULL) DESC"] + [f"{c} DESC" for c in rest])
    filt = "" if spec.full_snapshot else "WHERE last_update >= mark OR deleted >= mark"
    hashes = ", ".join(f"{_h(parts)} AS {name}" for name, parts in spec.hashes)
    return f"""
(SELECT {', '.join(cols)}, last_update, deleted, {hashes}, run_ts AS loaddate, 'flight_plan' AS recordsource
 FROM (SELECT *, row_number() OVER (PARTITION BY {keys}, run_ts ORDER BY {order}) AS rn
       FROM (SELECT DISTINCT s.*, r.run_ts, r.mark FROM {source} s JOIN {_runs(runs)}
             ON greatest(s.last_update, coalesce(s.deleted, s.last_update)) <= r.run_ts))
 WHERE rn = 1 {('AND (' + filt[6:] + ')') if filt else ''})"""


def stage_sql(source: str) -> str:
    from granary.plans.vault import REPORT_RUN
    return f"SELECT * FROM {staged_sql(source, [REPORT_RUN])}"


def incremental_extract_sql() -> str:
    from granary.plans.vault import REPORT_RUN
    cols = COLUMNS["flights"] + ["last_update", "deleted"]
    return f"SELECT {', '.join(cols)} FROM {staged_sql('flights', [REPORT_RUN])}"


def hub_sql(table: str) -> str:
    from granary.plans.vault import STANDARD_RUNS
    spec = V.SPECS[table]
    st = staged_sql(spec.source, STANDARD_RUNS)
    return f"""
WITH st AS (SELECT * FROM {st}),
     f AS (SELECT {spec.hash_key}, min(loaddate) AS loaddate FROM st GROUP BY 1),
     k AS (SELECT st.{spec.hash_key}, st.{spec.business_key} AS bk,
                  row_number() OVER (PARTITION BY st.{spec.hash_key} ORDER BY CAST(st.{spec.business_key} AS VARCHAR)) AS rn,
                  f.loaddate
           FROM st JOIN f ON st.{spec.hash_key} = f.{spec.hash_key} AND st.loaddate = f.loaddate)
SELECT {spec.hash_key}, bk AS {spec.key_name}, loaddate, 'flight_plan' AS recordsource FROM k WHERE rn = 1
"""


def link_sql(table: str) -> str:
    from granary.plans.vault import STANDARD_RUNS
    spec = V.SPECS[table]
    st = staged_sql(spec.source, STANDARD_RUNS)
    hubs = ", ".join(spec.hub_keys)
    return f"""
WITH st AS (SELECT * FROM {st}),
     r AS (SELECT {spec.hash_key}, {hubs}, loaddate,
                  row_number() OVER (PARTITION BY {spec.hash_key} ORDER BY loaddate, {hubs}) AS rn FROM st)
SELECT {spec.hash_key}, {hubs}, loaddate, 'flight_plan' AS recordsource FROM r WHERE rn = 1
"""


def sat_sql(table: str) -> str:
    from granary.plans.vault import STANDARD_RUNS
    spec = V.SPECS[table]
    st = staged_sql(spec.source, STANDARD_RUNS)
    tracked = spec.link if spec.effectivity else _h(spec.payload)
    payload = list(spec.payload)
    pick = f"CAST({spec.pick} AS VARCHAR)"
    order = ", ".join([pick, "hashdiff", "is_deleted"] + payload)
    pay_sel = "".join(f", {p}" for p in payload)
    out = (f"{spec.link}, loaddate, loadenddate, recordsource" if spec.effectivity else
           f"{spec.key}, loaddate, loadenddate, recordsource, hashdiff{pay_sel}")
    return f"""
WITH st AS (SELECT *, {tracked} AS hashdiff, deleted IS NOT NULL AS is_deleted FROM {st}),
     one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {spec.key}, loaddate ORDER BY {order}) AS rn
                            FROM st) WHERE rn = 1),
     seq AS (SELECT *, lag(NOT is_deleted) OVER (PARTITION BY {spec.key} ORDER BY loaddate) AS prev_open,
                       lag(hashdiff) OVER (PARTITION BY {spec.key} ORDER BY loaddate) AS prev_hash FROM one),
     ev AS (SELECT * FROM seq
            WHERE (NOT is_deleted AND (NOT coalesce(prev_open, false) OR prev_hash IS DISTINCT FROM hashdiff))
               OR (is_deleted AND coalesce(prev_open, false))),
     h AS (SELECT *, lead(loaddate) OVER (PARTITION BY {spec.key} ORDER BY loaddate) AS loadenddate,
                  'flight_plan' AS recordsource FROM ev)
SELECT {out} FROM h WHERE NOT is_deleted
"""


HUB_HASH_KEY_SQL = f"SELECT aircraft_code, {_h(['aircraft_code'])} AS hubaircraftshashkey FROM aircrafts_data"
LINK_HASH_KEY_SQL = (f"SELECT flight_id, ticket_no, {_h(['flight_id', 'ticket_no'])} AS linkflightsticketshashkey "
                     f"FROM ticket_flights")
HASH_DIFF_SQL = (f"SELECT flight_id, last_update, "
                 f"{_h(['flight_no', 'departure_airport', 'arrival_airport', 'status', 'aircraft_code'])} "
                 f"AS flightshashdiff FROM flights")

STAGE_AIRPORTS_SQL = stage_sql("airports_data")
STAGE_FLIGHTS_SQL = stage_sql("flights")
STAGE_AIRCRAFTS_SQL = stage_sql("aircrafts_data")
STAGE_BOOKINGS_SQL = stage_sql("bookings")
STAGE_TICKETS_SQL = stage_sql("tickets")
STAGE_TICKET_FLIGHTS_SQL = stage_sql("ticket_flights")
INCREMENTAL_EXTRACT_SQL = incremental_extract_sql()
HUB_AIRCRAFTS_SQL = hub_sql("hubaircrafts")
HUB_AIRPORTS_SQL = hub_sql("hubairports")
HUB_BOOKINGS_SQL = hub_sql("hubbookings")
HUB_FLIGHTS_SQL = hub_sql("hubflights")
HUB_TICKETS_SQL = hub_sql("hubtickets")
LINK_FLIGHTS_AIRCRAFTS_SQL = link_sql("linkflightsaircrafts")
LINK_FLIGHTS_AIRPORT_SQL = link_sql("linkflightsairport")
LINK_FLIGHTS_TICKETS_SQL = link_sql("linkflightstickets")
LINK_TICKETS_BOOKINGS_SQL = link_sql("linkticketsbookings")
SAT_FLIGHTS_SQL = sat_sql("satflights")
SAT_FLIGHTS_DEPARTURE_DATE_SQL = sat_sql("satflightsdeparturedate")
SAT_FLIGHTS_ARRIVAL_DATE_SQL = sat_sql("satflightsarrivaldate")
SAT_AIRPORTS_SQL = sat_sql("satairports")
SAT_AIRCRAFTS_SQL = sat_sql("sataircrafts")
SAT_BOOKINGS_SQL = sat_sql("satbookings")
SAT_TICKETS_SQL = sat_sql("sattickets")
SAT_FLIGHTS_TICKETS_SQL = sat_sql("satflightstickets")
SAT_FLIGHTS_AIRPORT_SQL = sat_sql("satflightsairport")
SAT_FLIGHTS_AIRCRAFTS_SQL = sat_sql("satflightsaircrafts")
SAT_TICKETS_BOOKINGS_SQL = sat_sql("satticketsbookings")


def _log_rows(runs) -> str:
    tables = ", ".join(f"('{s.stage_table}')" for s in S.SOURCES.values())
    times = ", ".join(f"(TIMESTAMP '{r.run_ts:%Y-%m-%d %H:%M:%S}')" for r in runs)
    return f"SELECT t.table_name, r.update_dt FROM (VALUES {tables}) t(table_name), (VALUES {times}) r(update_dt)"


def _log_sql():
    from granary.plans.vault import STANDARD_RUNS
    return _log_rows(STANDARD_RUNS)


def _latest_sql():
    from granary.plans.vault import STANDARD_RUNS
    names = ", ".join(f"('{s.stage_table}')" for s in S.SOURCES.values()) + ", ('stg.unknown')"
    return (f"SELECT n.table_name, coalesce(max(l.update_dt), TIMESTAMP '2000-01-01 00:00:00') AS mark "
            f"FROM (VALUES {names}) n(table_name) LEFT JOIN ({_log_rows(STANDARD_RUNS[:3])}) l "
            f"ON l.table_name = n.table_name GROUP BY n.table_name")


def _vault_counts_sql() -> str:
    parts = []
    for spec in V.HUBS:
        parts.append((spec.table, hub_sql(spec.table)))
    for spec in V.LINKS:
        parts.append((spec.table, link_sql(spec.table)))
    for spec in V.SATELLITES:
        parts.append((spec.table, sat_sql(spec.table)))
    return "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM ({q})" for t, q in parts)


LOAD_LOG_APPEND_SQL = _log_sql()
LOAD_LOG_LATEST_SQL = _latest_sql()
VAULT_FULL_LOAD_SQL = _vault_counts_sql()


def _point_in_time_sql() -> str:
    from granary.plans.vault import STANDARD_RUNS
    snaps = ", ".join(f"(TIMESTAMP '{r.run_ts:%Y-%m-%d %H:%M:%S}')" for r in STANDARD_RUNS)
    sats = ["satflights", "satflightsdeparturedate", "satflightsarrivaldate"]
    joins = "".join(
        f" LEFT JOIN ({sat_sql(s)}) {s} ON {s}.hubflightshashkey = b.hubflightshashkey "
        f"AND {s}.loaddate <= b.snapshot_ts AND ({s}.loadenddate IS NULL OR b.snapshot_ts < {s}.loadenddate)"
        for s in sats)
    cols = ", ".join(f"{s}.loaddate AS {s}_loaddate" for s in sats)
    return (f"SELECT b.hubflightshashkey, b.snapshot_ts, {cols} FROM "
            f"(SELECT h.hubflightshashkey, t.snapshot_ts FROM ({hub_sql('hubflights')}) h "
            f"JOIN (VALUES {snaps}) t(snapshot_ts) ON t.snapshot_ts >= h.loaddate) b{joins}")


def _changes_by_run_sql() -> str:
    from granary.plans.vault import STANDARD_RUNS
    snaps = ", ".join(f"(TIMESTAMP '{r.run_ts:%Y-%m-%d %H:%M:%S}')" for r in STANDARD_RUNS)
    parts = []
    for spec in V.SATELLITES:
        h = sat_sql(spec.table)
        parts.append(
            f"SELECT '{spec.table}' AS table_name, r.run_ts, "
            f"(SELECT count(*) FROM ({h}) x WHERE x.loaddate = r.run_ts) AS opened, "
            f"(SELECT count(*) FROM ({h}) x WHERE x.loadenddate = r.run_ts) AS ended "
            f"FROM (VALUES {snaps}) r(run_ts)")
    return "\nUNION ALL\n".join(parts)


VAULT_POINT_IN_TIME_SQL = _point_in_time_sql()
SATELLITE_CHANGES_BY_RUN_SQL = _changes_by_run_sql()


def _current(table: str) -> str:
    return f"(SELECT * FROM ({sat_sql(table)}) WHERE loadenddate IS NULL)"


ROUTE_PERFORMANCE_MART_SQL = f"""
WITH t AS (SELECT l.hubflightshashkey, count(*) AS tickets, sum(amount) AS revenue
           FROM {_current('satflightstickets')} f JOIN ({link_sql('linkflightstickets')}) l USING (linkflightsticketshashkey)
           GROUP BY 1)
SELECT CAST(date_trunc('month', timezone('UTC', scheduled_departure)) AS DATE) AS month,
       upper(trim(departure_airport)) AS departure_airport, upper(trim(arrival_airport)) AS arrival_airport,
       count(*) AS flights, count(*) FILTER (upper(trim(status)) = 'CANCELLED') AS cancelled,
       avg(epoch_us(actual_departure) - epoch_us(scheduled_departure)) / 60000000 AS avg_delay_min,
       CAST(coalesce(sum(tickets), 0) AS BIGINT) AS tickets, CAST(coalesce(sum(revenue), 0) AS DECIMAL(20,2)) AS revenue
FROM {_current('satflights')} s JOIN {_current('satflightsdeparturedate')} d USING (hubflightshashkey)
LEFT JOIN t USING (hubflightshashkey) GROUP BY 1, 2, 3
"""


def _integrity_sql() -> str:
    sql = {**{s.table: hub_sql(s.table) for s in V.HUBS}, **{s.table: link_sql(s.table) for s in V.LINKS},
           **{s.table: sat_sql(s.table) for s in V.SATELLITES}}
    owner = {s.hash_key: s.table for s in [*V.HUBS, *V.LINKS]}
    ctes = ", ".join(f"{name} AS MATERIALIZED ({query})" for name, query in sql.items())
    rules = []
    for name, spec in V.SPECS.items():
        satellite = isinstance(spec, V.SatSpec)
        own = (spec.link or spec.key) if satellite else spec.hash_key
        key = f"{own}, loaddate" if satellite else own
        rules.append(f"SELECT '{name}' AS table_name, 'primary_key' AS rule, CAST(coalesce(sum(n), 0) AS BIGINT) AS findings "
                     f"FROM (SELECT {key}, count(*) AS n FROM {name} GROUP BY ALL) WHERE n > 1 OR {own} IS NULL")
        parents = [own] if satellite else list(getattr(spec, "hub_keys", ()))
        rules += [f"SELECT '{name}', '{owner[k]}', count(*) FROM {name} c "
                  f"WHERE NOT EXISTS (SELECT 1 FROM {owner[k]} p WHERE p.{k} = c.{k})" for k in parents]
    return f"WITH {ctes} " + " UNION ALL ".join(rules)


VAULT_INTEGRITY_REPORT_SQL = _integrity_sql()
