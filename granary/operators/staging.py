"""Incremental staging of change-log sources for the Data Vault.

A source table is a change log: one row per captured state of a source row,
with ``last_update`` (when the state was written) and ``deleted`` (set on the
state that deletes the row, which keeps the old ``last_update``).

A *run* at time ``R`` with high-water mark ``M`` sees, per key, the state
current at ``R`` — the greatest ``last_update <= R`` among states whose
``deleted`` is NULL or ``<= R``, a deleting state winning ties — and stages it
when ``last_update >= M`` or ``deleted >= M``. Staged rows get their hash keys,
``loaddate = R`` and the record source.

Several runs can be staged in one pass (``runs`` is a list of (R, M)): each
state counts once, for the first run that sees it. A max-aggregate that combines
map-side keeps one state per key and such run, so a key with very many states
never gathers in one task; a running maximum then gives the state current at
every run.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.functions.dates import ntz_literal
from granary.functions.hashing import hash_columns
from granary.functions.joins import rows_with_keys

RECORD_SOURCE = "flight_plan"
INITIAL_MARK = dt.datetime(2000, 1, 1)
STAGE_SCHEMA = "stg"


@dataclasses.dataclass(frozen=True)
class Run:
    """One load run: its time and the high-water mark it extracts from."""
    run_ts: dt.datetime
    mark: dt.datetime


@dataclasses.dataclass(frozen=True)
class SourceSpec:
    """How one source table is staged."""
    name: str
    keys: tuple[str, ...]
    hashes: tuple[tuple[str, tuple[str, ...]], ...]
    full_snapshot: bool = False

    @property
    def stage_table(self) -> str:
        return f"{STAGE_SCHEMA}.{self.name}"


# The six airline sources: key columns and the hash columns staging adds, in order.
SOURCES: dict[str, SourceSpec] = {
    "airports_data": SourceSpec("airports_data", ("airport_id",), (
        ("hubairportshashkey", ("airport_id",)),)),
    "flights": SourceSpec("flights", ("flight_id",), (
        ("hubflightshashkey", ("flight_id",)),
        ("hubairportshashkey", ("airport_id",)),
        ("hubaircraftshashkey", ("aircraft_code",)),
        ("linkflightsairportshashkey", ("flight_id", "airport_id")),
        ("linkflightsaircraftshashkey", ("flight_id", "aircraft_code")),
        ("flightshashdiff", ("flight_no", "departure_airport", "arrival_airport", "status", "aircraft_code")),
        ("flightsdeparthashdiff", ("scheduled_departure", "actual_departure")),
        ("flightsarrivhashdiff", ("scheduled_arrival", "actual_arrival")))),
    "aircrafts_data": SourceSpec("aircrafts_data", ("aircraft_code",), (
        ("hubaircraftshashkey", ("aircraft_code",)),), full_snapshot=True),
    "bookings": SourceSpec("bookings", ("book_ref",), (
        ("hubbookingshashkey", ("book_ref",)),)),
    "tickets": SourceSpec("tickets", ("ticket_no",), (
        ("hubticketshashkey", ("ticket_no",)),
        ("hubbookingshashkey", ("book_ref",)),
        ("linkticketsbookingshashkey", ("ticket_no", "book_ref")))),
    "ticket_flights": SourceSpec("ticket_flights", ("ticket_no", "flight_id"), (
        ("hubflightshashkey", ("flight_id",)),
        ("hubticketshashkey", ("ticket_no",)),
        ("linkflightsticketshashkey", ("flight_id", "ticket_no")))),
}


def monthly_runs(first: dt.datetime, count: int, initial_mark: dt.datetime = INITIAL_MARK) -> list[Run]:
    """``count`` runs at 00:00 on the first of consecutive months; each extracts
    from the previous run's time, the first from ``initial_mark``."""
    runs, mark, ts = [], initial_mark, first
    for _ in range(count):
        runs.append(Run(ts, mark))
        mark = ts
        ts = dt.datetime(ts.year + ts.month // 12, ts.month % 12 + 1, 1)
    return runs


def _runs_array(runs: list[Run]) -> Column:
    return F.array(*[F.struct(ntz_literal(r.run_ts).alias("run_ts"),
                              ntz_literal(r.mark).alias("mark")) for r in runs])


def visible_from(states: DataFrame) -> Column:
    """Earliest run time at which a state is visible."""
    lu = F.col("last_update")
    return F.greatest(lu, F.coalesce(F.col("deleted"), lu))


def current_states(states: DataFrame, keys: list[str], runs: list[Run]) -> DataFrame:
    """Per key and run, the state current at the run time, with ``run_ts`` and ``mark``.

    Identical states collapse; among states with the same ``last_update`` a
    deleting one wins; remaining ties are broken by the other columns so the
    result is deterministic.
    """
    cols = states.columns
    rest = [c for c in cols if c not in keys and c not in ("last_update", "deleted")]
    best = F.max(F.struct(F.col("last_update").alias("_lu"), F.col("deleted").isNotNull().alias("_del"),
                          *[F.col(c) for c in rest], F.col("last_update"), F.col("deleted"))).alias("_s")
    times = F.array(*[ntz_literal(r.run_ts) for r in runs])
    since = F.array_min(F.filter(times, lambda t: t >= visible_from(states)))
    current = states.withColumn("_since", since).where("_since IS NOT NULL").groupBy(*keys, "_since").agg(best)
    following = F.lit(None).cast("timestamp_ntz")
    if len(runs) > 1:
        w = Window.partitionBy(*keys).orderBy("_since")
        current = current.select(*keys, "_since", F.max("_s").over(w).alias("_s"), F.lead("_since").over(w).alias("_next"))
        following = F.col("_next")
    covered = F.filter(_runs_array(runs), lambda r: (r["run_ts"] >= F.col("_since"))
                       & (following.isNull() | (r["run_ts"] < following)))
    return current.withColumn("_run", F.explode(covered)).select(
        *[F.col(k) for k in keys], *[F.col("_s." + c).alias(c) for c in rest],
        F.col("_s.last_update").alias("last_update"), F.col("_s.deleted").alias("deleted"),
        F.col("_run.run_ts").alias("run_ts"), F.col("_run.mark").alias("mark")).select(*cols, "run_ts", "mark")


def changed_since_mark(current: DataFrame) -> DataFrame:
    """Keep states changed or deleted at or after their run's mark (bound inclusive)."""
    return current.filter((F.col("last_update") >= F.col("mark")) | (F.col("deleted") >= F.col("mark")))


def incremental_extract(states: DataFrame, keys: list[str], run_ts: dt.datetime, mark: dt.datetime) -> DataFrame:
    """Changed-or-deleted source rows current at ``run_ts`` since ``mark``, source columns only.

    Only the history of keys changed since the mark is aggregated.
    """
    cols = states.columns
    visible = states.filter(F.col("last_update") <= ntz_literal(run_ts))
    visible = visible.join(delta_keys(visible, keys, mark).distinct(), keys, "left_semi")
    return changed_since_mark(current_states(visible, keys, [Run(run_ts, mark)])).select(*cols)


def delta_keys(states: DataFrame, keys: list[str], mark: dt.datetime) -> DataFrame:
    """Keys with a state changed or deleted at or after ``mark``, once per such state.

    Only these keys can be staged by a run with that mark or a later one: the
    state current at such a run passes the mark itself. The filter is a plain
    predicate on the source columns, so it reaches the source.
    """
    m = ntz_literal(mark)
    return states.filter((F.col("last_update") >= m) | (F.col("deleted") >= m)).select(*keys)


def stage(states: DataFrame, spec: SourceSpec, runs: list[Run]) -> DataFrame:
    """Staged rows of one source for the given runs: delta (or full snapshot), hash keys,
    ``loaddate`` and ``recordsource``."""
    cols = states.columns
    latest_run = max(r.run_ts for r in runs)
    visible = states.filter(F.col("last_update") <= ntz_literal(latest_run))
    earliest_mark = min(r.mark for r in runs)
    # From the initial mark almost every key has a change, so the restriction would cost a pass and save
    # nothing; incremental runs use it.
    if not spec.full_snapshot and earliest_mark > INITIAL_MARK:
        visible = rows_with_keys(visible, delta_keys(visible, list(spec.keys), earliest_mark), list(spec.keys))
    current = current_states(visible, list(spec.keys), runs)
    if not spec.full_snapshot:
        current = changed_since_mark(current)
    staged = current
    for name, parts in spec.hashes:
        staged = staged.withColumn(name, hash_columns(current, list(parts)))
    return staged.select(*cols, *[n for n, _ in spec.hashes], F.col("run_ts").alias("loaddate"),
                         F.lit(RECORD_SOURCE).alias("recordsource"))
