"""Data Vault loaders: hubs, links, descriptive and effectivity satellites.

Loaders take the table as it is and a batch of staged rows (which may cover
several runs, told apart by ``loaddate``) and return only the rows to append.
Nothing already stored is rewritten:

* a hub or link row is added once per hash, with the first run that staged it;
* a satellite is stored as an append-only event log: a *version* row when the
  payload's fingerprint changes (or the key reappears), a *tombstone* row when
  a deleted source row closes the open version. ``loadenddate`` is derived on
  read as the next event's ``loaddate`` (see ``satellite_history``).

Rows of the batch whose ``loaddate`` is not after the key's latest stored
event are ignored, so repeating a run adds nothing.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from granary.functions.dates import ntz_literal
from granary.functions.hashing import hash_columns
from granary.operators.staging import RECORD_SOURCE


@dataclasses.dataclass(frozen=True)
class HubSpec:
    table: str
    source: str
    hash_key: str
    business_key: str
    key_name: str


@dataclasses.dataclass(frozen=True)
class LinkSpec:
    table: str
    source: str
    hash_key: str
    hub_keys: tuple[str, ...]


@dataclasses.dataclass(frozen=True)
class SatSpec:
    """A satellite keyed by ``key``; ``payload`` empty means an effectivity
    satellite whose tracked value is the link hash ``link``."""
    table: str
    source: str
    key: str
    payload: tuple[str, ...] = ()
    link: str | None = None
    pick: str | None = None

    @property
    def effectivity(self) -> bool:
        return self.link is not None


HUBS = [
    HubSpec("hubflights", "flights", "hubflightshashkey", "flight_id", "flightsid"),
    HubSpec("hubairports", "airports_data", "hubairportshashkey", "airport_id", "airportid"),
    HubSpec("hubtickets", "tickets", "hubticketshashkey", "ticket_no", "ticket_noid"),
    HubSpec("hubaircrafts", "aircrafts_data", "hubaircraftshashkey", "aircraft_code", "aircraft_codeid"),
    HubSpec("hubbookings", "bookings", "hubbookingshashkey", "book_ref", "book_refid"),
]

LINKS = [
    LinkSpec("linkflightsairport", "flights", "linkflightsairportshashkey", ("hubflightshashkey", "hubairportshashkey")),
    LinkSpec("linkflightsaircrafts", "flights", "linkflightsaircraftshashkey", ("hubflightshashkey", "hubaircraftshashkey")),
    LinkSpec("linkflightstickets", "ticket_flights", "linkflightsticketshashkey", ("hubflightshashkey", "hubticketshashkey")),
    LinkSpec("linkticketsbookings", "tickets", "linkticketsbookingshashkey", ("hubticketshashkey", "hubbookingshashkey")),
]

SATELLITES = [
    SatSpec("satflights", "flights", "hubflightshashkey",
            ("flight_no", "departure_airport", "arrival_airport", "status", "aircraft_code"), pick="flight_id"),
    SatSpec("satflightsdeparturedate", "flights", "hubflightshashkey",
            ("scheduled_departure", "actual_departure"), pick="flight_id"),
    SatSpec("satflightsarrivaldate", "flights", "hubflightshashkey",
            ("scheduled_arrival", "actual_arrival"), pick="flight_id"),
    SatSpec("satflightsairport", "flights", "hubflightshashkey", link="linkflightsairportshashkey", pick="flight_id"),
    SatSpec("satairports", "airports_data", "hubairportshashkey",
            ("airport_code", "airport_name", "city", "coordinates"), pick="airport_id"),
    SatSpec("sattickets", "tickets", "hubticketshashkey",
            ("passenger_id", "passenger_name", "contact_data"), pick="ticket_no"),
    SatSpec("satticketsbookings", "tickets", "hubticketshashkey", link="linkticketsbookingshashkey", pick="ticket_no"),
    SatSpec("satbookings", "bookings", "hubbookingshashkey", ("book_date", "total_amount"), pick="book_ref"),
    SatSpec("sataircrafts", "aircrafts_data", "hubaircraftshashkey", ("aircraft_code", "model", "range"),
            pick="aircraft_code"),
    SatSpec("satflightsaircrafts", "flights", "hubflightshashkey", link="linkflightsaircraftshashkey", pick="flight_id"),
    SatSpec("satflightstickets", "ticket_flights", "linkflightsticketshashkey", ("fare_conditions", "amount"),
            pick="ticket_no"),
]

VAULT_TABLES = [h.table for h in HUBS] + [lk.table for lk in LINKS] + [s.table for s in SATELLITES]
SPECS = {s.table: s for s in [*HUBS, *LINKS, *SATELLITES]}


def hub_schema(spec: HubSpec, bk_type: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(spec.hash_key, T.StringType()), T.StructField(spec.key_name, bk_type),
                         T.StructField("loaddate", T.TimestampNTZType()), T.StructField("recordsource", T.StringType())])


def link_schema(spec: LinkSpec) -> T.StructType:
    return T.StructType([T.StructField(spec.hash_key, T.StringType()),
                         *[T.StructField(k, T.StringType()) for k in spec.hub_keys],
                         T.StructField("loaddate", T.TimestampNTZType()), T.StructField("recordsource", T.StringType())])


def sat_log_schema(spec: SatSpec, staged_schema: T.StructType) -> T.StructType:
    types = {f.name: f.dataType for f in staged_schema.fields}
    fields = [T.StructField(spec.key, T.StringType()), T.StructField("loaddate", T.TimestampNTZType()),
              T.StructField("recordsource", T.StringType()), T.StructField("hashdiff", T.StringType())]
    if spec.effectivity:
        fields.append(T.StructField(spec.link, T.StringType()))
    fields += [T.StructField(p, types[p]) for p in spec.payload]
    fields.append(T.StructField("tombstone", T.BooleanType()))
    return T.StructType(fields)


def hub_new_rows(hub: DataFrame, staged: DataFrame, spec: HubSpec) -> DataFrame:
    """Hashes not yet in the hub, each with its first ``loaddate`` and the smallest
    business key (code point order of its text) staged with it by that run."""
    first = staged.groupBy(spec.hash_key).agg(
        F.min(F.struct("loaddate", F.col(spec.business_key).cast("string").alias("_t"),
                       F.col(spec.business_key).alias("_bk"))).alias("_f"))
    new = first.join(hub.select(spec.hash_key).hint("merge"), spec.hash_key, "left_anti")
    return new.select(spec.hash_key, F.col("_f._bk").alias(spec.key_name), F.col("_f.loaddate").alias("loaddate"),
                      F.lit(RECORD_SOURCE).alias("recordsource"))


def link_new_rows(link: DataFrame, staged: DataFrame, spec: LinkSpec) -> DataFrame:
    """Link hashes not yet stored, with their hub hashes (mapped by name) and first ``loaddate``."""
    first = staged.groupBy(spec.hash_key).agg(
        F.min(F.struct("loaddate", *[F.col(k) for k in spec.hub_keys])).alias("_f"))
    new = first.join(link.select(spec.hash_key).hint("merge"), spec.hash_key, "left_anti")
    return new.select(spec.hash_key, *[F.col("_f." + k).alias(k) for k in spec.hub_keys],
                      F.col("_f.loaddate").alias("loaddate"), F.lit(RECORD_SOURCE).alias("recordsource"))


def _batch_per_run(staged: DataFrame, spec: SatSpec) -> DataFrame:
    """One staged row per (key, loaddate): the one with the smallest ``pick`` text."""
    tracked = F.col(spec.link) if spec.effectivity else hash_columns(staged, list(spec.payload))
    extra = [F.col(spec.link).alias(spec.link)] if spec.effectivity else []
    pick = F.col(spec.pick or spec.key).cast("string")
    chosen = F.min(F.struct(pick.alias("_p"), tracked.alias("hashdiff"),
                            F.col("deleted").isNotNull().alias("is_deleted"), *extra,
                            *[F.col(p) for p in spec.payload])).alias("_r")
    per_run = staged.groupBy(spec.key, "loaddate").agg(chosen)
    return per_run.select(spec.key, "loaddate", *[F.col("_r." + c).alias(c) for c in
                                                   ["hashdiff", "is_deleted", *([spec.link] if spec.effectivity else []),
                                                    *spec.payload]])


def sat_new_events(log: DataFrame | None, staged: DataFrame, spec: SatSpec) -> DataFrame:
    """Events to append to a satellite log for a staged batch.

    Per key, in ``loaddate`` order, a non-deleted row opens a version when the
    key has no open version or the open one has another fingerprint (for an
    effectivity satellite: another link); a deleted row writes a tombstone when
    a version is open. The log may hold other keys, which add nothing; ``log``
    None means nothing is stored yet.
    """
    # Without stored events to merge, rows dealt by key alone stay where they are, and sorted, until versions are found.
    # A key has few staged rows, so no task gets many of one.
    batch = _batch_per_run(staged.repartition(spec.key) if log is None else staged, spec)
    payload_cols = [*([spec.link] if spec.effectivity else []), *spec.payload]
    rows = batch.select(spec.key, "loaddate", "hashdiff", (~F.col("is_deleted")).alias("open"),
                        F.lit(False).alias("_prior"), "is_deleted", *payload_cols)
    w = Window.partitionBy(spec.key).orderBy("loaddate")
    if log is not None:
        prior = (log.groupBy(spec.key)
                 .agg(F.max(F.struct("loaddate", (~F.col("tombstone")).alias("open"), "hashdiff")).alias("_l"))
                 .select(spec.key, "_l.*", F.lit(True).alias("_prior"), F.lit(False).alias("is_deleted"),
                         *[F.lit(None).alias(c) for c in payload_cols]))
        last = F.max(F.when(F.col("_prior"), F.col("loaddate"))).over(
            w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        rows = (rows.unionByName(prior).withColumn("_last", last)
                .filter(F.col("_prior") | F.col("_last").isNull() | (F.col("loaddate") > F.col("_last"))).drop("_last"))
    prev_open = F.coalesce(F.lag("open").over(w), F.lit(False))
    prev_hash = F.lag("hashdiff").over(w)
    flagged = rows.select("*", prev_open.alias("_prev_open"), prev_hash.alias("_prev_hash")).filter(~F.col("_prior"))
    opens = ~F.col("is_deleted") & (~F.col("_prev_open") | ~F.col("_prev_hash").eqNullSafe(F.col("hashdiff")))
    closes = F.col("is_deleted") & F.col("_prev_open")
    events = flagged.filter(opens | closes)
    tomb = F.col("is_deleted")
    return events.select(
        spec.key, "loaddate", F.lit(RECORD_SOURCE).alias("recordsource"),
        F.when(~tomb, F.col("hashdiff")).alias("hashdiff"),
        *[F.when(~tomb, F.col(c)).alias(c) for c in payload_cols],
        tomb.alias("tombstone"))


def satellite_history(log: DataFrame, spec: SatSpec) -> DataFrame:
    """Versions (or periods) with ``loadenddate`` = the key's next event time, NULL while open."""
    w = Window.partitionBy(spec.key).orderBy("loaddate")
    ended = log.withColumn("loadenddate", F.lead("loaddate").over(w)).filter(~F.col("tombstone"))
    if spec.effectivity:
        return ended.select(spec.link, "loaddate", "loadenddate", "recordsource")
    return ended.select(spec.key, "loaddate", "loadenddate", "recordsource", "hashdiff", *spec.payload)


def current_versions(log: DataFrame, spec: SatSpec) -> DataFrame:
    """The open version (or period) of each key of a satellite log, without deriving its history."""
    columns = [c for c in log.columns if c != spec.key]
    last = log.groupBy(spec.key).agg(F.max_by(F.struct(*columns), "loaddate").alias("_l"))
    return last.select(spec.key, "_l.*").where("NOT tombstone").drop("tombstone")


def point_in_time(hub: DataFrame, key: str, histories: dict[str, DataFrame], snapshots: list) -> DataFrame:
    """Point-in-time table: per hub key and snapshot time, the ``loaddate`` of each
    satellite's version valid then (``loaddate <= t < loadenddate``), NULL if none.

    Snapshots are a short list of times; every key pairs only with the snapshots
    after its own first load, and every version only with the snapshots it
    covers, so the joins are equi-joins on (key, snapshot).
    """
    snaps = F.array(*[ntz_literal(s) for s in snapshots])
    out = hub.select(key, F.explode(F.filter(snaps, lambda s: s >= F.col("loaddate"))).alias("snapshot_ts"))
    for name, hist in histories.items():
        covers = F.filter(snaps, lambda s: (s >= F.col("loaddate"))
                          & (F.col("loadenddate").isNull() | (s < F.col("loadenddate"))))
        valid = hist.select(key, F.explode(covers).alias("snapshot_ts"), F.col("loaddate").alias(f"{name}_loaddate"))
        out = out.join(valid, [key, "snapshot_ts"], "left")
    return out


def changes_by_run(history: DataFrame, table: str, runs: DataFrame) -> DataFrame:
    """Versions opened and ended at each run of one satellite (``runs`` has ``run_ts``)."""
    opened = history.select(F.col("loaddate").alias("run_ts"), F.lit(1).alias("o"), F.lit(0).alias("e"))
    ended = history.filter(F.col("loadenddate").isNotNull()) \
        .select(F.col("loadenddate").alias("run_ts"), F.lit(0).alias("o"), F.lit(1).alias("e"))
    per_run = opened.unionByName(ended).groupBy("run_ts").agg(F.sum("o").alias("opened"), F.sum("e").alias("ended"))
    return runs.join(per_run, "run_ts", "left").select(
        F.lit(table).alias("table_name"), "run_ts", F.coalesce("opened", F.lit(0)).cast("bigint").alias("opened"),
        F.coalesce("ended", F.lit(0)).cast("bigint").alias("ended"))
