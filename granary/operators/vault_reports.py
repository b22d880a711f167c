"""Reading the Data Vault back: the route performance mart and integrity checks."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.operators import vault as V

# Which table each hub or link hash key identifies.
OWNER = {spec.hash_key: spec.table for spec in [*V.HUBS, *V.LINKS]}
REFERENCES = "array<struct<parent:string,parent_key:binary>>"


def route_performance(flights: DataFrame, departures: DataFrame, tickets: DataFrame, fares: DataFrame) -> DataFrame:
    """Flights, cancellations, delay, tickets and revenue per month, departure and arrival airport.

    ``flights``, ``departures`` and ``fares`` hold the current versions of
    ``satflights``, ``satflightsdeparturedate`` and ``satflightstickets``, one
    per key; ``tickets`` is the link ``linkflightstickets``. Fares are summed per
    flight before they meet the flights. The delay is the mean of actual minus
    scheduled departure in minutes over departed flights, NULL if none departed.
    Tickets of cancelled flights count. A fare without its link, or of a flight
    without a current version, belongs to no route.
    """
    sold = (fares.join(tickets, "linkflightsticketshashkey").groupBy("hubflightshashkey")
            .agg(F.count(F.lit(1)).alias("sold"), F.sum("amount").alias("paid")))
    delay = (F.unix_micros("actual_departure") - F.unix_micros("scheduled_departure")).cast("decimal(20,0)")
    per_flight = flights.join(departures, "hubflightshashkey").join(sold, "hubflightshashkey", "left").select(
        F.trunc("scheduled_departure", "month").alias("month"),
        F.upper(F.trim("departure_airport")).alias("departure_airport"),
        F.upper(F.trim("arrival_airport")).alias("arrival_airport"),
        (F.upper(F.trim("status")) == "CANCELLED").alias("is_cancelled"), delay.alias("delay"), "sold", "paid")
    # Delays are summed exactly, so the mean does not depend on the order of rows.
    minutes = F.sum("delay").cast("double") / F.count("delay") / 60e6
    return per_flight.groupBy("month", "departure_airport", "arrival_airport").agg(
        F.count(F.lit(1)).alias("flights"), F.count_if("is_cancelled").alias("cancelled"),
        F.when(F.count("delay") > 0, minutes).alias("avg_delay_min"),
        F.coalesce(F.sum("sold"), F.lit(0)).cast("bigint").alias("tickets"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(20,2)").alias("revenue"))


def _own_key(spec) -> str:
    if isinstance(spec, V.SatSpec):
        return spec.link or spec.key
    return spec.hash_key


def _parent_keys(spec) -> list[str]:
    """Hash keys of a table that must exist in another: a link's hubs, a satellite's hub or link."""
    if isinstance(spec, V.HubSpec):
        return []
    return list(spec.hub_keys) if isinstance(spec, V.LinkSpec) else [_own_key(spec)]


def integrity_rules() -> list[tuple[str, str]]:
    """``(table, rule)``: a primary key per table and a parent reference per hash key of links and satellites."""
    return [(name, rule) for name, spec in V.SPECS.items()
            for rule in ["primary_key", *(OWNER[key] for key in _parent_keys(spec))]]


def _as_bytes(key: str) -> Column:
    """A hash key as the 16 bytes that its text spells, or any other text as it is."""
    return F.when(F.col(key).rlike("^[0-9a-f]{32}$"), F.unhex(key)).otherwise(F.col(key).cast("binary"))


def key_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, key, parents)`` of every row of the vault tables, for ``integrity_report``.

    ``parents`` lists ``(parent, parent_key)``; a row that breaks its primary key also
    lists ``('primary_key', table_name)``. Only hubs and links keep their ``key``, since
    nothing refers to a satellite. Keys are stored as bytes, which takes half the room of
    their hexadecimal text.
    """
    parts = []
    for name, df in tables.items():
        spec = V.SPECS[name]
        versioned = isinstance(spec, V.SatSpec)
        # A satellite's key is its hash key with the load time. Its rows already lie together by that, so this moves few.
        primary = [_own_key(spec), *(["loaddate"] if versioned else [])]
        shared = F.count(F.lit(1)).over(Window.partitionBy(*primary)) > 1
        faulty = reduce(or_, (F.col(c).isNull() for c in primary), shared)
        parents = F.array(*(F.struct(F.lit(OWNER[key]).alias("parent"), _as_bytes(key).alias("parent_key"))
                            for key in _parent_keys(spec))).cast(REFERENCES)
        fault = F.array(F.struct(F.lit("primary_key").alias("parent"), F.lit(name).cast("binary").alias("parent_key")))
        parts.append(df.select(
            F.lit(name).alias("table_name"), (F.lit(None).cast("binary") if versioned else _as_bytes(_own_key(spec))).alias("key"),
            F.when(faulty, F.concat(parents, fault)).otherwise(parents).alias("parents")))
    return reduce(DataFrame.unionByName, parts)


def integrity_report(keys: DataFrame) -> DataFrame:
    """Offending rows per table and rule, zeros included; ``keys`` comes from ``key_rows``.

    ``primary_key`` counts rows whose key is incomplete or shared with another
    row. A rule named after a parent table counts rows whose hash key is not in
    that table, NULL included. All tables are checked together, in one pass and
    one grouping.
    """
    # A parent's own rows and all references to it meet once, by its name and key. References are counted by the place
    # of their table among the parent's children, own rows at place 0.
    children: dict[str, list[str]] = {}
    for name, rule in integrity_rules():
        if rule != "primary_key":
            children.setdefault(rule, []).append(name)
    by_parent = F.create_map(*(F.lit(x) for parent, names in children.items() for x in (parent, names)))
    broken = F.col("parent") == "primary_key"
    listed = F.when(broken, F.array(F.col("parent_key").cast("string"))).otherwise(by_parent[F.col("parent")])
    own = F.when(F.col("key").isNotNull(), F.array(F.struct(F.col("table_name").alias("parent"), F.col("key").alias("parent_key"))))
    entries = keys.select("table_name", F.inline(F.concat(F.coalesce(own, F.array().cast(REFERENCES)), "parents")))
    place = F.coalesce(F.array_position(listed, F.col("table_name")), F.lit(0)).cast("int").alias("place")
    counts = [F.count_if(F.col("place") == i).alias(f"n{i}") for i in range(max(map(len, children.values())) + 1)]
    found = (entries.select("parent", "parent_key", place).groupBy("parent", "parent_key").agg(*counts).where("n0 = 0")
             .select("parent", F.inline(F.arrays_zip(listed.alias("table_name"), F.array(
                 *(F.col(f"n{i}") for i in range(1, len(counts)))).alias("n"))))
             .where("n > 0").groupBy("table_name", F.col("parent").alias("rule")).agg(F.sum("n").alias("n")))

    rules = keys.sparkSession.createDataFrame(integrity_rules(), "table_name string, rule string")
    return rules.join(found, ["table_name", "rule"], "left").select(
        "table_name", "rule", F.coalesce("n", F.lit(0)).cast("bigint").alias("findings"))
