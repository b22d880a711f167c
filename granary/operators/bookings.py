"""Checks of bookings against their tickets, over the change logs of the airline source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_states(log: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys`` and ``value`` of the latest state per key, without deleted keys.

    Among states of one time a deletion wins, then the largest value.
    """
    state = F.struct("last_update", F.col("deleted").isNotNull().alias("gone"), value)
    return log.groupBy(*keys).agg(F.max(state).alias("state")).where("NOT state.gone").select(*keys, f"state.{value}")


def booking_amount_audit(bookings: DataFrame, tickets: DataFrame, ticket_flights: DataFrame) -> DataFrame:
    """Bookings whose total differs from the fares of their tickets, and tickets whose booking is missing.

    ``total_amount`` is NULL for a missing booking; ``fares_amount`` is 0 without
    fares. Fares are spread by ticket once and summed there before tickets and
    bookings meet.
    """
    fares = (current_states(ticket_flights.repartition("ticket_no"), ["ticket_no", "flight_id"], "amount")
             .groupBy("ticket_no").agg(F.sum("amount").alias("fares"), F.count(F.lit(1)).alias("flights")))
    sold = (current_states(tickets, ["ticket_no"], "book_ref").join(fares, "ticket_no", "left").groupBy("book_ref")
            .agg(F.sum("fares").alias("fares"), F.count(F.lit(1)).alias("tickets"), F.sum("flights").alias("flights")))
    total = F.coalesce("fares", F.lit(0)).cast("decimal(20,2)")
    return (current_states(bookings, ["book_ref"], "total_amount").join(sold, "book_ref", "full")
            .select("book_ref", "total_amount", total.alias("fares_amount"),
                    *(F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("tickets", "flights")))
            .where("total_amount IS NULL OR total_amount != fares_amount"))
