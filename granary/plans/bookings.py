"""Booking checks over a folder holding the airline's change logs, with the same result in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from granary.operators import bookings
from granary.sources.tables import read_table


def booking_amount_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings whose total differs from the fares of their tickets, and tickets left without a booking."""
    return bookings.booking_amount_audit(*(read_table(spark, folder, name) for name in ("bookings", "tickets", "ticket_flights")))


def _current_sql(table: str, keys: str, value: str) -> str:
    return (f"(SELECT {keys}, {value} FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY last_update DESC, "
            f"(deleted IS NOT NULL) DESC, {value} DESC) AS place FROM {table}) WHERE place = 1 AND deleted IS NULL)")


BOOKING_AMOUNT_AUDIT_SQL = f"""
WITH b AS {_current_sql('bookings', 'book_ref', 'total_amount')}, t AS {_current_sql('tickets', 'ticket_no', 'book_ref')},
     f AS {_current_sql('ticket_flights', 'ticket_no, flight_id', 'amount')},
     s AS (SELECT t.book_ref, count(DISTINCT t.ticket_no) AS tickets, count(f.flight_id) AS flights, coalesce(sum(f.amount), 0) AS fares
           FROM t LEFT JOIN f ON f.ticket_no = t.ticket_no GROUP BY 1)
SELECT coalesce(b.book_ref, s.book_ref) AS book_ref, b.total_amount, CAST(coalesce(s.fares, 0) AS DECIMAL(20,2)) AS fares_amount,
       coalesce(s.tickets, 0) AS tickets, coalesce(s.flights, 0) AS flights
FROM b FULL JOIN s ON s.book_ref = b.book_ref
WHERE b.total_amount IS NULL OR b.total_amount <> coalesce(s.fares, 0)
"""
