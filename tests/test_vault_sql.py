import os

import pytest

from granary.plans import vault as PV
from granary.plans import vault_sql as Q
from tests.oracle import assert_same

CASES = {
    "hub_hash_key": Q.HUB_HASH_KEY_SQL,
    "link_hash_key": Q.LINK_HASH_KEY_SQL,
    "hash_diff": Q.HASH_DIFF_SQL,
    "incremental_extract": Q.INCREMENTAL_EXTRACT_SQL,
    "stage_airports": Q.STAGE_AIRPORTS_SQL,
    "stage_flights": Q.STAGE_FLIGHTS_SQL,
    "stage_aircrafts": Q.STAGE_AIRCRAFTS_SQL,
    "stage_bookings": Q.STAGE_BOOKINGS_SQL,
    "stage_tickets": Q.STAGE_TICKETS_SQL,
    "stage_ticket_flights": Q.STAGE_TICKET_FLIGHTS_SQL,
    "hub_aircrafts": Q.HUB_AIRCRAFTS_SQL,
    "hub_airports": Q.HUB_AIRPORTS_SQL,
    "hub_bookings": Q.HUB_BOOKINGS_SQL,
    "hub_flights": Q.HUB_FLIGHTS_SQL,
    "hub_tickets": Q.HUB_TICKETS_SQL,
    "link_flights_aircrafts": Q.LINK_FLIGHTS_AIRCRAFTS_SQL,
    "link_flights_airport": Q.LINK_FLIGHTS_AIRPORT_SQL,
    "link_flights_tickets": Q.LINK_FLIGHTS_TICKETS_SQL,
    "link_tickets_bookings": Q.LINK_TICKETS_BOOKINGS_SQL,
    "sat_flights": Q.SAT_FLIGHTS_SQL,
    "sat_flights_departure_date": Q.SAT_FLIGHTS_DEPARTURE_DATE_SQL,
    "sat_flights_arrival_date": Q.SAT_FLIGHTS_ARRIVAL_DATE_SQL,
    "sat_airports": Q.SAT_AIRPORTS_SQL,
    "sat_aircrafts": Q.SAT_AIRCRAFTS_SQL,
    "sat_bookings": Q.SAT_BOOKINGS_SQL,
    "sat_tickets": Q.SAT_TICKETS_SQL,
    "sat_flights_tickets": Q.SAT_FLIGHTS_TICKETS_SQL,
    "sat_flights_airport": Q.SAT_FLIGHTS_AIRPORT_SQL,
    "sat_flights_aircrafts": Q.SAT_FLIGHTS_AIRCRAFTS_SQL,
    "sat_tickets_bookings": Q.SAT_TICKETS_BOOKINGS_SQL,
    "route_performance_mart": Q.ROUTE_PERFORMANCE_MART_SQL,
    "vault_integrity_report": Q.VAULT_INTEGRITY_REPORT_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, name, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(getattr(PV, name)(spark, folder), folder, CASES[name])
