"""Business reports on a few raw rows, with answers worked out by hand; all rows are made up."""

import datetime as dt
from decimal import Decimal

import pytest

from fleetlake.operators import kpi
from fleetlake.operators.cleanse import cleanse
from fleetlake.specs import SPECS


@pytest.fixture
def silver(spark):
    """Cleansed rows of a table, from raw ones given as column=value."""
    def make(name, *rows):
        schema = SPECS[name].schema
        return cleanse(spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema), name)
    return make


def answers(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def trip(i, **more):
    return {"trip_id": i, "trip_status": "completed ", "driver_id": "D1", "truck_id": "K1", **more}


def delivery(i, flag, trip_id="T1", load_id="L1", **more):
    return {"event_id": i, "event_type": "Delivery", "on_time_flag": flag, "trip_id": trip_id, "load_id": load_id, **more}


def test_on_time_drivers_are_ranked_by_rate_then_id(silver):
    trips = silver("trips", trip("T1"), trip("T2", driver_id="D2", trip_status="Cancelled"), trip("T3", driver_id="D3"),
                   trip("T4", driver_id=None), trip("T5", driver_id="D5"), trip("T6", driver_id="D1"))
    events = silver("delivery_events", delivery("E1", "True"), delivery("E1", "True"), delivery("E2", "no", "T6"), delivery("E3", None),
                    delivery("E4", "Y", "T2"), delivery("E5", "1", "T3"), delivery("E6", "yes", "T4"), delivery("E7", "yes", "T9"),
                    delivery("E8", "yes", None), delivery("E9", "", "T5"), {**delivery("P1", "False", "T3"), "event_type": "Pickup"})
    assert [tuple(r) for r in kpi.driver_on_time(events, trips, 10).orderBy("rank_no").collect()] == [
        ("D2", 1, 1, 1.0, 1), ("D3", 1, 1, 1.0, 2), ("D1", 2, 1, 0.5, 3)]
    assert [r["driver_id"] for r in kpi.driver_on_time(events, trips, 1).collect()] == ["D2"]


LOADS = [{"load_id": "L1", "revenue": Decimal(900), "route_id": "R1", "customer_id": "C1"},
         {"load_id": "L2", "revenue": None, "route_id": "R2", "customer_id": "C1"}]


def test_driver_efficiency_divides_sums_of_known_pairs(silver):
    trips = silver("trips",
                   trip("T1", load_id="L1", actual_distance_miles=100, fuel_gallons_used=10.0),
                   trip("T2", load_id="L1", actual_distance_miles=200),  # second trip of the load: no money, no gallons
                   trip("T3", load_id="L2", fuel_gallons_used=5.0),
                   trip("T4", load_id=None, actual_distance_miles=50, fuel_gallons_used=5.0),
                   trip("T5", actual_distance_miles=999, trip_status="In Progress"), trip("T6", driver_id=None),
                   trip("T7", driver_id="D2", load_id="L9", actual_distance_miles=0, fuel_gallons_used=0.0))
    assert answers(kpi.driver_efficiency(trips, silver("loads", *LOADS))) == {
        "D1": (4, 350, 20.0, 10.0, Decimal(900), 3.0), "D2": (1, 0, 0.0, None, None, None)}


def test_fleet_utilization_keeps_unused_trucks(silver):
    trips = silver("trips",
                   trip("T1", load_id="L1", actual_distance_miles=100, fuel_gallons_used=10.0, idle_time_hours=1.0, actual_duration_hours=4.0),
                   trip("T2", load_id="L1", actual_distance_miles=100, idle_time_hours=9.0),
                   trip("T3", truck_id="K9", actual_distance_miles=5), trip("T4", trip_status="Cancelled", actual_distance_miles=7))
    trucks = silver("trucks", {"truck_id": "K1"}, {"truck_id": "K1", "make": "Volvo"}, {"truck_id": "K2"}, {"make": "Volvo"})
    assert answers(kpi.fleet_utilization(trucks, trips, silver("loads", *LOADS))) == {
        "K1": (2, 200, Decimal(900), 10.0, 0.25), "K2": (0, 0, Decimal(0), None, None)}


def purchase(i, trip_id, cost):
    return {"fuel_purchase_id": i, "trip_id": trip_id, "total_cost": None if cost is None else Decimal(cost)}


def test_route_profit_counts_fuel_of_all_trips_of_delivered_loads(silver):
    def load(i, route, revenue, status="Delivered", **more):
        return {"load_id": i, "route_id": route, "revenue": None if revenue is None else Decimal(revenue), "load_status": status, **more}
    loads = silver("loads", load("L1", "R1", 100, fuel_surcharge=Decimal(20), accessorial_charges=5), load("L2", "R1", None, "DELIVERED"),
                   load("L3", "R2", 85), load("L4", "R2", 999, "Booked"), load("L5", None, 50), load("L6", "R3", 0), load("L7", "R4", 90))
    trips = silver("trips", trip("T1", load_id="L1"), trip("T2", load_id="L1", trip_status="Cancelled"), trip("T3", load_id="L4"),
                   trip("T4", load_id="L7"))
    fuel = silver("fuel_purchases", purchase("F1", "T1", 10), purchase("F1", "T1", 10), purchase("F2", "T1", None), purchase("F3", "T2", 30),
                  purchase("F4", "T3", 7), purchase("F5", None, 8), purchase("F6", "T4", 5))
    assert answers(kpi.route_profitability(loads, trips, fuel)) == {
        "R1": (2, Decimal(125), Decimal(40), Decimal(85), 0.68, 1), "R2": (1, Decimal(85), Decimal(0), Decimal(85), 1.0, 1),
        "R3": (1, Decimal(0), Decimal(0), Decimal(0), None, 4),
        "R4": (1, Decimal(90), Decimal(5), Decimal(85), pytest.approx(85 / 90), 1)}


def test_fuel_cost_by_route_counts_trips_without_purchases(silver):
    trips = silver("trips", trip("T1", load_id="L1"), trip("T2", load_id="L1"), trip("T3", load_id="L2", trip_status="Cancelled"),
                   trip("T4"), trip("T5", load_id="L9"), trip("T6", load_id="L2"))
    fuel = silver("fuel_purchases", purchase("F1", "T1", 30), purchase("F2", "T1", 31), purchase("F3", "T1", None), purchase("F4", "T3", 9))
    assert answers(kpi.fuel_cost_by_route(trips, silver("loads", *LOADS), fuel)) == {
        "R1": (2, Decimal(61), 30.5), "R2": (1, Decimal(0), 0.0)}


def test_maintenance_by_age_counts_a_truck_once(silver):
    def record(i, truck, year, cost):
        return {"maintenance_id": i, "truck_id": truck, "maintenance_date": dt.date(year, 12, 31), "total_cost": cost and Decimal(cost)}
    trucks = silver("trucks", {"truck_id": "K1", "model_year": 2020}, {"truck_id": "K2", "model_year": 2021}, {"truck_id": "K3"})
    records = silver("maintenance_records", record("M1", "K1", 2022, 10), record("M2", "K1", 2022, 20), record("M3", "K2", 2023, 5),
                     record("M4", "K2", 2024, None), record("M5", "K3", 2024, 9), record("M6", None, 2024, 9), record("M7", "K9", 2024, 9))
    got = answers(kpi.truck_age_maintenance(records, trucks))
    assert got[2] == (2, 3, Decimal(35), 17.5) and got[3][:2] == (1, 1) and not got[3][2] and len(got) == 2


def test_top_customers_break_ties_by_id_and_count_every_load(silver):
    def load(i, customer, revenue, status="Cancelled"):
        return {"load_id": i, "customer_id": customer, "revenue": revenue and Decimal(revenue), "load_status": status}
    loads = silver("loads", load("L1", "C2", 50), load("L1", "C2", 50), load("L2", "C1", 80, "Booked"), load("L3", "C1", -30),
                   load("L4", "C1", None), load("L5", None, 999), load("L6", "C3", 10), load("L7", "C9", 60))
    customers = silver("customers", {"customer_id": "C1", "customer_name": " Acme "}, {"customer_id": "C2", "customer_name": "Bolt"})
    assert [tuple(r) for r in kpi.top_customers(loads, customers, 3).orderBy("rank_no").collect()] == [
        ("C9", None, 1, Decimal(60), 1), ("C1", "Acme", 3, Decimal(50), 2), ("C2", "Bolt", 1, Decimal(50), 3)]


def test_service_levels_take_detention_of_pickups_too(silver):
    loads = silver("loads", *LOADS, {"load_id": "L3"}, {"load_id": "L4", "customer_id": "C2"})
    events = silver("delivery_events", delivery("E1", "true", detention_minutes=10), delivery("E2", "false", load_id="L2"),
                    delivery("E3", None, detention_minutes=50), delivery("E4", "true", load_id="L3"), delivery("E5", "true", load_id="L9"),
                    {**delivery("P1", "true", detention_minutes=30), "event_type": "Pickup"}, delivery("E6", "", load_id="L4"))
    assert answers(kpi.customer_service_levels(events, loads)) == {"C1": (4, 2, 1, 0.5, 30.0), "C2": (1, 0, 0, None, None)}


def incident(i, vehicle=None, cargo=None, **more):
    return {"incident_id": i, "vehicle_damage_cost": vehicle and Decimal(vehicle), "cargo_damage_cost": cargo and Decimal(cargo), **more}


def test_costliest_incidents_add_both_damages(silver):
    incidents = silver("safety_incidents", incident("I3", 70, 30), incident("I2", None, 100, claim_amount=Decimal(5)), incident("I1", 99),
                       incident("I4"), incident("I2", None, 100, claim_amount=Decimal(5)))
    got = [(r["incident_id"], r["damage"], r["rank_no"]) for r in kpi.costliest_incidents(incidents, 3).orderBy("rank_no").collect()]
    assert got == [("I2", Decimal(100), 1), ("I3", Decimal(100), 2), ("I1", Decimal(99), 3)]
    assert kpi.costliest_incidents(incidents, 9).where("incident_id = 'I4'").first()["damage"] == 0


def test_safety_rates_cover_drivers_with_trips_or_incidents(silver):
    incidents = silver("safety_incidents", *[incident(i, driver_id=d, preventable_flag=f) for i, d, f in (
        ("I1", "D1", "Y"), ("I2", "D1", "N"), ("I3", "D1", ""), ("I4", "D2", None), ("I5", None, "Y"))])
    trips = silver("trips", trip("T1", actual_distance_miles=1500), trip("T2", actual_distance_miles=500), trip("T3", driver_id="D3"),
                   trip("T4", actual_distance_miles=9, trip_status="Cancelled"), trip("T5", driver_id="D4", trip_status="Cancelled"))
    assert answers(kpi.safety_rates(incidents, trips)) == {
        "D1": (3, 2000, 1500.0, 1, 0.5), "D2": (1, 0, None, 0, None), "D3": (0, 0, None, 0, None)}
