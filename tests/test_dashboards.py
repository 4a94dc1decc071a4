"""Check dashboards against hand-computed results on synthetic data with ties, nulls and limits."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cupel.plans.sales.reports import rank_monthly_best_sellers
from cupel.plans.stations import gold as station_gold
from cupel.plans.stations import reports as stations
from cupel.plans.stations import silver
from cupel.plans.weather import reports as weather
from cupel.plans.zones import gold as zone_gold
from cupel.plans.zones import reports as zones
from cupel.scratch import stage
from cupel.sources.literals import create_literal_df
from tests.bikes import at, reading, snapshots
from tests.helpers import assert_rows


@pytest.fixture(scope="module")
def polls(spark):
    """Snapshots covering three hours of network n. Stations a and b are each empty for one hour."""
    counts = {
        "a": [(0, 4), (2, 2), (4, 0)],
        "b": [(1, 3), (1, 3), (0, 4)],
        "c": [(3, None)] * 3,
    }
    rows = [
        reading(hour, station, free_bikes=bikes, empty_slots=docks)
        for station, hourly_counts in counts.items()
        for hour, (bikes, docks) in enumerate(hourly_counts)
    ]
    return stage(
        snapshots(spark, *rows, reading(0, "d", "brief", free_bikes=0, empty_slots=0))
    )


@pytest.fixture(scope="module")
def hourly(polls):
    return stage(station_gold.build_hourly_fact(silver.deduplicate_readings(polls)))


def test_live_network_and_system_kpis(polls):
    current_df = station_gold.build_current_state(silver.get_latest_readings(polls))
    assert_rows(
        stations.compute_network_kpis(current_df),
        [
            ("n", 3, 7, 11, at(2), 100 / 3, 200 / 3, 1, 0, 2, "full"),
            ("brief", 1, 0, 0, at(0), 100.0, 100.0, 1, 0, 0, "empty"),
        ],
    )
    assert_rows(
        stations.compute_system_kpis(current_df), [(2, 4, 7, 50, Decimal("66.7"))]
    )
    assert_rows(
        stations.compute_system_kpis(current_df.limit(0)), [(0, 0, 0, None, None)]
    )


def test_worst_hour_tie_resolves_to_earliest_hour(hourly):
    one_third_pct = Decimal("33.3")
    assert_rows(
        stations.compute_hour_of_day_pattern(hourly),
        [
            ("n", 0, Decimal("41.7"), one_third_pct, True),
            ("n", 1, Decimal("58.3"), 0, False),
            ("n", 2, Decimal("66.7"), one_third_pct, False),
            ("brief", 0, None, 100, True),
        ],
    )


def test_rankings_break_ties_by_id_and_require_three_hours(polls, hourly):
    ranking_df = stations.rank_critical_stations(
        hourly, silver.get_latest_readings(polls), count=2
    )
    one_third_pct = Decimal("33.3")
    expected = [("empty", 1, "a", one_third_pct), ("empty", 2, "b", one_third_pct)]
    expected += [("full", 1, "c", 100), ("full", 2, "a", one_third_pct)]
    assert_rows(ranking_df.drop("network_id", "station_name"), expected)


def test_reports_handle_null_cities_and_missing_hours(spark, hourly):
    networks_df = create_literal_df(
        spark, [("n", "X"), ("brief", None)], "network_id string, city string"
    )
    expected = [("X", 1, 3, Decimal("55.6")), (None, 1, 1, None)]
    assert_rows(stations.compare_cities(hourly, networks_df), expected)
    heatmap_df = stations.build_empty_station_heatmap(hourly).filter("station_id = 'b'")
    assert_rows(heatmap_df, [("b", 0.0, 0.0, 1.0, *[None] * 21)])


@pytest.fixture(scope="module")
def places(spark):
    rows = [
        ("a", "n", "A", "Norte", 1),
        ("b", "n", "B", "Sur", 1),
        ("c", "n", "C", "Isla", None),
    ]
    schema = (
        "station_id string, network_id string, name string, barrio string, comuna int"
    )
    return create_literal_df(spark, rows, schema).withColumn(
        "zona_id", zone_gold.build_zone_key()
    )


@pytest.fixture(scope="module")
def availability(spark):
    """Bike counts for ten-dock stations. Local time is UTC-3, so hour 26 is still Friday locally."""
    bikes = {
        ("a", 9): 2,
        ("a", 15): 2,
        ("a", 26): 8,
        ("a", 33): 4,
        ("b", 9): 6,
        ("c", 9): 7,
    }
    bikes["unlisted", 9] = 1
    rows = [
        (station, "n", at(hour), n, 10 - n, 10.0 * n)
        for (station, hour), n in bikes.items()
    ]
    schema = """
        station_id string, network_id string, ts timestamp_ntz, free_bikes int, empty_slots int,
        free_bikes_pct double"""
    return create_literal_df(
        spark, [*rows, ("b", "n", at(10), None, None, None)], schema
    )


@pytest.fixture(scope="module")
def occupancy(availability, places):
    return stage(zone_gold.build_hourly_occupancy(availability, places))


def test_time_bands_and_critical_hours_use_local_time(occupancy):
    north_df = occupancy.filter("zona_id = '1_norte'")
    assert_rows(
        zones.build_time_band_profile(north_df)
        .filter("metrica = 'free_bikes'")
        .drop("zona_id", "metrica"),
        [
            ("Semana", "Mañana (6-12)", 2.0),
            ("Semana", "Tarde (12-18)", 2.0),
            ("Semana", "Noche (18-6)", 8.0),
            ("Fin de semana", "Mañana (6-12)", 4.0),
        ],
    )
    critical_hours_df = zones.rank_critical_hours(north_df, count=1).drop("zona_id")
    assert_rows(
        critical_hours_df, [("free_bikes", 1, 12, 2), ("empty_slots", 1, 23, 2)]
    )


def test_station_without_location_matches_only_catch_all_filters(occupancy, places):
    all_zones_df = zones.build_hourly_drilldown(
        occupancy, places, tipo_dia="Semana"
    ).filter("hora = 6")
    all_comunas = "Todas las comunas"
    all_barrios = "Todos los barrios"
    assert_rows(
        all_zones_df.select("comuna", "barrio", "fact_rows", "avg_free_bikes"),
        [
            (all_comunas, all_barrios, 4, 4.0),
            ("Comuna 1", all_barrios, 2, 4.0),
            *[(comuna, "Norte", 1, 2.0) for comuna in (all_comunas, "Comuna 1")],
            *[(comuna, "Sur", 1, 6.0) for comuna in (all_comunas, "Comuna 1")],
            (all_comunas, "Isla", 1, 7.0),
        ],
    )
    north_df = zones.build_hourly_drilldown(
        occupancy, places, "Semana", "Comuna 1", "Norte", count=2
    )
    ranks_df = north_df.select("hora", "bikes_position", "slots_position")
    assert_rows(ranks_df, [(6, 1, 2), (12, 2, None), (23, None, 1)])


def test_role_thresholds_are_inclusive_and_ranking_keeps_top_n(occupancy, places):
    profile_df = zones.build_role_profile(occupancy, places)
    shares_df = profile_df.select(
        "station_id", *(f"pct_tiempo_{role}" for role in zones.ROLES)
    )
    assert_rows(shares_df, [("a", 50, 25, 25), ("b", 0, 100, 0), ("c", 0, 0, 100)])
    top_stations_df = zones.rank_stations_by_role(profile_df, count=2).filter(
        "rol = 'devolucion'"
    )
    assert_rows(top_stations_df.select("position", "station_id"), [(1, "a"), (2, "b")])


def test_station_with_null_counts_is_not_flagged_or_averaged(availability, places):
    current_df = zone_gold.current_roles(availability)
    assert_rows(zones.compute_live_kpis(current_df), [("n", 4, 12, 18, 2, at(30))])
    assert_rows(
        zones.compute_availability_means(current_df, places),
        [
            ("barrio", "Norte", 1, 4.0, 6.0),
            ("barrio", "Sur", 1, None, None),
            ("barrio", "Isla", 1, 7.0, 3.0),
            ("comuna", "Comuna 1", 2, 4.0, 6.0),
        ],
    )


def test_weather_kpis_break_ties_by_city_name_and_earliest_date(spark):
    cities_df = create_literal_df(
        spark,
        [("Salta", 20, 30, 5, 2), ("Jujuy", None, None, 1, 2), ("Azul", 10, 12, 0, 0)],
        "city string, avg_temp_max int, max_temp_max int, total_precipitation int, rainy_days int",
    )
    assert_rows(weather.compute_outlook_kpis(cities_df), [(3, 15.0, 30, 6, "Jujuy")])
    assert_rows(
        weather.compute_outlook_kpis(cities_df.limit(0)), [(0, None, None, None, None)]
    )

    daily_df = create_literal_df(
        spark,
        [
            ("Salta", date(2025, 4, n), t, t, t, 1, None, 80)
            for n, t in [(2, 9), (1, None), (3, 4)]
        ],
        """city string, forecast_date date, avg_temperature int, max_temperature int,
        min_temperature int, total_precipitation int, avg_wind_speed int, outdoor_score int""",
    )
    expected = ("Salta", 3, Decimal("6.5"), 9, 4, 3, None, date(2025, 4, 1))
    assert_rows(weather.compute_outdoor_kpis(daily_df), [expected])


def test_best_seller_share_uses_total_monthly_revenue(spark):
    rows = [(1, "B", 3, 1), (1, "A", 1, 3), (1, "C", 2, 1), (2, "C", 5, 1)]
    sales_df = create_literal_df(
        spark, rows, "month int, producto string, precio int, cantidad int"
    )
    sales_df = sales_df.withColumn("fecha", F.make_date(F.lit(2024), "month", F.lit(1)))
    assert_rows(
        rank_monthly_best_sellers(sales_df, count=2).drop("anio"),
        [(1, 1, "A", 3, 8, 37.5), (1, 2, "B", 3, 8, 37.5), (2, 1, "C", 5, 5, 100.0)],
    )
