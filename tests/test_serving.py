"""Tests that serving store results match queries run directly on the flight data."""

import json
from collections import Counter

import pytest
from legwork.queries import dashboard, sql
from legwork.sources.airports import read_airport_coords
from legwork.sources.tables import create_small_dataframe
from tests.support import get_data_dir, flights, rows, create_duckdb_connection


def flatten_scalars(value, path=()):
    if isinstance(value, dict | list):
        for key, child in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            yield from flatten_scalars(child, (*path, str(key)))
    else:
        yield (
            "/".join(path),
            *((None, value) if isinstance(value, str) else (value, None)),
        )


def test_dashboard_lookups_match_duckdb_queries(spark):
    conn = create_duckdb_connection(get_data_dir("sf0.001"))
    search_queries = ("search_airports", "search_routes", "match_airport_prefix")
    for name in (*search_queries, "lookup_routes", "list_airports", "page_report"):
        conn.execute(f"CREATE TABLE {name} AS {sql.load_statement(name)}")
    expected = conn.sql("""
        WITH found AS (
            SELECT 'airport_search' AS kind, 'airports' AS report, term, airport_code AS item,
                   total_departures AS flights
            FROM search_airports
            UNION ALL
            SELECT 'route_search', 'routes', term, Origin || '-' || Dest, total_flights
            FROM search_routes
        )
        SELECT f.kind, lookup_id::VARCHAR, row_number() OVER (call ORDER BY position) AS place,
               count(*) OVER call, item, flights
        FROM found f JOIN page_report USING (report, item)
        JOIN dashboard_lookups l ON l.kind = f.kind AND coalesce(l.term, '') = f.term
        WINDOW call AS (PARTITION BY lookup_id) QUALIFY place <= 20
        UNION ALL
        SELECT 'route', lookup_id::VARCHAR, 1, 1, route, total_flights
        FROM lookup_routes WHERE status = 'found'
        UNION ALL
        SELECT 'code_prefix', lookup_id::VARCHAR, rank, count(*) OVER (PARTITION BY lookup_id),
               airport_code, NULL
        FROM match_airport_prefix
        UNION ALL
        SELECT 'airport_list', listing, position, count(*) OVER (PARTITION BY listing),
               airport_code, total_departures
        FROM list_airports
        """).fetchall()
    actual = [
        row[:6]
        for row in rows(dashboard.serve_dashboard(spark, get_data_dir("sf0.001")))
    ]
    assert Counter(row for row in actual if row[2]) == Counter(expected)
    assert ("airport_list", "default", 0, 0, None, None) in actual
    assert len({row[:3] for row in actual}) == len(actual)
