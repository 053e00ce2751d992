"""Test the iterative algorithms against direct solutions computed with NumPy."""

import random

import numpy as np
import pytest

from legwork.operators import effects, network, reports, rotations
from legwork.sources.tables import create_small_dataframe
from tests.support import flights, rows, values


def test_centrality_matches_exact_pagerank(spark):
    rng = random.Random(5)
    connected_legs = [
        {
            "Tail_Number": f"N{n % 12}",
            "CRSDepTime": n,
            "Origin": rng.choice("ABCDEF"),
            "Dest": "Z",
            "ArrDelay": rng.randrange(-20, 60),
        }
        for n in range(80)
    ]
    disconnected_legs = [
        {"Tail_Number": "I", "CRSDepTime": n, "Origin": "XY"[n % 2], "ArrDelay": 9}
        for n in range(3)
    ]
    rotations_df = rotations.rotation_features(
        flights(spark, *connected_legs, *disconnected_legs)
    )
    actual = rows(network.delay_propagation_centrality(rotations_df))

    codes = [code for code, _, _ in actual]
    assert codes == [*"ABCDEF", "LAX", *"XYZ"]
    edge_weights = np.zeros((len(codes), len(codes)))
    for origin, prev_origin, delay in values(
        rotations_df, "Origin", "prev_origin", "inherited_delay"
    ):
        if delay:
            edge_weights[codes.index(origin), codes.index(prev_origin)] += delay
    transition_matrix = np.where(
        edge_weights.any(axis=1, keepdims=True), edge_weights, 1.0
    )
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(len(codes)) - 0.85 * transition_matrix.T,
        np.full(len(codes), 0.15 / len(codes)),
    )
    assert [total for _, total, _ in actual] == edge_weights.sum(axis=0).tolist()
    assert [score for _, _, score in actual] == pytest.approx(expected, rel=1e-4)


def test_shortest_paths_handle_long_paths_and_minimise_hops_and_distance_separately(
    spark,
):
    path_edges = [(f"C{n}", f"C{n + 1}", 0.1) for n in range(9)]
    edges = [
        *path_edges,
        ("C0", "C9", 500),
        ("C0", "FREE", 0),
        ("C0", "BLANK", None),
        ("FAR", "C0", 1),
    ]
    flights_df = flights(
        spark, *(dict(zip(("Origin", "Dest", "Distance"), edge)) for edge in edges)
    )
    paths_df = network.shortest_paths(reports.route_report(flights_df))
    expected = [(f"C{n}", n, n / 10) for n in range(9)]
    expected += [
        ("C9", 1, 0.9),
        ("FREE", 1, None),
        ("BLANK", 1, None),
        ("FAR", None, None),
    ]
    assert rows(paths_df) == [("C0", *row) for row in sorted(expected)]


def test_effects_match_ridge_regression_solution(spark):
    rng = random.Random(6)
    sample = [
        (rng.choice("AB"), rng.choice(["A", "B:C", "D"]), rng.randrange(3))
        for _ in range(900)
    ]
    on_time_pct = (
        np.array(
            [
                rng.random() < 0.9 - 0.2 * (carrier == "A") - 0.2 * hour
                for carrier, _, hour in sample
            ]
        )
        * 100.0
    )
    legs = [
        {
            "Reporting_Airline": carrier,
            "Origin": origin,
            "CRSDepTime": hour * 100,
            "ArrDelay": 100 - y,
        }
        for (carrier, origin, hour), y in zip(sample, on_time_pct)
    ]
    actual = rows(effects.adjusted_on_time_rates(flights(spark, *legs)))

    levels = [dict(zip(effects.FACTORS, map(str, flight))) for flight in sample]
    design = np.array(
        [[flight[row[0]] == row[1] for row in actual] for flight in levels], float
    )
    gram = design.T @ design + 100 * np.eye(len(actual))
    expected = (
        np.linalg.solve(gram, design.T @ (on_time_pct - on_time_pct.mean()))
        + on_time_pct.mean()
    )
    assert [row[2] for row in actual] == design.sum(axis=0).tolist()
    assert [row[3] for row in actual] == pytest.approx(
        design.T @ on_time_pct / design.sum(axis=0)
    )
    assert [row[4] for row in actual] == pytest.approx(expected, rel=1e-6)


def test_effects_converge_for_high_cardinality_skewed_and_correlated_factors(spark):
    rng, num_rows = np.random.default_rng(0), 60_000
    origin = np.concatenate([np.arange(2500), rng.zipf(1.3, num_rows - 2500) % 2500])
    carrier = np.where(
        rng.random(num_rows) < 0.9, origin % 4, rng.integers(4, size=num_rows)
    )
    hour = rng.integers(6, size=num_rows)
    on_time_pct = (rng.random(num_rows) < 0.9 - 0.1 * carrier - 0.05 * hour) * 100.0
    ddl = "Reporting_Airline long, Origin long, DepHour long, ArrDelay double"
    flights_df = create_small_dataframe(
        spark, zip(carrier, origin, hour, 100 - on_time_pct), ddl
    )

    factor_offsets = {"carrier": 0, "hour": 4, "origin": 10}
    column_indices = np.stack([carrier, hour + 4, origin + 10], axis=1)
    gram, rhs = 100 * np.eye(2510), np.zeros(2510)
    np.add.at(gram, (column_indices[:, :, None], column_indices[:, None, :]), 1)
    np.add.at(rhs, column_indices, (on_time_pct - on_time_pct.mean())[:, None])
    expected = np.linalg.solve(gram, rhs) + on_time_pct.mean()
    actual = {
        factor_offsets[row[0]] + int(row[1]): row[4]
        for row in rows(effects.adjusted_on_time_rates(flights_df))
    }
    assert actual == pytest.approx(dict(enumerate(expected)), abs=1e-5)


def test_handles_zero_variance_and_empty_inputs(spark):
    uniform_rates_df = effects.adjusted_on_time_rates(
        flights(spark, {}, {"Origin": "BOS"})
    )
    assert values(uniform_rates_df, "adjusted_on_time_pct") == [100.0] * 4
    empty_df = flights(spark)
    assert effects.adjusted_on_time_rates(empty_df).isEmpty()
    assert network.shortest_paths(reports.route_report(empty_df)).isEmpty()
    assert network.delay_propagation_centrality(
        rotations.rotation_features(empty_df)
    ).isEmpty()
