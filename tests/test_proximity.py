"""Tests for grouping nearby locations, validated against brute-force pairwise distances."""

from __future__ import annotations

import math
from random import Random

import numpy as np

from skyledger.operators.components import connected_components
from skyledger.operators.proximity import EARTH_RADIUS_KM, find_colocated_groups
from skyledger.queries.statistics.estimates import colocated_city_groups
from skyledger.schemas import REGISTRY
from skyledger.sources.datasets import read_table
from tests.builders import city, create_df, collect_tuples

DEGREES_PER_KM = math.degrees(1 / EARTH_RADIUS_KM)


def brute_force_groups(registry_df, max_distance_km=2.0) -> list[tuple]:
    ids, latitudes, longitudes = zip(
        *collect_tuples(registry_df, "city_id", "latitude", "longitude")
    )
    is_valid = (np.abs(latitudes) <= 90) & (np.abs(longitudes) <= 180)
    lat_rad = np.radians(latitudes)
    lon_rad = np.radians(longitudes)
    haversine = np.sin((lat_rad[:, None] - lat_rad) / 2) ** 2
    haversine += (
        np.outer(np.cos(lat_rad), np.cos(lat_rad))
        * np.sin((lon_rad[:, None] - lon_rad) / 2) ** 2
    )
    distance = 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(haversine.clip(0, 1)))
    adjacency = (distance <= max_distance_km) & np.outer(is_valid, is_valid) | np.eye(
        len(ids), dtype=bool
    )
    labels = np.arange(len(ids))
    while (
        labels != (next_labels := np.where(adjacency, labels, len(ids)).min(axis=1))
    ).any():
        labels = next_labels
    return [
        (city_id, ids[label], int((labels == label).sum()))
        for city_id, label in zip(ids, labels)
    ]


def make_registry(spark, coordinates):
    rows = (
        city(f"P{n}", latitude=lat, longitude=lon)
        for n, (lat, lon) in enumerate(coordinates)
    )
    return create_df(spark, rows, REGISTRY)


def test_sample_registry_groups_match_brute_force(spark, sample_dir):
    expected = brute_force_groups(read_table(spark, sample_dir, "city_registry"))
    assert collect_tuples(colocated_city_groups(spark, sample_dir)) == expected


def test_handles_poles_antimeridian_dense_clusters_and_boundary_distances(spark):
    rng = Random(3)

    def sample_points(count, lat, lon, jitter_deg):
        return [
            (
                lat + rng.uniform(-jitter_deg, jitter_deg),
                lon + rng.uniform(-jitter_deg, jitter_deg),
            )
            for _ in range(count)
        ]

    coordinates = [
        *sample_points(300, 48.0, 11.0, 0.2),
        *(
            (lat, (lon + 180) % 360 - 180)
            for lat, lon in sample_points(60, -17.0, 180.0, 0.07)
        ),
        *((90 - rng.uniform(0, 0.08), rng.uniform(-180, 180)) for _ in range(50)),
        *[(5.0, 5.0)] * 200,
        *sample_points(150, 20.0, 20.0, 0.001),
        *sample_points(150, 20.002 + 2.001 * DEGREES_PER_KM, 20.0, 0.001),
        *((30 + 1.999999 * DEGREES_PER_KM * step, 30.0) for step in range(40)),
        *((40 + 2.000001 * DEGREES_PER_KM * step, 40.0) for step in range(5)),
        *[
            (90.001, 0.0),
            (90.001, 0.0),
            (-17.0, 180.001),
            (math.nan, 5.0),
            (5.0, 365.0),
        ],
    ]
    registry_df = make_registry(spark, coordinates)
    assert collect_tuples(find_colocated_groups(registry_df)) == brute_force_groups(
        registry_df
    )


def test_distance_threshold_is_configurable(spark, as_if_huge):
    registry_df = make_registry(
        spark, [(0.0, 0.0)] * 9 + [(0.0, 0.8), (0.0, 1.6), (0.0, 2.6)]
    )
    assert collect_tuples(
        find_colocated_groups(registry_df, 100)
    ) == brute_force_groups(registry_df, 100)


def test_connected_components_handles_long_chains(spark):
    edges_df = spark.range(3000).selectExpr("id AS a", "id + 3 AS b")
    chains = (
        connected_components(edges_df)
        .selectExpr("node % 3", "component")
        .distinct()
        .collect()
    )
    assert len(chains) == len({row.component for row in chains}) == 3
