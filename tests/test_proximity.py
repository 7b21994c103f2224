"""Tests for neighbour searches against brute-force results. A small leaf size exercises the dense-region code path."""

import math
import random
from itertools import combinations
from typing import NamedTuple

from milepost.operators.proximity import (
    count_followers,
    cross_source_groups,
    nearest_within,
)
from tests.support.comparison import assert_same_rows
from tests.support.components import find_connected_components, group_nodes_by_label
from tests.support.rows import make_df

POINT_SCHEMA = (
    "id string, lat double, lng double, second bigint, until bigint, source string"
)


class Point(NamedTuple):
    id: str
    lat: float
    lng: float
    second: int
    until: int | None
    source: str


def distance_km(a: Point, b: Point) -> float:
    delta_lat = math.radians(b.lat - a.lat)
    delta_lng = math.radians(b.lng - a.lng)
    cos_product = math.cos(math.radians(a.lat)) * math.cos(math.radians(b.lat))
    return (
        2
        * 6371
        * math.asin(
            math.sqrt(
                math.sin(delta_lat / 2) ** 2
                + cos_product * math.sin(delta_lng / 2) ** 2
            )
        )
    )


def generate_clustered_points() -> list[Point]:
    """Generate Gaussian clusters in a town, on the antimeridian and around the North Pole.

    Also includes groups of co-located points, both from a single source and from two sources.
    """
    rng, samples = random.Random(1), []
    for _ in range(120):
        for lat, lng in [
            (rng.gauss(39.78, 0.005), rng.gauss(-84.19, 0.005)),
            (rng.gauss(0, 0.005), rng.gauss(0, 0.005) % 360 - 180),
            (90 - abs(rng.gauss(0, 0.01)), rng.uniform(-180, 180)),
        ]:
            samples.append((lat, lng, 60 * rng.randrange(-30, 30), rng.choice("aaab")))
    samples += [(39.78, -84.19, 0, "a")] * 60
    samples += [(10.0, 10.0, 30 * step, "a") for step in range(60)] + [
        (10.001, 10.0, 300, "b")
    ]
    samples += [(20.0, 20.0, 0, source) for source in "ab" * 15]
    return [
        Point(
            f"p{i}",
            lat,
            lng,
            second,
            rng.choice([None, second, second + 120, second + 9999]),
            source,
        )
        for i, (lat, lng, second, source) in enumerate(samples)
    ]


def test_count_followers_matches_brute_force():
    points, expected = generate_clustered_points(), []
    for a in points:
        candidates = (
            b
            for b in points
            if a.until is not None
            and a.second < b.second <= min(a.until, a.second + 600)
        )
        if followers := [
            (b.second - a.second, b.id) for b in candidates if distance_km(a, b) <= 0.5
        ]:
            gap_seconds, first_follower_id = min(followers)
            expected.append((a.id, len(followers), first_follower_id, gap_seconds))

    assert_same_rows(
        count_followers(make_df(points, POINT_SCHEMA), 0.5, 600, leaf_size=8).collect(),
        expected,
    )


def test_cross_source_groups_match_connected_components():
    points = generate_clustered_points()
    edges = [
        (a.id, b.id)
        for a, b in combinations(points, 2)
        if a.source != b.source
        and abs(a.second - b.second) <= 600
        and distance_km(a, b) <= 0.25
    ]

    groups_df = cross_source_groups(
        make_df(points, POINT_SCHEMA), 0.25, 600, leaf_size=8
    )

    assert group_nodes_by_label(
        groups_df.select("id", "component").collect()
    ) == find_connected_components(edges)


def test_nearest_within_selects_closest_site_in_radius_and_breaks_ties_by_name():
    points = generate_clustered_points()
    sites, expected = points[::20], []
    for point in points:
        candidates = [
            (distance_km(point, site), site.id)
            for site in sites
            if distance_km(point, site) <= 0.4
        ]
        expected.append((point.id, *min(candidates, default=(None, None))))

    sites_df = make_df(
        (site[:3] for site in sites), "site string, lat double, lng double"
    )
    nearest_df = nearest_within(make_df(points, POINT_SCHEMA), sites_df, 0.4)

    assert_same_rows(nearest_df.select("id", "distance_km", "site").collect(), expected)
