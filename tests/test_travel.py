"""Tests for routes, costs and comparisons, using synthetic profiles and requests."""

import pytest

from placegauge.operators import comparisons
from tests.helpers import make_input_df, collect_sorted_rows


def make_profiles_df(spark, **fields_by_geo):
    return make_input_df(
        spark,
        "geo_profiles",
        [{"geo": geo, **fields} for geo, fields in fields_by_geo.items()],
    )


def routes(*route_tuples):
    return {
        "fastest_routes": [
            dict(zip(("from_geo", "mode", "duration_hrs"), route))
            for route in route_tuples
        ]
    }


def make_requests_df(spark, *requests):
    rows = [
        {"request_id": request_id, **request}
        for request_id, request in enumerate(requests)
    ]
    return make_input_df(spark, "compare_requests", rows * 2)


def test_spot_is_returned_once_per_request_regardless_of_type(spark):
    profiles_df = make_profiles_df(
        spark,
        A={
            "tourist_spots": [
                {"type": spot_type} for spot_type in ("All", None, "Beach")
            ]
        },
    )
    requests_df = make_requests_df(
        spark,
        *(
            {"geo_a": "a", "spot_type": spot_type}
            for spot_type in ("All", None, "Beach", "beach")
        )
    )
    spots_df = comparisons.get_requested_spots(
        comparisons.deduplicate_requests(requests_df, "geo_a", "spot_type"), profiles_df
    )
    assert collect_sorted_rows(spots_df, "request_id", "pos") == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
        (1, 1),
        (1, 2),
        (2, 2),
    ]
