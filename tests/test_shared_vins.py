"""Tests for linking diagonally adjacent grid cells and for the data shuffled to do so."""

import pytest

from fleet_alarms import jobs
from fleet_alarms.plans.quality.shared_vins import find_tracks
from tests.builders import make_record, make_telemetry_df
from tests.compare import capture_physical_plans, collect_sorted_rows


def test_cells_are_replicated_to_neighbours_without_readings(spark, rough_dir):
    plan_nodes = capture_physical_plans(jobs.shared_vin_tracks, spark, rough_dir).split(
        "\n\n"
    )
    explode_nodes = [
        node for node in plan_nodes if ") Generate" in node and "dx#" in node
    ]
    assert explode_nodes
    assert not any(
        "instants" in node
        for node in plan_nodes
        if " AS a#" in node and "first_seq" in node
    )


@pytest.mark.parametrize(("near_at", "sizes"), [(1_099, [(4,)]), (1_100, [(2,), (2,)])])
def test_diagonal_cells_link_via_readings_other_than_last_and_first(
    spark, near_at, sizes
):
    readings = [
        make_record(offset, odo=odo)
        for offset, odo in [
            (100, 10.75),
            (900, 10.0),
            (1_000, 11.875),
            (near_at, 11.75),
        ]
    ]
    assert (
        collect_sorted_rows(
            find_tracks(make_telemetry_df(spark, *readings), link_ms=999, link_km=1.0),
            "n_rows",
        )
        == sizes
    )
