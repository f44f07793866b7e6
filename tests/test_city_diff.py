"""Test the diff between daily city refreshes using synthetic responses."""

import random
from datetime import date, timedelta

import pytest

from loadwright.plans.cities.analyses import city_refresh_diff
from loadwright.plans.cities.sql import CITY_REFRESH_DIFF
from tests.awkward import make_city_body, make_response
from tests.support import assert_matches_sql, stages_run, write_tables

CODES = [None, [], [None], ["null"], [""], ["a", "b"], ["b", "a"], ["a,b"], ['a","b']]


def day(run_index: int) -> date:
    return date(2020, 1, 1) + timedelta(days=run_index * run_index)


def test_snapshot_is_not_reshuffled_for_the_next_diff(spark, tmp_path):
    bodies = [
        make_city_body(*[(f"{i}-{n}", "PT", n, []) for n in range(100)])
        for i in range(20)
    ]
    responses = [
        make_response(i, body, run_date=day(i)) for i, body in enumerate(bodies)
    ]
    with stages_run(spark) as stages:
        changes = city_refresh_diff(
            spark, write_tables(tmp_path, city_responses=responses)
        )
        assert len(changes.collect()) == 19 * 200
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.25 * 20 * 100


@pytest.mark.parametrize("days", [1, 8, 9, 23])
def test_diff_matches_reference_sql_with_malformed_and_duplicate_responses(
    spark, tmp_path, days
):
    rng = random.Random(days)

    def generate_body(run_index: int) -> str | None:
        names = rng.choices(["A", "a", "", "B", "C"], k=rng.randrange(5))
        cities = [(name, "PT", rng.randrange(2), rng.choice(CODES)) for name in names]
        malformed = rng.choice(
            [None, "", make_city_body(*cities, (None, "PT", 1, None))]
        )
        return (
            malformed
            if run_index == 14 or rng.random() < 0.2
            else make_city_body(*cities)
        )

    responses = [
        make_response(
            i, generate_body(i % days), run_date=day(i % days), page=rng.randrange(4)
        )
        for i in range(6 * days)
    ]
    data_dir = write_tables(
        tmp_path, files=3, city_responses=responses + responses[::5]
    )
    assert_matches_sql(city_refresh_diff(spark, data_dir), data_dir, CITY_REFRESH_DIFF)
