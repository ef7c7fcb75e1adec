"""Tests that approximate aggregates and samples stay within their error bounds."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import desc

from teamscore.crosscheck import statement
from teamscore.keys import BOARD_KEY
from teamscore.operators.sampling import audit_sample
from teamscore.plans import analysis
from teamscore.skew.groups import GROUP_ROWS_SETTING
from teamscore.sources.archive import load_table
from tests.support.compare import assert_same_rows, get_expected_rows, query, values
from tests.support.faults import session_settings


@pytest.fixture(params=["messy_archive", "large_archive"])
def archive(request):
    return request.getfixturevalue(request.param)


def assert_is_percentile(estimate, percentile, exact_values):
    assert estimate in exact_values
    assert 100 * np.mean(exact_values <= estimate) >= percentile - 0.5
    assert 100 * np.mean(exact_values < estimate) <= percentile + 0.5


def query_arrays_by_group(archive, sql):
    groups, value_lists = query(archive, sql).to_pydict().values()
    return dict(zip(groups, map(np.array, value_lists), strict=True))


def test_balance_ratio_quantiles(spark, archive):
    ratios = query_arrays_by_group(
        archive,
        f"SELECT n, list(gap / greatest(max_saldo, 1)) FROM ({statement('scored_segments')}) GROUP BY n",
    )
    rows = values(analysis.balance_ratio_quantiles(spark, archive))
    assert [row[:2] for row in rows] == [
        (n, p) for n in sorted(ratios) for p in (10, 25, 50, 75, 90, 99)
    ]
    for segment_length, percentile, segment_count, ratio in rows:
        assert segment_count == len(ratios[segment_length])
        assert_is_percentile(ratio, percentile, ratios[segment_length])


def test_feed_delay_quantiles(spark, archive):
    delays = query_arrays_by_group(
        archive,
        """SELECT date_trunc('month', received_at)::DATE,
                  list(floor((epoch_us(received_at) - epoch_us(entered_at)) / 1000)::BIGINT)
           FROM (SELECT DISTINCT * FROM score_events WHERE entered_at IS NOT NULL) GROUP BY 1""",
    )
    rows = values(analysis.feed_delay_quantiles(spark, archive))
    assert [row[:2] for row in rows] == [
        (month, p) for month in sorted(delays) for p in (50, 90, 95, 99)
    ]
    for month, percentile, event_count, max_delay, delay in rows:
        assert (event_count, max_delay) == (len(delays[month]), delays[month].max())
        assert_is_percentile(delay, percentile, delays[month])


def test_active_team_counts(spark, archive):
    teams = query_arrays_by_group(
        archive,
        """SELECT period, list(team_id) FROM (
               SELECT team_id, unnest([strftime(starts_at, '%Y-%m'), strftime(starts_at, '%Y'), 'all']) AS period
               FROM (SELECT starts_at, unnest([home_team_id, visitor_team_id]) AS team_id FROM team_matches)
               WHERE team_id IS NOT NULL AND starts_at IS NOT NULL
           ) GROUP BY period""",
    )
    rows = values(analysis.active_team_counts(spark, archive))
    assert [row[:2] for row in rows] == [
        (period, len(teams[period])) for period in sorted(teams)
    ]
    for period, _, estimate in rows:
        assert estimate == pytest.approx(len(set(teams[period])), rel=0.05, abs=2)


def test_stratified_sample_meets_tournament_quotas_and_is_unbiased(spark, archive):
    columns = [*BOARD_KEY, "open_score", "closed_score"]
    boards = get_expected_rows(archive, "pair_rooms").to_pandas()[columns]
    sample = audit_sample(load_table(spark, archive, "scores")).toArrow().to_pandas()
    population = Counter(boards.tournament_id)
    quota = {
        tournament: math.ceil(size / 50) for tournament, size in population.items()
    }

    assert Counter(sample.tournament_id) == quota
    assert (sample.population == sample.tournament_id.map(population)).all()
    assert len(sample[columns].drop_duplicates().merge(boards)) == len(sample)

    boards["chance"] = boards.tournament_id.map(quota) / boards.tournament_id.map(
        population
    )
    for predicate in (
        "rnd % 2 == 1",
        "board == 1",
        "tabl == 1",
        "segment > 1",
        "open_score > closed_score",
    ):
        expected = boards.query(predicate).chance.sum()
        assert len(sample.query(predicate)) == pytest.approx(
            expected, abs=5 + 5 * math.sqrt(expected)
        )


def test_sample_depends_on_seed_but_not_row_order_or_partitioning(spark, messy_archive):
    scores = load_table(spark, messy_archive, "scores")
    sample = audit_sample(scores, one_in=4)
    with session_settings(spark, {GROUP_ROWS_SETTING: "40"}):
        assert_same_rows(
            audit_sample(scores.orderBy(desc("score")).repartition(3), one_in=4), sample
        )
    assert values(audit_sample(scores, one_in=4, seed=1)) != values(sample)
