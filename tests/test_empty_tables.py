"""Tests that every query handles empty input tables."""

import pytest

from pitchledger.queries.catalog import QUERIES
from tests.support.ahead import run_ahead
from tests.support.tables import SEASONS, write_tables

# Reports that return one row per table, check, feature or depth, regardless of the input.
FIXED_ROW_COUNTS = {
    "resume_stopped_load": 4,
    "roll_back_failed_load": 5,
    "audit_warehouse": 10,
    "mean_baseline_error": 1,
    "holdout_error_report": 1,
    "feature_importances": 8,
    "tune_forest_depth": 3,
}
QUERIES_REQUIRING_MODEL = ["stream_value_scoring", "report_from_saved_model"]
QUERIES_ALLOWING_EMPTY_INPUT = [
    query for name, query in QUERIES.items() if name not in QUERIES_REQUIRING_MODEL
]


@pytest.fixture(scope="module")
def empty_data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), dim_season=SEASONS)


@pytest.fixture(scope="module")
def results(spark, empty_data_dir):
    with run_ahead(spark, empty_data_dir, QUERIES_ALLOWING_EMPTY_INPUT) as futures:
        yield futures


@pytest.mark.parametrize("query", QUERIES_ALLOWING_EMPTY_INPUT)
def test_query_runs_on_empty_tables(results, query):
    assert len(results[query].result()) == FIXED_ROW_COUNTS.get(query.__name__, 0)


@pytest.mark.parametrize("name", QUERIES_REQUIRING_MODEL)
def test_scoring_raises_without_training_rows(spark, empty_data_dir, name):
    with pytest.raises(ValueError, match="no valued facts"):
        QUERIES[name](spark, empty_data_dir)
