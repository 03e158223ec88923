import json
from pathlib import Path

import pandas as pd
import pytest

from tastemill.plans import prepare
from tastemill.queries import loading, matrices
from tastemill.queries.dataset import Dataset
from tests.odd_tables import PLAYS
from tests.support import run_on_both_datasets, query_rows


@pytest.fixture
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


def test_every_dropped_play_has_a_reason(data, output):
    n_valid = prepare.clean_plays(output, data.source("play_log")).count()
    dropped = pd.read_parquet(f"{output.folder}/quarantine/dropped_plays")
    expected_counts = {"bad_listener": 7, "incomplete": 6, "untitled": 2}
    assert n_valid + len(dropped) == len(PLAYS)
    assert dict(dropped.reason.value_counts()) == expected_counts
    assert json.loads(Path(output.folder, "report.json").read_text()) == {
        "dropped_plays": expected_counts
    }


def test_invalid_ratings_are_quarantined(data, output):
    sources = data.source("rating_log"), data.source("movie_catalog")
    status_counts = dict(
        prepare.validate_ratings(output, *sources).select("status", "n_rows").collect()
    )
    quarantine_counts = pd.read_parquet(
        f"{output.folder}/quarantine/faulty_ratings"
    ).status.value_counts()
    assert dict(quarantine_counts) == {
        status: status_counts[status] for status in ("incomplete", "unknown_item")
    }


def test_unknown_item_raises_when_fail_on_unknown_is_set(data, output):
    sources = data.source("rating_log"), data.source("movie_catalog")
    with pytest.raises(prepare.UnknownItemError, match="item -7"):
        prepare.validate_ratings(output, *sources, fail_on_unknown=True)


@run_on_both_datasets
def test_approx_listening_profile_is_within_tolerance(data, typical):
    count_exprs = """count(*) n_plays, count(DISTINCT user_id) n_users, count(DISTINCT label) n_labels,
        count(DISTINCT (user_id, label)) n_cells"""
    (expected,) = query_rows(
        data.folder, f"SELECT {count_exprs} FROM ({loading.CLEAN_PLAYS_SQL})"
    )
    estimate = matrices.approx_listening_profile(data.spark, data.folder).first()
    assert estimate.n_plays == expected["n_plays"]
    assert estimate.asDict() == pytest.approx(expected, rel=0.03)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    ratings_df = matrices.rating_matrix_mean(spark, data_dir)
    plan = ratings_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "PushedFilters: [IsNotNull(user_id), IsNotNull(item_id), IsNotNull(rating)]"
        in plan
    )
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,rating:double>" in plan
    assert plan.count("Exchange") == 1
