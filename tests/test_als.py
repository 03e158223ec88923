import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tastemill.operators import als, grouping, joins, routing
from tastemill.plans import explicit, hybrid, implicit, stored_model, warm_start
from tastemill.queries import shared_sql
from tastemill.queries.dataset import Dataset
from tastemill.runtime import materialize
from tastemill.sources.inputs import InputSource
from tastemill.sources.outputs import ResumableOutput
from tests import brute_force as brute
from tests.support import (
    SimulatedCrash,
    create_output,
    run_on_both_datasets,
    settings,
    collect_pandas,
    query_pandas,
    crash_after_calls,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def data(spark, data_dir):
    return Dataset(spark, data_dir)


@pytest.fixture(scope="module")
def cells(data_dir):
    return query_pandas(data_dir, shared_sql.LATEST_RATINGS)


def read_model(folder):
    return [
        brute.read_vectors(f"{folder}/{side}_vectors", f"{side}_id")
        for side in ("user", "item")
    ]


def read_report(output):
    return json.loads(Path(output.folder, "report.json").read_text())


def load_known_item_matrix(folder):
    item_factors = brute.read_vectors(f"{folder}/item_vectors.parquet", "item_id")
    ratings = query_pandas(folder, shared_sql.LATEST_RATINGS)
    return item_factors, brute.to_dense_matrix(
        ratings[ratings.item_id.isin(item_factors.index)]
    )


def assert_beats_popularity(recs, interactions):
    n_hits = len(recs.merge(interactions, on=["user_id", "item_id"]))
    assert n_hits >= interactions.item_id.value_counts().head(5).sum()


def assert_served_lists_match(data, output, recs):
    user_ids = recs.user_id.unique()[:7].tolist()
    columns = ["user_id", "rank", "title", "score"]
    served = stored_model.serve(
        create_output(data), InputSource(output.folder), [*user_ids, -404]
    )
    expected = recs[recs.user_id.isin(user_ids)].sort_values(columns[:2])[columns]
    assert collect_sorted_tuples(served.lists.select(*columns)) == list(
        expected.itertuples(index=False)
    )
    assert served.report.count() == len(user_ids)


def lower_size_limits(monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(routing, "CELLS_PER_RANGE", 2500)
    monkeypatch.setattr(grouping, "MAX_COLLECTED_VALUES", 1)


@pytest.mark.parametrize(
    "kind", [als.EXPLICIT_CONFIG, replace(als.IMPLICIT_CONFIG, iterations=4)]
)
def test_size_limits_do_not_change_factors_or_recommendations(data, monkeypatch, kind):
    def fit_factors():
        model = als.fit(materialize(data.cells), kind)
        factor_dfs = {"user_id": model.users, "item_id": model.items}
        return [
            brute.vectors(collect_pandas(df), id_col)
            for id_col, df in factor_dfs.items()
        ]

    user_factors, item_factors = fit_factors()
    lower_size_limits(monkeypatch)
    routed_user_factors, routed_item_factors = fit_factors()
    np.testing.assert_allclose(routed_user_factors, user_factors, atol=1e-7)
    np.testing.assert_allclose(routed_item_factors, item_factors, atol=1e-7)
    scores = (user_factors @ item_factors.T).values, (
        routed_user_factors @ routed_item_factors.T
    ).values
    np.testing.assert_array_equal(
        *(np.argsort(-s.round(6), kind="stable")[:, :5] for s in scores)
    )


def assert_warm_start(data, output, losses_df):
    losses = collect_pandas(losses_df).sort_values("round_no")
    item_factors, matrix = load_known_item_matrix(data.folder)
    is_rated = matrix != 0
    for row in losses.itertuples():
        user_factors = brute.solve_ridge(matrix, item_factors, 0.01)
        item_factors = brute.solve_ridge(matrix.T, user_factors, 0.01)
        errors = (matrix - user_factors @ item_factors.T).values[is_rated]
        l2_penalty = is_rated.sum(axis=1) @ (user_factors**2).sum(
            axis=1
        ) + is_rated.sum() @ (item_factors**2).sum(axis=1)
        assert row.n_cells == len(errors)
        assert row.loss == pytest.approx(errors @ errors + 0.01 * l2_penalty, rel=1e-9)
        assert row.rmse == pytest.approx(brute.root_mean_square(errors), rel=1e-9)
    assert list(losses.round_no) == [1, 2, 3, 4, 5]
    for actual, expected in zip(
        read_model(output.folder), (user_factors, item_factors)
    ):
        np.testing.assert_allclose(actual, expected, atol=1e-8)


def test_warm_start(spark, data, tmp_path):
    output = ResumableOutput(spark, str(tmp_path / "model"))
    sources = data.source("rating_log"), data.source("item_vectors")
    assert_warm_start(data, output, warm_start.refresh_model(output, *sources))


def test_warm_start_resumes_after_crash_with_same_result(
    spark, odd_dir, tmp_path, monkeypatch
):
    data = Dataset(spark, odd_dir)
    output = ResumableOutput(spark, str(tmp_path / "model"))
    sources = data.source("rating_log"), data.source("item_vectors")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_after_calls(patch, routing.RoutedRatings, "reduce", 3)
        warm_start.refresh_model(output, *sources)
    crash_after_calls(monkeypatch, routing.RoutedRatings, "reduce", 7)
    assert_warm_start(data, output, warm_start.refresh_model(output, *sources))
    with pytest.raises(FileExistsError):
        warm_start.refresh_model(output, *sources, regularization=0.5)


@pytest.mark.parametrize("exclude_seen", [False, True])
def test_movie_recommendations(data, cells, output, exclude_seen):
    sources = data.source("rating_log"), data.source("movie_catalog")
    result = implicit.recommend_movies(
        output, *sources, data.requests, exclude_seen=exclude_seen
    )
    recs, report = map(collect_pandas, result)
    titles, (user_factors, item_factors) = brute.titles(data.folder), read_model(
        output.folder
    )
    cells = cells[cells.item_id.isin(titles.index)]
    scores = user_factors @ item_factors.T
    brute.assert_top_n(
        recs, scores.mask(exclude_seen & (brute.to_dense_matrix(cells) != 0))
    )
    assert list(recs.title) == list(titles[recs.item_id])
    assert set(report.user_id) == set(
        collect_pandas(data.requested_users).user_id
    ) & set(user_factors.index)
    if not exclude_seen:
        assert_beats_popularity(recs, cells)
        assert_served_lists_match(data, output, recs)


@run_on_both_datasets
def test_track_recommendations(data, is_typical):
    output = create_output(data)
    recs, report = map(
        collect_pandas, implicit.recommend_tracks(output, data.source("play_log"))
    )
    user_factors, track_factors = read_model(output.folder)
    brute.assert_top_n(recs, user_factors @ track_factors.T)
    labels = (
        pd.read_parquet(f"{output.folder}/track_dictionary")
        .set_index("track_idx")
        .label
    )
    assert list(recs.label) == list(labels[recs.item_id])
    plays = brute.read_play_cells(data.folder)
    if is_typical:
        assert_beats_popularity(recs.assign(item_id=recs.label), plays)
    assert set(user_factors.index) == set(plays.user_id)
    assert set(report.user_id) == {1, 2} & set(plays.user_id)
    assert_served_lists_match(data, output, recs.rename(columns={"label": "title"}))


@run_on_both_datasets
def test_hybrid_recommendations_match_saved_model(data, is_typical):
    ratings = query_pandas(data.folder, shared_sql.LATEST_RATINGS)
    output = create_output(data)
    sources = data.source("rating_log"), data.source("movie_catalog")
    recs = collect_pandas(hybrid.recommend(output, *sources, data.requests))
    (user_factors, item_factors), titles = read_model(output.folder), brute.titles(
        data.folder
    )
    centers = brute.read_vectors(f"{output.folder}/centers", "cluster_id")
    requested_factors = user_factors[
        user_factors.index.isin(collect_pandas(data.requested_users).user_id)
    ]

    matrix = brute.to_dense_matrix(ratings)
    catalog_matrix = matrix.reindex(columns=titles.index, fill_value=0.0)
    base_scores = brute.weighted_sums(
        requested_factors, user_factors, catalog_matrix
    ) / ((catalog_matrix != 0).sum() + 1)
    item_clusters = pd.Series(
        brute.distances(item_factors, centers).argmin(axis=1), item_factors.index
    )
    user_clusters = brute.distances(requested_factors, centers).argmin(axis=1)
    same_cluster = np.equal.outer(
        user_clusters, item_clusters.reindex(titles.index).values
    )
    is_seen = catalog_matrix.loc[requested_factors.index] != 0
    expected_scores = {
        "plain": base_scores.mask(is_seen),
        "boosted": (
            base_scores
            + same_cluster * base_scores.values.mean(axis=1, keepdims=True) / 2
        ).mask(is_seen),
        "top_rated": matrix.where(matrix != 0).loc[requested_factors.index],
    }
    for name, scores in expected_scores.items():
        brute.assert_top_n(recs[recs.list_name == name], scores)
    rmse = brute.root_mean_square(
        ratings.rating - brute.lookup_pairs(user_factors @ item_factors.T, ratings)
    )
    assert read_report(output)["training_rmse"] == pytest.approx(rmse)
    assert rmse < ratings.rating.std()
    assert (
        pd.read_parquet(f"{output.folder}/cluster_favorites").cluster_label.min()
        == "cluster 1"
    )


@run_on_both_datasets
def test_item_based_recommendations_match_saved_model(data, is_typical):
    output = create_output(data)
    sources = (data.source("rating_log"), data.source("movie_catalog"))
    recs = collect_pandas(explicit.recommend_by_items(output, *sources, data.requests))
    (user_factors, item_factors), ratings = read_model(output.folder), query_pandas(
        data.folder, shared_sql.LATEST_RATINGS
    )
    matrix = brute.to_dense_matrix(ratings)
    matrix = matrix[matrix.index.isin(collect_pandas(data.requested_users).user_id)]
    expected_scores = brute.weighted_sums(item_factors, item_factors, matrix.T).T.div(
        (matrix != 0).sum(axis=1) + 1, axis=0
    )
    rated, recommended = (
        recs[recs.list_name == name] for name in ("rated", "recommended")
    )
    brute.assert_top_n(recommended, expected_scores.mask(matrix != 0))
    brute.assert_top_n(
        rated.assign(score=rated.rating), matrix.where(matrix != 0), n=len(item_factors)
    )
    np.testing.assert_allclose(rated.score, brute.lookup_pairs(expected_scores, rated))
    np.testing.assert_array_equal(
        np.stack(recs.features), item_factors.loc[recs.item_id]
    )
    errors = ratings.rating - brute.lookup_pairs(user_factors @ item_factors.T, ratings)
    assert (
        not is_typical or brute.root_mean_square(errors) < 0.55 * ratings.rating.std()
    )
