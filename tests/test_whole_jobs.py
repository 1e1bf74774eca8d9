"""End-to-end job tests with the full hyperparameter grid on cities with enough training data."""

import pytest
from tests.compare import to_pandas_df, assert_same_rows

pytestmark = pytest.mark.sample_results(
    "rebuild_cities",
    "train_city_models",
    "score_requests",
    "stream_score_requests",
    "publish_city_bundles",
    "build_pending_cities",
    "build_insight_report",
    "build_exploration_report",
    "boosted_trees_predictions",
    "pending_cities",
    "city_etl",
)


@pytest.fixture(scope="module")
def result(sample_results):
    return lambda name: to_pandas_df(sample_results[name])


def test_stored_models_beat_mean_baseline_and_match_standalone_search(result):
    models = result("train_city_models")
    large_cities = models[models.n_train >= 50]
    assert (models.mae <= models.rmse).all() and (
        large_cities.rmse < large_cities.baseline_rmse
    ).mean() > 0.5
    predictions = result("boosted_trees_predictions").eval("mae = abs(residual)")
    columns = ["max_depth", "n_trees", "learning_rate", "cv_r2", "mae"]
    revenue_models = models[models.target == "revenue"].sort_values("city")[columns]
    search_results = predictions.groupby("city")[columns].mean()
    assert revenue_models.to_numpy() == pytest.approx(search_results.to_numpy())


def test_predictions_increase_with_price_and_availability(
    result, sample_results, sample_dir, spark
):
    requests = to_pandas_df(
        spark.read.parquet(str(sample_dir / "sf0.01" / "scoring_requests.parquet"))
    )
    scored = (
        result("score_requests")
        .query("status == 'scored'")
        .merge(requests, on="request_id")
    )
    ranks = scored.select_dtypes("number").rank()
    assert ranks.revenue.corr(ranks.price) > 0.3
    assert ranks.booking_rate.corr(ranks.availability_30) > 0.3
    assert_same_rows(
        sample_results["stream_score_requests"], sample_results["score_requests"]
    )


def test_rebuild_refreshes_bundles_only_for_downloaded_cities(result):
    names = ("publish_city_bundles", "rebuild_cities")
    before, after = (result(name).set_index("city").sort_index() for name in names)
    assert set(before.index[before.ready]) == set(result("train_city_models").city)
    downloaded_rates = result("city_etl").groupby("city").booking_rate
    is_downloaded = after.index.isin(downloaded_rates.groups)
    assert (
        is_downloaded.any()
        and (after.action == "rebuilt").tolist() == is_downloaded.tolist()
    )

    shared_columns = before.columns.drop("insights")
    unchanged = [
        table[shared_columns][~is_downloaded].to_numpy(float)
        for table in (before, after)
    ]
    assert unchanged[1] == pytest.approx(unchanged[0], nan_ok=True)
    for city, row in after[is_downloaded].iterrows():
        rates = downloaded_rates.get_group(city)
        assert row.listings == len(rates)
        assert row.booking_rate_q1 == pytest.approx(rates.quantile(0.25))
    assert (after.new_ledger_rows == 2 * (after.ready & is_downloaded)).all()
    assert (after.ledger_rows == after.new_ledger_rows + 2 * before.ready).all()


def test_every_pending_city_is_built_or_lacks_data(result):
    built = result("build_pending_cities")
    listing_counts = result("city_etl").groupby("city").size()
    assert sorted(built.city) == sorted(result("pending_cities").city)
    assert (
        built.listings.tolist()
        == listing_counts.reindex(built.city, fill_value=0).tolist()
    )
    assert set(built.status) == {"built", "no_models", "no_data"}
    assert (built.ledger_rows == 2 * (built.status == "built")).all()
