"""Exact answers on the hand-made fixture, derived by hand from the report
definitions; each pair of report variants gives different answers here."""

from __future__ import annotations

import os

import pytest

from basketlens.plans import demographics, features, model, rankings
from tests import fixture_data


@pytest.fixture(scope="module")
def tables(spark):
    return fixture_data.frames(spark)


@pytest.fixture(scope="module")
def fixture_dir(spark, scratch):
    return fixture_data.write_tables(spark, os.path.join(scratch, "fixture"))


def as_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_hot_items(tables):
    got = as_map(rankings.hot_items(tables["user_log"]), "item_id", "n_events")
    assert got == {100: 3, 200: 3, 201: 3, 101: 2, 300: 1}


def test_hot_items_ranks_break_ties_by_id(tables):
    ranked = [(r.rank, r.item_id) for r in rankings.hot_items(tables["user_log"]).orderBy("rank").collect()]
    assert ranked == [(1, 100), (2, 200), (3, 201), (4, 101), (5, 300)]


def test_top_k_cut_drops_tied_items_after_the_kth(tables):
    ranked = rankings.hot_items(tables["user_log"], k=2).collect()
    assert sorted(r.item_id for r in ranked) == [100, 200]


def test_hot_items_non_click_counts_unknown_codes(tables):
    got = as_map(rankings.hot_items_non_click(tables["user_log"]), "item_id", "n_events")
    assert got == {100: 3, 200: 3, 201: 3, 101: 2, 300: 2}


def test_young_sellers(tables):
    got = as_map(rankings.young_sellers(tables["user_log"], tables["user_info"]), "seller_id", "n_events")
    assert got == {500: 4, 600: 1}


def test_young_sellers_by_exclusion(tables):
    got = as_map(
        rankings.young_sellers_by_exclusion(tables["user_log"], tables["user_info"]), "seller_id", "n_events"
    )
    assert got == {500: 4, 600: 4, 700: 2}


def test_day_buyers_keep_repeats(tables):
    rows = demographics.day_buyers(tables["user_log"]).collect()
    per_user = {}
    for r in rows:
        per_user[r.user_id] = per_user.get(r.user_id, 0) + 1
    assert per_user == {1: 3, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, 7: 1}


def test_buyers_by_gender(tables):
    rows = [tuple(r) for r in demographics.buyers_by_gender(tables["user_log"], tables["user_info"]).collect()]
    assert rows == [("man", 2), ("woman", 3)]


def test_buyers_by_gender_by_exclusion(tables):
    got = as_map(
        demographics.buyers_by_gender_by_exclusion(tables["user_log"], tables["user_info"]),
        "gender_label",
        "n_buyers",
    )
    assert got == {"man": 3, "woman": 4}


def test_buyers_by_age_has_all_seven_bands(tables):
    rows = [tuple(r) for r in demographics.buyers_by_age(tables["user_log"], tables["user_info"]).collect()]
    assert rows == [
        (1, "ageLess18", 1),
        (2, "age18to24", 1),
        (3, "age25to29", 1),
        (4, "age30to34", 0),
        (5, "age35to39", 0),
        (6, "age40to49", 0),
        (7, "ageMore50", 2),
    ]


def test_buyers_by_age_by_exclusion_omits_empty_bands(tables):
    got = as_map(
        demographics.buyers_by_age_by_exclusion(tables["user_log"], tables["user_info"]), "age_band", "n_buyers"
    )
    assert got == {"ageLess18": 1, "age18to24": 2, "age25to29": 1, "age30to34": 1, "ageMore50": 2}


# Feature matrix: five train rows, then two test rows.
# Columns: F1-F2, F3-F7, F8-F10, F11-F13, F14, F15-F17, F18-F22.
EXPECTED_MATRIX = {
    (1, 500): (1, 1, 5, 1, 0, 3, 1, 3, 2, 3, 1, 2, 3, 1.666667, 3, 3, 3, 4, 1, 2, 2, 2),
    (2, 600): (2, 0, 1, 0, 0, 1, 0, 1, 1, 1, 0, 0, 1, 3.0, 1, 1, 1, 6, 1, 2, 1, 2),
    (4, 600): (0, 0, 2, 0, 0, 1, 1, 2, 1, 1, 0, 0, 2, 2.0, 1, 1, 1, 6, 1, 2, 1, 2),
    (8, 800): (4, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, None, None, None, None, 0, 0, 0, 0, 0),
    (9, 700): (None, None, 1, 0, 0, 0, 1, 1, 1, 1, 0, 0, 1, None, None, None, None, 0, 0, 0, 0, 0),
    (3, 500): (3, 2, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1.0, 1, 1, 1, 4, 1, 2, 2, 2),
    (10, 700): (5, 0, 2, 2, 0, 0, 0, 1, 1, 2, 1, 1, 1, 3.0, 1, 1, 1, 0, 0, 0, 0, 0),
}


def _rounded(values):
    return tuple(round(v, 6) if isinstance(v, float) else v for v in values)


def test_train_and_test_matrices(tables):
    cols = features.feature_columns()
    train = features.train_matrix(tables["user_log"], tables["user_info"], tables["train_pairs"])
    test = features.test_matrix(tables["user_log"], tables["user_info"], tables["test_pairs"], tables["train_pairs"])
    assert train.columns[:3] == ["user_id", "merchant_id", "label"]
    assert test.columns[:3] == ["user_id", "merchant_id", "prob"]
    got = {}
    for df in (train, test):
        for r in df.collect():
            got[(r.user_id, r.merchant_id)] = _rounded(tuple(r[c] for c in cols))
    assert got == EXPECTED_MATRIX


def test_corrected_matrix_removes_own_label_and_bounds_periods(tables):
    train = features.train_matrix(
        tables["user_log"], tables["user_info"], tables["train_pairs"], corrected=True
    ).collect()
    row = {(r.user_id, r.merchant_id): r for r in train}
    # Merchant 500 has one label-1 pair, the row's own.
    assert row[(1, 500)].old_customer == 0
    assert row[(4, 600)].old_customer == 0
    assert row[(2, 600)].old_customer == 1
    # 0615 is in (400, 700), 0820 in (700, 1000): the periods no longer overlap.
    assert (row[(1, 500)].time2, row[(1, 500)].time3, row[(1, 500)].time4) == (1, 1, 3)
    # User 1 bought 3 times out of 5 rows, two distinct brands (70 and NULL).
    assert round(row[(1, 500)].purchase_rate, 6) == 0.6
    assert row[(1, 500)].dedicated_on_brand == 2
    assert row[(1, 500)].dedicated_on_seller == 1
    assert row[(1, 500)].dedicated_on_cat == 2


def test_class_weights(tables):
    train = features.train_matrix(tables["user_log"], tables["user_info"], tables["train_pairs"])
    weights = {r.label: r.class_weight for r in model.class_weights(train).collect()}
    assert weights == {1: pytest.approx(0.6), 0: pytest.approx(0.4)}


def test_jobs_read_a_folder_and_write_reports(spark, fixture_dir, scratch):
    report = os.path.join(scratch, "fixture_reports", "hot_items")
    ranked = rankings.hot_items_report(spark, fixture_dir, report_path=report)
    assert ranked.count() == 5
    lines = [r.value for r in spark.read.text(report).collect()]
    assert lines[0] == "排名1:100,共计3次"
    assert lines[-1] == "排名5:300,共计1次"
