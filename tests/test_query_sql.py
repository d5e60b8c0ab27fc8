"""Every deterministic query against its DuckDB checking SQL, on the mid
scale tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from basketlens.plans import activity, baskets, demographics, features, model, quality, rankings, repairs, sellers, storage
from basketlens.streaming import running
from tests.conftest import assert_matches_sql, duck_connection

CASES = [
    (rankings.hot_items_report, rankings.HOT_ITEMS_SQL),
    (rankings.hot_items_non_click_report, rankings.HOT_ITEMS_NON_CLICK_SQL),
    (rankings.young_sellers_report, rankings.YOUNG_SELLERS_SQL),
    (rankings.young_sellers_by_exclusion_report, rankings.YOUNG_SELLERS_BY_EXCLUSION_SQL),
    (rankings.hot_sellers_job, rankings.HOT_SELLERS_SQL),
    (rankings.hot_categories_job, rankings.HOT_CATEGORIES_SQL),
    (rankings.hot_brands_job, rankings.HOT_BRANDS_SQL),
    (rankings.hot_items_by_day_job, rankings.HOT_ITEMS_BY_DAY_SQL),
    (rankings.hot_sellers_by_age_band_job, rankings.HOT_SELLERS_BY_AGE_BAND_SQL),
    (rankings.hot_items_by_gender_job, rankings.HOT_ITEMS_BY_GENDER_SQL),
    (demographics.day_buyers_table, demographics.DAY_BUYERS_SQL),
    (demographics.buyers_by_gender_report, demographics.BUYERS_BY_GENDER_SQL),
    (demographics.buyers_by_gender_by_exclusion_report, demographics.BUYERS_BY_GENDER_BY_EXCLUSION_SQL),
    (demographics.buyers_by_age_report, demographics.BUYERS_BY_AGE_SQL),
    (demographics.buyers_by_age_by_exclusion_report, demographics.BUYERS_BY_AGE_BY_EXCLUSION_SQL),
    (demographics.buyers_by_gender_and_age_job, demographics.BUYERS_BY_GENDER_AND_AGE_SQL),
    (demographics.buyers_by_gender_per_day_job, demographics.BUYERS_BY_GENDER_PER_DAY_SQL),
    (demographics.age_band_engagement_job, demographics.AGE_BAND_ENGAGEMENT_SQL),
    (activity.seller_conversion_job, activity.SELLER_CONVERSION_SQL),
    (activity.item_conversion_job, activity.ITEM_CONVERSION_SQL),
    (activity.user_activity_summary_job, activity.USER_ACTIVITY_SUMMARY_SQL),
    (activity.daily_action_counts_job, activity.DAILY_ACTION_COUNTS_SQL),
    (activity.seller_daily_engagement_job, activity.SELLER_DAILY_ENGAGEMENT_SQL),
    (activity.new_buyer_pairs_job, activity.NEW_BUYER_PAIRS_SQL),
    (activity.repeat_share_by_merchant_job, activity.REPEAT_SHARE_BY_MERCHANT_SQL),
    (quality.log_quality_report_job, quality.LOG_QUALITY_REPORT_SQL),
    (quality.duplicate_log_rows_job, quality.DUPLICATE_LOG_ROWS_SQL),
    (quality.duplicate_profiles_job, quality.DUPLICATE_PROFILES_SQL),
    (quality.profile_coverage_job, quality.PROFILE_COVERAGE_SQL),
    (quality.pairs_without_events_job, quality.PAIRS_WITHOUT_EVENTS_SQL),
    (features.pair_features_job, features.PAIR_FEATURES_SQL),
    (features.pair_features_corrected_job, features.PAIR_FEATURES_CORRECTED_SQL),
    (features.user_features_job, features.USER_FEATURES_SQL),
    (features.user_features_corrected_job, features.USER_FEATURES_CORRECTED_SQL),
    (features.merchant_features_job, features.MERCHANT_FEATURES_SQL),
    (features.enrich_log_with_profile_job, features.ENRICH_LOG_WITH_PROFILE_SQL),
    (features.repeat_buyer_train_matrix, features.REPEAT_BUYER_TRAIN_MATRIX_SQL),
    (features.repeat_buyer_test_matrix, features.REPEAT_BUYER_TEST_MATRIX_SQL),
    (features.repeat_buyer_train_matrix_corrected, features.REPEAT_BUYER_TRAIN_MATRIX_CORRECTED_SQL),
    (features.repeat_buyer_test_matrix_corrected, features.REPEAT_BUYER_TEST_MATRIX_CORRECTED_SQL),
    (activity.buyer_retention_by_month_job, activity.BUYER_RETENTION_BY_MONTH_SQL),
    (activity.promotion_purchase_lead_job, activity.PROMOTION_PURCHASE_LEAD_SQL),
    (repairs.repaired_log, repairs.REPAIRED_LOG_SQL),
    (repairs.one_profile_per_user_job, repairs.ONE_PROFILE_PER_USER_SQL),
    (baskets.items_also_bought_job, baskets.ITEMS_ALSO_BOUGHT_SQL),
    (model.class_weights_job, model.CLASS_WEIGHTS_SQL),
    (model.categorical_feature_index_job, model.CATEGORICAL_FEATURE_INDEX_SQL),
    (model.assembled_features_job, model.ASSEMBLED_FEATURES_SQL),
    (model.feature_scaling_job, model.FEATURE_SCALING_SQL),
    (model.feature_scaling_test_matrix_job, model.FEATURE_SCALING_TEST_MATRIX_SQL),
    (model.feature_drift_job, model.FEATURE_DRIFT_SQL),
    (sellers.promotion_uplift_job, sellers.PROMOTION_UPLIFT_SQL),
    (sellers.shoppers_lost_to_rivals_job, sellers.SHOPPERS_LOST_TO_RIVALS_SQL),
    (storage.log_by_day_table, storage.LOG_BY_DAY_TABLE_SQL),
    (storage.overwrite_log_with_day, storage.OVERWRITE_LOG_WITH_DAY_SQL),
    (storage.load_log_lines_job, storage.LOAD_LOG_LINES_SQL),
    (running.run_hot_items, rankings.HOT_ITEMS_SQL),
    (running.run_young_sellers, rankings.YOUNG_SELLERS_SQL),
    (running.run_item_day_counts, running.ITEM_DAY_COUNTS_SQL),
    (running.run_day_buyers_by_gender, demographics.BUYERS_BY_GENDER_PER_DAY_SQL),
    (running.run_daily_action_counts, activity.DAILY_ACTION_COUNTS_SQL),
    (running.run_seller_daily_engagement, activity.SELLER_DAILY_ENGAGEMENT_SQL),
    (running.run_load_log_lines, storage.LOAD_LOG_LINES_SQL),
] + [
    (getattr(features, f"feature_{column}"), features.single_feature_sql(column))
    for column in features.feature_columns()
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def input_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


@pytest.fixture(scope="module")
def duck(input_dir):
    return duck_connection(input_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_query_matches_its_sql(spark, input_dir, duck, job, sql):
    assert_matches_sql(job(spark, input_dir), duck, sql)
