"""Each report equals its reference SQL, on regular and dirty data."""

from __future__ import annotations

import os

import pytest

from starforge import jobs
from starforge.plans import analytics_sql as sql
from tests.oracle import assert_matches_sql, duckdb_connection

CASES = {
    "category_review_stats": (jobs.category_review_stats, sql.CATEGORY_REVIEW_STATS_SQL),
    "city_food_summary": (jobs.city_food_summary, sql.CITY_FOOD_SUMMARY_SQL),
    "monthly_review_volume": (jobs.monthly_review_volume, sql.MONTHLY_REVIEW_VOLUME_SQL),
    "business_year_checkin_totals": (jobs.business_year_checkin_totals, sql.BUSINESS_YEAR_CHECKIN_TOTALS_SQL),
    "top_businesses_by_checkins": (jobs.top_businesses_by_checkins, sql.TOP_BUSINESSES_BY_CHECKINS_SQL),
    "top_categories_by_reviews": (jobs.top_categories_by_reviews, sql.TOP_CATEGORIES_BY_REVIEWS_SQL),
    "user_food_activity": (jobs.user_food_activity, sql.USER_FOOD_ACTIVITY_SQL),
    "business_rating_drift": (jobs.business_rating_drift, sql.BUSINESS_RATING_DRIFT_SQL),
    "attribute_flag_share": (jobs.attribute_flag_share, sql.ATTRIBUTE_FLAG_SHARE_SQL),
    "schedule_open_days": (jobs.schedule_open_days, sql.SCHEDULE_OPEN_DAYS_SQL),
    "category_cooccurrence": (jobs.category_cooccurrence, sql.CATEGORY_COOCCURRENCE_SQL),
    "checkin_month_share": (jobs.checkin_month_share, sql.CHECKIN_MONTH_SHARE_SQL),
    "star_distribution_by_state": (jobs.star_distribution_by_state, sql.STAR_DISTRIBUTION_BY_STATE_SQL),
    "business_monthly_review_cumulative": (
        jobs.business_monthly_review_cumulative, sql.BUSINESS_MONTHLY_REVIEW_CUMULATIVE_SQL),
    "location_shared_businesses": (jobs.location_shared_businesses, sql.LOCATION_SHARED_BUSINESSES_SQL),
    "top_reviewed_businesses": (jobs.top_reviewed_businesses, sql.TOP_REVIEWED_BUSINESSES_SQL),
    "business_year_activity": (jobs.business_year_activity, sql.BUSINESS_YEAR_ACTIVITY_SQL),
    "food_reviewers": (jobs.food_reviewers, sql.FOOD_REVIEWERS_SQL),
    "attribute_long_form": (jobs.attribute_long_form, sql.ATTRIBUTE_LONG_FORM_SQL),
    "distinct_schedules": (jobs.distinct_schedules, sql.DISTINCT_SCHEDULES_SQL),
    "business_review_summary": (jobs.business_review_summary, sql.BUSINESS_REVIEW_SUMMARY_SQL),
    "category_monthly_checkins": (jobs.category_monthly_checkins, sql.CATEGORY_MONTHLY_CHECKINS_SQL),
    "category_year_review_trend": (jobs.category_year_review_trend, sql.CATEGORY_YEAR_REVIEW_TREND_SQL),
    "price_range_rating": (jobs.price_range_rating, sql.PRICE_RANGE_RATING_SQL),
    "weekly_open_hours": (jobs.weekly_open_hours, sql.WEEKLY_OPEN_HOURS_SQL),
    "reviewer_cohort_retention": (jobs.reviewer_cohort_retention, sql.REVIEWER_COHORT_RETENTION_SQL),
    "review_word_ratings": (jobs.review_word_ratings, sql.REVIEW_WORD_RATINGS_SQL),
    "nearby_food_competition": (jobs.nearby_food_competition, sql.NEARBY_FOOD_COMPETITION_SQL),
}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, data_root, table_set, name):
    table_dir = os.path.join(data_root, table_set)
    job, query = CASES[name]
    assert_matches_sql(job(spark, table_dir), duckdb_connection(table_dir), query)
