"""Every job with a reference SQL statement gives exactly the statement's rows,
on the smallest scale and on the folder of odd rows (nulls, repeats, dirty
text)."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from platewise.jobs import insights, monitoring, restaurants, results, review_files, reviews, streams

PAIRS = {
    "alert_negative_streaks": (monitoring.alert_negative_streaks, monitoring.ALERT_NEGATIVE_STREAKS_SQL),
    "match_reviews_to_inspections": (monitoring.match_reviews_to_inspections, monitoring.MATCH_REVIEWS_TO_INSPECTIONS_SQL),
    "reviews_without_inspection": (monitoring.reviews_without_inspection, monitoring.REVIEWS_WITHOUT_INSPECTION_SQL),
    "clean_reviews": (insights.clean_reviews, insights.CLEAN_REVIEWS_SQL),
    "compare_with_last_inspection": (insights.compare_with_last_inspection, insights.COMPARE_WITH_LAST_INSPECTION_SQL),
    "review_bursts": (insights.review_bursts, insights.REVIEW_BURSTS_SQL),
    "cuisine_turnover": (insights.cuisine_turnover, insights.CUISINE_TURNOVER_SQL),
    "review_totals": (insights.review_totals, insights.REVIEW_TOTALS_SQL),
    "rank_cuisines_by_borough": (reviews.rank_cuisines_by_borough, reviews.RANK_CUISINES_BY_BOROUGH_SQL),
    "quarantine_summary": (review_files.quarantine_summary, review_files.QUARANTINE_SUMMARY_SQL),
    "project_measures": (reviews.project_measures, reviews.PROJECT_MEASURES_SQL),
    "signed_points": (reviews.signed_points, reviews.SIGNED_POINTS_SQL),
    "cuisine_stats": (reviews.cuisine_stats, reviews.CUISINE_STATS_SQL),
    "count_cuisines": (reviews.count_cuisines, reviews.COUNT_CUISINES_SQL),
    "total_reviews": (reviews.total_reviews, reviews.TOTAL_REVIEWS_SQL),
    "mean_reviews": (reviews.mean_reviews, reviews.MEAN_REVIEWS_SQL),
    "negative_pct": (reviews.negative_pct, reviews.NEGATIVE_PCT_SQL),
    "avg_points": (reviews.avg_points, reviews.AVG_POINTS_SQL),
    "filter_enough_reviews": (reviews.filter_enough_reviews, reviews.FILTER_ENOUGH_REVIEWS_SQL),
    "filter_negative_strict": (reviews.filter_negative_strict, reviews.FILTER_NEGATIVE_STRICT_SQL),
    "filter_negative_inclusive": (
        reviews.filter_negative_inclusive,
        reviews.FILTER_NEGATIVE_INCLUSIVE_SQL,
    ),
    "sort_ranking": (reviews.sort_ranking, reviews.SORT_RANKING_SQL),
    "rank_cuisines": (reviews.rank_cuisines, reviews.RANK_CUISINES_SQL),
    "rank_cuisines_inclusive": (reviews.rank_cuisines_inclusive, reviews.RANK_CUISINES_INCLUSIVE_SQL),
    "write_ranking": (reviews.write_ranking, reviews.RANK_CUISINES_SQL),
    "cuisine_stats_per_step": (reviews.cuisine_stats_per_step, reviews.CUISINE_STATS_PER_STEP_SQL),
    "join_totals": (reviews.join_totals, reviews.JOIN_TOTALS_SQL),
    "attach_totals": (reviews.attach_totals, reviews.ATTACH_TOTALS_SQL),
    "sort_each_batch": (reviews.sort_each_batch, reviews.SORT_EACH_BATCH_SQL),
    "derive_metrics": (reviews.derive_metrics, reviews.DERIVE_METRICS_SQL),
    "project_ranking": (reviews.project_ranking, reviews.PROJECT_RANKING_SQL),
    "window_totals": (reviews.window_totals, reviews.WINDOW_TOTALS_SQL),
    "trailing_cuisine_count": (reviews.trailing_cuisine_count, reviews.TRAILING_CUISINE_COUNT_SQL),
    "cuisine_rank_changes": (reviews.cuisine_rank_changes, reviews.CUISINE_RANK_CHANGES_SQL),
    "filter_date_range": (reviews.filter_date_range, reviews.FILTER_DATE_RANGE_SQL),
    "assign_intervals": (reviews.assign_intervals, reviews.ASSIGN_INTERVALS_SQL),
    "sort_reviews": (reviews.sort_reviews, reviews.SORT_REVIEWS_SQL),
    "scan_restaurants": (restaurants.scan_restaurants, restaurants.SCAN_RESTAURANTS_SQL),
    "unnest_grades": (restaurants.unnest_grades, restaurants.UNNEST_GRADES_SQL),
    "filter_grades": (restaurants.filter_grades, restaurants.FILTER_GRADES_SQL),
    "project_reviews": (restaurants.project_reviews, restaurants.PROJECT_REVIEWS_SQL),
    "epoch_seconds": (restaurants.epoch_seconds, restaurants.EPOCH_SECONDS_SQL),
    "label_evaluation": (restaurants.label_evaluation, restaurants.LABEL_EVALUATION_SQL),
    "prepare_reviews": (restaurants.prepare_reviews, restaurants.PREPARE_REVIEWS_SQL),
    "rank_cuisines_from_documents": (
        restaurants.rank_cuisines_from_documents,
        restaurants.RANK_CUISINES_FROM_DOCUMENTS_SQL,
    ),
    "slice_review_counts": (restaurants.slice_review_counts, restaurants.SLICE_REVIEW_COUNTS_SQL),
    "label_time_slices": (restaurants.label_time_slices, restaurants.LABEL_TIME_SLICES_SQL),
    "parse_review_json": (review_files.parse_review_json, review_files.PARSE_REVIEW_JSON_SQL),
    "scan_reviews": (review_files.scan_reviews, review_files.SCAN_REVIEWS_SQL),
    "invalid_review_lines": (review_files.invalid_review_lines, review_files.INVALID_REVIEW_LINES_SQL),
    "rank_cuisines_from_files": (
        review_files.rank_cuisines_from_files,
        review_files.RANK_CUISINES_FROM_FILES_SQL,
    ),
    "drop_empty_batches": (results.drop_empty_batches, results.DROP_EMPTY_BATCHES_SQL),
    "number_time_steps": (results.number_time_steps, results.NUMBER_TIME_STEPS_SQL),
    "compact_results": (results.compact_results, results.COMPACT_RESULTS_SQL),
    "consolidate_results": (results.consolidate_results, results.CONSOLIDATE_RESULTS_SQL),
    "rank_cuisines_per_batch": (streams.rank_cuisines_per_batch, streams.RANK_CUISINES_PER_BATCH_SQL),
    "write_batch_results": (streams.write_batch_results, streams.RANK_CUISINES_PER_BATCH_SQL),
    "preview_top10": (streams.preview_top10, streams.PREVIEW_TOP10_SQL),
    "rank_cuisines_per_window": (streams.rank_cuisines_per_window, streams.RANK_CUISINES_PER_WINDOW_SQL),
    "rank_cuisines_per_sliding_window": (
        streams.rank_cuisines_per_sliding_window,
        streams.RANK_CUISINES_PER_SLIDING_WINDOW_SQL,
    ),
    "rank_cuisines_per_window_late_rows": (
        streams.rank_cuisines_per_window_late_rows,
        streams.RANK_CUISINES_PER_WINDOW_LATE_ROWS_SQL,
    ),
    "stream_batch_stats": (streams.stream_batch_stats, streams.STREAM_BATCH_STATS_SQL),
    "stream_tumbling_stats": (streams.stream_tumbling_stats, streams.STREAM_TUMBLING_STATS_SQL),
    "stream_sliding_stats": (streams.stream_sliding_stats, streams.STREAM_SLIDING_STATS_SQL),
    "stream_count_by_window": (streams.stream_count_by_window, streams.STREAM_COUNT_BY_WINDOW_SQL),
    "stream_reviews": (streams.stream_reviews_from_files, streams.STREAM_REVIEWS_SQL),
    "rank_cuisines_per_file_batch": (
        streams.rank_cuisines_per_file_batch,
        streams.RANK_CUISINES_PER_FILE_BATCH_SQL,
    ),
    "rank_cuisines_per_window_from_files": (
        streams.rank_cuisines_per_window_from_files,
        streams.RANK_CUISINES_PER_WINDOW_FROM_FILES_SQL,
    ),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, data_root, folder, name):
    job, sql = PAIRS[name]
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), data_dir, sql)
