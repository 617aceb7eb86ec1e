"""Every job by name, with the sink format its report is written in.

``python -m basalt.plans.catalog NAME ROOT OUT`` runs one job over the tables
in ROOT and writes its result to OUT, a new folder.
"""

from __future__ import annotations

import sys

from basalt.plans import retail, corpus, baskets, readings, calls, food, trips, shapes, cards, trip_models, ticks, tick_streams
from basalt.sources.files import write_csv, write_records

# name -> (job, sink).  "csv" and "records" write one file and are for small reports; "csv_parts",
# "record_parts" and "parquet" write in parallel; "tables" writes one Parquet folder per value of the first column.
JOBS = {
    "trailing_category_revenue": (retail.trailing_category_revenue, "csv"),
    "weekly_sku_quantity": (retail.weekly_sku_quantity, "csv"),
    "sku_four_week_trend": (retail.sku_four_week_trend, "csv_parts"),
    "sales_report_validation": (retail.sales_report_validation, "parquet"),
    "sales_report_quarantine": (retail.sales_report_quarantine, "parquet"),
    "initial_letter_word_count": (corpus.initial_letter_word_count, "records"),
    "basket_item_counts": (baskets.basket_item_counts, "record_parts"),
    "basket_cost": (baskets.basket_cost, "record_parts"),
    "shared_basket_items": (baskets.shared_basket_items, "record_parts"),
    "distinct_basket_items": (baskets.distinct_basket_items, "record_parts"),
    "pair_support_counts": (baskets.pair_support_counts, "csv_parts"),
    "apriori_frequent_itemsets": (baskets.apriori_frequent_itemsets, "parquet"),
    "basket_association_rules": (baskets.basket_association_rules, "parquet"),
    "basket_bundle_support": (baskets.basket_bundle_support, "parquet"),
    "group_mean_upper_median": (readings.group_mean_upper_median, "record_parts"),
    "kmeans_1d_step": (readings.kmeans_1d_step, "parquet"),
    "kmeans_1d_until_stable": (readings.kmeans_1d_until_stable, "csv"),
    "points_by_distance": (readings.points_by_distance, "parquet"),
    "dense_value_histogram": (readings.dense_value_histogram, "records"),
    "long_calls_by_caller": (calls.long_calls_by_caller, "record_parts"),
    "tagged_records_split": (food.tagged_records_split, "tables"),
    "food_inner_join": (food.food_inner_join, "record_parts"),
    "food_left_join": (food.food_left_join, "record_parts"),
    "food_right_join": (food.food_right_join, "record_parts"),
    "food_full_join": (food.food_full_join, "record_parts"),
    "trip_profile": (trips.trip_profile, "csv"),
    "trip_column_report": (trips.trip_column_report, "csv"),
    "trip_duration_log_histogram": (trips.trip_duration_log_histogram, "csv"),
    "longest_trips_top5": (trips.longest_trips_top5, "csv"),
    "fastest_trips_top5": (trips.fastest_trips_top5, "csv"),
    "trip_row_sample": (trips.trip_row_sample, "csv_parts"),
    "trip_holdout_split": (trips.trip_holdout_split, "csv_parts"),
    "flag_frequency_index": (trips.flag_frequency_index, "csv"),
    "trip_categorical_features": (trips.trip_categorical_features, "csv_parts"),
    "trip_duration_consistency": (trips.trip_duration_consistency, "csv_parts"),
    "trip_feature_dedup": (trips.trip_feature_dedup, "parquet"),
    "trip_calendar_features": (trips.trip_calendar_features, "parquet"),
    "trip_distance_speed": (trips.trip_distance_speed, "parquet"),
    "suspect_trip_flags": (trips.suspect_trip_flags, "parquet"),
    "trip_iqr_filter": (trips.trip_iqr_filter, "csv_parts"),
    "trip_mad_filter": (trips.trip_mad_filter, "csv_parts"),
    "trip_log_mad_filter": (trips.trip_log_mad_filter, "csv_parts"),
    "trip_log_mad_filter_approx": (trips.trip_log_mad_filter_approx, "csv_parts"),
    "trips_touching_zones": (trips.trips_touching_zones, "csv_parts"),
    "trip_zone_flows": (trips.trip_zone_flows, "csv"),
    "trip_feature_drift": (trips.trip_feature_drift, "csv"),
    "shape_overlap_pairs": (shapes.shape_overlap_pairs, "csv_parts"),
    "shape_overlap_groups": (shapes.shape_overlap_groups, "csv_parts"),
    "shape_vertex_order": (shapes.shape_vertex_order, "parquet"),
    "non_rectangular_shapes": (shapes.non_rectangular_shapes, "csv_parts"),
    "shape_bounding_boxes": (shapes.shape_bounding_boxes, "parquet"),
    "box_overlap_pairs": (shapes.box_overlap_pairs, "csv_parts"),
    "box_polygon_overlap_diff": (shapes.box_polygon_overlap_diff, "csv_parts"),
    "card_txn_clean": (cards.card_txn_clean, "parquet"),
    "card_missing_counts": (cards.card_missing_counts, "csv"),
    "card_feature_moments": (cards.card_feature_moments, "csv"),
    "card_feature_standardize": (cards.card_feature_standardize, "parquet"),
    "fraud_minibatch_logistic": (cards.fraud_minibatch_logistic, "csv_parts"),
    "fraud_lbfgs_sgd_search": (cards.fraud_lbfgs_sgd_search, "csv"),
    "fraud_scaled_logistic": (cards.fraud_scaled_logistic, "csv_parts"),
    "fraud_search_test_report": (cards.fraud_search_test_report, "csv"),
    "trip_best_split": (trip_models.trip_best_split, "csv"),
    "trip_rank_tree_model": (trip_models.trip_rank_tree_model, "csv_parts"),
    "trip_tree_log_mad": (trip_models.trip_tree_log_mad, "csv_parts"),
    "trip_tree_indexed_features": (trip_models.trip_tree_indexed_features, "csv_parts"),
    "trip_tree_cross_validation": (trip_models.trip_tree_cross_validation, "csv"),
    "trip_rank_tree_report": (trip_models.trip_rank_tree_report, "csv"),
    "trip_tree_log_mad_report": (trip_models.trip_tree_log_mad_report, "csv"),
    "tick_decode": (ticks.tick_decode, "parquet"),
    "tick_time_alignment": (ticks.tick_time_alignment, "parquet"),
    "tick_window_stats_batch": (ticks.tick_window_stats_batch, "parquet"),
    "tick_quarantine": (ticks.tick_quarantine, "parquet"),
    "tick_return_correlations": (ticks.tick_return_correlations, "csv_parts"),
    "tick_window_stats_stream": (tick_streams.tick_window_stats_stream, "parquet"),
    "tick_zscore_stream": (tick_streams.tick_zscore_stream, "parquet"),
    "tick_late_tick_audit": (tick_streams.tick_late_tick_audit, "csv"),
    "tick_window_stats_flat_stream": (tick_streams.tick_window_stats_flat_stream, "parquet"),
}


def run(spark, name: str, root: str, out: str) -> None:
    job, sink = JOBS[name]
    df = job(spark, root)
    if sink == "csv":
        write_csv(df, out, single_file=True)
    elif sink == "csv_parts":
        write_csv(df, out)
    elif sink == "records":
        write_records(df, out, single_file=True)
    elif sink == "record_parts":
        write_records(df, out)
    elif sink == "tables":
        df.write.partitionBy(df.columns[0]).parquet(out)
    else:
        df.write.parquet(out)


def main(argv: list[str]) -> None:
    from basalt.session import build_session
    name, root, out = argv
    run(build_session(), name, root, out)


if __name__ == "__main__":
    main(sys.argv[1:])
