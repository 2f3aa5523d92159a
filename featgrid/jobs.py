"""Every packaged job by name, for the command line."""

from __future__ import annotations

from featgrid.plans import csv_profiles, loads, offer_matrix, repeat_scores, shopper_features, training
from featgrid.streaming import incremental

JOBS = {
    "offer_feature_matrix": offer_matrix.offer_feature_matrix,
    "full_grid_features": offer_matrix.full_grid_features,
    "unfilled_feature_matrix": offer_matrix.unfilled_feature_matrix,
    "feature_matrix_csv_roundtrip": offer_matrix.feature_matrix_csv_roundtrip,
    "feature_dictionary": offer_matrix.feature_dictionary,
    "training_matrix_export": offer_matrix.training_matrix_export,
    "feature_coverage_report": offer_matrix.feature_coverage_report,
    "feature_matrix_invariants": offer_matrix.feature_matrix_invariants,
    "per_offer_feature_matrix": offer_matrix.per_offer_feature_matrix,
    "offer_recency_features": offer_matrix.offer_recency_features,
    "offer_repeat_rates_by_recency": offer_matrix.offer_repeat_rates_by_recency,
    "declared_feature_extract": shopper_features.declared_feature_extract,
    "example_feature_matrix": shopper_features.example_feature_matrix,
    "single_group_features": shopper_features.single_group_features,
    "group_subset_features": shopper_features.group_subset_features,
    "powerset_features": shopper_features.powerset_features,
    "per_entity_feature_matrix": shopper_features.per_entity_feature_matrix,
    "offer_exist_flags": shopper_features.offer_exist_flags,
    "sql_predicate_features": shopper_features.sql_predicate_features,
    "amount_range_features": shopper_features.amount_range_features,
    "relative_window_features": shopper_features.relative_window_features,
    "calendar_window_features": shopper_features.calendar_window_features,
    "week_lookback_features": shopper_features.week_lookback_features,
    "lookback_features": shopper_features.lookback_features,
    "lookback_sweep_features": shopper_features.lookback_sweep_features,
    "guarded_lookback_features": shopper_features.guarded_lookback_features,
    "positive_purchase_counts": shopper_features.positive_purchase_counts,
    "lookback_average_amount": shopper_features.lookback_average_amount,
    "recency_features": shopper_features.recency_features,
    "shopper_amount_profile": shopper_features.shopper_amount_profile,
    "category_min_max_amount": shopper_features.category_min_max_amount,
    "distinct_amount_sum": shopper_features.distinct_amount_sum,
    "named_aggregate_features": shopper_features.named_aggregate_features,
    "approx_distinct_brands": shopper_features.approx_distinct_brands,
    "company_feature_matrix": shopper_features.company_feature_matrix,
    "market_profile_from_csv": csv_profiles.market_profile_from_csv,
    "customer_order_features": csv_profiles.customer_order_features,
    "later_offer_repeat_scores": repeat_scores.later_offer_repeat_scores,
    "next_best_offers": repeat_scores.next_best_offers,
    "purchase_day_numbers": loads.purchase_day_numbers,
    "purchase_amount_numbers": loads.purchase_amount_numbers,
    "purchases_typed_load": loads.purchases_typed_load,
    "offer_history_load": loads.offer_history_load,
    "hot_shopper_rows": loads.hot_shopper_rows,
    "purchases_with_history": loads.purchases_with_history,
    "history_join_coverage": loads.history_join_coverage,
    "offer_lookup": loads.offer_lookup,
    "offer_shoppers_with_purchases": loads.offer_shoppers_with_purchases,
    "shopper_scalar_summary": loads.shopper_scalar_summary,
    "offer_repeat_rates": loads.offer_repeat_rates,
    "offer_lift_by_offervalue": loads.offer_lift_by_offervalue,
    "offer_response_curve": loads.offer_response_curve,
    "approx_offer_shoppers": loads.approx_offer_shoppers,
    "feature_lines_parse": training.feature_lines_parse,
    "compact_feature_parts": training.compact_feature_parts,
    "logreg_weights": training.logreg_weights,
    "repeater_sgd_weights": training.repeater_sgd_weights,
    "logreg_predictions": training.logreg_predictions,
    "prediction_metrics": training.prediction_metrics,
    "repeater_model_from_lines": training.repeater_model_from_lines,
    "repeater_model_from_purchases": training.repeater_model_from_purchases,
    "repeater_model_holdout": training.repeater_model_holdout,
    "incremental_feature_merge": incremental.incremental_feature_merge,
}
