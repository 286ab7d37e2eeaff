"""Registry of jobs that can be run by name. Each takes a SparkSession and a data directory."""

from buyerlens.plans.audiences import campaigns
from buyerlens.plans.balance import history, reports, requests
from buyerlens.plans.evaluation import areas, audits, calibration, decisions, monitoring
from buyerlens.plans.features import profiles
from buyerlens.plans.scoring import inspection, maintenance, serving
from buyerlens.plans.snapshots import events, loading, repair, upkeep
from buyerlens.plans.training import (
    backfill,
    catalog_run,
    daily,
    experiments,
    next_day,
    publishing,
    selection,
)
from buyerlens.plans.training_sets import builders, rolling
from buyerlens.streaming import current_profiles, ingest, ratios, retraining, scoring

JOBS_BY_TOPIC = {
    "Snapshots": (
        loading.load_daily_snapshot,
        loading.labels_to_long,
        loading.catalog_snapshot_table,
        loading.union_snapshot_sources,
        upkeep.validate_snapshots,
        upkeep.replace_redelivered_days,
        upkeep.snapshot_arrival_delays,
        repair.recover_damaged_window,
        repair.unify_snapshot_history,
        events.snapshots_from_events,
    ),
    "Class balance": (
        reports.class_ratio_report,
        reports.positive_share_report,
        reports.window_day_audit,
        reports.window_class_ratio,
        reports.segment_positive_rates,
        history.window_ratio_backfill,
        history.approx_window_reach,
        requests.run_requested_windows,
    ),
    "Training sets": (
        builders.build_training_sets,
        builders.build_strided_training_sets,
        builders.downsample_split_given_ratio,
        builders.user_level_split,
        builders.latest_example_per_user,
        rolling.advance_training_window,
    ),
    "Features": (
        profiles.assemble_feature_vectors,
        profiles.feature_bin_edges,
        profiles.feature_drift,
        profiles.single_feature_auc,
    ),
    "Training": (
        daily.train_category_models,
        daily.train_strided_models,
        catalog_run.train_catalog_categories,
        backfill.resume_category_training,
        next_day.fit_save_reload_score,
        next_day.train_region_models,
        selection.train_with_early_stopping,
        selection.tune_tree_settings,
        experiments.np_ratio_sweep,
        experiments.compare_example_methods,
        experiments.walk_forward_backtest,
        publishing.publish_model_tables,
    ),
    "Evaluation": (
        areas.write_model_summaries,
        areas.binned_auc,
        areas.segment_auc,
        areas.compare_successive_runs,
        areas.bootstrap_pr_auc_interval,
        decisions.roc_pr_curves,
        decisions.lift_by_decile,
        decisions.choose_decision_threshold,
        calibration.calibration_after_downsampling,
        calibration.fit_sigmoid_calibration,
        audits.split_audit,
        audits.served_score_quality,
        monitoring.score_drift,
        monitoring.serving_coverage,
    ),
    "Stored models": (
        serving.score_daily_snapshots,
        serving.attribute_score_shift,
        inspection.evaluate_saved_models,
        inspection.loss_by_boosting_round,
        inspection.explain_scores,
        inspection.permutation_importance,
        maintenance.models_needing_retraining,
        maintenance.refresh_leaf_values,
        maintenance.validate_saved_models,
    ),
    "Audiences": (
        campaigns.export_top_audiences,
        campaigns.approx_audience_cutoffs,
        campaigns.best_category_per_user,
        campaigns.audience_overlap,
        campaigns.merge_current_scores,
    ),
    "Streams": (
        ingest.stream_snapshot_ingest,
        ratios.stream_daily_class_ratio,
        ratios.stream_rolling_window_ratio,
        current_profiles.stream_latest_profiles,
        scoring.stream_score_deliveries,
        scoring.stream_score_outcomes,
        retraining.stream_retrain_and_promote,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}
