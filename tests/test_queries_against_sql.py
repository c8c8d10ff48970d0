"""Compare every query that has an exact result against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ridelens.plans import (
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    files,
    files_sql,
    labels,
    labels_sql,
    quality,
    quality_sql,
    scoring,
    scoring_sql,
    signals,
    signals_sql,
    streams,
    streams_sql,
    trips,
    trips_sql,
)
from tests.support import TINY_SLICES_CONF, assert_same_rows, run_sql, settings

REFERENCE_SQL_BY_QUERY = {
    signals.reading_sequence: signals_sql.READING_SEQUENCE,
    signals.gyro_enrich: signals_sql.GYRO_SIGNALS,
    signals.gyro_enrich_known_bias: signals_sql.GYRO_SIGNALS_WITH_KNOWN_BIAS,
    signals.accel_enrich: signals_sql.ACCELERATION_SIGNALS,
    signals.diff_enrich: signals_sql.DIFFERENCE_SIGNALS,
    signals.enriched_readings: signals_sql.ENRICHED_READINGS,
    signals.labelled_readings: signals_sql.LABELLED_READINGS,
    signals.scaled_channels: signals_sql.SCALED_CHANNELS,
    signals.trip_turn_summary: signals_sql.TURN_SUMMARY,
    signals.speed_resample: signals_sql.RESAMPLED_SPEED,
    signals.trip_lookup: signals_sql.LARGEST_TRIP,
    signals.trip_previews: signals_sql.TRIP_PREVIEWS,
    signals.trip_series: signals_sql.TRIP_SERIES,
    trips.trip_features: trips_sql.TRIP_FEATURES,
    trips.labelled_trip_features: trips_sql.LABELLED_TRIP_FEATURES,
    trips.trip_profiles: trips_sql.TRIP_PROFILES,
    trips.trip_sequences: trips_sql.TRIP_SEQUENCES,
    trips.trip_features_upsert: trips_sql.MERGED_TRIP_FEATURES,
    trips.trip_features_second_upsert: trips_sql.TWICE_MERGED_TRIP_FEATURES,
    labels.resolved_labels: labels_sql.RESOLVED_LABELS,
    labels.label_balance: labels_sql.LABEL_BALANCE,
    labels.duplicate_labels: labels_sql.DUPLICATE_LABELS,
    labels.unmatched_trips: labels_sql.UNMATCHED_TRIPS,
    labels.join_cardinality_check: labels_sql.JOIN_CARDINALITY,
    quality.dataset_counts: quality_sql.DATASET_COUNTS,
    quality.reading_quality_report: quality_sql.SENSOR_REPORT,
    quality.unusable_trips: quality_sql.UNUSABLE_TRIPS,
    quality.sequence_coverage: quality_sql.SEQUENCE_COVERAGE,
    exploration.correlation_matrices: exploration_sql.CORRELATION_MATRICES,
    exploration.label_correlations: exploration_sql.LABEL_CORRELATIONS,
    exploration.label_share_by_duration: exploration_sql.LABEL_SHARE_BY_DURATION,
    exploration.standardized_features: exploration_sql.STANDARDIZED_FEATURES,
    exploration.duration_histogram: exploration_sql.DURATION_HISTOGRAM,
    exploration.duration_density: exploration_sql.DURATION_DENSITY,
    exploration.logging_interval_histogram: exploration_sql.LOGGING_INTERVAL_HISTOGRAM,
    exploration.logging_interval_density: exploration_sql.LOGGING_INTERVAL_DENSITY,
    exploration.trip_length_histogram: exploration_sql.TRIP_LENGTH_HISTOGRAM,
    exploration.gyro_histograms: exploration_sql.GYRO_HISTOGRAMS,
    exploration.approx_gyro_density: exploration_sql.GYRO_DENSITY,
    exploration.score_histogram: exploration_sql.SCORE_HISTOGRAM,
    exploration.exploration_report_job: exploration_sql.REPORT_TABLE_SIZES,
    evaluation.evaluate_job: evaluation_sql.EVALUATION,
    evaluation.predictions_with_labels: evaluation_sql.PREDICTIONS_WITH_LABELS,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.auc_by_duration: evaluation_sql.AUC_BY_DURATION,
    evaluation.reading_level_auc: evaluation_sql.READING_LEVEL_AUC,
    evaluation.top_scored_readings: evaluation_sql.TOP_SCORED_READINGS,
    evaluation.top_scores_wide: evaluation_sql.TOP_SCORES,
    evaluation.unsafe_episodes: evaluation_sql.UNSAFE_EPISODES,
    files.feature_folder_scan: files_sql.FOLDER_READINGS,
    files.feature_bad_lines: files_sql.BAD_LINES,
    files.feature_glob_scan: files_sql.READINGS_BY_PATTERN,
    files.feature_folder_first_files: files_sql.TRIPS_OF_FIRST_FILES,
    files.feature_file_audit: files_sql.FILE_AUDIT,
    files.feature_drift_job: files_sql.FEATURE_DRIFT,
    files.label_folder_scan: files_sql.FOLDER_LABELS,
    files.prediction_csv_export: files_sql.PREDICTION_LINES,
    scoring.saved_model_check: scoring_sql.LOADER_VERDICTS,
    scoring.forest_scores: scoring_sql.FOREST_SCORES,
    scoring.network_scores: scoring_sql.NETWORK_SCORES,
    scoring.stack_scores: scoring_sql.STACK_SCORES,
    scoring.trip_embeddings: scoring_sql.TRIP_EMBEDDINGS,
    scoring.stack_features: scoring_sql.STACK_FEATURES,
    scoring.predict_job: scoring_sql.FOLDER_PREDICTIONS,
    scoring.prediction_upsert: scoring_sql.MERGED_FOREST_SCORES,
    scoring.prediction_publish_job: scoring_sql.PUBLISHED_EDITIONS,
    scoring.trip_score_reasons: scoring_sql.SCORE_REASONS,
    streams.stream_folder_ingest: streams_sql.INGESTED_TRIPS,
    streams.stream_trip_summary: streams_sql.TRIP_SUMMARY,
    streams.stream_label_upsert: streams_sql.LABEL_SUMMARY,
    streams.stream_driving_alerts: streams_sql.DRIVING_ALERTS,
    streams.stream_top_scores: evaluation_sql.COUNTED_TOP_SCORES,
    streams.stream_trip_scores: streams_sql.COUNTED_FOREST_SCORES,
}

# Spark session config to use for each input fixture.
CONF_BY_INPUT_FIXTURE = {
    "small_folder": {},
    "awkward_folder": TINY_SLICES_CONF,
    "empty_folder": {},
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since query planning dominates runtime at this data size."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    folders = {name: request.getfixturevalue(name) for name in CONF_BY_INPUT_FIXTURE}

    def run_query(query, folder):
        session = spark.newSession()
        with settings(session, CONF_BY_INPUT_FIXTURE[folder]):
            return query(session, folders[folder]).toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (case["query"], case["folder"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", CONF_BY_INPUT_FIXTURE)
@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_sql(request, results, query, folder):
    expected = run_sql(request.getfixturevalue(folder), REFERENCE_SQL_BY_QUERY[query])
    assert_same_rows(results[query, folder].result(), expected)
