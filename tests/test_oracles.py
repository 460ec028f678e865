"""Each job against its SQL restatement, on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest

from candela.plans import candle_reports as cr
from candela.plans import page_reports as pr
from candela.plans import training_reports as tr
from tests.compare import diff, duck, rows_of_duck, rows_of_spark

# Each job with the SQL statement of what it returns.
JOBS = {
    "resume_cursor": (cr.resume_cursor, cr.RESUME_CURSOR_SQL),
    "candle_key_conflicts": (cr.candle_key_conflicts, cr.CANDLE_KEY_CONFLICTS_SQL),
    "candle_table_summary": (cr.candle_table_summary, cr.CANDLE_TABLE_SUMMARY_SQL),
    "first_candles_per_series": (cr.first_candles_per_series, cr.FIRST_CANDLES_PER_SERIES_SQL),
    "candle_gap_report": (cr.candle_gap_report, cr.CANDLE_GAP_REPORT_SQL),
    "candles_at_interval": (cr.candles_at_interval, cr.CANDLES_AT_INTERVAL_SQL),
    "candle_upsert_from_trades": (cr.candle_upsert_from_trades, cr.CANDLE_UPSERT_FROM_TRADES_SQL),
    "trade_dedup_report": (cr.trade_dedup_report, cr.TRADE_DEDUP_REPORT_SQL),
    "daily_taker_share": (cr.daily_taker_share, cr.DAILY_TAKER_SHARE_SQL),
    "top_symbols_by_quote_volume": (cr.top_symbols_by_quote_volume, cr.TOP_SYMBOLS_BY_QUOTE_VOLUME_SQL),
    "prediction_accuracy": (tr.prediction_accuracy, tr.PREDICTION_ACCURACY_SQL),
    "confusion_matrix": (tr.confusion_matrix, tr.CONFUSION_MATRIX_SQL),
    "drop_duplicate_training_rows": (tr.drop_duplicate_training_rows, tr.DROP_DUPLICATE_TRAINING_ROWS_SQL),
    "forward_fill_training": (tr.forward_fill_training, tr.FORWARD_FILL_TRAINING_SQL),
    "clean_training_rows": (tr.clean_training_rows, tr.CLEAN_TRAINING_ROWS_SQL),
    "add_features": (tr.add_features, tr.ADD_FEATURES_SQL),
    "train_test_split": (tr.train_test_split, tr.TRAIN_TEST_SPLIT_SQL),
    "train_test_split_exact": (tr.train_test_split_exact, tr.TRAIN_TEST_SPLIT_EXACT_SQL),
    "minmax_normalize_training": (tr.minmax_normalize_training, tr.MINMAX_NORMALIZE_TRAINING_SQL),
    "fetch_retry_summary": (pr.fetch_retry_summary, pr.FETCH_RETRY_SUMMARY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables under {data_root}")
    job, sql = JOBS[name]
    got = rows_of_spark(job(spark, path))
    want = rows_of_duck(duck(path), sql)
    assert got == want, diff(got, want)
