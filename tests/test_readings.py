"""Reading jobs against their reference SQL on the sf0.01 tables."""

import pytest

from compare import check, data_dir
from cyclewise.plans import readings as R

CASES = [
    (R.curated_readings, R.CURATED_READINGS_SQL),
    (R.reading_quality, R.READING_QUALITY_SQL),
    (R.null_columns, R.DROP_NULL_COLUMNS_SQL),
    (R.low_variance_columns, R.DROP_LOW_VARIANCE_SQL),
    (R.preview_readings, R.PREVIEW_READINGS_SQL),
    (R.unit_lifetimes, R.UNIT_LIFETIME_SQL),
    (R.labelled_readings, R.LABEL_RUL_SQL),
    (R.unit_history, R.UNIT_HISTORY_SQL),
    (R.holdout_rows, R.HOLDOUT_SPLIT_SQL),
    (R.engine_split, R.GROUP_SPLIT_SQL),
    (R.tail_validation_split, R.TAIL_SPLIT_SQL),
    (R.kfold_rows, R.KFOLD_ASSIGN_SQL),
    (R.minmax_scaled, R.MINMAX_SCALE_SQL),
    (R.standardised_from_train, R.SCALE_FROM_TRAIN_SQL),
    (R.saved_scaler, R.SAVE_SCALER_SQL),
    (R.scaled_target, R.SCALE_TARGET_SQL),
    (R.training_table, R.PREPARE_TRAINING_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql):
    folder = data_dir("sf0.01")
    check(job(spark, folder), sql, folder)
