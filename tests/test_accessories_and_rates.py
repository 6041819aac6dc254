"""Accessory staging and class rate history against their reference SQL."""

import os

import pytest

from compare import diff, duck
from yardstar.plans import history, staging


@pytest.mark.parametrize("job, sql", [
    (staging.stage_accessories, staging.staged_table_sql("acessorios")),
    (staging.stage_vehicle_accessories, staging.VEHICLE_ACCESSORIES_SQL),
    (history.class_rate_history, history.CLASS_RATE_HISTORY_SQL)])
def test_job_equals_reference_sql(spark, job, sql):
    for scale in ("sf0.001", "sf0.01"):
        folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
        assert diff(job(spark, folder), duck(folder, sql)) == []
