"""CSV output and input: header, key order, replacement, exact round trip."""

from __future__ import annotations

import glob
import math
import os

from pyspark.sql import types as T


def test_prediction_file_job_replaces_its_earlier_output(spark, data_dir_root):
    from tabflow.plans import passengers
    from tabflow.sources.tables import unlabelled_passengers

    data = f"{data_dir_root}/sf0.001"
    first = passengers.write_predictions_csv(spark, data).count()
    second = passengers.write_predictions_csv(spark, data)
    assert first == second.count() == unlabelled_passengers(spark, data).count()
    assert second.inputFiles() and all("rule_predictions" in f for f in second.inputFiles())
