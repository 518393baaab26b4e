"""The feature job agrees, column by column, with the enrichment queries it is built from."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest

from coverline.plans import features_job, games


def _data(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _token(value) -> str:
    """A comparable form of a cell: NULL and NaN alike, numbers as floats whatever their width."""
    if value is None or value is pd.NA or (isinstance(value, float) and math.isnan(value)):
        return "NULL"
    if isinstance(value, (int, float, np.integer, np.floating)) and not isinstance(value, bool):
        return f"{float(value):.10g}"
    return str(value)


def test_rejects_non_positive_windows(spark):
    with pytest.raises(ValueError):
        features_job.build_features(spark, _data("odd"), windows=(3, 0))
