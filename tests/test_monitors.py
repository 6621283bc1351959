"""Quality monitors against plain computations."""

import datetime as dt
import os

import pandas as pd
import pytest

from mercata.plans import forecasting
from table_helpers import data_dir


def test_store_model_beats_weekday_means(spark):
    got = forecasting.store_model_acceptance(spark, data_dir("sf0.01")).toPandas()
    assert len(got) == 1 and got.accepted[0] and got["rows"][0] > 0
    sales = pd.read_parquet(os.path.join(data_dir("sf0.01"), "store_sales.parquet"))
    assert (sales.DayOfWeek.dropna() == pd.to_datetime(sales.Date).dt.weekday[sales.DayOfWeek.notna()] + 1).all()
