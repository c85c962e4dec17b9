"""Time-based train/holdout split, so models are only scored on days they were not trained on."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, lit, to_date


def holdout_start(df: DataFrame, time_col: str, holdout_days: int) -> Column:
    """Return the midnight timestamp that starts the last `holdout_days` UTC days of the data."""
    start_date = df.agg(date_sub(to_date(F.max(time_col)), holdout_days - 1)).first()[0]
    return lit(start_date).cast("timestamp")
