"""Entry points that train and evaluate each model on a lake or an archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewlake.layers import Layers
from viewlake.learning import conversion, forecast, recommend, shapes

# Train/test split dates: models train on earlier data and are evaluated on data from these dates onwards.
# They only suit the sample archives, so the CLI never uses them as defaults.
DEFAULT_CUTOFF = date(2026, 5, 15)
DEFAULT_FORECAST_START = date(2026, 5, 24)


def conversion_propensity(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the conversion label and predicted probability for each play on or after ``cutoff``."""
    return conversion.score_conversions(
        Layers.open(spark, folder).plays(*conversion.INPUT_COLUMNS), cutoff
    )


def daily_loads_forecast(
    spark: SparkSession, folder: str, start: date = DEFAULT_FORECAST_START
) -> DataFrame:
    """Return a one-week load forecast per media, with a historical mean baseline and actual loads."""
    return forecast.forecast_loads(Layers.open(spark, folder).media_days(), start)


def media_recommendations(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend five unplayed videos per viewer and flag those the viewer later played."""
    return recommend.backtest(
        Layers.open(spark, folder).traceable_plays("event_key"), cutoff
    )
