"""The health of air sensors, judged by the other sensors of their city, and what they will measure next."""

from __future__ import annotations

import datetime
import math
from itertools import product

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanflux import config as C
from urbanflux.operators.stations import FORECAST_WEATHER

SENSOR = ("sensor_id", "pollutant", "city")
# A shift counts when the two levels differ by more than so many times the spread around them.
SHIFT_SPREADS = 3.0


def sensor_gaps(clean: DataFrame) -> DataFrame:
    """Each sensor's daily mean minus the median of the other sensors of its city, pollutant and date.

    The median without one's own value lies next to the middle of all values, so three middle
    values per group tell it for every sensor. Dates without other sensors are left out.
    """
    daily = clean.groupBy(*SENSOR, "date").agg(F.avg("value").alias("value"))
    group = Window.partitionBy("city", "pollutant", "date")
    ranked = daily.select("*", F.row_number().over(group.orderBy("value", "sensor_id")).alias("rank"),
                          F.count("*").over(group).alias("n"))
    half = F.floor(F.col("n") / 2)
    middle = ranked.select("*", *[F.max(F.when(F.col("rank") == half + k, F.col("value"))).over(group).alias(f"m{k}")
                                  for k in range(3)]).where(F.col("n") > 1)
    lower = F.when(F.col("rank") <= half, F.col("m1")).otherwise(F.col("m0"))
    upper = F.when(F.col("rank") <= half + 1, F.col("m2")).otherwise(F.col("m1"))
    median = F.when(F.col("n") % 2 == 0, lower).otherwise((lower + upper) / 2)
    return middle.select(*SENSOR, "date", (F.col("value") - median).alias("gap"))


def air_sensor_drift(clean: DataFrame, min_days: int = 10, min_part: int = 5) -> DataFrame:
    """Whether and when each sensor's level shifted against the others of its city.

    The dates of a sensor are split in two where the gaps lie closest to the two parts' means; the
    earliest such split counts. Sensors with gaps on fewer than ``min_days`` dates are left out.
    Sums run over gaps less their mean, which keeps them exact enough for steady sensors.
    """
    own = Window.partitionBy(*SENSOR)
    gaps = sensor_gaps(clean).select("*", F.count("*").over(own).alias("n_days"), F.avg("gap").over(own).alias("mean"))
    until = own.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    off = F.col("gap") - F.col("mean")
    splits = gaps.where(F.col("n_days") >= min_days).select(
        *SENSOR, "date", "n_days", "mean", F.count("*").over(until).alias("n_before"),
        F.sum(off).over(until).alias("before"), F.sum(off * off).over(own).alias("squares"))
    n_after = F.col("n_days") - F.col("n_before")
    usable = splits.where((F.col("n_before") >= min_part) & (n_after >= min_part)).withColumn(
        "explained", F.col("before") * F.col("before") * (1 / F.col("n_before") + 1 / n_after))
    best = usable.groupBy(*SENSOR).agg(F.min_by(F.struct("*"), F.struct(-F.col("explained"), F.col("date"))).alias("best"))
    split = best.select("best.*")
    spread = F.sqrt(F.greatest(F.lit(0.0), F.col("squares") - F.col("explained")) / F.col("n_days"))
    low, high = F.col("mean") + F.col("before") / F.col("n_before"), F.col("mean") - F.col("before") / n_after
    drifted = (F.abs(low - high) > SHIFT_SPREADS * spread) & (F.abs(low - high) > 1e-9)
    return split.select(*SENSOR, "n_days", drifted.alias("drifted"), F.when(drifted, F.col("date")).alias("changed_on"),
                        F.when(drifted, low).alias("gap_before"), F.when(drifted, high).alias("gap_after"))


def pollution_forecast(clean: DataFrame, daily_weather: DataFrame, test_days: int = 7) -> DataFrame:
    """Predict each sensor's daily mean over the last ``test_days`` dates, and warn where it passes the limit.

    A prediction is the mean of the sensor's earlier days, plus a linear effect of how far the latest
    of them lay from that mean and of the day's weather in its city, beside the weather of the latest day. The effects are
    fitted per pollutant on the dates before the test dates. A new sensor gets the mean of its
    pollutant, a new pollutant half its limit, and unknown weather counts as average.
    """
    days = clean.groupBy("sensor_id", "pollutant", "date").agg(F.avg("value").alias("value"), F.min("city").alias("city"))
    last_day = days.agg(F.max("date")).first()[0] or datetime.date(1970, 1, 1)
    is_past = F.col("date") <= F.lit(last_day - datetime.timedelta(days=test_days))
    past = F.when(is_past, F.col("value"))
    sensor = Window.partitionBy("sensor_id", "pollutant")
    levels = days.groupBy("pollutant").agg(F.avg(past).alias("level"), F.stddev(past).alias("spread"))
    half_limit = F.create_map(*[F.lit(x) for name, limit in C.INDEX_LIMITS.items() for x in (name, limit / 2)])[F.col("pollutant")]
    averages = daily_weather.agg(*[F.avg(c).alias(c) for c in FORECAST_WEATHER]).first()
    weather = daily_weather.select("city", "date", *FORECAST_WEATHER)
    before = sensor.orderBy("date")
    week = F.avg("value").over(before.rowsBetween(-7, -1))
    shifts = [F.coalesce(F.col(c) - F.lit(averages[c]), F.lit(0.0)).alias(c) for c in FORECAST_WEATHER]
    rows = (days.join(weather, ["city", "date"], "left").join(levels, "pollutant")
            .withColumn("usual", F.coalesce(F.avg("value").over(before.rowsBetween(Window.unboundedPreceding, -1)), "level", half_limit))
            .withColumn("spread", F.when(F.col("spread") > 0, F.col("spread")).otherwise(1.0))
            .select("sensor_id", "pollutant", "date", "value", "usual", "spread", *shifts,
                    *[F.coalesce((value - F.col("usual")) / F.col("spread"), F.lit(0.0)).alias(name) for name, value in {
                        "off": F.col("value"), "off_last": F.lag("value").over(before), "off_week": week}.items()])
            .select("*", *[F.coalesce(F.lag(c).over(before), F.lit(0.0)).alias(f"{c}_last") for c in FORECAST_WEATHER]))

    inputs = ("off_last", "off_week", *FORECAST_WEATHER, *[f"{c}_last" for c in FORECAST_WEATHER])
    effects = {f"x{k}": F.when(F.col("pollutant") == p, F.col(c)).otherwise(0.0)
               for k, (p, c) in enumerate(product(C.POLLUTANTS, inputs))}
    training = rows.where(is_past).select("off", *[value.alias(name) for name, value in effects.items()])
    n_training, effect = training.count(), F.lit(0.0)
    if n_training:
        # Effects no larger than chance gives among so many inputs and rows become 0.
        chance = math.sqrt(2 * math.log(len(effects)) / n_training)
        features = VectorAssembler(inputCols=list(effects), outputCol="features")
        model = LinearRegression(featuresCol="features", labelCol="off", regParam=chance, elasticNetParam=1.0,
                                 fitIntercept=False, solver="normal").fit(features.transform(training))
        effect = sum((value * float(w) for value, w in zip(effects.values(), model.coefficients) if w), effect)
    predicted = F.greatest(F.lit(0.0), F.col("usual") + effect * F.col("spread"))
    limit = F.create_map(*[F.lit(x) for pair in C.EPISODE_LIMITS.items() for x in pair])[F.col("pollutant")]
    return rows.where(~is_past).select("sensor_id", "pollutant", "date", "value", predicted.alias("predicted_value")).withColumn(
        "warning", F.coalesce(F.col("predicted_value") > limit, F.lit(False)))
