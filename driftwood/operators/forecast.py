"""Forecasts of how long vessels under way still take to reach port.

The model knows how long each vessel's voyages usually last, and a random
forest on where a vessel stands now: the time since it left, how far it is
from the port it left, how fast it moves towards that port or away from it.
Nothing later than the position itself enters a forecast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.values import haversine_nm

FEATURES = ("hours_out", "usual_hours", "usual_left", "distance_nm", "homing_knots", "sog")


def _hours(start: str, end: str):
    return (F.unix_micros(end) - F.unix_micros(start)) / 3.6e9


def voyage_positions(sailed: DataFrame, calls: DataFrame, voyages: DataFrame) -> DataFrame:
    """One row per point strictly between departure and arrival, with its true ``hours_left``.

    ``sailed`` holds the points of :func:`driftwood.operators.harbours.underway`.  Adds ``departure`` and ``arrival``, the time since departure
    (``hours_out``), the distance from the berth left behind (``distance_nm``)
    and the speed towards it since the point before (``homing_knots``).
    """
    berths = calls.select("mmsi", "departure", F.col("longitude").alias("berth_longitude"), F.col("latitude").alias("berth_latitude"))
    ends = voyages.select("mmsi", "departure", "arrival").join(berths, ["mmsi", "departure"])
    rows = sailed.filter("not ended").join(ends, ["mmsi", "departure"])
    away = haversine_nm("longitude", "latitude", "berth_longitude", "berth_latitude")
    before = haversine_nm("prev_longitude", "prev_latitude", "berth_longitude", "berth_latitude")
    return rows.select(
        "mmsi",
        "event_time",
        "departure",
        "arrival",
        _hours("event_time", "arrival").alias("hours_left"),
        _hours("departure", "event_time").alias("hours_out"),
        away.alias("distance_nm"),
        ((before - away) / _hours("prev_event_time", "event_time")).alias("homing_knots"),
        F.coalesce("sog", F.lit(-1.0)).alias("sog"),
    )


@dataclass
class ArrivalModel:
    """``habits`` holds ``(mmsi, usual_hours)``, with a NULL vessel for all together; ``forest`` predicts log hours."""

    habits: DataFrame
    forest: PipelineModel

    def save(self, folder: str) -> None:
        """Write both parts into a new folder."""
        self.habits.write.parquet(f"{folder}/habits")
        self.forest.save(f"{folder}/forest")

    @staticmethod
    def load(spark: SparkSession, folder: str) -> ArrivalModel:
        return ArrivalModel(spark.read.parquet(f"{folder}/habits"), PipelineModel.load(f"{folder}/forest"))

    def predict(self, positions: DataFrame) -> DataFrame:
        """``positions`` with ``predicted_hours``, finite and not negative."""
        done = self.forest.transform(with_habits(positions, self.habits))
        hours = F.greatest(F.expm1("prediction"), F.lit(0.0))
        return done.select(*positions.columns, hours.alias("predicted_hours"))


def usual_hours(positions: DataFrame) -> DataFrame:
    """Median length of each vessel's voyages, and of all voyages under a NULL vessel."""
    voyages = positions.groupBy("mmsi", "departure").agg(F.first(_hours("departure", "arrival")).alias("hours"))
    return voyages.rollup("mmsi").agg(F.percentile_approx("hours", 0.5).alias("usual_hours"))


def with_habits(positions: DataFrame, habits: DataFrame) -> DataFrame:
    """Attach what is usual for the vessel, or for all where the vessel is new."""
    every = habits.filter("mmsi is null").select(F.max("usual_hours")).scalar()
    known = positions.join(habits.withColumnRenamed("usual_hours", "own"), "mmsi", "left")
    known = known.withColumn("usual_hours", F.coalesce("own", every)).drop("own")
    return known.withColumn("usual_left", F.greatest(F.col("usual_hours") - F.col("hours_out"), F.lit(0.0)))


def learn_arrivals(positions: DataFrame, seed: int = 7) -> ArrivalModel:
    """Fit the model on :func:`voyage_positions` of voyages that have ended; there must be some."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor

    habits = usual_hours(positions)
    rows = with_habits(positions, habits).withColumn("label", F.log1p("hours_left"))
    forest = RandomForestRegressor(numTrees=20, maxDepth=8, maxBins=64, seed=seed)
    stages = [VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]
    return ArrivalModel(habits, Pipeline(stages=stages).fit(rows))
