"""Learned models over operated flights, trained and applied with Spark ML.

Training and scoring are distributed: features are built with DataFrame
expressions, categorical codes are indexed and one-hot encoded, and the
estimators (linear and logistic regression by L-BFGS, k-means) aggregate
gradients or centroids across partitions. Models train on flight days up to
a cut-off and score the days after it, as they would on tomorrow's feed. The
rows they learn from are stored once, as fitting goes over them many times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.flight_reports import operated
from strata.session import stored

TRAIN_UNTIL = dt.date(2024, 3, 21)
CATEGORICAL = ["airline_icao", "dep_iata", "arr_iata"]
MISSING_CODE = "<none>"


def _categorical_stages(columns: list[str]) -> tuple[list, list[str]]:
    """Indexer and encoder stages for ``columns``; unseen codes get their own slot."""
    stages, encoded = [], []
    for c in columns:
        stages.append(StringIndexer(inputCol=f"{c}_code", outputCol=f"{c}_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec", handleInvalid="keep"))
        encoded.append(f"{c}_vec")
    return stages, encoded


def _with_codes(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select("*", *[F.coalesce(F.col(c), F.lit(MISSING_CODE)).alias(f"{c}_code") for c in columns])


def delay_features(rows: DataFrame) -> DataFrame:
    """Numeric and categorical inputs of the arrival-delay model; nulls made explicit."""
    minutes = (F.unix_timestamp("arr_scheduled") - F.unix_timestamp("dep_scheduled")) / 60.0
    hour = F.hour("dep_scheduled")
    return _with_codes(rows, CATEGORICAL).select(
        "*",
        F.coalesce(F.col("dep_delay"), F.lit(0)).cast("double").alias("dep_delay_x"),
        F.col("dep_delay").isNull().cast("double").alias("dep_delay_missing"),
        F.coalesce(minutes, F.lit(0.0)).alias("block_minutes"),
        minutes.isNull().cast("double").alias("block_missing"),
        F.coalesce(hour.cast("string"), F.lit(MISSING_CODE)).alias("dep_hour_code"),
    )


def arrival_delay_model(
    spark: SparkSession, root: str, train_until: dt.date = TRAIN_UNTIL
) -> DataFrame:
    """Predicted arrival delay of landed operated flights after ``train_until``.

    Linear regression on departure delay, block time and one-hot airline,
    route endpoints and departure hour, trained on the days up to the cut-off.
    """
    rows = operated(spark, root).where(
        (F.col("flight_status") == "landed") & F.col("arr_delay").isNotNull()
    )
    data = stored(delay_features(rows).withColumn("label", F.col("arr_delay").cast("double")), "arrival-features")
    cat_stages, encoded = _categorical_stages(CATEGORICAL + ["dep_hour"])
    assembler = VectorAssembler(
        inputCols=["dep_delay_x", "dep_delay_missing", "block_minutes", "block_missing", *encoded],
        outputCol="features",
    )
    model = Pipeline(stages=[*cat_stages, assembler, LinearRegression(regParam=0.01, maxIter=100)]).fit(
        data.where(F.col("flight_day") <= F.lit(train_until))
    )
    scored = model.transform(data.where(F.col("flight_day") > F.lit(train_until)))
    return scored.select("flight_day", "flight_icao", F.col("prediction").alias("predicted_arr_delay"))


def arrival_delay_baseline(spark: SparkSession, root: str, train_until: dt.date = TRAIN_UNTIL) -> float:
    """Mean arrival delay of the training rows: the constant predictor to beat."""
    rows = operated(spark, root).where(
        (F.col("flight_status") == "landed") & F.col("arr_delay").isNotNull()
        & (F.col("flight_day") <= F.lit(train_until))
    )
    return rows.agg(F.avg("arr_delay")).first()[0]


def cancellation_model(spark: SparkSession, root: str, train_until: dt.date = TRAIN_UNTIL) -> DataFrame:
    """Probability that an operated flight is cancelled, for days after ``train_until``.

    Logistic regression on facts known before departure: airline, route
    endpoints, and UTC hour and weekday of the scheduled departure.
    """
    rows = operated(spark, root).where(F.col("flight_status").isNotNull())
    data = stored(_with_codes(rows, CATEGORICAL).select(
        "*",
        F.coalesce(F.hour("dep_scheduled").cast("string"), F.lit(MISSING_CODE)).alias("dep_hour_code"),
        F.coalesce(F.dayofweek("dep_scheduled").cast("string"), F.lit(MISSING_CODE)).alias("dep_weekday_code"),
        (F.col("flight_status") == "cancelled").cast("double").alias("label"),
    ), "cancellation-features")
    cat_stages, encoded = _categorical_stages(CATEGORICAL + ["dep_hour", "dep_weekday"])
    assembler = VectorAssembler(inputCols=encoded, outputCol="features")
    model = Pipeline(stages=[*cat_stages, assembler, LogisticRegression(regParam=0.01, maxIter=100)]).fit(
        data.where(F.col("flight_day") <= F.lit(train_until))
    )
    scored = model.transform(data.where(F.col("flight_day") > F.lit(train_until)))
    return scored.select(
        "flight_day", "flight_icao", vector_to_array("probability")[1].alias("p_cancel")
    )


def airport_delay_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per airport: mean departure delay of its departures, mean arrival delay
    of its arrivals, and the share of its departures that were cancelled."""
    flights = operated(spark, root)
    dep = flights.where(F.col("dep_iata").isNotNull()).groupBy(F.col("dep_iata").alias("iata")).agg(
        F.count(F.lit(1)).alias("departures"),
        F.avg("dep_delay").alias("avg_dep_delay"),
        F.avg((F.col("flight_status") == "cancelled").cast("double")).alias("cancel_share"),
    )
    arr = flights.where(F.col("arr_iata").isNotNull()).groupBy(F.col("arr_iata").alias("iata")).agg(
        F.count(F.lit(1)).alias("arrivals"), F.avg("arr_delay").alias("avg_arr_delay")
    )
    return dep.join(arr, "iata", "full_outer").select(
        "iata",
        F.coalesce("departures", F.lit(0)).alias("departures"),
        F.coalesce("arrivals", F.lit(0)).alias("arrivals"),
        F.coalesce("avg_dep_delay", F.lit(0.0)).alias("avg_dep_delay"),
        F.coalesce("avg_arr_delay", F.lit(0.0)).alias("avg_arr_delay"),
        F.coalesce("cancel_share", F.lit(0.0)).alias("cancel_share"),
    )


def delay_cluster_airports(spark: SparkSession, root: str, k: int = 4, seed: int = 42) -> DataFrame:
    """Airports grouped by k-means on their standardised delay profiles.

    Output: one row per airport with its profile and ``cluster`` (0..k-1).
    """
    profiles = stored(airport_delay_profiles(spark, root), "airport-profiles")
    assembler = VectorAssembler(
        inputCols=["avg_dep_delay", "avg_arr_delay", "cancel_share"], outputCol="raw"
    )
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    model = Pipeline(stages=[assembler, scaler, KMeans(k=k, seed=seed, featuresCol="features")]).fit(profiles)
    return model.transform(profiles).select(
        "iata", "departures", "arrivals", "avg_dep_delay", "avg_arr_delay", "cancel_share",
        F.col("prediction").cast("int").alias("cluster"),
    )
