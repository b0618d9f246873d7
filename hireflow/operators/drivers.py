"""What drives the number of applications that an opening receives."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireflow.functions.columns import EMPLOYMENT_TYPE_CODES, employment_type_code

#: Full-time openings are what the other types are compared with.
TYPES = tuple(code for code in EMPLOYMENT_TYPE_CODES.values() if code != "FULL_TIME")
FEATURES = ("log_views", "salary", "unknown_salary", *TYPES)


def opening_features(openings: DataFrame, applicants: DataFrame, views: DataFrame) -> DataFrame:
    """A row per opening: job_id, applications and FEATURES.

    salary is the logarithm of the middle of the range, less the mean of its
    currency, so openings of all currencies compare. Without two positive bounds
    it is 0 and unknown_salary 1. Applications and views are summed per opening
    before they are joined.
    """
    known = F.coalesce((F.col("lower_range") > 0) & (F.col("upper_range") > 0), F.lit(False))
    middle = F.log((F.col("lower_range").cast("double") + F.col("upper_range").cast("double")) / 2)
    rows = openings.select("job_id", "currency", F.when(known, middle).alias("level"), employment_type_code(F.col("employment_type")).alias("type"))
    means = rows.groupBy(F.col("currency").alias("of_currency")).agg(F.avg("level").alias("mean"))
    applied = applicants.groupBy("job_id").agg(F.count("*").alias("applications"))
    viewed = views.groupBy("job_id").agg(F.sum("views").alias("views"))
    return rows.join(means, F.col("currency").eqNullSafe(F.col("of_currency"))).join(applied, "job_id", "left").join(viewed, "job_id", "left").select(
        "job_id", F.coalesce("applications", F.lit(0)).cast("double").alias("applications"), F.log1p(F.coalesce("views", F.lit(0))).alias("log_views"),
        F.coalesce(F.col("level") - F.col("mean"), F.lit(0.0)).alias("salary"), F.col("level").isNull().cast("double").alias("unknown_salary"),
        *[(F.col("type") == t).cast("double").alias(t) for t in TYPES])


def application_drivers(observed: DataFrame) -> DataFrame:
    """The factor by which expected applications change when a feature grows by 1: feature and ratio.

    `observed` is the table of `opening_features`; it is read once an iteration, so
    store it first. A Poisson regression whose coefficients, but for the
    intercept, are held back by half the sum of their squares. Without any
    application nothing can be learnt: the intercept's ratio is 0, the others 1.
    """
    total = observed.agg(F.sum("applications")).first()[0]
    ratios = {name: 1.0 for name in FEATURES} | {"intercept": 0.0}
    if total:
        # The penalty counts per unit of weight, and at the optimum all weights add up to the applications.
        model = GeneralizedLinearRegression(family="poisson", link="log", labelCol="applications", regParam=1 / total, tol=1e-9, maxIter=100).fit(
            VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(observed))
        ratios = {name: math.exp(b) for name, b in zip(ratios, (*model.coefficients, model.intercept), strict=True)}
    return observed.sparkSession.createDataFrame(list(ratios.items()), "feature string, ratio double")
