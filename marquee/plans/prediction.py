"""Predicting film ratings from catalogue attributes with Spark MLlib.

Every film gets a prediction. Features are the release year, runtime, log votes, metascore
(missing as 0), log gross, certificate (one-hot), genres (multi-hot over the distinct tokens) and
the director's mean rating over the other training films (smoothed, so a director without any
gets the overall mean). Films with a rating from 0 to 10 are split into training and held-out
films by a hash of movie_id, so the split is stable across runs and cluster sizes; other ratings
are neither learned from nor held out. Training is a distributed ridge regression whose penalty
falls as the films outnumber the features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import distinct_tokens
from ..session import reliable_checkpoint

NUMERIC = ["year_f", "runtime_f", "log_votes", "metascore_f", "log_gross", "director_mean"]
NO_RATINGS = 5.0  # predicted where no film has a rating to learn from


def _base(films: DataFrame, holdout_percent: int) -> DataFrame:
    rated = F.coalesce(F.col("rating").between(0, 10), F.lit(False))
    drawn = F.pmod(F.xxhash64("movie_id"), F.lit(100)) < holdout_percent
    return films.select(
        "movie_id",
        "director",
        "rating",
        (rated & drawn).alias("held_out"),
        (rated & ~drawn).alias("trains"),
        F.col("rating").cast("double").alias("label"),
        F.col("year").cast("double").alias("year_f"),
        F.when(F.col("runtime_minutes") > 0, F.col("runtime_minutes")).cast("double").alias("runtime_f"),
        F.log1p(F.greatest(F.coalesce("votes", F.lit(0)), F.lit(0))).alias("log_votes"),
        F.coalesce("metascore", F.lit(0)).cast("double").alias("metascore_f"),
        F.log1p(F.greatest(F.coalesce("gross_millions", F.lit(0)), F.lit(0)).cast("double")).alias("log_gross"),
        F.coalesce("certificate", F.lit("none")).alias("certificate_f"),
        F.coalesce(distinct_tokens("genre"), F.array().cast("array<string>")).alias("genres_f"),
    )


def _with_director_mean(rows: DataFrame, overall: float, smoothing: float) -> DataFrame:
    per_director = rows.filter("trains").groupBy("director").agg(F.sum("label").alias("_s"), F.count(F.lit(1)).alias("_n"))
    # A training film leaves itself out of its director's mean, so its own label never
    # leaks into its features.
    own = F.when(F.col("trains"), F.col("label")).otherwise(0.0)
    total = F.coalesce("_s", F.lit(0.0)) - F.when(F.col("_s").isNotNull(), own).otherwise(0.0)
    count = F.coalesce("_n", F.lit(0)) - F.when(F.col("_s").isNotNull(), F.col("trains").cast("int")).otherwise(0)
    mean = (total + F.lit(smoothing * overall)) / (count + smoothing)
    return rows.join(per_director, "director", "left").withColumn("director_mean", mean).drop("_s", "_n")


def rating_predictions(films: DataFrame, holdout_percent: int = 20, smoothing: float = 20.0) -> DataFrame:
    """(movie_id, rating, predicted_rating, held_out) for every film; predictions lie in 0-10.

    A missing attribute never drops a film: numbers take the median of the films that have one.
    """
    rows = reliable_checkpoint(_base(films, holdout_percent))
    known = rows.filter("trains").agg(F.avg("label").alias("mean"), F.stddev_pop("label").alias("spread"), F.count(F.lit(1)).alias("n")).first()
    if not known["n"]:
        return rows.select("movie_id", "rating", F.lit(NO_RATINGS).alias("predicted_rating"), "held_out")
    middles = rows.select(*(F.coalesce(F.percentile_approx(c, 0.5), F.lit(0.0)).alias(c) for c in ("year_f", "runtime_f"))).first().asDict()
    rows = reliable_checkpoint(_with_director_mean(rows.fillna(middles), known["mean"], smoothing))  # read by every fitting step
    genres = rows.select(F.explode("genres_f").alias("g")).distinct().count()
    features = len(NUMERIC) + genres + rows.select("certificate_f").distinct().count()
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="certificate_f", outputCol="certificate_ix", handleInvalid="keep"),
            OneHotEncoder(inputCols=["certificate_ix"], outputCols=["certificate_vec"], handleInvalid="keep"),
            CountVectorizer(inputCol="genres_f", outputCol="genres_vec", binary=True, minDF=1.0, vocabSize=max(1, genres)),
            VectorAssembler(inputCols=NUMERIC, outputCol="numbers"),
            StandardScaler(inputCol="numbers", outputCol="scaled", withMean=True),
            VectorAssembler(inputCols=["scaled", "certificate_vec", *(["genres_vec"] if genres else [])], outputCol="features"),
            # The penalty is relative to the spread of the ratings, and keeps the exact solver's
            # equations solvable where attributes are constant. That solver has a limit on features.
            LinearRegression(
                featuresCol="features",
                labelCol="label",
                regParam=known["spread"] * features / (2 * known["n"]),
                standardization=False,
                solver="normal" if features < 4000 else "l-bfgs",
            ),
        ]
    )
    if not genres:
        pipeline.setStages([stage for stage in pipeline.getStages() if not isinstance(stage, CountVectorizer)])
    scored = pipeline.fit(rows.filter("trains")).transform(rows)
    return scored.select("movie_id", "rating", F.greatest(F.lit(0.0), F.least(F.lit(10.0), "prediction")).alias("predicted_rating"), "held_out")


def holdout_rmse(predictions: DataFrame) -> tuple[float, float]:
    """(model RMSE, RMSE of predicting the training mean) on the held-out films."""
    train_mean = predictions.filter("NOT held_out AND rating BETWEEN 0 AND 10").select(F.avg("rating")).first()[0]
    row = predictions.filter("held_out").select(
        F.sqrt(F.avg((F.col("predicted_rating") - F.col("rating")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(train_mean) - F.col("rating")) ** 2)).alias("baseline"),
    ).first()
    return float(row["model"]), float(row["baseline"])
