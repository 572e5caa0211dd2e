"""Models trained on the daily marts: regime clustering and volatility forecasting."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.functions.candles import MARKET_KEY
from chandlery.functions.numbers import population_stddev
from chandlery.functions.times import DAY, date_of
from chandlery.models.regimes import recent_regimes
from chandlery.models.volatility import daily_window, daily_volatility
from chandlery.research import WEEK
from chandlery.session import materialize
from chandlery.sources.history import FULL_SCOPE, Scope, open_history

REGIME_COUNT = 4
REGIME_FEATURES = ("log_return", "realized_vol_7d", "realized_vol_30d")
FORECAST_FEATURES = ("realized_vol_7d", "realized_vol_30d")
HOLDOUT_PERIOD = 21 * DAY
# Maximum relative increase in training RMSE allowed from blending in the persistence forecast.
LOSS_TOLERANCE = 0.1

# K-means has converged when another iteration would reassign at most this fraction of the rows.
_CONVERGENCE_TOLERANCE = 0.005


def regime_clusters(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Cluster daily return and volatility into four regimes, numbered by ascending volatility.

    The rule-based regime label is included for comparison.
    """
    daily_df = recent_regimes(open_history(spark, data_dir, scope))
    daily_df = daily_df.select(*MARKET_KEY, "trade_date", *REGIME_FEATURES, "regime")
    return cluster_rows(
        daily_df, REGIME_FEATURES, REGIME_COUNT, number_by="realized_vol_7d"
    )


def volatility_forecast(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return each market's forecast and actual next-week volatility for each of the last 21 days.

    A linear regression on 7-day and 30-day volatility is trained across all markets, using weeks that ended before
    the 21-day holdout period. A few outlier weeks can flatten the fit, so it is blended with a persistence forecast
    (next week equals last week). The blend weight is estimated from the same training period.
    """
    history = open_history(spark, data_dir, scope)
    next_week_vol = F.first("realized_vol_7d").over(
        daily_window().rangeBetween(WEEK, WEEK)
    )
    daily_df = materialize(
        daily_volatility(history.minutes("close_price"))
        .select(
            *MARKET_KEY,
            "open_ms",
            *FORECAST_FEATURES,
            next_week_vol.alias("actual_vol"),
        )
        .dropna(subset=FORECAST_FEATURES)
    )
    cutoff_ms = history.now_ms - history.now_ms % DAY - HOLDOUT_PERIOD
    fitted = fit_least_squares(
        daily_df.where(_has_label_by(cutoff_ms)), FORECAST_FEATURES, "actual_vol"
    )
    baseline = F.col("realized_vol_7d")
    forecast = (
        baseline
        if fitted is None
        else fitted
        + _persistence_weight(daily_df, cutoff_ms, fitted) * (baseline - fitted)
    )
    return daily_df.where(F.col("open_ms") > cutoff_ms).select(
        *MARKET_KEY,
        date_of("open_ms").alias("trade_date"),
        *FORECAST_FEATURES,
        "actual_vol",
        F.greatest(forecast, F.lit(0.0)).alias("forecast_vol"),
    )


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> Column | None:
    """Regress `target` on `features` with an intercept. Return the prediction column, or None without training rows.

    Means and covariances are computed in one aggregation, and only those are collected to the driver. Constant or
    collinear features get the minimum-norm solution.
    """
    columns = [*features, target]
    means, covariances = (
        df.dropna(subset=columns)
        .agg(
            F.array(*map(F.avg, columns)),
            F.array(
                *[
                    F.array(*[F.covar_pop(feature, column) for column in columns])
                    for feature in features
                ]
            ),
        )
        .first()
    )
    if means[0] is None:
        return None
    covariances = np.array(covariances)
    weights = np.linalg.lstsq(covariances[:, :-1], covariances[:, -1], rcond=1e-12)[0]
    terms = [
        (F.col(feature) - mean) * float(weight)
        for feature, mean, weight in zip(features, means, weights)
    ]
    return sum(terms, F.lit(means[-1]))


def cluster_rows(
    df: DataFrame, features: Sequence[str], k: int, number_by: str
) -> DataFrame:
    """Add `cluster_no` and `centre_distance` from k-means on the standardised `features`.

    Clusters are numbered by ascending mean of the `number_by` feature. Produces `k` non-empty clusters unless the
    data has fewer than `k` distinct points.
    """
    df = materialize(df)
    stats = df.agg(
        *[F.struct(F.avg(feature), population_stddev(feature)) for feature in features]
    ).first()
    if not any(stddev for _, stddev in stats):
        return df.withColumns({"cluster_no": F.lit(0), "centre_distance": F.lit(0.0)})

    standardised = [
        (F.col(feature) - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, stats)
    ]
    points_df = df.withColumn("point", F.array(*standardised))
    model = KMeans(k=k, seed=1, maxIter=50, tol=0.01).fit(
        points_df.select(array_to_vector("point").alias("features"))
    )
    seeds, centroids = _run_kmeans(
        points_df, [centroid.tolist() for centroid in model.clusterCenters()], k
    )
    feature_index = features.index(number_by)
    cluster_ids = np.argsort(
        np.argsort([centroid[feature_index] for centroid in centroids], kind="stable")
    ).tolist()
    return points_df.select(
        *df.columns,
        F.lit(cluster_ids)[_nearest_centroid(seeds)].alias("cluster_no"),
        _distance(F.lit(centroids)[_nearest_centroid(seeds)], len(features)).alias(
            "centre_distance"
        ),
    )


def _has_label_by(cutoff_ms: int) -> Column:
    return (F.col("open_ms") + WEEK <= cutoff_ms) & F.isnotnull("actual_vol")


def _persistence_weight(df: DataFrame, cutoff_ms: int, fitted: Column) -> float:
    """Estimate the persistence forecast's blend weight by validating an earlier fit on the 21 days before the cutoff.

    The weight is capped so that, over the full training set, the RMS change in predictions is at most
    `LOSS_TOLERANCE` times the RMSE of `fitted`.
    """
    backtest = fit_least_squares(
        df.where(_has_label_by(cutoff_ms - HOLDOUT_PERIOD)),
        FORECAST_FEATURES,
        "actual_vol",
    )
    if backtest is None:
        return 0.0
    actual = F.col("actual_vol")
    baseline = F.col("realized_vol_7d")
    baseline_diff = F.when(
        F.col("open_ms") > cutoff_ms - HOLDOUT_PERIOD, baseline - backtest
    )
    weight = F.try_divide(
        F.sum((actual - backtest) * baseline_diff), F.sum(baseline_diff**2)
    )
    cap = LOSS_TOLERANCE * F.sqrt(
        F.try_divide(F.sum((actual - fitted) ** 2), F.sum((baseline - fitted) ** 2))
    )
    return max(
        0.0,
        min(
            1.0,
            *df.where(_has_label_by(cutoff_ms))
            .agg(F.zeroifnull(weight), F.zeroifnull(cap))
            .first(),
        ),
    )


def _run_kmeans(
    points_df: DataFrame, seeds: list[list[float]], k: int
) -> tuple[list[list[float]], list[list[float]]]:
    """Run k-means iterations until convergence, reseeding empty clusters where possible.

    Returns the seeds used for the final assignment and, in the same order, the centroids of the resulting clusters.
    """
    while True:
        mean_point = F.array(
            *[F.avg(F.col("point")[axis]) for axis in range(len(seeds[0]))]
        )
        centroids = [
            centroid
            for _, centroid in sorted(
                points_df.groupBy(_nearest_centroid(seeds)).agg(mean_point).collect()
            )
        ]
        min_dist = F.array_min(_distances(centroids))
        reassigned_fraction, farthest_point = points_df.agg(
            F.avg(
                (_nearest_centroid(seeds) != _nearest_centroid(centroids)).cast("int")
            ),
            F.max_by("point", F.when(min_dist > 1e-9, min_dist)),
        ).first()
        if len(centroids) < k and farthest_point is not None:
            centroids.append(farthest_point)
        elif (
            len(centroids) == len(seeds)
            and reassigned_fraction <= _CONVERGENCE_TOLERANCE
        ):
            return seeds, centroids
        seeds = centroids


def _distance(centroid: Column | list[float], dimensions: int) -> Column:
    diffs = [F.col("point")[axis] - centroid[axis] for axis in range(dimensions)]
    return F.sqrt(sum((diff * diff for diff in diffs), F.lit(0.0)))


def _distances(centroids: list[list[float]]) -> Column:
    return F.array(*[_distance(centroid, len(centroid)) for centroid in centroids])


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    distances = _distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
