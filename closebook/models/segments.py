"""Cluster symbols by risk, price level and liquidity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.series import build_daily_series, with_returns
from closebook.scratch import materialize

FEATURES = ("volatility", "log_price", "log_volume")


def build_symbol_profiles(bars: DataFrame, min_returns: int = 20) -> DataFrame:
    """Compute the features of each symbol with at least ``min_returns`` returns."""
    return (
        with_returns(build_daily_series(bars, "volume"))
        .groupBy("symbol_id")
        .agg(
            F.count("move").alias("returns"),
            F.stddev_samp("move").alias("volatility"),
            F.expr("ln(avg(double(close))) AS log_price"),
            F.expr("log1p(avg(greatest(double(volume), 0))) AS log_volume"),
        )
        .filter(F.col("returns") >= min_returns)
        .drop("returns")
    )


def segment_symbols(bars: DataFrame, num_clusters: int = 5, seed: int = 1) -> DataFrame:
    """Assign each symbol profile a k-means ``cluster``, fitting on features scaled to unit variance."""
    profiles = materialize(build_symbol_profiles(bars))
    stddevs = profiles.agg(*map(F.stddev_pop, FEATURES)).first()
    if not any(stddevs):
        return profiles.withColumn("cluster", F.lit(0))
    scaled = {
        f"scaled_{name}": F.col(name) / (stddev or 1.0)
        for name, stddev in zip(FEATURES, stddevs)
    }
    assembled = VectorAssembler(inputCols=list(scaled), outputCol="features").transform(
        profiles.withColumns(scaled)
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster"
    ).fit(assembled)
    return model.transform(assembled).select("symbol_id", *FEATURES, "cluster")
