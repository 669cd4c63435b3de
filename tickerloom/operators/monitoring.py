"""Monitoring reports for news arrival lag and fetch health."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.times import seconds_between, utc_date
from tickerloom.sources.web import WITH_RETRIES, FetchPolicy, extract_host

# HTTP status codes indicating that a site is blocking or throttling the crawler.
REFUSAL_STATUS_CODES = (403, 429)

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The rank error of an approximate quantile is at most the row count divided by this value.
_QUANTILE_ACCURACY = 2_000


def summarize_arrival_lag(versions: DataFrame, wait_seconds: int = 1) -> DataFrame:
    """Summarize lag in seconds per UTC arrival date, counting the versions that exceed ``wait_seconds``."""
    lag = seconds_between(F.col("updated_at"), F.col("received_at"))
    daily_stats = versions.groupBy(
        utc_date(F.col("received_at")).alias("arrival_date")
    ).agg(
        F.count("*").alias("n_versions"),
        F.count_if(lag > wait_seconds).alias("n_over_wait"),
        F.max(lag).alias("max_lag"),
        F.percentile_approx(lag, list(_QUANTILES.values()), _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    return daily_stats.withColumns(
        {name: F.col("quantiles")[i] for i, name in enumerate(_QUANTILES)}
    ).drop("quantiles")


def summarize_fetch_health(
    responses: DataFrame, policy: FetchPolicy = WITH_RETRIES
) -> DataFrame:
    """Count successful, refused, unanswered and slow fetch attempts per host and UTC date."""
    host = extract_host(F.col("url"))
    return responses.groupBy(
        host.alias("host"), utc_date(F.col("requested_at")).alias("fetch_date")
    ).agg(
        F.count("*").alias("n_attempts"),
        F.count_distinct("url").alias("n_urls"),
        F.count_if(policy.succeeded()).alias("n_ok"),
        F.count_if(F.col("status").isin(*REFUSAL_STATUS_CODES)).alias("n_refused"),
        F.count_if(F.col("status").isNull()).alias("n_unanswered"),
        F.count_if(F.col("elapsed_ms") > policy.timeout_ms).alias("n_slow"),
        F.avg("elapsed_ms").alias("mean_ms"),
    )
