"""Ticker prediction for untagged articles using a decision list (Yarowsky, 1994).

The model is a table with one rule per feature (``clue``): its most frequent ticker and a reliability score.
Training is a count aggregation and prediction is a join, whose size does not depend on the number of tickers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.html import plain_text
from tickerloom.functions.text import words
from tickerloom.functions.times import utc_date
from tickerloom.operators.skew import salted_join

# Every article has this feature, so its rule is the fallback: the most frequent ticker.
_BIAS_FEATURE = ""
# Votes are weighted by reliability raised to this power, so one company name outweighs many common words.
_RELIABILITY_EXPONENT = 4


def label() -> Column:
    """Return an article's primary ticker, or null if it is untagged."""
    return F.nullif(F.get("symbols", 0), F.lit("")).alias("label")


def with_word_features(articles: DataFrame) -> DataFrame:
    """Replace ``headline`` and ``content`` with ``clues``: their distinct words, prefixed by source column."""

    def extract_features(col_name: str) -> Column:
        distinct_words = F.array_distinct(
            words(plain_text(F.coalesce(col_name, F.lit(""))))
        )
        return F.transform(
            distinct_words, lambda word: F.concat(F.lit(f"{col_name[0]}:"), word)
        )

    features = F.concat(
        F.array(F.lit(_BIAS_FEATURE)),
        extract_features("headline"),
        extract_features("content"),
    )
    return articles.withColumn("clues", features).drop("headline", "content")


def with_training_split(articles: DataFrame) -> DataFrame:
    """Add ``is_training``: whether an article has a ``label`` and is from before the last tagged UTC day."""
    day = utc_date(F.col("updated_at"))
    last_day = articles.dropna(subset="label").select(F.max(day)).first()[0]
    return articles.withColumn(
        "is_training", F.col("label").isNotNull() & (day < F.lit(last_day))
    )


def train_rules(training: DataFrame) -> DataFrame:
    """Build one rule per feature from labelled articles, with its most frequent label as ``ticker`` and a ``reliability``."""
    counts = (
        training.select(F.explode("clues").alias("clue"), "label")
        .groupBy("clue", "label")
        .count()
    )
    # Smooth by adding one to the denominator, so a feature seen only once does not get a reliability of 1.
    return counts.groupBy("clue").agg(
        F.min_by("label", F.struct(-F.col("count"), "label")).alias("ticker"),
        (F.max("count") / (F.sum("count") + 1)).alias("reliability"),
    )


def predict_tickers(articles: DataFrame, rules: DataFrame) -> DataFrame:
    """Predict a ``suggested`` ticker per article, with the reliability of its best matching rule as ``confidence``."""
    features = articles.select("id", "label", F.explode("clues").alias("clue"))
    # Cast to decimal so the vote total does not depend on summation order.
    vote = F.pow("reliability", _RELIABILITY_EXPONENT).cast("decimal(8,7)")
    votes = (
        salted_join(features, rules, ["clue"], "left")
        .groupBy("id", "label", "ticker")
        .agg(F.sum(vote).alias("votes"), F.max("reliability").alias("reliability"))
    )
    predictions = votes.groupBy("id", "label").agg(
        F.max(F.struct("votes", "reliability", "ticker")).alias("best")
    )
    confidence = F.zeroifnull("best.reliability").alias("confidence")
    return predictions.select(
        "id", "label", F.col("best.ticker").alias("suggested"), confidence
    )


def evaluate_holdout_accuracy(predictions: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute prediction accuracy on labelled articles, alongside a majority-class baseline."""
    majority_ticker = (
        rules.filter(F.col("clue") == _BIAS_FEATURE).select(F.max("ticker")).scalar()
    )
    return (
        predictions.dropna(subset="label")
        .withColumn("commonest", majority_ticker)
        .agg(
            F.count("*").alias("n_articles"),
            F.avg((F.col("suggested") == F.col("label")).cast("int")).alias("accuracy"),
            F.avg((F.col("commonest") == F.col("label")).cast("int")).alias(
                "baseline_accuracy"
            ),
        )
    )
