"""An exponentially decaying attention score per ticker, as an example of custom stateful processing."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.jobs.news import stream_news
from tickerloom.schemas import NEWS_VERSIONS_SCHEMA
from tickerloom.sources.tables import read_table
from tickerloom.streaming.inspection import observe_step
from tickerloom.streaming.runner import (
    DRAIN,
    StreamOptions,
    run_step,
    resolve_state_shards,
)
from tickerloom.streaming.state import (
    ROWS_PER_BLOCK,
    StatefulStep,
    Transition,
    block_width,
)

ATTENTION_SCHEMA = "seq bigint, symbol string, n_seen bigint, score double"

# Besides the count and score, the state holds its rows' first and last timestamps and their cumulative decay factor.
_STATE_SCHEMA = (
    "n_seen bigint, score double, first_at timestamp, last_at timestamp, fade double"
)


@dataclass(frozen=True)
class ExponentialDecayScore:
    """A score that increases by one per row and halves every ``half_life_seconds``."""

    half_life_seconds: float

    def advance(self, state: dict | None, row: dict) -> Transition:
        """Apply a row to the state, and return the new state and the row with its count and score."""
        row_state = {
            "n_seen": 1,
            "score": 1.0,
            "first_at": row["received_at"],
            "last_at": row["received_at"],
            "fade": 1.0,
        }
        new_state = self.combine(state, row_state) if state else row_state
        return new_state, [row | new_state]

    def combine(self, earlier: dict, later: dict) -> dict:
        """Merge the partial states of two consecutive row ranges, so that a hot key can be split across tasks."""
        gap_seconds = max((later["first_at"] - earlier["last_at"]).total_seconds(), 0)
        decay_factor = 0.5 ** (gap_seconds / self.half_life_seconds) * later["fade"]
        return {
            "n_seen": earlier["n_seen"] + later["n_seen"],
            "score": later["score"] + earlier["score"] * decay_factor,
            "first_at": earlier["first_at"],
            "last_at": later["last_at"],
            "fade": earlier["fade"] * decay_factor,
        }

    def step(
        self, block_size: int = ROWS_PER_BLOCK, num_shards: int = 0
    ) -> StatefulStep:
        """Build a stateful step that scores rows with ``seq``, ``symbol`` and ``received_at`` columns."""
        return StatefulStep(
            self.advance,
            _STATE_SCHEMA,
            ATTENTION_SCHEMA,
            combine=self.combine,
            block=block_size,
            shards=num_shards,
        )


def track_attention(
    spark: SparkSession,
    news: str,
    output: str,
    *,
    half_life_seconds: float = 3600.0,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """For each article version, append its primary ticker's attention score at arrival time to ``<output>/rows``."""
    news_df = observe_step(
        stream_news(spark, news, options, "seq", "received_at", "symbols"), "read"
    )
    keyed_df = news_df.select(
        "seq", "received_at", F.get("symbols", 0).alias("symbol")
    ).filter(F.col("symbol") != "")
    block_size = block_width(read_table(spark, news, NEWS_VERSIONS_SCHEMA), "seq")
    step = ExponentialDecayScore(half_life_seconds).step(
        block_size, resolve_state_shards(spark, news, output)
    )
    return run_step(keyed_df, "symbol", ["seq"], step, output, options)
