"""URL fetching with a per-host rate limit shared across all tasks of a job.

A host's tokens are issued on a fixed schedule. Its URLs are hash-partitioned into n shards (the ``lane`` column), each
of which owns every nth token. Tasks therefore enforce the limit without coordination, regardless of when they run, as
long as their clocks are synchronized. Unused tokens expire, which prevents bursts. A task processes its shards
concurrently and caps the threads each can use, so a slow host does not block the others.
"""

import heapq
import math
import time
from collections import deque
from collections.abc import Callable, Collection, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from dataclasses import dataclass, field
from functools import partial
from itertools import count, islice
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.operators.rows import latest
from tickerloom.operators.skew import salted_join
from tickerloom.session import materialize
from tickerloom.sources.web import (
    RESPONSE_SCHEMA,
    RequestFunction,
    FetchPolicy,
    RequestBackend,
    extract_host,
)

ATTEMPTS_SCHEMA = (
    f"url string, attempt_no int, host string, start_ms bigint, {RESPONSE_SCHEMA}"
)

# Maximum delay between a token's scheduled time and the start of its request. Token spacing includes this margin
# so that late starts cannot exceed the per-second limit.
_TOLERANCE_MS = 25
_ATTEMPTS_PER_BATCH = 64


class Clock(Protocol):
    """Time source for a single task, in milliseconds."""

    def now(self) -> int:
        """Return the current time in milliseconds."""

    def wait(
        self, futures: Collection[Future], deadline_ms: int | None
    ) -> Iterable[Future]:
        """Wait until a future completes or the deadline is reached, and return the completed futures."""


class SystemClock:
    """Wall-clock time since the Unix epoch."""

    def now(self) -> int:
        """Return the current time in milliseconds."""
        return time.time_ns() // 1_000_000

    def wait(
        self, futures: Collection[Future], deadline_ms: int | None
    ) -> Iterable[Future]:
        """Block until a future completes or the deadline is reached."""
        timeout_seconds = (
            None if deadline_ms is None else max(deadline_ms - self.now(), 0) / 1000
        )
        if not futures:
            time.sleep(timeout_seconds)
        return wait(futures, timeout_seconds, FIRST_COMPLETED).done


class StandInClock:
    """Virtual clock that starts at zero and advances without sleeping, to estimate how long a backlog would take."""

    def __init__(self):
        self._now = 0

    def now(self) -> int:
        """Return the simulated time in milliseconds."""
        return self._now

    def wait(
        self, futures: Collection[Future], deadline_ms: int | None
    ) -> Iterable[Future]:
        """Return all futures, or advance to the deadline if there are none.

        Simulated requests return immediately and only report their duration.
        """
        self._now = self._now if futures else max(self._now, deadline_ms)
        return list(futures)


@dataclass(frozen=True)
class Budget:
    """Per-host rate limit, concurrency and sharding settings.

    connections: maximum in-flight requests per shard, out of a task's ``threads``.
    urls_per_lane: hosts with more URLs are sharded across tasks. A task holds about four times as many in memory.
    """

    requests_per_second: float = 10.0
    connections: int = 16
    threads: int = 256
    urls_per_lane: int = 50_000

    def __post_init__(self):
        if (
            min(
                self.requests_per_second,
                self.connections,
                self.threads,
                self.urls_per_lane,
            )
            <= 0
        ):
            raise ValueError(f"Every part of a budget must be positive: {self}")


@dataclass
class _HostShard:
    """One shard of a host's URLs and tokens. Tokens are scheduled every ``period`` ms, starting at ``phase``."""

    phase: float
    period: float
    waiting: deque = field(default_factory=deque)
    last_token: int = -1
    n_running: int = 0
    has_token: bool = False

    def take_token(self, now: int) -> int:
        self.last_token, self.has_token = (
            max(self.last_token + 1, math.ceil((now - self.phase) / self.period)),
            True,
        )
        return math.ceil(self.phase + self.last_token * self.period)


def run_rate_limited_attempts(
    requests: Iterable[dict], call: RequestFunction, clock: Clock, budget: Budget
) -> Iterator[dict]:
    """Send requests within the rate limit, retrying failures and yielding every attempt.

    Each request must include ``host``, ``lane`` (its shard index), ``n_lanes`` and ``most_attempts``.
    """
    shards = {}
    event_queue = []
    in_flight = {}
    tiebreaker = count()
    token_interval_ms = (1000 + _TOLERANCE_MS + 1) / budget.requests_per_second

    def schedule_next(shard: _HostShard) -> None:
        if (
            shard.waiting
            and not shard.has_token
            and shard.n_running < budget.connections
        ):
            heapq.heappush(
                event_queue,
                (shard.take_token(clock.now()), next(tiebreaker), shard, None),
            )

    for request in requests:
        new_shard = _HostShard(
            request["lane"] * token_interval_ms, request["n_lanes"] * token_interval_ms
        )
        shards.setdefault((request["host"], request["lane"]), new_shard).waiting.append(
            request | {"attempt_no": 1}
        )
    for shard in shards.values():
        schedule_next(shard)

    with ThreadPoolExecutor(budget.threads) as pool:
        while event_queue or in_flight:
            for future in clock.wait(
                in_flight,
                (
                    event_queue[0][0]
                    if event_queue and len(in_flight) < budget.threads
                    else None
                ),
            ):
                (shard, request), response = in_flight.pop(future), future.result()
                yield request | response
                if (
                    not response["succeeded"]
                    and request["attempt_no"] < request["most_attempts"]
                ):
                    retry_at = (
                        request["start_ms"]
                        + response["duration_ms"]
                        + response.get("pause_ms", 0)
                    )
                    heapq.heappush(
                        event_queue, (retry_at, next(tiebreaker), shard, request)
                    )
                shard.n_running -= 1
                schedule_next(shard)
            if (
                event_queue
                and len(in_flight) < budget.threads
                and event_queue[0][0] <= (now := clock.now())
            ):
                scheduled_at, _, shard, failed_request = heapq.heappop(event_queue)
                if failed_request:
                    shard.waiting.appendleft(
                        failed_request
                        | {"attempt_no": failed_request["attempt_no"] + 1}
                    )
                else:
                    shard.has_token = False
                    if now - scheduled_at <= _TOLERANCE_MS:
                        request, shard.n_running = (
                            shard.waiting.popleft() | {"start_ms": now},
                            shard.n_running + 1,
                        )
                        in_flight[pool.submit(call, request)] = shard, request
                schedule_next(shard)


def _fetch_rate_limited_batches(
    call: RequestFunction,
    clock: Callable[[], Clock],
    budget: Budget,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    attempts = run_rate_limited_attempts(
        (row for batch in batches for row in batch.to_pylist()), call, clock(), budget
    )
    while attempt_batch := list(islice(attempts, _ATTEMPTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(attempt_batch, schema)


@dataclass(frozen=True)
class BudgetedWeb:
    """Rate-limited wrapper around a live or recorded backend. Can be passed to any job as ``web``."""

    site: RequestBackend
    budget: Budget = Budget()
    clock: Callable[[], Clock] = SystemClock

    def attempts(self, urls: DataFrame, policy: FetchPolicy) -> DataFrame:
        """Return one ``ATTEMPTS_SCHEMA`` row per request for the distinct URLs. Materialize the result before reuse."""
        requests = materialize(
            self.site.requests(urls, policy).withColumn(
                "host", extract_host(F.col("url"))
            )
        )
        shard_counts = requests.groupBy("host").agg(
            F.ceil(F.count("*") / self.budget.urls_per_lane).alias("n_lanes")
        )
        sharded = salted_join(requests, shard_counts, ["host"]).withColumn(
            "lane", F.pmod(F.xxhash64("url"), "n_lanes")
        )
        n_tasks = (
            urls.sparkSession.sparkContext.defaultParallelism
            + requests.count() // self.budget.urls_per_lane // 4
        )
        partitioned = sharded.repartition(n_tasks, "host", "lane")
        schema = StructType.fromDDL(ATTEMPTS_SCHEMA)
        fetch_batches = partial(
            _fetch_rate_limited_batches,
            self.site.caller(policy),
            self.clock,
            self.budget,
            to_arrow_schema(schema),
        )
        return self.site.with_bodies(
            partitioned.sortWithinPartitions("url").mapInArrow(fetch_batches, schema)
        )

    def fetch(self, urls: DataFrame, policy: FetchPolicy) -> DataFrame:
        """Fetch the URLs and return the outcome of each."""
        return get_fetch_outcomes(urls, materialize(self.attempts(urls, policy)))


def get_fetch_outcomes(urls: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return each URL's last attempt as ``OUTCOME_SCHEMA``. URLs with no attempts are marked as failed."""
    column_mapping = {
        "succeeded": "fetched",
        "attempt_no": "n_attempts",
        "status": "last_status",
    }
    last_attempts = latest(
        attempts.drop("host", "start_ms", "duration_ms"), ["url"], ["attempt_no"]
    ).withColumnsRenamed(column_mapping)
    last_attempts = last_attempts.withColumn(
        "response_id", F.when(F.col("fetched"), F.col("response_id"))
    )
    return urls.join(last_attempts.hint("merge"), "url", "left").fillna(
        {"fetched": False, "n_attempts": 0}
    )
