"""Fetch a DataFrame of URLs over HTTP or from a table of recorded responses."""

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from http.client import HTTPException
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.operators.rows import earliest, top
from tickerloom.operators.skew import prefilter_by_keys
from tickerloom.session import cached
from tickerloom.sources.store import BatchTable

OUTCOME_SCHEMA = (
    "url string, fetched boolean, n_attempts int, last_status int, response_id bigint,"
    " content_type string, body binary, error_text string"
)
# The result of a single request attempt.
RESPONSE_SCHEMA = (
    "succeeded boolean, duration_ms int, status int, response_id bigint, error_text string,"
    " content_type string, body binary"
)

# Runs attempt ``attempt_no`` of a request in a task. Returns ``RESPONSE_SCHEMA`` fields and an optional ``pause_ms``.
RequestFunction = Callable[[dict], dict]


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL, including any port, or an empty string if the URL has no scheme."""
    return F.lower(F.regexp_extract(url, "://([^/?#]*)", 1))


@dataclass(frozen=True)
class FetchPolicy:
    """Retry and timeout settings for fetching a URL.

    Without ``timeout_ms``, slow responses are accepted, but live requests still time out after ``longest_wait_ms``.
    """

    attempts: int
    timeout_ms: int | None
    longest_wait_ms: int = 300_000

    def succeeded(self) -> Column:
        """Return a predicate for recorded responses that count as successful under this policy."""
        within_timeout = (
            F.lit(True)
            if self.timeout_ms is None
            else F.col("elapsed_ms") <= self.timeout_ms
        )
        return (
            F.col("status").eqNullSafe(200) & F.col("body").isNotNull() & within_timeout
        )


WITH_RETRIES = FetchPolicy(attempts=3, timeout_ms=10_000)
SINGLE_ATTEMPT = FetchPolicy(attempts=1, timeout_ms=None)


class Fetcher(Protocol):
    """Interface for fetching a DataFrame of URLs."""

    def fetch(self, urls: DataFrame, policy: FetchPolicy) -> DataFrame:
        """Return one ``OUTCOME_SCHEMA`` row per distinct ``url``. Only successful fetches have a body."""


class RequestBackend(Protocol):
    """Interface for sending requests individually so that they can be rate limited."""

    def requests(self, urls: DataFrame, policy: FetchPolicy) -> DataFrame:
        """Return each fetchable ``url`` with ``most_attempts`` and any other columns the request function needs."""

    def caller(self, policy: FetchPolicy) -> RequestFunction:
        """Return the function that tasks call for each attempt."""

    def with_bodies(self, attempts: DataFrame) -> DataFrame:
        """Populate ``content_type`` and ``body`` if the request function omitted them."""


def _get_recorded_response(request: dict) -> dict:
    return request["answers"][request["attempt_no"] - 1]


@dataclass(frozen=True)
class RecordedWeb:
    """Replays a crawl: the n-th attempt at a URL gets that URL's n-th recorded response."""

    responses: DataFrame

    def outcomes(self, policy: FetchPolicy) -> DataFrame:
        """Return the final fetch outcome for each recorded URL."""
        is_success = policy.succeeded()
        attempt_no = F.col("n_attempts")
        responses = self.responses.select(
            "url",
            F.col("response_id").alias("arrival"),
            is_success.alias("fetched"),
            F.col("status").alias("last_status"),
            *[
                F.when(is_success, F.col(name)).alias(name)
                for name in ("response_id", "content_type", "body")
            ],
            "error_text",
        )
        attempts = top(
            responses, ["url"], ["arrival"], policy.attempts, "n_attempts"
        ).drop("arrival")
        if policy.attempts == 1:
            return attempts
        # Keep the first successful attempt, or the last attempt if all of them failed.
        precedence = F.when(F.col("fetched"), attempt_no).otherwise(
            2 * policy.attempts + 1 - attempt_no
        )
        return earliest(
            attempts.withColumn("precedence", precedence), ["url"], ["precedence"]
        ).drop("precedence")

    def fetch(self, urls: DataFrame, policy: FetchPolicy) -> DataFrame:
        """Return the outcome for each URL. URLs with no recorded response fail with zero attempts."""
        outcomes = RecordedWeb(
            prefilter_by_keys(self.responses, urls, ["url"])
        ).outcomes(policy)
        # Force a sort-merge join: bodies compress so well that their size on disk could trigger a broadcast.
        return urls.join(outcomes.hint("merge"), "url", "left").fillna(
            {"fetched": False, "n_attempts": 0}
        )

    def requests(self, urls: DataFrame, policy: FetchPolicy) -> DataFrame:
        """Return the URLs that were recorded, with each attempt's response in ``answers``, excluding bodies."""
        duration = F.least(
            F.greatest("elapsed_ms", F.lit(0)),
            F.lit(policy.timeout_ms or policy.longest_wait_ms),
        )
        result_columns = [
            policy.succeeded().alias("succeeded"),
            duration.alias("duration_ms"),
        ]
        response = F.struct(
            "response_id", "status", "error_text", *result_columns
        ).alias("answer")
        recorded = prefilter_by_keys(self.responses, urls, ["url"]).select(
            "url", "response_id", response
        )
        attempts_by_url = top(
            recorded, ["url"], ["response_id"], policy.attempts, "place"
        ).groupBy("url")
        requests_df = attempts_by_url.agg(
            F.sort_array(F.collect_list("answer")).alias("answers"),
            F.count("*").alias("most_attempts"),
        )
        return requests_df.join(urls, "url", "left_semi")

    def caller(self, policy: FetchPolicy) -> RequestFunction:
        """Return a function that looks up the recorded response for an attempt."""
        return _get_recorded_response

    def with_bodies(self, attempts: DataFrame) -> DataFrame:
        """Join the recorded content types and bodies onto successful attempts."""
        bodies = self.responses.select(
            "response_id", F.lit(True).alias("succeeded"), "content_type", "body"
        )
        return attempts.drop("content_type", "body").join(
            bodies.hint("merge"), ["response_id", "succeeded"], "left"
        )


def http_get(
    url: str, user_agent: str, timeout_seconds: float
) -> tuple[int, str | None, bytes | None]:
    """Send a GET request and return its status, content type and body. The timeout covers the whole request."""
    if not url.lower().startswith(("http://", "https://")):
        raise ValueError("not an HTTP address")
    deadline = time.monotonic() + timeout_seconds
    request = urllib.request.Request(url, headers={"User-Agent": user_agent})
    try:
        with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
            body = bytearray()
            while chunk := response.read1(1 << 16):
                if time.monotonic() > deadline:
                    raise TimeoutError("timed out")
                body += chunk
            return response.status, response.headers.get("Content-Type"), bytes(body)
    except urllib.error.HTTPError as error:
        return error.code, None, None


@dataclass(frozen=True)
class LiveWeb:
    """Fetches URLs on the executors, with at most ``tasks * threads`` concurrent requests."""

    user_agent: str = "tickerloom"
    tasks: int | None = None
    threads: int = 8
    pause_seconds: float = 1.0
    get: Callable[[str, str, float], tuple[int, str | None, bytes | None]] = http_get

    def fetch(self, urls: DataFrame, policy: FetchPolicy) -> DataFrame:
        """Return the outcome for each URL. Materialize the result before reusing it to avoid refetching."""
        schema = StructType.fromDDL(OUTCOME_SCHEMA)
        arrow_schema = to_arrow_schema(schema)

        def fetch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunk_size = 8 * self.threads
            with ThreadPoolExecutor(self.threads) as pool:
                for batch in batches:
                    for start in range(0, batch.num_rows, chunk_size):
                        url_chunk = batch["url"][start : start + chunk_size].to_pylist()
                        outcomes = pool.map(
                            lambda url: self._fetch_one(url, policy), url_chunk
                        )
                        yield pa.RecordBatch.from_pylist(list(outcomes), arrow_schema)

        n_partitions = self.tasks or urls.sparkSession.sparkContext.defaultParallelism
        return (
            urls.select("url")
            .repartition(n_partitions, "url")
            .mapInArrow(fetch_batches, schema)
        )

    def requests(self, urls: DataFrame, policy: FetchPolicy) -> DataFrame:
        """Return each URL with ``most_attempts`` set to the policy's attempt limit."""
        return urls.select("url", F.lit(policy.attempts).alias("most_attempts"))

    def caller(self, policy: FetchPolicy) -> RequestFunction:
        """Return a function that sends a single HTTP request."""
        return partial(
            self._attempt, (policy.timeout_ms or policy.longest_wait_ms) / 1000
        )

    def with_bodies(self, attempts: DataFrame) -> DataFrame:
        """Return the attempts unchanged, since live responses already include their bodies."""
        return attempts

    def _attempt(self, timeout_seconds: float, request: dict) -> dict:
        start = time.monotonic()
        response = {"succeeded": False, "status": None}
        try:
            response["status"], content_type, body = self.get(
                request["url"], self.user_agent, timeout_seconds
            )
            if response["status"] == 200 and body is not None:
                response |= {
                    "succeeded": True,
                    "content_type": content_type,
                    "body": body,
                }
        except (OSError, ValueError, HTTPException) as error:
            response["error_text"] = str(error)
        backoff_ms = round(1000 * self.pause_seconds * request["attempt_no"])
        return response | {
            "duration_ms": round(1000 * (time.monotonic() - start)),
            "pause_ms": backoff_ms,
        }

    def _fetch_one(self, url: str, policy: FetchPolicy) -> dict:
        send_request = self.caller(policy)
        response = {"succeeded": False, "status": None, "pause_ms": 0}
        n_attempts = 0
        while n_attempts < policy.attempts and not response["succeeded"]:
            time.sleep(response["pause_ms"] / 1000)
            response = send_request(
                {"url": url, "attempt_no": (n_attempts := n_attempts + 1)}
            )
        return response | dict(
            url=url,
            fetched=response["succeeded"],
            n_attempts=n_attempts,
            last_status=response["status"],
        )


def fetch_and_store(
    urls: DataFrame,
    fetcher: Fetcher,
    policy: FetchPolicy,
    path: str,
    batch_id: int | None = None,
) -> DataFrame:
    """Fetch each distinct non-null ``url`` once, write the outcomes to ``path`` and return the stored rows.

    Downstream steps, retried tasks and replayed batches then read the same responses without sending new requests.
    """
    with cached(urls.select("url").dropna().distinct()) as distinct_urls:
        return BatchTable(urls.sparkSession, path, OUTCOME_SCHEMA).write(
            fetcher.fetch(distinct_urls, policy), batch_id
        )
