"""Event-time windows closed by a per-article clock, so that an idle article's last window closes without new input.

Each article's clock is its latest event time plus the processing time since that version arrived, minus the allowed
lateness. A version older than the clock is late. A window closes when the clock reaches its end, triggered by either a
newer version or a timer. Its versions are then evicted from state, and only the clock is retained.

A later initial clock can only make more versions late and close windows sooner. The partial state of a block of
versions can therefore be merged with any earlier state, so hot keys such as live blogs can be split across tasks.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.times import MICROS_PER_SECOND
from tickerloom.operators.windows import TimeWindowSpec
from tickerloom.streaming.state import (
    ROWS_PER_BLOCK,
    StatefulStep,
    Timer,
    Transition,
    with_state,
)

OPENED, CLOSED, LATE = "opened", "closed", "late"

# All times within the step are in microseconds. The state holds the clock's offset from processing time (``lead``),
# its maximum value so far (``shown``), the last arrival time, and the open windows.
_STATE_SCHEMA = (
    "id bigint, lead bigint, shown bigint, arrival bigint, windows array<struct<start: bigint,"
    " versions: array<struct<updated_at: bigint, seq: bigint, headline: string, arrival: bigint>>>>"
)
_EVENT_SCHEMA = (
    "event string, id bigint, window_start bigint, seqs array<bigint>, last_headline string, closed_at bigint,"
    " seq bigint, updated_at bigint, clock_at bigint"
)
_TIMESTAMP_COLUMNS = ("window_start", "closed_at", "updated_at", "clock_at")
_MONOTONIC_FIELDS = ("lead", "arrival")


@dataclass(frozen=True)
class RunningClock:
    """State and timer callbacks for windows of a given ``length`` that start every ``slide`` from ``origin``."""

    length: int
    slide: int
    origin: int
    wait: int

    def due(self, state: dict) -> int | None:
        """Return the processing time at which the earliest open window will close if no new version arrives."""
        return min(
            (
                window["start"] + self.length - state["lead"]
                for window in state["windows"]
            ),
            default=None,
        )

    def fire(
        self, state: dict, now: int, advanced_by_event: bool = False
    ) -> Transition:
        """Advance the clock monotonically and close each expired window as of when the clock reached its end."""
        clock_time = max(state["shown"], now + state["lead"])
        open_windows = []
        events = []
        for window in state["windows"]:
            if (end := window["start"] + self.length) > clock_time:
                open_windows.append(window)
                continue
            versions = sorted(
                window["versions"],
                key=lambda version: (version["updated_at"], version["seq"]),
            )
            aggregates = {
                "seqs": [version["seq"] for version in versions],
                "last_headline": versions[-1]["headline"],
            }
            close_event = {
                "event": CLOSED,
                "closed_at": now if advanced_by_event else end - state["lead"],
            }
            events.append(
                {"id": state["id"], "window_start": window["start"]}
                | close_event
                | aggregates
            )
        return state | {"shown": clock_time, "windows": open_windows}, events

    def advance(self, state: dict | None, version: dict) -> Transition:
        """Advance the clock using the version's arrival time, then its event time, and buffer it unless it is late."""
        if version["id"] is None:
            return None, []
        now = version["arrival"]
        version_clock = version["updated_at"] - self.wait
        initial_state = {
            "id": version["id"],
            "lead": version_clock - now,
            "shown": version_clock,
            "arrival": now,
            "windows": [],
        }
        state, timer_events = self.fire(state or initial_state, now)
        state, close_events = self.fire(
            state
            | {
                name: max(state[name], initial_state[name])
                for name in _MONOTONIC_FIELDS
            },
            now,
            True,
        )
        if version["updated_at"] < state["shown"]:
            return state, [
                *timer_events,
                *close_events,
                version | {"event": LATE, "clock_at": state["shown"]},
            ]
        return state, [*timer_events, *close_events, *self._collect(state, version)]

    def combine(self, earlier: dict, later: dict) -> dict:
        """Merge two consecutive states as if the later one's versions had been applied to the earlier state."""

        def get_clock_at(arrival: int) -> int:
            return max(earlier["shown"], arrival + earlier["lead"])

        versions_by_start = {
            window["start"]: window["versions"] for window in earlier["windows"]
        }
        for window in later["windows"]:
            on_time = [
                version
                for version in window["versions"]
                if version["updated_at"] >= get_clock_at(version["arrival"])
            ]
            versions_by_start[window["start"]] = (
                versions_by_start.get(window["start"], []) + on_time
            )
        clock_time = max(later["shown"], get_clock_at(later["arrival"]))
        windows = [
            {"start": start, "versions": versions}
            for start, versions in versions_by_start.items()
            if versions and start + self.length > clock_time
        ]
        return (
            later
            | {name: max(earlier[name], later[name]) for name in _MONOTONIC_FIELDS}
            | dict(shown=clock_time, windows=windows)
        )

    def _collect(self, state: dict, version: dict) -> list[dict]:
        event_time = version["updated_at"]
        windows_by_start = {window["start"]: window for window in state["windows"]}
        events = []
        record = {name: version[name] for name in ("updated_at", "seq", "headline")} | {
            "arrival": state["arrival"]
        }
        for start in range(
            event_time - (event_time - self.origin) % self.slide,
            event_time - self.length,
            -self.slide,
        ):
            if (window := windows_by_start.get(start)) is None:
                state["windows"].append(window := {"start": start, "versions": []})
                events.append(
                    {"event": OPENED, "id": state["id"], "window_start": start}
                )
            window["versions"].append(record)
        return events


def compute_window_events(
    versions: DataFrame,
    windows: TimeWindowSpec,
    allowed_lateness_seconds: int,
    *,
    is_replay: bool = False,
    block: int = ROWS_PER_BLOCK,
    shards: int = 0,
) -> DataFrame:
    """Return a stream of ``OPENED`` and ``CLOSED`` windows and ``LATE`` versions, labeled by the ``event`` column.

    ``arrived_at`` is each version's processing time. In a replay, timers use that column instead of wall-clock time,
    and a row with a null ``id`` only advances time. ``block`` and ``shards`` are passed to ``StatefulStep``.
    """
    clock_args = (
        windows.seconds,
        windows.slide_seconds,
        int(windows.align_to.timestamp()),
        allowed_lateness_seconds,
    )
    clock = RunningClock(*(seconds * MICROS_PER_SECOND for seconds in clock_args))
    time_columns = [
        F.unix_micros("updated_at").alias("updated_at"),
        F.unix_micros("arrived_at").alias("arrival"),
    ]
    input_df = versions.select("id", "seq", "headline", *time_columns, "arrived_at")
    timer = Timer(clock.due, clock.fire, "arrived_at" if is_replay else None)
    step = StatefulStep(
        clock.advance,
        _STATE_SCHEMA,
        _EVENT_SCHEMA,
        timer=timer,
        combine=clock.combine,
        block=block,
        shards=shards,
    )
    return with_state(input_df, "id", ["seq"], step).withColumns(
        {name: F.timestamp_micros(name) for name in _TIMESTAMP_COLUMNS}
    )
