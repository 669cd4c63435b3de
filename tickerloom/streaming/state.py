"""Apply a user-defined stateful function to each key of a stream in arrival order.

State is kept in Spark's state store, so the cost of a micro-batch depends only on the keys it contains, and state is
recovered from the stream's checkpoint after restarts and executor failures.

Each task first sorts its rows, drops those the step does not need, and serializes each key's rows into one value (a
sorted run). A hot key therefore reaches the store as a few runs, which are merged row by row. Serializing also avoids
converting the rows to pandas, which would cast an integer column containing nulls to floats.

A step that needs every row but defines how to combine two states runs as a prefix scan instead. Tasks aggregate each
key's rows per block of sequence numbers, the store turns those partial states into the initial state of each block,
and tasks process the blocks from those states. This avoids collecting all of a key's rows in one task, even under skew.

Spark takes about a millisecond to call Python for each state store entry. Streams with many keys therefore shard their
state: one entry holds the states of all keys in the same hash bucket, and a single call processes them all.
"""

import heapq
import io
import pickle
from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import BinaryType, IntegralType, StructField, StructType

from tickerloom.operators.blocks import deserialize_block, serialize_block
from tickerloom.session import get_shuffle_partitions

# Rows and states are dicts keyed by column name. The state is None if a key has none yet or no longer needs one.
Transition = tuple[dict | None, Iterable[dict]]

ROWS_PER_BLOCK = 20_000

_BYTES_PER_BATCH = 8 << 20
_ROWS_PER_VALUE = 4096
_BYTES_PER_FILLER = 1024
_KEEP_MODES = ("all", "first", "last")


@dataclass(frozen=True)
class Timer:
    """A per-key timer that can fire even when no new rows arrive. Times are microseconds since the Unix epoch.

    due: returns the next firing time for a state, or None.
    fire: takes the state and the current time, and returns the new state and any output rows.
    clock: an event-time column whose maximum so far is used as the current time. Defaults to processing time.
    """

    due: Callable[[dict], int | None]
    fire: Callable[[dict, int], Transition]
    clock: str | None = None


@dataclass(frozen=True)
class StatefulStep:
    """A state transition function and its configuration.

    advance: takes the state and the key's next row, and returns the new state and any number of output rows.
    state, output: the state and output schemas, such as ``"n bigint, last timestamp"``.
    keep: whether to process ``"all"`` of a key's rows, or only the ``"first"`` or ``"last"`` of each micro-batch.
    combine: merges a state with the partial state of later rows, computed starting from None.
    block: with ``combine``, the width of the sequence number range processed at a time; see ``block_width``.
    shards: the number of state store entries shared by the keys, or 0 for one per key; see ``resolve_state_shards``.
        Must not change for the lifetime of a checkpoint. Sharding requires string or integer keys.
    """

    advance: Callable[[dict | None, dict], Transition]
    state: str
    output: str | StructType
    keep: str = "all"
    timer: Timer | None = None
    combine: Callable[[dict, dict], dict] | None = None
    block: int = ROWS_PER_BLOCK
    shards: int = 0

    def __post_init__(self):
        if self.keep not in _KEEP_MODES:
            raise ValueError(f"Unknown choice {self.keep!r}; use one of {_KEEP_MODES}.")
        if self.combine and self.keep != "all":
            raise ValueError("A step whose states combine takes all rows.")


def _to_pylist(column: pa.Array | pa.ChunkedArray) -> list:
    return column.to_pylist(maps_as_pydicts="strict")


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small Arrow batches so that more rows per key can be grouped together."""
    buffered, n_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        if (n_bytes := n_bytes + batch.nbytes) >= _BYTES_PER_BATCH:
            yield pa.concat_batches(buffered)
            buffered, n_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def _serialize_rows_by_key(
    order: Sequence[str], keep: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize each key's rows into one sorted run per coalesced batch."""
    for batch in _coalesce_batches(batches):
        key_codes = batch["key"].dictionary_encode().indices.fill_null(-1).to_numpy()
        rows = pa.RecordBatch.from_struct_array(batch["row"])
        sort_table = pa.table(
            [key_codes, *map(rows.column, order), np.arange(len(key_codes))],
            ["_key", *order, "_place"],
        )
        indices = sort_table.sort_by(
            [(name, "ascending") for name in ("_key", *order)]
        )["_place"].to_numpy()
        if keep != "all":
            diff_kwargs = {"prepend" if keep == "first" else "append": -2}
            indices = indices[
                (np.diff(key_codes[indices], **diff_kwargs) != 0)
                | (key_codes[indices] < 0)
            ]
        starts = np.flatnonzero(np.diff(key_codes[indices], prepend=-2))
        pickled = list(
            map(pickle.dumps, zip(*map(_to_pylist, rows.take(indices).columns)))
        )
        runs = [
            b"".join(pickled[start:stop])
            for start, stop in zip(starts, [*starts[1:], None])
        ]
        yield batch.drop_columns("row").take(indices[starts]).append_column(
            "run", pa.array(runs, pa.binary())
        )


def _deserialize_rows(run: bytes) -> Iterator[tuple]:
    buffer = io.BytesIO(run)
    while buffer.tell() < len(run):
        yield pickle.load(buffer)


@dataclass(frozen=True)
class _KeyStateFunction:
    """The ``applyInPandasWithState`` function, called for each key with new rows or an expired timer."""

    step: StatefulStep
    names: list[str]
    order: Sequence[str]
    state: StructType
    state_type: pa.DataType

    def __call__(
        self, key: tuple, pdf_iter: Iterator[pd.DataFrame], group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        runs = (
            _deserialize_rows(run) for pdf in pdf_iter if len(pdf) for run in pdf["run"]
        )
        output = self._keyed(runs, group_state) if key[1] == 0 else self._keyless(runs)
        while chunk := list(islice(output, _ROWS_PER_VALUE)):
            yield pd.DataFrame({"rows": [pickle.dumps(chunk)]})

    def _in_order(self, runs: Iterator[Iterator[tuple]]) -> Iterable[tuple]:
        sort_key = itemgetter(*map(self.names.index, self.order))
        if self.step.keep == "all":
            return heapq.merge(*runs, key=sort_key)
        return (heapq.nsmallest if self.step.keep == "first" else heapq.nlargest)(
            1, chain.from_iterable(runs), sort_key
        )

    def _keyless(self, runs: Iterator[Iterator[tuple]]) -> Iterator[dict]:
        for row in chain.from_iterable(runs):
            yield from self.step.advance(None, dict(zip(self.names, row)))[1]

    def _now_ms(self, group_state: GroupState) -> int:
        if not self.step.timer:
            return 0
        return (
            group_state.getCurrentWatermarkMs()
            if self.step.timer.clock
            else group_state.getCurrentProcessingTimeMs()
        )

    def _due(self, state: dict | None) -> int | None:
        return self.step.timer.due(state) if self.step.timer and state else None

    def _advanced(
        self, state: dict | None, runs: Iterable, now_ms: int
    ) -> Generator[dict, None, dict | None]:
        """Process a key's rows and fire its timer if due. Yield the output rows and return the new state."""
        for row in self._in_order(runs):
            state, output = self.step.advance(state, dict(zip(self.names, row)))
            yield from output
        if (due_us := self._due(state)) is not None and due_us <= 1000 * now_ms:
            state, output = self.step.timer.fire(state, 1000 * now_ms)
            yield from output
        return state

    def _save(
        self, group_state: GroupState, value: tuple | None, due_us: int | None
    ) -> None:
        if due_us is not None:
            timeout_ms = max(
                -(-due_us // 1000) - (now_ms := self._now_ms(group_state)), 1
            )
            if self.step.timer.clock:
                group_state.setTimeoutTimestamp(now_ms + timeout_ms)
            else:
                group_state.setTimeoutDuration(timeout_ms)
        if value:
            group_state.update(value)
        elif group_state.exists:
            group_state.remove()

    def _keyed(
        self, runs: Iterator[Iterator[tuple]], group_state: GroupState
    ) -> Iterator[dict]:
        state = None
        if group_state.exists:
            # Convert through Arrow so timestamps are timezone-aware and structs are dicts, matching the input rows.
            state = pa.scalar(
                self.state.toInternal(group_state.get), self.state_type
            ).as_py(maps_as_pydicts="strict")
        state = yield from self._advanced(state, runs, self._now_ms(group_state))
        self._save(
            group_state,
            tuple(map(state.get, self.state.names)) if state else None,
            self._due(state),
        )


@dataclass(frozen=True)
class _ShardStateFunction(_KeyStateFunction):
    """The state function for a shard, stored as a serialized block with ``key``, ``state`` and ``due`` columns."""

    key: pa.Field

    def __call__(
        self, key: tuple, pdf_iter: Iterator[pd.DataFrame], group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        n_bytes = 0
        for output in _KeyStateFunction.__call__(self, key, pdf_iter, group_state):
            n_bytes += len(output.iat[0, 0])
            yield output
        n_bytes += len(group_state.get[0]) if group_state.exists else 0
        # Workers buffer output and state up to a row limit. Pad with null rows so byte size counts toward that limit.
        if n_padding_rows := n_bytes // _BYTES_PER_FILLER:
            yield pd.DataFrame({"rows": [None] * n_padding_rows})

    def _keyed(
        self, runs: Iterator[Iterator[tuple]], group_state: GroupState
    ) -> Iterator[dict]:
        runs_by_key = {}
        key_index = self.names.index(self.key.name)
        now_ms = self._now_ms(group_state)
        for run in runs:
            first_row = next(run)
            runs_by_key.setdefault(first_row[key_index], []).append(
                chain([first_row], run)
            )
        states = {}
        unchanged_tables = []
        updated_rows = []
        if group_state.exists:
            shard = deserialize_block(group_state.get[0])
            is_due = pc.less_equal(shard["due"], 1000 * now_ms).fill_null(False)
            needs_update = pc.or_(
                is_due,
                pc.is_in(shard["key"], pa.array(list(runs_by_key), self.key.type)),
            )
            states = dict(
                zip(
                    *(
                        _to_pylist(shard[name].filter(needs_update))
                        for name in ("key", "state")
                    )
                )
            )
            unchanged_tables.append(shard.filter(pc.invert(needs_update)))
        for key in runs_by_key | states:
            if state := (
                yield from self._advanced(
                    states.get(key), runs_by_key.get(key, ()), now_ms
                )
            ):
                updated_rows.append(
                    {"key": key, "state": state, "due": self._due(state)}
                )
        schema = pa.schema(
            {"key": self.key.type, "state": self.state_type, "due": pa.int64()}
        )
        shard = pa.concat_tables(
            [*unchanged_tables, pa.Table.from_pylist(updated_rows, schema)]
        )
        self._save(
            group_state,
            (serialize_block(shard),) if len(shard) else None,
            pc.min(shard["due"]).as_py(),
        )


def _deserialize_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    values = (value for batch in batches for value in batch["rows"].drop_null())
    rows = (row for value in values for row in pickle.loads(value.as_buffer()))
    while chunk := list(islice(rows, _ROWS_PER_VALUE)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _apply_step_by_key(
    stream_df: DataFrame,
    key: str,
    order: Sequence[str],
    step: StatefulStep,
    output_schema: StructType,
) -> DataFrame:
    state_schema = StructType.fromDDL(step.state)
    event_time_col = step.timer and step.timer.clock
    null_key_salt = F.when(
        F.col(key).isNull(),
        1 + F.spark_partition_id() % get_shuffle_partitions(stream_df.sparkSession),
    )
    timeout = (
        GroupStateTimeout.ProcessingTimeTimeout
        if step.timer
        else GroupStateTimeout.NoTimeout
    )
    header_cols = [F.col(key).alias("key"), null_key_salt.otherwise(0).alias("lane")]
    if event_time_col:
        # The watermark drives the timers. Serialized runs have a null event time, so they are never dropped as late.
        stream_df = stream_df.withWatermark(event_time_col, "0 seconds")
        timeout = GroupStateTimeout.EventTimeTimeout
        header_cols.append(
            F.lit(None)
            .cast("timestamp")
            .alias("time", metadata=stream_df.schema[event_time_col].metadata)
        )
    keyed_df = stream_df.select(*header_cols, F.struct("*").alias("row"))
    runs_schema = StructType([*keyed_df.schema[:-1], StructField("run", BinaryType())])
    runs_df = keyed_df.mapInArrow(
        partial(_serialize_rows_by_key, order, step.keep), runs_schema
    )
    common_args = (
        step,
        stream_df.columns,
        order,
        state_schema,
        pa.struct(to_arrow_schema(state_schema)),
    )
    if step.shards:
        runs_df = runs_df.withColumn(
            "key", F.pmod(F.xxhash64("key"), F.lit(step.shards))
        )
        state_schema = "shard binary"
        state_func = _ShardStateFunction(
            *common_args, to_arrow_schema(stream_df.schema).field(key)
        )
    else:
        state_func = _KeyStateFunction(*common_args)
    output_df = runs_df.groupBy("key", "lane").applyInPandasWithState(
        state_func, "rows binary", state_schema, "append", timeout
    )
    return output_df.mapInArrow(
        partial(_deserialize_batches, to_arrow_schema(output_schema)), output_schema
    )


def _summarize_block(
    step: StatefulStep, schema: pa.Schema, block: pa.Table
) -> pa.Table:
    """Return each key's partial state for the block, starting from None, with the block's latest event time."""
    block, states = block.sort_by("place"), {}
    for key, row in zip(_to_pylist(block["key"]), _to_pylist(block["row"])):
        states[key] = None if key is None else step.advance(states.get(key), row)[0]
    block_fields = {
        "block": block["block"][0].as_py(),
        "time": pc.max(block["time"]).as_py(),
    }
    return pa.Table.from_pylist(
        [block_fields | {"key": key, "state": state} for key, state in states.items()],
        schema,
    )


def _build_carry_state_step(step: StatefulStep, schema: StructType) -> StatefulStep:
    """Build a step over block summaries that emits each block's initial state, plus any timer output in ``fired``."""

    def advance(prev_state: dict | None, summary: dict) -> Transition:
        if prev_state is None:
            return summary["state"], []
        return (
            step.combine(prev_state, summary["state"])
            if summary["state"]
            else prev_state
        ), [summary | {"state": prev_state}]

    def fire(state: dict, now_us: int) -> Transition:
        state, output = step.timer.fire(state, now_us)
        return state, [{"fired": row} for row in output]

    timer = step.timer and Timer(step.timer.due, fire, step.timer.clock and "time")
    return StatefulStep(advance, step.state, schema, timer=timer, shards=step.shards)


def _outputs(step: StatefulStep, schema: pa.Schema, block: pa.Table) -> pa.Table:
    initial_states = block.filter(block["state"].is_valid())
    rows = block.filter(block["row"].is_valid()).sort_by("place")
    states = dict(
        zip(_to_pylist(initial_states["key"]), _to_pylist(initial_states["state"]))
    )
    output = []
    for key, row in zip(_to_pylist(rows["key"]), _to_pylist(rows["row"])):
        states[key], emitted_rows = step.advance(
            None if key is None else states.get(key), row
        )
        output += emitted_rows
    timer_output = pa.table(block["fired"].drop_null().flatten(), schema=schema)
    return pa.concat_tables(
        [timer_output, pa.Table.from_pylist(output, schema)]
    ).combine_chunks()


def _apply_step_by_block(
    stream_df: DataFrame,
    key: str,
    order: str,
    step: StatefulStep,
    output_schema: StructType,
) -> DataFrame:
    def apply_per_block(df: DataFrame, func: Callable, schema: StructType) -> DataFrame:
        arrow_schema = to_arrow_schema(schema)
        return df.groupBy("block").applyInArrow(
            lambda block: func(step, arrow_schema, block), schema
        )

    event_time = (
        F.col(step.timer.clock)
        if step.timer and step.timer.clock
        else F.lit(None).cast("timestamp")
    )
    keyed_df = stream_df.select(key, order, event_time, F.struct("*")).toDF(
        "key", "place", "time", "row"
    )
    rows_df = keyed_df.withColumn("block", F.expr(f"place DIV {step.block}"))
    summary_schema = (
        rows_df.select("key", "block", "time")
        .schema.toNullable()
        .add("state", StructType.fromDDL(step.state))
    )
    carry_schema = StructType([*summary_schema, StructField("fired", output_schema)])
    carry_df = _apply_step_by_key(
        apply_per_block(rows_df, _summarize_block, summary_schema),
        "key",
        ["block"],
        _build_carry_state_step(step, carry_schema),
        carry_schema,
    )
    carry_with_block_df = carry_df.withColumn(
        "block", F.coalesce("block", F.spark_partition_id())
    )
    return apply_per_block(
        rows_df.unionByName(carry_with_block_df, allowMissingColumns=True),
        _outputs,
        output_schema,
    )


def block_width(df: DataFrame, order: str, rows_per_block: int = ROWS_PER_BLOCK) -> int:
    """Estimate ``StatefulStep.block`` for sequence numbers with gaps.

    The result is the width of a range holding about ``rows_per_block`` rows where ``df`` is densest. It only affects
    how work is partitioned, and may differ between runs.
    """
    n_rows, quantiles = df.agg(
        F.count(order), F.percentile_approx(order, [i / 64 for i in range(65)])
    ).first()
    min_gap = min(
        (upper - lower for lower, upper in pairwise(quantiles or [])), default=0
    )
    return min(max(64 * min_gap // max(n_rows, 1), 1) * rows_per_block, 2**62)


def with_state(
    stream_df: DataFrame, key: str, order: Sequence[str], step: StatefulStep
) -> DataFrame:
    """Apply a stateful step to the rows of each ``key`` and return its output. Run the stream in append mode.

    The ``order`` columns sort a key's rows within a micro-batch and must not be null. Rows with a null key neither read
    nor write state, so rejected records can pass through the same stream. The key may be of any non-nested type.

    With ``combine``, ``order`` must be one column of unique sequence numbers. Without it, a step with ``keep="all"``
    buffers all of a key's serialized rows in one task. Limit the micro-batch size if hot keys are possible.
    """
    output_schema = (
        StructType.fromDDL(step.output) if isinstance(step.output, str) else step.output
    ).toNullable()
    if not step.combine:
        return _apply_step_by_key(stream_df, key, order, step, output_schema)
    if len(order) != 1 or not isinstance(
        stream_df.schema[order[0]].dataType, IntegralType
    ):
        raise ValueError(
            f"A step whose states combine is ordered by one column of whole numbers, not by {order}."
        )
    return _apply_step_by_block(stream_df, key, order[0], step, output_schema)
