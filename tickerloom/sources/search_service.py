"""Upload index records to a hosted search service."""

import hashlib
import json
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.operators.blocks import compressed, decompress

UPLOAD_STATUS_SCHEMA = (
    "id string, status string, n_chars int, n_dims int, request_id string"
)
SYNC_STATUS_SCHEMA = "seq bigint, id string, status string, held_seq bigint, request_id string, digest binary"
RECORDS_PER_REQUEST = 100
BYTES_PER_REQUEST = 15_000_000

# Posts one request body and returns a response per record, with its ``id``, an HTTP ``code`` and a ``text``.
# A response may also report the ``n_chars`` and ``n_dims`` received.
Transport = Callable[[bytes], list[dict]]


def dry_run(request: bytes) -> list[dict]:
    """Parse the request and return simulated service responses without sending anything."""

    def build_response(record: dict) -> dict:
        response = {"id": record["id"], "n_dims": len(record["vector"])}
        if record["content"] is None:
            return response | {"code": 400, "text": "content missing"}
        return response | {"code": 200, "n_chars": len(record["content"])}

    return [build_response(record) for record in json.loads(request)["value"]]


def _batch_actions(
    actions: Iterable[tuple[str, bytes]], max_records: int
) -> Iterator[dict[str, bytes]]:
    request, size = {}, 0
    for key, action in actions:
        if request and (
            len(request) == max_records or size + len(action) > BYTES_PER_REQUEST
        ):
            yield request
            request, size = {}, 0
        request[key] = action
        size += len(action)
    if request:
        yield request


def _build_action() -> Column:
    action = F.struct(
        F.lit("upload").alias("@search.action"), "id", "content", "meta", "vector"
    )
    return F.to_json(action, {"ignoreNullFields": "false"}).cast("binary")


def _send_request(
    request: dict[str, bytes], transport: Transport, versions: Iterable[int] = ()
) -> Iterator[dict]:
    request_id = hashlib.sha256(json.dumps([*request, *versions]).encode()).hexdigest()[
        :32
    ]
    try:
        responses = {
            item["id"]: item
            for item in transport(b'{"value":[%b]}' % b",".join(request.values()))
        }
    except OSError as error:
        responses = dict.fromkeys(request, {"text": str(error)})
    for key in request:
        response = responses.get(key, {})
        status = (
            "success"
            if response.get("code") == 200
            else response.get("text") or "no answer"
        )
        yield response | {"id": key, "status": status, "request_id": request_id}


def upload_records(
    records_df: DataFrame,
    transport: Transport = dry_run,
    records_per_request: int = RECORDS_PER_REQUEST,
) -> DataFrame:
    """Upload records from the executors and return one ``UPLOAD_STATUS_SCHEMA`` row per record.

    Write the result only once, as each evaluation sends the requests. A retried task also resends its records,
    which is safe because uploads are idempotent upserts by ID.
    """
    schema = StructType.fromDDL(UPLOAD_STATUS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def upload_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        actions = (
            pair for batch in batches for pair in zip(*batch.to_pydict().values())
        )
        for request in _batch_actions(actions, records_per_request):
            yield pa.RecordBatch.from_pylist(
                list(_send_request(request, transport)), arrow_schema
            )

    return records_df.select("id", _build_action().alias("action")).mapInArrow(
        upload_partition, schema
    )


def _compute_digests(texts: pa.Array, vectors: pa.Array) -> pa.Array:
    # Adding zero normalizes -0.0 to 0.0, so equal vectors hash the same.
    buffers = (
        (vector.values.to_numpy() + 0).tobytes() if vector.is_valid else b""
        for vector in vectors
    )
    digests = (
        hashlib.sha256(text.encode() + buffer).digest()
        for text, buffer in zip(texts.to_pylist(), buffers)
    )
    return pa.array(digests, pa.binary())


def _compress_actions(actions: pa.Array) -> pa.Array:
    return pa.array(
        [compressed(action.as_py()) if action.is_valid else None for action in actions],
        pa.binary(),
    )


def _send_changed_uploads(
    uploads: Iterable[dict], transport: Transport, max_records: int
) -> Iterator[dict]:
    """Send uploads that differ from the indexed version, waiting for each response before the same ID's next upload."""
    indexed_state, request, size = {}, {}, 0

    def flush_request() -> Iterator[dict]:
        actions = {key: upload["action"] for key, upload in request.items()}
        for response in _send_request(
            actions, transport, [upload["seq"] for upload in request.values()]
        ):
            upload = request.pop(response["id"])
            if response["status"] == "success":
                upload |= {"held_seq": upload["seq"], "held_digest": upload["digest"]}
                if upload["has_next"]:
                    indexed_state[upload["id"]] = {
                        name: upload[name] for name in ("held_seq", "held_digest")
                    }
            yield upload | {name: response[name] for name in ("status", "request_id")}

    for upload in uploads:
        length = len(upload["action"] or b"")
        if request and (
            upload["id"] in request
            or len(request) == max_records
            or size + length > BYTES_PER_REQUEST
        ):
            yield from flush_request()
            size = 0
        upload |= indexed_state.get(upload["id"], {})
        if upload["status"] or upload["digest"] == upload["held_digest"]:
            yield upload | {"status": upload["status"] or "unchanged"}
        else:
            request[upload["id"]] = upload
            size += length
    if request:
        yield from flush_request()


def sync_records(
    uploads_df: DataFrame,
    transport: Transport = dry_run,
    records_per_request: int = RECORDS_PER_REQUEST,
) -> DataFrame:
    """Upload changed records from the executors and return one ``SYNC_STATUS_SCHEMA`` row per input row.

    Write the result only once, as each evaluation sends the requests.

    Each upload must include its ``reject_reason`` and the ``held_seq`` and ``held_digest`` of its ID. Whether it is
    sent depends on the response to the previous upload, so a single task processes each ID's uploads sequentially.
    To keep requests full, the task sends the first upload of every ID, then the second, and so on. Digests and
    payloads are computed in parallel beforehand, so the task only compares and sends. Payloads stay compressed
    during the sort.
    """
    schema = StructType.fromDDL(SYNC_STATUS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def sync_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        decompressed_rows = (
            row | {"action": row["action"] and decompress(row["action"])}
            for row in rows
        )
        statuses = _send_changed_uploads(
            decompressed_rows, transport, records_per_request
        )
        while status_batch := list(islice(statuses, records_per_request)):
            yield pa.RecordBatch.from_pylist(status_batch, arrow_schema)

    # Uploads with a null or empty ID are unrelated, so keep them in separate window partitions.
    id_window = Window.partitionBy(
        "id", F.when(F.zeroifnull(F.octet_length("id")) == 0, F.col("seq"))
    ).orderBy("seq")
    window_columns = {
        "turn": F.row_number().over(id_window),
        "has_next": F.lead("seq").over(id_window).isNotNull(),
    }
    is_valid = F.col("reject_reason").isNull()
    digest_inputs = F.to_json(F.array("content", "meta")), F.when(
        is_valid, F.col("vector")
    )
    sync_columns = {
        "status": F.col("reject_reason"),
        "digest": F.arrow_udf(_compute_digests, "binary")(*digest_inputs),
        "action": F.arrow_udf(_compress_actions, "binary")(
            F.when(is_valid, _build_action())
        ),
    }
    prepared_df = uploads_df.withColumns(sync_columns).select(
        "seq", "id", "held_seq", "held_digest", *sync_columns
    )
    return (
        prepared_df.withColumns(window_columns)
        .sortWithinPartitions("turn", "seq")
        .mapInArrow(sync_partition, schema)
    )
