"""Executor-side clients and retry logic for sending messages to the research store."""

import base64
import functools
import heapq
import itertools
import json
import random
import sys
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from http import HTTPStatus
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so executors can run it without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Status codes that indicate a transient failure and can be retried.
TRANSIENT_STATUS_CODES = (429, 500, 502, 503, 504)

OUTCOMES_SCHEMA = pa.schema(
    {
        "message_id": pa.string(),
        "attempt": pa.int32(),
        "status": pa.string(),
        "error": pa.string(),
        "status_code": pa.int32(),
        "url": pa.string(),
        "attempted_at": pa.timestamp("us", "UTC"),
    }
)
OUTCOMES_PER_BATCH = 10_000
# Estimated memory overhead of a queued message, excluding its payload and attachment.
MESSAGE_BYTES = 4 << 10


class StoreResponse(NamedTuple):
    """The store's response to a request. `status_code` is None if no response was received."""

    status_code: int | None
    reason: str | None = None
    url: str | None = None
    retry_after: float = 0

    @property
    def accepted(self) -> bool:
        return self.status_code is not None and 200 <= self.status_code < 300

    @property
    def may_pass(self) -> bool:
        return self.status_code is None or self.status_code in TRANSIENT_STATUS_CODES


class StoreClient(Protocol):
    """A connection to the research store. Each task opens its own.

    An exception from either method is treated as a request that received no response.
    """

    def receipt(self, message_id: str) -> StoreResponse | None:
        """Recover the response for a message the store already accepted, or return None."""

    def send(self, message: dict) -> StoreResponse:
        """Send one message and return the store's response, including error responses."""


@dataclass(frozen=True)
class Backoff:
    """Per-task retry, backoff and circuit breaker settings for transient failures.

    Each message gets up to `tries` attempts per run. Delays, in seconds, double from `first_pause`
    or follow the store's `retry_after` if longer, and are capped at `longest_pause`. The task keeps
    sending other messages until its retry queue exceeds `waiting_bytes`, so an outage applies
    backpressure instead of exhausting memory.

    Once `outage_after` messages exhaust their attempts with none accepted or rejected in between,
    the store is considered down and the task defers its unattempted messages to the next run.
    """

    tries: int = 3
    first_pause: float = 1.0
    longest_pause: float = 60.0
    waiting_bytes: int = 32 << 20
    outage_after: float = 25

    def __post_init__(self):
        if (
            self.tries < 1
            or min(self.first_pause, self.longest_pause, self.waiting_bytes) < 0
        ):
            raise ValueError(
                "tries must be at least 1, and pauses and sizes cannot be negative"
            )
        if self.outage_after < 1:
            raise ValueError("outage_after must be at least 1")

    def pause(self, attempt_count: int, response: StoreResponse) -> float:
        """Return the backoff delay, reduced by up to 50% jitter to avoid synchronised retries."""
        base_delay = min(
            self.first_pause * 2 ** (attempt_count - 1), self.longest_pause
        )
        return min(
            max(base_delay * random.uniform(0.5, 1), response.retry_after),
            self.longest_pause,
        )


class DropFolder:
    """Client for a store that collects messages from a shared folder, one JSON file per message.

    Files are sharded into subfolders by ID prefix to reduce contention between parallel senders.
    """

    def __init__(self, folder: str):
        self._files, self._root = FileSystem.from_uri(folder)
        self._create_folder = functools.cache(self._files.create_dir)

    def _folder(self, message_id: str) -> str:
        return f"{self._root}/{message_id[:2]}"

    def _path(self, message_id: str) -> str:
        return f"{self._folder(message_id)}/{message_id}.json"

    def _created(self, message_id: str) -> StoreResponse:
        return StoreResponse(HTTPStatus.CREATED, url=self._path(message_id))

    def receipt(self, message_id: str) -> StoreResponse | None:
        exists = self._files.get_file_info(self._path(message_id)).is_file
        return self._created(message_id) if exists else None

    def send(self, message: dict) -> StoreResponse:
        document = {"kind": message["kind"], **json.loads(message["payload"])}
        if message.get("attachment") is not None:
            document["attachment"] = base64.b64encode(message["attachment"]).decode()
        folder = self._folder(message["message_id"])
        self._create_folder(folder)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
        with self._files.open_output_stream(temp_path, compression=None) as stream:
            stream.write(json.dumps(document).encode())
        self._files.move(temp_path, self._path(message["message_id"]))
        return self._created(message["message_id"])


class ReplayStoreClient:
    """Stub for an unreachable store that replays each message's sorted `answers`.

    Each attempt gets the response for its attempt number, falling back to the nearest lower one.
    """

    def receipt(self, message_id: str) -> None:
        return None

    def send(self, message: dict) -> StoreResponse:
        for response in reversed(message["answers"] or []):
            if response["attempt_no"] <= message["attempt"]:
                return StoreResponse(response["status_code"], response["reason"])
        return StoreResponse(None, "no_answer")


def _send_idempotently(client: StoreClient, message: dict) -> StoreResponse:
    """Send a message unless it has a receipt, since a timed-out request may have succeeded."""
    try:
        return client.receipt(message["message_id"]) or client.send(message)
    except Exception as error:
        return StoreResponse(None, f"{type(error).__name__}: {error}")


def _build_outcome(message: dict, status: str, response: StoreResponse) -> dict:
    return {
        "message_id": message["message_id"],
        "attempt": message["attempt"],
        "status": status,
        "error": None if response.accepted else response.reason,
        "status_code": response.status_code,
        "url": response.url,
        "attempted_at": time.time_ns() // 1000,
    }


def _size(message: dict) -> int:
    return MESSAGE_BYTES + sum(
        len(message.get(key) or "") for key in ("payload", "attachment")
    )


def attempts(
    client: StoreClient, messages: Iterable[dict], retry_policy: Backoff
) -> Iterator[dict]:
    """Send messages with retries and yield the outcome of every attempt.

    Each message is retried until it is accepted, rejected, held or out of attempts.
    """
    retry_queue, queued_bytes, exhausted_count = [], 0, 0

    def attempt_delivery(message: dict, attempt_count: int) -> dict:
        nonlocal queued_bytes, exhausted_count
        if message["obstacle"]:
            return _build_outcome(
                message, "held", StoreResponse(None, message["obstacle"])
            )
        if attempt_count == 1 and exhausted_count >= retry_policy.outage_after:
            return _build_outcome(
                message, "held", StoreResponse(None, "store_unavailable")
            )
        response = _send_idempotently(client, message)
        if not response.may_pass:
            exhausted_count = 0
        elif attempt_count == retry_policy.tries:
            exhausted_count += 1
        else:
            retry_at = time.monotonic() + retry_policy.pause(attempt_count, response)
            retry_message = message | {"attempt": message["attempt"] + 1}
            heapq.heappush(
                retry_queue,
                (retry_at, message["message_id"], retry_message, attempt_count + 1),
            )
            queued_bytes += _size(message)
        return _build_outcome(
            message, "delivered" if response.accepted else "failed", response
        )

    def drain_retries(max_queued_bytes: int) -> Iterator[dict]:
        """Run all due retries, and wait for more until the queue fits in `max_queued_bytes`."""
        nonlocal queued_bytes
        while retry_queue and (
            queued_bytes > max_queued_bytes or retry_queue[0][0] <= time.monotonic()
        ):
            retry_at, _, message, attempt_count = heapq.heappop(retry_queue)
            queued_bytes -= _size(message)
            time.sleep(max(retry_at - time.monotonic(), 0))
            yield attempt_delivery(message, attempt_count)

    for message in messages:
        yield attempt_delivery(message, 1)
        yield from drain_retries(retry_policy.waiting_bytes)
    yield from drain_retries(0)


def send_all(
    connect: Callable[[], StoreClient],
    retry_policy: Backoff,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Send a partition's messages over one connection, continuing past any rejections."""
    messages = (message for batch in batches for message in batch.to_pylist())
    outcomes = attempts(connect(), messages, retry_policy)
    while chunk := list(itertools.islice(outcomes, OUTCOMES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, OUTCOMES_SCHEMA)
