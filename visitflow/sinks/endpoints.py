"""Receivers that request bodies are posted to, and the tasks that post them."""

from __future__ import annotations

import json
import sys
import urllib.request
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame

DEFAULT_TIMEOUT = 60

_RECEIPT_DDL = "request_id bigint, sent_at timestamp, status_code int, response_body string, error string"
_RECEIPT_SCHEMA = pa.schema(
    {
        "request_id": pa.int64(),
        "sent_at": pa.timestamp("us", "UTC"),
        "status_code": pa.int32(),
        "response_body": pa.string(),
        "error": pa.string(),
    }
)


@dataclass(frozen=True)
class Response:
    status_code: int
    body: str

    def is_acceptance(self) -> bool:
        """Whether the status is 2xx and the body is JSON or empty."""
        try:
            # ``int`` refuses NaN and Infinity, which Python reads although they are no JSON.
            json.loads(self.body or "null", parse_constant=int)
        except (ValueError, RecursionError):
            return False
        return 200 <= self.status_code <= 299

    def is_confirmation(self) -> bool:
        """Whether this is an acceptance that does not report an error in its body either."""
        if not self.is_acceptance():
            return False
        content = json.loads(self.body or "null")
        return not (isinstance(content, dict) and content.get("status") == "error")


class Endpoint(ABC):
    """Something that answers posted bodies. Each task works with its own copy."""

    @abstractmethod
    def post(self, request_id: int, body: bytes, timeout: float) -> Response:
        """Return the reply, whatever its status. Raise ``OSError`` if there is none."""

    def close(self) -> None:
        """Release what the task's posts have opened."""


class HttpEndpoint(Endpoint):
    """A receiver at an HTTP or HTTPS address."""

    def __init__(self, url: str) -> None:
        if urlsplit(url).scheme not in ("http", "https"):
            raise ValueError(f"{url!r} is not an HTTP or HTTPS address")
        self.url = url

    def post(self, request_id: int, body: bytes, timeout: float) -> Response:
        headers = {"Content-Type": "application/json", "X-Request-Id": str(request_id)}
        opener = urllib.request.build_opener(_PassthroughErrorProcessor)
        with opener.open(
            urllib.request.Request(self.url, body, headers), timeout=timeout
        ) as reply:
            return Response(reply.status, reply.read().decode(errors="replace"))


class _PassthroughErrorProcessor(urllib.request.HTTPErrorProcessor):
    """Hands every reply back as it is. Following a redirect would drop the posted body."""

    def http_response(self, request, response):
        return response

    https_response = http_response


class FolderEndpoint(Endpoint):
    """A stand-in that opens no port, accepts every body and keeps it in a shared folder.

    Each task writes one file of JSON lines with the members ``request_id`` and ``request_body``.
    Requests with an id above ``down_after`` find no connection, which rehearses an outage.
    """

    def __init__(self, folder: str, down_after: int | None = None) -> None:
        self.folder = str(folder)
        self.down_after = down_after
        self._file = None

    def post(self, request_id: int, body: bytes, timeout: float) -> Response:
        if self.down_after is not None and request_id > self.down_after:
            raise ConnectionError("the stand-in receiver has gone down")
        if self._file is None:
            system, folder = pyarrow.fs.FileSystem.from_uri(self._address())
            system.create_dir(folder)
            self._file = system.open_output_stream(f"{folder}/{uuid.uuid4().hex}.json")
        entry = json.dumps({"request_id": request_id, "request_body": body.decode()})
        self._file.write(f"{entry}\n".encode())
        self._file.flush()
        return Response(200, '{"code": 200, "status": "success", "message": "kept"}')

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
            self._file = None

    def _address(self) -> str:
        """The folder as Arrow spells it, which differs from Hadoop in escaping and one scheme."""
        if not urlsplit(self.folder).scheme:
            return self.folder
        return quote(self.folder.replace("s3a://", "s3://"), safe=":/@")


class StubEndpoint(Endpoint):
    """A stand-in that keeps nothing and always gives one reply, or without one no connection."""

    def __init__(self, reply: Response | None) -> None:
        self.reply = reply

    def post(self, request_id: int, body: bytes, timeout: float) -> Response:
        if self.reply is None:
            raise ConnectionError("the stand-in receiver is unreachable")
        return self.reply


def as_endpoint(destination: Endpoint | str | None) -> Endpoint:
    """The endpoint itself, or the one at a web address. There is no default."""
    if not destination:
        raise ValueError("there is no destination to post to")
    return (
        destination if isinstance(destination, Endpoint) else HttpEndpoint(destination)
    )


def post_requests(
    requests: DataFrame,
    endpoint: Endpoint,
    timeout: float,
    connections: int,
    proceeds: Callable[[Response], bool] | None = None,
) -> DataFrame:
    """Post (lane, request_id, request_body) rows from ``connections`` tasks; give their receipts.

    The requests of a lane go out one by one in the order of their ids. After a reply for which
    ``proceeds`` is false, the rest of that lane is held back and gets no receipt.

    The posts happen whenever the result is computed, so store it before looking at it. A retried
    task posts again: delivery is at least once. A task that finds no connection leaves a receipt
    without status and stops, instead of waiting out the timeout for each remaining request.
    """

    def post_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        connected, held = True, set()
        with closing(endpoint):
            for batch in batches:
                receipts = []
                for lane, request_id, body in zip(*batch.columns):
                    if connected and lane not in held:
                        receipt = _try_post(
                            endpoint, request_id.as_py(), body.as_py(), timeout
                        )
                        receipts.append(receipt)
                        connected = "status_code" in receipt
                        if (
                            connected
                            and proceeds
                            and not proceeds(_response_from_receipt(receipt))
                        ):
                            held.add(lane)
                yield pa.RecordBatch.from_pylist(receipts, _RECEIPT_SCHEMA)

    return (
        requests.selectExpr(
            "lane", "CAST(request_id AS BIGINT)", "CAST(request_body AS BINARY)"
        )
        .repartition(connections, "lane")
        .sortWithinPartitions("request_id")
        .mapInArrow(post_partition, _RECEIPT_DDL)
    )


def _response_from_receipt(receipt: dict) -> Response:
    return Response(receipt["status_code"], receipt["response_body"])


def _try_post(endpoint: Endpoint, request_id: int, body: bytes, timeout: float) -> dict:
    receipt = {"request_id": request_id, "sent_at": datetime.now(UTC)}
    try:
        reply = endpoint.post(request_id, body, timeout)
    except (OSError, HTTPException) as error:
        return receipt | {"error": repr(error)}
    return receipt | {"status_code": reply.status_code, "response_body": reply.body}


# This module travels with the tasks that run it, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
