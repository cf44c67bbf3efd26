"""Transports: where delivered batches go.

A transport is a small picklable object. Each delivery task calls ``open`` once
and then ``send`` once per batch; a batch that raises is failed as a whole and
the task carries on with the next one.
"""

from __future__ import annotations

import json
import urllib.request
import uuid

from pyarrow import fs


class TransportError(RuntimeError):
    """A batch was refused."""


def wire_line(project: str, record: dict) -> str:
    """One JSON line: ``project, type, distinct_id, event, properties``."""
    event = json.dumps(record["event"]) if record.get("event") is not None else "null"
    rid = ',"record_id":' + json.dumps(record["record_id"]) if record.get("record_id") is not None else ""
    return (
        '{"project":' + json.dumps(project) + rid
        + ',"type":' + json.dumps(record["type"])
        + ',"distinct_id":' + json.dumps(record["distinct_id"])
        + ',"event":' + event
        + ',"properties":' + record["properties"] + "}"
    )


class FileConnection:
    def __init__(self, storage: fs.FileSystem, path: str, project: str, refuse):
        self._storage = storage
        self._path = path
        self._project = project
        self._refuse = refuse
        self._handle = None

    def send(self, batch: list[dict]) -> None:
        if self._refuse is not None and self._refuse(batch):
            raise TransportError("batch refused")
        if self._handle is None:
            self._handle = self._storage.open_output_stream(self._path)
        self._handle.write(("\n".join(wire_line(self._project, r) for r in batch) + "\n").encode())
        self._handle.flush()

    def close(self) -> None:
        if self._handle is not None:
            self._handle.close()
            self._handle = None


class FileTransport:
    """Writes accepted batches as JSON lines below ``folder`` (one file per task attempt).

    ``folder`` is an absolute path or a URI (``hdfs://``, ``s3://``, ``file://``) on storage
    that every executor sees. ``refuse`` (a picklable callable
    taking a batch) lets tests make the collector reject chosen batches.
    """

    def __init__(self, folder: str, refuse=None):
        self.folder = folder.rstrip("/")
        self.refuse = refuse

    def open(self, project: str, partition: int, attempt: int) -> FileConnection:
        storage, folder = fs.FileSystem.from_uri(self.folder)
        storage.create_dir(folder, recursive=True)
        name = f"part-{partition:05d}-{attempt}-{uuid.uuid4().hex[:8]}.jsonl"
        return FileConnection(storage, f"{folder}/{name}", project, self.refuse)


class HttpConnection:
    def __init__(self, url: str, project: str, timeout: float, headers: dict):
        self._url, self._project, self._timeout, self._headers = url, project, timeout, headers

    def send(self, batch: list[dict]) -> None:
        body = ("\n".join(wire_line(self._project, r) for r in batch)).encode("utf-8")
        req = urllib.request.Request(self._url, data=body, method="POST",
                                     headers={"Content-Type": "application/x-ndjson", **self._headers})
        with urllib.request.urlopen(req, timeout=self._timeout) as resp:
            if resp.status >= 300:
                raise TransportError(f"collector answered {resp.status}")

    def close(self) -> None:
        return None


class HttpTransport:
    """POSTs each batch as JSON lines to a collector URL; a non-2xx answer fails the batch."""

    def __init__(self, url: str, timeout: float = 30.0, headers: dict | None = None):
        self.url, self.timeout, self.headers = url, timeout, dict(headers or {})

    def open(self, project: str, partition: int, attempt: int) -> HttpConnection:
        return HttpConnection(self.url, project, self.timeout, self.headers)


class DryRunTransport:
    """Accepts every batch and sends nothing: a run with it only checks its records."""

    def open(self, project: str, partition: int, attempt: int) -> DryRunTransport:
        return self

    def send(self, batch: list[dict]) -> None:
        return None

    def close(self) -> None:
        return None


class RefuseIdsEndingWith:
    """Failure injection for delivery drills: refuse any batch holding a record
    whose ``distinct_id`` ends with ``suffix`` (use as ``FileTransport(refuse=...)``)."""

    def __init__(self, suffix: str):
        self.suffix = suffix

    def __call__(self, batch: list[dict]) -> bool:
        return any((r.get("distinct_id") or "").endswith(self.suffix) for r in batch)
