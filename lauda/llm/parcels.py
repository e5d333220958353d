"""Shuffle numeric columns as compressed messages, one per sender and destination.

Shuffling a Spark row costs about 30 bytes and a microsecond, which is too expensive to do for
every token in a corpus. In a message, a sorted or repetitive column takes 1-2 bytes per value.
"""

from __future__ import annotations

import io
import json
from collections.abc import Callable, Iterable
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lauda.llm import arrays

MESSAGE_SCHEMA = "kind string, to long, sender long, body binary, amount long"

_ARROW_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "to": pa.int64(),
        "sender": pa.int64(),
        "body": pa.binary(),
        "amount": pa.int64(),
    }
)
_CODEC = "zstd"


class Mailbox:
    """Incoming and outgoing messages for a single destination."""

    def __init__(self, address: int, received: pa.Table | None = None):
        self.address = address
        self._received = received
        self._outgoing: list[dict] = []

    def bodies(self, kind: str) -> tuple[np.ndarray, list[bytes]]:
        """Return the senders and raw payloads of all messages of a kind, sorted by sender."""
        messages = self._received.filter(
            pc.equal(self._received["kind"], kind)
        ).sort_by("sender")
        return messages["sender"].to_numpy(), messages["body"].to_pylist()

    def read(self, kind: str) -> SimpleNamespace | None:
        """Concatenate the columns of all messages of a kind in ``sender`` order, or return None if none exist."""
        senders, bodies = self.bodies(kind)
        if not bodies:
            return None
        messages = list(map(_deserialize_columns, bodies))
        columns = {
            name: [message[name] for message in messages] for name in messages[0]
        }
        row_counts = np.array([len(values) for values in next(iter(columns.values()))])
        concatenated = {
            name: np.concatenate(chunks) for name, chunks in columns.items()
        }
        return SimpleNamespace(
            sender=senders[arrays.get_group_indices(row_counts)], **concatenated
        )

    def send(self, kind: str, to: np.ndarray, **columns: np.ndarray) -> None:
        """Send one message per destination, preserving row order. Rows must be sorted by ``to``."""
        for start, end in pairwise(
            np.flatnonzero(np.diff(to, prepend=-1, append=-1)).tolist()
        ):
            chunk = {name: values[start:end] for name, values in columns.items()}
            self._post(kind, int(to[start]), body=_serialize_columns(chunk))

    def keep(self, kind: str, **columns: np.ndarray) -> None:
        """Send columns to this mailbox's own address for use in a later step."""
        self.keep_bytes(kind, _serialize_columns(columns))

    def keep_bytes(self, kind: str, body: bytes) -> None:
        self._post(kind, self.address, body=body)

    def report(self, **counters: int) -> None:
        """Emit counter values for this step, to be summed by ``collect_counters``."""
        for kind, amount in counters.items():
            self._post(kind, self.address, amount=int(amount))

    def outgoing(self) -> pa.Table:
        return pa.Table.from_pylist(self._outgoing, _ARROW_SCHEMA)

    def _post(self, kind: str, to: int, **fields) -> None:
        self._outgoing.append(
            {"kind": kind, "to": to, "sender": self.address, **fields}
        )


def filter_by_kind(messages: DataFrame, *kinds: str) -> DataFrame:
    return messages.filter(F.col("kind").isin(*kinds))


def dispatch_messages(
    messages: DataFrame, handler: Callable[[Mailbox], None]
) -> DataFrame:
    """Group messages by destination, run the handler on each group and return the outgoing messages."""

    def process_group(received: pa.Table) -> pa.Table:
        mailbox = Mailbox(received["to"][0].as_py(), received)
        handler(mailbox)
        return mailbox.outgoing()

    return messages.groupBy("to").applyInArrow(process_group, MESSAGE_SCHEMA)


def collect_counters(messages: DataFrame) -> dict[str, int]:
    """Sum the reported counters by name and collect them to the driver."""
    return dict(
        messages.dropna(subset="amount").groupBy("kind").sum("amount").collect()
    )


def _serialize_columns(columns: dict[str, np.ndarray]) -> bytes:
    """Serialize columns as a JSON header line describing their buffers, followed by the buffers."""
    buffers = {
        name: list(map(_compress, _parts(values))) for name, values in columns.items()
    }
    header = {
        name: [(*metadata, len(body)) for *metadata, body in buffers[name]]
        for name in buffers
    }
    bodies = (body for name in buffers for *_, body in buffers[name])
    return b"".join([json.dumps(header).encode(), b"\n", *bodies])


def _deserialize_columns(parcel: bytes) -> dict[str, np.ndarray]:
    stream = io.BytesIO(parcel)
    return {
        name: _decode_column(
            *[(*metadata, stream.read(size)) for *metadata, size in buffer_specs]
        )
        for name, buffer_specs in json.loads(stream.readline()).items()
    }


def _parts(values: np.ndarray) -> Iterable[np.ndarray]:
    """Split a column into buffers, dictionary-encoding uint64 hashes because they do not compress."""
    if values.dtype != np.uint64:
        return (values,)
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _decode_column(*buffers: tuple) -> np.ndarray:
    values, *indices = (_decompress(*buffer) for buffer in buffers)
    return values[indices[0]] if indices else values


def _compress(values: np.ndarray) -> tuple[str, int, bool, bytes]:
    """Byte-shuffle and compress an array, delta-encoding it first if it holds mostly ascending integers."""
    num_decreases = np.count_nonzero(values[1:] < values[:-1])
    delta_encoded = values.dtype.kind in "iu" and bool(16 * num_decreases < len(values))
    if delta_encoded:
        values = np.diff(values, prepend=values.dtype.type(0))
    byte_planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    )
    body = pa.compress(byte_planes.tobytes(), _CODEC, asbytes=True)
    return values.dtype.str, len(values), delta_encoded, body


def _decompress(dtype: str, count: int, delta_encoded: bool, body: bytes) -> np.ndarray:
    itemsize = np.dtype(dtype).itemsize
    byte_planes = np.frombuffer(pa.decompress(body, count * itemsize, _CODEC), np.uint8)
    values = (
        np.ascontiguousarray(byte_planes.reshape(itemsize, count).T).view(dtype).ravel()
    )
    return np.cumsum(values, dtype=dtype) if delta_encoded else values
