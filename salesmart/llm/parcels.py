"""Batch small integer records into binary payloads (parcels) to avoid per-row shuffle overhead.

Records are the columns of a 64-bit integer matrix with one row per field. Batching only pays off
when a payload holds many records, so no task splits its records across more than ``_FAN_OUT``
payloads. If there are more buckets than that, records are routed through multiple shuffle stages.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesmart.llm import corpus

_SHAPE_HEADER = struct.Struct("<BI")
_FAN_OUT = 512


def pack(records: np.ndarray) -> bytes:
    """Serialise records as compressed byte planes, omitting all-zero planes."""
    records = np.ascontiguousarray(np.atleast_2d(records), "<i8")
    plane_mask = (
        np.bitwise_or.reduce(records, axis=1, keepdims=True).view(np.uint8) != 0
    )
    planes = pa.compress(
        _byte_planes(records)[plane_mask].tobytes(), "zstd", asbytes=True
    )
    return b"".join(
        [_SHAPE_HEADER.pack(*records.shape), np.packbits(plane_mask).tobytes(), planes]
    )


def unpack(payload: bytes) -> np.ndarray:
    n_fields, n_records = _SHAPE_HEADER.unpack_from(payload)
    plane_mask = np.unpackbits(
        np.frombuffer(payload, np.uint8, n_fields, _SHAPE_HEADER.size)
    ).astype(bool)
    shape = int(plane_mask.sum()), n_records
    planes = pa.decompress(
        payload[_SHAPE_HEADER.size + n_fields :],
        shape[0] * n_records,
        "zstd",
        asbytes=True,
    )
    records = np.zeros((n_fields, n_records), "<i8")
    _byte_planes(records)[plane_mask.reshape(n_fields, 8)] = np.frombuffer(
        planes, np.uint8
    ).reshape(shape)
    return records


def unpack_all(payloads: Iterable[bytes]) -> np.ndarray:
    return np.hstack([unpack(payload) for payload in payloads])


def strides(n_buckets: int) -> list[int]:
    """Return the number of adjacent buckets routed together at each stage. The last is 1."""
    n_stages = max(math.ceil(math.log(n_buckets, _FAN_OUT)), 1)
    return [
        math.ceil(n_buckets ** (1 / n_stages)) ** stages_left
        for stages_left in reversed(range(n_stages))
    ]


class Exchange:
    """A multi-stage shuffle that co-locates records by ``hash_fn`` (default: the first field).

    ``combine_fn`` reduces a batch to (records to forward, finished results). It runs before every
    stage, so a task emits a hot key as a single record, and once more after the last stage.
    """

    SENT = "stop long, settled boolean, parcel binary"

    def __init__(
        self,
        n_buckets: int,
        combine_fn: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
        hash_fn: Callable[[np.ndarray], np.ndarray] = itemgetter(0),
    ):
        self._buckets = n_buckets
        self._strides = strides(n_buckets)
        self._settle, self._hashes = combine_fn, hash_fn

    def send(self, records: np.ndarray) -> Iterator[tuple]:
        """Combine and pack about one bucket's worth of records into ``SENT`` rows within a task."""
        return self._pass_on(self._strides[0], *self._settle(records))

    def deliver(
        self,
        shuffle_df: DataFrame,
        output_fn: Callable[..., Iterable[tuple]],
        schema: str,
    ) -> DataFrame:
        """Shuffle the rows and apply ``output_fn`` to each bucket's remaining records and results."""
        for stride in self._strides[1:]:
            forward_fn = partial(self._receive, partial(self._pass_on, stride))
            shuffle_df = corpus.map_groups(shuffle_df, "stop", forward_fn, self.SENT)
        return corpus.map_groups(
            shuffle_df, "stop", partial(self._receive, output_fn), schema
        )

    def _pass_on(
        self, stride: int, records: np.ndarray, results: np.ndarray
    ) -> Iterator[tuple]:
        """Partition records by shuffle key and yield ``SENT`` rows for the next stage.

        The buckets in a stride share ``stride`` keys, and each sender picks one using a salt.
        """
        salt = int(records[0].sum())
        shuffle_keys = (
            self._hashes(records) % self._buckets // stride * stride + salt % stride
        )
        order = np.argsort(
            shuffle_keys.astype(np.min_scalar_type(self._buckets + stride)),
            kind="stable",
        )
        for start, size in zip(*find_equal_runs(shuffle_keys[order])):
            yield shuffle_keys[order[start]], False, pack(
                records.take(order[start : start + size], 1)
            )
        if results.size:
            yield shuffle_keys[salt % len(shuffle_keys)], True, pack(results)

    def _receive(
        self, callback: Callable, shuffle_key: int, rows: list[tuple]
    ) -> Iterable[tuple]:
        received = unpack_all(payload for is_result, payload in rows if not is_result)
        records, results = self._settle(received)
        upstream_results = [unpack(payload) for is_result, payload in rows if is_result]
        return callback(records, np.hstack([results, *upstream_results]))


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of runs of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def _byte_planes(records: np.ndarray) -> np.ndarray:
    return records.view(np.uint8).reshape(*records.shape, 8).transpose(0, 2, 1)
