"""Moving packed arrays between tasks: many values in one row for each target.

Hashes of n-grams and the like number in the billions. A shuffle row for each
would cost several times its eight bytes, so a task packs what it has for one
target into one row: the owners (documents), how many values each has, and the
values themselves, as little-endian binary columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lakeshore.llm.text_blocks import runs
from lakeshore.session import run_dir

# Values gathered before a task packs them; larger packs make fewer and fuller rows.
PACK_VALUES = 4 << 20


def stored(frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written once to the cluster's shared folder and read back, so that lost executors cost nothing earlier."""
    path = run_dir(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def n_targets(spark: SparkSession) -> int:
    """Targets to deal values out to: they grow with the shuffle partitions the cluster is set to."""
    return 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def target_of(keys: np.ndarray, targets: int) -> np.ndarray:
    """The range of 64-bit keys that each key lies in, of ``targets`` equal ranges."""
    return (((keys >> np.uint64(32)) * np.uint64(targets)) >> np.uint64(32)).astype(np.uint32)


def schema(owners: dict[str, type], values: dict[str, type]) -> str:
    return ", ".join(["target int", *(f"{n} binary" for n in owners), "counts binary", *(f"{n} binary" for n in values)])


def _to_bytes(values: np.ndarray) -> bytes:
    """All lowest bytes first, then all second ones, and so on; strings of bytes stay as they are."""
    if values.dtype.kind == "V" or values.itemsize == 1:
        return values.tobytes()
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_bytes(rows: list[bytes], kind: np.dtype) -> np.ndarray:
    if kind.itemsize == 1:
        return np.frombuffer(b"".join(rows), dtype=kind)
    out = np.empty((sum(map(len, rows)) // kind.itemsize, kind.itemsize), dtype=np.uint8)
    done = 0
    for row in rows:
        n = len(row) // kind.itemsize
        out[done:done + n] = np.frombuffer(row, dtype=np.uint8).reshape(kind.itemsize, n).T
        done += n
    return out.view(kind).ravel()


def pack(target: np.ndarray, owner: np.ndarray, owners: dict[str, np.ndarray],
         values: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Rows for each target. ``owner`` is the index in the ``owners`` arrays of each value's owner, grouped by owner."""
    if not len(target):
        return
    order = np.argsort(target.astype(np.uint16) if target.max() < 1 << 16 else target, kind="stable")
    target, owner = target[order], owner[order]
    values = {n: v[order] for n, v in values.items()}
    rows: dict[str, list] = {n: [] for n in ["target", *owners, "counts", *values]}
    edges = runs(target)
    for a, b in zip(edges[:-1], edges[1:]):
        cut = runs(owner[a:b])
        heads = owner[a:b][cut[:-1]]
        rows["target"].append(int(target[a]))
        rows["counts"].append(_to_bytes(np.diff(cut).astype(np.int32)))
        for n, v in owners.items():
            rows[n].append(_to_bytes(v[heads]))
        for n, v in values.items():
            rows[n].append(_to_bytes(v[a:b]))
    yield pa.RecordBatch.from_arrays(
        [pa.array(v, type=pa.int32() if n == "target" else pa.binary()) for n, v in rows.items()], names=list(rows))


def unpack(table: pa.Table, types: dict[str, type]) -> dict[str, np.ndarray]:
    """The binary columns of a target's rows, each joined into one array."""
    return {n: _from_bytes(table.column(n).to_pylist(), np.dtype(t)) for n, t in types.items()}
