"""Words, word hashes and bounded Arrow batches, shared by the text operators.

A word is a run of characters other than space and the control characters 9 to 13,
which is exactly how ``bytes.split`` cuts UTF-8 text.
"""

from __future__ import annotations

import gc
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from allelix.session import fresh_dir

#: Rows turned into Python objects at a time; the Arrow batch itself is bounded by Spark.
ROWS = 128
#: Bytes of results gathered before they go back to Spark.
OUT_BYTES = 4 << 20
#: Remembered words of one Python worker; beyond it the memory starts anew.
REMEMBERED = 400_000
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def records(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """The named columns row by row, a few rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            yield from zip(*(part.column(part.schema.get_field_index(c)).to_pylist() for c in columns))


def gathered(rows: Iterable[tuple[int, tuple]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``OUT_BYTES`` from (bytes, row) pairs."""
    kept, size = [], 0
    for weight, row in rows:
        kept.append(row)
        size += weight + 64
        if size >= OUT_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*kept), schema)], schema=schema)
            kept, size = [], 0
    if kept:
        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*kept), schema)], schema=schema)


class Remembered(dict):
    """A function of one key that remembers a bounded number of results."""

    def __init__(self, function, limit: int = REMEMBERED):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.function(key)
        return value


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


STEP = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: A value for each byte; words add up their bytes' values times a power of STEP for the place.
BYTES = mix(np.arange(1, 257, dtype=np.uint64))
GAP = np.isin(np.arange(256), [32, *range(9, 14)])
BLOCK = 1 << 20
POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of STEP and of its inverse."""
    if n > len(POWERS[0]):
        for k, base in enumerate((STEP, BACK)):
            x = np.full(n + n // 4, base)
            x[0] = 1
            POWERS[k] = np.cumprod(x)
    return POWERS[0][:n], POWERS[1][:n]


def _blocks(data: bytes):
    """(offset, piece) of ``data``, cut before a gap between words wherever it is long."""
    at = 0
    while at < len(data):
        end = at + BLOCK
        while end < len(data) and not GAP[data[end]]:
            end += 1
        yield at, data[at:end]
        at = end


def word_hashes(texts: list[bytes]) -> list[np.ndarray]:
    """For each text, a 64-bit hash of each of its words."""
    places, values = [], []
    for offset, piece in _blocks(b"\n".join(texts)):
        codes = np.frombuffer(piece, np.uint8)
        inside = np.concatenate([[False], ~GAP[codes], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        start, end = edges[::2], edges[1::2]
        power, back = powers(len(codes) + 1)
        sums = np.append(np.uint64(0), np.cumsum(BYTES[codes] * power[:-1]))
        values.append(mix((sums[end] - sums[start]) * back[start]))
        places.append(start + offset)
    if not values:
        return [np.empty(0, np.uint64) for _ in texts]
    borders = np.cumsum([len(t) + 1 for t in texts])[:-1]
    return np.split(np.concatenate(values), np.searchsorted(np.concatenate(places), borders))


def packs(batches: Iterable[pa.RecordBatch], *columns: str, size: int = 1 << 18) -> Iterator[list[tuple]]:
    """Rows in lists whose second column (a text; null counts as empty) has about ``size`` bytes, as UTF-8."""
    pack, held = [], 0
    for one, text, *rest in records(batches, *columns):
        data = (text or "").encode()
        pack.append((one, data, *rest))
        held += len(data) + 16
        if held >= size:
            yield pack
            pack, held = [], 0
    if pack:
        yield pack


def windows(values: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` neighbouring values, in order."""
    n = len(values) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * STEP + values[k:k + n]
    return mix(out)


def stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back, so that later steps start from files."""
    return Scratch(spark, purpose).keep("table", df)


def forget_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps that nothing refers to any more."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


class Scratch:
    """Tables that one job writes below the shared checkpoint folder and drops when it is done with them."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.folder = spark, fresh_dir(spark, purpose)

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables written by ``keep``, and the shuffle files of finished steps."""
        context = self.spark.sparkContext
        for name in names:
            path = context._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
        forget_shuffles(self.spark)
