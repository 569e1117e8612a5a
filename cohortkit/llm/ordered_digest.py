"""SHA-256 of the texts of each group, joined in order, without holding a group in memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordered_digest(rows: DataFrame, key: list[str], order: list[str | Column], text: str, separator: str) -> DataFrame:
    """``key`` columns and ``sha256``, the lower-case hexadecimal digest of the group's joined texts.

    Each group is sorted in one task and runs through the hash row by row, since SHA-256 can't be put
    together from parts. Null texts count as empty; groups without rows have no result.
    """
    fields = [rows.schema[name] for name in key]
    joint = separator.encode()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            names = zip(*(batch.column(i).to_pylist() for i in range(len(key))))
            for name, value in zip(names, batch.column(len(key))):
                if name != current:
                    if state:
                        done.append((*current, state.hexdigest()))
                    current, state = name, hashlib.sha256()
                else:
                    state.update(joint)
                state.update(value.as_buffer() or b"")
            yield _batch(done, batch.schema, len(key))
            last = batch.schema
        if state:
            yield _batch([(*current, state.hexdigest())], last, len(key))

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in fields) + ", sha256 string"
    placed = rows.repartition(*key).sortWithinPartitions(*key, *order)
    return placed.select(*key, F.coalesce(text, F.lit("")).alias("value")).mapInArrow(digests, schema)


def _batch(rows: list[tuple], schema: pa.Schema, n_keys: int) -> pa.RecordBatch:
    fields = [*(schema.field(i) for i in range(n_keys)), pa.field("sha256", pa.string())]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=pa.schema(fields))
