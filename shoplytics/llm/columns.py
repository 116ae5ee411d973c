"""New columns computed from texts in Python, with all other columns passed through unchanged."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from shoplytics.llm.slices import SLICE_ROWS


def with_columns(docs: DataFrame, compute: Callable[[list[str | None]], dict[str, list]], schema: str) -> DataFrame:
    """``docs`` with the columns that ``compute`` returns for a list of texts; they replace columns of the same names.

    Rows travel as Arrow batches, so long integers with nulls among them keep all their digits.
    At most ``SLICE_ROWS`` texts at a time are Python strings.
    """
    names = [field.split()[0] for field in schema.split(", ")]
    types = {"string": pa.string(), "double": pa.float64(), "int": pa.int32()}
    kinds = {field.split()[0]: types[field.split()[1]] for field in schema.split(", ")}
    kept = docs.drop(*names)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, SLICE_ROWS) for whole in batches for at in range(0, whole.num_rows, SLICE_ROWS)):
            found = compute(batch.column("text").to_pylist())
            for name in names:
                batch = batch.append_column(name, pa.array(found[name], kinds[name]))
            yield batch

    own = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept.schema)
    return kept.mapInArrow(add, f"{own}, {schema}")
