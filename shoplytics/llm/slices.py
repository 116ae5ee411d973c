"""Python functions over large rows that turn only a few rows at a time into Python objects."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

SLICE_ROWS = 1000


def map_slices(rows: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """Like ``rows.mapInPandas``, with frames of at most ``SLICE_ROWS`` rows whatever the session's batches are."""
    fields = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (batch.slice(at, SLICE_ROWS).to_pandas() for batch in batches for at in range(0, batch.num_rows, SLICE_ROWS))
        for out in function(slices):
            yield pa.RecordBatch.from_pandas(out, fields, preserve_index=False)

    return rows.mapInArrow(run, schema)
