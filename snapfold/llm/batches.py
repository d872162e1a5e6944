"""Run numpy code over Arrow batches while Spark keeps the rows.

``annotate`` hands a function the columns it asks for and puts what it returns
beside the row's own columns.  The text of a batch is taken in slices, so a
task holds a few megabytes of derived arrays whatever the number of rows in a
batch; a single text is never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, types as T

SLICE_BYTES = 1 << 20


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one where ``df`` has such a column (letter case ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; NULL reads as empty."""
    return [b or b"" for b in column.cast(pa.binary() if pa.types.is_string(column.type) else column.type).to_pylist()]


def slices(batch: pa.RecordBatch, text: int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows that hold about ``most`` bytes in column ``text``."""
    start = held = 0
    for i, n in enumerate(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()):
        if held and held + n > most:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n
    if start < batch.num_rows:
        yield batch.slice(start)


def annotate(
    df: DataFrame,
    text: str,
    name: str,
    fields: T.StructType,
    compute: Callable[[pa.Array], list[pa.Array]],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """``df`` with one more column ``name``: a struct of ``fields``, computed from column ``text``.

    ``compute`` gets the texts of some rows and returns an array for each field.
    """
    at = df.columns.index(text)
    names = fields.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at, slice_bytes):
                found = pa.StructArray.from_arrays(compute(part.column(at)), names)
                yield pa.RecordBatch.from_arrays([*part.columns, found], [*part.schema.names, name])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(name, fields)]))
