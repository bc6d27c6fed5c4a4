"""Running a Python function over a text column in small Arrow batches.

Every operator that needs Python goes through ``append_results``: the rows stay where they
are (no shuffle), the other columns are carried along untouched, and the results arrive as
one struct column whose name the caller picks, so they cannot clash with existing columns.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Text bytes handed to a function at once; bounds the memory of one call whatever the row count.
SLICE_BYTES = 4_000_000


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of ``column``, one row at least."""
    begin, size = 0, 0
    for i, value in enumerate(batch.column(column)):
        size += value.as_buffer().size if value.is_valid else 0
        if size >= limit:
            yield batch.slice(begin, i + 1 - begin)
            begin, size = i + 1, 0
    if begin < batch.num_rows:
        yield batch.slice(begin)


def overlap_test(spans: Iterable[tuple[int, int]]) -> Callable[[int, int], bool]:
    """A function that tells whether a range overlaps any of the ``spans``, in time that grows with the logarithm of their number."""
    ordered = sorted(spans)
    starts, reached = [s for s, _ in ordered], [0, *accumulate((e for _, e in ordered), max)]
    return lambda start, end: reached[bisect_left(starts, end)] > start


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or that name with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def append_results(df: DataFrame, text_col: str, into: str, result: T.StructType,
                   make: Callable[[], Callable[[list[str]], Sequence]],
                   keep: Sequence[str] | None = None) -> DataFrame:
    """Add the struct column ``into`` with one result per row, computed from the row's text.

    ``make`` is called once per task and returns the function that maps a list of texts to
    a list of results (dicts with the fields of ``result``). Null texts arrive as empty
    ones. ``keep`` names the columns to carry along (all by default).
    """
    kept = list(df.columns if keep is None else keep)
    rows = df.select(*[f"`{c}`" for c in dict.fromkeys([*kept, text_col])])
    schema = T.StructType([*(rows.schema[c] for c in kept), T.StructField(into, result)])
    arrow = to_arrow_type(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for part in slices(batch, text_col):
                texts = [t or "" for t in part.column(text_col).to_pylist()]
                found = pa.array(function(texts), type=arrow)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), found], [*kept, into])

    return rows.mapInArrow(run, schema)
