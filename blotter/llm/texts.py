"""Apply a plain Python function to every whole text of a column, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: Values turned into Python objects at once; bounds what a task holds besides its input batch.
SLICE_ROWS = 500


def slices(values: pa.Array) -> Iterator[list]:
    """The values of an Arrow array as short lists, so that few of them are Python objects at a time."""
    for start in range(0, len(values), SLICE_ROWS):
        yield values.slice(start, SLICE_ROWS).to_pylist()


def per_value(text: Column, result: str, prepare: Callable[[], Callable[[object], tuple]]) -> Column:
    """A struct column with the fields of ``result``, one value per row of ``text``.

    ``prepare`` runs once per task and returns the function of one value, so
    models and caches are built once and their memory is bounded by the task.
    Each row is computed once: as the column counts as nondeterministic, Spark
    does not repeat it below a join or filter that uses it.
    """
    fields = StructType.fromDDL(result)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one, kind = prepare(), to_arrow_type(fields)
        for batch in batches:
            for values in slices(batch):
                yield pa.array([dict(zip(fields.names, one(value))) for value in values], type=kind)

    return F.arrow_udf(apply, fields).asNondeterministic()(text)
