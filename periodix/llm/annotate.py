"""Columns computed from whole texts in Python, batch by batch, without moving rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Takes the texts of a batch (None for null) and returns one list of values per new column.
Annotator = Callable[[list[str | None]], list[list]]


def annotate(docs: DataFrame, text_column: str, columns: str, start: Callable[[], Annotator]) -> DataFrame:
    """Add ``columns`` (a DDL string) to every row of ``docs``.

    ``start`` runs once per task and returns the function that handles its
    batches. An existing column with the name of a new one is replaced; all
    others are passed on.
    """
    new = StructType.fromDDL(columns)
    names = {f.name.lower() for f in new.fields}
    kept = docs.select("*", docs[text_column].alias("_text")).select(
        *[f"`{c}`" for c in docs.columns if c.lower() not in names], "_text"
    )
    schema = StructType(kept.schema.fields[:-1] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        handle = start()
        for batch in batches:
            made = handle(batch.column(batch.num_columns - 1).to_pylist())
            arrays = [pa.array(v, type=_arrow(f.dataType.simpleString())) for v, f in zip(made, new.fields)]
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + arrays, names=schema.names)

    return kept.mapInArrow(run, schema)


def _arrow(name: str) -> pa.DataType:
    simple = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(), "boolean": pa.bool_()}
    return pa.list_(_arrow(name[6:-1])) if name.startswith("array<") else simple[name]
