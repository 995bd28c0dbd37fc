"""Applying a function of one text to every document, in the tasks that read them."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from lotline.session import ship_package


def map_batches(
    docs: DataFrame, columns: list[str], schema: StructType, function: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]
) -> DataFrame:
    """Apply ``function`` to each Arrow batch of the given columns."""
    ship_package(docs.sparkSession, "lotline")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from function(batch)

    return docs.select(*columns).mapInArrow(run, schema)


def judge_texts(
    docs: DataFrame, id_column: str, text_column: str, results: str, judge: Callable[[str], tuple]
) -> DataFrame:
    """The identifier and what ``judge`` returns for each text; a null text is judged as empty.

    ``results`` names and types the values that ``judge`` returns, as in ``"n int, label string"``.
    """
    fields = StructType.fromDDL(results)
    schema = StructType([StructField("id", docs.schema[id_column].dataType), *fields])
    arrow = to_arrow_schema(schema)

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = [judge(text.as_py() or "") for text in batch.column(1)]
        columns = [pa.array(values, kind.type) for values, kind in zip(zip(*found), list(arrow)[1:])]
        if found:
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(arrow.field(0).type), *columns], schema=arrow)

    return map_batches(docs, [id_column, text_column], schema, run).withColumnRenamed("id", id_column)
