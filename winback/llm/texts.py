"""Row-wise work on document texts inside Arrow batches, shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from winback.sources.storage import join_path, shared_root

#: six ASCII white-space characters; ``bytes.split()`` splits on exactly these
SPACES = b" \t\n\r\x0b\x0c"
#: bytes of text that one call works on
PORTION = 4 << 20


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.parquet(join_path(folder, "documents.parquet"))


def id_and_text(docs: DataFrame, carry: dict[str, Column] | None = None) -> DataFrame:
    """Only what text operators read: ``doc_id``, ``text`` (a null one becomes empty) and ``carry``, by name."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
        *(column.alias(name) for name, column in (carry or {}).items()),
    )


def portions(sizes: list[int], most: int) -> Iterator[slice]:
    """Cut a sequence into runs of about ``most`` bytes; an item larger than that stands alone."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > most:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def map_texts(
    docs: DataFrame,
    make: Callable[[], Callable[[list[bytes]], list[tuple]]],
    schema: str,
    carry: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per document: ``doc_id``, the columns of ``carry`` and what a function makes of its UTF-8 text.

    ``make`` is called once per task and returns the function, so it can prepare tables; the
    function gets a few megabytes of texts at a time.  ``schema`` names what it returns for each.
    """
    kinds = {
        "long": pa.int64(), "string": pa.string(), "double": pa.float64(), "array<double>": pa.list_(pa.float64()),
        "binary": pa.binary(),
    }
    names, types = zip(*((name, kinds[kind]) for name, kind in map(str.split, schema.split(","))), strict=True)
    given = id_and_text(docs, carry)
    same = [field for field in given.schema if field.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            for part in portions(pc.binary_length(texts).to_pylist(), PORTION):
                rows = function(texts[part].to_pylist())
                kept = [batch.column(i)[part] for i in (0, *range(2, batch.num_columns))]
                made = map(pa.array, zip(*rows, strict=True), types)
                yield pa.RecordBatch.from_arrays([*kept, *made], names=[*kept_names, *names])

    kept_names = [field.name for field in same]
    return given.mapInArrow(run, StructType([*same, *StructType.fromDDL(schema)]))


def kept_apart(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` in the session's shared folder: computed once, safe from lost executors."""
    shared_root(df.sparkSession)
    return df.checkpoint()
