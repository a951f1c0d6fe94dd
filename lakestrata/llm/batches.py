"""Row-wise text functions over Arrow batches, keeping every column of the input."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts are handed to Python in batches of at most this many bytes, a single longer text aside.
CHUNK_BYTES = 1_000_000


def annotate(df: DataFrame, text: str, make: Callable[[], Callable[[list], dict]],
             schema: str) -> DataFrame:
    """Return ``row`` (all input columns as one struct) and ``out`` (the fields of ``schema``).

    ``make`` is called once per task and returns a function from a list of texts (bytes, or
    None for null) to one list or array per field. Input columns stay inside ``row``, so
    their names can't clash with the results.
    """
    packed = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))
    place = df.columns.index(text)
    out_type = T.StructType.fromDDL(schema)
    result = T.StructType([packed.schema["row"], T.StructField("out", out_type)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        fn = make()
        fields = list(to_arrow_schema(out_type))
        for batch in batches:
            rows = batch.column("row")
            texts = rows.field(place).cast(pa.binary())
            for part in pieces(pa.RecordBatch.from_arrays([rows, texts], names=["row", "text"])):
                values = fn(part.column("text").to_pylist())
                out = pa.StructArray.from_arrays(
                    [pa.array(values[f.name], type=f.type) for f in fields], fields=fields)
                yield pa.RecordBatch.from_arrays([part.column("row"), out], names=["row", "out"])

    return packed.mapInArrow(run, result)


def pieces(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about CHUNK_BYTES of text each."""
    import pyarrow.compute as pc

    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
    start = total = 0
    for i, n in enumerate(sizes):
        if total and total + n > CHUNK_BYTES:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += n
    if start < len(sizes):
        yield batch.slice(start)
