"""Run a function over the text column of a table in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: UTF-8 bytes of text that one call of a batch function gets, unless a single text is longer.
BATCH_BYTES = 1 << 19


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array and the offset where each begins; null is empty."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``BATCH_BYTES`` of text each."""
    _, offsets = text_buffers(batch.column(text))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + BATCH_BYTES, side="right")) - 1
        end = max(end, start + 1)
        yield batch.slice(start, end - start)
        start = end


def append_columns(
    docs: DataFrame,
    results: str,
    compute: Callable[[pa.Array], list],
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Append what ``compute`` returns for the texts: one array per field of the DDL ``results``.

    ``keep`` names the columns that the result carries on, by default all. A result column replaces
    a carried column of the same name. An empty table gives an empty table.
    """
    added = T.StructType.fromDDL(results)
    names = {f.name.lower() for f in added}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in names]
    if text in kept and docs.schema[text].dataType == T.StringType():
        own, source = text, docs.select(*kept)  # a carried text is sent to Python once
    else:
        own = "text" + "_" * max(map(len, docs.columns))  # longer than every carried name, so it equals none
        source = docs.select(*kept, docs[text].cast("string").alias(own))
    schema = T.StructType([docs.schema[c] for c in kept] + list(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, own):
                columns = [part.column(i) for i in range(len(kept))]
                made = [pa.array(x) for x in compute(part.column(own))]
                yield pa.RecordBatch.from_arrays(columns + made, names=kept + added.names)

    return source.mapInArrow(run, schema)


def even_slices(batch: pa.RecordBatch, items: pa.Array, most: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose numbers of ``items`` add up to about ``most``, or single rows."""
    ends = np.cumsum(pc.fill_null(items, 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(int(np.searchsorted(ends, before + most, side="right")), start + 1)
        yield batch.slice(start, end - start)
        start = end
