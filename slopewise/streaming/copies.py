"""Stream deduplication that handles arbitrarily late and repeated deliveries."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slopewise.operators.arrow import coalesce_batches


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming that rows with the same key are exact duplicates.

    Streaming ``dropDuplicates`` shuffles every duplicate to its key's partition. Deduplicating
    map-side first prevents a heavily duplicated row from skewing that partition.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )
