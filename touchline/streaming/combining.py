"""Map-side deduplication for streaming DataFrames.

Stateful operators other than aggregations have no map-side combine, so a hot key would overload a
single task. To limit this skew, each Arrow record batch is deduplicated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_within_batch(
    stream: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Keep one row per key in each Arrow record batch, choosing the highest `version_col`."""
    columns = list({*keys, version_col})

    def keep_latest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_pdf = batch.select(columns).to_pandas().sort_values(version_col)
            yield batch.take(
                sorted_pdf.drop_duplicates(keys, keep="last").index.to_numpy()
            )

    return stream.mapInArrow(keep_latest, stream.schema)
