"""Split queries into batches small enough to broadcast, to avoid shuffling the corpus."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.sources.scratch import materialize, release

# Target number of hash buckets (slots) per batch. Buckets are packed into batches by size.
SLOTS_PER_BATCH = 64


def query_batches(
    queries: DataFrame, row_bytes: Column, batch_bytes: int
) -> Iterator[pa.Table]:
    """Yield the distinct rows of ``queries`` in batches. ``row_bytes`` gives each row's size.

    Batch sizes are computed before collecting to the driver. A batch exceeds ``batch_bytes`` only
    if a single hash bucket does, which requires a single query of about that size.
    """
    distinct_queries = materialize(queries.distinct())
    total_bytes = distinct_queries.agg(F.sum(row_bytes)).first()[0] or 0
    n_buckets = max(math.ceil(SLOTS_PER_BATCH * total_bytes / batch_bytes), 1)
    bucket = F.pmod(F.xxhash64(*distinct_queries.columns), F.lit(n_buckets))
    batches, remaining_bytes = [], -1
    for bucket_id, n_bytes in sorted(
        distinct_queries.groupBy(bucket).agg(F.sum(row_bytes)).collect()
    ):
        if n_bytes > remaining_bytes:
            batches.append([])
            remaining_bytes = batch_bytes
        batches[-1].append(bucket_id)
        remaining_bytes -= n_bytes
    for bucket_ids in batches:
        yield distinct_queries.filter(
            bucket.between(bucket_ids[0], bucket_ids[-1])
        ).toArrow()
    release(distinct_queries)
