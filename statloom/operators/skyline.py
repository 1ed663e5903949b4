"""Rows that no other row beats in every column."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups that the rows of one key are merged in, so that a common key is not left to one task.
MERGED_IN = 16


def unbeaten(values: np.ndarray) -> np.ndarray:
    """Places of the rows that no other row equals or exceeds in every column; of equal rows one stays."""
    scale = np.ptp(values, axis=0) if len(values) else np.ones(values.shape[1])
    order = np.argsort(-(values / np.where(scale > 0, scale, 1)).sum(axis=1), kind="stable")
    kept = []
    while len(order):
        kept.append(order[0])
        order = order[~(values[order] <= values[order[0]]).all(axis=1)]
    return np.array(kept, dtype=np.int64)


def skyline(rows: DataFrame, keys: Sequence[str], highest: Sequence[str], lowest: Sequence[str] = ()) -> DataFrame:
    """Reduce ``rows`` to few that still reach whatever any row reaches in all columns at once, per ``keys``.

    ``highest`` columns count as better when larger, ``lowest`` ones when smaller; they are numbers without nulls.  Partitions
    reduce their rows first, and what is left is merged in a few groups for each key.  Rows of different groups
    are not compared, so some that are beaten can stay.
    """
    columns = [*keys, *highest, *lowest]
    sign = np.array([1.0] * len(highest) + [-1.0] * len(lowest))

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            both = batch if held is None else pd.concat([held, batch], ignore_index=True)
            values = both[[*highest, *lowest]].to_numpy(dtype=float) * sign
            places = both.groupby(list(keys), dropna=False, sort=False).indices.values() if keys else [np.arange(len(both))]
            held = both.iloc[np.concatenate([p[unbeaten(values[p])] for p in places])] if len(both) else both
        if held is not None:
            yield held

    narrow = rows.select(*columns)
    local = narrow.mapInPandas(reduce, narrow.schema).withColumn("_group", F.spark_partition_id() % MERGED_IN)
    return local.repartition(*keys, "_group").drop("_group").mapInPandas(reduce, narrow.schema)
