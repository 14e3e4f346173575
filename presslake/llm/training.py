"""Fitting a small model to a bounded sample inside one task, so that the driver holds only the model."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame


def fit_in_task(rows: DataFrame, order: list[Column | str], fit: Callable[[pd.DataFrame], object]) -> object:
    """What ``fit`` makes of all ``rows``, sorted by ``order``; they must be few enough for one task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        if parts:
            yield pd.DataFrame({"model": [pickle.dumps(fit(pd.concat(parts, ignore_index=True)))]})

    found = rows.repartition(1).sortWithinPartitions(*order).mapInPandas(run, "model binary").first()
    return fit(pd.DataFrame(columns=rows.columns)) if found is None else pickle.loads(found[0])
