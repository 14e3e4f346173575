"""Shared helpers for tests: where the stored tables are and how to read them as Python rows."""

import os

import pandas as pd

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    """Folder of one stored data set: sf0.001, sf0.01, sf0.1 or odd (nulls, copies, repeated keys)."""
    return os.path.join(DATA_ROOT, name)


def raw_rows(name: str) -> list[dict]:
    df = pd.read_parquet(os.path.join(tables(name), "raw_articles.parquet"))
    df = df.astype(object).where(df.notna(), None)
    return df.to_dict("records")


def table_rows(name: str, table: str) -> list[dict]:
    df = pd.read_parquet(os.path.join(tables(name), f"{table}.parquet"))
    df = df.astype(object).where(df.notna(), None)
    return df.to_dict("records")


def as_dicts(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]
