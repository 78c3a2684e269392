"""Raw (bronze) layer loads: incremental extracts stamped with the run time, kept as received."""

from __future__ import annotations

import datetime as _dt
from typing import Any

from pyspark.sql import DataFrame

from lakeshop.sources.readers import next_mark, since_mark, stamp_ingestion


def ingest_since(source: DataFrame, column: str, mark: Any | None, run_time: _dt.datetime | None = None) -> DataFrame:
    """Rows at or past the high-water mark on `column`, every column unchanged, plus ingestion_timestamp.

    Rows exactly at the mark are read again on purpose; the merge into the
    conformed layer drops the overlap.
    """
    return stamp_ingestion(since_mark(source, column, mark, inclusive=True), run_time)


def ingest_after_sequence(source: DataFrame, seq_col: str, last_seq: int | None, run_time: _dt.datetime | None = None) -> DataFrame:
    """Rows with a sequence number past the last loaded one; a resumed run adds nothing twice."""
    return stamp_ingestion(since_mark(source, seq_col, last_seq, inclusive=False), run_time)


def ingest_all(source: DataFrame, run_time: _dt.datetime | None = None) -> DataFrame:
    """Every row, as received, stamped with the run time (for sources without a change column)."""
    return stamp_ingestion(source, run_time)


def new_mark(loaded: DataFrame, column: str, mark: Any | None) -> Any | None:
    """The mark to record after a load: the greatest value read, or the old mark."""
    return next_mark(loaded, column, mark)
