"""Streaming jobs over a folder of tables; each drains its stream and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadledger.plans.ingest import Lake
from roadledger.session import configure, run_folder
from roadledger.sources.tables import Tables
from roadledger.streaming.current_state import maintain_current_state
from roadledger.streaming.landed import load_landed_stream
from roadledger.streaming.pages import ingest_page_stream
from roadledger.streaming.source_history import maintain_source_history


def stream_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current state kept up to date from the observation log read as a stream."""
    configure(spark)
    return maintain_current_state(spark, folder, Tables(spark, folder).state,
                                  run_folder(spark, "stream_current_state"))


def stream_landed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files loaded from the landed-lines table read as a stream."""
    configure(spark)
    return load_landed_stream(spark, folder, run_folder(spark, "stream_landed_load"))


def stream_page_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Current state after ingesting the API pages read as a stream."""
    configure(spark)
    lake = Lake.seeded(spark, folder, run_folder(spark, "stream_page_ingest"))
    return ingest_page_stream(spark, folder, Tables(spark, folder).requests, lake)


def stream_source_history(spark: SparkSession, folder: str) -> DataFrame:
    """The type-2 history with every version that the source published, also those that no pull saw."""
    return maintain_source_history(configure(spark), folder, run_folder(spark, "stream_source_history")).read()
