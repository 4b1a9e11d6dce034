"""Shared pieces of the streaming jobs: file sources and how streams are run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cairn.sources.tables import SCHEMAS

# Reports may arrive up to this long after they were taken.
LATENESS_SECONDS = 12 * 3600
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def read_stream(spark: SparkSession, source_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """A file stream of one input table's Parquet drops, with its declared schema."""
    r = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(source_dir)


def run(query_builder, trigger_available_now: bool = True, keeps_state: bool = False) -> StreamingQuery:
    """Start a stream and wait for its end; one that `keeps_state` per key needs the store that can hold several values for each."""
    w = query_builder.trigger(availableNow=True) if trigger_available_now else query_builder
    conf = SparkSession.getActiveSession().conf
    before = conf.get(_STATE_STORE, None)
    if keeps_state:
        conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        q = w.start()
    finally:
        if keeps_state:
            conf.unset(_STATE_STORE) if before is None else conf.set(_STATE_STORE, before)
    q.awaitTermination()
    return q
