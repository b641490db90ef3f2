"""The streaming jobs.  Each ``start_*`` function returns the running
``StreamingQuery``; ``trigger`` is passed to ``writeStream.trigger`` (for a
catch-up run use ``{"availableNow": True}``)."""

from __future__ import annotations

import io
from collections.abc import Iterator
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tickloom.functions.columns import nan_to_null
from tickloom.operators.recurrences import compute_recurrences
from tickloom.operators.resample import resample_ohlcv
from tickloom.sources.feed import DAILY_VALUES, MINUTE_VALUES
from tickloom.sources.schemas import BAR_FEED, MODEL_SCORES
from tickloom.streaming.sources import table_stream
from tickloom.streaming.store import current_rows, write_batch

STREAM_RECURRENCES = ("ema_20", "macd", "macd_signal", "rsi_14", "atr")
BAR_STATE_COLUMNS = ("ts", "arrival", "row_id", "open", "high", "low", "close", "volume")
SCORE_STATE_COLUMNS = ("ts", "score_id", "probability")


def _start(df: DataFrame, batch_fn, checkpoint: str, trigger: dict[str, Any], name: str,
           output_mode: str = "append") -> StreamingQuery:
    return (
        df.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_fn)
        .trigger(**trigger)
        .start()
    )


# -- keyed upsert of daily bars ----------------------------------------------

def start_daily_bars_upsert(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                            pattern: str = "bar_feed*.parquet", trigger: dict[str, Any] | None = None,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge streamed ``1d`` rows into the daily bar table keyed by (symbol,
    ts), keeping the first-arriving version (earliest arrival, then smallest
    row id) whatever the batch boundaries; late rows are never dropped."""
    feed = table_stream(spark, source_dir, BAR_FEED, pattern, max_files_per_trigger)
    rows = feed.where(F.col("bar_interval") == "1d").select(
        "symbol", "ts", "arrival", "row_id", *[nan_to_null(c).alias(c) for c in DAILY_VALUES]
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, target, batch_id)

    return _start(rows, merge, checkpoint, trigger or {"availableNow": True}, "daily_bars_upsert")


def read_daily_bars_target(spark: SparkSession, target: str) -> DataFrame:
    return current_rows(spark.read.parquet(target), ("symbol", "ts"), ("arrival", "row_id")).select("symbol", "ts", *DAILY_VALUES)


# -- hourly bars of the 24/7 pair ---------------------------------------------

def start_hot_pair_hourly(spark: SparkSession, source_dir: str, minute_store: str, target: str, checkpoint: str,
                          pattern: str = "bar_feed*.parquet", trigger: dict[str, Any] | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Streamed one-minute bars to hourly bars.  Each batch adds its
    minutes to a minute store (first delivery per minute), then rebuilds
    exactly the hours it touched from the stored minutes and adds them to
    the hourly table (the newest rebuild of an hour wins).  Rebuilding from
    stored minutes, never adding to running totals, is what keeps a
    restarted or repeated batch from counting anything twice."""
    feed = table_stream(spark, source_dir, BAR_FEED, pattern, max_files_per_trigger)
    rows = feed.where(F.col("bar_interval") == "1m").select(
        "symbol", "ts", "arrival", "row_id", *[nan_to_null(c).alias(c) for c in MINUTE_VALUES]
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        write_batch(batch, minute_store, batch_id)
        hour = F.date_trunc("hour", F.col("ts")).cast("timestamp_ntz")
        touched = batch.select("symbol", hour.alias("_hour")).distinct()
        # The bounds reach the scan as literals and skip files of other times.
        first, last = (F.lit(x).cast("timestamp_ntz") for x in touched.agg(
            F.min("_hour").cast("string"), (F.max("_hour") + F.expr("interval 1 hour")).cast("string")).first())
        stored = session.read.parquet(minute_store).where((F.col("ts") >= first) & (F.col("ts") < last)).withColumn("_hour", hour)
        minutes = current_rows(stored.join(touched, ["symbol", "_hour"], "left_semi"), ("symbol", "ts"), ("arrival", "row_id"))
        hours = resample_ohlcv(minutes, F.col("_hour"), count_rows_as="minutes", required=())
        write_batch(hours, target, batch_id)

    return _start(rows, merge, checkpoint, trigger or {"availableNow": True}, "hot_pair_hourly")


def read_hourly_target(spark: SparkSession, target: str) -> DataFrame:
    cols = ("symbol", "ts", "open", "high", "low", "close", "volume", "minutes")
    df = current_rows(spark.read.parquet(target), ("symbol", "ts"))
    return df.where(F.col("open").isNotNull() & F.col("high").isNotNull() & F.col("low").isNotNull()
                    & F.col("close").isNotNull()).select(*cols)


# -- keyed state: history per key, recomputed from the earliest change --------

def _to_bytes(pdf: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(pdf, preserve_index=False)
    sink = io.BytesIO()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue()


def _from_bytes(data: bytes | None, columns: tuple[str, ...]) -> pd.DataFrame:
    if not data:
        return pd.DataFrame({c: [] for c in columns})
    return pa.ipc.open_stream(io.BytesIO(data)).read_all().to_pandas()


STATE_SCHEMA = StructType([StructField("history", BinaryType())])

RECURRENCE_OUT = StructType(
    [StructField("symbol", StringType()), StructField("ts", TimestampNTZType()), StructField("present", BooleanType())]
    + [StructField(c, DoubleType()) for c in STREAM_RECURRENCES]
)


def _recurrence_update(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Keep the symbol's first deliveries in state; recompute the
    recurrences over its complete bars and emit every date from the earliest
    one the batch touched (``present`` is false where no complete bar is)."""
    (symbol,) = key
    new = pd.concat(list(batches), ignore_index=True)[list(BAR_STATE_COLUMNS)]
    old = _from_bytes(state.get[0] if state.exists else None, BAR_STATE_COLUMNS)
    hist = pd.concat([old, new], ignore_index=True) if len(old) else new
    hist = hist.sort_values(["ts", "arrival", "row_id"], kind="mergesort").drop_duplicates("ts", keep="first")
    state.update((_to_bytes(hist.reset_index(drop=True)),))
    since = new["ts"].min()
    complete = hist.dropna(subset=["open", "high", "low", "close", "volume"])
    rec = compute_recurrences(complete[["ts", "high", "low", "close"]].copy(), STREAM_RECURRENCES)
    rec = rec[rec["ts"] >= since]
    dates = hist.loc[hist["ts"] >= since, ["ts"]]
    out = dates.merge(rec[["ts", *STREAM_RECURRENCES]], on="ts", how="left")
    out["present"] = out["ts"].isin(rec["ts"])
    out.insert(0, "symbol", symbol)
    yield out[RECURRENCE_OUT.fieldNames()]


def start_recurrence_indicators(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                                pattern: str = "bar_feed*.parquet", trigger: dict[str, Any] | None = None,
                                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """EMA, MACD, Wilder RSI and ATR per symbol kept current as daily bars
    stream in, late bars included.  State per symbol is its bar history
    (one row per date, so bounded by the calendar); a batch recomputes each
    touched symbol from its history and rewrites the values from the
    earliest date it touched, which is where a late bar changes them."""
    feed = table_stream(spark, source_dir, BAR_FEED, pattern, max_files_per_trigger)
    rows = feed.where(F.col("bar_interval") == "1d").select(
        "symbol", "ts", "arrival", "row_id", *[nan_to_null(c).alias(c) for c in MINUTE_VALUES]
    )
    updates = rows.groupBy("symbol").applyInPandasWithState(
        _recurrence_update, RECURRENCE_OUT, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, target, batch_id)

    return _start(updates, merge, checkpoint, trigger or {"availableNow": True}, "recurrence_indicators", "update")


def read_recurrence_target(spark: SparkSession, target: str) -> DataFrame:
    return current_rows(spark.read.parquet(target), ("symbol", "ts")).where(F.col("present")).select("symbol", "ts", *STREAM_RECURRENCES)


SIGNAL_OUT = StructType(
    [
        StructField("model_name", StringType()),
        StructField("symbol", StringType()),
        StructField("ts", TimestampNTZType()),
        StructField("probability", DoubleType()),
        StructField("signal", IntegerType()),
    ]
)


def hysteresis_path(probabilities, entry: float, exit_: float) -> list[int]:
    """Start flat; 1 when p >= entry, 0 when p < exit, else hold."""
    out, s = [], 0
    for p in probabilities:
        if p >= entry:
            s = 1
        elif p < exit_:
            s = 0
        out.append(s)
    return out


def _signal_updater(entry: float, exit_: float):
    def update(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        model_name, symbol = key
        new = pd.concat(list(batches), ignore_index=True)[list(SCORE_STATE_COLUMNS)]
        old = _from_bytes(state.get[0] if state.exists else None, SCORE_STATE_COLUMNS)
        hist = pd.concat([old, new], ignore_index=True) if len(old) else new
        hist = hist.sort_values(["ts", "score_id"], kind="mergesort").drop_duplicates("ts", keep="first")
        hist = hist.reset_index(drop=True)
        state.update((_to_bytes(hist),))
        since = new["ts"].min()
        hist["signal"] = hysteresis_path(hist["probability"].tolist(), entry, exit_)
        out = hist[hist["ts"] >= since].copy()
        out.insert(0, "symbol", symbol)
        out.insert(0, "model_name", model_name)
        yield out[SIGNAL_OUT.fieldNames()]

    return update


def start_signal_state(spark: SparkSession, source_dir: str, target: str, checkpoint: str, entry: float = 0.6,
                       exit_: float = 0.4, pattern: str = "model_scores*.parquet",
                       trigger: dict[str, Any] | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Hysteresis position per model and symbol as scores stream in, in ts
    order whatever the arrival order: a late score re-derives the signals
    from its date on."""
    if exit_ > entry:
        raise ValueError("exit threshold must not exceed the entry threshold")
    scores = table_stream(spark, source_dir, MODEL_SCORES, pattern, max_files_per_trigger)
    updates = scores.select("model_name", "symbol", *SCORE_STATE_COLUMNS).groupBy("model_name", "symbol").applyInPandasWithState(
        _signal_updater(entry, exit_), SIGNAL_OUT, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, target, batch_id)

    return _start(updates, merge, checkpoint, trigger or {"availableNow": True}, "signal_state", "update")


def read_signal_target(spark: SparkSession, target: str) -> DataFrame:
    return current_rows(spark.read.parquet(target), ("model_name", "symbol", "ts")).select(*SIGNAL_OUT.fieldNames())


__all__ = [
    "read_daily_bars_target", "read_hourly_target", "read_recurrence_target",
    "read_signal_target", "start_daily_bars_upsert", "start_hot_pair_hourly", "start_recurrence_indicators",
    "start_signal_state",
]
