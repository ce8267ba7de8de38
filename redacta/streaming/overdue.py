"""An alarm for requests that get no final status in time, raised while their events stream in.

For each request id a small state keeps the days on which it was sent and
finished.  A timer on event time wakes the state once a deadline has passed
for good, so the alarms do not depend on how the events were split into
micro-batches, as long as none is later than the watermark allows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from redacta.config import DEFAULT_CONFIG, ErasureConfig
from redacta.sources.requests import valid_requests

DAY_MS = 86_400_000
OVERDUE_SCHEMA = "hash string, sent_on date, due_on date"


def settle(sent: set[int], finished: set[int], days: int, today: int) -> tuple[list[int], set[int], set[int]]:
    """Judge all deadlines before ``today``: the first days of overdue requests, and what is left to remember.

    A request sent again before its deadline is the same request; sent later, it is a new one.
    """
    overdue = []
    while sent and (first := min(sent)) + days < today:
        if not any(first <= day <= first + days for day in finished):
            overdue.append(first)
        sent = {day for day in sent if day > first + days}
    since = min([today, *sent])
    return overdue, sent, {day for day in finished if day >= since}


def _watch(days: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    def run(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        sent, finished = map(set, state.get) if state.exists else (set(), set())
        for frame in frames:
            sent.update(frame["day"][~frame["final"]].tolist())
            finished.update(frame["day"][frame["final"]].tolist())
        overdue, sent, finished = settle(sent, finished, days, state.getCurrentWatermarkMs() // DAY_MS)
        if sent or finished:
            state.update((sorted(sent), sorted(finished)))
            state.setTimeoutTimestamp(DAY_MS * (min(sent) + days + 1 if sent else max(finished) + 1))
        elif state.exists:
            state.remove()
        first = pd.Series(overdue, dtype="int64")
        yield pd.DataFrame({"hash": [key[0]] * len(first), "sent_on": pd.to_datetime(first, unit="D").dt.date,
                            "due_on": pd.to_datetime(first + days, unit="D").dt.date})

    return run


def _events(rows: DataFrame, request_id: str, at: str, final: bool, delay: str) -> DataFrame:
    """``hash, at, day, final`` of rows with a request id; times count as UTC whatever the session's zone."""
    seconds: Column = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(at))
    return (rows.filter(F.col(request_id).isNotNull() & F.col(at).isNotNull())
            .select(F.col(request_id).alias("hash"), F.timestamp_seconds(seconds).alias("at"),
                    F.floor(seconds / 86400).cast("bigint").alias("day"), F.lit(final).alias("final"))
            .withWatermark("at", delay))


def overdue_requests(deliveries: DataFrame, statuses: DataFrame, days: int = 15, delay: str = "1 day",
                     config: ErasureConfig = DEFAULT_CONFIG) -> DataFrame:
    """A stream of requests without a final status by the end of day ``days`` after the day they were sent.

    ``deliveries`` is a stream of queue messages, ``statuses`` one of ledger writes.  An alarm comes once both
    streams have passed the deadline by ``delay``; events that come later than that are ignored.  Deliveries
    without a request id raise none.  The state of a request holds days, not events, so resending it
    often does not make it grow.
    """
    done = statuses.filter(F.col("status").isin(config.success, config.failure))
    events = _events(valid_requests(deliveries), config.request_id, "sent_at", False, delay).unionByName(
        _events(done, "hash", "written_at", True, delay))
    return events.groupBy("hash").applyInPandasWithState(
        _watch(days), OVERDUE_SCHEMA, "sent array<bigint>, finished array<bigint>", "append", GroupStateTimeout.EventTimeTimeout)


def write_overdue(alarms: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append the alarms to the folder ``path`` until the backlog known at the start is done."""
    return (alarms.writeStream.format("parquet").outputMode("append").option("path", path)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
