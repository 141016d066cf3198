"""Batch jobs that route, merge and recover messages outside the streaming pipeline."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nadirflow.analytics.messages import (
    get_valid_readings,
    decode,
    rejected,
    to_positions,
    decode_and_prune,
)
from nadirflow.analytics.topic_audit import lost_positions
from nadirflow.schemas import ENVELOPE, POSITION_COLUMNS
from nadirflow.sources.lake import Quarantine, arrival_second
from nadirflow.sources.spans import TimeSpans
from nadirflow.sources.store import PositionStore
from nadirflow.sources.topics import Topic
from nadirflow.sources.workspace import cached, checkpoint

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeCounts:
    """Distinct counts of inserted readings, already stored readings and rejected messages."""

    inserted: int
    already_stored: int
    rejected: int


def route_messages(messages: DataFrame, target: Topic, quarantine: Quarantine) -> None:
    """Publish valid messages to `target` unchanged, and quarantine the rest."""
    with cached(decode(messages).select(*ENVELOPE.names, "reason")) as validated:
        quarantine.add(rejected(validated))
        target.publish(
            validated.filter(col("reason").isNull()).drop("reason").distinct()
        )


def merge_backlog(
    messages: DataFrame, table: PositionStore, quarantine: Quarantine
) -> MergeCounts:
    """Insert readings whose key isn't already in the table. Existing rows are never updated."""
    with cached(decode_and_prune(messages)) as decoded:
        rejected_spans = TimeSpans.of(rejected(decoded), arrival_second())
        quarantine.add(rejected(decoded), rejected_spans)
        valid_spans = TimeSpans.of(
            get_valid_readings(decoded).select("id", "ts_unix").distinct()
        )
        inserted = table.insert_new(
            to_positions(get_valid_readings(decoded)), valid_spans
        )
    counts = MergeCounts(
        inserted,
        valid_spans.rows - inserted,
        rejected_spans.rows + rejected_spans.untimed_rows,
    )
    log.info("merged a backlog into %s: %s", table.name, counts)
    return counts


def recover_lost_batches(
    messages: DataFrame,
    attempts: DataFrame,
    positions: DataFrame,
    target: PositionStore,
) -> DataFrame:
    """Backfill `target` with failed-batch readings missing from `positions`, and return them."""
    recovered = checkpoint(lost_positions(messages, attempts, positions))
    inserted = target.insert_new(recovered.select(*POSITION_COLUMNS))
    log.info("recovered %d lost positions into %s", inserted, target.name)
    return recovered
