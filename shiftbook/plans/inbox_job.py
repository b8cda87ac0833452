"""The whole job: load every new inbox file once into the audited attendance store.

One run (an *attempt*):

1. list the inbox, number files in arrival order, skip paths the ledger holds;
2. parse the new files' lines with fixed layouts and stage them, rejects
   with their reason;
3. add to the stored state what the batch brings: roster rows that pass their
   gate, the days they open, and punches that no earlier file holds;
4. derive the days that these can change again, and write those whose rows
   differ (``shiftbook.plans.changes``), partitioned by tier and work date;
5. append the ledger rows last, which commits the attempt.

Files are not handled one by one: every file of the run is handled at
once, with arrival order carried by ``file_seq`` and resolved by joins, so
the result does not depend on how files are grouped into runs.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook import schemas
from shiftbook.operators import history as hist
from shiftbook.operators import timeline
from shiftbook.plans import changelog, changes
from shiftbook.plans.attendance import Lookups
from shiftbook.plans.store import Store, new_attempt
from shiftbook.session import compiled_in_pieces
from shiftbook.sources import inbox
from shiftbook.sources.lines import parse_lines
from shiftbook.sources.ledger import ledger_rows, line_totals
from shiftbook.sources.tables import Inputs

log = logging.getLogger(__name__)


@contextmanager
def _phase(name: str):
    start = time.monotonic()
    yield
    log.info("phase %s took %.2fs", name, time.monotonic() - start)


@dataclass
class RunReport:
    attempt: str | None
    new_files: int
    failed_gates: list[str]
    written_days: list[tuple[str, dt.date]] = field(default_factory=list)  # (tier, day) whose stored rows changed


def eligible_late(late: DataFrame, line: DataFrame) -> tuple[DataFrame, Column]:
    """Late punches with the open period seen when their file arrived, and the repair filter.

    A late punch may repair a day only while the day is open or in the month
    table: the open day, or the outgoing day's month, at the punch's arrival.
    """
    state = line.select(
        "file_seq",
        F.col("open_day").alias("t_open_day"),
        F.col("month_year").alias("t_month_year"),
        F.col("month_month").alias("t_month_month"),
    )
    with_state = late.join(state, "file_seq", "left")
    key = F.col("key_date")
    allowed = ((F.year(key) == F.col("t_month_year")) & (F.month(key) == F.col("t_month_month"))) | (
        key == F.col("t_open_day")
    )
    return with_state, allowed


def repair_tiers(
    tiered: DataFrame, late: DataFrame, on_time: DataFrame, line: DataFrame, extra: dict[str, Column] | None = None
) -> DataFrame:
    """Tiers with every row but the snapshots repaired once from all punches that may bear on it."""
    late_state, allowed = eligible_late(late, line)
    stored = F.col("tier") != "snapshot"
    return hist.repair(tiered, late_state, on_time, late_filter=allowed, may_change=stored, extra=extra)


def number_arrivals(store: Store, listing: DataFrame) -> tuple[DataFrame, int]:
    """Number the listing's files that no committed run has numbered, after the highest stored number (also returned).

    Stored numbers never change, so the first file that held a punch stays
    first when the inbox is emptied or a file with an older time turns up.
    """
    listed = store.manifest()
    start = timeline.last_file_seq(listed)
    fresh = inbox.file_manifest(listing.join(listed.select("path"), "path", "left_anti"))
    return fresh.withColumn("file_seq", (F.col("file_seq") + F.lit(start)).cast("int")), start


def run_inbox_batch(
    spark: SparkSession,
    inputs: Inputs,
    store_root: str,
    loaded_at: Column | None = None,
    manifest: DataFrame | None = None,
    feed_lines: DataFrame | None = None,
    heads: DataFrame | None = None,
    derive: bool = True,
    log_changes: bool = False,
) -> RunReport:
    """Load the inbox's new files into the store at ``store_root``; a no-op when none are new.

    ``manifest`` (files with path, modified_at, size_bytes) and ``feed_lines``
    default to the whole listing of ``inputs``; a file stream passes one
    load's files instead, and in ``heads`` the first line of each and its number
    of lines, so that not all lines are cut again for these. With ``derive``
    false the tiers are left alone; the next run that derives them starts from
    all days. With ``log_changes`` the run also logs which attendance rows each
    file added or removed (``shiftbook.plans.changelog``), before its ledger rows.
    """
    attempt = new_attempt()
    store = Store(spark, store_root, attempt)
    feed_lines = feed_lines if feed_lines is not None else inputs.feed_lines
    with _phase("list"):
        manifest, start = number_arrivals(store, manifest if manifest is not None else inputs.feed_files)
        manifest = manifest.cache()
        known = store.ledger().select("path").unionByName(inputs.load_ledger.select("path"))
        fresh = inbox.new_files(manifest, known).cache()
        count = fresh.count()
    if count == 0:
        fresh.unpersist()
        manifest.unpersist()
        return RunReport(None, 0, [])
    with _phase("stage"):
        routes = inbox.route_files(fresh, feed_lines if heads is None else heads).cache()
        with compiled_in_pieces(spark):
            store.write_lines(parse_lines(inbox.read_lines(routes, feed_lines)), attempt)
        store.write_manifest(manifest, attempt)
    punches = store.lines("punch", attempt=attempt).select(*schemas.STAGED_PUNCH.fieldNames())
    roster = store.lines("roster", attempt=attempt).select(*schemas.ROSTER.fieldNames())
    with _phase("state"):
        gate = changes.add_to_state(store, attempt, punches, roster, start, timeline.last_file_seq(manifest))
        failed = _gate_failures(store, gate, attempt)
    written, lookups = [], None
    if derive:
        with _phase("tiers"):
            refs = Lookups(inputs.area_map, inputs.absence_codes, inputs.schedule_codes, inputs.delegations)
            last, lookups = store.latest_commit(), changes.lookups_print(refs)
            everything = last is None or not last["has_tiers"] or last["lookups"] != lookups
            days = changes.days_to_derive(store, attempt, everything)
            written = changes.write_changed_days(store, attempt, refs, days, everything)
        if log_changes:
            with _phase("changes"):
                first = fresh.agg(F.min("file_seq")).first()[0]
                changelog.write_file_changes(store, attempt, refs, days, first)
    with _phase("ledger"):
        loaded = punches.select("path").unionByName(roster.select("path"))
        stamp = loaded_at if loaded_at is not None else F.current_timestamp()
        ledger = ledger_rows(fresh, line_totals(fresh, feed_lines) if heads is None else heads, loaded, stamp)
        store.append_ledger(ledger.withColumn("attempt", F.lit(attempt)))
        store.commit(attempt, derive, lookups)
    for cached in (gate, routes, fresh, manifest):
        cached.unpersist()
    return RunReport(attempt, count, failed, written)


def _gate_failures(store: Store, gate: DataFrame, attempt: str) -> list[str]:
    """Write the roster files of this attempt that fail their gate, and return the paths of the first thousand."""
    store.write_gate_report(gate.filter(~F.col("ok")), attempt)
    failed = [r["path"] for r in gate.filter(~F.col("ok")).orderBy("file_seq").select("path").limit(1000).collect()]
    for path in failed:
        log.warning("roster file %s failed its one-date gate; its day is not rolled", path)
    return failed


def stored_tiers(spark: SparkSession, store_root: str) -> DataFrame:
    """The tiers of the latest committed attempt."""
    store = Store(spark, store_root)
    return store.attendance(store.latest_attempt())


def stored_changes(spark: SparkSession, store_root: str) -> DataFrame:
    """Which attendance rows each file added or removed, as logged by committed runs."""
    return Store(spark, store_root).changes()
