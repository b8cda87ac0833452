"""One run over an inbox: the shared stages every job and query builds on.

``FeedRun`` wires the inbox listing, the ledger, the line bytes and the
lookups of one input folder into lazily built DataFrames. Nothing is computed
until an action runs; stages used by several outputs are the same DataFrame
objects, so Spark can reuse their shuffles.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.operators import history as hist
from shiftbook.operators import punches as punch_ops
from shiftbook.operators import tiers, timeline
from shiftbook.plans import attendance, inbox_job
from shiftbook.plans.attendance import Lookups
from shiftbook.session import compiled_in_pieces, materialize, new_run_folder
from shiftbook.sources import inbox, punch_lines, roster_lines
from shiftbook.sources.lines import parse_lines
from shiftbook.sources.tables import Inputs


_SHARED: dict[tuple, "FeedRun"] = {}


class FeedRun:
    """The stages of one run over the tables of ``folder``."""

    @classmethod
    def shared(cls, spark: SparkSession, folder: str) -> "FeedRun":
        """One run per session and input snapshot, so repeated queries reuse its staging tables.

        The key includes every input file's length and modification time, so
        a changed input folder gets a fresh run.
        """
        key = (spark.sparkContext.applicationId, folder, Inputs(spark, folder).signature())
        if key not in _SHARED:
            _SHARED[key] = cls(spark, folder)
        return _SHARED[key]

    def __init__(self, spark: SparkSession, folder: str, ledger: DataFrame | None = None):
        self.spark = spark
        self.inputs = Inputs(spark, folder)
        self._ledger = ledger

    @cached_property
    def work(self) -> str:
        """This run's own folder for staging tables, under the shared work root."""
        return new_run_folder(self.spark, "feed-run")

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(df, self.work, name)

    # Inbox and lines.
    @cached_property
    def manifest(self) -> DataFrame:
        """The numbered listing, materialized once per run in the shared checkpoint folder."""
        return self._stage(inbox.file_manifest(self.inputs.feed_files), "manifest")

    @cached_property
    def ledger(self) -> DataFrame:
        return self._ledger if self._ledger is not None else self.inputs.load_ledger

    @cached_property
    def new_files(self) -> DataFrame:
        return self._stage(inbox.new_files(self.manifest, self.ledger), "new_files")

    @cached_property
    def routes(self) -> DataFrame:
        """Kind of each new file, materialized once per run (one row per file)."""
        return self._stage(inbox.route_files(self.new_files, self.inputs.feed_lines), "routes")

    @cached_property
    def lines(self) -> DataFrame:
        return inbox.read_lines(self.routes, self.inputs.feed_lines)

    @cached_property
    def parsed_lines(self) -> DataFrame:
        """Every loadable line of both kinds, parsed in one pass, with its reject reason (null when valid)."""
        parsed = parse_lines(self.lines)
        with compiled_in_pieces(self.spark):
            return self._stage(parsed, "parsed_lines")

    @cached_property
    def parsed_punches(self) -> DataFrame:
        return self.parsed_lines.filter(F.col("kind") == "punch").drop("kind")

    @cached_property
    def parsed_roster(self) -> DataFrame:
        return self.parsed_lines.filter(F.col("kind") == "roster").drop("kind")

    @cached_property
    def staged_punches(self) -> DataFrame:
        return punch_lines.valid_punches(self.parsed_punches)

    @cached_property
    def roster(self) -> DataFrame:
        return roster_lines.valid_roster(self.parsed_roster)

    # Punch store.
    @cached_property
    def merged_punches(self) -> DataFrame:
        return punch_ops.merge_new_punches(self.staged_punches)

    @cached_property
    def live_punches(self) -> DataFrame:
        return punch_ops.normalize_clock(self.merged_punches)

    # Arrival order.
    @cached_property
    def gate(self) -> DataFrame:
        """The one-date gate, one row per roster file; stored, as counting distinct rows shuffles the whole roster."""
        return self._stage(timeline.reconcile_transfer(self.roster), "gate")

    @cached_property
    def passed_roster(self) -> DataFrame:
        return timeline.passed_rosters(self.roster, self.gate)

    @cached_property
    def last_seq(self) -> int:
        return timeline.last_file_seq(self.new_files)

    @cached_property
    def timeline(self) -> DataFrame:
        return timeline.arrival_timeline(self.gate, self.last_seq)

    @cached_property
    def classified_punches(self) -> DataFrame:
        """Live punches with is_late and their year and month."""
        return self._stage(timeline.late_punches(self.live_punches, self.timeline), "classified_punches")

    @cached_property
    def on_time_punches(self) -> DataFrame:
        return self.classified_punches.filter(~F.col("is_late"))

    @cached_property
    def late(self) -> DataFrame:
        return self.classified_punches.filter(F.col("is_late"))

    @cached_property
    def as_of(self) -> dt.date | None:
        """The run date: the day of the newest file in the listing (never the wall clock)."""
        newest = self.inputs.feed_files.agg(F.max("modified_at")).first()[0]
        return newest.date() if newest is not None else None

    @cached_property
    def period(self) -> dict:
        """The open period over the gated rosters, as Python values."""
        row = timeline.open_period(self.gate, self.as_of).first()
        return row.asDict()

    # Derivations, each built once per run with every step's rows kept.
    @cached_property
    def steps(self) -> dict[str, DataFrame]:
        """Daily derivation over every valid roster row and all live punches."""
        return attendance.all_steps(self.roster, self.live_punches, self.refs)

    @cached_property
    def history(self) -> DataFrame:
        """Daily derivation from on-time punches only: the closed days before repair."""
        return self._stage(attendance.daily_attendance(self.roster, self.on_time_punches, self.refs), "history")

    @cached_property
    def rolled_history(self) -> DataFrame:
        """Daily derivation of gated roster days from on-time punches: what the tiers hold."""
        return self._stage(attendance.daily_attendance(self.passed_roster, self.on_time_punches, self.refs), "rolled_history")

    @cached_property
    def tiers(self) -> DataFrame:
        """The rolled history in its tiers, before repair."""
        return tiers.assign_tiers(self.rolled_history, self.period["open_day"], self.period["outgoing_day"])

    @cached_property
    def repaired(self) -> DataFrame:
        """Daily, month and year rows as the whole job stores them, with what a repair may have changed as ``old_<column>``."""
        before = self.tiers.filter(F.col("tier") != "snapshot").withColumns({f"old_{c}": F.col(c) for c in hist.REPAIRED_COLUMNS})
        morning = F.coalesce("late_morning_out", "archive_morning_out")
        fixed = inbox_job.repair_tiers(before, self.late, self.on_time_punches, self.timeline, {"next_morning_out": morning})
        return self._stage(fixed, "repaired")

    # Lookups.
    @cached_property
    def refs(self) -> Lookups:
        return Lookups(
            area_map=self.inputs.area_map,
            absence_codes=self.inputs.absence_codes,
            schedule_codes=self.inputs.schedule_codes,
            delegations=self.inputs.delegations,
        )
