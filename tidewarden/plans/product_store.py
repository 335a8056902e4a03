"""The product master as a versioned table, and the sequences of loads run on it.

Every event (a monthly snapshot or a group of correction files) reads the
current version, computes the next state with Spark, and commits it as a new
version. The previous version stays as the backup; the version log names
the events already applied, so a rerun after a stop resumes at the first
event not applied.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewarden.operators import quality as Q
from tidewarden.operators.patch import apply_patches, check_patch_files
from tidewarden.plans import products as P
from tidewarden.plans import txn as T
from tidewarden.plans.common import read_landed
from tidewarden.session import new_work_dir
from tidewarden.sinks.files import read_if_written
from tidewarden.sinks.versions import VersionedTable
from tidewarden.spec import AuditNames, Codes, LoadFailed, Severity

PATCH_PROCESS = "patch_products"


def patch_events(patches: DataFrame) -> DataFrame:
    """Patch rows with their file date, change time and the column each file maps."""
    is_price = F.col("patch_file").startswith("patch_price")
    day = F.try_to_date(F.regexp_extract("patch_file", r"_(\d{8})_", 1), "yyyyMMdd")
    return patches.select(
        "patch_file", "line_no", "product_code", "unit_price", "stock",
        day.alias("file_date"),
        F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day), F.lit(7), F.lit(0), F.lit(0)).alias("_stamp"),
        is_price.alias("_set_unit_price"), (~is_price).alias("_set_stock"))


def judge_patch_files(stored: DataFrame, ev: DataFrame) -> DataFrame:
    """Per correction file: its date, rows and outcome (applied, 1046, 1045 or 1023) against ``stored``."""
    outcomes = check_patch_files(ev, stored.select("product_code"), "patch_file", "product_code",
                                 {"price": F.col("_set_unit_price") & F.col("unit_price").isNull()})
    files = ev.groupBy("patch_file").agg(F.min("file_date").alias("file_date"),
                                         F.count(F.lit(1)).alias("patch_rows"))
    return files.join(outcomes, "patch_file", "left")


def patch_master(stored: DataFrame, patches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply correction files in (file date, file name) order; return (master, outcome per file)."""
    ev = patch_events(patches)
    outcomes = judge_patch_files(stored, ev)
    applied = ev.join(outcomes.where(F.col("outcome") == "applied").select("patch_file"), "patch_file", "left_semi")
    new = apply_patches(stored, applied, "product_code", ["unit_price", "stock"], ["file_date", "patch_file"],
                        "_stamp", PATCH_PROCESS)
    return new, outcomes


@dataclass
class MasterStore:
    """Product master versions plus its violations, history and control tables."""

    spark: SparkSession
    root: str
    audit: AuditNames = AuditNames()
    table: VersionedTable = field(init=False)

    def __post_init__(self):
        self.table = VersionedTable(self.spark, os.path.join(self.root, "master"))

    @classmethod
    def start(cls, spark: SparkSession, root: str, initial: DataFrame, audit: AuditNames = AuditNames()) -> "MasterStore":
        """The store under ``root``; if it holds no table yet, ``initial`` becomes its first version.

        The loads keep a row hash if ``initial`` has the column ``audit.hash``.
        """
        store = cls(spark, root, audit)
        if store.table.current_version() is None:
            columns = [*P.KEY, *P.DATA_COLUMNS, *audit.as_list(), *({audit.hash} & set(initial.columns))]
            store.table.commit(initial.select(*columns), "initial", "initial",
                               datetime(1970, 1, 1, tzinfo=timezone.utc))
        return store

    def current(self) -> DataFrame:
        return self.table.read()

    def _path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def load_snapshot(self, data_dir: str, when: date, max_new_fraction: float | None = None,
                      event: str | None = None, max_new_rows: int | None = None, rules: Sequence[Q.Rule] = (),
                      expressions: dict[str, str] | None = None, updates: dict[str, str] | None = None,
                      master_rules: Sequence[Q.Rule] = ()) -> str:
        """Full load of the snapshot dated ``when``; raises LoadFailed and leaves the master as it was.

        It fails when no file has that date, when one of ``rules`` with severity ERROR fails on
        the rows left after exclusions, once their violations are saved, and when more new
        rows come than ``max_new_rows`` or ``max_new_fraction`` of the active ones. These limits
        don't hold for an empty master. ``expressions`` replace feed columns before all checks,
        ``updates`` compute the values of stored products from the ``new`` and the ``old`` row
        before the rules on values (see ``products.resolved_feed``). ``master_rules`` are like
        ``rules`` but judge all active rows that the load would leave, new and stored ones
        together; an empty text counts as missing there.
        """
        event = event or f"snapshot:{when:%Y%m%d}"
        run = P.load_run(when)
        stored = self.current()
        lines = P.product_lines(self.spark, data_dir, when)
        if lines.isEmpty():  # without files the whole catalogue would count as deleted
            raise LoadFailed(Codes.NO_SOURCE_FILE, f"no product file is dated {when}", when)
        P.control_records_of(lines).withColumn("run_id", F.lit(run.run_id)).write.mode("append").parquet(
            self._path("control"))
        checked = P.checked_feed(self.spark, data_dir, when, run.run_id, materialize=True, expressions=expressions,
                                 resolve=lambda feed: P.resolved_feed(feed, stored, updates) if updates else feed)
        checked.violations.write.mode("append").parquet(self._path("violations"))
        self._stop_on_errors(checked.kept, list(rules), run.run_id)
        # the limits, the table and its history all need the merge: compute it once
        result = P.snapshot_merge(stored, checked, run, audit=self.audit, keep=lambda df: df.checkpoint(eager=True))
        if master_rules:
            active = result.table().where(F.col(self.audit.status) == 1)
            self._stop_on_errors(active.replace("", None, P.TEXT_COLUMNS), list(master_rules), run.run_id)
        if max_new_fraction is not None or max_new_rows is not None:
            counts = (result.merged.agg(F.count_if(F.col("_action") == "insert").alias("new"))
                      .crossJoin(stored.agg(F.count_if(F.col(self.audit.status) == 1).alias("active"), F.count(F.lit(1)).alias("rows")))
                      .collect()[0])
            if max_new_rows is not None and counts.rows > 0 and counts.new > max_new_rows:
                raise LoadFailed(Codes.MAX_NEW_ROWS, f"{counts.new} new rows, {max_new_rows} allowed", when)
            if max_new_fraction is not None and counts.active > 0 and Decimal(counts.new) > Decimal(str(max_new_fraction)) * counts.active:
                raise LoadFailed(Codes.MAX_NEW_FRACTION, f"{counts.new} new rows for {counts.active} active rows",
                                 when)
        # History first, in a folder of its run: a load repeated after a stop replaces it and loses nothing.
        result.changes.write.mode("overwrite").parquet(os.path.join(self._path("oldvalue"), f"run_id={run.run_id}"))
        self.table.commit(result.table(), event, run.process, run.run_time)
        return "applied"

    def _stop_on_errors(self, rows: DataFrame, rules: list[Q.Rule], run_id: str) -> None:
        """Save the violations of ``rules`` and raise the code of the first ERROR rule that failed."""
        if not rules:
            return
        flagged = Q.flag(rows, rules)
        Q.violations(flagged, rules, ["product_code"], run_id=run_id).write.mode("append").parquet(
            self._path("rule_violations"))
        failed = Q.summary(flagged, rules).where("is_error").orderBy("dq_id").first()
        if failed:
            raise LoadFailed(failed.dq_error_code, f"rule {failed.dq_id} failed on {failed.rows_error} rows", failed.dq_id)

    def apply_patch_files(self, patches: DataFrame, event: str) -> DataFrame:
        """Apply a group of correction files; failing files are skipped and reported."""
        new, outcomes = patch_master(self.current(), patches)
        outcomes = outcomes.withColumn("event", F.lit(event))
        outcomes.write.mode("append").parquet(self._path("patch_outcomes"))
        self.table.commit(new, event, PATCH_PROCESS, datetime.now(timezone.utc))
        return self.spark.read.parquet(self._path("patch_outcomes")).where(F.col("event") == event)

    def backfill(self, data_dir: str, first: date, months: int, max_new_fraction: float | None = 0.05,
                 **options) -> date | None:
        """Load ``months`` consecutive monthly snapshots from ``first``; return the first failed date.

        ``options`` go to ``load_snapshot``. The failed date and its code are logged.
        """
        done = self.table.events_done()
        failed = None
        for i in range(months):
            y, m = divmod(first.month - 1 + i, 12)
            when = date(first.year + y, m + 1, 1)
            if f"snapshot:{when:%Y%m%d}" in done:
                continue
            try:
                self.load_snapshot(data_dir, when, max_new_fraction, **options)
            except LoadFailed as e:
                failed = (when, e.code, str(e))
                break
        report = [(first, months, failed[0] if failed else None, failed[1] if failed else None,
                   failed[2] if failed else "")]
        self.spark.createDataFrame(report, "first_date date, months int, failed_date date, error_code int, "
                                           "message string").write.mode("append").parquet(self._path("backfill_log"))
        return failed[0] if failed else None

    def load_all(self, data_dir: str, dates: Sequence[date], **options) -> dict[date, int | None]:
        """Try the snapshot of each date, whatever became of those before; return the failed ones' codes.

        ``options`` go to ``load_snapshot``. Each date's outcome, ``loaded`` or the code, is logged.
        """
        codes: dict[date, int | None] = {}
        for when in dates:
            try:
                self.load_snapshot(data_dir, when, **options)
                codes[when] = None
            except LoadFailed as e:
                codes[when] = e.code
            row = [(when, str(codes[when] or "loaded"))]
            self.spark.createDataFrame(row, "snapshot_date date, outcome string").write.mode("append").parquet(self._path("load_log"))
        return codes

    def replay(self, data_dir: str, snapshots: tuple[date, ...] = P.SNAPSHOT_DATES) -> list[str]:
        """Snapshots and correction files in date order; snapshots first on a shared date.

        The files between two snapshots are applied together. A rerun leaves out the snapshots
        and files that an earlier one has applied. Returns the events applied.
        """
        patches = patch_events(read_landed(self.spark, data_dir, "product_patches"))
        applied, before = [], None
        for when in [*sorted(snapshots), None]:
            due = patches if before is None else patches.where(F.col("file_date") >= F.lit(before))
            due = self._not_applied(due if when is None else due.where(F.col("file_date") < F.lit(when)))
            if not due.isEmpty():
                event = f"patches:{uuid.uuid4().hex}"
                self.apply_patch_files(due.select("patch_file", "line_no", "product_code", "unit_price", "stock"), event)
                applied.append(event)
            if when is not None and (event := f"snapshot:{when:%Y%m%d}") not in self.table.events_done():
                self.load_snapshot(data_dir, when, None, event=event)
                applied.append(event)
            before = when
        return applied

    def snapshot_rows(self, when: date) -> DataFrame:
        """The products that the replayed snapshot of ``when`` inserted or updated, as it left them."""
        loaded_at = F.lit(P.load_run(when).ts_literal).cast("timestamp")
        stamped = (F.col(self.audit.fh_new) == loaded_at) | (F.col(self.audit.fh_change) == loaded_at)
        return self.table.read_event(f"snapshot:{when:%Y%m%d}").where((F.col(self.audit.status) == 1) & stamped)

    def applied_patch_files(self) -> DataFrame:
        """Names of the correction files that committed events have applied."""
        committed = self.table.log().where("status = 'committed'").select("event")
        outcomes = read_if_written(self.spark, self._path("patch_outcomes"), "patch_file string, outcome string, event string")
        if outcomes is None:
            return self.spark.createDataFrame([], "patch_file string")
        return outcomes.where("outcome = 'applied'").join(committed, "event", "left_semi").select("patch_file")

    def _not_applied(self, patches: DataFrame) -> DataFrame:
        """Rows of correction files that no committed event has judged yet."""
        committed = self.table.log().where("status = 'committed' AND event LIKE 'patches:%'").select("event")
        if committed.isEmpty():
            return patches
        judged = self.spark.read.parquet(self._path("patch_outcomes")).join(committed, "event", "left_semi")
        return patches.join(judged.select("patch_file"), "patch_file", "left_anti")


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The January snapshot merged into the master, with violations, history and a backup written."""
    store = MasterStore.start(spark, new_work_dir(spark, "product_master"), P.master(spark, data_dir))
    store.load_snapshot(data_dir, date(2024, 1, 1))
    return store.current().select(*P.MASTER_COLUMNS)


def empty_target_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load: the table is created from its declared schema and takes every kept product of January."""
    store = MasterStore.start(spark, new_work_dir(spark, "product_first_load"), spark.createDataFrame([], P.MASTER_SCHEMA))
    store.load_snapshot(data_dir, date(2024, 1, 1))
    return store.current().select(*P.MASTER_COLUMNS)


def master_build(spark: SparkSession, data_dir: str, max_new_rows: int = 100) -> DataFrame:
    """A product master built from the monthly snapshots, with a hash of each row's data columns.

    Codes are put in upper case and a missing category becomes ``nulo`` before rows are checked.
    The build stops at the first month that brings more than ``max_new_rows`` new products.
    """
    audit = AuditNames(hash="data_hash")
    empty = spark.createDataFrame([], f"{P.MASTER_SCHEMA}, {audit.hash} string")
    store = MasterStore.start(spark, new_work_dir(spark, "product_build"), empty, audit)
    store.backfill(data_dir, P.SNAPSHOT_DATES[0], len(P.SNAPSHOT_DATES), None, max_new_rows=max_new_rows,
                   expressions={"product_code": "upper(product_code)", "category": "coalesce(category, 'nulo')"})
    return store.current().select(*P.MASTER_COLUMNS, audit.hash)


def patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """All correction files applied to the master in file-date order after key checks."""
    stored = P.master(spark, data_dir)
    patches = read_landed(spark, data_dir, "product_patches")
    new, outcomes = patch_master(stored, patches)
    root = new_work_dir(spark, "product_patch")
    outcomes.write.mode("append").parquet(os.path.join(root, "patch_outcomes"))
    return new.select(*P.MASTER_COLUMNS)


def patch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correction job's log: one row per file with its date, rows and outcome against the master."""
    stored = P.master(spark, data_dir)
    return judge_patch_files(stored, patch_events(read_landed(spark, data_dir, "product_patches")))


def snapshot_backfill_store(spark: SparkSession, data_dir: str, first: date = date(2024, 1, 1),
                            months: int = 3) -> tuple[MasterStore, date | None]:
    store = MasterStore.start(spark, new_work_dir(spark, "product_backfill"), P.master(spark, data_dir))
    failed = store.backfill(data_dir, first, months)
    return store, failed


def snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly snapshots loaded in order onto the master, stopping at the first failed load."""
    store, _ = snapshot_backfill_store(spark, data_dir)
    return store.current().select(*P.MASTER_COLUMNS)


def master_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarter replayed: monthly snapshots and correction files in date order."""
    store = MasterStore.start(spark, new_work_dir(spark, "product_replay"), P.master(spark, data_dir))
    store.replay(data_dir)
    return store.current().select(*P.MASTER_COLUMNS)


def unique_name_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly snapshots loaded in order, refusing each load after which two active products would bear one name."""
    store = MasterStore.start(spark, new_work_dir(spark, "product_names"), P.master(spark, data_dir))
    names = Q.unique(1, ["product_name"], Severity.ERROR, code=Codes.UNIQUE)
    store.load_all(data_dir, P.SNAPSHOT_DATES, master_rules=[names])
    return store.current().select(*P.MASTER_COLUMNS)


def fill_gaps_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly snapshots loaded in order; what a snapshot leaves out of a stored product stays as it was."""
    store = MasterStore.start(spark, new_work_dir(spark, "product_gaps"), P.master(spark, data_dir))
    filled = {c: f"coalesce({f"nullif(new.{c}, '')" if c in P.TEXT_COLUMNS else f"new.{c}"}, old.{c})" for c in P.DATA_COLUMNS}
    store.load_all(data_dir, P.SNAPSHOT_DATES, updates=filled)
    return store.current().select(*P.MASTER_COLUMNS)


def backup_versions(spark: SparkSession, data_dir: str, keep: int = 2) -> DataFrame:
    """Each snapshot load keeps a backup version; only the newest ``keep`` stay live."""
    store = MasterStore.start(spark, new_work_dir(spark, "product_backups"), P.master(spark, data_dir))
    store.backfill(data_dir, date(2024, 1, 1), 3, None)
    store.table.retain(keep)
    return store.table.versions().select("version", "event", "run_time", "process", "rows", "status")


def orphans_after_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """March sales lines whose product is not active in the backfilled master."""
    store, _ = snapshot_backfill_store(spark, data_dir)
    parent = store.current()
    rows = T.conformed(spark, data_dir).where(F.col("file_name").startswith("txn_202403"))
    return T.fk_orphans_of(rows, parent)
