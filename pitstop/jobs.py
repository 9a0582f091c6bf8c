"""Runnable jobs: each reads the shop's tables from ``tables_dir`` and returns a DataFrame.

Jobs whose purpose includes writing (exports, new tables, quarantine) write
to a fresh folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitstop.operators import api_log as api
from pitstop.operators import audits, directory, history, ledger, points, registry, settings, throttle
from pitstop.plans import commands, restore
from pitstop.session import fresh_folder
from pitstop.sources.tables import read_table, read_tables, table_path
from pitstop.sources.writers import write_json_lines, write_table
from pitstop.streaming.state import VersionedStore

# --- directory -----------------------------------------------------------------


def member_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member with their cars, numbered in the dashboard's display order."""
    members, cars = read_tables(spark, tables_dir, "members", "cars")
    return directory.member_directory(members, cars)


def member_dashboard(spark: SparkSession, tables_dir: str, q: str = "") -> DataFrame:
    """Main screen: members matching ``q`` with tier, balance, car count, first car and join date."""
    members, cars = read_tables(spark, tables_dir, "members", "cars")
    return directory.member_dashboard(members, cars, q)


def export_member_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one JSON document per member (with cars) and return the written text per member."""
    members, cars = read_tables(spark, tables_dir, "members", "cars")
    docs = directory.member_document_json(directory.member_documents(members, cars))
    folder = out_dir or fresh_folder(spark, "member_documents")
    write_json_lines(docs.select("document"), folder)
    written = spark.read.text(folder)
    return written.select(
        F.get_json_object("value", "$.member_id").cast("long").alias("member_id"), F.col("value").alias("document")
    )


def car_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    members, cars = read_tables(spark, tables_dir, "members", "cars")
    return directory.car_counts(members, cars)


def removable_cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    members, cars = read_tables(spark, tables_dir, "members", "cars")
    return directory.removable_cars(members, cars)


def member_cards(spark: SparkSession, tables_dir: str, q: str = "") -> DataFrame:
    return directory.member_cards(*read_tables(spark, tables_dir, "members", "cars"), q)


def duplicate_member_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return directory.duplicate_member_names(read_table(spark, tables_dir, "members"))


def top_members_by_balance(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return directory.top_members_by_balance(read_table(spark, tables_dir, "members"), k)


def tier_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return directory.tier_distribution(read_table(spark, tables_dir, "members"))


def member_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return directory.member_tiers(read_table(spark, tables_dir, "members"))


# --- ledger ----------------------------------------------------------------------


def ledger_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.ledger_balances(read_table(spark, tables_dir, "point_transactions"))


def running_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.running_balances(read_table(spark, tables_dir, "point_transactions"))


def unspent_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.unspent_points(read_table(spark, tables_dir, "point_transactions"))


def suspected_double_postings(spark: SparkSession, tables_dir: str, minutes: int = 60) -> DataFrame:
    return ledger.suspected_double_postings(read_table(spark, tables_dir, "point_transactions"), minutes)


def archive_ledger(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Move entries that no history panel shows to an archive; write and return the new ledger with a carry-over per member."""
    entries = read_table(spark, tables_dir, "point_transactions")
    folder = out_dir or fresh_folder(spark, "ledger_archive")
    # Written, the cutoffs are worked out once and have a known size, by which Spark picks the join.
    live, old = ledger.split_by_cutoff(entries, write_table(ledger.archive_cutoffs(entries), f"{folder}/cutoffs"))
    return write_table(ledger.with_carry_over(live, write_table(old, f"{folder}/archive")), f"{folder}/point_transactions")


def balance_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    members, tx = read_tables(spark, tables_dir, "members", "point_transactions")
    return ledger.balance_reconciliation(members, tx)


def balances_as_of(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    return ledger.balances_as_of(read_table(spark, tables_dir, "point_transactions"), cutoff)


def daily_points_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.daily_points_flow(read_table(spark, tables_dir, "point_transactions"))


def member_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    members, tx = read_tables(spark, tables_dir, "members", "point_transactions")
    return ledger.member_activity_summary(members, tx)


def dormant_members(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = dt.datetime(2026, 7, 1), days: int = 180
) -> DataFrame:
    members, tx = read_tables(spark, tables_dir, "members", "point_transactions")
    return ledger.dormant_members(members, tx, as_of, days)


def top_earners_period(
    spark: SparkSession,
    tables_dir: str,
    start: dt.datetime = dt.datetime(2026, 1, 1),
    end: dt.datetime = dt.datetime(2026, 7, 1),
    k: int = 100,
) -> DataFrame:
    return ledger.top_earners_period(read_table(spark, tables_dir, "point_transactions"), start, end, k)


def join_cohort_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    members, tx = read_tables(spark, tables_dir, "members", "point_transactions")
    return ledger.join_cohort_activity(members, tx)


def approx_active_members_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.approx_active_members_daily(read_table(spark, tables_dir, "point_transactions"))


def approx_balance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.approx_balance_quantiles(read_table(spark, tables_dir, "members"))


def approx_frequent_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.frequent_descriptions(read_table(spark, tables_dir, "point_transactions"))


def late_ledger_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.late_ledger_entries(read_table(spark, tables_dir, "point_transactions"))


# --- history ---------------------------------------------------------------------


def recent_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.recent_transactions(read_table(spark, tables_dir, "point_transactions"))


def member_history_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer all history requests of the raw request log at once."""
    return history.requested_histories(*read_tables(spark, tables_dir, "api_log", "point_transactions"))


def member_statement(spark: SparkSession, tables_dir: str, member_id: int = 7) -> DataFrame:
    return history.member_statement(read_table(spark, tables_dir, "point_transactions"), member_id)


def member_statements_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one JSON statement (newest fifty lines) per member; return what was written.

    The JSON lines are gzipped, as their keys and texts repeat in every line of every statement.
    """
    docs = history.statement_documents(read_table(spark, tables_dir, "point_transactions"))
    folder = out_dir or fresh_folder(spark, "member_statements")
    write_json_lines(docs.select("document"), folder, compression="gzip")
    written = spark.read.text(folder)
    return written.select(
        F.get_json_object("value", "$.member_id").cast("long").alias("member_id"),
        F.json_array_length(F.get_json_object("value", "$.lines")).cast("int").alias("lines"),
        F.col("value").alias("document"),
    )


# --- settings --------------------------------------------------------------------


def seed_settings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    stored, writes = read_tables(spark, tables_dir, "settings", "setting_writes")
    result = settings.seed_settings(stored, writes)
    return write_table(result, out_dir or fresh_folder(spark, "settings"))


def upsert_settings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    stored, writes = read_tables(spark, tables_dir, "settings", "setting_writes")
    result = settings.upsert_settings(stored, writes)
    return write_table(result, out_dir or fresh_folder(spark, "settings"))


def lookup_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored, writes = read_tables(spark, tables_dir, "settings", "setting_writes")
    return settings.lookup_settings(stored, writes)


# --- audits ----------------------------------------------------------------------


def plate_conflict_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    members, cars = read_tables(spark, tables_dir, "members", "cars")
    return audits.plate_conflict_audit(members, cars)


def orphan_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    members, cars, tx = read_tables(spark, tables_dir, "members", "cars", "point_transactions")
    return audits.orphan_audit(members, cars, tx)


def stored_table_checks(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Count rule violations per table and quarantine orphan rows to a side table."""
    members, cars, tx = read_tables(spark, tables_dir, "members", "cars", "point_transactions")
    write_table(audits.orphan_audit(members, cars, tx), quarantine_dir or fresh_folder(spark, "orphans"))
    return audits.stored_table_checks(members, cars, tx)


def command_log_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ("registrations", "car_requests", "point_requests", "car_deletes", "member_deletes", "setting_writes", "api_log")
    return audits.command_log_quality({n: read_table(spark, tables_dir, n) for n in names})


def preset_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    presets, requests = read_tables(spark, tables_dir, "presets", "point_requests")
    return audits.preset_usage(presets, requests)


def plate_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    regs, car_reqs, members, cars = read_tables(spark, tables_dir, "registrations", "car_requests", "members", "cars")
    return audits.plate_owners(regs, car_reqs, members, cars)


# --- raw request log ---------------------------------------------------------------


def ingest_api_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify every request; write typed commands in a folder per kind and quarantined rows apart."""
    folder = out_dir or fresh_folder(spark, "commands")
    api.write_requests(api.classify_requests(read_table(spark, tables_dir, "api_log")), folder)
    return api.written_requests(spark, folder)


def route_traffic_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api.route_traffic_hourly(read_table(spark, tables_dir, "api_log"))


def password_change_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api.password_change_validation(read_table(spark, tables_dir, "api_log"))


def approx_distinct_clients_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api.approx_distinct_clients_hourly(read_table(spark, tables_dir, "api_log"))


# --- login limiter ---------------------------------------------------------------------


def _labelled_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return throttle.throttle_attempts(api.login_attempts(read_table(spark, tables_dir, "api_log"), dedupe=False))


def login_throttle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _labelled_attempts(spark, tables_dir).select("request_id", "client", "ts_ms", "allowed", "minutes_left")


def throttle_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return throttle.throttle_windows(_labelled_attempts(spark, tables_dir))


def blocked_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return throttle.blocked_clients(_labelled_attempts(spark, tables_dir))


def login_anomaly_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return throttle.login_anomaly_score(_labelled_attempts(spark, tables_dir))


# --- points ------------------------------------------------------------------------------


def _admitted(spark: SparkSession, tables_dir: str, strict: bool = False) -> tuple[DataFrame, ...]:
    requests, members, presets = read_tables(spark, tables_dir, "point_requests", "members", "presets")
    return points.admit_points(requests, members, presets, strict).checkpoint(eager=True), requests, members


def admit_points(spark: SparkSession, tables_dir: str, out_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Admit requests in order; write posted members and the appended ledger rows."""
    outcomes, requests, members = _admitted(spark, tables_dir, strict)
    folder = out_dir or fresh_folder(spark, "points")
    tx = read_table(spark, tables_dir, "point_transactions")
    ledger_rows = points.new_ledger_rows(outcomes, requests, tx).checkpoint(eager=True)
    write_table(points.post_balances(members, outcomes), f"{folder}/members", read_back=False)
    write_table(ledger_rows.drop("request_id", "balance_after"), f"{folder}/ledger_rows", read_back=False)
    write_table(_events("points", ledger_rows), f"{folder}/events", read_back=False)
    write_table(outcomes, f"{folder}/outcomes", read_back=False)
    return outcomes


def admit_points_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return admit_points(spark, tables_dir, strict=True)


def post_balances(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    outcomes, _, members = _admitted(spark, tables_dir)
    return write_table(points.post_balances(members, outcomes), out_dir or fresh_folder(spark, "members"))


def tier_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    outcomes, _, members = _admitted(spark, tables_dir)
    return points.tier_transitions(outcomes, members)


# --- registry ------------------------------------------------------------------------------


def register_members(spark: SparkSession, tables_dir: str, out_dir: str | None = None, strict: bool = False) -> DataFrame:
    regs, members, cars = read_tables(spark, tables_dir, "registrations", "members", "cars")
    outcomes = registry.register_members(regs, members, cars, strict=strict).checkpoint(eager=True)
    folder = out_dir or fresh_folder(spark, "registrations")
    write_table(members.unionByName(registry.registered_members(outcomes)), f"{folder}/members", read_back=False)
    write_table(cars.unionByName(registry.registered_cars(outcomes)), f"{folder}/cars", read_back=False)
    write_table(_events("register", outcomes), f"{folder}/events", read_back=False)
    write_table(outcomes.drop("ts"), f"{folder}/outcomes", read_back=False)
    return outcomes.drop("ts")


def add_cars(spark: SparkSession, tables_dir: str, out_dir: str | None = None, strict: bool = False) -> DataFrame:
    reqs, members, cars = read_tables(spark, tables_dir, "car_requests", "members", "cars")
    outcomes = registry.add_cars(reqs, members, cars, strict).checkpoint(eager=True)
    folder = out_dir or fresh_folder(spark, "car_additions")
    write_table(cars.unionByName(registry.added_cars(outcomes)), f"{folder}/cars", read_back=False)
    write_table(_events("add_car", outcomes), f"{folder}/events", read_back=False)
    write_table(outcomes, f"{folder}/outcomes", read_back=False)
    return outcomes


def add_cars_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return add_cars(spark, tables_dir, strict=True)


def delete_cars(spark: SparkSession, tables_dir: str, out_dir: str | None = None, strict: bool = False) -> DataFrame:
    deletes, cars, members = read_tables(spark, tables_dir, "car_deletes", "cars", "members")
    outcomes = registry.delete_cars(deletes, cars, members if strict else None).checkpoint(eager=True)
    folder = out_dir or fresh_folder(spark, "car_deletions")
    write_table(registry.remaining_cars(cars, outcomes), f"{folder}/cars", read_back=False)
    write_table(_events("delete_car", outcomes), f"{folder}/events", read_back=False)
    write_table(outcomes, f"{folder}/outcomes", read_back=False)
    return outcomes


def delete_cars_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delete_cars(spark, tables_dir, strict=True)


def delete_members(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    deletes, members, cars, tx = read_tables(spark, tables_dir, "member_deletes", "members", "cars", "point_transactions")
    outcomes = registry.delete_members(deletes, members, cars, tx).checkpoint(eager=True)
    folder = out_dir or fresh_folder(spark, "member_deletes")
    for name, df in (("members", members), ("cars", cars), ("point_transactions", tx)):
        write_table(registry.without_members(df, deletes), f"{folder}/{name}", read_back=False)
    write_table(_events("delete_member", outcomes), f"{folder}/events", read_back=False)
    write_table(outcomes, f"{folder}/outcomes", read_back=False)
    return outcomes


def _events(kind: str, outcomes: DataFrame) -> DataFrame:
    """Change events of a single-kind run, numbered by request and position."""
    events = commands.kind_events(kind, outcomes)
    return events.select(
        *[c for c in commands.EVENT_COLUMNS if c != "seq"]
    ).withColumn("position", F.col("position").cast("int"))


# --- command batches ------------------------------------------------------------------------

BATCH_INPUTS = (
    "registrations", "car_requests", "point_requests", "car_deletes", "member_deletes",
    "members", "cars", "point_transactions", "presets",
)


def _batch(spark: SparkSession, tables_dir: str) -> commands.BatchResult:
    return commands.run_command_batch(*read_tables(spark, tables_dir, *BATCH_INPUTS))


def run_command_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply a mixed batch; write the final tables and the change feed; return every outcome.

    The tables count once all are written, so a run that failed can be repeated in the same folder.
    """
    return _written_batch(spark, tables_dir, VersionedStore(spark, out_dir or fresh_folder(spark, "batch")))["outcomes"]


def _written_batch(spark: SparkSession, tables_dir: str, sink: VersionedStore) -> dict[str, DataFrame]:
    """The batch's tables, feed and outcomes as written to ``sink``; written now unless an earlier run did."""
    names = ("members", "cars", "point_transactions", "registered", "change_feed", "outcomes")
    if 0 not in sink.committed():
        result = _batch(spark, tables_dir)
        registered = result.outcomes["register"].where("status = 'ok'").select("request_id", "member_id")
        parts = (result.members, result.cars, result.transactions, registered, commands.change_feed(result), commands.batch_outcomes(result))
        for name, part in zip(names, parts):
            sink.write(name, part, 0)
        sink.commit(0)
    return {name: spark.read.parquet(sink.path(name, 0, sink.runs()[0])) for name in names}


def points_reconciliation_after_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check on the written tables that a mixed batch moved every balance by what it added to the ledger."""
    written = _written_batch(spark, tables_dir, VersionedStore(spark, out_dir or fresh_folder(spark, "batch")))
    members, tx = read_tables(spark, tables_dir, "members", "point_transactions")
    return commands.points_reconciliation(members, tx, written["members"], written["point_transactions"], written["registered"])


def command_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commands.command_outcome_summary(_batch(spark, tables_dir))


def change_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None, batch_id: int = 0) -> DataFrame:
    """Number the batch's change events and append them to the folder ``out_dir``; returns the batch's feed.

    Events count once their batch is marked as finished. A rerun with a finished ``batch_id`` writes
    nothing, so every batch is in the folder exactly once however often its job is restarted.
    """
    return _appended_feed(VersionedStore(spark, out_dir or fresh_folder(spark, "change_feed")), batch_id, lambda: _batch(spark, tables_dir))


def _appended_feed(sink: VersionedStore, batch_id: int, batch: Callable[[], commands.BatchResult]) -> DataFrame:
    if batch_id not in sink.committed():
        feed = commands.change_feed(batch())
        # Files hold ranges of seq, so that streams over them start with the first events.
        sink.write("events", feed.repartitionByRange(8, "seq").sortWithinPartitions("seq"), batch_id)
        sink.commit(batch_id)
    return sink.spark.read.parquet(sink.path("events", batch_id, sink.runs()[batch_id]))


def restore_from_api_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the raw request log on the snapshot; write the restored tables and the quarantined requests apart."""
    restored = restore.restore_tables(*read_tables(spark, tables_dir, "api_log", "members", "cars", "point_transactions"))
    folder = out_dir or fresh_folder(spark, "restored")
    write_table(restored.members, f"{folder}/members", read_back=False)
    write_table(restored.cars, f"{folder}/cars", read_back=False)
    write_table(restored.transactions, f"{folder}/point_transactions", read_back=False)
    write_table(restored.quarantined, f"{folder}/quarantined", read_back=False)
    return restored.outcomes


# --- streams ----------------------------------------------------------------------------------
# Each stream job reads its log with a file stream (the table's file or folder),
# processes everything available, and returns what it wrote. Work folders are
# fresh sub-folders of the shared checkpoint folder unless ``work_dir`` is given.


def stream_throttle(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    from pitstop.streaming import login

    work = work_dir or fresh_folder(spark, "stream_throttle")
    login.stream_throttle(spark, table_path(tables_dir, "api_log"), work)
    return login.labels(spark, work)


def _stream_points(spark: SparkSession, tables_dir: str, work_dir: str | None) -> str:
    from pitstop.streaming import points as spoints

    work = work_dir or fresh_folder(spark, "stream_points")
    members, presets, tx = read_tables(spark, tables_dir, "members", "presets", "point_transactions")
    spoints.stream_points(spark, table_path(tables_dir, "point_requests"), members, presets, tx, work)
    return work


def stream_points(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    from pitstop.streaming import points as spoints

    return spoints.outputs(spark, _stream_points(spark, tables_dir, work_dir), "outcomes")


def stream_tier_changes(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    from pitstop.streaming import points as spoints

    return spoints.outputs(spark, _stream_points(spark, tables_dir, work_dir), "tiers")


def stream_ingest_api_log(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    from pitstop.streaming import ingest

    work = work_dir or fresh_folder(spark, "stream_ingest")
    ingest.stream_ingest_api_log(spark, table_path(tables_dir, "api_log"), work)
    return ingest.classified(spark, work)


def stream_daily_points_flow(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    from pitstop.streaming import ledger_flow

    work = work_dir or fresh_folder(spark, "stream_daily_flow")
    ledger_flow.stream_daily_points_flow(spark, table_path(tables_dir, "point_transactions"), work)
    return ledger_flow.daily_view(spark, work)


def stream_registrations(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    from pitstop.streaming import registry as sreg

    work = work_dir or fresh_folder(spark, "stream_registrations")
    members, cars = read_tables(spark, tables_dir, "members", "cars")
    sreg.stream_registrations(spark, table_path(tables_dir, "registrations"), members, cars, work)
    return sreg.outcomes(spark, work, "register")


def stream_add_cars(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    from pitstop.streaming import registry as sreg

    work = work_dir or fresh_folder(spark, "stream_add_cars")
    members, cars = read_tables(spark, tables_dir, "members", "cars")
    sreg.stream_add_cars(spark, table_path(tables_dir, "car_requests"), members, cars, work)
    return sreg.outcomes(spark, work, "add_car")


def stream_car_deletes(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Delete cars as requests arrive; write the remaining cars and one event per deleted car."""
    from pitstop.streaming import deletions

    work = work_dir or fresh_folder(spark, "stream_car_deletes")
    cars = read_table(spark, tables_dir, "cars")
    deletions.stream_deletions(spark, table_path(tables_dir, "car_deletes"), "car_deletes", work)
    outcomes = deletions.car_outcomes(spark, work, cars)
    deletions.write_tables(spark, work, {"cars": registry.remaining_cars(cars, outcomes), "events": _events("delete_car", outcomes)})
    return outcomes


def stream_member_deletes(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Delete members as requests arrive; write what remains of each table and one event per request."""
    from pitstop.streaming import deletions

    work = work_dir or fresh_folder(spark, "stream_member_deletes")
    stored = dict(zip(("members", "cars", "point_transactions"), read_tables(spark, tables_dir, "members", "cars", "point_transactions")))
    deletions.stream_deletions(spark, table_path(tables_dir, "member_deletes"), "member_deletes", work)
    outcomes = deletions.member_outcomes(spark, work, *stored.values())
    remaining = {name: registry.without_members(table, outcomes) for name, table in stored.items()}
    deletions.write_tables(spark, work, remaining | {"events": _events("delete_member", outcomes)})
    return outcomes


def _feed_and_details(spark: SparkSession, tables_dir: str, work: str):
    """Run the command batch, write its change feed as files in seq ranges, return the feed folder and details."""
    from pitstop.streaming.live_views import Details

    result = _batch(spark, tables_dir)
    # A restart goes on with the files that are there.
    sink = VersionedStore(spark, f"{work}/feed")
    _appended_feed(sink, 0, lambda: result)
    registered = result.outcomes["register"]
    details = Details(
        members=registry.registered_members(registered).checkpoint(eager=True),
        cars=registry.registered_cars(registered).unionByName(registry.added_cars(result.outcomes["add_car"])).checkpoint(eager=True),
        ledger=result.ledger_rows.select("transaction_id", "member_id", "points_added", "description", "transaction_date"),
    )
    return sink.path("events", 0, sink.runs()[0]), details


def live_members(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    from pitstop.streaming import live_views

    work = work_dir or fresh_folder(spark, "live_members")
    feed_dir, details = _feed_and_details(spark, tables_dir, work)
    members, cars = read_tables(spark, tables_dir, "members", "cars")
    live_views.live_members(spark, feed_dir, members, cars, details, f"{work}/view", max_files_per_trigger=2)
    return live_views.member_view(spark, f"{work}/view")


def live_history(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    from pitstop.streaming import live_views

    work = work_dir or fresh_folder(spark, "live_history")
    feed_dir, details = _feed_and_details(spark, tables_dir, work)
    members, tx = read_tables(spark, tables_dir, "members", "point_transactions")
    live_views.live_history(spark, feed_dir, members, tx, details, f"{work}/view", max_files_per_trigger=2)
    return live_views.history_view(spark, f"{work}/view")


def live_opened_histories(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Histories of the members whose panel was opened, kept current from the request log."""
    from pitstop.streaming import opened_histories

    work = work_dir or fresh_folder(spark, "opened_histories")
    members, tx = read_tables(spark, tables_dir, "members", "point_transactions")
    opened_histories.live_opened_histories(spark, table_path(tables_dir, "api_log"), members, tx, work)
    return opened_histories.opened_histories(spark, work)


def redemption_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each member's likelihood to redeem next month from their ledger history."""
    from pitstop.operators import propensity

    members, tx = read_tables(spark, tables_dir, "members", "point_transactions")
    return propensity.redemption_propensity(members, tx)


def shared_plate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members linked through shared plates (cars and car requests), grouped transitively."""
    from pitstop.operators import plate_groups

    members, cars, requests = read_tables(spark, tables_dir, "members", "cars", "car_requests")
    return plate_groups.shared_plate_groups(members, cars, requests)
