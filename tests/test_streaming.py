"""Stream jobs over made-up landing files arriving out of order, against batch results."""

from __future__ import annotations

import datetime as dt
import tempfile

from tests import builders as b
from touchline.operators import documents as d
from touchline.operators import merge
from touchline.plans.loads import MATCH_UPDATE_COLS
from touchline.sources import store
from touchline.streaming import landing



def _landing_rows():
    """Three days of made-up matches documents; the oldest lands last."""
    def at(day, hour):
        return dt.datetime.fromisoformat(f"{day}T{hour:02d}:00:00")
    return [
        b.row("WC", "2026-06-12", "matches", {"matches": [b.match(1, status="TIMED", score=(None, None),
                                                                   winner=None), b.match(2)]},
              fetched=at("2026-06-12", 7), landed=at("2026-06-15", 9)),
        b.row("WC", "2026-06-13", "matches", {"matches": [b.match(1, status="FINISHED", score=(0, 1),
                                                                   winner="AWAY_TEAM", utc="2026-06-13T20:00:00Z")]},
              fetched=at("2026-06-13", 7), landed=at("2026-06-13", 8)),
        b.row("WC", "2026-06-14", "matches", {"matches": [b.match(3, status="SCHEDULED", score=(None, None),
                                                                   winner=None)]},
              fetched=at("2026-06-14", 7), landed=at("2026-06-14", 8)),
        b.row("WC", "2026-06-14", "teams", "{not json", fetched=at("2026-06-14", 7), landed=at("2026-06-14", 8),
              path="WC/2026-06-14/teams.json"),
        b.row("BSA", "2026-06-14", "matches", {"matches": [b.match(8, status=5)]},
              fetched=at("2026-06-14", 7), landed=at("2026-06-14", 9)),
    ]


def _land(spark, rows, folder):
    for r in sorted(rows, key=lambda r: r[5]):
        b.snapshot_frame(spark, [r]).coalesce(1).write.mode("append").parquet(folder)


def test_streamed_state_equals_ordered_upsert_and_survives_restart(spark):
    rows = _landing_rows()
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    known = d.flatten_matches(d.parse_documents(b.snapshot_frame(spark, [
        b.row("WC", "2026-05-01", "matches", {"matches": [b.match(2, utc="2030-01-01T00:00:00Z"), b.match(77)]})])))
    initial = merge.upsert(spark.createDataFrame([], d.schemas.MATCH_RECORDS), known, "id", MATCH_UPDATE_COLS, ["position"],
                           "2026-05-01 07:00:00")
    ordered = sorted(rows, key=lambda r: r[5])
    _land(spark, ordered[:2], f"{work}/landing")
    clock = iter(f"2026-06-20 00:00:0{i}" for i in range(9)).__next__
    landing.run_stream_load_matches(spark, initial, f"{work}/landing", work, files_per_trigger=1, clock=clock)
    _land(spark, ordered[2:], f"{work}/landing")
    streamed = landing.run_stream_load_matches(spark, initial, f"{work}/landing", work, files_per_trigger=1, clock=clock)

    docs = d.parse_documents(b.snapshot_frame(spark, rows))
    batch = d.flatten_matches(docs)
    expected = merge.upsert(initial, batch, "id", MATCH_UPDATE_COLS,
                            ["extraction_date", "fetched_at", "file_path", "position"], "2026-06-20 00:00:00")
    strip = ["extracted_at"]
    assert sorted(map(tuple, streamed.drop(*strip).collect())) == sorted(map(tuple, expected.drop(*strip).collect()))
    first = {r.id: r for r in streamed.collect()}
    # The late older file does not override the newer status; frozen kickoff comes from the older date.
    assert first[1].status == "FINISHED" and str(first[1].utc_date) == "2031-02-03 04:05:06"
    rejected = spark.read.parquet(f"{work}/rejected_documents").collect()
    assert [(r.file_path, r.reason) for r in rejected] == [("BSA/2026-06-14/matches.json", "wrong_type")]
    # Each row has the time of the batch that touched it last; match 77 is in no document.
    times = {i: str(r.extracted_at) for i, r in first.items()}
    assert times[77] == "2026-05-01 07:00:00" and times[1] == times[2] > times[3] >= "2026-06-20 00:00:00"

    # Running again, and even repeating the last batch, changes nothing.
    state = store.newest(spark, f"{work}/match_state")
    landing._merge_into(f"{work}/match_state", f"{work}/unused", clock)(b.snapshot_frame(spark, rows), state.batch)
    again = landing.run_stream_load_matches(spark, initial, f"{work}/landing", work, files_per_trigger=1, clock=clock)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, streamed.collect()))


def test_live_counts_and_monitor_equal_batch_results(spark):
    rows = _landing_rows()
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(spark, rows, f"{work}/landing")
    counts = landing.run_live_status_counts(spark, f"{work}/landing", work, files_per_trigger=1)
    assert sorted(map(tuple, counts.collect())) == [("WC", "FINISHED", 2), ("WC", "SCHEDULED", 1)]
    monitor = landing.run_landing_monitor(spark, f"{work}/landing", work, files_per_trigger=2)
    got = {(str(r.extraction_date), r.endpoint): (r.files, r.rejected, r.rows, r.late) for r in monitor.collect()}
    assert got == {("2026-06-12", "matches"): (1, 0, 2, 1), ("2026-06-13", "matches"): (1, 0, 1, 0),
                   ("2026-06-14", "matches"): (2, 1, 1, 0), ("2026-06-14", "teams"): (1, 1, 0, 0)}


def test_batches_write_only_what_they_change(spark):
    """Made-up matches: one document of forty, then one that changes a single match."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [b.row("WC", "2026-06-12", "matches", {"matches": [b.match(i) for i in range(40)]}),
            b.row("WC", "2026-06-13", "matches", {"matches": [b.match(7, score=(8, 8), winner="DRAW")]})]
    initial = spark.createDataFrame([], d.schemas.MATCH_RECORDS)
    for row in rows:
        _land(spark, [row], f"{work}/landing")
        state = landing.run_stream_load_matches(spark, initial, f"{work}/landing", work)
    written = spark.read.option("recursiveFileLookup", True).parquet(f"{work}/match_state/loads/batch-1-*/streamed_matches*")
    assert written.count() == 1
    assert {r.id: r.home_score for r in state.collect()}[7] == 8 and state.count() == 40


def test_a_repeated_batch_counts_no_match_twice(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    count = landing._count_current(f"{work}/observed", f"{work}/counts")
    snaps = b.snapshot_frame(spark, _landing_rows())
    for batch_id in (0, 1, 1):
        count(snaps, batch_id)
    counts = landing.latest_version(spark, f"{work}/counts")
    assert sorted(tuple(r) for r in counts.collect()) == [("WC", "FINISHED", 2), ("WC", "SCHEDULED", 1)]
