"""Streaming jobs: input arrives as several files in two waves, the stream
restarts from its checkpoint in between, and the final result must equal the
reference query over the whole table with no row counted twice."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from pricewatch import jobs
from pricewatch.streaming import incremental as st
from tests.conftest import data_dir
from tests.oracle import assert_same

STATIC = ("alerts", "series_catalog", "scrape_matchings", "source_profiles", "category_assignments")


def stage(source: str, table: str, order_by: str, parts: int = 4):
    """A fresh tables folder where ``table`` is a landing folder of files in
    ``order_by`` order; returns (root, list of file paths not yet landed)."""
    root = tempfile.mkdtemp(prefix="landing-")
    for name in STATIC:
        shutil.copy(os.path.join(source, f"{name}.parquet"), root)
    t = pq.read_table(os.path.join(source, f"{table}.parquet")).sort_by(order_by)
    os.makedirs(os.path.join(root, table))
    pending = []
    step = max(1, -(-t.num_rows // parts))
    for i in range(0, t.num_rows, step):
        path = os.path.join(root, f"{table}-part-{i:06d}.parquet")
        pq.write_table(t.slice(i, step), path)
        pending.append(path)
    return root, pending


def land(root: str, table: str, paths):
    for p in paths:
        shutil.move(p, os.path.join(root, table, os.path.basename(p)))


CASES = {
    "stream_latest_snapshots": ("snapshots", "loaded_at", st.STREAM_LATEST_SNAPSHOTS_SQL),
    "stream_validated_items": ("model_responses", "requested_at", st.STREAM_VALIDATED_ITEMS_SQL),
    "stream_latest_answers": ("model_responses", "response_id", st.STREAM_LATEST_ANSWERS_SQL),
    "stream_reconcile_report": ("model_responses", "requested_at", st.STREAM_RECONCILE_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_restarts_and_matches_whole_table(spark, name):
    table, order_by, sql = CASES[name]
    source = data_dir("sf0.01")
    root, pending = stage(source, table, order_by)
    job = getattr(jobs, name)
    land(root, table, pending[:2])
    first = job(spark, root).count()
    assert first > 0
    land(root, table, pending[2:])
    result = job(spark, root)
    assert_same(result, sql, source)


def test_late_snapshot_never_replaces_newer_page(spark):
    """Arrival order is reversed: the newest pages land first, older ones late."""
    source = data_dir("sf0.01")
    root, pending = stage(source, "snapshots", "fetched_at")
    land(root, "snapshots", pending[-1:])
    jobs.stream_latest_snapshots(spark, root).count()
    land(root, "snapshots", pending[:-1])
    assert_same(jobs.stream_latest_snapshots(spark, root), st.STREAM_LATEST_SNAPSHOTS_SQL, source)


def test_validation_quarantines_rejects_once(spark):
    source = data_dir("odd")
    root, pending = stage(source, "model_responses", "response_id", parts=3)
    land(root, "model_responses", pending)
    q1 = jobs.stream_quarantined_responses(spark, root)
    ids = [r.response_id for r in q1.collect()]
    assert ids and len(ids) == len(set(ids))
    again = jobs.stream_quarantined_responses(spark, root).count()
    assert again == len(ids)


def test_mail_stream_tracks_latest_message_per_source(spark):
    source = data_dir("sf0.01")
    root, pending = stage(source, "mail_archive", "received_at", parts=3)
    land(root, "mail_archive", pending[:1])
    jobs.stream_source_messages(spark, root).count()
    land(root, "mail_archive", pending[1:])
    got = sorted(tuple(r) for r in jobs.stream_source_messages(spark, root).collect())
    want = sorted(tuple(r) for r in jobs.latest_source_message(spark, source).collect())
    assert got == want and got
