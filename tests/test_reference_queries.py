"""Each table job against its DuckDB reference query, on the regular test
tables and on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from pricewatch import jobs
from pricewatch.operators import alerts, answers, downloads, reconcile, routing, snapshots
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = {
    "clean_alerts": (jobs.clean_alerts, alerts.CLEAN_ALERTS_SQL),
    "enrich_alerts": (jobs.enrich_alerts, alerts.ENRICH_ALERTS_SQL),
    "unrouted_alerts": (jobs.unrouted_alerts, alerts.UNROUTED_ALERTS_SQL),
    "build_work_list": (jobs.build_work_list, routing.BUILD_WORK_LIST_SQL),
    "batch_specs": (jobs.batch_specs, routing.BATCH_SPECS_SQL),
    "attach_category_labels": (jobs.attach_category_labels, routing.ATTACH_CATEGORY_LABELS_SQL),
    "label_coverage": (jobs.label_coverage, routing.LABEL_COVERAGE_SQL),
    "pair_batches_with_snapshots": (jobs.pair_batches_with_snapshots, snapshots.PAIR_BATCHES_WITH_SNAPSHOTS_SQL),
    "validate_model_items": (jobs.validate_model_items, answers.VALIDATE_MODEL_ITEMS_SQL),
    "quarantined_responses": (jobs.quarantined_responses, answers.QUARANTINED_RESPONSES_SQL),
    "resume_pending_batches": (jobs.resume_pending_batches, answers.RESUME_PENDING_BATCHES_SQL),
    "retry_failed_batches": (jobs.retry_failed_batches, answers.RETRY_FAILED_BATCHES_SQL),
    "answer_coverage": (jobs.answer_coverage, answers.ANSWER_COVERAGE_SQL),
    "reconcile_report": (jobs.reconcile_report, reconcile.RECONCILE_REPORT_SQL),
    "status_summary_by_source": (jobs.status_summary_by_source, reconcile.STATUS_SUMMARY_BY_SOURCE_SQL),
    "source_coverage": (jobs.source_coverage, reconcile.SOURCE_COVERAGE_SQL),
    "dispatch_documents": (jobs.dispatch_documents, downloads.DISPATCH_DOCUMENTS_SQL),
    "latest_download": (jobs.latest_download, downloads.LATEST_DOWNLOAD_SQL),
    "load_text_documents": (jobs.load_text_documents, downloads.LOAD_TEXT_DOCUMENTS_SQL),
    "normalize_lines": (jobs.normalize_lines, downloads.NORMALIZE_LINES_SQL),
    "head_tail_lines": (jobs.head_tail_lines, downloads.HEAD_TAIL_LINES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_query(spark, name, folder):
    job, sql = CASES[name]
    root = data_dir(folder)
    assert_same(job(spark, root), sql, root)


@pytest.mark.parametrize("partitions", ["1", "3", "17"])
def test_results_do_not_depend_on_partitioning(spark, partitions):
    root = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        for name in ("reconcile_report", "batch_specs", "answer_coverage"):
            job, sql = CASES[name]
            assert_same(job(spark, root), sql, root)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
