"""The partial-scrape classifier's cross-validated predictions."""

from __future__ import annotations

from revtrail.operators.scrape_quality import file_features, recall_by_class
from revtrail.plans import reports
from revtrail.sources.tables import SourceTables
from tests.conftest import tables_dir


def test_predictions_cover_completed_files(spark):
    d = tables_dir("sf0.1")
    t = SourceTables(spark, d)
    pred = reports.partial_scrape_classifier(spark, d).collect()
    done = {r.file_log_id for r in t.file_log().filter("status = 1").collect()}
    assert {r.file_log_id for r in pred} == done
    for r in pred:
        assert 0.0 <= r.score <= 1.0 and r.predicted_enabled == int(r.score >= 0.5)


def test_volume_dips_are_caught(spark):
    """Every disabled file whose history dips against both neighbours is predicted
    disabled, and enabled files are recognised."""
    d = tables_dir("sf0.1")
    t = SourceTables(spark, d)
    feats, _ = file_features(t.file_log(), t.reviews_log())
    dips = {r.file_log_id for r in feats.filter("label = 0 AND rows_dip < -0.2").collect()}
    pred = {r.file_log_id: r.predicted_enabled for r in reports.partial_scrape_classifier(spark, d).collect()}
    assert dips and all(pred[f] == 0 for f in dips)
    assert recall_by_class(reports.partial_scrape_classifier(spark, d), t.file_log())[1] >= 0.8
