"""Reports on landing times do not depend on the session time zone."""

from tables import data_dir
from snapfold.plans import landing_reports


def snapshot(spark, root):
    fresh = sorted((r["entity"], r["last_load"], r["pages_late"], r["first_fetched_at"].timestamp()) for r in landing_reports.entity_freshness(spark, root).collect())
    late = sorted((r["page_id"], r["overtaken_by"]) for r in landing_reports.late_pages(spark, root).collect())
    return fresh, late


def test_freshness_and_late_pages_ignore_session_zone(spark):
    root = data_dir("sf0.01")
    before = snapshot(spark, root)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = snapshot(spark, root)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
