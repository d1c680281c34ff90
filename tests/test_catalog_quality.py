import pytest

from shoplake.plans import catalog, quality, reference_sql, retirement
from tests.oracle import assert_same

ORDERED = {"sku_snapshot_preview", "sku_catalog_page", "facet_counts"}
CATALOG = ["sku_snapshot_on_day", "sku_snapshot_preview", "sku_catalog_page", "facet_counts",
           "aged_skus", "dormant_skus", "active_skus", "skus_with_item_status"]
QUALITY = ["version_ties", "late_log_rows", "unknown_skus", "duplicate_purchase_numbers",
           "snapshot_key_conflicts"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUALITY)
def test_quality_jobs_match_sql(spark, data_root, folder, name):
    root = f"{data_root}/{folder}"
    assert_same(getattr(quality, name)(spark, root), reference_sql(name), root)


def test_changed_rules_match_sql(spark, sf001):
    assert_same(retirement.changed_rules_on_day(spark, sf001), reference_sql("changed_rules_on_day"), sf001)


def test_dormant_and_active_are_disjoint(spark, sf001):
    d = catalog.dormant_skus(spark, sf001, months=12)
    a = catalog.active_skus(spark, sf001, months=12)
    assert d.join(a, "article_number").count() == 0
