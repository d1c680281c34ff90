import pytest
from pyspark.sql import functions as F

from shoplake.functions.json import scrub_line_breaks
from shoplake.operators import documents as D
from shoplake.plans import documents, listings, reference_sql
from tests.oracle import assert_same

EXACT = ["scrub_line_breaks", "document_count", "document_parse_drop_malformed", "listing_tag_facets",
         "table_to_index"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", EXACT)
def test_document_jobs_match_sql(spark, data_root, folder, name):
    root = f"{data_root}/{folder}"
    assert_same(getattr(documents, name)(spark, root), reference_sql(name), root)


def test_publishing_twice_equals_once(spark, sf001, scratch):
    once = listings.listing_counts_refresh(spark, sf001, index=f"{scratch}/index")
    rows = sorted(once.collect())
    again = listings.listing_counts_refresh(spark, sf001, index=f"{scratch}/index")
    assert sorted(again.collect()) == rows


def test_missing_index_counts_zero(spark, sf001):
    assert documents.document_count(spark, sf001, index="no_such_index").collect()[0] == (0, 0, 0)


def test_scrub_cases(spark):
    rows = [("1", r'{"t":"a\r\nb"}'), ("2", r'{"t":"C:\\new"}'), ("3", r'{"t":"x\\\nz"}'), ("4", r'{"t":"\n\n"}')]
    df = spark.createDataFrame(rows, "_id string, source string")
    got = {r._id: r.source for r in df.select("_id", scrub_line_breaks("source").alias("source")).collect()}
    assert got == {"1": '{"t":"a  b"}', "2": r'{"t":"C:\\new"}', "3": '{"t":"x\\\\ z"}', "4": '{"t":"  "}'}
    twice = df.select("_id", scrub_line_breaks(scrub_line_breaks("source")).alias("source"))
    assert {r._id: r.source for r in twice.collect()} == got


def test_parse_inferred_keeps_malformed(spark, sf001):
    df = documents.document_parse_inferred(spark, sf001)
    assert "_corrupt_record" in df.columns
    bad = df.where(F.col("_corrupt_record").isNotNull()).count()
    counts = documents.document_count(spark, sf001).first()
    assert bad == counts["rejected"]
    assert df.count() == counts["documents"]
