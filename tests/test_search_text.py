import pytest

from shoplake.plans import reference_sql, search, text
from tests.oracle import assert_same

SEARCH = ["sale_detail_search_total", "sale_detail_search_page", "sale_detail_search_facets",
          "keyword_match_sales"]
TEXT = ["tokenize_lines", "word_count_top_approx", "distinct_line_intersection"]
ORDERED = {"sale_detail_search_page", "sale_detail_search_facets", "word_count_top_approx"}


def test_word_count_matches_sql_and_writes_lines(spark, sf001, scratch):
    counts = text.word_count(spark, sf001, output=f"{scratch}/wc")
    assert_same(counts, reference_sql("word_count"), sf001)
    saved = spark.read.text(f"{scratch}/wc")
    assert saved.count() == counts.count()


def test_space_tokens_follow_line_split_rules(spark):
    from pyspark.sql import functions as F
    from shoplake.functions.text import space_tokens
    df = spark.createDataFrame([(" a  b  ",), ("",), ("   ",), ("x\ty",)], "value string")
    got = [r.t for r in df.select(space_tokens("value").alias("t")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["x\ty"]]


def test_daily_hits_equal_day_total(spark, sf001):
    daily = {r.sale_date: r.hits for r in search.keyword_match_sales(spark, sf001).collect()}
    for day in list(daily)[:3]:
        total = search.sale_detail_search_total(spark, sf001, day=day).first()["total"]
        assert total == daily[day]
