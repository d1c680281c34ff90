from pyspark.sql import functions as F

from shoplake.operators.sql import sql_transform
from shoplake.sinks.documents import DocumentIndex
from shoplake.sinks.tables import append_new_keys, insert_overwrite_by_name
from shoplake.sinks.text import write_text


def test_index_replaces_whole_documents_and_generates_missing_ids(spark, scratch):
    index = DocumentIndex(spark, f"{scratch}/idx")
    index.index(spark.createDataFrame([("a", "x", 1)], "_id string, title string, n int"))
    after = index.index(spark.createDataFrame([("a", None, 2), (None, "new", 3)], "_id string, title string, n int"))
    rows = {r._id: (r.title, r.n) for r in after.collect() if r._id == "a"}
    assert rows == {"a": (None, 2)}
    assert after.where(F.col("_id") != "a").count() == 1


def test_upsert_keeps_other_fields_and_is_idempotent(spark, scratch):
    index = DocumentIndex(spark, f"{scratch}/idx")
    index.index(spark.createDataFrame([("a", "t", 5)], "_id string, title string, n bigint"))
    updates = spark.createDataFrame([("a", None), ("b", 7)], "_id string, n bigint")
    once = sorted(index.upsert(updates).collect())
    twice = sorted(index.upsert(updates).collect())
    assert once == twice
    assert {r._id: (r.title, r.n) for r in once} == {"a": ("t", 5), "b": (None, 7)}


def test_append_new_keys_adds_each_pair_once(spark, scratch):
    rows = spark.createDataFrame([("1", "A"), ("1", "A"), ("2", "B")], "id string, article_number string")
    append_new_keys(rows, f"{scratch}/t", ["id", "article_number"])
    stored = append_new_keys(rows, f"{scratch}/t", ["id", "article_number"])
    assert sorted(stored.collect()) == [("1", "A"), ("2", "B")]


def test_overwrite_by_name_and_caller_sql(spark, scratch):
    spark.sql("DROP TABLE IF EXISTS docs_target")
    spark.sql("CREATE TABLE docs_target (a string, b int) USING parquet")
    insert_overwrite_by_name(spark.createDataFrame([(1, "x")], "b int, a string"), "docs_target")
    assert spark.table("docs_target").collect()[0].asDict() == {"a": "x", "b": 1}
    docs = spark.createDataFrame([("x", 1), ("y", 2)], "a string, b int")
    got = sql_transform(spark, "SELECT a FROM {docs} WHERE b > :lo", args={"lo": 1}, docs=docs)
    assert [r.a for r in got.collect()] == ["y"]
    write_text(docs, f"{scratch}/txt", F.concat_ws(",", "a", "b"))
    assert sorted(r.value for r in spark.read.text(f"{scratch}/txt").collect()) == ["x,1", "y,2"]
    spark.sql("DROP TABLE docs_target")
