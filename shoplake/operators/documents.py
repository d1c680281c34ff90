"""Cleaning, validating and parsing JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.functions.json import STRICT_JSON_OPTIONS, is_json_object, json_object, scrub_line_breaks
from shoplake.session import job_folder

CORRUPT = "_corrupt_record"

# The fixed listing-document schema.
LISTING_COLUMNS = ("_id string, id string, seller_sku string, title string, price double, currency string, "
                   "tags array<string>, attrs struct<color:string,size:string,weight_g:bigint>, "
                   "order_24H_count bigint, order_last_7d_count bigint, order_last_14d_count bigint, "
                   "order_last_30d_count bigint, updated_at timestamp_ntz")
COUNTERS = ("order_24H_count", "order_last_7d_count", "order_last_14d_count", "order_last_30d_count")


def scrub(docs: DataFrame) -> DataFrame:
    """Documents with escaped line breaks in their JSON text turned into spaces."""
    return docs.select("_id", scrub_line_breaks("source").alias("source"))


def loaded(docs: DataFrame) -> DataFrame:
    """Scrubbed documents that are one valid JSON object; the rest are rejected."""
    return scrub(docs).where(is_json_object("source"))


def load_counts(docs: DataFrame) -> DataFrame:
    """One row: documents scanned, loaded (valid after scrubbing) and rejected, in one pass."""
    valid = is_json_object(scrub_line_breaks("source"))
    return docs.agg(F.count(F.lit(1)).alias("documents"), F.count_if(valid).alias("loaded")).select(
        "documents", "loaded", (F.col("documents") - F.col("loaded")).alias("rejected"))


def infer_schema(spark: SparkSession, docs: DataFrame) -> StructType:
    """One schema inferred from every document, as the JSON reader infers it.

    The documents are staged once as JSON lines in a new folder under the shared
    folder (raw line breaks, which valid JSON only has between tokens, become
    spaces) and the reader infers over all of them.
    """
    staged = job_folder(spark, "json-staging")
    docs.select(F.regexp_replace("source", "[\r\n]", " ").alias("value")).write.text(staged)
    reader = spark.read
    for key, value in STRICT_JSON_OPTIONS.items():
        reader = reader.option(key, value)
    return reader.option("samplingRatio", "1.0").json(staged).schema


def parse_with(docs: DataFrame, schema: StructType, keep_corrupt: bool = True) -> DataFrame:
    """Parse ``source`` under ``schema``; malformed text lands in ``_corrupt_record``."""
    fields = [f for f in schema.fields if f.name != CORRUPT]
    full = StructType(list(fields)).add(CORRUPT, "string")
    options = dict(STRICT_JSON_OPTIONS, mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT)
    parsed = docs.select("_id", F.from_json("source", full, options).alias("doc"))
    cols = [F.col(f"doc.`{f.name}`").alias(f.name) for f in fields]
    if keep_corrupt:
        cols.append(F.col(f"doc.{CORRUPT}").alias(CORRUPT))
    return parsed.select("_id", *cols)


def drop_malformed(docs: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``source`` under a given schema and drop documents that do not parse."""
    parsed = parse_with(docs, schema, keep_corrupt=True)
    return parsed.where(F.col(CORRUPT).isNull()).drop(CORRUPT)


def _json_int(v, path: str):
    """A JSON integer at ``path`` as bigint, else null."""
    return F.when(F.schema_of_variant(F.try_variant_get(v, path, "variant")).isin(
        "BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(v, path, "bigint"))


def parse_listings(docs: DataFrame) -> DataFrame:
    """Listing documents under the fixed listing schema; documents that are not one JSON object drop."""
    typed = docs.select("_id", json_object("source").alias("v")).where(F.col("v").isNotNull())
    v = F.col("v")

    def text(path):
        return F.try_variant_get(v, path, "string")

    price_kind = F.schema_of_variant(F.try_variant_get(v, "$.price", "variant"))
    price_text = text("$.price")
    price = (F.when(price_kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
                    | price_kind.startswith("DECIMAL"), F.try_variant_get(v, "$.price", "double"))
             .when((price_kind == "STRING") & price_text.rlike(r"^\s*[-+]?(\d+\.?\d*|\.\d+)\s*$"),
                   F.trim(price_text).cast("double")))
    tags = F.transform(
        F.filter(F.try_variant_get(v, "$.tags", "array<variant>"),
                 lambda x: F.schema_of_variant(x) == "STRING"),
        lambda x: F.variant_get(x, "$", "string"))
    attrs_kind = F.schema_of_variant(F.try_variant_get(v, "$.attrs", "variant"))
    attrs = F.when(attrs_kind.startswith("OBJECT"), F.struct(
        text("$.attrs.color").alias("color"), text("$.attrs.size").alias("size"),
        _json_int(v, "$.attrs.weight_g").alias("weight_g")))
    updated = F.try_to_timestamp(text("$.updated_at"), F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
    return typed.select(
        "_id", text("$.id").alias("id"), text("$.seller_sku").alias("seller_sku"),
        text("$.title").alias("title"), price.alias("price"), text("$.currency").alias("currency"),
        tags.alias("tags"), attrs.alias("attrs"),
        *[_json_int(v, f"$.{c}").alias(c) for c in COUNTERS],
        updated.alias("updated_at"))


def tag_facets(docs: DataFrame) -> DataFrame:
    """Listings per tag over loaded documents; a tag repeated in one document counts once."""
    v = json_object("source")
    tags = F.filter(F.try_variant_get(v, "$.tags", "array<variant>"),
                    lambda x: F.schema_of_variant(x) == "STRING")
    pairs = (loaded(docs)
             .select("_id", F.explode(F.array_distinct(F.transform(
                 tags, lambda x: F.variant_get(x, "$", "string")))).alias("tag"))
             .distinct())
    return pairs.groupBy("tag").agg(F.count(F.lit(1)).alias("listings"))


def counter_findings(documents: DataFrame, expected: DataFrame) -> DataFrame:
    """Listings whose document is missing, invalid or has counters other than the expected ones.

    ``documents`` hold ``_id``, ``valid`` and the four counters, ``expected`` the counters by ``id``;
    a listing without expected counters should have zeros. ``stale_fields`` names the counters that differ.
    """
    both = documents.alias("d").join(expected.alias("e"), F.col("d._id") == F.col("e.id"), "full")
    stale = F.filter(F.array(*[F.when(~F.col(f"d.{c}").eqNullSafe(F.coalesce(f"e.{c}", F.lit(0))), F.lit(c)) for c in COUNTERS]),
                     lambda c: c.isNotNull())
    finding = (F.when(F.col("d._id").isNull(), "missing").when(~F.col("d.valid"), "invalid").when(F.size(stale) > 0, "stale"))
    return (both.select(F.coalesce("d._id", "e.id").alias("id"), finding.alias("finding"), stale.alias("stale_fields"))
            .where("finding IS NOT NULL")
            .withColumn("stale_fields", F.when(F.col("finding") == "stale", F.col("stale_fields"))))


def checked_counters(docs: DataFrame) -> DataFrame:
    """Per raw document: whether it is valid after scrubbing, and its counters where they are JSON integers."""
    parsed = docs.select("_id", json_object(scrub_line_breaks("source")).alias("v"))
    return parsed.select("_id", F.col("v").isNotNull().alias("valid"), *[_json_int(F.col("v"), f"$.{c}").alias(c) for c in COUNTERS])
