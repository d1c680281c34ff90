"""Judge documents by several categories with a chain of linear classifiers.

Each category has a logistic regression on hashed words and on the probabilities of the
categories before it. For training, those probabilities are out of fold: a document's own label
never helped to produce them, so later models see inputs as uncertain as those of new texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, UnivariateFeatureSelector, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.common import documents, stored, text_or_empty

CATEGORIES = ("low_quality", "toxic")
TRAINING_ROWS = 20_000
FOLDS = 3
WORD_SLOTS = 1 << 16
CHANCE = 0.0003  # of choosing a word that has nothing to do with a category
THRESHOLD = 0.5


def word_features(docs: DataFrame) -> DataFrame:
    """Add words, a sparse vector of which hashed words occur, in lower case, and length, the log of their number."""
    split = docs.withColumn("word list", F.array_distinct(F.split(F.lower(text_or_empty()), r"[^\p{L}]+")))
    hashed = HashingTF(inputCol="word list", outputCol="words", numFeatures=WORD_SLOTS, binary=True).transform(split)
    return hashed.withColumn("length", F.log1p(F.size("word list"))).drop("word list")


def _steps(category: str, before: Sequence[str]) -> Pipeline:
    """Choose the words that say most about a category, add the earlier probabilities, fit a linear model."""
    words = (UnivariateFeatureSelector(featuresCol="words", outputCol="chosen", labelCol=category, selectionMode="fpr")
             .setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(CHANCE))
    inputs = VectorAssembler(inputCols=["chosen", "length", *[f"p_{c}" for c in before]], outputCol="inputs")
    return Pipeline(stages=[words, inputs, LogisticRegression(featuresCol="inputs", labelCol=category, regParam=0.001, maxIter=25)])


def _fit(steps: Pipeline, data: DataFrame, category: str) -> PipelineModel | float:
    """A fitted model; where all labels are alike, their value, and 0 where there are none."""
    seen = data.agg(F.min(category).alias("least"), F.max(category).alias("most")).head()
    return steps.fit(data) if seen.least != seen.most else float(seen.least or 0)


def _apply(model: PipelineModel | float, df: DataFrame, category: str) -> DataFrame:
    """Add p_<category>, the model's probability."""
    if isinstance(model, float):
        return df.withColumn(f"p_{category}", F.lit(model))
    scored = model.transform(df).withColumn(f"p_{category}", vector_to_array("probability")[1])
    return scored.drop("chosen", "inputs", "rawPrediction", "probability", "prediction")


def train_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str] = CATEGORIES,
                max_rows: int = TRAINING_ROWS, folds: int = FOLDS) -> list[PipelineModel | float]:
    """Fit one model per category, in order, on at most ``max_rows`` labelled documents.

    ``docs`` has doc_id and text, ``labels`` doc_id and a 0/1 column per category. The labelled
    documents with the lowest hash of doc_id are chosen by id alone; only their texts are looked up.
    Rows without text or with a missing label teach nothing. A category whose labels are all alike gets
    their value as its probability, and 0 if there are none.
    """
    known = labels.select("doc_id", *categories).dropna().distinct()
    ids = (known.select("doc_id").distinct().join(docs.where("text IS NOT NULL").select("doc_id"), "doc_id", "left_semi")
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    chosen = stored(known.join(F.broadcast(ids), "doc_id", "left_semi"), "chain-labels")
    # At most max_rows ids, each with a row per combination of labels.
    rows = docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id")
    data = stored(word_features(rows).select("words", "length", *[F.col(c).cast("double") for c in categories],
                                             F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(folds)).alias("fold")), "chain-training")
    models = []
    for k, category in enumerate(categories):
        steps = _steps(category, categories[:k])
        models.append(_fit(steps, data, category))
        if k + 1 < len(categories):
            held_out = [_apply(_fit(steps, data.filter(F.col("fold") != f), category), data.filter(F.col("fold") == f), category) for f in range(folds)]
            data = stored(reduce(DataFrame.unionByName, held_out), "chain-training")
    return models


def judge(docs: DataFrame, models: Sequence[PipelineModel | float], categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """Add p_<category> for every category to (doc_id, text); a null text is judged as an empty one."""
    scored = word_features(docs.select("doc_id", "text"))
    for category, model in zip(categories, models):
        scored = _apply(model, scored, category)
    return scored.drop("words", "length")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents judged toxic, with their probabilities, learned from the labels table."""
    docs = documents(spark, root)
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet").select(
        "doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    models = train_chain(docs, labels)
    found = judge(docs, models).filter(F.col("p_toxic") >= THRESHOLD)
    return found.select("doc_id", F.lit(True).alias("toxic"), "p_low_quality", "p_toxic")
