"""Brewery-type imputation with a Spark ML text classifier.

Records with a type train a multinomial naive Bayes model on hashed word and character
features of name, city and location; records whose type is null or blank get the model's
prediction. Types are compared trimmed and lower-cased, so "Micro" and "micro " train the
same class.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.functions.text import canonical_key


def feature_text():
    """Name words plus city and location tokens, lower-cased."""
    return F.lower(F.concat_ws(
        " ", F.coalesce(F.col("name"), F.lit("")),
        F.concat(F.lit("city_"), F.coalesce(F.col("city"), F.lit(""))),
        F.concat(F.lit("loc_"), F.coalesce(F.col("state_province"), F.lit("")))))


def _prepared(curated: DataFrame) -> DataFrame:
    t = canonical_key(F.col("brewery_type"))
    return curated.select("source", "run_date", "id", "name", "city", "state_province",
                          "brewery_type", F.when(t != "", t).alias("type_key"),
                          feature_text().alias("text"))


def type_model_pipeline(num_features: int = 1 << 16) -> Pipeline:
    """Label indexing, tokenizing, hashing and naive Bayes, fit on rows with a type."""
    return Pipeline(stages=[
        StringIndexer(inputCol="type_key", outputCol="label"),
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}_]+"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0),
    ])


def fit_type_model(curated: DataFrame) -> PipelineModel:
    """Train on rows with a non-blank type."""
    data = _prepared(curated)
    return type_model_pipeline().fit(data.where(F.col("type_key").isNotNull()))


def predict_types(model: PipelineModel, data: DataFrame) -> DataFrame:
    """Apply the fitted feature stages and classifier (not the label indexer, which needs a
    known type) and decode the predicted label."""
    indexer, *rest = model.stages
    scored = PipelineModel(stages=rest).transform(data)
    decode = IndexToString(inputCol="prediction", outputCol="predicted_type",
                           labels=indexer.labels)
    return decode.transform(scored).withColumn(
        "confidence", F.array_max(vector_to_array(F.col("probability"))))


def impute_missing_type(curated: DataFrame, model: PipelineModel | None = None) -> DataFrame:
    """Rows whose type is null or blank, with the predicted type and its probability."""
    model = model or fit_type_model(curated)
    todo = _prepared(curated).where(F.col("type_key").isNull())
    return predict_types(model, todo).select(
        "source", "run_date", "id", "name", "brewery_type", "predicted_type", "confidence")
