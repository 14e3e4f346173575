"""A learned language classifier: multinomial naive Bayes over hashed word counts, in Spark ML.

Training counts words per language across the labelled articles (a distributed aggregation in
MLlib), and prediction is a per-row dot product, so both scale with the article table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LANGUAGES = ["fr", "en", "ar", "es", "de"]
MIN_CHARS = 30
FEATURES = 1 << 18
# Words, lower-cased: maximal runs of letters.
WORDS = r"\p{L}+"


def with_words(df: DataFrame, text: str = "content") -> DataFrame:
    return df.withColumn("_words", F.regexp_extract_all(F.lower(F.col(text)), F.lit(WORDS), 0))


def labelled(silver: DataFrame, declared: str = "declared") -> DataFrame:
    """Rows whose lower-cased declared language is a known code and agrees with the rule's label."""
    d = F.lower(F.col(declared))
    return silver.filter(d.isin(LANGUAGES) & (d == F.col("language"))).withColumn("label_code", d)


def split(df: DataFrame, holdout_every: int = 5) -> tuple[DataFrame, DataFrame]:
    """A deterministic split by article id: one in ``holdout_every`` ids is held out."""
    bucket = F.pmod(F.xxhash64(F.coalesce("article_id", F.lit(""))), F.lit(holdout_every))
    return df.filter(bucket != 0), df.filter(bucket == 0)


def train(rows: DataFrame) -> PipelineModel:
    indexer = StringIndexer(inputCol="label_code", outputCol="label", stringOrderType="alphabetAsc")
    tf = HashingTF(inputCol="_words", outputCol="features", numFeatures=FEATURES)
    nb = NaiveBayes(modelType="multinomial", smoothing=1.0, featuresCol="features", labelCol="label")
    return Pipeline(stages=[indexer, tf, nb]).fit(with_words(rows))


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Predicted language per row; text under 30 characters is 'unknown'."""
    indexer, hashing, bayes = model.stages
    back = IndexToString(inputCol="prediction", outputCol="_code", labels=indexer.labels)
    scored = back.transform(bayes.transform(hashing.transform(with_words(rows))))
    short = F.col("content").isNull() | (F.length("content") < MIN_CHARS)
    return scored.withColumn("predicted", F.when(short, F.lit("unknown")).otherwise(F.col("_code")))
