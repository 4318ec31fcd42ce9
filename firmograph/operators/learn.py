"""Learned suggestions where the rules or the registry are silent.

* Segment suggestions: companies the dictionary tags teach a model which words go
  with which segment; companies no rule tags get the model's best segment.
* Sector prediction: organisations with a known sector code teach a model which
  words of names and activities go with which sector; organisations whose code is
  null or unknown get a predicted sector.

Both use the normalised text's words as hashed term counts and a multinomial naive
Bayes model (Spark ML): training is one distributed aggregation of counts per label,
scoring is a per-row projection, and the model itself is bounded by
``labels x features``. The feature rows are checkpointed once (reliable checkpoint in
the shared folder) because fitting and scoring read them several times.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmograph.functions.text import normalize_text
from firmograph.session import shared_dir

NUM_FEATURES = 1 << 16


def words(text_col) -> F.Column:
    """Words of the matching form (no empty words)."""
    return F.filter(F.split(normalize_text(text_col), " "), lambda w: w != F.lit(""))


def fit_text_model(train: DataFrame, label: str, smoothing: float = 1.0) -> PipelineModel:
    """Naive Bayes over hashed word counts of ``words``; ``label`` is a string column."""
    indexer = StringIndexer(inputCol=label, outputCol="_label", handleInvalid="skip")
    tf = HashingTF(inputCol="words", outputCol="_features", numFeatures=NUM_FEATURES)
    nb = NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_pred",
                    probabilityCol="_prob", rawPredictionCol="_raw", smoothing=smoothing,
                    modelType="multinomial")
    indexer_model = indexer.fit(train)
    back = IndexToString(inputCol="_pred", outputCol="predicted", labels=indexer_model.labels)
    return Pipeline(stages=[tf, nb, back]).fit(indexer_model.transform(train))


def _best_probability(scored: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array
    return scored.withColumn("probability", F.array_max(vector_to_array("_prob")))


def segment_suggestions(classified: DataFrame) -> tuple[DataFrame, PipelineModel]:
    """Suggested segment for every company without keywords.

    ``classified`` has ``ico``, ``haystack`` and ``keywords``. Training rows are the
    tagged companies labelled with their first (best-ranked) keyword.
    """
    shared_dir(classified.sparkSession)
    rows = classified.select("ico", F.split("haystack", " ").alias("words"), "keywords") \
        .checkpoint(eager=True)
    train = rows.filter(F.size("keywords") > 0).select("words", F.col("keywords")[0].alias("segment"))
    model = fit_text_model(train, "segment")
    todo = rows.filter(F.size("keywords") == 0).select("ico", "words")
    scored = _best_probability(model.transform(todo))
    return scored.select("ico", F.col("predicted").alias("suggested_keyword"), "probability"), model


def sector_training_rows(orgs: DataFrame, names: DataFrame, activities: DataFrame,
                         codes: DataFrame) -> DataFrame:
    """Per organisation: words of its current names and activities, and its sector (if known)."""
    cur_names = names.filter(F.col("effective_to").isNull()).select("organization_id", F.col("name").alias("t"))
    cur_acts = activities.filter(F.col("effective_to").isNull()) \
        .select("organization_id", F.col("description").alias("t"))
    texts = cur_names.unionByName(cur_acts).filter(F.col("t").isNotNull()) \
        .select("organization_id", F.explode(words("t")).alias("w"))
    # Each organisation's word multiset, reduced map-side by (organisation, word).
    counted = texts.groupBy("organization_id", "w").agg(F.count(F.lit(1)).alias("n"))
    bags = counted.groupBy("organization_id").agg(
        F.flatten(F.collect_list(F.array_repeat("w", F.col("n").cast("int")))).alias("words"))
    known = codes.select(F.col("id").alias("main_activity_code_id"), F.col("name").alias("sector"))
    labelled = orgs.select(F.col("id").alias("organization_id"), "main_activity_code_id") \
        .join(known, "main_activity_code_id", "left")
    return labelled.join(bags, "organization_id", "inner")


def sector_predictions(orgs: DataFrame, names: DataFrame, activities: DataFrame,
                       codes: DataFrame) -> tuple[DataFrame, PipelineModel]:
    """Predicted sector for organisations whose code is null or not in the lookup."""
    shared_dir(orgs.sparkSession)
    rows = sector_training_rows(orgs, names, activities, codes).checkpoint(eager=True)
    train = rows.filter(F.col("sector").isNotNull()).select("words", F.col("main_activity_code_id").cast("string").alias("code"))
    model = fit_text_model(train, "code")
    todo = rows.filter(F.col("sector").isNull()).select("organization_id", "main_activity_code_id", "words")
    scored = _best_probability(model.transform(todo))
    sector = codes.select(F.col("id").alias("predicted_code"), F.col("name").alias("predicted_sector"))
    out = scored.select("organization_id", "main_activity_code_id",
                        F.col("predicted").cast("bigint").alias("predicted_code"), "probability")
    return out.join(sector, "predicted_code", "left").select(
        "organization_id", "main_activity_code_id", "predicted_code", "predicted_sector",
        "probability"), model
