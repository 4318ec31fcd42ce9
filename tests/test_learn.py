"""Learned suggestions: held-out accuracy beats always guessing the most common label."""

from pyspark.sql import functions as F

from firmograph.operators import learn
from firmograph.plans import jobs
from firmograph.sources.registry import Registry


def _split(df, key):
    bucket = F.abs(F.xxhash64(key)) % 5
    return df.filter(bucket != 0), df.filter(bucket == 0)


def test_model_learns_word_signal(spark):
    """Made-up rows in which each label has its own words, plus shared filler words."""
    vocab = {"bakery": ["chlieb", "pekaren", "rozky"], "transport": ["kamion", "doprava", "sklad"],
             "software": ["web", "program", "data"]}
    rows = []
    for i in range(600):
        label = list(vocab)[i % 3]
        own = vocab[label]
        rows.append((i, [own[i % 3], own[(i + 1) % 3], "sro", "firma", "slovakia"][: 3 + i % 3], label))
    df = spark.createDataFrame(rows, "id int, words array<string>, label string")
    train, held = _split(df, "id")
    model = learn.fit_text_model(train, "label")
    scored = model.transform(held)
    accuracy = scored.filter(F.col("predicted") == F.col("label")).count() / held.count()
    assert accuracy > 0.95


def test_sector_model_at_least_majority(spark, sf01):
    """Registry sectors: held-out accuracy is no worse than always guessing the top sector."""
    reg = Registry(spark, sf01)
    rows = learn.sector_training_rows(reg.organizations, reg.names, reg.activities, reg.codes) \
        .filter(F.col("sector").isNotNull()) \
        .select("organization_id", "words", F.col("main_activity_code_id").cast("string").alias("code"))
    train, held = _split(rows, "organization_id")
    model = learn.fit_text_model(train, "code")
    scored = model.transform(held.select("words", "code"))
    n = held.count()
    accuracy = scored.filter(F.col("predicted") == F.col("code")).count() / n
    majority = held.groupBy("code").count().agg(F.max("count")).first()[0] / n
    assert accuracy >= majority


def test_segment_model_beats_majority(spark, sf01):
    classified = jobs.classified_published(Registry(spark, sf01))
    rows = classified.filter(F.size("keywords") > 0).select(
        "ico", F.split("haystack", " ").alias("words"), F.col("keywords")[0].alias("segment"))
    train, held = _split(rows, "ico")
    model = learn.fit_text_model(train, "segment")
    scored = model.transform(held.select("words", "segment"))
    n = held.count()
    accuracy = scored.filter(F.col("predicted") == F.col("segment")).count() / n
    majority = held.groupBy("segment").count().agg(F.max("count")).first()[0] / n
    assert accuracy > majority


def test_jobs_cover_only_unlabelled_rows(spark, sf01):
    reg = Registry(spark, sf01)
    predicted = jobs.sector_prediction(spark, sf01)
    known = reg.codes.select(F.col("id").alias("main_activity_code_id"))
    labelled = predicted.join(known, "main_activity_code_id", "left_semi")
    assert labelled.isEmpty()
    assert predicted.filter(F.col("predicted_sector").isNull()).isEmpty()
    suggestions = jobs.segment_classifier(spark, sf01)
    tagged = jobs.classified_published(reg).filter(F.size("keywords") > 0).select("ico")
    assert suggestions.join(tagged, "ico", "left_semi").isEmpty()
