"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, UnivariateFeatureSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.llm.common import shared_folder, stored


def with_terms(docs: DataFrame) -> DataFrame:
    """Add `terms`: the distinct words of `text` in lower case, and their first letters.

    First letters catch inflected and compound forms. A null text has no terms.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(r"\p{L}+"), F.lit(0)))
    starts = [F.transform(F.filter("words", lambda w: F.char_length(w) > n), lambda w: F.concat(F.lit("^"), F.substring(w, 1, n))) for n in (4, 5)]
    return docs.withColumn("words", words).withColumn("terms", F.array_distinct(F.concat("words", *starts))).drop("words")


def learn_toxicity(
    labelled: DataFrame, most_rows: int = 20_000, buckets: int = 2**18, terms: int = 400, seed: int = 5
) -> PipelineModel | None:
    """Fit the model on `text` and `label` (0 or 1); rows without a label are left out.

    At most about `most_rows` rows are used, drawn evenly. Terms are hashed into `buckets`;
    the `terms` buckets that tell the labels apart best enter the factorization machine,
    which learns a weight for each and for each pair. None unless both labels occur.
    """
    labelled = labelled.where("label is not null").select("text", F.col("label").cast("double").alias("label"))
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    share = most_rows / sum(counts.values())
    # Chosen by content, so a task that runs again draws the same rows.
    drawn = labelled if share >= 1 else labelled.where(F.pmod(F.xxhash64("text"), F.lit(10**6)) < int(share * 10**6))
    # The machine passes over the rows once per step, so their number of tasks is what counts.
    rows = stored(with_terms(drawn).select("terms", "label")).coalesce(4)
    selector = UnivariateFeatureSelector(featuresCol="hashed", outputCol="features", labelCol="label", selectionMode="numTopFeatures")
    selector.setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(terms)
    machine = FMClassifier(labelCol="label", factorSize=4, stepSize=0.1, maxIter=120, regParam=1e-4, initStd=0.01, seed=seed)
    hashed = HashingTF(inputCol="terms", outputCol="hashed", binary=True, numFeatures=buckets)
    path = shared_folder(labelled.sparkSession)
    Pipeline(stages=[hashed, selector, machine]).fit(rows).save(path)
    # As loaded, the model is without its training summary, which holds the session and can't go to tasks.
    return PipelineModel.load(path)


def score_toxicity(docs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Per input row `doc` (all input columns as a struct) and `score`, from 0 to 1.

    Only `text` enters the score. Without a model every score is 0.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    if model is None:
        return rows.withColumn("score", F.lit(0.0))
    scored = model.transform(with_terms(rows.withColumn("text", F.col("doc.text"))).drop("text"))
    return scored.select("doc", vector_to_array("probability")[1].alias("score"))
