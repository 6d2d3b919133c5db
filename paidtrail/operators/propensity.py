"""Purchase propensity: a scorer of how likely a lead is to end in a purchase.

Features per lead (one row per distinct lead_id):

* channel and campaign of the latest paid visit at or before the lead
  (lead-level last paid click), "none" when there is none;
* the requested learning format;
* timing: hour and ISO weekday of creation, whole days from that click to the
  lead (-1 without a click);
* the number of distinct paid visits before the lead.

Closed leads (status 142 = purchase, 143 = lost) are the labelled set; every
other status is open and gets scored.  The model is a Spark ML pipeline
(string indexing, one-hot encoding, logistic regression), so training and
scoring run as distributed Spark jobs over the whole lead table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paidtrail.functions import elapsed_days, iso_weekday
from paidtrail.operators.attribution import lead_level_last_paid_click
from paidtrail.operators.paths import paid_touches_before_lead

PURCHASE, LOST = 142, 143
CATEGORICAL = ["utm_source", "utm_medium", "utm_campaign", "learning_format"]
NUMERIC = ["created_hour", "created_weekday", "days_from_click", "paid_touches"]


def lead_features(sessions_full: DataFrame, leads_full: DataFrame) -> DataFrame:
    """One row per distinct lead_id: lead_id, visitor_id, status_id, label (1.0 for a
    purchase, 0.0 for lost, NULL while open) and the feature columns."""
    core = leads_full.select("visitor_id", "lead_id", "created_at", "amount", "closing_reason", "status_id")
    sessions = sessions_full.select("visitor_id", "visit_date", "source", "medium", "campaign")
    clicks = lead_level_last_paid_click(sessions, core).select(
        "lead_id", F.col("visit_date").alias("_click"), "utm_source", "utm_medium", "utm_campaign")
    touches = paid_touches_before_lead(sessions_full, core).select("lead_id", "paid_touches")
    base = leads_full.dropDuplicates(["lead_id"]).select(
        "lead_id", "visitor_id", "status_id", "created_at", "learning_format")
    joined = base.join(clicks, "lead_id", "left").join(touches, "lead_id", "left")
    return joined.select(
        "lead_id", "visitor_id", "status_id",
        F.when(F.col("status_id") == PURCHASE, 1.0).when(F.col("status_id") == LOST, 0.0).alias("label"),
        *[F.coalesce(F.col(c), F.lit("none")).alias(c) for c in CATEGORICAL],
        F.hour("created_at").cast("double").alias("created_hour"),
        iso_weekday("created_at").cast("double").alias("created_weekday"),
        F.coalesce(elapsed_days("_click", "created_at"), F.lit(-1)).cast("double").alias("days_from_click"),
        F.coalesce("paid_touches", F.lit(0)).cast("double").alias("paid_touches"))


def propensity_pipeline(reg_param: float = 0.01) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def train_propensity(features: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit the pipeline on the closed leads."""
    return propensity_pipeline(reg_param).fit(features.where(F.col("label").isNotNull()))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """lead_id, visitor_id, status_id, purchase_probability for the given leads."""
    scored = model.transform(features)
    return scored.select("lead_id", "visitor_id", "status_id",
                         vector_to_array("probability")[1].alias("purchase_probability"))


def held_out_auc(features: DataFrame, test_fraction: float = 0.25, seed: int = 7) -> float:
    """Area under the ROC curve on a random held-out share of the closed leads."""
    closed = features.where(F.col("label").isNotNull())
    train, test = closed.randomSplit([1 - test_fraction, test_fraction], seed)
    model = propensity_pipeline().fit(train)
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction") \
        .evaluate(model.transform(test))


def purchase_propensity_model(sessions_full: DataFrame, leads_full: DataFrame) -> DataFrame:
    """Train on closed leads and score every open lead (one row per open lead_id)."""
    features = lead_features(sessions_full, leads_full)
    model = train_propensity(features)
    return score(model, features.where(F.col("label").isNull()))
