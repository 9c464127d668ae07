"""Hire-outcome model: the chance that an application ends in a hire.

Features come from the job (department), the channel (application source)
and timing (apply month and weekday, days since the posting).  Labels are
whether the application has a hire event.  Training uses the applications
filed before a cutoff date; later applications are held out, as they would
be in production.  Everything runs in Spark ML, distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.functions.dates import clean_date
from talentflow.operators.hiring import time_to_hire_per_application
from talentflow.operators.keys import align_key_types
from talentflow.session import checkpoint_root

CATEGORICAL = ("department_key", "channel_key")
NUMERIC = ("apply_month", "apply_weekday", "days_since_posting", "posting_known")


def _label_text(col: str) -> F.Column:
    text = F.lower(F.trim(F.col(col)))
    return F.when((text == "") | text.isNull() | (text == "n/a"), F.lit("unknown")).otherwise(text)


def hire_features(applications: DataFrame, jobs: DataFrame, events: DataFrame) -> DataFrame:
    """One row per application row with its features and hired label.

    A job listed several times contributes its latest version (by
    updated_at), so the join cannot multiply application rows.
    """
    per_app = time_to_hire_per_application(applications, events)
    latest_job = (jobs.filter(F.col("job_id").isNotNull())
                  .select("job_id", "updated_at", "department",
                          clean_date(jobs, "posted_date").alias("posted_date"))
                  .groupBy("job_id")
                  .agg(F.max_by(F.struct("department", "posted_date"), F.col("updated_at")).alias("job")))
    joined = per_app.join(align_key_types(per_app, latest_job, ["job_id"]), "job_id", "left")
    since = F.datediff("apply_date", "job.posted_date")
    return joined.select(
        "application_id", "job_id", "apply_date",
        F.col("hire_date").isNotNull().cast("double").alias("hired"),
        _label_text("job.department").alias("department_key"),
        _label_text("source").alias("channel_key"),
        F.coalesce(F.month("apply_date"), F.lit(0)).cast("double").alias("apply_month"),
        F.coalesce(F.dayofweek("apply_date"), F.lit(0)).cast("double").alias("apply_weekday"),
        F.coalesce(since, F.lit(0)).cast("double").alias("days_since_posting"),
        since.isNotNull().cast("double").alias("posting_known"),
    )


def hire_outcome_pipeline() -> Pipeline:
    indexer = StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*[f"{c}_vec" for c in CATEGORICAL], *NUMERIC], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="hired", maxIter=50, regParam=0.01)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def train_and_score(features: DataFrame, holdout_fraction: float = 0.2) -> DataFrame:
    """Fit on applications before the cutoff date and score every application.

    The cutoff is the apply-date quantile that leaves ``holdout_fraction``
    of dated applications for evaluation.  Output: application_id, job_id,
    apply_date, split ('train', 'holdout', or 'undated' for applications
    without a readable date, which are only scored), hired and
    hire_probability.  The features are stored once and read for each step.
    """
    checkpoint_root(features.sparkSession)
    features = features.checkpoint()
    dated = features.filter(F.col("apply_date").isNotNull())
    day_number = F.datediff("apply_date", F.lit("1970-01-01").cast("date")).cast("double")
    cutoff_day = dated.select(day_number.alias("d")).approxQuantile("d", [1.0 - holdout_fraction], 0.001)[0]
    split = (F.when(F.col("apply_date").isNull(), F.lit("undated"))
             .when(day_number < F.lit(cutoff_day), F.lit("train")).otherwise(F.lit("holdout")))
    labelled = features.withColumn("split", split)
    fitted = hire_outcome_pipeline().fit(labelled.filter(F.col("split") == "train"))
    scored = fitted.transform(labelled)
    return scored.select("application_id", "job_id", "apply_date", "split", "hired",
                         vector_to_array("probability")[1].alias("hire_probability"))


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on the held-out applications."""
    holdout = scored.filter(F.col("split") == "holdout")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="hire_probability", labelCol="hired")
    return evaluator.evaluate(holdout)
