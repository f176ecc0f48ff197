"""Whom to contact before they leave, and why: explained churn scores, and scoring of the latest month's records."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.functions.columns import LABEL
from churnforge.operators.clean import with_row_id
from churnforge.operators.explanations import explain_rows
from churnforge.operators.forests import Forest, fit_forests, sample_rows, score_rows
from churnforge.plans.drift_reports import monthly_records
from churnforge.plans.model_reports import base_rows
from churnforge.plans.outputs import JobOutputs
from churnforge.plans.split_reports import SEED, role_groups
from churnforge.session import scratch_dir
from churnforge.sources.tables import read_roles, read_subscribers

#: The main model, and the one that finds more churners at the price of false alarms.
MAIN = Forest(trees=500, depth=10, leaf=4, features="0.6")
COVERAGE = Forest(trees=300, depth=14, leaf=8, features="0.6", weights="balanced", extra=True)
#: Least scores of the main model to contact a subscriber, and of the other one to watch them.
CONTACT, WATCH = 0.45, 0.14


def churn_explanations(spark: SparkSession, folder: str, out: str | None = None, forest: Forest = MAIN) -> DataFrame:
    """How far each input column pushes the churn probability of each held-out record up or down.

    The forest is fitted on the training records and written under the output folder.
    """
    outputs = JobOutputs(spark, out or scratch_dir(spark, f"churn_explanations-{uuid.uuid4().hex[:12]}"))
    rows, roles = base_rows(spark, folder)
    nominal, numeric = role_groups(roles, rows.columns)

    def fitted() -> DataFrame:
        return fit_forests(spark, sample_rows(rows.where("split = 'train_val'"), nominal, numeric), nominal + numeric, [forest], SEED)

    return explain_rows(rows.where("split = 'test'"), outputs.table("model", fitted))


def retention_scores(records: DataFrame, models: DataFrame) -> DataFrame:
    """(row_id, V4, first_seen, main_score, coverage_score, action) by stored models; labels aren't read."""
    rows = records.withColumns({"label": F.lit(None).cast("double"), "fold": F.lit(None).cast("long")})
    main, coverage = (score_rows(rows, models.where(F.col("forest") == i)).select("row_id", F.col("score").alias(name))
                      for i, name in enumerate(("main_score", "coverage_score")))
    action = F.when(F.col("main_score") >= CONTACT, "contact").when(F.col("coverage_score") >= WATCH, "watch").otherwise("none")
    return records.select("row_id", "V4", "first_seen").join(main, "row_id").join(coverage, "row_id").withColumn("action", action)


def retention_scoring_job(spark: SparkSession, folder: str, out: str | None = None, forests: tuple[Forest, Forest] = (MAIN, COVERAGE)) -> DataFrame:
    """Fit both models on earlier records, then score all records first exported in the latest month.

    Models and scored records are written under the output folder; started again there, the job
    goes on with what is complete. Records without any export date belong to no month and are left
    out. Raises ValueError if no labelled record is older than the latest month.
    """
    outputs = JobOutputs(spark, out or scratch_dir(spark, f"retention_scoring-{uuid.uuid4().hex[:12]}"))
    records = outputs.table("records", lambda: with_row_id(monthly_records(read_subscribers(spark, folder))))
    latest = records.agg(F.max("month")).first()[0]
    nominal, numeric = role_groups(read_roles(spark, folder), records.columns)

    def fitted() -> DataFrame:
        earlier = records.where((F.col("month") < F.lit(latest)) & F.col(LABEL).isNotNull())
        if earlier.isEmpty():
            raise ValueError("no labelled records before the latest month")
        train = earlier.withColumns({"label": F.col(LABEL), "fold": F.lit(None).cast("long")})
        return fit_forests(spark, sample_rows(train, nominal, numeric), nominal + numeric, list(forests), SEED)

    models = outputs.table("models", fitted)
    scored = outputs.table("scored", lambda: retention_scores(records.where(F.col("month") == F.lit(latest)), models))
    outputs.finish()
    return scored
