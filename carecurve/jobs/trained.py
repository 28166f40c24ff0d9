"""Jobs on trained survival models: what-if on discharge, a report on every split, and scoring with stored versions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecurve.jobs.context import Hospital
from carecurve.jobs.models import boosted_curves, cox_models, fitted_curves, fitted_hazards, hazards_of
from carecurve.operators import prepare
from carecurve.operators.gold import FEATURE_COLUMNS
from carecurve.operators.prepare import TASKS
from carecurve.operators.requests import answer_requests
from carecurve.plans import curve_metrics, metrics, risk as risk_plan
from carecurve.plans.cox import fit_cox_groups
from carecurve.plans.model_store import load_models, save_models
from carecurve.session import output_path
from carecurve.sources.tables import write_table

OPTIONS = tuple(option for option, _ in risk_plan.DISCHARGE_OPTIONS)


# What-if on the discharge location ----------------------------------------------------

def categorical_design(ctx: Hospital) -> tuple[DataFrame, list[str], list[tuple[str, str]]]:
    """The design matrix with an indicator per category level seen in training behind the usual features.

    Also returns the names of all features and the (column, level) pairs in
    their order. Levels are coded values, one row each.
    """
    found = prepare.category_levels(ctx.train_frame).orderBy("column", "level").collect()
    levels = [(row["column"], row["level"]) for row in found]
    names = [f"category_{i}" for i in range(len(levels))]
    encoded = ctx.imputed.withColumns({
        name: F.coalesce((F.col(column).cast("string") == level).cast("double"), F.lit(0.0))
        for name, (column, level) in zip(names, levels)})
    return prepare.design_matrix(encoded, [*FEATURE_COLUMNS, *names]), [*FEATURE_COLUMNS, *names], levels


def fitted_discharge_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Risk and restricted mean survival time of every admission under each discharge location, by a trained model.

    The Cox model knows all category levels, so another location changes only
    the indicators of the discharge location; one that training never saw has
    none. The differences describe similar admissions; they don't say what
    another discharge would cause. The coefficients are stored as a version of
    ``discharge_models``, and the levels as ``discharge_model_levels``.
    """
    ctx = Hospital.of(spark, root)
    design, names, levels = categorical_design(ctx)
    design = design.checkpoint()
    fitted = fit_cox_groups(design.where("split = 'train'"), names, "task", penalizer=0.1)
    models = {task: model for task, model in fitted.items() if model is not None}
    locations = {f"category_{i}": level for i, (column, level) in enumerate(levels) if column == "discharge_location"}
    effects = {task: {locations[f]: float(c) for f, c in zip(model.features, model.coef) if f in locations}
               for task, model in models.items()}
    stored_effect = {
        task: sum((F.col("features")[names.index(f)] * float(c) for f, c in zip(model.features, model.coef) if f in locations),
                  F.lit(0.0)) for task, model in models.items()}
    if not models:
        return spark.createDataFrame([], "task string, hadm_id bigint, option string, risk double, rmst double, "
                                         "risk_change double, rmst_change double")
    rows, baseline = hazards_of(design.withColumn("stored_effect", risk_plan.per_task(stored_effect)), models, names)

    fills = {f: ctx.fills.get(f, 0.0) for f in names}
    save_models(spark, output_path(spark, root, "discharge_models"), models, names, fills, baseline)
    write_table(spark.createDataFrame([(f"category_{i}", *level) for i, level in enumerate(levels)],
                                      "feature string, column string, level string"),
                output_path(spark, root, "discharge_model_levels"))
    return risk_plan.scenarios(rows, baseline, [
        (option, risk_plan.per_task({task: own.get(option, 0.0) for task, own in effects.items()}) - F.col("stored_effect"))
        for option in OPTIONS])


# Report ----------------------------------------------------------------------------------

def survival_model_report(spark: SparkSession, root: str) -> DataFrame:
    """Ranking, Brier scores, calibration and accuracy at the horizon of both trained models, per task and split.

    Every split is judged on its own rows. Splits with fewer than 10 rows, and
    tasks without a fitted model, keep their row with NULL metrics. Calibration
    bins and sensitivity and specificity at the tier cut-offs are written as
    ``survival_report_calibration`` and ``survival_report_thresholds``.
    """
    ctx = Hospital.of(spark, root)
    by = ["model", "task", "split"]
    curves = {"cox": fitted_curves(ctx), "stacked": boosted_curves(ctx)}
    counts = ctx.design.groupBy("task", "split").agg(
        F.count("*").alias("rows"), F.sum("event").cast("long").alias("events")).checkpoint()
    expected = counts.select(F.explode(F.array(*map(F.lit, curves))).alias("model"), "task", "split", "rows", "events")
    columns = ["task", "split", "hadm_id", "time", "event", "curve"]
    curved = reduce(DataFrame.unionByName, [
        found.select(F.lit(name).alias("model"), *columns) for name, found in curves.items() if found is not None])
    enough = F.broadcast(counts.where("rows >= 10").select("task", "split"))
    curved = curved.join(enough, ["task", "split"], "left_semi").checkpoint()

    write_table(curve_metrics.calibration(curved, by), output_path(spark, root, "survival_report_calibration"))
    write_table(curve_metrics.threshold_metrics(curved, by), output_path(spark, root, "survival_report_thresholds"))
    risks = curve_metrics.risk_rows(curved, by)
    found = [metrics.concordance(risks, by).select(*by, "c_index"),
             curve_metrics.integrated_brier(curved, by).select(*by, "brier_at_horizon", "ibs"),
             curve_metrics.horizon_auc(curved, by).select(*by, "auc"),
             curve_metrics.observed_risk(risks, by).select(*by, "mean_predicted", "observed")]
    return reduce(lambda report, table: report.join(table, by, "left"), found, expected)


# Stored versions ---------------------------------------------------------------------------

def store_survival_models(spark: SparkSession, root: str) -> tuple[str, str] | None:
    """Store the fitted Cox models as a new version; returns their folder and the version, or None without a fit."""
    ctx = Hospital.of(spark, root)
    found = fitted_hazards(ctx)
    if found is None:
        return None
    folder = output_path(spark, root, "survival_models")
    return folder, save_models(spark, folder, cox_models(ctx), FEATURE_COLUMNS, ctx.fills, found[1])


def score_requests(requests: DataFrame, models_folder: str, answers_folder: str, version: str | None = None) -> DataFrame:
    """Answer prediction requests (request_id, body) with a stored version of the models, by default the last.

    Writes below ``answers_folder``: ``answers`` (the result), ``records``
    (scored requests as JSON lines in the form of prediction records) and
    ``malformed`` (those that can't be read, with the reason). Returns the
    answers: request_id, task, status, filled and risk.
    """
    spark = requests.sparkSession
    models = load_models(spark, models_folder, version)
    answered = answer_requests(requests, models).checkpoint()
    scored = answered.where("status = 'scored'")
    records = risk_plan.prediction_records(scored.withColumnRenamed("request_id", "hadm_id"))
    records.withColumnRenamed("hadm_id", "request_id").write.mode("overwrite").json(f"{answers_folder}/records")
    malformed = answered.where("status = 'malformed'").select("request_id", "reason").distinct()
    write_table(malformed, f"{answers_folder}/malformed")
    write_table(answered.select("request_id", "task", "status", "filled", risk_plan.risk_by_horizon().alias("risk")),
                f"{answers_folder}/answers")
    return spark.read.parquet(f"{answers_folder}/answers")
