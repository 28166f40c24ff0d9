"""Survival and classification model jobs, their evaluation and the risk tables.

Each public function takes (spark, root) and returns a DataFrame. Fitted state
(Cox and logistic coefficients, scaler) is cached on the shared context, so a
session fits each model once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecurve.jobs.context import Hospital
from carecurve.jobs.prepare import combined_sources
from carecurve.operators import prepare
from carecurve.operators.gold import FEATURE_COLUMNS
from carecurve.operators.prepare import TASKS
from carecurve.plans import curve_metrics, metrics, risk as risk_plan
from carecurve.plans.boosted import fit_boosted, weibull_curves
from carecurve.plans.cox import fit_cox_groups as cox_fit_groups
from carecurve.plans.cox import linear_predictor
from carecurve.plans.logistic import fit_balanced_logistic, predict_proba
from carecurve.plans.sequence import running_sums
from carecurve.plans.survival import grid_cumulative, kaplan_meier as km_curve, km_at_grid
from carecurve.session import output_path
from carecurve.sources.tables import write_table

NULL_GROUP = "\u0000"


def _ctx(spark: SparkSession, root: str) -> Hospital:
    return Hospital.of(spark, root)


# Survival models ------------------------------------------------------------------

def kaplan_meier(spark: SparkSession, root: str) -> DataFrame:
    """Kaplan-Meier curve with a 95% band per task and split."""
    curve = km_curve(_ctx(spark, root).design, ["task", "split"])
    return curve.drop("survival_before")


def cox_models(ctx: Hospital) -> dict:
    """Fitted Cox model per task on training rows (None below 10 rows)."""
    def build():
        train = ctx.design.where(F.col("split") == "train")
        fitted = cox_fit_groups(train, FEATURE_COLUMNS, "task", penalizer=0.1)
        return {task: fitted.get(task) for task in TASKS}

    return ctx.memo("cox", build)


def fit_cox(spark: SparkSession, root: str) -> DataFrame:
    """Ridge Cox coefficients per task and kept feature (original and standardised scale)."""
    rows = []
    for task, model in cox_models(_ctx(spark, root)).items():
        if model is None:
            continue
        for f, c, cs in zip(model.features, model.coef, model.coef_std):
            rows.append((task, f, float(c), float(cs)))
    return spark.createDataFrame(rows, "task string, feature string, coef double, coef_std double")


def train_survival_models(spark: SparkSession, root: str) -> DataFrame:
    """Fit per task on train, store coefficients, feature state and KM curves; C-index per split."""
    ctx = _ctx(spark, root)
    models = cox_models(ctx)
    state = []
    for task, model in models.items():
        if model is None:
            continue
        for f, m, s, c, cs in zip(model.features, model.mean, model.sd, model.coef, model.coef_std):
            state.append((task, f, float(m), float(s), float(c), float(cs), ctx.fills.get(f)))
    coef_df = spark.createDataFrame(state, "task string, feature string, mean double, sd double, coef double, "
                                           "coef_std double, impute_value double")
    coef_df.write.mode("overwrite").parquet(output_path(spark, root, "cox_coefficients"))
    write_table(kaplan_meier(spark, root), output_path(spark, root, "kaplan_meier_curves"))
    parts = []
    for task, model in models.items():
        rows = ctx.design.where(F.col("task") == task)
        if model is None:
            scored = rows.withColumn("risk", F.lit(None).cast("double"))
        else:
            scored = linear_predictor(rows, model, FEATURE_COLUMNS)
        parts.append(scored.select("task", "split", "time", "event", "risk"))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    counts = scored.groupBy("task", "split").agg(F.count(F.lit(1)).alias("rows"),
                                                 F.sum("event").cast("bigint").alias("events"))
    fitted = scored.where(F.col("risk").isNotNull())
    c = metrics.concordance(fitted, ["task", "split"]).select("task", "split", "c_index")
    return counts.join(c, ["task", "split"], "left").select("task", "split", "rows", "events", "c_index")


def scored(ctx: Hospital) -> DataFrame:
    return ctx.memo("scored", lambda: risk_plan.partial_hazard(ctx.design))


def baseline(ctx: Hospital) -> DataFrame:
    return ctx.memo("baseline", lambda: risk_plan.baselines(scored(ctx)).checkpoint(eager=True))


def curves(ctx: Hospital) -> DataFrame:
    """Design rows (task, hadm_id, split, time, event) with the survival curve of the stand-in model."""
    return risk_plan.with_curves(scored(ctx), baseline(ctx))


def partial_hazard(spark: SparkSession, root: str) -> DataFrame:
    return scored(_ctx(spark, root)).select("task", "hadm_id", "partial_hazard")


def survival_curves(spark: SparkSession, root: str) -> DataFrame:
    return risk_plan.survival_curves(curves(_ctx(spark, root)))


def horizon_frame(ctx: Hospital) -> DataFrame:
    return risk_plan.horizon_risk(curves(ctx))


def horizon_risk(spark: SparkSession, root: str) -> DataFrame:
    return horizon_frame(_ctx(spark, root))


def hazard_curve(spark: SparkSession, root: str) -> DataFrame:
    return risk_plan.hazard_curve(curves(_ctx(spark, root)))


def rmst(spark: SparkSession, root: str) -> DataFrame:
    return risk_plan.rmst(curves(_ctx(spark, root)))


def discharge_scenarios(spark: SparkSession, root: str) -> DataFrame:
    ctx = _ctx(spark, root)
    return risk_plan.scenarios(scored(ctx), baseline(ctx))


def prediction_records(spark: SparkSession, root: str) -> DataFrame:
    """Nested prediction records, stored as Parquet and as JSON lines."""
    ctx = _ctx(spark, root)
    records = risk_plan.prediction_records(curves(ctx))
    path = output_path(spark, root, "prediction_records")
    records.write.mode("overwrite").parquet(path)
    spark.read.parquet(path).write.mode("overwrite").json(output_path(spark, root, "prediction_records_json"))
    stored = spark.read.parquet(path)
    return stored.select(*records.columns)


# Classification ------------------------------------------------------------------------

def logistic_state(ctx: Hospital):
    """Fitted class-balanced logistic model for 30-day readmission (None when unfit), once per session.

    Features are z-scored with the scaler fitted on the imputed training rows.
    """
    def build():
        rows = ctx.design.where((F.col("task") == "readmission") & (F.col("split") == "train"))
        return fit_balanced_logistic(rows, ctx.scaler, FEATURE_COLUMNS)

    return ctx.memo("logistic", build)


def fit_logistic(spark: SparkSession, root: str) -> DataFrame:
    fitted = logistic_state(_ctx(spark, root))
    if fitted is None:
        return spark.createDataFrame([], "feature string, coef double")
    rows = [("(intercept)", float(fitted.intercept))] + [
        (f, float(c)) for f, c in zip(FEATURE_COLUMNS, fitted.coefficients)]
    return spark.createDataFrame(rows, "feature string, coef double")


def logistic_frame(ctx: Hospital) -> DataFrame:
    rows = ctx.design.where(F.col("task") == "readmission")
    fitted = logistic_state(ctx)
    if fitted is None:
        return rows.select("hadm_id", "split", F.col("event").alias("label"),
                           F.lit(None).cast("double").alias("p")).limit(0)
    return predict_proba(rows, ctx.scaler, fitted, FEATURE_COLUMNS).select(
        "hadm_id", "split", F.col("event").alias("label"), "p")


def logistic_scores(spark: SparkSession, root: str) -> DataFrame:
    return logistic_frame(_ctx(spark, root))


def train_readmission_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fit, store scaler, coefficients and scored rows; AUC, average precision and Brier score per split."""
    ctx = _ctx(spark, root)
    scaler = [(f, float(m), float(s)) for f, (m, s) in ctx.scaler.items()]
    spark.createDataFrame(scaler, "feature string, mean double, sd double").write.mode("overwrite").parquet(
        output_path(spark, root, "readmission_scaler"))
    fit_logistic(spark, root).write.mode("overwrite").parquet(output_path(spark, root, "readmission_logistic"))
    scores = logistic_frame(ctx)
    scores.write.mode("overwrite").parquet(output_path(spark, root, "readmission_scores"))
    scores = spark.read.parquet(output_path(spark, root, "readmission_scores"))
    return metrics.classification_report(scores, ["split"])


def external_validation(spark: SparkSession, root: str) -> DataFrame:
    """In-hospital mortality model of hospital admissions, judged on its own splits and on each ICU-unit hospital.

    Medians, scaling and coefficients come from training rows alone. If those
    allow no fit, rows and deaths are still reported.
    """
    ctx = _ctx(spark, root)
    features = ("age", "gender_code", "sbp_mean", "spo2_mean", "hr_mean", "temp_mean", "rr_mean")
    rows = combined_sources(ctx).where("in_hospital_death IS NOT NULL").checkpoint()
    train = F.col("split") == "train"
    filled = prepare.impute(rows, prepare.fill_values(prepare.exact_medians(rows.where(train), features)), features)
    scaler = prepare.fit_scaler(filled.where(train), features)
    design = filled.select("split", "hospitalid", F.col("in_hospital_death").alias("label"), F.array(*features).alias("features"))
    fitted = fit_balanced_logistic(design.where(train), scaler, features, label="label")
    scores = (design.withColumn("p", F.lit(0.0)) if fitted is None else predict_proba(design, scaler, fitted, features))
    # Each row counts for its split and, in the ICU-unit data set, for its hospital too.
    groups = F.explode(F.array_compact(F.array(F.lit(""), F.col("hospitalid").cast("string"))))
    report = metrics.classification_report(scores.select("split", groups.alias("hospital"), "label", "p"), ["split", "hospital"])
    known = F.lit(fitted is not None)
    return report.select("split", F.when(F.col("hospital") != "", F.col("hospital")).cast("bigint").alias("hospitalid"), "rows",
                         F.col("positives").alias("deaths"),
                         *[F.when(known, F.col(c)).alias(c) for c in ("auc", "average_precision", "brier")])


# Evaluation of the horizon risk ------------------------------------------------------

def classification_rows(ctx: Hospital) -> DataFrame:
    """Readmission rows with label = event and p = horizon risk."""
    return curves(ctx).where(F.col("task") == "readmission").select(
        "hadm_id", "split", F.col("event").alias("label"), risk_plan.risk_by_horizon().alias("p"))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return metrics.roc_auc(classification_rows(_ctx(spark, root)), ["split"]).select(
        "split", "positives", "negatives", "auc")


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    return metrics.roc_curve(classification_rows(_ctx(spark, root)), ["split"])


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    return metrics.average_precision(classification_rows(_ctx(spark, root)), ["split"]).select(
        "split", "positives", "average_precision")


def brier_score(spark: SparkSession, root: str) -> DataFrame:
    return metrics.brier(classification_rows(_ctx(spark, root)), ["split"])


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    rows = classification_rows(_ctx(spark, root)).where("split = 'test'")
    return metrics.score_histogram(rows, [], "label", "p")


def concordance(spark: SparkSession, root: str) -> DataFrame:
    return metrics.concordance(curve_metrics.risk_rows(curves(_ctx(spark, root))), ["task", "split"])


def judged_curves(ctx: Hospital) -> DataFrame:
    """The test rows of ``curves``."""
    return curves(ctx).where("split = 'test'")


def horizon_auc(spark: SparkSession, root: str) -> DataFrame:
    """AUC of the horizon risk on test rows, leaving out those censored before the horizon."""
    return curve_metrics.horizon_auc(judged_curves(_ctx(spark, root)))


def threshold_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Sensitivity and specificity of the horizon risk at the tier cut-offs, on test rows."""
    return curve_metrics.threshold_metrics(judged_curves(_ctx(spark, root)))


def calibration_bins(spark: SparkSession, root: str) -> DataFrame:
    """Mean predicted risk against observed Kaplan-Meier risk at the horizon, in ten risk bins of test rows."""
    return curve_metrics.calibration(judged_curves(_ctx(spark, root)))


def integrated_brier(spark: SparkSession, root: str) -> DataFrame:
    """Censoring-weighted Brier score over the grid (Graf et al.), on test rows, per task."""
    scores = curve_metrics.integrated_brier(judged_curves(_ctx(spark, root)))
    return scores.select("task", "rows", "brier_at_horizon", "ibs")


def kaplan_meier_by_destination(spark: SparkSession, root: str) -> DataFrame:
    """30-day readmission-free Kaplan-Meier curve of training admissions per discharge destination."""
    ctx = _ctx(spark, root)
    grid = TASKS["readmission"]["grid"]
    rows = ctx.design.where((F.col("task") == "readmission") & (F.col("split") == "train")).select(
        "hadm_id", "time", "event")
    dest = ctx.gold.select("hadm_id", F.coalesce(F.col("discharge_location"), F.lit(NULL_GROUP)).alias("dest"))
    rows = rows.join(dest, "hadm_id", "inner")
    km = km_curve(rows, ["dest"])
    surv = km_at_grid(km, ["dest"], grid).select("dest", F.col("g").alias("t"), "survival")
    # At risk at grid day t: rows with time >= t, i.e. all rows minus those with time < t.
    before = rows.select("dest", F.when(F.col("time") < F.lit(grid[-1]), F.floor("time") + 1.0).alias("g"))
    before = before.where(F.col("g").isNotNull()).groupBy("dest", "g").agg(F.count(F.lit(1)).alias("n"))
    cum = grid_cumulative(before, ["dest"], grid, {"n": "gone"}, groups=rows.select("dest").distinct())
    totals = rows.groupBy("dest").agg(F.count(F.lit(1)).alias("total"))
    at_risk = cum.join(totals, "dest").select("dest", F.col("g").alias("t"),
                                               (F.col("total") - F.col("gone")).alias("at_risk"))
    out = at_risk.join(surv, ["dest", "t"], "inner")
    return out.select(F.when(F.col("dest") == NULL_GROUP, F.lit(None)).otherwise(F.col("dest"))
                      .alias("discharge_location"), "t", F.col("at_risk").cast("bigint").alias("at_risk"),
                      "survival", (F.lit(1.0) - F.col("survival")).alias("risk"))


# Dashboard tables -----------------------------------------------------------------------

def ward_risk_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per admitting location and in total: admissions, high-risk counts, mortality, destinations."""
    ctx = _ctx(spark, root)
    hr = horizon_frame(ctx)
    readm = hr.where("task = 'readmission'").select("hadm_id", F.col("risk").alias("r_risk"),
                                                    F.col("risk_level").alias("r_level"))
    mort = hr.where("task = 'mortality'").select("hadm_id", F.col("risk_level").alias("m_level"))
    test = ctx.gold.where("split = 'test'").select("hadm_id", "subject_id", "admission_location",
                                                   "discharge_location", "hospital_expire_flag")
    rows = test.join(readm, "hadm_id", "left").join(mort, "hadm_id", "left")
    agg = rows.rollup("admission_location").agg(
        F.grouping("admission_location").alias("_total"),
        F.count(F.lit(1)).alias("admissions"), F.count_distinct("subject_id").alias("patients"),
        F.count_if(F.col("r_level") == "high").alias("high_readmission"),
        F.count_if(F.col("m_level") == "high").alias("high_mortality"),
        F.avg("hospital_expire_flag").cast("double").alias("observed_mortality"),
        F.avg("r_risk").alias("expected_readmission"),
        F.count_if(F.col("discharge_location") == "HOME").alias("home"),
        F.count_if(F.col("discharge_location") == "HOME HEALTH CARE").alias("home_health_care"),
        F.count_if(F.col("discharge_location") == "SKILLED NURSING FACILITY").alias("snf"))
    return agg.select("admission_location", (F.col("_total") == 1).alias("is_total"), "admissions", "patients",
                      "high_readmission", "high_mortality",
                      (F.col("high_readmission") / F.col("admissions")).alias("high_readmission_share"),
                      (F.col("high_mortality") / F.col("admissions")).alias("high_mortality_share"),
                      "observed_mortality", "expected_readmission", "home", "home_health_care", "snf")


def discharge_worklist(spark: SparkSession, root: str, as_of: str = "2125-01-01 00:00:00") -> DataFrame:
    """Adults still in hospital at ``as_of`` with both risks and latest vitals, riskiest first per location."""
    from carecurve.operators.vitals import current_stays, latest_vitals

    ctx = _ctx(spark, root)
    t = ctx.tables
    stays = current_stays(t.admissions).join(
        t.patients.select("subject_id", "anchor_age", "anchor_year"), "subject_id", "inner")
    stays = stays.select("hadm_id", "subject_id", "admittime", "admission_location",
                         (F.col("anchor_age") + F.year("admittime") - F.col("anchor_year")).alias("age"),
                         F.datediff(F.to_date(F.lit(as_of)), F.to_date("admittime")).alias("duration_days"))
    stays = stays.where(F.col("age") >= 18)
    feats = F.array(F.lit(None).cast("double"), F.col("age").cast("double"), F.col("duration_days").cast("double"))
    tasks = F.array(*[F.lit(task) for task in TASKS])
    per_task = stays.select("hadm_id", feats.alias("features"), F.explode(tasks).alias("task"))
    means = risk_plan.train_means(ctx.design)
    last = baseline(ctx).join(
        F.broadcast(spark.createDataFrame([(k, v["grid"][-1]) for k, v in TASKS.items()], "task string, t double")),
        ["task", "t"], "inner").select("task", "H0")
    scored_rows = per_task.join(F.broadcast(means), "task").join(F.broadcast(last), "task")
    lp = risk_plan.linear_predictor()
    risk = F.lit(1.0) - F.exp(-F.col("H0") * F.exp(lp))
    scored_rows = scored_rows.select("hadm_id", "task", risk.alias("risk"))
    wide = scored_rows.groupBy("hadm_id").agg(
        F.max(F.when(F.col("task") == "readmission", F.col("risk"))).alias("readmission_risk"),
        F.max(F.when(F.col("task") == "mortality", F.col("risk"))).alias("mortality_risk"))

    vit = latest_vitals(t.chartevents, t.admissions).groupBy("hadm_id").agg(
        *[F.max(F.when(F.col("vital") == v, F.col("value"))).alias(v) for v in ("sbp", "spo2", "hr", "temp")])
    rows = stays.join(wide, "hadm_id", "inner").join(vit, "hadm_id", "left").select(
        "admission_location", "hadm_id", "subject_id", "admittime", F.col("age").cast("int").alias("age"),
        "readmission_risk", "mortality_risk", risk_plan.risk_level("readmission_risk").alias("readmission_level"),
        risk_plan.risk_level("mortality_risk").alias("mortality_level"), "sbp", "spo2", "hr", "temp")
    # Rank within location by a skew-safe running count over the ranking order.
    keyed = rows.withColumns({"_loc": F.coalesce(F.col("admission_location"), F.lit(NULL_GROUP)),
                              "_m": -F.col("mortality_risk"), "_r": -F.col("readmission_risk"), "_one": F.lit(1)})
    ranked = running_sums(keyed, ["_loc"], ["_m", "_r", "hadm_id"], {"_one": "rank"})
    return ranked.select("admission_location", F.col("rank").cast("int").alias("rank"), "hadm_id", "subject_id",
                         "admittime", "age", "readmission_risk", "mortality_risk", "readmission_level",
                         "mortality_level", "sbp", "spo2", "hr", "temp")


def latest_vitals(spark: SparkSession, root: str) -> DataFrame:
    """Batch form of the latest plausible main vitals of admissions still in hospital."""
    from carecurve.operators.vitals import latest_vitals as latest

    t = _ctx(spark, root).tables
    return latest(t.chartevents, t.admissions)


def boosted_curves(ctx: Hospital) -> DataFrame:
    """As ``curves``, from the boosted survival models with a Weibull layer, and their score.

    Tasks without a fit give no rows.
    """
    def build():
        boosters = fit_boosted(ctx.design)
        parts = [weibull_curves(ctx.design.where(F.col("task") == task), boosters[task], spec["grid"])
                 .withColumn("task", F.lit(task)) for task, spec in TASKS.items() if task in boosters]
        if not parts:
            return curves(ctx).drop("partial_hazard").withColumn("score", F.lit(0.0)).limit(0)
        return reduce(DataFrame.unionByName, parts).checkpoint()

    return ctx.memo("boosted_curves", build)


def stacked_survival_models(spark: SparkSession, root: str) -> DataFrame:
    """Boosted survival model per task with a Weibull layer: curve of every admission on the task grid."""
    return boosted_curves(_ctx(spark, root)).select("task", "hadm_id", "split", F.inline("curve"), "score").select(
        "task", "hadm_id", "split", "t", "s_t", "score")


def fitted_hazards(ctx: Hospital) -> tuple[DataFrame, DataFrame] | None:
    """Relative risk of every design row and baseline hazards (task, t, H0) of the fitted Cox models.

    Relative risk is ``exp((x - train mean) . beta)``; the Breslow baseline
    comes from each task's training rows. None if no task could be fitted.
    """
    return ctx.memo("fitted_hazards", lambda: hazards_of(ctx.design, cox_models(ctx), FEATURE_COLUMNS))


def hazards_of(design: DataFrame, models: dict, features: Sequence[str]) -> tuple[DataFrame, DataFrame] | None:
    """``fitted_hazards`` for any design and its models; columns beyond the usual ones are kept."""
    parts = [linear_predictor(design.where(F.col("task") == task), model, features, out="lp")
             for task, model in models.items() if model is not None]
    if not parts:
        return None
    rows = (reduce(DataFrame.unionByName, parts).withColumn("partial_hazard", F.exp("lp"))
            .drop("features", "lp").checkpoint())
    return rows, risk_plan.baselines(rows).checkpoint()


def fitted_curves(ctx: Hospital) -> DataFrame | None:
    """As ``curves``, from the fitted Cox models; None if no task could be fitted."""
    found = fitted_hazards(ctx)
    return None if found is None else risk_plan.with_curves(*found)


def cox_survival_curves(spark: SparkSession, root: str) -> DataFrame:
    """Survival curve of every admission on its task grid from the fitted ridge Cox model.

    Tasks without a fit give no rows.
    """
    curved = fitted_curves(_ctx(spark, root))
    if curved is None:
        return spark.createDataFrame([], "task string, hadm_id bigint, t double, s_t double")
    return risk_plan.survival_curves(curved)


def fitted_horizon_risk(spark: SparkSession, root: str) -> DataFrame:
    """Risk and tier of every admission by the horizon, from the fitted Cox model instead of fixed coefficients.

    How good the risks are is written beside them: ``fitted_risk_<metric>`` for
    concordance (per task and split) and, on test rows, the integrated Brier
    score, calibration bins, horizon AUC, and sensitivity and specificity.
    """
    ctx = _ctx(spark, root)
    curved = fitted_curves(ctx)
    if curved is None:
        return risk_plan.horizon_risk(curves(ctx).limit(0))
    judged = curved.where("split = 'test'")
    for name, table in {
        "concordance": metrics.concordance(curve_metrics.risk_rows(curved), ["task", "split"]),
        "integrated_brier": curve_metrics.integrated_brier(judged),
        "calibration_bins": curve_metrics.calibration(judged),
        "horizon_auc": curve_metrics.horizon_auc(judged),
        "threshold_metrics": curve_metrics.threshold_metrics(judged),
    }.items():
        write_table(table, output_path(spark, root, f"fitted_risk_{name}"))
    return risk_plan.horizon_risk(curved)


def fitted_calibration_bins(spark: SparkSession, root: str) -> DataFrame:
    """``calibration_bins`` of the fitted Cox model."""
    curved = fitted_curves(_ctx(spark, root))
    return curve_metrics.calibration((curves(_ctx(spark, root)).limit(0) if curved is None else curved).where("split = 'test'"))


def survival_model_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """C-index and Brier scores on test rows, per task, of the fitted Cox model, the boosted model and the fixed coefficients."""
    ctx = _ctx(spark, root)
    parts = []
    for name, curved in (("cox", fitted_curves(ctx)), ("boosted", boosted_curves(ctx)), ("fixed", curves(ctx))):
        if curved is None:
            continue
        judged = curved.where("split = 'test'")
        order = metrics.concordance(curve_metrics.risk_rows(judged), ["task"]).select("task", "c_index")
        parts.append(curve_metrics.integrated_brier(judged).join(order, "task", "left").select(
            F.lit(name).alias("model"), "task", "rows", "c_index", "brier_at_horizon", "ibs"))
    return reduce(DataFrame.unionByName, parts)
