"""Risk outputs from survival curves: horizon risk, hazards, RMST, scenarios, records.

A Cox-type model gives every admission a relative risk (partial hazard); a
Breslow baseline fitted on training rows turns it into a survival curve on the
task's grid (days 1..30 for readmission, 30..360 days for mortality). The
outputs are batch tables: the risk by the horizon with a low/medium/high tier,
the discrete hazard per interval, the restricted mean survival time, the
discharge-option scenarios and one nested record per admission and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecurve.operators.prepare import TASKS
from carecurve.plans.survival import breslow_baseline

#: Stand-in model per task: coefficients on (age, duration_days). Parameters
#: of the risk jobs; these defaults make every downstream table reproducible.
STAND_IN_COEFFICIENTS = {
    "readmission": {"age": 0.02, "duration_days": 0.05},
    "mortality": {"age": 0.04, "duration_days": 0.03},
}
#: Positions of the stand-in covariates in the model feature vector.
STAND_IN_POSITIONS = {"age": 1, "duration_days": 2}

#: Tier cut-offs for the horizon risk (no clinical standing; parameters).
TIER_CUTOFFS = (0.15, 0.30)

#: Discharge options and their effect on the linear predictor.
DISCHARGE_OPTIONS = (("HOME", 0.0), ("HOME HEALTH CARE", 0.15), ("SKILLED NURSING FACILITY", 0.30))


def per_task(mapping: dict, default=None) -> F.Column:
    """The value that ``mapping`` gives the row's task."""
    expr = None
    for task, value in mapping.items():
        expr = (F.when(F.col("task") == task, F.lit(value)) if expr is None
                else expr.when(F.col("task") == task, F.lit(value)))
    return expr if default is None else expr.otherwise(F.lit(default))


def covariate(name: str) -> F.Column:
    return F.col("features")[STAND_IN_POSITIONS[name]]


def train_means(design: DataFrame, names: Sequence[str] = ("age", "duration_days")) -> DataFrame:
    """Train means of the stand-in covariates per task (one row per task)."""
    train = design.where("split = 'train'")
    return train.groupBy("task").agg(*[F.avg(covariate(n)).alias(f"mean_{n}") for n in names])


def linear_predictor(coefficients: dict | None = None) -> F.Column:
    """Sum of coefficient x (value - train mean), by task; needs the ``mean_*`` columns."""
    coefficients = coefficients or STAND_IN_COEFFICIENTS
    expr = None
    for task, coefs in coefficients.items():
        lp = F.lit(0.0)
        for name, b in coefs.items():
            lp = lp + F.lit(float(b)) * (covariate(name) - F.col(f"mean_{name}"))
        expr = F.when(F.col("task") == task, lp) if expr is None else expr.when(F.col("task") == task, lp)
    return expr


def partial_hazard(design: DataFrame, coefficients: dict | None = None) -> DataFrame:
    """(task, hadm_id, split, time, event, partial_hazard) for every design row.

    The train means are one row per task, so they are broadcast.
    """
    means = train_means(design)
    joined = design.join(F.broadcast(means), "task", "inner")
    return joined.select("task", "hadm_id", "split", "time", "event",
                         F.exp(linear_predictor(coefficients)).alias("partial_hazard"))


def baselines(scored: DataFrame) -> DataFrame:
    """Breslow H0 on each task's grid from the task's training rows: (task, t, H0)."""
    parts = []
    for task, spec in TASKS.items():
        train = scored.where((F.col("task") == task) & (F.col("split") == "train"))
        parts.append(breslow_baseline(train, ["task"], spec["grid"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _with_grid(scored: DataFrame, baseline: DataFrame) -> DataFrame:
    """Every scored row with its task's baseline as an array ``grid`` of (t, H0), by rising t; one array per task is broadcast."""
    grids = baseline.groupBy("task").agg(F.sort_array(F.collect_list(F.struct("t", "H0"))).alias("grid"))
    return scored.join(F.broadcast(grids), "task")


def _curve(hazard: F.Column) -> F.Column:
    return F.transform("grid", lambda p: F.struct(p["t"].alias("t"), F.exp(-p["H0"] * hazard).alias("s_t")))


def with_curves(scored: DataFrame, baseline: DataFrame) -> DataFrame:
    """Every scored row with its survival curve as an array ``curve`` of (t, s_t), by rising t.

    Everything that is read off a curve below is computed within its row,
    without a shuffle.
    """
    return _with_grid(scored, baseline).withColumn("curve", _curve(F.col("partial_hazard"))).drop("grid")


def survival_curves(curves: DataFrame) -> DataFrame:
    """(task, hadm_id, t, s_t) for every row and grid point."""
    return curves.select("task", "hadm_id", F.inline("curve"))


def risk_by_horizon(curve: F.Column | str = "curve") -> F.Column:
    """1 - S at the grid's last point."""
    return F.lit(1.0) - F.element_at(curve, -1)["s_t"]


def risk_level(risk: F.Column | str, cutoffs: Sequence[float] = TIER_CUTOFFS) -> F.Column:
    """Tier of a risk; NULL counts as high, as it lies below no cut-off."""
    risk = F.col(risk) if isinstance(risk, str) else risk
    return F.when(risk < cutoffs[0], "low").when(risk < cutoffs[1], "medium").otherwise("high")


def hazards(curve: F.Column | str = "curve") -> F.Column:
    """Discrete hazard per grid interval, ``1 - s_t / s_prev`` (``s_prev`` = 1 before the first), as (t, h_t)."""
    curve = F.col(curve) if isinstance(curve, str) else curve

    def at(point, i):
        before = F.when(i == 0, F.lit(1.0)).otherwise(F.get(curve, i - 1)["s_t"])
        return F.struct(point["t"].alias("t"), F.when(before != 0, F.lit(1.0) - point["s_t"] / before).alias("h_t"))

    return F.transform(curve, at)


def area_under(curve: F.Column | str = "curve") -> F.Column:
    """Restricted mean survival time: the sum of s_t over intervals of one unit (a day, or a month for mortality)."""
    return F.aggregate(curve, F.lit(0.0), lambda total, point: total + point["s_t"])


def horizon_risk(curves: DataFrame, cutoffs: Sequence[float] = TIER_CUTOFFS) -> DataFrame:
    """Risk by the horizon as fraction, percent and tier."""
    out = curves.select("task", "hadm_id", per_task({t: s["horizon"] for t, s in TASKS.items()}).alias("horizon"),
                        risk_by_horizon().alias("risk"))
    return out.withColumns({"risk_percent": F.round(F.col("risk") * 100.0, 1), "risk_level": risk_level("risk", cutoffs)})


def hazard_curve(curves: DataFrame) -> DataFrame:
    """(task, hadm_id, t, h_t) for every row and grid interval."""
    return curves.select("task", "hadm_id", F.inline(hazards()))


def rmst(curves: DataFrame) -> DataFrame:
    return curves.select("task", "hadm_id", area_under().alias("rmst"))


def scenarios(scored: DataFrame, baseline: DataFrame, options=DISCHARGE_OPTIONS) -> DataFrame:
    """Risk and RMST per admission under each discharge option, and their change from the first option.

    Each option adds its effect, a number or a column of ``scored``, to the
    linear predictor; all options of one admission are computed in its row.
    """
    def outcome(name: str, effect: float | F.Column) -> F.Column:
        curve = _curve(F.col("partial_hazard") * F.exp(effect if isinstance(effect, F.Column) else F.lit(float(effect))))
        return F.struct(F.lit(name).alias("option"), risk_by_horizon(curve).alias("risk"), area_under(curve).alias("rmst"))

    rows = _with_grid(scored, baseline).select("task", "hadm_id", F.array(*[outcome(*o) for o in options]).alias("all"))
    each = rows.select("task", "hadm_id", F.col("all")[0].alias("first"), F.inline("all"))
    return each.select("task", "hadm_id", "option", "risk", "rmst", (F.col("risk") - F.col("first.risk")).alias("risk_change"),
                       (F.col("rmst") - F.col("first.rmst")).alias("rmst_change"))


def prediction_records(curves: DataFrame) -> DataFrame:
    """One nested record per admission and task: risk, tier, survival and hazard curves, RMST.

    Curves start at (0, 1.0); t is in days for readmission and in months for
    mortality.
    """
    unit = per_task({task: float(spec["unit_days"]) for task, spec in TASKS.items()})
    start = F.array(F.struct(F.lit(0.0).alias("t"), F.lit(1.0).alias("s_t")))
    survival = F.transform("curve", lambda p: F.struct((p["t"] / unit).alias("t"), p["s_t"].alias("s_t")))
    hazard = F.transform(hazards(), lambda p: F.struct((p["t"] / unit).alias("t"), p["h_t"].alias("h_t")))
    risk = F.round(risk_by_horizon() * 100.0, 1)
    return curves.select("task", "hadm_id", per_task({t: s["horizon"] for t, s in TASKS.items()}).alias("horizon"),
                         risk_by_horizon().alias("risk"), risk.alias("risk_percent"),
                         risk_level(risk_by_horizon()).alias("risk_level"),
                         F.concat(start, survival).alias("survival_function"), hazard.alias("hazard_function"),
                         area_under().alias("rmst"))
