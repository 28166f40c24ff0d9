"""Column expressions shared by the operators: codes, units, ranges, parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bedside vital items of chartevents, each mapped to a shared vital name.
# 310179 non-invasive and 310050 arterial systolic blood pressure (mmHg),
# 310277 SpO2 (%), 310045 heart rate, 313762 temperature in °C,
# 313761 temperature in °F, 310210 respiratory rate.
VITAL_ITEMS = {
    310179: "sbp",
    310050: "sbp",
    310277: "spo2",
    310045: "hr",
    313762: "temp",
    313761: "temp",
    310210: "rr",
}
FAHRENHEIT_ITEMS = (313761,)

#: Order in which vital statistics appear in feature tables.
VITAL_ORDER = ("sbp", "spo2", "hr", "temp", "rr")

# Inclusive plausible ranges per vital (temperature in °C after conversion).
PLAUSIBLE_RANGES = {
    "sbp": (40.0, 300.0),
    "spo2": (50.0, 100.0),
    "hr": (20.0, 250.0),
    "temp": (25.0, 45.0),
    "rr": (1.0, 80.0),
}

# ICU-unit periodic vital columns mapped to the shared vital names.
ICU_VITAL_COLUMNS = {
    "sbp": "systemicsystolic",
    "spo2": "sao2",
    "hr": "heartrate",
    "temp": "temperature",
    "rr": "respiration",
}

# Lab tests used as features: name -> labevents itemid.
LAB_ITEMS = {
    "creatinine": 450912,
    "bun": 451006,
    "sodium": 450983,
    "potassium": 450971,
    "wbc": 451301,
    "hemoglobin": 451222,
    "platelets": 451265,
    "lactate": 450813,
    "albumin": 450862,
    "bilirubin": 450885,
}

# ICD-10 chapters by the first three characters of a normalised code:
# chapter number, first block, last block (inclusive).
ICD10_CHAPTERS = (
    (1, "A00", "B99"),
    (2, "C00", "D48"),
    (3, "D50", "D89"),
    (4, "E00", "E90"),
    (5, "F00", "F99"),
    (6, "G00", "G99"),
    (7, "H00", "H59"),
    (8, "H60", "H95"),
    (9, "I00", "I99"),
    (10, "J00", "J99"),
    (11, "K00", "K93"),
    (12, "L00", "L99"),
    (13, "M00", "M99"),
    (14, "N00", "N99"),
    (15, "O00", "O99"),
    (16, "P00", "P96"),
    (17, "Q00", "Q99"),
    (18, "R00", "R99"),
    (19, "S00", "T98"),
    (20, "V01", "Y98"),
    (21, "Z00", "Z99"),
)
CHAPTER_COLUMNS = tuple(f"icd_chapter_{n:02d}" for n, _, _ in ICD10_CHAPTERS)


def vital_name(itemid: Column) -> Column:
    """Shared vital name of a chart item, NULL for other items."""
    expr = None
    for item, name in VITAL_ITEMS.items():
        expr = (F.when(itemid == item, F.lit(name)) if expr is None
                else expr.when(itemid == item, F.lit(name)))
    return expr


def celsius(itemid: Column, value: Column) -> Column:
    """Reading in SI units: Fahrenheit temperatures converted to Celsius."""
    return F.when(itemid.isin(*FAHRENHEIT_ITEMS), (value - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)).otherwise(value)


def is_number(value: Column) -> Column:
    """True when a double is neither NULL nor NaN."""
    return value.isNotNull() & ~F.isnan(value)


def in_plausible_range(vital: Column, value: Column, ranges: dict | None = None) -> Column:
    """True when ``value`` lies inside the inclusive range of its vital."""
    ranges = ranges or PLAUSIBLE_RANGES
    expr = F.lit(False)
    for name, (lo, hi) in ranges.items():
        expr = F.when(vital == name, value.between(F.lit(lo), F.lit(hi))).otherwise(expr)
    return expr


def normalize_icd(code: Column) -> Column:
    """Trim, upper-case and strip dots: ' i50.9' and 'I509' become 'I509'."""
    return F.replace(F.upper(trimmed(code)), F.lit("."), F.lit(""))


def icd10_chapter(code: Column, version: Column) -> Column:
    """ICD-10 chapter (1-21) of a normalised code; NULL for ICD-9 or unmapped codes."""
    block = F.substring(code, 1, 3)
    expr = None
    for number, lo, hi in ICD10_CHAPTERS:
        cond = (version == 10) & (block >= F.lit(lo)) & (block <= F.lit(hi))
        expr = F.when(cond, F.lit(number)) if expr is None else expr.when(cond, F.lit(number))
    return expr.cast("int")


def gender_code(gender: Column) -> Column:
    """1 for exactly 'M' or 'm', 0 for exactly 'F' or 'f', else NULL (no trimming)."""
    return (F.when(gender.isin("M", "m"), F.lit(1))
            .when(gender.isin("F", "f"), F.lit(0))
            .otherwise(F.lit(None).cast("int")))


def icu_gender_code(gender: Column) -> Column:
    """ICU-unit gender: 1 for 'Male', 0 for 'Female', else NULL."""
    return (F.when(gender == "Male", F.lit(1))
            .when(gender == "Female", F.lit(0))
            .otherwise(F.lit(None).cast("int")))


#: A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def plain_number(text: Column) -> Column:
    """Parse trimmed text as a double; anything but a plain decimal number is NULL."""
    text = trimmed(text)
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double")).otherwise(F.lit(None).cast("double"))


def days_between(later: Column, earlier: Column) -> Column:
    """Elapsed time in fractional days (seconds / 86400)."""
    return F.timestamp_diff("SECOND", earlier, later).cast("double") / F.lit(86400.0)


def trimmed(text: Column) -> Column:
    """The text without white space of any kind at either end."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")
