"""carecurve: post-discharge risk analytics for hospital records on Spark.

The library turns raw hospital tables (admissions, patients, bedside charting,
labs, diagnoses, discharge notes and an independent ICU-unit data set) into an
admission cohort, censored 30-day readmission and 12-month mortality labels,
point-in-time features, fitted survival and classification models, their
evaluation, and batch risk tables. Every step is a DataFrame operator that runs
on the full data in Spark.
"""

__all__ = ["session"]
