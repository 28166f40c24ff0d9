"""Outcomes after discharge against direct computations over the same rows."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd
import pytest

from carecurve.jobs import models, outcomes
from carecurve.jobs.context import Hospital
from carecurve.operators.code_groups import code_groups, default_mapping
from carecurve.plans.incidence import cumulative_incidence


def test_codes_of_both_versions_fall_in_their_groups(spark):
    codes = [(10, "I509"), (9, "4280"), (9, "E8490"), (9, "V103"), (9, "V92"), (9, "2859"), (10, "U071"), (9, "0010"), (10, ""), (9, "10")]
    found = {(r.icd_version, r.icd_code): r.group for r in code_groups(
        spark.createDataFrame([*codes, codes[0]], "icd_version int, icd_code string"), default_mapping(spark)).collect()}
    assert found == dict(zip(codes, [9, 9, 20, 21, None, 3, None, 1, None, 1]))


def test_a_given_mapping_may_overlap_and_span_initials(spark):
    mapping = spark.createDataFrame([(10, "C00", "D48", 1), (10, "D4", "D5", 2), (9, "C00", "D48", 3)],
                                    "icd_version int, first string, last string, group int")
    codes = spark.createDataFrame([(10, "D45"), (10, "D489"), (10, "D50"), (10, "C9"), (10, "D49")], "icd_version int, icd_code string")
    found = sorted((r.icd_code, r.group) for r in code_groups(codes, mapping).collect())
    assert found == [("C9", 1), ("D45", 1), ("D45", 2), ("D489", 1), ("D489", 2), ("D49", 2), ("D50", 2)]


def test_group_rates_equal_sql(spark, sf001):
    ctx = Hospital.of(spark, sf001)
    found = outcomes.outcomes_by_diagnosis_group(spark, sf001).toPandas()
    dx, mapping = ctx.normalized_diagnoses.toPandas(), default_mapping(spark).toPandas()
    stays = ctx.index.select("hadm_id").join(ctx.readmission, "hadm_id").join(ctx.mortality, "hadm_id").toPandas()
    expected = duckdb.sql("""
        WITH g AS (SELECT DISTINCT hadm_id, "group" AS grp FROM dx JOIN mapping USING (icd_version)
                   WHERE left(icd_code, length("first")) BETWEEN "first" AND "last")
        SELECT grp, count(*) AS n, avg(readmission_event_30d) AS r,
               avg(mortality_event_12m) FILTER (WHERE death_at_or_before_discharge = 0) AS m
        FROM stays LEFT JOIN g USING (hadm_id) GROUP BY grp""").df()
    key = lambda value: -1 if pd.isna(value) else int(value)
    rows = {key(r.group): (r.admissions, r.readmission_rate, r.mortality_rate) for r in found.itertuples()}
    assert rows == {key(r.grp): (r.n, pytest.approx(r.r), pytest.approx(r.m, nan_ok=True)) for r in expected.itertuples()}
    ungrouped = spark.read.parquet(outcomes.output_path(spark, sf001, "ungrouped_codes")).toPandas()
    assert ungrouped["rows"].sum() == len(dx) - len(duckdb.sql("""SELECT DISTINCT hadm_id, seq_num, icd_code, icd_version FROM dx
        JOIN mapping USING (icd_version) WHERE left(icd_code, length("first")) BETWEEN "first" AND "last" """).df())


def test_incidence_equals_the_product_limit_by_hand(spark):
    random = np.random.default_rng(4)
    rows = [("xy"[i % 2], float(t), c) for i, (t, c) in enumerate(zip(
        np.minimum(random.integers(0, 80, 400) / 2, 30.0), random.choice(["back", "dead", "none"], 400)))]
    rows = [(g, t, None if c == "none" else c) for g, t, c in rows] + [("z", 3.0, "back"), ("z", 3.0, "back"), ("w", 2.0, None)]
    found = cumulative_incidence(spark.createDataFrame(rows, "place string, time double, cause string"), ["place"],
                                 [float(d) for d in range(1, 31)], ["back", "dead"]).collect()
    assert len(found) == 4 * 30
    for row in found:
        own = [(t, c) for g, t, c in rows if g == row.place]
        free, risen = 1.0, {"back": 0.0, "dead": 0.0}
        for s in sorted({t for t, _ in own if t <= row.t}):
            n = sum(t >= s for t, _ in own)
            here = {cause: sum((t, c) == (s, cause) for t, c in own) for cause in risen}
            risen = {cause: value + free * here[cause] / n for cause, value in risen.items()}
            free *= 1 - sum(here.values()) / n
        assert row.at_risk == sum(t >= row.t for t, _ in own)
        assert (row.back, row.dead, row.event_free) == pytest.approx((risen["back"], risen["dead"], free), abs=1e-9)
        assert row.back + row.dead + row.event_free == pytest.approx(1.0)


def test_readmission_incidence_covers_every_location_and_day(spark, sf001):
    table = outcomes.readmission_incidence(spark, sf001).toPandas()
    assert (table.groupby("discharge_location", dropna=False)["t"].agg(lambda t: sorted(t) == list(range(1, 31)))).all()
    assert np.allclose(table["readmitted"] + table["died"] + table["event_free"], 1.0)


def test_follow_up_lists_last_stays_with_less_than_the_whole_risk(spark, sf001):
    as_of = "2123-07-01 00:00:00"
    found = outcomes.follow_up_list(spark, sf001, as_of).toPandas().set_index("hadm_id")
    ctx = Hospital.of(spark, sf001)
    now = pd.Timestamp(as_of)
    stays = ctx.tables.admissions.select("subject_id", "hadm_id", "dischtime").toPandas()
    gold = ctx.gold.select("subject_id", "hadm_id", "dischtime", "dod", "hospital_expire_flag").toPandas()
    expected = set()
    for row in gold[(gold.dischtime <= now) & (gold.dischtime > now - pd.Timedelta(days=30))].itertuples():
        others = stays[(stays.subject_id == row.subject_id) & (stays.hadm_id != row.hadm_id)]
        later = others.dischtime.isna() | (others.dischtime > row.dischtime) | ((others.dischtime == row.dischtime) & (others.hadm_id > row.hadm_id))
        dead = row.hospital_expire_flag == 1 or (pd.notna(row.dod) and pd.Timestamp(row.dod) <= now)
        if not later.any() and not dead:
            expected.add(row.hadm_id)
    assert set(found.index) == expected
    # The risk ahead, by a sum over the later event times.
    rows = models.fitted_hazards(ctx)[0].where("task = 'readmission'").toPandas()
    train = rows[rows.split == "train"]
    hazard = rows.set_index("hadm_id")["partial_hazard"]
    for hadm_id, row in found.iterrows():
        times = train[(train.event == 1) & (train.time > row.days_since_discharge)]["time"]
        ahead = sum(1 / train[train.time >= t]["partial_hazard"].sum() for t in times)
        assert row.remaining_risk == pytest.approx(1 - np.exp(-ahead * hazard[hadm_id]))
