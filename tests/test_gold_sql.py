"""Gold-derived preparation jobs against reference SQL that rebuilds the features in DuckDB."""

from __future__ import annotations

import pytest

from carecurve.jobs import features as feature_jobs
from carecurve.jobs import prepare as jobs
from carecurve.jobs import reference_sql as ref
from compare import assert_same, duck

CASES = [
    (jobs.train_medians, ref.TRAIN_MEDIANS),
    (feature_jobs.feature_coverage, ref.FEATURE_COVERAGE),
    (jobs.encode_gender, ref.ENCODE_GENDER),
    (jobs.impute_features, ref.IMPUTE_FEATURES),
    (jobs.standardize_features, ref.STANDARDIZE_FEATURES),
    (jobs.sample_capped, ref.SAMPLE_CAPPED),
    (jobs.encode_categories, ref.ENCODE_CATEGORIES),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same(job(spark, root), duck(root, sql))
