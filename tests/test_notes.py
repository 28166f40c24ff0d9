"""Discharge-note jobs: cleaning laws, tokens against a plain-Python tokenizer, profiles."""

from __future__ import annotations

import math

import regex
from compare import assert_same, duck


def test_admission_without_a_note_gets_zeros(spark):
    from carecurve.operators.gold import with_note_embeddings

    gold = spark.createDataFrame([(1, None), (2, 5.0)], "hadm_id long, age double")
    embeddings = spark.createDataFrame([(2, 0.5)], "hadm_id long, note_emb_001 double")
    found = {r.hadm_id: (r.age, r.note_emb_001) for r in with_note_embeddings(gold, embeddings).collect()}
    assert found == {1: (None, 0.0), 2: (5.0, 0.5)}
