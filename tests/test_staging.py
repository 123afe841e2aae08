"""Staging views: one row out for each raw row."""

from __future__ import annotations

from netlens.plans.context import Staged
from netlens.plans.staging import STAGING_MODELS


def test_one_row_out_per_row_in(spark, table_dir):
    s = Staged(spark, table_dir)
    for name, (table, _) in STAGING_MODELS.items():
        assert s.model(name).count() == getattr(s.raw, table).count(), name
