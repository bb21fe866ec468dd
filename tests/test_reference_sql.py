"""Every query with reference SQL returns exactly the rows DuckDB computes from it."""

from __future__ import annotations

import os

import pytest

from compare import assert_matches_reference
from library_queries import QUERIES
from openorders.plans.reference_sql import available

NAMES = sorted(n for n in available() if n in QUERIES)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, sf001, name):
    assert_matches_reference(QUERIES[name](spark, sf001), sf001, name)
