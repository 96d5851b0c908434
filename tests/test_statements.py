"""Check that every job with a reference SQL statement returns the same columns, types and rows as that statement."""

import pytest

from shelfrank.cli import get_jobs
from shelfrank.plans.sql import load_statements
from tests.support import assert_table, stated


@pytest.mark.parametrize("name", sorted(load_statements().keys() & get_jobs().keys()))
def test_job_matches_reference_sql(spark, tables, name):
    assert_table(get_jobs()[name](spark, tables), stated(tables, name))


@pytest.mark.parametrize("name", ["clean_catalog", "rank_catalog"])
def test_main_job_matches_reference_sql_on_sample_data(spark, sample_tables, name):
    assert_table(get_jobs()[name](spark, sample_tables), stated(sample_tables, name))
