"""Validate a job's result against its SQL definition, or its contract if it has no SQL."""

from lexitally.plans.catalog import sql_definitions
from tests.comparing import assert_same_table, run_sql
from tests.promises import assert_satisfies_contract

SQL_DEFINITIONS = sql_definitions()


def assert_job_result(job_name, result_df, tables_dir):
    if job_name in SQL_DEFINITIONS:
        assert_same_table(result_df, run_sql(SQL_DEFINITIONS[job_name], tables_dir))
    else:
        assert_satisfies_contract(job_name, result_df, tables_dir)
