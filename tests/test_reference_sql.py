"""Each job against the DuckDB statement, kept beside the jobs, that states its answer."""

import pytest

from column_atlas.plans import contents, names, values
from column_atlas.plans.reference_sql import over_value_counts

from helpers import assert_same_rows, duckdb_over


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("job", [contents.retype_text_columns, contents.spelling_variants], ids=lambda job: job.__name__)
def test_job_matches_sql_over_value_counts(spark, folder, job):
    expected = duckdb_over(folder).sql(over_value_counts(job.__name__)).fetchall()
    assert_same_rows(job(spark, folder), expected)
