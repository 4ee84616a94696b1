import pytest

from starprofile.llm import queries, queries_sql
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.archive_pages, queries_sql.ARCHIVED_RECORDS),
        (queries.quality_verdicts, queries_sql.QUALITY_VERDICTS),
    ],
    ids=["archives", "quality"],
)
def test_query_matches_sql(spark, sample_dir, as_if_large, query, sql):
    assert_matches_sql(query(spark, sample_dir), sql, sample_dir)
