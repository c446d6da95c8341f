import pytest

from tests.support.compare import assert_matches_sql
from tiffin.llm import queries, twins


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_rules,
        queries.exact_copies,
        queries.boilerplate_removal,
        queries.warc_round_trip,
    ],
)
def test_query_matches_reference_sql(spark, on_every_corpus, query):
    on_every_corpus(
        lambda data_dir: assert_matches_sql(
            query(spark, data_dir), twins.statement(query.__name__), data_dir
        )
    )
