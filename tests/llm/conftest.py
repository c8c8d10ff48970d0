import pytest

from tests.llm.corpora import MANY_BLOCKS_CONF, EDGE_CASE_ROWS, make_documents_df
from tests.support import settings

# Names that collide with the operators' own columns, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = "row _block hash score predicted lang_pred kept host ids n_words cell label a.b a`b".split()


@pytest.fixture
def many_blocks(spark):
    with settings(spark, MANY_BLOCKS_CONF):
        yield


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return `EDGE_CASE_ROWS` as a DataFrame, with a constant 'mine' column for each of `CONFLICTING_COLUMN_NAMES`."""
    extra_columns = (
        f"'mine' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMN_NAMES
    )
    return make_documents_df(spark, EDGE_CASE_ROWS).selectExpr("*", *extra_columns)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])
