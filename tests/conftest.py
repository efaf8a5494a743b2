import os

import pytest
from pyspark.sql import SparkSession

from postpulse.operators.scoring import LexiconScorer
from postpulse.session import build_session
from tests.odd_data import LEXICON, MODIFIERS, generate_edge_case_tables, write_tables
from tests.store_site import StoreHarness
from tests.support import create_df


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with task retries and a time zone far from UTC, as results must not depend on the time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*,2]", conf)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def word_lists(spark):
    lexicon = create_df(spark, LEXICON.items(), "word STRING, weight INT")
    return lexicon, create_df(spark, MODIFIERS.items(), "word STRING, kind STRING")


@pytest.fixture(scope="session")
def scorer(word_lists) -> LexiconScorer:
    return LexiconScorer(*word_lists)


@pytest.fixture
def site(spark, scorer, tmp_path) -> StoreHarness:
    return StoreHarness(spark, scorer, tmp_path)
