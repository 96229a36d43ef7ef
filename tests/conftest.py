import os
import tempfile

import pytest

from newslens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="newslens-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="newslens-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables")
    return path


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="newslens-test-run-")


@pytest.fixture(scope="session")
def small_model(spark, tiny):
    """A model trained on the smallest corpus, shared by scoring tests."""
    from newslens.operators.corpus import clean_corpus
    from newslens.operators.training import model_labels, train_model
    corpus = clean_corpus(spark.read.parquet(os.path.join(tiny, "headline_corpus.parquet")))
    model, metrics = train_model(corpus)
    return model, model_labels(model), metrics
