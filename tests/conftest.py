import pytest

from staycourse.cluster import build_session
from staycourse.models.training_set import TrainingSet
from staycourse.plans.inputs import holdout_students, read_training_students
from staycourse.sources.outputs import OutputFolder
from tests.awkward import make_edge_case_tables
from tests.helpers import SMALL_DATA_DIR, make_data_dir, size_checks_failing


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "2000",
        # Keep small shuffles in multiple partitions to test results across partition boundaries.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Use a large UTC offset to expose dates computed in the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[8]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Create a data directory with skewed keys, ties, missing values and duplicates."""
    return make_data_dir(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def training(spark):
    return TrainingSet(read_training_students(spark, SMALL_DATA_DIR))


@pytest.fixture(scope="session")
def holdout(spark):
    return holdout_students(spark, SMALL_DATA_DIR)


@pytest.fixture
def as_if_large(spark):
    with size_checks_failing(spark):
        yield


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "output"))
