import pytest

from tests.llm.rows import SCHEMA, odd_rows


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    return spark.createDataFrame(odd_rows(), SCHEMA)
