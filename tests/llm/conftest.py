import os

import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("root", T.StringType()), T.StructField("id", T.LongType()),
    T.StructField("fingerprint", T.StringType()), T.StructField("name", T.StringType())])


@pytest.fixture
def documents(spark):
    """Builds a document table from (doc_id, text), with further columns whose
    names the operators also use."""
    def build(rows):
        return spark.createDataFrame([(i, t, "r", 7, "f", None) for i, t in rows], DOCUMENTS)
    return build


@pytest.fixture(scope="session")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
