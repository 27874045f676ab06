import pytest


@pytest.fixture(scope="session")
def frame(spark):
    """Builds a small table; further columns carry names that results use too."""

    def build(rows, schema="doc_id long, text string"):
        df = spark.createDataFrame(rows, schema)
        return df.selectExpr("*", "'x' as ids", "7 as size", "1 as shard", "'y' as digest", "0 as chunk")

    return build
