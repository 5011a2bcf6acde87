import pytest


@pytest.fixture(scope="session")
def docs_of(spark):
    """Builds a documents table from texts, or from (id, text) pairs."""
    from encore.session import ship_package

    ship_package(spark)

    def build(texts, partitions=3):
        rows = [x if isinstance(x, tuple) else (i, x) for i, x in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)

    return build


@pytest.fixture(scope="session")
def rows():
    """All rows of a DataFrame as dictionaries, by their first column."""
    return lambda df: {r[0]: r.asDict() for r in df.collect()}
