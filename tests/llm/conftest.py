import pytest
from pyspark.sql import functions as F

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Build a documents table from (doc_id, text) pairs, with a source that is null for every seventh row."""

    def build(rows):
        full = [(i, t, "en", None if n % 7 == 6 else f"s{n % 3}", len(t or "")) for n, (i, t) in enumerate(rows)]
        return spark.createDataFrame(full, DOCUMENT)

    return build


@pytest.fixture()
def clashing():
    """Add columns whose names the operators might want for themselves."""

    def add(df):
        names = ["row", "row_hash", "kept", "taken", "label", "size", "block", "count", "of", "spans", "parts", "drops", "value"]
        return df.withColumns({name: F.lit(name) for name in names})

    return add
