import pytest
from pyspark.sql import functions as F

#: Names that operators use inside; tables may have them too.
CLASHES = ("key", "row", "rest", "ids", "score", "owner", "place", "component", "text_id", "label")


@pytest.fixture()
def documents(spark):
    """Build a table of documents from (doc_id, text[, source]) with columns of clashing names."""
    def build(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "s", len(r[1] or "")) for r in rows]
        docs = spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")
        return docs.withColumns({name: F.lit(7) for name in CLASHES})
    return build
