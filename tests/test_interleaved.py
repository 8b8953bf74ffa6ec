"""Order lines laid out by two columns: complete, even files, and both filters skip files."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from costlens.plans import loads
from costlens.sources.tables import read_table
from tests.compare import spark_rows


@pytest.mark.parametrize("folder, files", [("sf0.1", None), ("sf0.1", 64), ("odd", None)])
def test_filters_on_either_column_skip_files(spark, data_dir, scratch_dir, folder, files):
    table = loads.clustered_order_lines(spark, f"{data_dir}/{folder}", scratch_dir, files)
    lines = read_table(spark, f"{data_dir}/{folder}", "order_lines")
    assert Counter(spark_rows(table.drop("category_id"))) == Counter(spark_rows(lines))
    spans = table.groupBy(F.input_file_name()).agg(
        F.count("*").alias("rows"), *[f(c).alias(f"{n}_{c}") for c in ("order_date", "category_id")
                                      for n, f in (("low", F.min), ("high", F.max))]).collect()
    if table.count() < 10_000:
        return
    assert len(spans) >= 16 and max(s.rows for s in spans) <= 2 * sum(s.rows for s in spans) / len(spans)
    for column in ("order_date", "category_id"):
        values = [r[0] for r in table.select(column).where(F.col(column).isNotNull()).distinct().collect()]
        read = [sum(s[f"low_{column}"] is not None and s[f"low_{column}"] <= v <= s[f"high_{column}"] for s in spans)
                for v in values]
        assert sum(read) / len(read) <= 0.45 * len(spans), column
