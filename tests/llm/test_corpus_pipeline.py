import os

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer")


def test_stages_keep_clean_documents_and_their_columns(spark, scratch_dir):
    unique = [(i, " ".join(f"word{'abcdefghij'[int(d)]}{'klmnopqrst'[i % 10]}" for d in str(i * 7919 + 10 ** 9) * 4), "en", f"s{i % 3}", 9)
              for i in range(40)]
    leak = "which harbour did the grey captain leave before the winter storm of that year took his brother away"
    rows = [*unique, (100, unique[0][1], "en", "s1", 9), (101, None, None, None, None), (102, f"so {leak} then", "en", "s1", 9)]
    shape = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, shape)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, scratch_dir)
        if number < len(corpus_pipeline.STAGES) - 1:
            assert out.dtypes == docs.dtypes, name
            assert stage(spark, docs.limit(0), scratch_dir).collect() == []
        out.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    assert {r.doc_id for r in docs.collect()} == set(range(40))


def test_one_row_stays_of_repeated_ids(spark, documents, scratch_dir):
    rows = [(1, "one text of its own"), (1, "one text of its own"), (2, "another text that stands here"), (3, "one text of its own")]
    kept = corpus_pipeline.one_of_near_copies(spark, documents(rows), scratch_dir)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]
