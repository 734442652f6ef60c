"""Physical plans: retrieval is map-only, scans read only needed columns, top-k is limited before shuffles."""

from __future__ import annotations

from pyspark.sql import functions as F

from filingscan.functions.vectors import bucket_list, bucket_runs, clean_words, text_runs
from filingscan.operators import retrieval, text
from filingscan.plans import queries
from filingscan.session import spread
from filingscan.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_retrieval_has_no_shuffle_and_reads_only_target_sections(spark, sf001):
    t = Tables(spark, sf001)
    hits = retrieval.retrieve(text.filing_chunk_array(t.filings()), retrieval.VariableSet.from_specs(t.variable_specs()))
    plan = _plan(hits)
    assert "Exchange" not in plan
    assert "ReadSchema: struct<source_pos:bigint,section_1:string,section_7:string,section_7A:string,section_8:string>" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_chunking_has_no_shuffle(spark, sf001):
    plan = _plan(text.chunk_filings(Tables(spark, sf001).filings()))
    assert "Exchange" not in plan


def test_bucket_counts_call_no_lambda_for_each_comparison(spark):
    listed = spark.createDataFrame([([12, 2, 12, 1, 2, 12],), ([],)], "b array<int>")
    counts = listed.select(bucket_runs(F.col("b")).alias("runs"))
    assert [[tuple(run) for run in row.runs] for row in counts.collect()] == [[(1, 1), (2, 2), (12, 3)], []]
    assert "array_sort(" not in _plan(counts)


def test_words_are_counted_by_letters_as_by_numbers(spark):
    texts = [" ".join(f"word{i % 300}" for i in range(900)), "net income net", "größe 利益 😀 größe", "one", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    by_letter = df.select(text_runs(F.col("t")).alias("runs"))
    by_number = df.select(bucket_runs(bucket_list(clean_words(F.col("t")))).alias("runs"))
    assert by_letter.collect() == by_number.collect()
    assert len(by_letter.first().runs) == 64
    assert "conv(" not in _plan(by_letter)


def test_one_split_for_each_core_is_spread_further(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    path = str(tmp_path / "table")
    spark.range(100 * cores).repartition(cores).write.parquet(path)
    scan = spark.read.parquet(path)
    assert scan.rdd.getNumPartitions() == cores
    sizes = [r["count"] for r in spread(scan).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 100 * cores and max(sizes) < 50


def test_only_pooled_chunks_get_vectors(spark):
    chunk = "struct<section:string,section_pos:int,chunk_idx:int,chunk_id:string,text:string,n_words:int>"
    chunks = [("section_1", 0, i, f"section_1_{i}", words, 2) for i, words in enumerate(["Total assets", "other words"])]
    filings = spark.createDataFrame([(1, chunks)], f"source_pos bigint, chunks array<{chunk}>")
    specs = spark.createDataFrame(
        [("Total Assets", "total assets", None, ["total assets"])], "variable string, query string, sections array<string>, keywords array<string>"
    )
    pool = retrieval.variable_pools(filings, retrieval.VariableSet.from_specs(specs)).first()
    assert pool.pool_idx == [0]
    assert [vec and vec.norm2 for vec in pool.vecs] == [2.0, None]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from filingscan.operators import evaluation

    t = Tables(spark, sf001)
    vs = retrieval.VariableSet.from_specs(t.variable_specs())
    cols = ["source_pos", "variable", "rank", "chunk_id", "score"]

    def hits(corpus):
        return sorted(tuple(r) for r in retrieval.retrieve(text.filing_chunk_array(corpus), vs).select(cols).collect())

    assert hits(t.filings().repartition(1)) == hits(t.filings().repartition(7, "year"))
    labels, replies = t.ground_truth(), t.model_replies()
    a = evaluation.build_results(labels.repartition(1), replies.repartition(1))
    b = evaluation.build_results(labels.repartition(5), replies.repartition(3, "model"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
