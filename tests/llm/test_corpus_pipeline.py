import corpus_pipeline


def test_pipeline_keeps_clean_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    result = corpus_pipeline.run(spark, sf001)
    kept = {r.doc_id for r in result.select("doc_id").collect()}
    assert result.count() == len(kept) and 0 < len(kept) < documents.count()
    assert result.where("size(token_ids) = 0").count() == 0
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["quality", "near duplicates", "benchmark passages", "secrets", "tokens"]


def test_stages_return_the_columns_of_their_input(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").limit(20).selectExpr("*", "1 as node", "2 as secrets_found")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, sf001).columns == documents.columns, name
