import re

from glint.llm.bitmap import drop_documents


def test_dropping_documents_moves_few_texts(spark, capsys):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(2000)] + [(7, "again"), (8, "again"), (None, None)], "doc_id long, text string")
    left = drop_documents(docs, spark.createDataFrame([(7,), (7,), (1999,), (-1,), (None,)], "doc_id long"))
    assert left.columns == docs.columns
    kept = [(i, f"text {i}") for i in range(1999) if i != 7] + [(8, "again"), (None, None)]
    assert sorted(map(tuple, left.collect()), key=str) == sorted(kept, key=str)
    left.explain("formatted")
    moved = re.findall(r"ShuffleQueryStage.*rowCount=([^)]*)\)", capsys.readouterr().out)
    assert moved and all(float(n) < 50 for n in moved)
