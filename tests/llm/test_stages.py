"""Stages of a corpus run on inputs with repeated rows, clashing column names and no labels."""

from pyspark.sql import functions as F

from tests.llm.rows import documents
from tidewater.llm import language, mixing, repeats, simhash


def test_without_labels_all_documents_stay(spark):
    docs = documents(spark).withColumn("lang", F.lit(None).cast("string"))
    assert language.keep_identified(docs).count() == docs.count()


def test_one_of_several_equal_rows_stays(spark):
    docs = documents(spark)
    once, twice = (simhash.keep_first_copies(d) for d in (docs, docs.union(docs)))
    assert sorted(map(repr, twice.collect())) == sorted(map(repr, once.collect()))


def test_columns_may_have_any_name(spark):
    docs = documents(spark)
    names = ["mix", "doc", "ranges", "left", "given", "_doc", "_left"]
    named = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in names})
    for step in (repeats.keep_first_passages, mixing.keep_mixed):
        plain, kept = step(docs), step(named)
        assert kept.columns == named.columns
        assert sorted(map(repr, kept.select(docs.columns).collect())) == sorted(map(repr, plain.collect()))
        assert kept.where(" OR ".join(f"{n} IS DISTINCT FROM concat('{n}', doc_id)" for n in names)).isEmpty()
