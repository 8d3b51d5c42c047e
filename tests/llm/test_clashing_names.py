"""Input columns may be named like those that the operators use inside. All texts are made up for the test."""

from pyspark.sql import functions as F

from tallyrank.llm import mixing, near_duplicates

NAMES = ["text_hash", "row", "_source", "_at", "_block", "size", "target", "parts", "copy", "order", "group"]


def documents(spark):
    docs = spark.range(40).selectExpr("id doc_id", "concat_ws(' ', transform(sequence(1, 9), i -> string(i * (1 + id div 2)))) text", "if(id % 3 = 0, null, string(id % 3)) source")
    return docs.select("*", *[F.lit(f"own {name}").alias(name) for name in NAMES])


def test_columns_come_out_as_they_went_in(spark):
    docs = documents(spark)
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 40, 2))
    taken = mixing.mixed(docs)
    assert taken.columns == [*docs.columns, "part"]
    for df in (kept, taken):
        assert df.select(*NAMES).distinct().collect() == [tuple(f"own {name}" for name in NAMES)]
