"""The whole corpus pipeline on the smallest tables."""

import corpus_pipeline
from audiencekit.llm.queries import read


def test_stages_keep_columns_and_pack_what_is_left(spark, sf0001):
    docs = read(spark, sf0001, "documents")
    junk = {r.doc_id for r in read(spark, sf0001, "labels").where("quality = 0").collect()}
    good = {r.doc_id for r in read(spark, sf0001, "labels").where("quality = 1 AND toxic = 0").collect()}
    first = corpus_pipeline.STAGES[0][1](spark, docs, sf0001)
    left = {r.doc_id for r in first.select("doc_id").collect()}
    assert first.columns == docs.columns and len(left & junk) <= 0.2 * len(junk) and len(good - left) <= 0.1 * len(good)
    named = docs.selectExpr("*", *[f"'own' AS {c}" for c in ("n_words", "rate", "copies", "gone", "quality_score", "row")])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        named = stage(spark, named, sf0001)
        assert named.columns[-6:] == ["n_words", "rate", "copies", "gone", "quality_score", "row"]
    assert named.where("NOT (rate = 'own' AND quality_score = 'own')").count() == 0 < named.count()
    packed = corpus_pipeline.run(spark, sf0001)
    found = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert found <= left and len(found & good) >= 0.8 * len(good)
