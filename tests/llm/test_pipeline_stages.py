"""The stages of the corpus pipeline on made-up documents with odd rows and clashing extra columns."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_extra_columns_and_clean_rows(spark, tmp_path):
    def text(i):
        return " ".join(f"w{i}x{j}" for j in range(80))

    rows = [(i, text(i), "en", "web", 500, 0.5, True, "h") for i in range(60)]
    rows += [(100, text(0), "en", "web", 500, 0.5, True, "h"), (101, None, None, None, None, None, None, None), (102, "", "en", "web", 0, 0.5, True, "h")]
    rows += [(None, text(99), "en", "web", 500, 0.5, True, "h")] * 2 + [rows[5]]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score double, kept boolean, text_hash string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    wanted = [62 + 2, 62 + 2, 61]
    for (_, stage), count in zip(corpus_pipeline.STAGES[:3], wanted):
        docs = stage(spark, docs, str(tmp_path))
        found = docs.collect()
        assert docs.columns == schema.replace(",", "").split()[::2] and len(found) == count
        assert {(r["score"], r["kept"], r["text_hash"]) for r in found} == {(0.5, True, "h")}
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in found if r["doc_id"] is not None) == [(False, i) for i in range(60)]
    packed = corpus_pipeline.pack(spark, docs, str(tmp_path)).collect()
    assert len(packed) == 61
