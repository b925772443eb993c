"""Stages of the corpus pipeline on small made-up texts."""

import random

import corpus_pipeline
from clinspark.llm.scratch import saved


def test_line_stage_removes_copies_from_every_document(spark):
    shared = "\n".join(f"shared line number {i} of the passage" for i in range(6))
    rows = [(1, shared), (2, f"{shared}\nsome text of its own"), (3, shared), (4, "nothing in common with them"), (5, None)]
    docs = spark.createDataFrame([(i, t, "s", len(t or "")) for i, t in rows], "doc_id long, text string, source string, n_chars long")
    out = corpus_pipeline.line_dedup(spark, docs, "")
    assert out.schema == docs.schema
    own = "some text of its own"
    assert sorted(map(tuple, out.collect())) == [(1, shared, "s", len(shared)), (2, own, "s", len(own)), (4, rows[3][1], "s", len(rows[3][1]))]


def test_whole_pipeline(spark, tmp_path):
    """Made-up documents: copies, near copies, a benchmark item, junk, repeated rows and odd texts."""
    rnd = random.Random(8)
    word = lambda: "".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(3, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    plain, item = text(300), text(40)
    near = plain.split(" ")
    near[150] = "changed"
    texts = {1: plain, 2: plain, 3: " ".join(near), 4: text(80), 5: f"{text(60)} {item} {text(60)}", 6: "too short", 7: None, 8: "", 9: text(3000), 10: "again and " * 90}
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([*rows, rows[3]], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, str(tmp_path)), "t-stage")
        assert docs.columns == schema.replace(" long", "").replace(" string", "").split(", ")
        kept[name] = sorted(r.doc_id for r in docs.select("doc_id").collect())
    assert kept["quality rules"] == [1, 2, 3, 4, 4, 5, 9]
    assert [i for i in kept["near dedup"] if i > 3] == [4, 5, 9] and 1 in kept["near dedup"]
    assert [i for i in kept["benchmark decontamination"] if i > 3] == [4, 9]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(kept["benchmark decontamination"])
    # An empty table passes through every stage.
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, str(tmp_path))
    assert empty.count() == 0
