"""Repeated runs of short lines."""

from clinspark.llm.line_dedup import remove_repeated_lines


def test_words_count_over_the_whole_run(spark):
    rows = [(1, "one\ntwo words\nthree\nown end"), (2, "other\none\ntwo words\n\nthree"), (3, "two words\nthree"), (4, "a\nb\nc\nd\ne\nf"), (5, "a\nb\nc\nd\ne\ng")]
    got = {r.doc_id: (r.n_removed, r.text) for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (0, rows[0][1]), 2: (3, "other\n"), 3: (0, rows[2][1]), 4: (0, rows[3][1]), 5: (5, "g")}
