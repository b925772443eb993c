"""Verdicts on documents of bad hosts."""

from clinspark.llm.quality import judge


def test_one_repeated_line_does_not_condemn_a_long_text(spark):
    # Made-up host with mostly short texts, and a good one.
    lines = [" ".join(f"{c}{i}" for c in "abcdef") for i in range(30)]
    rows = [(i, "short", "bad") for i in range(200)] + [(i, "\n".join(lines), "good") for i in range(200, 400)]
    rows += [(400, "\n".join([*lines[:15], "* * *", *lines[15:], "* * *"]), "bad"), (401, "\n".join([*lines, *lines[:8]]), "bad")]
    got = {r.doc_id: r for r in judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not got[400].base_failed and not got[401].base_failed and got[400].host_rate
    assert got[400].kept and not got[401].kept


def test_long_text_without_repeats(spark):
    # Four million made-up words, none twice but for four at the end.
    words = "array_join(transform(sequence(1, 4000000), x -> conv(x, 10, 36)), ' ') || ' 1 2 3 4'"
    got = judge(spark.range(1).selectExpr("id AS doc_id", f"{words} AS text", "'a' AS source")).first()
    assert (got.n_words, got.n_repeat_words) == (4_000_004, 8)
