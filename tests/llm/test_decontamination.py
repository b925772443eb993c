"""Benchmark items with other names and numbers."""

import random

from clinspark.llm.decontamination import benchmark_matches


def _matches(spark, rows, items, **how):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string"), **how)
    return {(r.doc_id, r.item_id): r.share for r in found.collect()}


def test_names_that_begin_sentences_and_numbers_with_separators(spark):
    # Made-up items.
    apples = "Anna has 12 red apples. Anna buys 30 green apples. Anna eats 7 of them. How many apples are left?"
    price = "the old mill sells 850 sacks of flour at 3 coins each and 40 sacks of fine rye"
    rows = [(1, apples.replace("Anna", "Peter")), (2, price.replace("850", "1,200").replace("3", "2.5").replace("40", "1,000.75")), (3, apples), (4, price),
            (5, "Peter has 12 red apples. Maria buys 30 green apples. Peter eats 7 of them.")]
    assert _matches(spark, rows, [(1, apples), (2, price)]) == {(1, 1): 1.0, (2, 2): 1.0, (3, 1): 1.0, (4, 2): 1.0}


def test_one_value_changed_in_a_copy(spark):
    before, between, after = ("a quiet boat carries", "crates of salt along the river while the tired crew counts",
                              "grey birds that follow it past the mill until the evening bell rings over the small town")
    # Every other word lies in some window without the changed number.
    item = f"{before} 5 {between} 5 {after}"
    n = len(item.split())
    got = _matches(spark, [(1, f"{before} 5 {between} 6 {after}"), (2, f"{before} 6 {between} 6 {after}")], [(1, item)])
    assert got == {(1, 1): (n - 1) / n, (2, 1): 1.0}


def test_short_items_and_windows_of_numbers_word_for_word(spark):
    numbers = "3 4 8 9 12 14 20 25 27 31"
    rows = [(1, "so it is: seven times nine, he said"), (2, "seven times eight"), (3, f"the row {numbers} goes on"), (4, "1 2 3 4 5 6 7 8 9 10 11"), (5, "seven times")]
    assert _matches(spark, rows, [(1, "Seven times nine"), (2, numbers), (3, ""), (4, None)]) == {(1, 1): 1.0, (3, 2): 1.0}


def test_equals_brute_force_on_lower_case_words(spark):
    """Without slots, an item's covered words are those in windows that the document holds somewhere."""
    rnd = random.Random(3)
    text = lambda n: [rnd.choice("ab") * rnd.randint(1, 2) for _ in range(n)]
    items = {i: text(rnd.randint(1, 12)) for i in range(15)}
    docs = {i: text(rnd.choice([0, 2, 30, 200])) for i in range(40)}
    want = {}
    for d, own in docs.items():
        for i, item in items.items():
            k = min(4, len(item))
            held = {tuple(own[j:j + k]) for j in range(len(own) - k + 1)}
            words = {j + x for j in range(len(item) - k + 1) if tuple(item[j:j + k]) in held for x in range(k)}
            if len(words) >= 0.5 * len(item):
                want[d, i] = len(words) / len(item)
    rows = [(i, " ".join(x)) for i, x in docs.items()]
    assert _matches(spark, rows + rows[:5], [(i, " ".join(x)) for i, x in items.items()], window=4) == want
