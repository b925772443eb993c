"""Identifiers of several groups of digits, found by the words before them."""

from clinspark.llm.personal_data import personal_data


def test_spaced_numbers_teach_and_are_found_whole(spark):
    # Made-up phone and card numbers.
    rows = [(i, f"text {i} call me at +1 (017) 555-77{i} today") for i in range(10, 30)]
    cards = ["4111 1111 1111 1111", "5500 0055 5555 5559", "6011 0000 0000 0004", "4012 8888 8888 1881", "5105 1051 0510 5100", "5555 5555 5555 4444",
             "4242 4242 4242 4242", "4000 0566 5566 5556", "5200 8282 8282 8210", "6011 1111 1111 1117"]
    rows += [(100 + i, f"my account number {c}, thanks") for i, c in enumerate(cards)]
    rows += [(200, "call me at 555-0199."), (201, "the account number 7777 1234 5678. 12 more"), (202, "some other words 7777 1234 5678")]
    got = {r.doc_id: r.spans for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[10] == "phone:19:36"
    assert (got[200], got[201], got[202]) == ("phone:11:19", "card:19:33", "")


def test_found_values_teach_further_patterns(spark):
    """Made-up accounts: valid cards teach "account number", whose other values teach "member code"."""
    cards = [f"4{i:014d}" for i in range(200)]
    digit = lambda c: (10 - sum(d if j % 2 else sum(divmod(2 * d, 10)) for j, d in enumerate(map(int, reversed(c))))) % 10
    rows = [(i, f"my account number {c}{digit(c)} is") for i, c in enumerate(cards)]
    rows += [(1000 + i, f"my account number QX-{7000 + i} is") for i in range(20)] + [(2000 + i, f"your member code QX-{7000 + i} is") for i in range(20)]
    rows += [(3000, "your member code ZZ-1234 is"), (3001, "your lucky code ZZ-1234 is")]
    got = {r.doc_id: r.spans for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1000], got[2000], got[3000], got[3001]) == ("card:18:25", "card:17:24", "card:17:24", "")


def test_long_words_stay_apart(spark):
    """Made-up phones after one of two long words that differ only at their start."""
    one, other = "a" + "x" * 200, "b" + "x" * 200
    rows = [(i, f"{one} at +1 (017) 555-77{i} today") for i in range(10, 30)] + [(100, f"{one} at 555-0199"), (101, f"{other} at 555-0199")]
    got = {r.doc_id: r.spans for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[100], got[101]) == ("phone:205:213", "")
