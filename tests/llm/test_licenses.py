"""Licence notices in other wordings."""

import random

from clinspark.llm.licenses import find_licenses


def test_notices_with_words_put_in_or_left_out(spark):
    rows = [(1, "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"),
            (2, "Redistribution and use in source and binary forms, with or without modification, are permitted (subject to the limitations in the "
                "disclaimer below) provided that the following conditions are met"),
            (3, "Permission to use the pool is granted for any purpose with or without a fee")]
    got = {r.doc_id: r.labels for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: "isc", 2: "bsd", 3: ""}


def test_every_notice_with_enough_words_is_found(spark):
    """Made-up notices that lack up to a fifth of their words, two in each text, among words of the same vocabulary."""
    rnd = random.Random(4)
    words = [a + b for a in "bcdfgklmnp" for b in ("a", "en", "or", "ust")]
    notices = [(f"n{i}", f"key{i} phrase", " ".join([*rnd.choices(words, k=n), f"key{i} phrase"])) for i, n in enumerate([3, 8, 20, 60, 150])]
    rows, want = [], {}
    for doc in range(60):
        parts, chosen = [rnd.choices(words, k=200)], rnd.sample(notices, 2)
        want[doc] = ",".join(sorted(label for label, _, _ in chosen))
        for _, _, text in chosen:
            own = text.split()
            lost = set(rnd.sample(range(len(own) - 2), int(0.2 * len(own))))
            parts += [[w for i, w in enumerate(own) if i not in lost], rnd.choices(words, k=200)]
        rows.append((doc, " ".join(w for p in parts for w in p)))
    rows.append((60, " ".join(rnd.choices(words, k=2000))))
    got = {r.doc_id: r.labels for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), notices=notices).collect()}
    assert got == want | {60: ""}
