"""Benchmark items in texts against a search over all windows.  All texts are made up for the tests."""

import random
from collections import Counter

from anchorage.llm import decontamination


def runs(words):
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def likeness(a, b):
    shared = (a & b).total()
    return shared / (a.total() + b.total() - shared)


def test_every_window_that_resembles_an_item_is_found(spark):
    rnd = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    items = {i: rnd.choices(words, k=n) for i, n in enumerate([60, 60, 25, 40, 8, 5])}
    texts = {}
    for i in range(120):
        item = list(items[i % len(items)])
        if i % 3 == 0:  # both halves swapped, as a text that tells the same in another order
            item = item[len(item) // 2:] + item[:len(item) // 2]
        elif i % 3 == 1:
            item[rnd.randrange(len(item))] = "changed"
        before, after = (rnd.choices(words, k=rnd.choice([0, 3, 80])) for _ in range(2))
        texts[i] = before + item[:rnd.choice([len(item), len(item) - 3])] + after
    expected = {}
    for doc, text in texts.items():
        for name, item in items.items():
            size = min(len(item), len(text))
            best = max(likeness(runs(text[s:s + size]), runs(item)) for s in range(len(text) - size + 1))
            if best >= 0.8:
                expected[doc, name] = best
    docs = spark.createDataFrame([(k, " ".join(v)) for k, v in texts.items()], "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(v)) for k, v in items.items()], "item_id long, text string")
    found = decontamination.contaminated(docs, bench).collect()
    assert {(r["doc_id"], r["item_id"]): r["similarity"] for r in found} == expected
    for r in found:
        window = texts[r["doc_id"]][r["first_word"]:r["first_word"] + r["n_words"]]
        assert likeness(runs(window), runs(items[r["item_id"]])) == r["similarity"]
    assert 0.8 < expected[0, 0] < 1  # swapped halves


def test_short_items_match_word_for_word(spark):
    docs = spark.createDataFrame([(1, "so Four  score years ago"), (2, "four score and more"), (3, "score"), (4, None), (5, "")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, "four score years"), (8, "Score"), (9, None), (10, " ")], "item_id long, text string")
    found = decontamination.contaminated(docs, bench).select("doc_id", "item_id", "first_word").collect()
    assert {tuple(r) for r in found} == {(1, 7, 1), (1, 8, 2), (2, 8, 1), (3, 8, 0)}
