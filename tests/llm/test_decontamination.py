"""Benchmark items in documents, against a comparison of every window with every item."""

import random
from collections import Counter

from bizframes.llm.decontamination import ItemIndex, benchmark_matches, document_benchmark_matches, words_of
from bizframes.sources.tables import load_table


def shingles(words):
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def every_window(docs, items, percent=80):
    found = set()
    for d, text in docs:
        words = words_of(text)
        for i, item in items:
            wanted = words_of(item)
            n = len(wanted)
            if n < 5:
                if n and any(words[at:at + n] == wanted for at in range(len(words))):
                    found.add((d, i))
                continue
            if not set(shingles(wanted)) & set(shingles(words)):
                continue
            # A text shorter than the item is one window.
            for at in range(max(1, len(words) - n + 1)):
                window = shingles(words[at:at + n])
                both = (window & shingles(wanted)).total()
                if both and 100 * both >= percent * (window.total() + n - 4 - both):
                    found.add((d, i))
    return found


def test_windows_with_changes(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdef") for _ in range(3))
    items = [(i, " ".join(word() for _ in range(rng.choice([5, 9, 45, 90, 150])))) for i in range(30)] + [(50, None), (51, "too short"), (52, "")]
    docs = [(1000, None), (1001, ""), (1002, "too short")]
    for d in range(90):
        words = items[d % 30][1].split()
        for _ in range(d // 30):
            words[rng.randrange(len(words))] = word()
        docs.append((d, " ".join(word() for _ in range(rng.randrange(80))) + " ... " + ", ".join(words).upper() + "!\n" + " ".join(word() for _ in range(rng.randrange(60)))))
    # Texts that are an item without its last words.
    cut = [(2000 + 10 * i + k, " ".join(words_of(text)[:-k])) for i, text in items[:30] for k in (1, 3, 8, 20)]
    docs += cut
    expected = every_window(docs, items)
    assert len(expected) > 40 and len(expected & {(d, (d - 2000) // 10) for d, _ in cut}) > 40
    frame = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, item_id int")
    got = benchmark_matches(frame, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == expected


def test_text_shorter_than_the_item():
    words = [f"w{i}" for i in range(39)]
    index = ItemIndex([(1, " ".join(words))])
    assert index.matches(" ".join(words[:-1]), 80) == [(1, 34 / 35, 0, 38)]
    assert index.matches(" ".join(words[:32]), 80) == [(1, 28 / 35, 0, 32)]
    assert index.matches(" ".join(words[:31]), 80) == []


def test_short_items_and_scripts_without_spaces():
    index = ItemIndex([(1, "Who wrote Hamlet?"), (2, "水在什么温度下会沸腾？"), (3, "水")])
    assert index.matches("Tell me: who wrote Hamlet", 80) == [(1, 1.0, 2, 3)]
    assert index.matches("who wrote the play Hamlet", 80) == []
    assert index.matches("问题：水在什么温度下会沸腾", 80) == [(2, 1.0, 2, 10), (3, 1.0, 2, 1)]


def test_position_and_empty_tables(spark):
    item = "one two three four five six"
    assert ItemIndex([(1, item)]).matches("zero zero, " + item + " seven", 80) == [(1, 1.0, 2, 6)]
    docs, none = spark.createDataFrame([(1, item)], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert benchmark_matches(docs, none).count() == 0
    assert benchmark_matches(docs.limit(0), none.unionByName(spark.createDataFrame([(1, item)], none.schema))).count() == 0


def test_documents_table(spark, tiny_dir):
    docs = [(r.doc_id, r.text) for r in load_table(spark, tiny_dir, "documents").collect()]
    items = [(r.item_id, r.text) for r in load_table(spark, tiny_dir, "benchmark").collect()]
    whole = {(d, i) for d, t in docs for i, x in items if x in t}
    assert whole and {(r.doc_id, r.item_id) for r in document_benchmark_matches(spark, tiny_dir).collect()} >= whole
