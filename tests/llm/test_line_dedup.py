"""Short passages that few documents share, short copies and stock lines."""

from basalt.llm import line_dedup


def test_short_repeats_go_and_stock_lines_stay(spark, folder):
    line = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    stock, rare, long = line("stock", 12), line("rare", 12), line("long", 60)
    texts = {
        1: f"{long}\n{line('a', 20)}\n{rare}\nend",
        2: f"{long}\n{line('b', 20)}\n{rare}\nend\n{stock}",  # the rare line in a pair that the long one finds
        3: f"{line('c', 20)}\n{rare}\n{line('d', 20)}",       # and in one that only it finds
        4: "a short text\nof two lines",
        5: "a short text\nof two lines",
        6: "a short text\nof other lines",
    } | {i: f"{line(f'own{i}x', 15)}\n{stock}" for i in range(10, 20)}
    docs = spark.createDataFrame([*texts.items(), (1, texts[1])] + [(3, texts[3])] * 5, "doc_id long, text string")
    rows, _, _ = line_dedup.remove_repeats(docs, folder)
    expected = texts | {2: f"{line('b', 20)}\n{stock}", 3: f"{line('c', 20)}\n{line('d', 20)}", 5: ""}
    assert {r.doc_id: r.text for r in rows.collect()} == expected
