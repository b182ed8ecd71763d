import random

from repopulse.llm import decontamination

draw = random.Random(5)
VOCABULARY = ["".join(draw.choices("abcdefghijklmnop", k=draw.randrange(2, 9))) for _ in range(3000)]
COMMON = ["the", "of", "and", "to", "in"]


def prose(n):
    return [draw.choice(COMMON) if draw.random() < 0.4 else draw.choice(VOCABULARY) for _ in range(n)]


def test_finds_copies_and_rewordings_only(spark, documents, clashing):
    items = [prose(n) for n in (15, 30, 59, 200)]
    reworded = list(items[2])
    for i in range(3, 45, 5):
        reworded[i] = "other"
    held = {1: items[0], 2: items[1], 3: items[2], 4: reworded, 5: items[3], 6: items[0] + prose(5) + items[1]}
    rows = [(i, " ".join(prose(70) + words + prose(90))) for i, words in held.items()]
    rows += [(i, " ".join(prose(300))) for i in range(10, 40)] + [(41, None), (42, ""), (1, rows[0][1]), (None, " ".join(items[1]).upper() + ".")]
    benchmark = spark.createDataFrame(
        [(i, " ".join(w)) for i, w in enumerate(items)] + [(7, None), (8, ""), (9, "the of"), (None, " ".join(items[2]))], "item_id long, text string"
    )
    docs = clashing(documents(rows))
    got = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs.select("doc_id", "text"), benchmark).collect()}
    assert got == {(1, 0), (2, 1), (3, 2), (3, None), (4, 2), (4, None), (5, 3), (6, 0), (6, 1), (None, 1)}
    left = decontamination.without_leaks(docs, benchmark)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {*range(10, 40), 41, 42}


def leaks(spark, documents, texts, benchmark, columns="item_id long, text string"):
    docs = documents([(i, " ".join(words)) for i, words in enumerate(texts)]).select("doc_id", "text")
    return {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, spark.createDataFrame(benchmark, columns)).collect()}


def test_finds_excerpts_that_begin_at_any_word_of_a_long_item(spark, documents):
    item = prose(200)
    texts = [prose(50) + item[i : i + 89] + prose(50) for i in range(112)]
    assert leaks(spark, documents, texts, [(1, " ".join(item))]) == {(i, 1) for i in range(112)}


def test_finds_rewordings_of_rare_and_final_words(spark, documents):
    items = [prose(n) for n in (20, 40, 59) for _ in range(8)]
    texts = []
    for n, item in enumerate(items):
        rare = [i for i, word in enumerate(item) if word not in COMMON]
        changed = {len(item) - 1, *draw.sample(rare, int(len(item) * (0.25, 0.3)[n % 2]))}
        texts.append(prose(40) + [f"new{i}" if i in changed else word for i, word in enumerate(item)] + prose(60))
    texts += [prose(200) for _ in range(50)]
    assert leaks(spark, documents, texts, [(i, " ".join(w)) for i, w in enumerate(items)]) == {(i, i) for i in range(len(items))}
    # a named answer must be there in full
    named = [(i, " ".join(w), answer) for i, (w, answer) in enumerate(zip(items, ["absent answer", " ".join(texts[1][:2])]))]
    assert leaks(spark, documents, texts, named, "item_id long, text string, answer string") == {(1, 1)}


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = documents([(1, " ".join(prose(50)))])
    assert decontamination.benchmark_leaks(docs.select("doc_id", "text"), none).count() == 0
    assert decontamination.without_leaks(docs, none).count() == 1
    some = spark.createDataFrame([(1, " ".join(prose(50)))], "item_id long, text string")
    assert decontamination.without_leaks(documents([]), some).count() == 0
