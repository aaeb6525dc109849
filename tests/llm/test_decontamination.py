from __future__ import annotations

from menucast.llm.decontamination import drop_leaks, find_leaks

# Made-up questions and documents.
QUESTION = "A farmer named Paul sells 12 apples and 7 pears to Anna, and then Paul buys 12 kg of flour for her. How many apples were sold?"
OTHER = QUESTION.replace("Paul", "Omar").replace("12", "350").replace("7", "4").replace("Anna", "Mia").replace("kg", "pounds")
SHORT = "Name the only river that flows."


def leaks(spark, texts, items=((1, QUESTION), (2, SHORT), (3, None), (4, ""))):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "0 as item_id", "1 as code", "2 as `at`")
    return {tuple(r)[:2] for r in find_leaks(docs, spark.createDataFrame(list(items), "item_id long, text string")).collect()}


def test_copies_and_other_parameters_are_found(spark):
    filler = "Nothing of this text is in the test set at all. " * 50
    texts = {
        1: QUESTION, 2: f"{filler}\n{OTHER}\n{filler}", 3: filler, 4: None, 5: "", 6: QUESTION.upper() + " " + filler,
        7: filler + SHORT, 8: QUESTION + QUESTION, 9: "Paul Anna Omar 12 7 350 " * 30,
        # One name stands for two people, so the slots do not fit the question's.
        10: "A farmer named Paul sells 12 apples and 7 pears to Paul, and then Omar buys 9 kg of flour for her",
    }
    assert leaks(spark, texts) == {(1, 1), (2, 1), (6, 1), (7, 2), (8, 1)}
    assert leaks(spark, {}) == leaks(spark, texts, []) == set()


def test_values_of_other_lengths_are_found(spark):
    item = "Paul has 12 apples and gives 5 of them to Anna, so how many apples does Paul have left?"
    texts = {
        1: item.replace("12", "twenty five").replace("Anna", "Mary Ann"), 2: item.replace("Paul", "Mary Ann").replace("5", "one hundred and six"),
        3: item.replace("Paul", "Omar"), 4: item.replace("apples", "pears").replace("gives", "sells"),
    }
    assert leaks(spark, texts, [(1, item)]) == {(1, 1), (2, 1), (3, 1)}


def test_short_items_and_items_full_of_values_are_found_by_their_words(spark):
    rich = "Paul 12 Anna 7 Omar 350 Mia 4 Paul 9 Anna 8 and then they all went home 5 Omar 6 Mia 3 Paul 2 Anna 1"
    items = [(1, "What is 15 times 12?"), (2, rich), (3, "Define osmosis.")]
    texts = {1: "Well: what is 15 times 12?", 2: "What is 16 times 12?", 3: f"Read: {rich}", 4: "Please define osmosis now.",
             5: "Omar 8 and then they all went home 7 Paul"}
    assert leaks(spark, texts, items) == {(1, 1), (3, 2), (4, 3)}


def test_one_inconsistent_value_does_not_hide_a_copy(spark):
    items = [(1, QUESTION), (2, "The shop sold 12 red apples and then 7 green pears before it closed for the night.")]
    texts = {1: QUESTION.replace("12 kg", "13 kg"), 2: items[1][1].replace("12", "5").replace("7", "5"), 3: QUESTION.lower()}
    assert leaks(spark, texts, items) == {(1, 1), (2, 2), (3, 1)}


def test_planted_items_are_found_and_clean_documents_kept(spark, sf001):
    docs, items = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    held = {(d["doc_id"], i["item_id"]) for d in docs.collect() for i in items.collect() if i["text"] and i["text"] in (d["text"] or "")}
    found = {tuple(r)[:2] for r in find_leaks(docs, items).collect()}
    assert held and held <= found
    # What else is found shares 13 words in a row with an item, in other case or spacing.
    words = {r["doc_id"]: " ".join((r["text"] or "").split()) for r in docs.collect()}
    items_words = {r["item_id"]: (r["text"] or "").split() for r in items.collect()}
    for doc_id, item_id in found - held:
        own = items_words[item_id]
        assert any(" ".join(own[i:i + 12]) in words[doc_id] for i in range(len(own) - 11))
    kept = drop_leaks(docs, items)
    assert kept.columns == docs.columns and kept.count() == docs.count() - len({d for d, _ in found})


def test_rows_without_an_id_stay(spark):
    docs = spark.createDataFrame([(None, QUESTION), (1, QUESTION), (None, None), (2, "clean")], "doc_id long, text string")
    items = spark.createDataFrame([(1, QUESTION), (None, OTHER)], "item_id long, text string")
    assert sorted(r["doc_id"] or 0 for r in drop_leaks(docs, items).collect()) == [0, 0, 2]


def test_single_words_match_no_longer_text(spark):
    items = [(1, "Yes"), (2, "42")]
    assert leaks(spark, {1: "Yes, we are open today.", 2: "yes!", 3: "Room 42 is free.", 4: "42"}, items) == {(2, 1), (4, 2)}


def test_items_inside_unspaced_text_are_found(spark):
    items = [(1, "世界上最长的河流是哪一条河"), (2, "แม่น้ำที่ยาวที่สุดในโลก")]
    texts = {1: "请回答下面的问题世界上最长的河流是哪一条河谢谢大家", 2: "คำถามแม่น้ำที่ยาวที่สุดในโลกคืออะไร", 3: "世界上最长的桥在哪里", 4: "แม่น้ำ"}
    assert leaks(spark, texts, items) == {(1, 1), (2, 2)}
