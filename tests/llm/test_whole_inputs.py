"""Nothing is left out for being very short or very long."""

from pyspark.sql import functions as F

from tenantlens.llm.decontamination import contamination
from tenantlens.llm.samples import labelled_sample, shortened


def test_short_benchmark_items_count_word_for_word(spark):
    # Made-up items and texts.
    items = spark.createDataFrame([(1, "Blue  Heron sings"), (2, "zebra"), (3, ""), (4, None), (5, "one two three four five six")], "item_id int, text string")
    docs = spark.createDataFrame([(1, "there a blue heron\nsings"), (2, "blue heron never sings"), (3, "ZEBRA"), (4, "zebras"), (5, None), (6, ""),
                                  (7, "zebra zebra one two three four five six")], "doc_id long, text string")
    found = {r.doc_id: (r.contaminated, r.item_ids, r.similarity) for r in contamination(docs, items).collect()}
    clean = (False, [], 0.0)
    assert found == {1: (True, [1], 1.0), 2: clean, 3: (True, [2], 1.0), 4: clean, 5: clean, 6: clean, 7: (True, [2, 5], 1.0)}


def test_long_texts_give_all_their_parts(spark):
    text = " ".join(f"w{i}" for i in range(20_000))
    frame = spark.createDataFrame([(text,), ("short",), (None,)], "text string")
    long, short, missing = (r[0] for r in frame.select(shortened("text", 16_000)).collect())
    assert (short, missing) == ("short", None)
    assert len(long) == 16_015 and long.startswith("w0 w1 ") and long.endswith(" w19999")
    assert {int(line.split()[1][1:]) // 2000 for line in long.split("\n")} == set(range(10))


def test_a_late_sentence_of_a_training_text_is_learnt_from(spark):
    late = "calm words. " * 20_000 + "nasty"
    docs = spark.createDataFrame([(1, late), (2, "calm words.")], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") == 1).cast("int").alias("toxic"))
    texts = {r["doc_id"]: r["text"] for r in labelled_sample(docs, labels, "toxic", 10)[0].to_pylist()}
    assert texts == {1: late, 2: "calm words."}
