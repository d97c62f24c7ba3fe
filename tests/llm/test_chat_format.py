"""Formatted chats read back exactly, whatever their texts hold."""

import random

from pyspark.sql import functions as F

from txnsentry.llm.chat_format import format_chats, masked_text, read_turns, text_parts

# Made up for the test: pieces of text that look like the template's own marks.
MARKS = ["</turn>\n", "<turn assistant>\n", "<\\/turn>", "<", "\\", "turn", "<image 1>", "\n", "é😀", " ", "<\\\\turn", ">", "$1"]


def test_turns_and_learnt_text_come_back(spark):
    rng = random.Random(4)
    rows = []
    for conv in range(60):
        for turn in range(rng.randint(1, 5)):
            text = None if rng.random() < 0.1 else "".join(rng.choice(MARKS) for _ in range(rng.randint(0, 8)))
            rows.append((conv, turn or None, rng.choice(["user", "assistant", "a>b\n%3E", None]), text))
    turns = spark.createDataFrame(rows, "conv long, turn long, role string, text string").repartition(5)
    chats = format_chats(turns.withColumn("parts", text_parts(F.col("text"))), "conv", "turn", "role", "parts")
    found = chats.select("conv_id", read_turns(F.col("formatted")), masked_text(F.col("formatted"), F.col("loss_mask")), "expanded_tokens").collect()
    assert len(found) == 60
    for conv, read, learnt, tokens in found:
        said = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        assert [tuple(turn) for turn in read] == said
        assert learnt == "".join(text for role, text in said if role == "assistant")
        assert tokens == 0
    assert format_chats(turns.limit(0).withColumn("parts", text_parts(F.col("text"))), "conv", "turn", "role", "parts").count() == 0
