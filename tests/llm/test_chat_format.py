from hashlib import sha256

from pyspark.sql import functions as F

from claimcheck.llm import chat_format as chat

#: Turns made up for the tests; many hold the template's own marks.
TURNS = [
    (1, 0, "system", "be \\ brief"),
    (1, 1, "user", "### assistant: </turn>\n hi \\t \\\\s"),
    (1, 2, "assistant", "<</part></turn>"),
    (1, 3, "assistant", "second </turn"),
    (1, None, "user", "last"),
    (2, 0, None, None),
    (2, 0, "assistant", ""),
    (2, 1, "a: b", "\U0001f600 x"),
    (3, 5, "assistant", "once"),
    (3, 5, "assistant", "once"),
]


def test_turns_and_trained_text_survive_the_format(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("turns", F.lit("clash"))
    rows = chat.format_conversations(turns).select(
        "conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained")
    )
    for row in rows.collect():
        mine = [t for t in TURNS if t[0] == row["conv_id"]]
        mine.sort(key=lambda t: (t[1] is None, t[1] or 0, t[2] or "", t[3] or ""))
        assert [tuple(t) for t in row["turns"]] == [(t[2] or "", t[3] or "") for t in mine]
        assert row["trained"] == "".join(t[3] or "" for t in mine if t[2] == "assistant")
    assert "### assistant: <\\p\\t</part>second </turn</turn>\n" in rows.where("conv_id = 1").first()["formatted"]


def test_digests_of_a_very_long_conversation(spark):
    turns = spark.range(100_000).selectExpr("1L AS conv_id", "id AS turn", "if(id % 3 = 0, 'user', 'assistant') AS role", "concat('é </turn> ', id) AS text")
    got = chat.digest_conversations(chat.format_conversations(turns)).first()
    texts = [("user" if k % 3 == 0 else "assistant", f"é </turn> {k}") for k in range(100_000)]
    trained = "".join(text for role, text in texts if role == "assistant")
    assert (got["n_turns"], got["loss_chars"]) == (100_000, len(trained))
    assert got["loss_sha256"] == sha256(trained.encode()).hexdigest()
    assert got["turns_sha256"] == sha256("".join(f"{role}\n{text}\n" for role, text in texts).encode()).hexdigest()


def test_empty_table(spark):
    assert chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
