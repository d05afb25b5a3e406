"""Names that a text mentions again; all names here are made up."""

from __future__ import annotations

import re

from daypanel.llm import surrogates


def test_later_mentions_get_the_same_stand_ins(spark):
    rows = [
        (0, "Mr John Smith met Mrs Mary Jones at 8.8.8.8. John Smith left; Smith's letter went to Jones, not to Smithson."),
        (1, "Mr Smith came."),
        (2, "A Smith without a title"),
    ]
    got = {r["doc_id"]: r["text"] for r in surrogates.replace_entities(spark.createDataFrame(rows, "doc_id bigint, text string"), "key").collect()}
    found = re.fullmatch(r"Mr (\w+) (\w+) met Mrs (\w+) (\w+) at [\d.]+\. \1 \2 left; \2's letter went to \4, not to Smithson\.", got[0])
    assert found and not {"John", "Smith", "Mary", "Jones"} & set(found.groups())
    assert got[1] == f"Mr {found[2]} came." and got[2] == rows[2][1]


def replaced(spark, *texts: str) -> list[str]:
    rows = surrogates.replace_entities(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), "key").collect()
    return [r["text"] for r in sorted(rows)]


def test_a_title_stays_with_its_name(spark):
    got, = replaced(spark, "token=abcdefgh 8.8.8.8 then Mrs Gerda Blum and Mr Otto Blum")
    found = re.fullmatch(r"token=\w{8} [\d.]+ then Mrs (\w+) (\w+) and Mr (\w+) (\w+)", got)
    assert found[1] in surrogates.NAMES["latin_f"] and found[3] in surrogates.NAMES["latin_m"] and found[2] == found[4] != "Blum"


def test_ordinary_words_stay(spark):
    got = replaced(spark, "Mr Smith Went home", "Dr Will said he Will go", "My name is John Smith. The Smith I know")
    assert re.fullmatch(r"Mr \w+ Went home", got[0]) and "Smith" not in got[0]
    assert re.fullmatch(r"Dr \w+ said he Will go", got[1]) and not got[1].startswith("Dr Will")
    found = re.fullmatch(r"My name is (\w+) (\w+)\. The (\w+) I know", got[2])
    assert found[2] == found[3] != "Smith" and found[1] != "John"


def test_keys_decide_and_differ_by_default(spark):
    docs = spark.createDataFrame([(1, "Mr Smith")], "doc_id bigint, text string")
    assert surrogates.replace_entities(docs, "one").first() == surrogates.replace_entities(docs, "one").first() != surrogates.replace_entities(docs, "two").first()
    assert surrogates.secret_key(spark) != surrogates.secret_key(spark)
    spark.conf.set("spark.daypanel.surrogates.key", "mine")
    try:
        assert surrogates.secret_key(spark) == "mine"
    finally:
        spark.conf.unset("spark.daypanel.surrogates.key")
    assert surrogates.replace_entities(docs.limit(0), "one").count() == 0
