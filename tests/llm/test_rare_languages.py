"""Language profiles where one language has very few labelled texts, on made-up words."""

from __future__ import annotations

import random

from daypanel.llm import language


def test_a_language_with_few_texts_keeps_its_profile(spark):
    draw = random.Random(12)

    def text(letters: str, words: int = 300) -> str:
        return " ".join("".join(draw.choices(letters, k=6)) for _ in range(words))

    # Hardly a word repeats, and the common language has far more of them.
    rows = [(text("abcdefghijkl"), "common") for _ in range(400)] + [(text("ghijklmnopqr", 40), "rare") for _ in range(2)]
    profiles = language.learn(spark.createDataFrame(rows, "text string, lang string"))
    assert profiles.languages == ["common", "rare"]
    assert {profiles.classify(text("ghijklmnopqr"))[0] for _ in range(50)} == {"rare"}
    assert {profiles.classify(text("abcdefghijkl"))[0] for _ in range(50)} == {"common"}


def test_profiles_rank_the_n_grams_of_their_texts(spark):
    text = "Été à la mer, l'été! été"
    profiles = language.learn(spark.createDataFrame([(text, "fr")], "text string, lang string"))
    assert profiles.classify(text) == ("fr", 1.0)
