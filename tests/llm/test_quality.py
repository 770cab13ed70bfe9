"""Rules for single lines. All lines are made up for the test."""

from pyspark.sql import functions as F

from vitrine.llm.quality import _bad_line

BAD = ["Copyright © Example Press", "© Copyright 2020 Example", "Sign in", "- Subscribe!", "Política de privacidad", "Tous droits réservés.", "Impressum"]
GOOD = [
    "Sign inversion flips the result.", "Copyright law protects authors, and has done so for long.", "Subscribers pay less.", "Impressumspflicht gilt hier.",
    "Subscribe is what the old king told his scribe to do, who then wrote his name under the long letter to the pope.",
]


def test_boilerplate_needs_whole_words_and_short_lines(spark):
    lines = spark.createDataFrame([(x,) for x in BAD + GOOD], "line string")
    assert [r.line for r in lines.where(_bad_line(F.col("line"))).collect()] == BAD
