"""Line-first cleaning: bad lines go, then documents that lost too much.

Everything is one pass of column expressions over each text, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = r"[#*$%&|<>]"
BLANK, NO_BLANK = r"[\x20\x09-\x0D]+", r"[^\x20\x09-\x0D]"
#: Openings of short lines that say something about a page or its licence, not about its subject, in
#: English, German, French and Spanish.
BOILERPLATE = (
    r"(?iu)^[^\p{L}\p{N}]*(copyright\s*(\u00a9|\(c\)|[0-9]{4})|("
    r"all rights reserved|licensed under|released under|this work is licensed|terms of (use|service)|"
    r"privacy policy|cookie (policy|settings)|accept (all )?cookies|subscribe|sign in|log in|please enable javascript|"
    r"alle rechte vorbehalten|datenschutzerklärung|nutzungsbedingungen|impressum|alle cookies akzeptieren|"
    r"tous droits réservés|politique de confidentialité|mentions légales|accepter (tous )?les cookies|"
    r"todos los derechos reservados|política de privacidad|aviso legal|aceptar (todas )?las cookies)(?![\p{L}\p{N}]))"
)
#: Longer lines are read as prose, however they begin.
BOILERPLATE_WORDS = 20


def _count(text: Column, character: str) -> Column:
    """How often an ASCII character occurs."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def _bad_line(line: Column) -> Column:
    """Navigation bars, symbol noise, shouted or unpunctuated runs and boilerplate."""
    n_words = _count(line, " ") + 1
    return (
        ((_count(line, "|") >= 3) & (_count(line, "|") * 6 >= n_words))
        | (line.rlike(r"[#*$%&<>!]{2}") & (F.regexp_count(line, F.lit(r"[#*$%&<>!]{2,}")) * 3 >= n_words))
        | ((n_words >= 12) & ~line.rlike(r"[.,;:?!\u2026\u3002]"))
        | ((n_words <= BOILERPLATE_WORDS) & line.rlike(BOILERPLATE))
    )


def clean_by_lines(docs: DataFrame, keep: list[str | Column], text_col: str = "text", most_lost_percent: int = 50) -> DataFrame:
    """The ``keep`` columns with text statistics, ``kept`` and ``clean_text``.

    Words are runs of characters other than ASCII white space. ``base_failed`` marks
    texts of fewer than 50 words or with more than half of their words in three-word
    runs that occur twice. Others stay if their bad lines hold at most
    ``most_lost_percent`` of their bytes; ``clean_text`` is the text without those
    lines. A null text counts as empty and stays null in ``clean_text``.
    """
    text = F.coalesce(F.col("text__"), F.lit(""))
    rows = docs.select(*keep, F.col(text_col).cast("string").alias("text__"))
    names = rows.drop("text__").columns
    split = rows.select(*names, "text__", F.array_remove(F.split(text, BLANK), "").alias("words__"), F.split(text, "\n").alias("lines__"))

    hashes = F.transform("words__", lambda w: F.xxhash64(w))
    counted = split.select(
        *names,
        "text__",
        F.size("words__").cast("long").alias("n_words"),
        F.length(F.array_join("words__", "")).cast("long").alias("word_chars"),
        hashes.alias("hashes__"),
        F.filter("lines__", lambda x: x.rlike(NO_BLANK)).alias("full__"),
        F.filter("lines__", lambda x: ~_bad_line(x)).alias("good__"),
    )
    run = F.transform(
        F.slice("hashes__", F.lit(1), F.greatest(F.size("hashes__") - 2, F.lit(0))),
        lambda h, i: F.struct(F.xxhash64(h, F.get("hashes__", i + 1), F.get("hashes__", i + 2)).alias("h"), i.alias("i")),
    )
    sorted_runs = counted.withColumn("runs__", F.sort_array(run))
    twice = F.filter(
        "runs__",
        lambda r, k: F.coalesce(F.get("runs__", k - 1)["h"] == r["h"], F.lit(False)) | F.coalesce(F.get("runs__", k + 1)["h"] == r["h"], F.lit(False)),
    )
    repeated = F.size(F.array_distinct(F.flatten(F.transform(twice, lambda r: F.array(r["i"], r["i"] + 1, r["i"] + 2)))))
    measured = sorted_runs.select(
        *names,
        "text__",
        "n_words",
        "word_chars",
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("full__") - F.size(F.array_distinct("full__"))).cast("long").alias("n_dup_lines"),
        repeated.cast("long").alias("n_repeat_words"),
        F.array_join("good__", "\n").alias("good__"),
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    enough = F.octet_length("good__") * 100 >= F.octet_length(text) * (100 - most_lost_percent)
    return measured.select(
        *names,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & enough).alias("kept"),
        F.when(F.col("text__").isNotNull(), F.col("good__")).alias("clean_text"),
    )
