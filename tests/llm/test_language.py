"""Language identification on invented languages, held out from training."""

import random

from pyspark.sql import functions as F

from behavio.llm import language

KIND = "doc_id long, text string, html string, url string, language string, host string"
SYLLABLES = {"en": ["the", "ing", "wh", "ou"], "fr": ["eau", "qué", "ai", "ux"], "de": ["sch", "ung", "ü", "ei"]}


def words(draw, lang, n):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randrange(1, 4))) for _ in range(n))


def test_evidence_is_combined(spark):
    """Texts and pages are made up: one in ten declares a wrong language, hosts mostly keep to one."""
    draw, rows, truth = random.Random(6), [], {}
    for i in range(900):
        truth[i] = draw.choice(sorted(SYLLABLES))
        said = draw.choice(sorted(SYLLABLES)) if i % 10 == 0 else truth[i]
        rows.append((i, words(draw, truth[i], 60), f'<!DOCTYPE html><HTML class=a lang="{said}-XX">' if i % 7 else "<html>", f"http://www.{truth[i]}{i % 3}.{truth[i]}/a", "x", "y"))
    for i, lang in ((2000, "fr"), (2001, "de")):  # too short to tell, but the host and the page do
        truth[i] = lang
        rows.append((i, "ok ok", f"<html lang={lang}>", f"http://www.{lang}1.{lang}/", "x", "y"))
    odd = [(3000, None), (3001, " \n"), (3002, "\x01\x02\x03\x04\x05\x06" * 90), (3003, "9"), (None, words(draw, "en", 50)), (3004, words(draw, "fr", 100_000))]
    rows += [(i, t, None, None, None, None) for i, t in odd]
    docs = spark.createDataFrame(rows, KIND)
    found = language.identify(docs, language.markup_language(F.col("html")), language.host(F.col("url")), sample=300)
    got = {r.doc_id: r for r in found.collect()}
    assert len(got) == len(rows)
    assert sum(got[i].language == lang for i, lang in truth.items()) >= 0.99 * len(truth)
    assert got[2000].language == "fr" and got[2001].language == "de"
    assert not any(got[i].accepted for i in (3000, 3001, 3002))
    assert got[3004].language == "fr" and got[None].language == "en" and got[None].accepted
    assert all(0 < r.probability <= 1.000001 for r in got.values())


def test_tables_without_rows_or_declarations(spark):
    empty = spark.createDataFrame([], KIND)
    assert language.identify(empty, F.col("language"), F.col("host")).count() == 0
    silent = spark.createDataFrame([(1, "some text here", None, None, None, None)], KIND)
    assert [r.accepted for r in language.identify(silent, F.col("language"), F.col("host")).collect()] == [False]


def test_rare_languages_have_a_model(spark):
    """Made-up texts: one common language and 70 that three documents each declare."""
    rows = [(i, "the thing out there", "en") for i in range(3000)]
    rows += [(5000 + 3 * i + j, f"{chr(0x4E00 + 9 * i) * 3} {chr(0x4E01 + 9 * i) * 4} " * 20, f"rare{i}") for i in range(70) for j in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.identify(docs, F.col("lang"), F.lit("x"), sample=50).collect()}
    assert all(got[i].accepted and got[i].language == lang for i, _, lang in rows)
