"""All stages together on small tables with odd rows."""

import random
from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, Part int"


def run(spark, folder, rows):
    rows = [(doc_id, text, lang, source, None if text is None else len(text), "x", 1) for doc_id, text, lang, source in rows]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_copies_and_passages_go_and_other_documents_stay(spark, tmp_path):
    draw = random.Random(5)
    words = ["the", "of", "and", "to", "in", "is", "that", "it", *("".join(draw.choices("abdeilmnorstu", k=6)) for _ in range(400))]

    def text(count):
        return " ".join(draw.choices(words, k=count))

    shared = text(80)
    rows = [(i, text(120), "en", "web") for i in range(30)]
    rows += [(40, f"{text(60)} {shared}", "en", "web"), (41, f"{text(60)} {shared}", "en", "web")]
    rows += [(50, rows[3][1], "en", "web"), (51, rows[3][1], None, "web"), rows[4]]
    rows += [(60, None, "en", "web"), (61, "", None, "web"), (None, text(50), "en", "web"), (62, text(9000), "en", "web")]
    found = run(spark, tmp_path, rows)

    tokens = Counter()
    for row in found:
        tokens[row["doc_id"]] += row["length"]
    assert {*range(30), 40, 41, 62} <= tokens.keys()
    assert not {50, 51} & tokens.keys()  # copies of document 3
    assert tokens[41] < 0.7 * tokens[40]  # its last 80 words stand in document 40
    assert tokens[62] > 9000
    pieces = Counter((row["doc_id"], row["piece"]) for row in found if row["doc_id"] is not None)
    assert set(pieces.values()) == {1}
    filled = Counter()
    for row in found:
        filled[row["sequence_id"]] += row["length"]
    assert max(filled.values()) <= 2048


def test_an_empty_table_gives_no_sequences(spark, tmp_path):
    assert run(spark, tmp_path, []) == []
