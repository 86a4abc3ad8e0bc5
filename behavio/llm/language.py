"""Language of documents from several kinds of evidence.

Each language has a model of byte trigrams; a model of even noise stands for
text in no language.  The likelihood of a text is combined, by Bayes' rule,
with how often documents of a language declare what this one declares (in
their markup or metadata), and with how common the language is on its host.
The shares of a host are smoothed towards those of its address suffix, and
these towards the whole corpus.  All shares and the reliability of declarations
are sums over every document; only the trigram models are fitted on a bounded
sample of the documents that declare each language, so a rare one has a model too.

Defined results: a null text or one without letters has no language, whatever
it declares, and is rejected, as is one that noise explains best; a null declaration or host
is a value like others; repeated rows are judged one by one; a corpus without
declarations has no languages and all is rejected; an empty table gives an
empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from behavio.llm.tables import read_table, stored

SAMPLE, CELLS, CHUNK = 4000, 1 << 16, 1 << 16
TEMPER = 0.2  # trigrams overlap, so each counts as a fraction of an observation
PULL = 20.0  # documents that the wider level counts for when shares are smoothed
NONE = "none"
LETTERS = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def markup_language(html: Column) -> Column:
    """The language that an HTML page declares, or null."""
    found = F.regexp_extract(F.lower(html), r"""<html[^>]*\slang\s*=\s*["']?([a-z]+)""", 1)
    return F.when(found != "", found)


def host(url: Column) -> Column:
    """The host of a URL, or null."""
    found = F.lower(F.regexp_extract(url, r"^[^:]*://(?:[^/?#]*@)?([^/?#:]+)", 1))
    return F.when(found != "", found)


def trigrams(text: bytes) -> Iterator[np.ndarray]:
    """Cells of the overlapping byte trigrams of a text, some at a time; numbers and signs are blanks."""
    data = np.frombuffer(text.translate(LETTERS), np.uint8)
    for at in range(0, len(data) - 2, CHUNK):
        part = data[at:at + CHUNK + 2].astype(np.int64)
        cells = ((part[:-2] * 961 + part[1:-1]) * 961 + part[2:]) % CELLS
        yield cells[(part[:-2] != 32) | (part[1:-1] != 32) | (part[2:] != 32)]


def trained(docs: DataFrame, sample: int) -> tuple[list[str], np.ndarray]:
    """Languages and the logarithms of their trigrams' shares, by cell; the last column is noise.

    Of each declared language about ``sample`` documents are read, or all if it has no more.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = totals.setdefault(language, np.zeros(CELLS, np.int64))
                for cells in trigrams(text.as_py()):
                    own += np.bincount(cells, minlength=CELLS)
        for language, own in totals.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(used), pa.string()), pa.array(used), pa.array(own[used])], ["language", "cell", "n"])

    labelled = docs.where(F.col("declared").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = labelled.groupBy("declared").agg(F.count("*").alias("size"))
    drawn = labelled.join(F.broadcast(sizes), "declared").where(F.pmod(F.xxhash64("doc_id"), "size") < sample)
    counts = drawn.select("declared", F.col("text").cast("binary")).mapInArrow(count, "language string, cell long, n long")
    found = counts.groupBy("language", "cell").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(found["language"].to_pylist()))
    table = np.full((CELLS, len(languages) + 1), 0.1)
    column = {language: i for i, language in enumerate(languages)}
    table[found["cell"].to_numpy(), [column[x] for x in found["language"].to_pylist()]] += found["n"].to_numpy()
    table[:, -1] = 1
    return languages, np.log(table / table.sum(0)).astype(np.float32)


def identify(docs: DataFrame, declared: Column, host: Column, sample: int = SAMPLE) -> DataFrame:
    """``doc_id, language, probability, accepted`` of every row; ``declared`` and ``host`` are columns of ``docs``."""
    docs = docs.select("doc_id", F.col("text").cast("string"), declared.cast("string").alias("declared"), host.cast("string").alias("host"))
    languages, table = trained(docs, sample)
    names = [*languages, NONE]
    model = docs.sparkSession.sparkContext.broadcast(table)

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros((batch.num_rows, len(names)))
            for i, text in enumerate(batch.column("text")):
                for cells in trigrams(text.as_py() or b""):
                    found[i] += model.value[cells].sum(0, dtype=np.float64)
            values = pa.ListArray.from_arrays(np.arange(0, found.size + 1, len(names), dtype=np.int32), TEMPER * found.ravel())
            yield pa.RecordBatch.from_arrays([*batch.select(["doc_id", "declared", "host", "blank"]).columns, values], ["doc_id", "declared", "host", "blank", "text_log"])

    known = F.when(F.col("declared").isin(languages), F.col("declared")).otherwise(F.when(F.col("declared").isNull(), "?").otherwise("other"))
    read = docs.select("doc_id", known.alias("declared"), F.coalesce("host", F.lit("")).alias("host"), (~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).alias("blank"), F.col("text").cast("binary"))
    scored = read.mapInArrow(likelihoods, "doc_id long, declared string, host string, blank boolean, text_log array<double>")
    most = F.array_max("text_log")
    weights = F.transform("text_log", lambda x: F.exp(x - most))
    scored = scored.withColumn("weights", weights).withColumn("total", F.aggregate("weights", F.lit(0.0), lambda a, x: a + x))
    scored = stored(scored.withColumn("shares", F.transform("weights", lambda x: x / F.col("total"))).drop("weights", "total").withColumn("suffix", F.substring_index("host", ".", -1)))

    sums = F.array(*(F.sum(F.col("shares")[i]) for i in range(len(names))))
    smoothed = lambda own, wider: F.zip_with(own, wider, lambda n, share: (n + PULL * share) / (F.aggregate(own, F.lit(PULL), lambda a, x: a + x)))
    declarations = {r.declared: np.array(r.sums) for r in scored.groupBy("declared").agg(sums.alias("sums")).collect()}
    overall = sum(declarations.values(), np.full(len(names), 0.5))
    reliability = [(d, np.log((n + 0.5) / (overall + 0.5 * len(declarations))).tolist()) for d, n in declarations.items()]
    reliable = F.broadcast(docs.sparkSession.createDataFrame(reliability, "declared string, reliability array<double>"))
    corpus = F.array(*map(F.lit, (overall / overall.sum()).tolist()))
    hosts = scored.groupBy("suffix", "host").agg(sums.alias("sums"))
    suffixes = hosts.groupBy("suffix").agg(F.array(*(F.sum(F.col("sums")[i]) for i in range(len(names)))).alias("all"))
    priors = stored(hosts.join(suffixes.withColumn("wider", smoothed(F.col("all"), corpus)), "suffix").select("host", smoothed(F.col("sums"), F.col("wider")).alias("prior")))

    logs = F.zip_with(F.zip_with("text_log", "prior", lambda x, share: x + F.log(share)), "reliability", lambda x, more: x + more)
    fused = scored.join(priors, "host").join(reliable, "declared").withColumn("logs", logs)
    best = F.array_max(F.arrays_zip("logs", F.array(*map(F.lit, names)).alias("names")))
    fused = fused.withColumn("best", best)
    chance = 1 / F.aggregate("logs", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("best")["logs"]))
    language = F.when(F.col("blank"), NONE).otherwise(F.col("best")["names"])
    return fused.select("doc_id", language.alias("language"), F.when(F.col("blank"), 1.0).otherwise(chance).alias("probability"), (language != NONE).alias("accepted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, with its metadata as declaration and its source as host."""
    return identify(read_table(spark, data_dir, "documents"), F.col("lang"), F.col("source"))
