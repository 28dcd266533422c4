"""Languages of web pages from several kinds of evidence.

Bayes' rule joins what the text says with what its surroundings say.  The
text's likelihood comes from character trigrams counted by Spark over labelled
documents.  The language that the markup declares is weighed by how often such
declarations agree with the text.  The prior belongs to the host: its pages'
languages, smoothed towards those of its domain, then of its address suffix,
then of all pages.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.llm import words as W
from sparkworks.llm.quality import BITS, gram_codes
from sparkworks.session import materialize
from sparkworks.sources.tables import read_table

GRAMS = 1 << 3 * BITS
#: A page's trigrams repeat each other's evidence, so their mean counts as this many independent ones.
INDEPENDENT = 30
#: Pages of a wider level that weigh as much as a host's own.
SMOOTHING = 5.0

#: Scripts, styles, comments and tags; one that is never closed hides the rest of the page, as in a browser.
HIDDEN = re.compile(r"(?is)<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[a-z/!?][^>]*(?:>|\Z)")
ROOT = re.compile(r"(?i)<html\b([^>]*)")
DECLARED = re.compile(r"(?i)\slang\s*=\s*[\"']?([a-z]{2,3})\b")


def declared_language(page: str) -> str | None:
    """The language code that the page's root element states."""
    root = ROOT.search(page)
    found = root and DECLARED.search(root[1])
    return found[1].lower() if found else None


def trigram_table(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``docs`` (text, lang), and the smoothed log share of each trigram in each."""
    def count(batches):
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for rows, data, offsets in W.text_slices(batch):
                codes, inside = gram_codes(data, offsets)
                text = np.repeat(np.arange(rows.num_rows), np.diff(offsets))
                langs = np.array(rows.column("lang").to_pylist(), object)
                for lang in set(langs):
                    mine = inside & (langs == lang)[text]
                    found, times = np.unique(codes[mine] & (GRAMS - 1), return_counts=True)
                    total.setdefault(lang, np.zeros(GRAMS, np.int64))[found] += times
        for lang, sums in total.items():
            found = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(sums[found])], names=["lang", "gram", "n"])

    known = docs.where("lang is not null and text is not null").select("lang", "text")
    table = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    langs = sorted(table["lang"].unique())
    counts = np.full((GRAMS, len(langs)), 0.5)
    counts[table["gram"], np.searchsorted(langs, table["lang"].to_numpy(str)) if langs else []] += table["n"]
    return langs, np.log(counts / counts.sum(0)).astype(np.float32)


def _text_evidence(pages: DataFrame, langs: list[str], shares: np.ndarray) -> DataFrame:
    """page_id, url, declared language and likelihoods of the visible text, in the order of ``langs``, scaled to sum to one."""
    shared = pages.sparkSession.sparkContext.broadcast(shares)

    def start():
        def compute(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray):
            pages = [t or "" for t in rows.column("text").to_pylist()]
            declared = [declared_language(p) for p in pages]
            texts = pa.RecordBatch.from_arrays([pa.array([html.unescape(HIDDEN.sub(" ", p)) for p in pages], pa.string())], names=["text"])
            out = []
            for _, plain, borders in W.text_slices(texts):
                codes, inside = gram_codes(plain, borders)
                kept = np.concatenate([[0], np.cumsum(inside)])[borders]
                logs = shared.value[codes[inside] & (GRAMS - 1)]
                for a, b in zip(kept[:-1].tolist(), kept[1:].tolist(), strict=True):
                    mean = logs[a:b].mean(0) if b > a else np.zeros(len(langs))
                    share = np.exp((mean - mean.max()) * min(b - a, INDEPENDENT))
                    out.append(share / share.sum())
            return declared, out

        return compute

    return W.map_texts(pages.withColumn("text", F.col("html")), start, "declared string, likelihood array<double>", ("page_id", "url"))


def _scaled(values: Column) -> Column:
    total = F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    return F.transform(values, lambda x: x / total)


def _shares(rows: DataFrame, by: list[str], size: int) -> DataFrame:
    """Summed language shares of each group, and the number of its pages."""
    sums = [F.sum(F.col("likelihood")[i]) for i in range(size)]
    return rows.groupBy(*by).agg(F.array(*sums).alias("sums"), F.count("*").alias("pages"))


def page_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """page_id, host, declared, text_lang (by the text alone), lang and probability.

    ``pages`` needs page_id, url and html; ``docs`` needs text and lang and
    should name all languages that can be told.  A page without text rests on
    its declaration and host; one without an address has the prior of all such
    pages.  Repeated rows count and are answered each.  Without labelled
    documents all languages are null."""
    langs, shares = trigram_table(docs)
    if not langs:
        return pages.select("page_id", *[F.lit(None).cast("string").alias(c) for c in ("host", "declared", "text_lang", "lang")], F.lit(None).cast("double").alias("probability"))
    names, size = F.array(*map(F.lit, langs)), len(langs)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = materialize(_text_evidence(pages, langs, shares).withColumn("host", host)
                       .withColumns({"domain": F.substring_index("host", ".", -2), "suffix": F.substring_index("host", ".", -1)}))

    # What the pages of each host, domain and suffix, and all pages, say together.
    hosts = _shares(rows, ["suffix", "domain", "host"], size).withColumnsRenamed({"sums": "host_sums", "pages": "host_pages"})
    for level in ("domain", "suffix"):
        hosts = hosts.join(_shares(rows, [level], size).withColumnsRenamed({"sums": f"{level}_sums", "pages": f"{level}_pages"}), level)
    hosts = hosts.drop("suffix", "domain").join(F.broadcast(_shares(rows, [], size).select(F.col("sums").alias("all_sums"))))  # one row
    # Each level is smoothed towards the one above it.  A page has no part in its own prior.
    known = rows.join(hosts, "host").withColumn("prior", _scaled(F.transform(F.arrays_zip("all_sums", "likelihood"), lambda x: x["all_sums"] - x["likelihood"] + 1.0)))
    for level in ("suffix", "domain", "host"):
        known = known.withColumn("prior", F.transform(
            F.arrays_zip(F.col(f"{level}_sums").alias("sums"), "likelihood", "prior"),
            lambda x: (x["sums"] - x["likelihood"] + SMOOTHING * x["prior"]) / (F.col(f"{level}_pages") - 1 + SMOOTHING)))
    # How often each declaration stands on pages of each language: one row for each short code.
    said = _shares(rows, ["declared"], size).select(F.col("declared").alias("code"), F.transform("sums", lambda x: x + 0.5).alias("said"))
    totals = _shares(rows, [], size).select(F.col("sums").alias("all"))
    said = materialize(said.join(F.broadcast(totals)).select("code", F.transform(F.arrays_zip("said", "all"), lambda x: x["said"] / (x["all"] + 1.0)).alias("said")))

    fused = _scaled(F.transform(F.arrays_zip("likelihood", "prior", "said"), lambda x: (x["likelihood"] + 1e-9) * x["prior"] * x["said"]))
    best = lambda values: F.element_at(names, F.array_position(values, F.array_max(values)).cast("int"))
    return (known.join(said, F.col("declared").eqNullSafe(F.col("code")))
            .withColumn("fused", fused)
            .select("page_id", "host", "declared", best(F.col("likelihood")).alias("text_lang"), best(F.col("fused")).alias("lang"), F.array_max("fused").alias("probability")))


def languages_of_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every web page, learned from the labelled documents."""
    return page_languages(read_table(spark, base_dir, "pages"), read_table(spark, base_dir, "documents"))
