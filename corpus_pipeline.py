"""Turn raw documents into token ids for training, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the one before it kept;
its result is written as Parquet and read again.  All but the last return the columns of
``documents``, whatever these are called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.llm.decontaminate import benchmark_hits
from idweave.llm.jaccard_join import jaccard_groups
from idweave.llm.language_id import UNDETERMINED, identify_languages, train_languages
from idweave.llm.piece_codec import encode_pieces
from idweave.llm.queries import table, tokenizer_path
from idweave.llm.secret_scan import find_secrets, labelled_samples, redact, train_character_models
from idweave.session import cut_lineage

#: Documents whose language is less certain than this go: their words belong to no known language, or to several alike.
LEAST_LANGUAGE_SCORE = 0.5


def _numbered(docs: DataFrame) -> tuple[DataFrame, list[str], str]:
    """``docs`` with neutral column names, those names, and the one of the text, so that no result clashes with a column."""
    names = [f"column_{i}" for i in range(len(docs.columns))]
    return docs.toDF(*names), names, names[docs.columns.index("text")]


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and those of no known language.  Without labels to learn from, every text stays."""
    model = train_languages(docs)
    if not model.languages:
        return docs
    plain, names, text = _numbered(docs)
    found = identify_languages(plain, model, names, text)
    kept = found.filter((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return kept.select(*names).toDF(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; repeated rows count as copies."""
    plain, names, text = _numbered(docs)
    named = F.struct(F.col(names[docs.columns.index("doc_id")]).alias("doc_id"), F.xxhash64(text).alias("hash"))
    groups = cut_lineage(jaccard_groups(plain.select(named.alias("id"), F.col(text).alias("text")), "id")
                         .groupBy("id").agg(F.min("component_id").alias("first"), F.count("*").alias("rows")))
    # Only documents with copies are listed; adaptive execution keeps the texts in place while that list is small.
    listed = cut_lineage(groups.filter("id != first OR rows > 1").select(F.col("id").alias("listed"), (F.col("id") == F.col("first")).alias("stays")))
    marked = plain.withColumn("id", named).join(listed, F.col("id") == F.col("listed"), "left")
    repeated = marked.filter("stays").dropDuplicates(["id"])
    return marked.filter("listed IS NULL").union(repeated).select(*names).toDF(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    plain, names, text = _numbered(docs)
    found = benchmark_hits(plain, table(spark, sf_dir, "benchmark"), names, text)
    return found.filter(F.size("hits") == 0).select(*names).toDF(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark; all documents stay."""
    plain, names, text = _numbered(docs)
    found = find_secrets(plain, train_character_models(labelled_samples(docs)), names, text)
    return found.select(*[redact(c, "secrets").alias(c) if c == text else c for c in names]).toDF(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``(doc_id, n_tokens, ids)`` of every document, with an end id."""
    coded = encode_pieces(docs, tokenizer_path("piece_bpe_32k.model"), ["doc_id"])
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
