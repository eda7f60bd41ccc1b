"""Named jobs over a folder of tables: ``documents``, ``benchmark``, ``conversations``, ``embeddings``, ``labels`` and ``pages``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.llm.arrow_text import held_out
from idweave.llm.chat_format import maximal_conversations, render_chats
from idweave.llm.decontaminate import benchmark_hits
from idweave.llm.html_text import main_text, train_labeller
from idweave.llm.jaccard_join import jaccard_groups
from idweave.llm.language_id import identify_languages, train_languages
from idweave.llm.lattice_dedup import duplicate_vectors
from idweave.llm.piece_codec import encode_pieces
from idweave.llm.ranked_search import search_items
from idweave.llm.secret_scan import PATTERNS, find_secrets, labelled_samples, train_character_models
from idweave.llm.token_files import read_token_files, write_token_files
from idweave.llm.toxicity import score_toxicity, train_toxicity
from idweave.llm.word_codec import encode_words
from idweave.session import ensure_checkpoint_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the pattern spans, and all spans."""
    docs = table(spark, root, "documents")
    found = find_secrets(docs, train_character_models(labelled_samples(docs)), ["doc_id"])
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind, *_ in PATTERNS], F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85% of their 4-word shingles."""
    return jaccard_groups(table(spark, root, "documents"), words=4, percent=85)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain passages of benchmark items."""
    found = benchmark_hits(table(spark, root, "documents"), table(spark, root, "benchmark"), ["doc_id"])
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files under the checkpoint folder and read them back."""
    folder = f"{ensure_checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    files = write_token_files(table(spark, root, "documents"), folder, tokenizer_path("byte_bpe_50k.json"))
    return read_token_files(files).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, root, "documents")
    model = train_languages(docs.filter(~held_out("doc_id")))
    found = identify_languages(docs, model, ["doc_id"])
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def chat_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """Training texts of the logged conversations that no other log continues."""
    return render_chats(maximal_conversations(table(spark, root, "conversations")))


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document and the text decoded from them, as digests."""
    coded = encode_pieces(table(spark, root, "documents"), tokenizer_path("piece_bpe_32k.model"), ["doc_id"], decode=True)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate embeddings of one label, their groups, and which row of each group to keep."""
    found = duplicate_vectors(table(spark, root, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, root, "documents")
    model = train_toxicity(docs.filter(~held_out("doc_id")), table(spark, root, "labels").filter(~held_out("doc_id")))
    found = score_toxicity(docs, model, ["doc_id"])
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    pages = table(spark, root, "pages")
    return main_text(pages, train_labeller(pages), ["page_id", "url"]).withColumn("n_chars", F.length("text").cast("long"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, in all documents."""
    return search_items(table(spark, root, "documents"), table(spark, root, "benchmark"))


def word_ids(spark: SparkSession, root: str) -> DataFrame:
    """Byte-pair ids of every document and the text decoded from them, as digests."""
    coded = encode_words(table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"), ["doc_id"], decode=True)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
