"""Find credentials in texts: by pattern, and by how random their characters look.

Patterns find assignments, access keys and long hexadecimal numbers.  Other secrets are
told from ordinary identifiers by two first-order Markov models of characters, one of
random strings and one of ordinary identifiers: a token is a secret when the
log-likelihood ratio of the two favours random by enough.  All of it is SQL expressions.
"""

from __future__ import annotations

import json
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.llm.arrow_text import bounded_sample

#: Kind, pattern, number of the group that holds the secret, its least length, and a test that is true where it can match.
PATTERNS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6,
     r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}"""),
    ("access", r"AKIA[A-Z0-9]+", 0, 20, r"AKIA[A-Z0-9]{16}"),
    ("hex", r"[0-9a-f]+", 0, 24, r"[0-9a-f]{24}"),
]
#: Tokens that the character models judge: long enough, with a letter.
TOKEN = r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}"
_SPANS = "array<struct<start: int, rank: int, end: int>>"


def _spans(text: str, pattern: str, group: int, least: int, can: str, rank: int) -> Column:
    """Spans (code points) of the leftmost non-overlapping matches whose group has at least ``least`` characters."""
    found = F.transform(
        F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value")),
        lambda m: F.struct(F.length(m["gap"]).alias("gap"), F.length(m["match"]).alias("match"), F.length(m["value"]).alias("value")))
    placed = F.aggregate(
        found, F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans")),
        lambda done, m: F.struct(
            (done["at"] + m["gap"] + F.coalesce(m["match"], F.lit(0))).alias("at"),
            F.when(m["value"] >= least, F.concat(done["spans"], F.array(F.struct(
                (done["at"] + m["gap"]).alias("start"), F.lit(rank).alias("rank"), (done["at"] + m["gap"] + m["match"]).alias("end")))))
            .otherwise(done["spans"]).alias("spans")),
        lambda done: done["spans"])
    return F.when(F.col(text).rlike(can), placed).otherwise(F.array().cast(_SPANS))


def labelled_samples(docs: DataFrame, text: str = "text", max_rows: int = 2000) -> DataFrame:
    """``(token, random)`` built from the words of about ``max_rows`` texts, the documented bound of the sample.

    Ordinary identifiers are words, words joined in the usual ways, with and without digits, and numbers.  Random
    strings are digests of the words, written in hexadecimal and in base 64.
    """
    words = (bounded_sample(docs.select(F.col(text).alias("text")).dropna(), max_rows)
             .select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z]{2,}"), F.lit(0))).alias("word")).distinct())
    digest = F.sha2("word", 256)
    number = F.abs(F.xxhash64("word")).cast("string")
    made = [(F.col("word"), False), (F.concat_ws("_", "word", F.lower("word"), F.substring(number, 1, 2)), False),
            (F.concat("word", F.initcap("word"), F.substring(number, 1, 1)), False), (F.concat_ws("-", "word", F.substring(number, 1, 4)), False),
            (F.concat(F.lower("word"), F.initcap("word"), F.initcap("word")), False), (F.upper(F.concat_ws("_", "word", "word")), False),
            *[(F.concat_ws(mark, "word", F.lower("word")), False) for mark in ("-", "/", "+", "=", "--__//++==")],
            (number, False), (digest, True), (F.translate(F.base64(F.unhex(digest)), "=", ""), True)]
    return words.select(F.explode(F.array(*[F.struct(t.alias("token"), F.lit(r).alias("random")) for t, r in made])).alias("s")).select("s.*")


def train_character_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio (random to ordinary) of each pair of ASCII characters, at 128 * first + second.

    Counts reach the driver as one row per label and pair, at most 32,768.
    """
    pairs = samples.filter("length(token) > 1").select("random", F.explode(F.expr(
        "transform(sequence(1, length(token) - 1), i -> ascii(substr(token, i, 1)) * 128 + ascii(substr(token, i + 1, 1)))")).alias("pair"))
    counts = {(r.random, r.pair): r["count"] for r in pairs.filter("pair < 16384").groupBy("random", "pair").count().collect()}
    after = {(label, first): sum(counts.get((label, 128 * first + second), 0) for second in range(128))
             for label in (True, False) for first in range(128)}

    def chance(label: bool, pair: int) -> float:
        return log((counts.get((label, pair), 0) + 0.5) / (after[label, pair // 128] + 32))

    return [round(chance(True, p) - chance(False, p), 4) for p in range(128 * 128)]


def find_secrets(docs: DataFrame, ratios: list[float], keep: list[str], text: str = "text", least_ratio: float = 12.0) -> DataFrame:
    """``keep`` and ``secrets``, an array of ``(start, kind, end)`` by start: code points, the end exclusive.

    Kinds are those of ``PATTERNS`` and ``random``, found by the character models where no
    pattern has found anything.  A null or empty text has none.
    """
    source = docs.select(F.struct(*keep).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    known = source.withColumn("known", F.concat(*[_spans("text", p, g, n, can, i) for i, (_, p, g, n, can) in enumerate(PATTERNS)]))
    tokens = known.withColumn("tokens", _spans("text", TOKEN, 0, 16, TOKEN, len(PATTERNS)))
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")

    def ratio(token: Column) -> Column:
        code = lambda i: F.ascii(F.substr(token, i, F.lit(1)))
        return F.aggregate(F.sequence(F.lit(1), F.length(token) - 1), F.lit(0.0),
                           lambda total, i: total + F.get(table, code(i) * 128 + code(i + 1)))

    added = F.filter("tokens", lambda t: ~F.exists("known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"]))
                     & (ratio(F.substr("text", t["start"] + 1, t["end"] - t["start"])) >= least_ratio))
    kinds = F.array(*[F.lit(k) for k, *_ in PATTERNS], F.lit("random"))
    return tokens.select("row.*", F.transform(
        F.array_sort(F.concat("known", F.when(F.size("tokens") > 0, added).otherwise(F.col("tokens")))),
        lambda s: F.struct(s["start"].alias("start"), F.get(kinds, s["rank"]).alias("kind"), s["end"].alias("end"))).alias("secrets"))


def redact(text: str, secrets: str, mark: str = "[secret]") -> Column:
    """The text with every secret replaced by ``mark``; secrets that overlap are replaced once."""
    done = F.aggregate(
        secrets, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda d, s: F.struct(
            F.when(s["start"] >= d["at"], F.concat(d["out"], F.substr(text, d["at"] + 1, s["start"] - d["at"]), F.lit(mark)))
            .otherwise(d["out"]).alias("out"), F.greatest(d["at"], s["end"]).alias("at")),
        lambda d: F.concat(d["out"], F.substr(text, d["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, done).otherwise(F.col(text))
