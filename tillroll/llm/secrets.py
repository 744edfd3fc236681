"""Find credentials in whole texts: known patterns, and strings that look random.

The patterns catch keyword assignments, access key ids and long hexadecimal
runs.  Everything else is left to two character Markov models, one of random
strings and one of ordinary identifiers: a token is a secret if the first
explains it better by a clear margin of log-likelihood.  Tokens without digits may be
identifiers or paths in a style the ordinary words lack, so their letters are judged in
lower case, by a margin that long ordinary words stay below.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.sampling import bounded_sample

KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
#: Runs are matched whole, so a minimum length in the pattern keeps the same runs as a check afterwards.
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_RUN = re.compile(r"[0-9a-f]{32,}")
#: In the order in which kinds that start at one place are listed.
PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

ALPHABET = string.ascii_letters + string.digits + "+/_-"
#: Keys that services hand out have 16 characters or more; shorter strings say too little either way.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}")
SPANS = "array<struct<kind:string,start:int,end:int>>"

#: Labelled examples of how names and paths are written in code, which a corpus of prose may lack.
IDENTIFIERS = (
    "kubernetes_cluster_manifest_v1 max_retry_count_per_request user_profile_settings_page_2 read_csv_into_table_v3 "
    "get_connection_from_pool test_parser_handles_empty_input load_balancer_health_check monthly_report_2023_final_version "
    "MAX_BUFFER_SIZE_BYTES DEFAULT_CONNECTION_TIMEOUT_MS HTTP_STATUS_NOT_FOUND_404 ENABLE_EXPERIMENTAL_FEATURES "
    "getElementByIdentifier parseJsonResponseBody HttpRequestHandlerFactory AbstractServiceProviderBean convertUtf8ToBase64String "
    "isUserLoggedInToday2 XmlDocumentBuilderFactory UserAccountController3 handleButtonClickEvent calculateTotalPriceWithTax "
    "src/main/java/org/project/util/StringHelper src/components/navigation/HeaderMenu /usr/local/share/applications/config "
    "/home/user/documents/reports/2022/summary lib/python3/site-packages/package/module tests/unit/services/test_order_service "
    "docs/getting-started/installation-guide node_modules/library-name/dist/index assets/images/background-large-1920x1080 "
    "release-candidate-2021-11-30 feature/add-payment-provider-support data-driven-decision-making application-server-north-1").split()

_CODE = np.full(128, len(ALPHABET), np.int64)
_CODE[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))


def _codes(token: str) -> np.ndarray:
    return _CODE[np.frombuffer(token.encode("ascii", "replace"), np.uint8)]


def transition_model(samples: Iterable[str], smoothing: float = 5.0) -> np.ndarray:
    """Log-probabilities of each character of ``ALPHABET`` after each other one.

    Pairs are smoothed towards how frequent the second character is at all, so after a character that
    ordinary words never hold, a digit still counts as unusual.
    """
    size = len(ALPHABET) + 1
    pairs = np.zeros((size, size))
    for token in samples:
        codes = _codes(token)
        np.add.at(pairs, (codes[:-1], codes[1:]), 1)
    single = pairs.sum(axis=0) + 0.5
    single /= single.sum()
    return np.log((pairs + smoothing * single) / (pairs.sum(axis=1, keepdims=True) + smoothing))


def random_samples(each: int = 2000, length: int = 40, seed: int = 7) -> list[str]:
    """Labelled examples of random strings over the alphabets that keys and tokens use."""
    draw = np.random.default_rng(seed)
    alphabets = ("0123456789abcdef", string.ascii_uppercase + string.digits,
                 string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/",
                 string.ascii_letters + string.digits + "_-")
    return ["".join(draw.choice(list(a), length)) for a in alphabets for _ in range(each)]


def ordinary_samples(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     most_documents: int = 2000, most_words: int = 20_000) -> list[str]:
    """Labelled examples of ordinary words and identifiers: words of a bounded sample of documents.

    Words of 8 characters and more count, but for those that hold what the patterns find.
    """
    some = bounded_sample(documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id", most_documents)
    # Values assigned to a keyword may be keys themselves.
    text = F.regexp_replace("text", "(?i)" + ASSIGNMENT.pattern, " ")
    word = F.explode(F.regexp_extract_all(text, F.lit(r"[A-Za-z0-9+/_-]{8,}"), F.lit(0))).alias("word")
    words = some.select(word).where(~F.col("word").rlike("[0-9a-f]{32}|AKIA[A-Z0-9]{12}")).distinct()
    return sorted(r["word"] for r in words.orderBy(F.xxhash64("word"), "word").limit(most_words).collect())


class Ratios(NamedTuple):
    """What each pair of neighbouring characters says for a random string against an ordinary one.

    ``plain_margin`` is what tokens without digits have to exceed.
    """

    pairs: np.ndarray
    plain_margin: float


def _score(token: str, pairs: np.ndarray) -> float:
    """Sum over the pairs of neighbours; one that repeats counts once, so rulers and repeated letters say little."""
    codes = _codes(token)
    return float(pairs.ravel()[np.unique(codes[:-1] * len(pairs) + codes[1:])].sum())


def _has_digit(token: str) -> bool:
    return any(c.isdigit() for c in token)


def _letters(token: str) -> str:
    return "".join(c for c in token.lower() if c.isalpha())


def log_ratios(random_strings: Iterable[str], ordinary: Iterable[str], least_margin: float = 12.0) -> Ratios:
    """Compare the two models; half of the ordinary words, joined to long ones, set the margin by a model of the others."""
    ordinary = list(ordinary)
    chance = transition_model(random_strings)
    plain = [_letters(w) for w in ordinary if not _has_digit(w)]
    unseen, pairs = plain[1::2], chance - transition_model(plain[::2])
    scores = [_score("".join(unseen[i : i + 3]), pairs) for i in range(0, len(unseen), 3)]
    return Ratios(chance - transition_model(ordinary), max(least_margin, float(np.quantile(scores, 0.999)) if scores else 0.0))


def corpus_ratios(documents: DataFrame, weight: int = 30, **columns: str) -> Ratios:
    """Ratios for the documents at hand: ordinary is what they hold, and ``IDENTIFIERS``, counted ``weight`` times."""
    return log_ratios(random_samples(), ordinary_samples(documents, **columns) + list(IDENTIFIERS) * weight)


def _pattern_spans(text: str) -> list[tuple[int, int, int]]:
    found = []
    lower = text.lower()
    if any(k in lower for k in KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEX_RUN.finditer(text)]


def find_spans(text: str | None, ratios: Ratios, margin: float = 12.0) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in code points, by start and then kind."""
    text = text or ""
    found = _pattern_spans(text)
    known = list(found)
    for m in CANDIDATE.finditer(text):
        token = m[0]
        if not _letters(token):  # numbers alone are dates, amounts or accounts
            continue
        if any(start < m.end() and m.start() < end for start, _, end in known):
            continue
        if _score(token, ratios.pairs) > margin and (_has_digit(token) or _score(_letters(token), ratios.pairs) > ratios.plain_margin):
            found.append((m.start(), 3, m.end()))
    names = (*PATTERN_KINDS, RANDOM_KIND)
    return [(names[kind], start, end) for start, kind, end in sorted(found)]


def secret_spans(text: Column, ratios: Ratios, margin: float = 12.0) -> Column:
    """Array of (kind, start, end) for each text; empty for null and empty texts."""

    @F.pandas_udf(SPANS)
    def spans(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in find_spans(t, ratios, margin)]
                             for t in texts], texts.index, object)

    return spans(text)


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span replaced by ``mark``; spans that overlap become one."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        inside = (span["start"] < done["at"]) & (done["at"] > 0)
        return F.struct(F.when(inside, done["out"]).otherwise(F.concat(done["out"], gap, F.lit(mark))).alias("out"),
                        F.greatest(span["end"], done["at"]).alias("at"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))))


def scan_secrets(documents: DataFrame, ratios: Ratios, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, spans, the number of each pattern's spans and a digest of those spans.

    Null and empty texts have no spans.  Repeated rows are each scanned; other columns are ignored.
    """

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def of(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = documents.select(F.col(id_col).alias("id"), secret_spans(F.col(text_col), ratios).alias("found"))
    known = F.filter("found", lambda s: s["kind"] != RANDOM_KIND)
    return found.select(F.col("id").alias(id_col), *map(of, PATTERN_KINDS), F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"), of(RANDOM_KIND))


def redact_secrets(documents: DataFrame, ratios: Ratios, text_col: str = "text") -> DataFrame:
    """The documents with secrets replaced in their texts; every other column stays."""
    found = documents.withColumn("_spans", secret_spans(F.col(text_col), ratios))
    return found.withColumn(text_col, redacted(F.col(text_col), F.col("_spans"))).drop("_spans")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Scan the whole texts of the corpus, with ordinary words learned from the corpus itself."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return scan_secrets(documents, corpus_ratios(documents))
