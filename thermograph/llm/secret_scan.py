"""Secret scans with a ledger: every distinct text is scanned once per version of the rules.

Texts are addressed by the SHA-256 of their content.  A scan looks up which
contents the ledger has seen under the current rules, searches only the others,
and joins the findings back to every document and version that holds the same
content.  All work is Spark SQL expressions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.llm.tables import documents
from thermograph.session import scratch_path

# Kind, pattern, least length, and the group whose length counts; ties of start go in this order.
BASE_RULES = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    ("access", r"AKIA[A-Z0-9]+", 20, 0),
    ("hex", r"[0-9a-f]+", 24, 0),
)
MORE_RULES = (
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?", 1, 0),
    ("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}", 1, 0),
    ("chat_bot", r"xox[abeoprs]-[A-Za-z0-9-]{10,}", 1, 0),
    ("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*", 1, 0),
)
RULES = BASE_RULES + MORE_RULES
RULES_VERSION = hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]
SPANS = "array<struct<start:int,place:int,kind:string,end:int>>"


def _spans_of(text: Column, place: int) -> Column:
    """Leftmost matches of one rule that are long enough, by code points, end exclusive.

    The text between matches and the matches themselves alternate, so their
    lengths add up to the places.
    """
    kind, pattern, least, group = RULES[place]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    matches = F.zip_with(F.zip_with(F.split(text, pattern, -1), found, lambda gap, m: F.struct(
        F.length(gap).alias("gap"), F.length(m).alias("size"))), counted, lambda x, c: F.struct(
            x["gap"].alias("gap"), x["size"].alias("size"), F.length(c).alias("counted")))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(seen: Column, m: Column) -> Column:
        start = seen["at"] + m["gap"]
        end = start + m["size"]
        span = F.array(F.struct(start.alias("start"), F.lit(place).alias("place"),
                                F.lit(kind).alias("kind"), end.alias("end")))
        return F.struct(F.coalesce(end, start).alias("at"), F.when(
            m["counted"] >= least, F.concat(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(matches, nothing, add)["spans"]).otherwise(
        F.array().cast(SPANS))


def find_spans(text: Column) -> Column:
    """All spans of all rules in a text by start, then rule; none for a null text."""
    text = F.coalesce(text, F.lit(""))
    return F.sort_array(reduce(F.concat, [_spans_of(text, k) for k in range(len(RULES))]))


def scan_new(versions: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Findings in the contents that the ledger hasn't seen under these rules.

    ``versions`` has ``text``; the result, to be appended to the ledger, has
    ``content`` (its SHA-256), ``rules`` (their version) and ``spans``.
    """
    texts = versions.select(F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "content", F.sha2("text", 256))
    if ledger is not None:
        seen = ledger.where(F.col("rules") == RULES_VERSION).select("content").distinct()
        texts = texts.join(seen, "content", "left_anti")
    return texts.dropDuplicates(["content"]).select(
        "content", F.lit(RULES_VERSION).alias("rules"), find_spans(F.col("text")).alias("spans"))


def with_spans(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Two columns, ``row`` (all columns of ``docs``) and ``spans``, for every row of ``docs``."""
    hits = findings.where(F.size("spans") > 0).select(F.col("content").alias("hit"), "spans")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("content"))
    return rows.join(hits, F.col("content") == F.col("hit"), "left").select(
        "row", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def scan_with_ledger(docs: DataFrame, ledger_path: str) -> DataFrame:
    """Scan what is new in ``docs``, add it to the ledger, and return all rows :func:`with_spans`.

    A run that is repeated, or stopped halfway, finds its contents in the
    ledger and scans only the rest.
    """
    spark = docs.sparkSession
    try:
        ledger = spark.read.parquet(ledger_path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        ledger = None
    scan_new(docs, ledger).write.mode("append").parquet(ledger_path)
    findings = spark.read.parquet(ledger_path).where((F.col("rules") == RULES_VERSION) & (F.size("spans") > 0))
    return with_spans(docs, findings.dropDuplicates(["content"]))


def new_ledger(spark: SparkSession) -> str:
    """A path for a ledger that serves one run; keep one of your own to scan only new contents."""
    return scratch_path(spark, "secret-ledger")


def redact(docs: DataFrame, mask: str = "[SECRET]", ledger_path: str | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping ones count as one.

    Rows and other columns stay as they are, null texts included.  Contents
    known to the ledger aren't scanned again.
    """
    found = scan_with_ledger(docs, ledger_path or new_ledger(docs.sparkSession))
    text = F.col("row.text")

    def cut(done: Column, span: Column) -> Column:
        new = span["start"] >= done["at"]
        gap = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        return F.struct(F.when(new, F.concat(done["text"], gap, F.lit(mask))).otherwise(done["text"])
                        .alias("text"), F.greatest(done["at"], span["end"]).alias("at"))

    clean = F.aggregate("spans", F.struct(F.lit("").alias("text"), F.lit(0).alias("at")), cut,
                        lambda done: F.concat(done["text"], F.substring(
                            text, done["at"] + 1, F.length(text))))
    return found.select(F.col("row").withField("text", F.when(F.size("spans") > 0, clean)
                                               .otherwise(text)).alias("row")).select("row.*")


def _is_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Secrets in all stored documents: counts by basic kind, a digest of those spans, and all spans.

    Spans are ``kind:start:end`` in code points, end exclusive, ordered by start
    and then rule.  Only contents new to the ledger at ``ledger_path`` are scanned.
    """
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = scan_with_ledger(docs, ledger_path or new_ledger(spark))
    base = F.filter("spans", lambda s: s["place"] < len(BASE_RULES))
    return found.select("row.doc_id", *(
        F.size(F.filter("spans", _is_kind(kind))).cast("long").alias(f"n_{kind}")
        for kind, *_ in BASE_RULES),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
