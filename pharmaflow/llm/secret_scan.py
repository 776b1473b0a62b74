"""Secret scans over versions of files, with a ledger of what has been scanned.

Contents are addressed by their SHA-256, so a text that lies at many paths or in many versions is scanned once.
The ledger names the rules (with their version) that each content has been through; a later run scans only
contents and rule versions that are not in it, and joins the findings of all runs back to every path.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmaflow.llm.common import let, read, running


class SecretRule(NamedTuple):
    """Matches of ``pattern`` whose part that matches ``secret`` has at least ``least`` characters."""
    kind: str
    pattern: str
    secret: str
    least: int
    version: int = 1

    @property
    def label(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    SecretRule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
               r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$""", 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", "^(.*)$", 20),
    # Runs of 24 and more are the same whether shorter runs are matched and dropped or not matched.
    SecretRule("hex", r"[0-9a-f]{24,}", "^(.*)$", 24),
)
#: Published formats of common credentials.
FURTHER_RULES = (
    # Up to the end line, after header lines if any. Without an end line, the long lines that follow are the key.
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"
               r"(?:(?:\s*[A-Za-z-]{1,20}: [^\n]{1,100}\n){0,5}[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,30}PRIVATE KEY-----"
               r"|(?:\s*[A-Za-z0-9+/=]{40,}){0,400})", "(?s)^(.*)$", 1, version=2),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]+", "^(.*)$", 40),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", "^(.*)$", 40),
    SecretRule("url_login", r"[a-z][a-z0-9+]{1,15}://[^\s:/@]{1,64}:[^\s:/@]{1,128}@", r"^[^:]+://[^:]+:([^@]+)@$", 3),
)
RULES = BASE_RULES + FURTHER_RULES
SPAN = "start:int,rank:int,end:int,kind:string,rule:string"


def _spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Matches of one rule from left to right as structs of ``SPAN``; ends are exclusive."""
    pieces = F.zip_with(F.split(text, rule.pattern, -1), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)),
                        lambda gap, match: F.struct(
                            F.length(gap).alias("gap"), F.coalesce(F.length(match), F.lit(0)).alias("match"),
                            F.length(F.regexp_extract(match, rule.secret, 1)).alias("secret")))

    def placed(piece: Column, before: Column) -> Column:
        start = before + piece["gap"]
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + piece["match"]).alias("end"),
                        F.lit(rule.kind).alias("kind"), F.lit(rule.label).alias("rule"), piece["secret"].alias("secret"))

    found = let(pieces, lambda p: F.zip_with(
        p, running(F.transform(p, lambda x: x["gap"] + x["match"]), lambda a, b: a + b), placed))
    found = F.filter(found, lambda x: x["secret"] >= rule.least)
    return F.when(text.rlike(rule.pattern), F.transform(found, lambda x: x.dropFields("secret"))).otherwise(
        F.array().cast(f"array<struct<{SPAN}>>"))


def _address(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_new_blobs(files: DataFrame, ledger: DataFrame | None = None,
                   rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Ledger rows for contents and rule versions that ``ledger`` doesn't have: ``blob, scanned, spans``.

    ``files`` needs a column ``text``; a null one counts as empty. ``scanned`` lists rule versions, ``spans``
    has their findings. Append the rows to the ledger. Contents that were through all rules give no row.
    """
    blobs = files.select(_address(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    blobs = blobs.groupBy("blob").agg(F.first("text").alias("text"))
    wanted = F.array(*[F.lit(rule.label) for rule in rules])
    if ledger is None:
        blobs = blobs.withColumn("scanned", wanted)
    else:
        known = ledger.groupBy("blob").agg(F.flatten(F.collect_set("scanned")).alias("known"))
        blobs = (blobs.join(known, "blob", "left")
                 .withColumn("scanned", F.array_except(wanted, F.coalesce("known", F.array().cast("array<string>"))))
                 .where(F.size("scanned") > 0))
    none = F.array().cast(f"array<struct<{SPAN}>>")
    spans = [F.when(F.array_contains("scanned", rule.label), _spans(F.col("text"), rule, rank)).otherwise(none)
             for rank, rule in enumerate(rules)]
    return blobs.select("blob", "scanned", F.concat(*spans).alias("spans"))


def join_findings(files: DataFrame, ledger: DataFrame, rules: Sequence[SecretRule] = RULES,
                  columns: Sequence[str] = ("*",)) -> DataFrame:
    """``columns`` of ``files`` as column ``file``, one row per input row, with the ``spans`` of its content in order.

    Findings of rule versions other than those in ``rules`` are left out. Without the text among the ``columns``,
    only its address is shuffled.
    """
    current = [rule.label for rule in rules]
    found = (ledger.where(F.size("spans") > 0).groupBy("blob")
             .agg(F.flatten(F.collect_list("spans")).alias("spans"))
             .withColumn("spans", let(F.sort_array(F.filter("spans", lambda x: x["rule"].isin(current))), lambda s: F.filter(
                 s, lambda x, k: (k == 0) | (x != F.get(s, k - 1))))))
    none = F.array().cast(found.schema["spans"].dataType)
    return (files.select(F.struct(*columns).alias("file"), _address(F.col("text")).alias("blob"))
            .join(found, "blob", "left").select("file", F.coalesce("spans", none).alias("spans")))


def _of_kind(kind: str) -> Column:
    return F.filter("spans", lambda x: x["kind"] == kind)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    ledger = scan_new_blobs(docs)
    found = join_findings(docs, ledger, columns=["doc_id"])
    base = F.filter("spans", lambda x: x["rank"] < len(BASE_RULES))
    counts = [F.size(_of_kind(rule.kind)).cast("long").alias(f"n_{rule.kind}") for rule in BASE_RULES]
    return found.select("file.doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by ``mask`` and ``n_chars`` brought up to date."""
    found = join_findings(docs, scan_new_blobs(docs))
    text = F.col("file.text")

    def kept(span: Column, end: Column) -> Column:
        """The text between the secrets before and ``span``, and the mask; nothing if they overlap."""
        return F.when(span["start"] >= end, F.concat(F.substring(text, end + 1, span["start"] - end), F.lit(mask)))

    ends = F.transform("spans", lambda x: x["end"])
    masked = F.concat(F.array_join(F.zip_with("spans", running(ends, F.greatest), kept), ""),
                      F.substring(text, F.array_max(ends) + 1, F.length(text)))
    clean = F.when(F.size("spans") > 0, masked).otherwise(text)
    rows = found.select("file", clean.alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return rows.select(*[new.get(c, F.col("file")[c]).alias(c) for c in docs.columns])
