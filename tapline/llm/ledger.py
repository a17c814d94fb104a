"""Finding secrets in every version of every file, scanning each content once.

Contents are addressed by their SHA-256.  A ledger records which rule
versions have scanned which content and what they found, so a run scans
only pairs of content and rule version that no earlier run has seen, and
joins the findings back to all paths that hold the content.

Everything here is a Spark expression.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<start: int, rank: int, end: int, kind: string, version: string>>"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        text = f"{self.pattern}\n{self.group}\n{self.least}"
        return f"{self.kind}-{hashlib.sha256(text.encode()).hexdigest()[:12]}"


ASSIGN = Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)", 2, 8)
ACCESS = Rule("access", r"AKIA[A-Z0-9]{12,}")
HEX = Rule("hex", r"[0-9a-f]{32,}")
#: Line breaks, real or escaped, and the marks that quoting, comments and patches put around them.
GAP = r"""(?:\\++[nrt]|[\s"'>|#*,;+-])"""
KEY_END = "-----END [A-Z ]{0,30}PRIVATE KEY-----"
#: From the first line of a key to its last; without that, to the end of the base64 lines.
PRIVATE_KEY = Rule("private_key", "-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"
                   rf"(?:{GAP}++(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
                   rf"(?:[^-]*+{KEY_END}|(?:{GAP}++[A-Za-z0-9+/=]{{16,}}+)++"
                   rf"(?:(?:{GAP}++[A-Za-z0-9+/=]++)?{GAP}{{0,99}}?{KEY_END}"
                   rf"|{GAP}++[A-Za-z0-9+/=]++(?=[\r\n\\\"',;]|\z))?)?")
#: Credentials with a public, unmistakable form.
RULES = (
    ASSIGN, ACCESS, HEX, PRIVATE_KEY,
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def spans(text: Column, rule: Rule, rank: int) -> Column:
    """Where the rule matches, in code points, end exclusive.

    The text between matches and the matches themselves add up to the
    text, so their lengths give the positions.
    """
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("value"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"))
        found = F.when(F.length(part["value"]) >= rule.least, F.concat(done["found"], F.array(span))
                       ).otherwise(done["found"])
        return F.struct(end.alias("at"), found.cast(SPANS).alias("found"))

    none = F.array().cast(SPANS)
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(text.rlike(rule.pattern),
                  F.aggregate(parts, start, add, lambda done: done["found"])).otherwise(none)


def _contents(versions: DataFrame, path: str, text: str) -> DataFrame:
    whole = F.coalesce(F.col(text), F.lit(""))
    return versions.select(F.col(path).alias("path"), whole.alias("text"), F.sha2(whole, 256).alias("blob"))


def scan(versions: DataFrame, rules: tuple[Rule, ...] = RULES, ledger: DataFrame | None = None,
         path: str = "doc_id", text: str = "text") -> DataFrame:
    """New ledger rows: ``blob``, ``rules`` (versions run now) and ``spans`` found.

    ``versions`` holds any number of rows per path.  Append the result to
    the ledger.  A content that all rules have seen gives no row.
    """
    files = _contents(versions, path, text)
    # One path stands for all that hold a content, so copies are not scanned again.
    first = files.groupBy("blob").agg(F.min("path").alias("first"))
    ids = [F.lit(r.version) for r in rules]
    if ledger is not None:
        seen = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
        first = first.join(seen, "blob", "left")
    else:
        first = first.withColumn("seen", F.array().cast("array<string>"))
    first = first.select(F.col("blob").alias("content"), "first", F.array_except(
        F.array(*ids), F.coalesce("seen", F.array().cast("array<string>"))).alias("rules")
    ).where(F.size("rules") > 0)
    todo = files.join(first, (F.col("blob") == F.col("content")) & F.col("path").eqNullSafe(F.col("first")))
    found = [F.when(F.array_contains("rules", r.version), spans(F.col("text"), r, i)
                    ).otherwise(F.array().cast(SPANS)) for i, r in enumerate(rules)]
    return todo.select("blob", "rules", F.concat(*found).alias("spans")).dropDuplicates(["blob"])


def find_secrets(versions: DataFrame, rules: tuple[Rule, ...] = RULES, ledger: DataFrame | None = None,
                 path: str = "doc_id", text: str = "text") -> DataFrame:
    """``path`` and ``spans`` (by start, then order of the rules) of every version.

    A null text is empty.  Repeated rows give a row each, an empty table
    none; other columns are not carried.
    """
    rows = scan(versions, rules, ledger, path, text)
    if ledger is not None:
        current = [r.version for r in rules]
        # Findings of rules that are no longer in use, or were changed, stay in the ledger only.
        old = ledger.where(F.arrays_overlap("rules", F.array(*[F.lit(r.version) for r in rules])))
        rows = (rows.unionByName(old.select(rows.columns)).groupBy("blob")
                .agg(F.flatten(F.collect_list("spans")).alias("spans"))
                .withColumn("spans", F.filter("spans", lambda s: s["version"].isin(current))))
    hits = rows.where(F.size("spans") > 0).select("blob", F.array_sort("spans").alias("spans"))
    return (_contents(versions, path, text).select("path", "blob").join(hits, "blob", "left")
            .select(F.col("path").alias(path), F.coalesce("spans", F.array().cast(SPANS)).alias("spans")))


def listing(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, found: Column, mark: str = "[secret]") -> Column:
    """The text with each run of overlapping spans replaced by ``mark``."""
    def cut(done: Column, s: Column) -> Column:
        new = s["start"] >= done["at"]
        kept = F.when(new, F.concat(F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mark))
                      ).otherwise(F.lit(""))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["out"], kept).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(found) > 0, F.aggregate(found, start, cut, lambda done: F.concat(
        done["out"], F.substring(text, done["at"] + 1, F.length(text))))).otherwise(text)


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, path: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """All rows and columns, with the secrets in the texts replaced."""
    hits = (scan(docs, rules, None, path, text).where(F.size("spans") > 0)
            .select(F.col("blob").alias("content"), F.array_sort("spans").alias("found")))
    rows = docs.select(F.struct("*").alias("doc"))
    whole = F.col(f"doc.`{text}`")
    joined = rows.join(hits, F.sha2(whole, 256) == F.col("content"), "left")
    clean = F.when(F.col("found").isNotNull(), redact(whole, F.col("found"))).otherwise(whole)
    return joined.select(*[clean.alias(c) if c == text else F.col(f"doc.`{c}`") for c in docs.columns])
