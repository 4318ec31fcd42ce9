"""Secret scanning with a ledger of contents that were scanned already.

A text is known by the SHA-256 of its bytes. The ledger holds, for a content and a version
of the rules, what was found there. A scan reads only contents that the ledger lacks for
its rules, each once however many rows hold it, and joins findings back to every row.

Null texts count as empty and have no findings. Rows with null or repeated ids are
answered one by one. Offsets are code points, ends exclusive.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmograph.llm.flattext import slices
from firmograph.session import fresh_dir
from firmograph.sources.files import HadoopFiles

FINDINGS = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has ``least`` characters; a text without any of ``needs`` has none."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False
    needs: tuple[str, ...] = ()


#: From a key's first line to its last, whatever lies between: line breaks may be escaped and headers may come first.
#: A key without a last line ends where its characters, escapes and headers do.
PRIVATE_KEY = (r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
               r"(?:[^-]+|-(?!----(?:BEGIN|END) [A-Z ]*PRIVATE KEY-----))*+-----END [A-Z ]*PRIVATE KEY-----|"
               r"(?:(?:Proc-Type|DEK-Info):[A-Za-z0-9,\x20-]*|\\+[nr/]|[A-Za-z0-9+/=\s])*+)")

#: Matches that are too short are dropped after matching, so they still use up their text.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         12, 2, True, (":", "=")),
    Rule("access", r"AKIA[A-Z0-9]+", 18, needs=("AKIA",)),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", PRIVATE_KEY, needs=("PRIVATE KEY",)),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}", needs=("gh",)),
)


def version(rules: tuple[Rule, ...]) -> str:
    """A name that changes whenever a rule does."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def find(text: str, rules: list[tuple[Rule, re.Pattern]]) -> list[dict]:
    """All findings in a text, by start and then by the order of the rules."""
    found = []
    for place, (rule, pattern) in enumerate(rules):
        if not rule.needs or any(x in text for x in rule.needs):
            found += [(m.start(), place, m.end()) for m in pattern.finditer(text)
                      if m.end(rule.group) - m.start(rule.group) >= rule.least]
    return [{"kind": rules[place][0].kind, "start": a, "end": b} for a, place, b in sorted(found)]


def compiled(rules: tuple[Rule, ...]) -> list[tuple[Rule, re.Pattern]]:
    return [(r, re.compile(r.pattern, re.ASCII | (re.IGNORECASE if r.any_case else 0))) for r in rules]


def blob(text: str) -> Column:
    return F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary"), 256)


def read_ledger(spark, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings by content for these rules; contents that interrupted scans repeat count once."""
    schema = f"blob string, rules string, findings {FINDINGS}"
    known = HadoopFiles(spark, ledger).exists(ledger)
    rows = spark.read.schema(schema).parquet(ledger) if known else spark.createDataFrame([], schema)
    return rows.where(F.col("rules") == version(rules)).dropDuplicates(["blob"]).select("blob", "findings")


def written(frame: DataFrame, name: str) -> DataFrame:
    """The same rows as a table in the shared folder, whose size Spark knows when it plans joins."""
    path = f"{fresh_dir(frame.sparkSession, 'secrets')}/{name}"
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


#: Contents are marked by so many bits of their digest's hash, in a bitmap of 8 MB.
MARK_BITS = 26


def mark() -> Column:
    return F.shiftrightunsigned(F.xxhash64("blob"), 64 - MARK_BITS)


def bitmap(contents: DataFrame) -> np.ndarray:
    """A bit for each mark, set if one of ``contents`` has it."""
    bits = np.zeros(1 << MARK_BITS - 6, np.int64)
    words = contents.select(mark().alias("mark")).groupBy(F.shiftright("mark", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(mark & 63 as int)))").alias("bits")).toArrow()
    bits[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return bits


def scan(documents: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, text: str = "text",
         key: str = "doc_id") -> None:
    """Add to ``ledger`` (a folder) the findings of every content it lacks for ``rules``.

    Contents that are known or held by several rows are found by their digests alone and marked
    in a bitmap. Texts without a mark are scanned where they lie; only the others are shuffled,
    to meet what is known of them.
    """
    spark, name = documents.sparkSession, version(rules)
    texts = documents.select(F.col(key).alias("row"), blob(text).alias("blob"), F.col(text).cast("string").alias("text"))
    holders = texts.groupBy("blob").agg(F.min("row").alias("holder"), F.count("*").alias("n"))
    known = read_ledger(spark, ledger, rules).select("blob", F.lit(True).alias("known"))
    seen = holders.join(known, "blob", "left").where("n > 1 or known").select("blob", "holder", F.coalesce("known", F.lit(False)).alias("known"))
    seen = written(seen, "seen")
    marks = spark.sparkContext.broadcast(bitmap(seen))
    texts = texts.withColumn("mark", mark())
    found = f"blob string, rules string, findings {FINDINGS}"

    def marked(batch: pa.RecordBatch) -> np.ndarray:
        place = batch.column("mark").to_numpy()
        return (marks.value[place >> 6] >> (place & 63) & 1).astype(bool)

    def findings_of(batch: pa.RecordBatch, patterns: list[tuple[Rule, re.Pattern]]) -> pa.RecordBatch:
        found = [find(t.decode("utf-8", "replace"), patterns) for part in slices(batch.column("text")) for t in part.texts()]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.RecordBatch.from_arrays([batch.column("blob"), pa.array([name] * len(found), pa.string()), pa.array(found, kind)],
                                          names=["blob", "rules", "findings"])

    def scan_unmarked(batches):
        patterns = compiled(rules)
        for batch in batches:
            yield findings_of(batch.filter(pa.array(~marked(batch))), patterns)

    def only_marked(batches):
        for batch in batches:
            yield batch.filter(pa.array(marked(batch)))

    def scan_all(batches):
        patterns = compiled(rules)
        for batch in batches:
            yield findings_of(batch, patterns)

    texts.select("blob", "text", "mark").mapInArrow(scan_unmarked, found).write.mode("append").parquet(ledger)
    met = texts.mapInArrow(only_marked, texts.schema).join(seen, "blob", "left")
    unseen = met.where(F.col("known").isNull() | (~F.col("known") & F.col("row").eqNullSafe(F.col("holder"))))
    unseen.select("blob", "text").mapInArrow(scan_all, found).write.mode("append").parquet(ledger)


def findings(documents: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, text: str = "text",
             keep: list[str] | None = None, name: str = "findings") -> DataFrame:
    """``keep`` (default: all columns) of every row, and its findings as column ``name``; scans what is new first."""
    scan(documents, ledger, rules, text, (keep or documents.columns)[0])
    keep = [c for c in (documents.columns if keep is None else keep) if c != name]
    rows = documents.select(*keep, blob(text).alias("__blob"))
    hits = written(read_ledger(documents.sparkSession, ledger, rules).where(F.size("findings") > 0), "hits")
    hits = hits.select(F.col("blob").alias("__blob"), F.col("findings").alias("__found"))
    found = F.coalesce("__found", F.array().cast(FINDINGS)).alias(name)
    return rows.join(hits, "__blob", "left").select(*keep, found)


def spans(found: Column) -> Column:
    """Findings as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def redact(text: Column, found: Column, mark: str = "[secret]") -> Column:
    """The text with every finding, or run of overlapping ones, replaced by ``mark``."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def step(done: Column, x: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), F.greatest(x["start"] - done["at"], F.lit(0)).cast("int"))
        out = F.when(x["start"] >= done["at"], F.concat(done["out"], gap, F.lit(mark))).otherwise(done["out"])
        return F.struct(out.alias("out"), F.greatest(done["at"], x["end"]).alias("at"))

    rest = lambda done: F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.lit(2**31 - 1)))
    return F.when(F.size(found) > 0, F.aggregate(found, start, step, rest)).otherwise(text)
