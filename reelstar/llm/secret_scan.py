"""Secret scans over every version of every file, each distinct content scanned once.

Contents are addressed by their SHA-256. A ledger keeps the findings for each
pair of content and rule version; a scan reads only the contents that have no
entry under the rules at hand, appends theirs, and joins findings back to all
rows with that content. Everything is Spark SQL functions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstar.session import new_run_folder
from reelstar.sources.tables import read_table, write_and_read


@dataclass(frozen=True)
class Rule:
    """Leftmost non-overlapping matches of ``pattern`` whose group ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)

#: Matches whose positions are added up together; a long list of spans is never copied for each of them.
_TOGETHER = 128
_SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def rule_version(rules: Sequence[Rule]) -> str:
    """A name for a set of rules that changes with any of them."""
    return hashlib.sha256(repr(tuple(rules)).encode()).hexdigest()[:16]


def _matches(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of one rule. Text between matches and the matches themselves add up to positions in characters.

    They are added up within blocks of matches first, then the blocks are moved to their places.
    """
    between = F.split(text, rule.pattern, -1)
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.char_length(pair["between"])
        end = begin + F.char_length(pair["found"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        long_enough = F.char_length(F.regexp_extract(pair["found"], rule.pattern, rule.group)) >= rule.least
        spans = F.when(long_enough, F.array_append(done["spans"], span)).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.cast(_SPANS).alias("spans"))

    pairs = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("between"), found.alias("found"))

    def in_blocks(pairs: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(pairs), F.lit(1)), F.lit(_TOGETHER))
        return F.transform(firsts, lambda first: F.aggregate(F.slice(pairs, first, _TOGETHER), start, add))

    def moved(blocks: Column) -> Column:
        begin = F.aggregate(blocks, F.array(F.lit(0)), lambda at, block: F.array_append(at, F.element_at(at, -1) + block["at"]))
        move = lambda s, by: F.struct((s["start"] + by).alias("start"), s["rank"].alias("rank"), s["kind"].alias("kind"), (s["end"] + by).alias("end"))
        return F.flatten(F.zip_with(blocks, F.slice(begin, 1, F.size(blocks)), lambda block, by: F.transform(block["spans"], lambda s: move(s, by))))

    # As elements of an array the pairs and the blocks are computed once, not for each use.
    spans = F.transform(F.transform(F.array(pairs), in_blocks), moved)[0]
    return F.when(text.rlike(rule.pattern), spans).otherwise(F.array().cast(_SPANS))


def find_secrets(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Spans (start, rank, kind, end) of all rules in a non-null text, by start, then as rules are listed."""
    return F.array_sort(F.concat(*(_matches(text, rule, rank) for rank, rule in enumerate(rules))))


def _entries(spark: SparkSession, ledger: str, version: str) -> DataFrame:
    """The ledger's entries under these rules; none when it has not been written yet."""
    try:
        return read_table(spark, ledger).where(F.col("rules") == version)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"blob string, spans {_SPANS}, rules string")


def scan_versions(versions: DataFrame, ledger: str, id_col: str, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per row of ``versions``: id, blob (address of its content) and spans.

    ``ledger`` is a folder that later scans reuse. A null text counts as
    empty. Other columns are not read; repeated rows are each reported.
    """
    spark, version = versions.sparkSession, rule_version(rules)
    content = versions.select(F.col(id_col).alias("id"), F.coalesce(text, F.lit("")).alias("content")).withColumn("blob", F.sha2("content", 256))
    addressed = write_and_read(content.select("id", "blob"), new_run_folder(spark, "blob-addresses"))
    # One row stands for each unseen content; the side that is built holds addresses only.
    contents = addressed.groupBy("blob").agg(F.min("id").alias("id"))
    chosen = write_and_read(contents.join(_entries(spark, ledger, version).select("blob"), "blob", "left_anti"), new_run_folder(spark, "unseen-blobs"))
    same = content["blob"].eqNullSafe(chosen["blob"]) & content["id"].eqNullSafe(chosen["id"])
    found = content.join(chosen.hint("shuffle_hash"), same, "left_semi").select("blob", find_secrets(F.col("content"), rules).alias("spans"))
    found.withColumn("rules", F.lit(version)).write.mode("append").parquet(ledger)
    entries = _entries(spark, ledger, version).groupBy("blob").agg(F.max("spans").alias("spans"))
    some = write_and_read(entries.where(F.size("spans") > 0), new_run_folder(spark, "blob-findings"))
    return addressed.join(some, "blob", "left").select(F.col("id").alias(id_col), "blob", F.coalesce("spans", F.array().cast(_SPANS)).alias("spans"))


def secret_scan_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: spans of secrets, and counts and a digest of those of the three base kinds."""
    found = scan_versions(read_table(spark, f"{folder}/documents.parquet"), new_run_folder(spark, "secret-ledger"), "doc_id")
    base = [rule.kind for rule in RULES[:3]]
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *(of_kind(kind) for kind in base),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
