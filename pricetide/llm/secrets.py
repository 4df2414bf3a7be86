"""Incremental secret scanning across all file versions, deduplicated by content.

Each distinct text is a *blob*, keyed by its SHA-256. The ledger records the rule versions each blob
was scanned with and their findings. A run scans only the (blob, rule version) pairs missing from
the ledger, then joins the findings back to all rows containing the blob. Scanning uses only Spark
SQL expressions, and the ledger stores offsets, never the secrets themselves.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.frames import alias_columns, unique_column_name
from pricetide.llm.columns import replace_spans, text_column
from pricetide.operators.joins import join_dimension, prefilter_by_keys
from pricetide.sources.files import FileSystem
from pricetide.workspace import materialize_as_table

REDACTION_MARKER = "[REDACTED]"

_FINDINGS_SCHEMA = (
    "array<struct<start: long, precedence: int, end: long, kind: string>>"
)
_LEDGER_SCHEMA = (
    "blob string, rule_versions array<string>, "
    "findings array<struct<rule_version: string, start: long, end: long>>"
)


@dataclass(frozen=True)
class Rule:
    """A secret detection rule that finds the leftmost non-overlapping matches of a Java regex.

    The secret is capture group `group`, which must extend to the end of the match. Matches whose
    secret is shorter than `min_length` are dropped. Texts without `keyword` are skipped.
    A finding spans the secret, or the full match if `whole_match` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    keyword: str = ""
    whole_match: bool = False

    @property
    def version(self) -> str:
        """Fingerprint of all the rule's fields, so that editing a rule triggers a rescan."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", keyword="AKIA"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s\\]++(?:-----END [A-Z ]+-----)?",
        keyword="-----BEGIN ",
    ),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", keyword=".eyJ"),
    Rule(
        "url_password",
        r"://[^\s:/@]++:([^\s/@]++)(?=@)",
        group=1,
        min_length=3,
        keyword="://",
    ),
    Rule("bearer", r"\bBearer +([\w.~+/-]{20,}=*)", group=1, keyword="Bearer "),
    Rule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})", keyword="_"),
    Rule("stripe", r"\b[sr]k_live_[A-Za-z0-9]{16,}", keyword="_live_"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", keyword="xox"),
    Rule("google", r"\bAIza[\w-]{35}", keyword="AIza"),
)
RULES = GENERIC_RULES + FORMAT_RULES


def _content_hash() -> Column:
    return F.sha2(text_column(), 256)


def _versions(rules: Sequence[Rule]) -> Column:
    return F.lit([rule.version for rule in rules]).cast("array<string>")


def _relative_match_spans(rule: Rule) -> Column:
    """Return each match's end offset relative to the previous match's end, and its span length.

    Spark has no function for match offsets, so they are derived from the gaps returned by `split`.
    The length is null if the secret is shorter than the rule's `min_length`.
    """
    text, pattern = F.col("text"), F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )

    def to_relative_span(part: Column) -> Column:
        end_delta = F.length(part["gap"]) + F.length(part["whole"])
        span = part["whole" if rule.whole_match else "secret"]
        length = F.when(F.length(part["secret"]) >= rule.min_length, F.length(span))
        return F.struct(
            *alias_columns(
                rule_version=F.lit(rule.version), advance=end_delta, length=length
            )
        )

    is_pending = F.array_contains("rule_versions", rule.version)
    has_match = is_pending & text.contains(rule.keyword) & text.rlike(rule.pattern)
    return F.when(has_match, F.transform(parts, to_relative_span)).otherwise(F.array())


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each blob's `text` with its pending `rule_versions` and return ledger rows."""
    matches = blobs.select(
        "blob",
        "rule_versions",
        F.posexplode_outer(F.concat(*map(_relative_match_spans, rules))).alias(
            "position", "match"
        ),
    )
    running_window = Window.partitionBy("blob", "match.rule_version").orderBy(
        "position"
    )
    version = F.col("match.rule_version")
    length = F.col("match.length")
    end = F.col("end")
    finding = F.struct(
        *alias_columns(rule_version=version, start=end - length, end=end)
    )
    return (
        matches.withColumn("end", F.sum("match.advance").over(running_window))
        .groupBy("blob", "rule_versions")
        .agg(F.collect_list(F.when(length.isNotNull(), finding)).alias("findings"))
    )


class BlobLedger:
    """An append-only Parquet log of blob scans.

    Each row records both a scan and its findings, so an interrupted run leaves no inconsistent
    state and concurrent runs at worst write duplicate rows.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Sequence[Rule] = RULES
    ) -> None:
        if not rules:
            raise ValueError("a ledger needs at least one rule")
        self.spark = spark
        self.folder = folder
        self.rules = list(dict.fromkeys(rules))

    def entries(self) -> DataFrame:
        """Return one row per blob scan."""
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.folder)

    def update(self, files: DataFrame) -> None:
        """Scan each distinct `text` with the rules not yet applied to it and append the results."""
        _scan_blobs(self._due(files), self.rules).write.mode("append").parquet(
            self.folder
        )

    def findings(self) -> DataFrame:
        """Return each `blob` matched by the current rules, with its sorted `findings`."""
        kinds = F.lit([rule.kind for rule in self.rules])
        precedence = F.array_position(
            _versions(self.rules), F.col("rule_version")
        ).cast("int")
        kind = F.element_at(kinds, F.col("precedence")).alias("kind")
        finding = F.struct("start", "precedence", "end", kind)
        return (
            self.entries()
            .select("blob", F.inline("findings"))
            .withColumn("precedence", precedence)
            .where(F.col("precedence") > 0)
            .groupBy("blob")
            .agg(F.sort_array(F.collect_set(finding)).alias("findings"))
        )

    def _due(self, files: DataFrame) -> DataFrame:
        blobs = files.select(_content_hash().alias("blob"), text_column().alias("text"))
        current_versions = _versions(self.rules)
        if not FileSystem(self.spark, self.folder).exists(self.folder):
            return blobs.dropDuplicates(["blob"]).withColumn(
                "rule_versions", current_versions
            )
        applied_versions = F.flatten(F.collect_set("rule_versions")).alias("met")
        pending_versions = F.array_except(
            current_versions, F.coalesce("met", F.array())
        )
        pending = materialize_as_table(
            blobs.select("blob")
            .distinct()
            .join(self.entries().groupBy("blob").agg(applied_versions), "blob", "left")
            .select("blob", pending_versions.alias("rule_versions"))
            .where(F.size("rule_versions") > 0),
            "due_blobs",
        )
        return (
            prefilter_by_keys(blobs, pending.select("blob"))
            .dropDuplicates(["blob"])
            .join(pending, "blob")
        )


def _with_findings(files: DataFrame, ledger: BlobLedger, output_col: str) -> DataFrame:
    ledger.update(files)
    join_key = unique_column_name("blob", files)
    findings = materialize_as_table(
        ledger.findings().toDF(join_key, output_col), "secret_findings"
    )
    joined = join_dimension(
        files.drop(output_col).withColumn(join_key, _content_hash()),
        findings,
        [join_key],
        "left",
    )
    return joined.withColumn(
        output_col, F.coalesce(output_col, F.array().cast(_FINDINGS_SCHEMA))
    ).drop(join_key)


def find_secrets(files: DataFrame, ledger: BlobLedger) -> DataFrame:
    """Update the ledger and return every row with the `findings` for its full `text`.

    Other columns, such as path and commit, pass through and may be null. An existing `findings`
    column is overwritten. Each finding has a `kind`, and a `start` and exclusive `end` in code
    points. Findings are sorted by `start`, then by `precedence` (the rule's position in the list).
    Null text is treated as empty, and duplicate rows are preserved.
    """
    return _with_findings(files, ledger, "findings")


def redact_secrets(
    files: DataFrame, ledger: BlobLedger, marker: str = REDACTION_MARKER
) -> DataFrame:
    """Replace each secret with `marker`, preserving all rows and columns. Null text stays null."""
    findings_col = unique_column_name("findings", files)
    redacted = replace_spans("text", F.col(findings_col), marker)
    return (
        _with_findings(files, ledger, findings_col)
        .withColumn("text", redacted)
        .drop(findings_col)
    )
