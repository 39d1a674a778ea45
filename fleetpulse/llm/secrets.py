"""Detect credentials and use ownership statistics to distinguish live secrets from examples.

A value published by many unrelated owners comes from documentation or a test fixture. A high-entropy
value confined to one or two owners is probably a real secret, however many of their repositories
contain it. Only Spark built-in functions are used, and values are shuffled only as hashes.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.documents import bind_once
from fleetpulse.llm.corpus import (
    ROW_KEY,
    wrap_with_row_key,
    row_key_columns,
    store,
    text_or_empty,
    join_results,
)
from fleetpulse.operators.joins import join_summary


@dataclass(frozen=True)
class SecretPattern:
    """A regex for candidate secrets. Capture ``group`` holds the value and must end where the match ends."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


# Matches of these patterns are always reported.
KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)
# Any long token is also a candidate, but is reported only if it is classified as live.
OPAQUE_PATTERN = SecretPattern("opaque", r"[A-Za-z0-9+_-]{20,}")
LIVE_KIND = "live"

_KINDS = [*(pattern.kind for pattern in KNOWN_PATTERNS), LIVE_KIND]
_PLACEHOLDER_REGEX = (
    r"(?i)example|sample|dummy|changeme|placeholder|your[_-]|x{5}|0{8}|123456|abcdef"
)


@dataclass(frozen=True)
class OwnershipConfig:
    """Ownership columns and the thresholds for classifying a value as an example or a live secret.

    Attributes:
        owner: Column that identifies a document's owner. All nulls count as one owner.
        repository: Column that identifies the repository within an owner. All nulls count as one repository.
        example_owners: Minimum number of distinct owners for a value to be an example.
        example_repositories: Minimum number of distinct repositories an example must also appear in.
        live_entropy: Minimum entropy, in bits per character, for a non-example value with both digits
            and letters to be live.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5
    live_entropy: float = 3.0


def scan_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    whole_matches: bool = False,
) -> DataFrame:
    """Scan each document for secrets.

    Null or empty texts have no findings. Duplicate rows get the same findings and count as one
    repository. IDs may be null or non-unique, other columns are ignored, long texts are not truncated,
    and empty input produces empty output.

    A finding spans the secret value. With ``whole_matches`` it spans the full regex match, so an
    assignment starts at its key. Ownership counts and ``live`` findings always use the value alone.

    Returns:
        One row per input row with ``doc_id`` and ``findings``, sorted by start and then by kind. Each
        finding has ``start`` and ``end`` offsets in code points, its ``kind``, the value's ``owners``
        and ``repositories`` counts, and an ``example`` flag. A live value gets an additional finding
        of kind ``live``.
    """
    results_df = join_results(docs, _detect_findings(docs, ownership, whole_matches))
    return results_df.select(
        "doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipConfig = OwnershipConfig(),
    mask: str = "[SECRET]",
    keep_examples: bool = False,
) -> DataFrame:
    """Replace each group of overlapping findings in ``text`` with ``mask``.

    All rows and columns are preserved, and texts without findings, including nulls, are unchanged.
    With ``keep_examples``, values classified as examples are not redacted.
    """
    findings = (
        F.filter("findings", lambda finding: ~finding["example"])
        if keep_examples
        else F.col("findings")
    )
    findings_df = (
        _detect_findings(docs, ownership)
        .withColumn("findings", findings)
        .filter("size(findings) > 0")
    )
    joined_df = join_summary(wrap_with_row_key(docs), findings_df, ROW_KEY)
    # UTF-32 is fixed-width, so slices use direct byte offsets regardless of text length.
    utf32 = F.encode(F.make_valid_utf8("doc.text"), "UTF-32")
    text = F.when(F.isnull("findings"), F.col("doc.text")).otherwise(
        bind_once(utf32, partial(_mask_findings, mask))
    )
    return joined_df.select(F.col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )


def _detect_findings(
    docs: DataFrame, ownership: OwnershipConfig, whole_matches: bool = False
) -> DataFrame:
    candidates_df = store(_candidates(docs, ownership))
    ownership_counts_df = (
        candidates_df.select("value_hash", "owner", "repository")
        .distinct()
        .groupBy("value_hash", "owner")
        .count()
        .groupBy("value_hash")
        .agg(F.count("*").alias("owners"), F.sum("count").alias("repositories"))
    )
    is_example = (F.col("owners") >= ownership.example_owners) & (
        F.col("repositories") >= ownership.example_repositories
    )
    kinds = F.array(
        F.when(F.col("kind") != OPAQUE_PATTERN.kind, F.col("kind")),
        F.when(F.col("looks_live") & ~is_example, F.lit(LIVE_KIND)),
    )
    use_whole_match = F.lit(whole_matches) & (F.col("kind") != LIVE_KIND)
    finding = F.struct(
        F.when(use_whole_match, F.col("match_start"))
        .otherwise(F.col("value_start"))
        .alias("start"),
        F.array_position(F.lit(_KINDS), F.col("kind")).alias("order"),
        *("end", "kind", "owners", "repositories"),
        is_example.alias("example"),
    )
    sorted_findings = F.transform(
        F.sort_array(F.collect_set(finding)), lambda x: x.dropFields("order")
    )
    return (
        join_summary(candidates_df, ownership_counts_df, "value_hash", "inner")
        .withColumn("kind", F.explode(F.array_compact(kinds)))
        .groupBy(*ROW_KEY)
        .agg(sorted_findings.alias("findings"))
    )


def _candidates(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Return one row per match, owner and repository. End offsets are running sums of gap and match lengths."""
    ownership_cols = [
        F.col(ownership.owner).alias("owner"),
        F.col(ownership.repository).alias("repository"),
    ]
    texts_df = docs.select(
        *row_key_columns(), *ownership_cols, text_or_empty().alias("text")
    )
    pattern_matches = F.array(
        *(_extract_matches(pattern) for pattern in (*KNOWN_PATTERNS, OPAQUE_PATTERN))
    )
    key_cols = [*ROW_KEY, "owner", "repository"]
    matches_df = (
        texts_df.select(*key_cols, F.inline(pattern_matches))
        .select(
            *key_cols,
            "kind",
            "shortest",
            F.posexplode("matches").alias("number", "match"),
        )
        .select(*key_cols, "kind", "shortest", "number", "match.*")
        .filter(F.isnotnull("value"))
        .select(
            *key_cols,
            *("kind", "shortest", "number"),
            (F.length("gap") + F.length("whole")).alias("advance"),
            F.length("whole").alias("match_length"),
            F.length("value").alias("length"),
            F.unhex(F.sha2("value", 256)).alias("value_hash"),
            _looks_live(F.col("value"), ownership.live_entropy).alias("looks_live"),
        )
        .distinct()
    )
    end_offset = F.sum("advance").over(
        Window.partitionBy(*key_cols, "kind").orderBy("number")
    )
    return (
        matches_df.withColumn("end", end_offset)
        .filter("length >= shortest")
        .selectExpr(
            *key_cols,
            *(
                "kind",
                "end - match_length AS match_start",
                "end - length AS value_start",
                "end",
            ),
            *("value_hash", "looks_live"),
        )
    )


def _extract_matches(secret_pattern: SecretPattern) -> Column:
    """Extract each match with the text preceding it. Most texts have no match and are scanned only once."""
    matches = F.arrays_zip(
        F.split("text", secret_pattern.pattern).alias("gap"),
        F.regexp_extract_all("text", F.lit(secret_pattern.pattern), 0).alias("whole"),
        F.regexp_extract_all(
            "text", F.lit(secret_pattern.pattern), secret_pattern.group
        ).alias("value"),
    )
    return F.struct(
        F.lit(secret_pattern.kind).alias("kind"),
        F.lit(secret_pattern.shortest).alias("shortest"),
        F.when(F.col("text").rlike(secret_pattern.pattern), matches).alias("matches"),
    )


def _looks_live(value: Column, min_entropy: float) -> Column:
    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.octet_length(F.replace(value, character)) / F.octet_length(
            value
        )
        return acc - probability * F.log2(probability)

    entropy = F.aggregate(
        F.array_distinct(F.split(value, "")), F.lit(0.0), add_entropy_term
    )
    has_digits_and_letters = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return (
        has_digits_and_letters
        & ~value.rlike(_PLACEHOLDER_REGEX)
        & (entropy >= min_entropy)
    )


def _mask_findings(mask: str, wide: Column) -> Column:
    """Join the segments of the UTF-32 text ``wide`` that lie outside its ``findings``, separated by ``mask``.

    Starts and ends are sorted independently. If start n + 1 comes after end n, no finding covers the
    range between them.
    """
    starts = F.array_append("findings.start", (F.length(wide) / 4).cast("long"))
    ends = F.array_prepend(F.sort_array("findings.end"), F.lit(0).cast("long"))

    def decode_segment(prev_end: Column, next_start: Column) -> Column:
        segment = F.substring(
            wide,
            (4 * prev_end + 1).cast("int"),
            (4 * (next_start - prev_end)).cast("int"),
        )
        # The decoder strips a leading byte order mark, so prepend one to preserve any in the text itself.
        return F.when(
            prev_end <= next_start,
            F.decode(F.concat(F.lit(b"\0\0\xfe\xff"), segment), "UTF-32"),
        )

    return F.array_join(F.zip_with(ends, starts, decode_segment), mask)
