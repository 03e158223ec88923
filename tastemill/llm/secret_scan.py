"""Detect and redact credentials, including those identifiable only from nearby related matches.

A credential has up to three components: an identifier, a secret and an endpoint. Strong rules are
reported wherever they match. Weak rules, such as a username or a short password, are reported only
when a complementary component is nearby in the same scope. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_max,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    get,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tastemill.llm.documents import (
    DOC_KEY_COLUMNS,
    select_texts_with_hash,
    join_findings,
    sanitized_text,
)
from tastemill.runtime import materialize

MAX_LINK_DISTANCE = 200
REDACTION_MASK = "[REDACTED]"


@dataclass(frozen=True)
class DetectionRule:
    """A regex whose leftmost, non-overlapping matches are credential components of a given role.

    If ``min_value`` is set, the first capture group must have at least that many characters.
    ``hint`` is a cheaper prefilter regex that must match every text that ``pattern`` matches.
    """

    name: str
    role: str
    strong: bool
    pattern: str
    min_value: int = 0
    hint: str = ""


ASSIGNMENT_OPERATOR_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
VALUE_CHAR_PATTERN = "[A-Za-z0-9+/_.=-]"
SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
USER_NAME_PATTERN = "user(?:_?name)?|login|(?:client|account|app|access_key)_s?id"
HOST_NAME_PATTERN = "host(?:name)?|server|endpoint"
URL_SCHEME_PATTERN = "https?|s?ftp|ssh|s3|postgres(?:ql)?|mysql|mongodb|rediss?|amqps?"
BASE64_CHAR_PATTERN = "[A-Za-z0-9+/]"
MIXED_CASE_KEY_PATTERN = f"(?={BASE64_CHAR_PATTERN}{{40}}(?!{BASE64_CHAR_PATTERN}))(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z]){BASE64_CHAR_PATTERN}+"
ASSIGNMENT_PATTERN = f"(?i:{SECRET_NAME_PATTERN}){ASSIGNMENT_OPERATOR_PATTERN}"
# Match the rare ":" or "=" first, then look behind for a secret name or a long run of spaces.
ASSIGNMENT_PREFILTER_PATTERN = (
    rf"""[:=](?<=(?i:{SECRET_NAME_PATTERN})["']?\x20{{0,3}}.|\x20{{4}}.)"""
)
URL_PASSWORD_PATTERN = r"(?<=://)[^\s:/@]{1,64}:[^\s/@]{1,128}(?=@)"

DETECTION_RULES = (
    DetectionRule(
        "assign",
        "secret",
        True,
        f"{ASSIGNMENT_PATTERN}({VALUE_CHAR_PATTERN}+)",
        min_value=12,
        hint=ASSIGNMENT_PREFILTER_PATTERN,
    ),
    DetectionRule("access", "identifier", True, "AKIA[A-Z0-9]{14,}"),
    DetectionRule("hex", "secret", True, "[0-9a-f]{16,}"),
    DetectionRule(
        "short",
        "secret",
        False,
        f"{ASSIGNMENT_PATTERN}{VALUE_CHAR_PATTERN}{{4,11}}(?!{VALUE_CHAR_PATTERN})",
        hint=ASSIGNMENT_PREFILTER_PATTERN,
    ),
    DetectionRule(
        "key",
        "secret",
        False,
        f"(?<!{BASE64_CHAR_PATTERN}){MIXED_CASE_KEY_PATTERN}",
        hint="(?<![+-z])[+-z]{40}",
    ),
    DetectionRule(
        "url_password", "secret", False, URL_PASSWORD_PATTERN, hint="://[^/@]{1,200}@"
    ),
    DetectionRule(
        "user",
        "identifier",
        False,
        rf"(?i:{USER_NAME_PATTERN}){ASSIGNMENT_OPERATOR_PATTERN}[\w.@-]{{2,}}",
    ),
    DetectionRule(
        "url",
        "endpoint",
        False,
        rf"(?:{URL_SCHEME_PATTERN})://(?:[^\s/@]{{1,200}}@)?[\w.:-]*\w",
    ),
    DetectionRule(
        "host",
        "endpoint",
        False,
        rf"(?i:{HOST_NAME_PATTERN}){ASSIGNMENT_OPERATOR_PATTERN}[\w-]+\.[\w.:-]*\w",
    ),
)
# A blank line or an INI section header begins a new scope.
SCOPE_BREAK_RULE = DetectionRule(
    "break", "break", False, r"\n[\x20\t\r]*(?:\n|\[[^\]\n]{1,80}\])"
)


def find_secrets(docs: DataFrame, max_distance: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Return one row per span: ``doc_id, text_hash, kind, role, strong, start, end, linked``.

    Positions are zero-based code point offsets, and ``end`` is exclusive. Two spans are ``linked``
    if exactly one is a secret, they share a scope, and the gap between them is at most
    ``max_distance`` characters.

    Texts are never truncated; null and empty texts have no spans. Null ids are preserved, rows with
    the same id and text are deduplicated, spans from different rules may overlap, and empty input
    returns no rows.
    """
    candidates = materialize(_find_candidate_spans(docs))
    bin_width = max(max_distance, 1)

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        bins_expr = f"sequence(greatest(start - {margin}, 0) DIV {bin_width}, (end + {margin}) DIV {bin_width})"
        return df.withColumn("bin", explode(expr(bins_expr)))

    # Matches of the same rule do not overlap, so the number of candidates per bin is bounded.
    secrets = explode_bins(candidates.filter("role = 'secret'"), max_distance).alias(
        "a"
    )
    non_secrets = explode_bins(candidates.filter("role != 'secret'"), 0).alias("b")
    explode_pair_expr = (
        "inline(array(struct(a.kind, a.start), struct(b.kind, b.start)))"
    )
    linked = (
        secrets.join(non_secrets, ["document", "scope", "bin"])
        .filter(
            f"b.start <= a.end + {max_distance} AND a.start <= b.end + {max_distance}"
        )
        .selectExpr("document", explode_pair_expr, "true AS linked")
        .distinct()
    )
    flagged = candidates.join(linked, ["document", "kind", "start"], "left").fillna(
        False, "linked"
    )
    findings = flagged.filter("strong OR linked")
    return findings.select(
        "document.*", "kind", "role", "strong", "start", "end", "linked"
    )


def collect_spans_per_document(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return ``doc_id, spans`` per row, with spans sorted by start, then ``DETECTION_RULES`` order."""
    joined = _with_spans(select_texts_with_hash(docs).drop("text"), findings)
    return joined.selectExpr("doc.doc_id", "ifnull(found.spans, array()) AS spans")


def redact(
    docs: DataFrame, findings: DataFrame, mask: str = REDACTION_MASK
) -> DataFrame:
    """Replace each contiguous run of reported characters with ``mask``, keeping all rows and columns.

    Texts without findings, including null texts, are unchanged. ``n_chars`` is updated if present.
    """
    spans = col("found.spans")
    starts, ends = (
        sort_array(spans[field].cast("array<int>")) for field in ("start", "end")
    )

    def mask_spans(inputs: Column) -> Column:
        """Mask merged spans. Starts and ends are sorted separately; a gap is an end before a start."""

        def extract_gap(start: Column, index: Column) -> Column:
            prev_end = coalesce(get(inputs.ends, index - 1), lit(0))
            gap_text = array_join(
                F.slice(inputs.letters, prev_end + 1, start - prev_end), ""
            )
            return when((index == 0) | (start > prev_end), gap_text)

        suffix = F.slice(
            inputs.letters, array_max(inputs.ends) + 1, size(inputs.letters)
        )
        segments = array_append(
            transform(inputs.starts, extract_gap), array_join(suffix, "")
        )
        return array_join(segments, mask)

    chars = split(sanitized_text(), "")
    wrapped_inputs = array(
        struct(chars.alias("letters"), starts.alias("starts"), ends.alias("ends"))
    )
    redacted_text = when(spans.isNotNull(), transform(wrapped_inputs, mask_spans)[0])
    redacted_df = _with_spans(docs, findings).select(
        struct("doc.*").alias("row"), redacted_text.alias("text")
    )
    row = col("row").withField("text", coalesce("text", "row.text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(length, "row.n_chars"))
    return redacted_df.select(row.alias("row")).select("row.*")


def _with_spans(docs: DataFrame, findings: DataFrame) -> DataFrame:
    rule_order = array_position(
        lit([rule.name for rule in DETECTION_RULES]), col("kind")
    ).alias("order")
    span = struct("start", rule_order, "end", "kind", "strong", "linked")
    spans = findings.groupBy(*DOC_KEY_COLUMNS).agg(
        sort_array(collect_list(span)).alias("spans")
    )
    return join_findings(docs, spans, "left", entries=size("spans"))


def _matches(kind: DetectionRule) -> Column:
    """Return the rule's metadata with each match's length and gap from the previous match."""

    def element_lengths(strings: Column, alias: str) -> Column:
        return transform(strings, lambda x: F.length(x)).alias(alias)

    def extract_group(group: int) -> Column:
        return regexp_extract_all("text", lit(kind.pattern), group)

    values = extract_group(1) if kind.min_value else array().cast("array<string>")
    matches = arrays_zip(
        element_lengths(split("text", kind.pattern), "gap"),
        element_lengths(extract_group(0), "length"),
        element_lengths(values, "value"),
    )
    metadata = {
        "kind": kind.name,
        "role": kind.role,
        "strong": kind.strong,
        "least": kind.min_value,
    }
    metadata_cols = (lit(value).alias(name) for name, value in metadata.items())
    return struct(*metadata_cols, matches.alias("all"))


def _find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return candidate spans with offsets and scope, skipping texts that cannot contain a finding."""
    trigger_rules = [
        rule for rule in DETECTION_RULES if rule.strong or rule.role == "secret"
    ]
    prefilter_patterns = dict.fromkeys(
        rule.hint or rule.pattern for rule in trigger_rules
    )
    passes_prefilter = reduce(or_, map(col("text").rlike, prefilter_patterns))
    rule_matches = inline(array(*map(_matches, (*DETECTION_RULES, SCOPE_BREAK_RULE))))
    rule_window = Window.partitionBy("document", "kind").orderBy("pos")
    document_window = Window.partitionBy("document").orderBy("start")
    return (
        select_texts_with_hash(docs.filter(passes_prefilter))
        .select(struct(*DOC_KEY_COLUMNS).alias("document"), rule_matches)
        .select("document", "kind", "role", "strong", "least", posexplode("all"))
        .filter("col.length IS NOT NULL")
        .repartition("document")
        .distinct()
        .withColumn("end", F.sum(col("col.gap") + col("col.length")).over(rule_window))
        .withColumn("start", col("end") - col("col.length"))
        .withColumn(
            "scope",
            count_if(col("kind") == SCOPE_BREAK_RULE.name).over(document_window),
        )
        .filter(
            (col("kind") != SCOPE_BREAK_RULE.name)
            & expr("ifnull(col.value, 0) >= least")
        )
        .drop("pos", "col", "least")
    )
