"""Detect credentials in text, distinguishing live secrets from examples by how widely they are copied.

Regex rules extract candidates, then distinct repositories and owners are counted per value hash across the corpus.
A value shared by many owners comes from documentation or a template; a random-looking value with only one or two
owners is probably live. Base rule matches are always reported. The broader rules would produce too many false
positives on their own, so their matches are reported only when ownership counts classify them as live. Every other
mention of a live value, in any document, is also reported so that redaction removes all copies.

Only DataFrame operations are used, and raw secret values are never shuffled or stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.expressions import (
    VERSION_KEYS,
    index_range,
    let,
    null_to_empty,
    rewrite_texts,
    version_keys,
)
from tillhouse.operators.joins import Lookup, join_lookups
from tillhouse.sources.storage import materialise


@dataclass(frozen=True)
class SecretRule:
    """A detection rule. A candidate spans the full match and is valid if its `value_group` meets `min_length`."""

    kind: str
    pattern: str
    is_base: bool
    value_group: int = 0
    min_length: int = 0


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        True,
        2,
        8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}", True),
    SecretRule("hex", r"[0-9a-f]{32,}", True),
    SecretRule("bearer", r"Bearer +([A-Za-z0-9+/_.=~-]{16,})", False, 1),
    SecretRule("login", r"://[^\s/:@]++:([^\s/@]{6,}+)@", False, 1),
    SecretRule(
        "opaque",
        r"(?<![\w-])(?=[\w-]{24})(?=[\w-]*?[A-Z])(?=[\w-]*?[a-z])(?=(?:[A-Za-z_-]*+\d){3})[\w-]+",
        False,
    ),
    SecretRule(
        "private_key",
        r"-{5}BEGIN [A-Z ]*PRIVATE KEY-{5}([\w+/=\s]{32,}+)-{5}END [A-Z ]*PRIVATE KEY-{5}",
        False,
        1,
    ),
    SecretRule(
        "mention",
        r"(?<![\w+/-])(?=[\w+/-]{8})(?=[A-Za-z_+/-]*+\d)[\w+/-]++(?:\.[\w+/-]++)*+=*+",
        False,
    ),
)
BASE_KINDS = tuple(rule.kind for rule in RULES if rule.is_base)

# The last rule matches any long word containing a digit, so it only applies to values another rule also matched.
_MENTION_RULE_INDEX = len(RULES) - 1

# Minimum number of owners, or of repositories, for a value to be classified as a copied example.
EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 100

# Heuristics for detecting placeholder values.
PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|change_?me|your[_-]|placeholder|redacted|xxxx|123456|^[a-z_.-]{1,15}$"
MIN_DISTINCT_CHARACTERS = 6

REDACTION_MARKER = "[SECRET]"


def find_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    min_example_owners: int = EXAMPLE_OWNERS,
    min_example_repositories: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """Scan for secrets and return one row per finding in each distinct text of a document.

    `repository` and `owner` name the columns that identify a document's source. Each finding has `doc_id`,
    `text_hash`, the `rule` index and `kind`, `start` and exclusive `end` offsets in code points and in bytes, the
    `value_hash`, the number of `repositories` and `owners` with that value, and a `verdict`: `example` if widely
    copied, otherwise `placeholder` if it does not look random, otherwise `live`. The repository threshold applies
    only to values with more than one owner. Trailing full stops are stripped from values.

    A `mention` is a live value, at least eight characters long and containing a digit, that appears as a standalone
    word outside the other findings for that value. Mentions count towards ownership like any other match.

    Matches of the same kind are leftmost and non-overlapping; different kinds may overlap. Null and empty texts have
    no findings. Null ids, repositories and owners are treated as ordinary values. Duplicate rows have no effect.
    """
    candidates = materialise(
        _find_candidates(docs, repository, owner), "secret-candidates"
    )
    ownership = Lookup(
        materialise(_aggregate_ownership(candidates), "secret-owners"), "value_hash"
    )
    spans = materialise(_resolve_positions(candidates), "secret-spans")
    spans_with_counts = join_lookups(
        spans, ownership, spread_by="doc_id, text_hash, start"
    ).filter("owners IS NOT NULL")

    owner_count = F.col("owners")
    repository_count = F.col("repositories")
    is_example = (owner_count >= min_example_owners) | (
        (owner_count > 1) & (repository_count >= min_example_repositories)
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("looks_random"), "live")
        .otherwise("placeholder")
    )
    kind = F.lit([rule.kind for rule in RULES])[F.col("rule")]
    classified = spans_with_counts.withColumns({"kind": kind, "verdict": verdict}).drop(
        "looks_random"
    )
    return _drop_covered_mentions(
        classified.filter(
            F.col("kind").isin(*BASE_KINDS) | (F.col("verdict") == "live")
        )
    )


def redact(
    docs: DataFrame, findings: DataFrame, replacement: str = REDACTION_MARKER
) -> DataFrame:
    """Return all of `docs` with each finding replaced by `replacement`, merging overlapping or adjacent findings."""
    starts, ends = (
        F.sort_array(F.collect_list(f"{side}_byte")).alias(f"{side}s")
        for side in ("start", "end")
    )
    edits = findings.groupBy(*VERSION_KEYS).agg(F.struct(starts, ends).alias("change"))

    def redact_text(text: Column, spans: Column) -> Column:
        # With starts and ends sorted separately, the text to keep lies between an end and the next start.
        def extract_retained_segments(content: Column) -> Column:
            def extract_segment(index: Column) -> Column:
                previous_end = F.get(spans["ends"], index - 1)
                next_start = F.get(spans["starts"], index)
                start = F.coalesce(previous_end, F.lit(0))
                segment = F.substr(
                    content,
                    start + 1,
                    F.coalesce(next_start, F.length(content)) - start,
                ).cast("string")
                return F.when(
                    F.coalesce(previous_end < next_start, F.lit(True)), segment
                )

            return F.transform(
                index_range(F.size(spans["starts"]) + 1), extract_segment
            )

        return F.array_join(
            let(text.cast("binary"), extract_retained_segments), replacement
        )

    return rewrite_texts(docs, edits, redact_text)


def _find_candidates(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """Return every match with its size and `step`, the distance from the previous match's end to its own end."""
    texts = docs.select(
        *version_keys(),
        F.xxhash64(repository).alias("repository"),
        F.xxhash64(owner).alias("owner"),
        null_to_empty("text").alias("text"),
    )
    matches = F.concat(
        *(
            _extract_matches(F.col("text"), rule_index, rule)
            for rule_index, rule in enumerate(RULES)
        )
    )
    return texts.select(*VERSION_KEYS, "repository", "owner", F.inline(matches))


def _extract_matches(text: Column, rule_index: int, rule: SecretRule) -> Column:
    """Extract a rule's matches. Only texts with a match are scanned a second time, for the gaps between matches."""
    pattern = F.lit(rule.pattern)

    def build_candidate(match: Column, gap: Column, ordinal: Column) -> Column:
        return let(
            F.regexp_extract(match, rule.pattern, rule.value_group),
            lambda value: F.struct(
                F.lit(rule_index).alias("rule"),
                ordinal.alias("ordinal"),
                F.length(match).alias("size"),
                (F.length(gap) + F.length(match)).alias("step"),
                F.octet_length(match).alias("size_bytes"),
                (F.octet_length(gap) + F.octet_length(match)).alias("step_bytes"),
                (F.length(value) >= rule.min_length).alias("counts"),
                F.sha2(F.rtrim(value, F.lit(".")), 256).alias("value_hash"),
                _looks_random(value).alias("looks_random"),
            ),
        )

    return let(
        F.regexp_extract_all(text, pattern, 0),
        lambda matches: let(
            F.when(F.size(matches) > 0, F.split(text, pattern)),
            lambda gaps: F.transform(
                matches, lambda match, index: build_candidate(match, gaps[index], index)
            ),
        ),
    )


def _looks_random(value: Column) -> Column:
    return (
        F.size(F.array_distinct(F.split(value, ""))) >= MIN_DISTINCT_CHARACTERS
    ) & ~value.rlike(PLACEHOLDER_PATTERN)


def _aggregate_ownership(candidates: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per value by staged aggregation, excluding mention-only values."""
    first_rule = F.min("rule").alias("rule")
    by_repository = (
        candidates.filter("counts")
        .groupBy("value_hash", "owner", "repository")
        .agg(first_rule)
    )
    by_owner = by_repository.groupBy("value_hash", "owner").agg(
        first_rule, F.count("*").alias("repositories")
    )
    by_value = by_owner.groupBy("value_hash").agg(
        first_rule,
        F.sum("repositories").alias("repositories"),
        F.count("*").alias("owners"),
    )
    return by_value.filter(F.col("rule") != _MENTION_RULE_INDEX).drop("rule")


def _drop_covered_mentions(findings: DataFrame) -> DataFrame:
    """Drop mentions contained in another finding. Each window partition covers one value in one text."""
    value_window = Window.partitionBy(*VERSION_KEYS, "value_hash").orderBy(
        "start", "rule"
    )
    max_previous_end = F.max("end").over(
        value_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_covered = (F.col("rule") == _MENTION_RULE_INDEX) & (
        F.coalesce(max_previous_end, F.lit(0)) >= F.col("end")
    )
    return (
        findings.withColumn("is_covered", is_covered)
        .filter("NOT is_covered")
        .drop("is_covered")
    )


def _resolve_positions(candidates: DataFrame) -> DataFrame:
    """Convert relative steps to absolute offsets. Each window partition covers one rule's matches in one text."""
    rule_window = Window.partitionBy(*VERSION_KEYS, "rule").orderBy("ordinal")
    end, end_byte = (
        F.sum(step).over(rule_window).cast("int") for step in ("step", "step_bytes")
    )
    spans = (
        candidates.drop("repository", "owner")
        .distinct()
        .select(
            *VERSION_KEYS,
            "rule",
            (end - F.col("size")).alias("start"),
            end.alias("end"),
            (end_byte - F.col("size_bytes")).alias("start_byte"),
            end_byte.alias("end_byte"),
            "value_hash",
            "looks_random",
            "counts",
        )
    )
    return spans.filter("counts").drop("counts")
