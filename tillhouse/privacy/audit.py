"""Audit published tables for leaked personal data (PII).

Known customer references, names, email addresses and internal notes are matched as word n-grams, ignoring case,
punctuation and line breaks, so they match inside longer text but not inside longer words. Cell n-grams are joined to
them by hash; neither side is broadcast or limited in size. A Bloom filter drops n-grams that cannot match before
they are shuffled.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.pseudonyms import pseudonymise
from tillhouse.operators.frames import create_label_df, sum_columns, union_all
from tillhouse.operators.joins import Lookup, join_lookups
from tillhouse.operators.sieves import BloomFilter, hash_keys
from tillhouse.plans.silver import REDACTED_NOTE
from tillhouse.privacy.erasure import get_erasure_requests
from tillhouse.sources.storage import materialise

# Columns that identify or describe a person.
PII_COLUMNS = frozenset(
    {
        "customer_ref",
        "merged_into",
        "full_name",
        "email",
        "regional_manager",
        "internal_note",
    }
)

# Regexes that detect PII even if it is not a known identifier. Matched against lowercased text.
PII_PATTERNS = {
    "customer_refs": r"\bde-cust-[0-9]+\b",
    "contact_details": r"\S@[\w-]+\.\w|\btel\.? *[+0-9]|(?<![\w.-])(?:\+|0)[0-9]{2,5}[ /-][0-9]{3}",
}

LEAK_CHECKS = ("customer_refs", "person_names", "contact_details", "internal_notes")
VALUE_CHECKS = (*LEAK_CHECKS, "open_erasures")

# Longer identifiers are split into chunks of this many words; a match on any full chunk is a finding.
MAX_PHRASE_WORDS = 12
# Shorter notes, such as "call back", reveal no personal data and are ignored.
MIN_NOTE_WORDS = 3

# Ordered by increasing severity. The overall status is the most severe status of any check.
STATUSES = ("PASS", "RESTRICTED", "ACTION REQUIRED", "FAIL")

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]++(?:[-@][\p{L}\p{M}\p{N}]++)*+"


def get_known_identifiers(
    raw_sales: DataFrame, crm: DataFrame | None = None
) -> DataFrame:
    """Return `kind` and `value` pairs to scan for: references, names, emails, notes and pseudonyms to be erased."""
    identifier_dfs = [
        raw_sales.selectExpr(
            "stack(3, 'customer_refs', customer_ref, 'person_names', regional_manager, 'internal_notes', internal_note)"
        )
    ]
    if crm is not None:
        identifier_dfs.append(
            crm.selectExpr(
                "stack(4, 'customer_refs', customer_ref, 'customer_refs', merged_into, 'person_names', full_name,"
                " 'contact_details', if(contains(email, '@'), email, NULL))"
            )
        )
        identifier_dfs.append(
            get_erasure_requests(crm).select(
                F.lit("open_erasures"), pseudonymise(crm.sparkSession, "customer_ref")
            )
        )
    return (
        union_all(df.toDF("kind", "value") for df in identifier_dfs).dropna().distinct()
    )


def audit_tables(
    tables: Mapping[str, DataFrame],
    identifiers: DataFrame,
    restricted: Collection[str] = (),
) -> DataFrame:
    """Return the finding count and status for each table and check, plus an overall summary row.

    Every string cell is scanned. `restricted` tables exist to link pseudonyms to customers and are inaccessible to
    report users, so customer references in them are reported but do not fail. Pseudonyms of customers who
    requested erasure are marked ACTION REQUIRED. The result contains only counts, never the matched values.
    """
    spark = identifiers.sparkSession
    pii_column_counts = [len(PII_COLUMNS & set(df.columns)) for df in tables.values()]
    schema_findings = create_label_df(
        spark, table_name=tables, personal_columns=pii_column_counts
    )
    values_by_table = scan_text_values(tables, identifiers).groupBy("table_name")
    checks = (
        union_all(
            [
                schema_findings,
                values_by_table.agg(
                    F.sum("count").alias("cells_checked"), *finding_counts()
                ),
            ]
        )
        .groupBy("table_name")
        .agg(*sum_columns("cells_checked", "personal_columns", *VALUE_CHECKS))
        .fillna(0)
        .unpivot(
            ["table_name", "cells_checked"],
            ["personal_columns", *VALUE_CHECKS],
            "check_name",
            "findings",
        )
    )
    check_name = F.col("check_name")
    is_exempt = F.col("table_name").isin(*restricted) & check_name.isin(
        "personal_columns", "customer_refs"
    )
    severity = (
        F.when(F.col("findings") == 0, STATUSES.index("PASS"))
        .when(is_exempt, STATUSES.index("RESTRICTED"))
        .when(check_name == "open_erasures", STATUSES.index("ACTION REQUIRED"))
        .otherwise(STATUSES.index("FAIL"))
    )
    group_keys = ["table_name", "check_name"]
    return (
        checks.withColumn("severity", severity)
        .groupingSets([group_keys, []], *group_keys)
        .agg(
            F.expr(
                "sum(cells_checked) DIV count(DISTINCT check_name) AS cells_checked"
            ),
            F.sum("findings").alias("findings"),
            F.get(F.lit(list(STATUSES)), F.max("severity")).alias("status"),
        )
        .fillna({"table_name": "all tables", "check_name": "overall"})
    )


def scan_text_values(
    tables: Mapping[str, DataFrame], identifiers: DataFrame
) -> DataFrame:
    """Return each table's distinct strings as `cell`, with their `count` and a flag for each of the `VALUE_CHECKS`.

    Identical cells are aggregated first, so each distinct value is matched and joined only once per table.
    """

    def explode_cells(name: str) -> DataFrame:
        columns_sql = ", ".join(
            f"`{column}`" for column in get_text_columns(tables[name])
        )
        return tables[name].select(
            F.lit(name).alias("table_name"),
            F.expr(f"explode(array({columns_sql or 'string(NULL)'})) cell"),
        )

    cell_counts = materialise(
        union_all(map(explode_cells, tables))
        .dropna()
        .groupBy("table_name", "cell")
        .count(),
        "cells",
    )
    hashed_cells = cell_counts.withColumn("cell_hash", F.xxhash64("cell"))
    matches = materialise(_match_known_phrases(hashed_cells, identifiers), "found")
    candidates, unmatched = BloomFilter(hash_keys(matches, ["cell_hash"])).split(
        hashed_cells, ["cell_hash"]
    )
    flagged = union_all(
        [candidates.join(matches, "cell_hash", "left"), unmatched]
    ).fillna(False)
    combined_flags = {
        kind: F.col(kind) | F.lower("cell").rlike(pattern)
        for kind, pattern in PII_PATTERNS.items()
    }
    return flagged.withColumns(combined_flags).drop("cell_hash")


def find_pii_cells(
    df: DataFrame, keys: Sequence[str], identifiers: DataFrame
) -> DataFrame:
    """Return the `keys`, `column_name` and PII category flags of each cell containing PII, but never its value."""
    leaks = (
        scan_text_values({"rows": df}, identifiers)
        .filter(" OR ".join(LEAK_CHECKS))
        .select("cell", *LEAK_CHECKS)
    )
    cells = df.unpivot(list(keys), get_text_columns(df), "column_name", "cell").dropna(
        subset=["cell"]
    )
    joined = join_lookups(
        cells, Lookup(materialise(leaks, "leaks"), "cell"), spread_by=", ".join(keys)
    )
    pii_cells = joined.dropna(subset=LEAK_CHECKS)
    return pii_cells.groupBy(*keys, "column_name").agg(
        *(F.bool_or(kind).alias(kind) for kind in LEAK_CHECKS)
    )


def get_text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, which may contain PII."""
    return [column for column, dtype in df.dtypes if dtype == "string"]


def finding_counts() -> list[Column]:
    """Return aggregates over the output of `scan_text_values` that count the cells failing each check."""
    return [
        F.expr(f"coalesce(sum(count) FILTER (WHERE {kind}), 0) AS {kind}")
        for kind in VALUE_CHECKS
    ]


def mask_texts(df: DataFrame, columns: Sequence[str], leaks: DataFrame) -> DataFrame:
    """Mask the distinct values of `leaks.cell` wherever they occur in `columns`. Each value gets its own mask."""
    masks = leaks.select(
        "cell",
        F.concat_ws(" ", F.lit(REDACTED_NOTE), pseudonymise(df.sparkSession, "cell")),
    )
    lookups = (Lookup(masks.toDF(name, f"{name}_mask"), name) for name in columns)
    joined = join_lookups(df, *lookups, spread_by=", ".join(df.columns))
    return joined.withColumns(
        {name: F.coalesce(f"{name}_mask", name) for name in columns}
    ).select(*df.columns)


def _match_known_phrases(cells: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Flag the kinds of known phrases in each `cell_hash`, generating n-grams only for known phrase lengths."""
    words = F.col("words")
    word_count = F.size("words")
    kind_flags = [F.bool_or(F.col("kind") == kind).alias(kind) for kind in VALUE_CHECKS]
    tokenised = identifiers.select("kind", _words("value"))
    searchable = tokenised.filter(
        word_count
        >= F.when(F.col("kind") == "internal_notes", MIN_NOTE_WORDS).otherwise(1)
    )
    phrase_length = F.least(word_count, F.lit(MAX_PHRASE_WORDS))
    chunk_hashes = F.transform(
        F.sequence(F.lit(1), word_count - phrase_length + 1, F.lit(MAX_PHRASE_WORDS)),
        lambda start: _ngram_hash(words, start, phrase_length),
    )
    phrases = searchable.select(
        "kind", phrase_length.alias("width"), F.explode(chunk_hashes).alias("phrase")
    )
    phrases = materialise(
        phrases.groupBy("phrase").agg(F.min("width").alias("width"), *kind_flags),
        "phrases",
    )

    def hash_ngrams(length: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), word_count - length + 1),
            lambda start: _ngram_hash(words, start, length),
        )

    ngram_lengths = F.lit(
        [length for (length,) in phrases.select("width").distinct().collect()]
    ).cast("array<int>")
    ngram_hashes = F.explode(
        F.flatten(
            F.transform(
                F.filter(ngram_lengths, lambda length: length <= word_count),
                hash_ngrams,
            )
        )
    ).alias("phrase")
    cell_ngrams = cells.select("cell_hash", _words("cell")).select(
        "cell_hash", ngram_hashes
    )
    candidates, _ = BloomFilter(hash_keys(phrases, ["phrase"])).split(
        cell_ngrams, ["phrase"]
    )
    matches = join_lookups(
        materialise(candidates, "runs"),
        Lookup(phrases, "phrase"),
        spread_by="cell_hash",
    ).dropna(subset="width")
    return matches.groupBy("cell_hash").agg(
        *(F.bool_or(kind).alias(kind) for kind in VALUE_CHECKS)
    )


def _words(column: str) -> Column:
    """Tokenise a column. Uses a generator because Spark would re-evaluate a plain expression for every n-gram."""
    return F.explode_outer(
        F.array(F.regexp_extract_all(F.lower(column), F.lit(_WORD_PATTERN), 0))
    ).alias("words")


def _ngram_hash(words: Column, start: Column, length: Column) -> Column:
    return F.xxhash64(F.slice(words, start, length))
