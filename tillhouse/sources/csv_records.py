"""Parallel parsing of CSV files into records and fields, with one task per input split.

With multiline fields, Spark's CSV reader needs one task per file and changes embedded line endings. It also cannot
distinguish records with too few fields from those with too many. This module reads files as splittable text instead.
Each line defines a quote state transition: whether it ends inside or outside quotes, for either start state.
Composing these transitions within each split and then across a file's splits identifies the lines of multiline
records, and only those are merged.

The dialect is standard CSV: a quote opens a field only at its start and is escaped by doubling, backslashes are literal,
whitespace is preserved, LF and CRLF end records, and empty lines and a leading byte order mark are ignored.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.errors import SourceError
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import Lookup, join_lookups
from tillhouse.operators.sieves import BloomFilter, hash_keys
from tillhouse.sources.storage import materialise

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_PATTERN}")?+[^,]*+'
_UNQUOTED_PATTERN = rf'(?:[^"]++|(?<![^,])"{_QUOTED_PATTERN}"|(?<=[^,])")*+'

_SPLIT_KEYS = ("file", "split")
_LINE_KEYS = ["file", "line_no"]

# Chunk size for enumerating the lines after an opening quote. This bounds the array size if the quote never closes.
_LISTED_LINES = 4096


class CsvTable:
    """A CSV file, or a directory of part files with the same header, at `path`. The constructor scans the lines once."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._lines = _read_lines(spark, [path])
        self._filled = self._lines.withColumn(
            "record", _strip_trailing_cr("line")
        ).filter("record != ''")
        first_line = self._filled.filter("split = 0").select("record").first()
        self._header = first_line.record if first_line else ""

        # Aggregate only numbers and booleans; a string would force a sort-based aggregation.
        is_header = F.col("record") == self._header
        split_stats = (
            self._filled.withColumn("place", F.monotonically_increasing_id())
            .groupBy(*_SPLIT_KEYS)
            .agg(
                F.min_by(is_header, "place").alias("has_header"),
                F.count_if(~is_header).alias("lines"),
                F.bool_or(_ends_inside_quotes("record", begins_inside=False)).alias(
                    "spans_lines"
                ),
            )
        )
        totals = split_stats.selectExpr(
            "any(split = 0 AND NOT has_header)",
            "coalesce(sum(lines), 0)",
            "any(spans_lines)",
        )
        headers_differ, self._other_lines, self._spans_lines = totals.first()
        if headers_differ:
            raise SourceError(f"The parts of {path} have different headers.")
        if self._spans_lines and self._header.count('"') % 2:
            self._header = self._joined.agg(F.min_by("record", "line_no")).first()[0]

    @property
    def titles(self) -> list[str]:
        """The column names in the header."""
        return next(csv.reader([self._header]))

    def records(self) -> DataFrame:
        """Return each raw `record` with its `file` and the file's `modified` time, dropping all copies of the header."""
        records = self._joined if self._spans_lines else self._filled
        return records.filter(F.col("record") != self._header).select(
            "file", "modified", "record"
        )

    def count(self) -> int:
        """Return the number of records, excluding headers."""
        return self.records().count() if self._spans_lines else self._other_lines

    @cached_property
    def _joined(self) -> DataFrame:
        return _merge_multiline_records(self._lines)


def read_numbered_records(
    spark: SparkSession, paths: Sequence[str], **reader_options: str
) -> DataFrame:
    """Read all records in the files, including headers, as `file`, `modified`, `line_no` and `record`."""
    return _merge_multiline_records(_read_lines(spark, paths, **reader_options))


def fields(record_col: str) -> Column:
    """Split a CSV record into an array of unquoted fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record_col), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(
        F.col(record_col).contains('"'), F.transform(raw_fields, _unquote)
    ).otherwise(F.split(record_col, ","))


def extract_file_name(uri_col: str) -> Column:
    """Extract the decoded file name from a URI. Spark percent-encodes the URI but leaves plus signs unescaped."""
    return F.url_decode(
        F.replace(F.substring_index(uri_col, "/", -1), F.lit("+"), F.lit("%2B"))
    )


def _read_lines(
    spark: SparkSession, paths: Sequence[str], **reader_options: str
) -> DataFrame:
    return (
        spark.read.options(**reader_options)
        .text(list(paths), lineSep="\n")
        .selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split",
            "_metadata.file_modification_time AS modified",
            "value AS line",
        )
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into records without shuffling single-line records. Lines are materialised to keep their IDs stable."""
    indexed_lines = materialise(
        lines.withColumn("place", F.monotonically_increasing_id()), "lines"
    )
    runs = materialise(_find_quote_state_runs(indexed_lines), "runs")
    split_states = materialise(_resolve_split_start_states(runs), "splits")
    numbered_lines = join_lookups(
        indexed_lines, Lookup(split_states, *_SPLIT_KEYS), spread_by="place"
    ).selectExpr(*_SPLIT_KEYS, "modified", "place + shift AS line_no", "line")
    continuations = _find_continuation_lines(runs.join(split_states, list(_SPLIT_KEYS)))
    candidate_lines, unmatched_lines = BloomFilter(
        hash_keys(continuations, _LINE_KEYS)
    ).split(numbered_lines, _LINE_KEYS)
    continuation_flags = continuations.groupBy(*_LINE_KEYS).agg(
        *(F.bool_or(name).alias(name) for name in ("continues", "is_continued"))
    )
    flagged_lines = candidate_lines.join(continuation_flags, _LINE_KEYS, "left").fillna(
        False
    )

    # Records are keyed by their first line number. A split may begin partway through a record from an earlier split.
    record_start = F.last(
        F.when(~F.col("continues"), F.col("line_no")), ignorenulls=True
    )
    multiline_parts = flagged_lines.filter("continues OR is_continued")
    multiline_parts = multiline_parts.withColumn(
        "first_line",
        record_start.over(Window.partitionBy(*_SPLIT_KEYS).orderBy("line_no")),
    )
    fragments = multiline_parts.groupBy(*_SPLIT_KEYS, "modified", "first_line").agg(
        _concat_lines_in_order(),
        F.min("line_no").alias("line_no"),
        F.when(~F.bool_and("is_continued"), F.col("first_line")).alias("whole"),
    )
    forward_filled_start = F.last("first_line", ignorenulls=True).over(
        Window.partitionBy("file", "whole").orderBy("line_no")
    )
    keyed_fragments = fragments.withColumn("first_line", forward_filled_start)
    multiline_records = keyed_fragments.groupBy(
        "file", "whole", "modified", "first_line"
    ).agg(_concat_lines_in_order())

    single_line_records = union_all(
        [unmatched_lines, flagged_lines.filter("NOT continues AND NOT is_continued")]
    )
    records = single_line_records.select("file", "modified", "line_no", "line").union(
        multiline_records.drop("whole")
    )
    return (
        records.withColumn("record", _strip_trailing_cr("line"))
        .drop("line")
        .filter("record != ''")
    )


def _find_quote_state_runs(lines: DataFrame) -> DataFrame:
    """Find runs of consecutive lines, from `place` through `until`, that end in the same quote state.

    `from_outside` and `from_inside` indicate whether they end inside quotes, for each start state of the split.
    Only quotes change the state, so the window holds no text, just a row per line with a quote and one for the split start.
    """
    quoted_lines = lines.filter(F.col("line").contains('"')).select(
        *_SPLIT_KEYS,
        "place",
        _ends_inside_quotes("line", begins_inside=False).alias("from_outside"),
        _ends_inside_quotes("line", begins_inside=True).alias("from_inside"),
    )
    split_bounds = lines.groupBy(*_SPLIT_KEYS).agg(
        F.min("place").alias("place"), F.max("place").alias("last_place")
    )
    transitions = union_all(
        [
            quoted_lines,
            split_bounds.withColumns(
                {"from_outside": F.lit(False), "from_inside": F.lit(True)}
            ),
        ]
    )
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy(
        "place", F.asc_nulls_last("last_place")
    )
    split_start, split_end = (
        F.first(name).over(split_window) for name in ("place", "last_place")
    )
    run_end = F.coalesce(F.lead("place").over(split_window) - 1, split_end)
    boundary_columns = {
        "until": run_end,
        "first_place": split_start,
        "is_last": F.lead("place").over(split_window).isNull(),
    }
    return (
        transitions.withColumns(
            {**_compose_quote_transitions(split_window), **boundary_columns}
        )
        .drop("last_place")
        .filter("place <= until")
    )


def _resolve_split_start_states(runs: DataFrame) -> DataFrame:
    """Compute each split's initial quote state (`entered_inside`) and offset from `place` to file line number (`shift`)."""
    file_window = Window.partitionBy("file").orderBy("split")
    return runs.filter("is_last").select(
        *_SPLIT_KEYS,
        F.lag(_compose_quote_transitions(file_window)["from_outside"], 1, False)
        .over(file_window)
        .alias("entered_inside"),
        (
            F.sum(F.expr("until - first_place + 1")).over(file_window) - F.col("until")
        ).alias("shift"),
    )


def _find_continuation_lines(runs: DataFrame) -> DataFrame:
    """Emit two rows per quoted line break, flagging the line before as `is_continued` and the line after as `continues`."""
    return (
        runs.filter("if(entered_inside, from_inside, from_outside)")
        .withColumn(
            "place", F.expr(f"explode(sequence(place, until, {_LISTED_LINES}))")
        )
        .withColumn(
            "place",
            F.expr(
                f"explode(sequence(place, least(place + {_LISTED_LINES - 1}, until)))"
            ),
        )
        .withColumn("continues", F.expr("explode(array(false, true))"))
        .selectExpr(
            "file",
            "place + shift + int(continues) AS line_no",
            "continues",
            "NOT continues AS is_continued",
        )
    )


def _ends_inside_quotes(line_col: str, begins_inside: bool) -> Column:
    ends_outside = F.col(line_col).rlike(
        rf'\A{_QUOTED_PATTERN}"{_UNQUOTED_PATTERN}\z'
        if begins_inside
        else rf"\A{_UNQUOTED_PATTERN}\z"
    )
    return F.when(F.col(line_col).contains('"'), ~ends_outside).otherwise(begins_inside)


def _compose_quote_transitions(window: WindowSpec) -> dict[str, Column]:
    """Compose transitions up to the current row. The last constant transition sets the state; later toggles invert it."""
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_toggled = (
        F.count_if(from_outside & ~from_inside).over(cumulative_window) % 2 == 1
    )
    reset_state = F.last(
        F.when(from_outside == from_inside, from_outside != is_toggled),
        ignorenulls=True,
    ).over(cumulative_window)
    return {
        "from_outside": F.coalesce(reset_state, F.lit(False)) != is_toggled,
        "from_inside": F.coalesce(reset_state, F.lit(True)) != is_toggled,
    }


def _concat_lines_in_order() -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"], "\n"
    ).alias("line")


def _strip_trailing_cr(line_col: str) -> Column:
    return F.when(
        F.col(line_col).endswith("\r"), F.left(line_col, F.length(line_col) - 1)
    ).otherwise(F.col(line_col))


def _unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes. Text after the closing quote is kept verbatim."""
    quoted_text, suffix = (
        F.regexp_extract(field, rf'(?s)\A"({_QUOTED_PATTERN})"?(.*)', group)
        for group in (1, 2)
    )
    return F.when(
        field.startswith('"'),
        F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(field)
