"""Recover workbooks with a renamed sheet, a moved header row or renamed columns.

A table is detected by the contents of its header row, regardless of the row's position. Narrow
tables have too few headers for a reliable match, so they also need numeric values below the header.
The table is then restored to its published layout so that the standard cleaner, with all its rules,
can read it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    concat_ws,
    exists,
    greatest,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from regionmart.functions.text import (
    DATE_PATTERN,
    NUMBER_PATTERN,
    normalised_header,
    stripped,
)
from regionmart.ingest import consents, grid, rates, rents
from regionmart.ingest.registry import SOURCES, Source
from regionmart.jobs import job
from regionmart.operators.columns import (
    explode_literals,
    union_by_name,
    with_columns_no_pushdown,
)
from regionmart.sources.tables import read_table
from regionmart.storage.scratch import checkpoint_to_parquet
from regionmart.vocabulary import CONSENTS, RATES, RENTS, TERMS

LAYOUT_CHANGE_TYPES = ("sheet_renamed", "header_moved", "columns_retitled")
NO_TABLE = "no_table_found"
NO_ROWS = "no_readable_rows"

# A narrow table must have a numeric value within this many rows of its header.
BODY_LOOKAHEAD_ROWS = 5

# Header pattern for each consents column; the first match takes precedence.
CONSENT_KEYWORDS = {
    "floor_area": r"floor",
    "value": r"value",
    "retirement_units": r"retirement",
    "townhouses": r"town\s*house",
    "apartments": r"apartment",
    "houses": r"(?<![a-z])houses?(?![a-z])",
    "all_dwellings": r"^\s*(all|total)(?![a-z])",
}

# A rate table's column header is a dotted series code, a term or "date".
RATE_TITLE_PATTERN = rf"^\s*+([a-z]\w*+(\.\w++)++|date|{'|'.join(TERMS)})\s*+$"


def _matches_pattern(text: Column, pattern: str) -> Column:
    """Search for a regex, ignoring case and recognising Unicode whitespace."""
    return text.rlike(f"(?iU){pattern}")


@dataclass(frozen=True)
class HeaderSignature:
    """Rules for detecting the header row of the table expected at `place`.

    `titles` maps each published title to a regex for its variants, and `spelling` normalises titles
    the way the cleaner does. `data_titles` also matches a wide table's data columns, such as months.
    A row matching at least `sure_score` columns is accepted without checking the rows below it.
    """

    source: str
    place: grid.TableLocation
    titles: Mapping[str, str] = field(default_factory=dict)
    spelling: Callable[[Column], Column] = stripped
    data_titles: str | None = None
    sure_score: int = 3

    def is_renamed(self) -> Column:
        return col("sheet") != self.place.sheet

    def is_moved(self) -> Column:
        return col("row_idx") != self.place.header_row

    def score(self) -> Column:
        """Count the distinct table columns that a row's cells match."""
        return size(
            array_distinct(array_compact(transform("cells", self.column_named)))
        )

    def column_named(self, text: Column) -> Column:
        if not self.data_titles:
            return self.published_title(text)
        return when(_matches_pattern(text, self.data_titles), text).otherwise(
            self.published_title(text)
        )

    def published_title(self, text: Column) -> Column:
        """Return the published title that a cell matches, or null if there is no match."""
        matches = (
            when(_matches_pattern(text, pattern), title)
            for title, pattern in self.titles.items()
        )
        return coalesce(*matches, lit(None).cast("string"))


class RateHeaderSignature(HeaderSignature):
    """Signature that accepts any first sheet or "date" row, as the rate cleaner already finds both."""

    def is_renamed(self) -> Column:
        return super().is_renamed() & (col("sheet_pos") > 0)

    def is_moved(self) -> Column:
        return super().is_moved() & ~rates.has_date_header("cells")


HEADER_SIGNATURES = (
    HeaderSignature(
        CONSENTS,
        consents.TABLE_LOCATION,
        titles={
            consents.HEADERS[column]: pattern
            for column, pattern in CONSENT_KEYWORDS.items()
        },
        spelling=normalised_header,
    ),
    HeaderSignature(
        RENTS,
        rents.PLACE,
        titles={rents.ANNUAL_CHANGE_HEADER: r"(annual|year).*(change|growth)"},
        data_titles=DATE_PATTERN,
    ),
    RateHeaderSignature(RATES, rates.PLACE, data_titles=RATE_TITLE_PATTERN),
    HeaderSignature(
        RATES,
        rates.DEFINITIONS_LOCATION,
        titles={
            rates.CODE_HEADER: r"^\s*(series\s*)?(id|code)\s*$",
            rates.LABEL_HEADER: r"^\s*(series|(series\s*)?(description|name|label|term))\s*$",
        },
        spelling=lambda title: title,
        sure_score=2,
    ),
)


def _lookup_by_signature(
    getter: Callable[[HeaderSignature], Column | str | int],
) -> Column:
    """Apply `getter` to the `HEADER_SIGNATURES` entry indexed by the row's `signature` column."""
    signature_idx = col("signature")
    return coalesce(
        *(
            when(signature_idx == i, getter(sig))
            for i, sig in enumerate(HEADER_SIGNATURES)
        )
    )


def find_candidate_headers(sheet_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Return rows that match a `signature` of their file's source, with `score` and `doubt`."""
    mid_idx = (size("cells") / 2).cast("int")
    left_is_numeric, right_is_numeric = (
        grid.cell(mid_idx + offset).rlike(NUMBER_PATTERN) for offset in (0, 1)
    )
    # Most rows are single-cell titles or numeric data, so filter them out before the join.
    candidates = (
        sheet_rows.where(
            (size("cells") > 1) & ~(left_is_numeric & right_is_numeric).eqNullSafe(True)
        )
        .join(files.select("file_id", "source"), "file_id")
        .withColumn("signature", explode_literals(range(len(HEADER_SIGNATURES))))
        .where(col("source") == _lookup_by_signature(lambda sig: sig.source))
    )
    scored = with_columns_no_pushdown(
        candidates, score=_lookup_by_signature(lambda sig: sig.score())
    )
    score_gap = greatest(
        _lookup_by_signature(lambda sig: sig.sure_score) - col("score"), lit(0)
    )
    return scored.where("score > 0").withColumn("doubt", score_gap)


def confirm_headers(sheet_rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Keep each table's strong header matches, falling back to weak ones with numeric data below."""
    strong_matches = headers.where("doubt = 0")
    body_rows = sheet_rows.selectExpr(
        "file_id", "sheet", "bigint(row_idx) AS below", "cells AS body"
    )
    # Skip the first column, which holds row labels.
    has_number = exists(
        F.slice(arrays_zip("cells", "body"), 2, size("cells")),
        lambda column: column["cells"].isNotNull()
        & column["body"].rlike(NUMBER_PATTERN),
    )
    confirmed = (
        headers.join(strong_matches, ["file_id", "signature"], "left_anti")
        .withColumn("step", explode_literals(range(1, BODY_LOOKAHEAD_ROWS + 1)))
        .withColumn("below", col("row_idx").cast("bigint") + col("step"))
        .join(body_rows, ["file_id", "sheet", "below"])
        .where(has_number)
    )
    return strong_matches.unionByName(confirmed.select(*strong_matches.columns))


def locate_tables(headers: DataFrame) -> DataFrame:
    """Select one header row per file and signature.

    Prefer the published location; otherwise use the first strong match on the best-ranked sheet.
    """
    flagged = headers.withColumns(
        {
            "sheet_renamed": _lookup_by_signature(lambda sig: sig.is_renamed()),
            "header_moved": _lookup_by_signature(lambda sig: sig.is_moved()),
            "misfit": -col("score"),
        }
    ).withColumn("is_elsewhere", col("sheet_renamed") | col("header_moved"))
    rank_cols = ("sheet_renamed", "misfit", "sheet_pos", "header_moved")
    return (
        flagged.groupBy("file_id", "signature", "sheet")
        .agg(
            F.min(
                struct("is_elsewhere", "doubt", "row_idx", *rank_cols, "cells")
            ).alias("first")
        )
        .select("file_id", "signature", "sheet", "first.*")
        .groupBy("file_id", "signature")
        .agg(
            F.min(
                struct("is_elsewhere", *rank_cols, "sheet", "row_idx", "cells")
            ).alias("best")
        )
        .select("file_id", "signature", "best.*")
    )


def with_repaired_header(tables: DataFrame) -> DataFrame:
    """Add `header`, replacing each variant with its published title unless that is already present."""

    def get_published_title(text: Column) -> Column:
        return _lookup_by_signature(lambda sig: sig.published_title(text))

    def normalise_title(text: Column, title: Column) -> Column:
        return when(title.isNull(), "").otherwise(
            _lookup_by_signature(lambda sig: sig.spelling(text))
        )

    def repair_title(text: Column, title: Column) -> Column:
        return when(~array_contains("spelt", title), title).otherwise(text)

    tables = with_columns_no_pushdown(
        tables, titles=transform("cells", get_published_title)
    )
    tables = with_columns_no_pushdown(
        tables, spelt=zip_with("cells", "titles", normalise_title)
    )
    return tables.withColumn("header", zip_with("cells", "titles", repair_title))


def detect_tables_and_changes(sheet_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Return all detected tables with their file's layout `changes`, empty if there are none."""
    headers = checkpoint_to_parquet(find_candidate_headers(sheet_rows, files))
    tables = with_repaired_header(locate_tables(confirm_headers(sheet_rows, headers)))
    file_window = Window.partitionBy("file_id")
    changes = concat_ws(
        ",",
        *(when(bool_or(name).over(file_window), name) for name in LAYOUT_CHANGE_TYPES),
    )
    published_row = _lookup_by_signature(lambda sig: sig.place.header_row)
    return tables.withColumn("columns_retitled", col("header") != col("cells")).select(
        "file_id",
        col("sheet").alias("found_sheet"),
        col("row_idx").alias("found_row"),
        _lookup_by_signature(lambda sig: sig.place.sheet).alias("published_sheet"),
        (col("row_idx") - published_row).alias("rows_moved"),
        "header",
        changes.alias("changes"),
    )


def restore_published_layout(sheet_rows: DataFrame, tables: DataFrame) -> DataFrame:
    """Map each detected table's rows to their published positions and apply the repaired header."""
    return (
        sheet_rows.join(
            tables.withColumnRenamed("found_sheet", "sheet"), ["file_id", "sheet"]
        )
        .where("row_idx >= found_row")
        .selectExpr(
            "file_id",
            "published_sheet AS sheet",
            "sheet_pos",
            "row_idx - rows_moved AS row_idx",
            "if(row_idx = found_row, header, cells) AS cells",
        )
    )


def recover(sheet_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Return cleaned rows from tables whose layout changed, with original `row_idx` and `changes`.

    A file whose table is not found, or has changed and yields no rows, gets one row with a `problem`.
    """
    tables = checkpoint_to_parquet(detect_tables_and_changes(sheet_rows, files))
    has_changes = col("changes") != ""
    restored = checkpoint_to_parquet(
        restore_published_layout(sheet_rows, tables.where(has_changes))
    )

    def recover_source(source: Source) -> DataFrame:
        source_tables = tables.where(
            col("published_sheet") == source.place.sheet
        ).select("file_id", "changes", "found_sheet", "found_row")
        cleaned_rows = source.clean(
            restored, source_tables.where(has_changes).select("file_id")
        )
        problem = when(isnull("changes"), NO_TABLE).when(isnull("row_idx"), NO_ROWS)
        affected_files = (
            files.where(col("source") == source.name)
            .join(source_tables, "file_id", "left")
            .where(~has_changes.eqNullSafe(False))
            .select("source", *source_tables.columns)
        )
        failed_files = affected_files.join(
            cleaned_rows.select("file_id").distinct(), "file_id", "left_anti"
        )
        return (
            union_by_name([affected_files.join(cleaned_rows, "file_id"), failed_files])
            .withColumnRenamed("date", "period")
            .withColumns(
                {
                    "problem": problem,
                    "row_idx": col("row_idx")
                    - source.place.header_row
                    + col("found_row"),
                    "period": col("period").cast("string"),
                }
            )
        )

    recovered = union_by_name(map(recover_source, SOURCES.values()))
    leading_cols = ["source", "file_id", "problem"]
    return recovered.select(*leading_cols, *recovered.drop(*leading_cols).columns)


@job
def sheet_layout_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the raw rows of every landed workbook that the standard cleaners would misread.

    Each row populates its source's raw columns and leaves the others null; rate dates are returned
    as `period`. A workbook that can't be recovered is reported with its `problem`.
    """
    return recover(
        read_table(spark, data_dir, "sheet_rows"),
        read_table(spark, data_dir, "workbook_files"),
    )
