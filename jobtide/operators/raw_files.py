"""Operators for raw delimited files: bronze mapping, file audits, header drift detection and type inference."""

from collections import defaultdict
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.common import lookup_literal, quoted
from jobtide.functions.numbers import whole_number
from jobtide.functions.text import strip_accents
from jobtide.layouts import DELIVERY_COLUMNS, LAYOUTS, SOURCE_PATH, Layout
from jobtide.operators.columns import ColumnMapping, apply_mapping
from jobtide.runtime import materialize
from jobtide.sources.delimited import body_lines, header_fields, split_fields

DIGEST_WORDS, WORD_DIGITS = 4, 15


class Audit(NamedTuple):
    files: DataFrame
    """One row per file: `header_fields`, `records`, `short_lines`, `long_lines` and, for duplicates, `copy_of`."""
    malformed: DataFrame
    """One row per line with too few or too many fields, with its `file_path` and `line_no`."""


def filter_delivery_files(files: DataFrame) -> DataFrame:
    """Keep the files at <year>/<month>/<name> and add the two directory names as the delivery columns."""
    path_parts = F.split("file_path", "/")
    delivery_columns = {
        column: F.get(path_parts, depth)
        for depth, column in enumerate(DELIVERY_COLUMNS)
    }
    return files.filter(F.size(path_parts) == len(DELIVERY_COLUMNS) + 1).withColumns(
        delivery_columns
    )


def filter_layout_files(files: DataFrame) -> DataFrame:
    """Keep the files whose top-level directory is a layout name, and add that `layout` and its `encoding`."""
    encodings = {name: layout.encoding for name, layout in LAYOUTS.items()}
    with_layout = files.withColumn(
        "layout", F.regexp_extract("file_path", r"\A([^/]+)/", 1)
    )
    return with_layout.withColumn(
        "encoding", lookup_literal("layout", encodings)
    ).dropna(subset="encoding")


def normalize_raw_columns(raw: DataFrame, layout: Layout) -> DataFrame:
    """Map a crawled table to the layout's column names as strings, keeping the delivery columns and `source_path`.

    Different spellings of a header are coalesced to the first non-null value. A column missing from every file
    is null.
    """
    source_columns = defaultdict(list)
    for header in raw.columns:
        source_columns[layout.column_of(header)].append(
            F.col(quoted(header)).cast("string")
        )
    fields = (
        F.coalesce(*source_columns[name], F.lit(None).cast("string")).alias(name)
        for name in layout.columns
    )
    return raw.select(*fields, *DELIVERY_COLUMNS, SOURCE_PATH)


def map_to_bronze(raw: DataFrame, layout: Layout) -> DataFrame:
    """Map every row of a crawled table to the layout's bronze schema, keeping its `source_path`."""
    names = [*layout.bronze_columns, SOURCE_PATH]
    mappings = (
        ColumnMapping(name, name, layout.columns.get(name, "string")) for name in names
    )
    return apply_mapping(normalize_raw_columns(raw, layout), mappings)


def summarize_mapping_losses(
    raw: DataFrame, bronze: DataFrame, layout: Layout
) -> DataFrame:
    """Report raw and bronze non-null counts, lost values, and the bronze min and max per delivery and column."""

    def map_columns(aggregate: Callable[[str], Column]) -> Column:
        return F.array(*map(aggregate, layout.columns))

    def numeric_or_null(name: str) -> Column:
        return (
            F.col(name)
            if layout.columns[name] == "bigint"
            else F.lit(None).cast("bigint")
        )

    raw_stats = (
        normalize_raw_columns(raw, layout)
        .groupBy(*DELIVERY_COLUMNS)
        .agg(map_columns(F.count).alias("raw_filled"))
    )
    bronze_stats = bronze.groupBy(*DELIVERY_COLUMNS).agg(
        F.count("*").alias("row_count"),
        map_columns(F.lit).alias("column_name"),
        map_columns(F.count).alias("bronze_filled"),
        map_columns(lambda name: F.min(numeric_or_null(name))).alias("min_value"),
        map_columns(lambda name: F.max(numeric_or_null(name))).alias("max_value"),
    )
    count_columns = ("raw_filled", "bronze_filled")
    range_columns = ("min_value", "max_value")
    column_stats = F.inline(F.arrays_zip("column_name", *count_columns, *range_columns))
    rows = raw_stats.join(bronze_stats, list(DELIVERY_COLUMNS)).select(
        *DELIVERY_COLUMNS, "row_count", column_stats
    )
    lost_values = (F.col("raw_filled") - F.col("bronze_filled")).alias("lost_values")
    return rows.select(
        *DELIVERY_COLUMNS,
        "column_name",
        "row_count",
        *count_columns,
        lost_values,
        *range_columns
    )


def audit(blocks: DataFrame, separator: str = ";") -> Audit:
    """Count records and malformed lines per file and detect duplicate files, in a single pass over the text."""

    def describe_line(line: Column, index: Column) -> Column:
        field_count = (
            F.octet_length(line) - F.octet_length(F.replace(line, F.lit(separator))) + 1
        )
        return F.struct(
            index.alias("at"), field_count.alias("fields"), line.alias("line_text")
        )

    def is_malformed(line: Column) -> Column:
        return (line["line_text"] != "") & (line["fields"] != F.col("header_fields"))

    hash_input = F.concat(
        F.format_string("%d:", "block_no").cast("binary"), "header_bytes", "body_bytes"
    )
    summaries = materialize(
        blocks.withColumns(
            {"lines": body_lines(), "header_fields": F.size(header_fields(separator))}
        ).select(
            "file_path",
            "block_no",
            "header_fields",
            (F.size("lines") - 1).alias("line_ends"),
            F.size(F.array_remove("lines", "")).alias("records"),
            F.filter(F.transform("lines", describe_line), is_malformed).alias(
                "malformed"
            ),
            F.sha2(hash_input, 256).alias("digest"),
        )
    )
    return Audit(_aggregate_file_audits(summaries), _find_malformed_lines(summaries))


def detect_header_drift(files: DataFrame, separator: str = ";") -> DataFrame:
    """Count the files with and without each header name per layout, and report its delivery and position ranges.

    `files` has one row per file with its `header_bytes`, such as each file's first block.
    """
    headers = files.filter(F.length("header_bytes") > 0)
    delivery = F.regexp_extract("file_path", r"\A[^/]+/([^/]+/[^/]+)", 1)
    variants = headers.groupBy("layout", "encoding", "header_bytes").agg(
        F.count("*").alias("files"),
        F.min(delivery).alias("first"),
        F.max(delivery).alias("last"),
    )
    names = F.transform(
        header_fields(separator), lambda field: F.lower(strip_accents(field))
    )
    first_position = F.array_position("names", F.col("header_name"))
    last_position = (
        F.size("names") + 1 - F.array_position(F.reverse("names"), F.col("header_name"))
    )
    return (
        variants.withColumns(
            {
                "names": names,
                "layout_files": F.sum("files").over(Window.partitionBy("layout")),
            }
        )
        .withColumn("header_name", F.explode(F.array_distinct("names")))
        .groupBy("layout", "header_name")
        .agg(
            F.sum("files").alias("files_with"),
            (F.max("layout_files") - F.sum("files")).alias("files_without"),
            F.min("first").alias("first_delivery"),
            F.max("last").alias("last_delivery"),
            F.min(first_position).cast("int").alias("min_position"),
            F.max(last_position).cast("int").alias("max_position"),
        )
    )


def infer_columns(blocks: DataFrame, separator: str = ";") -> DataFrame:
    """Infer a type per lowercased header name from all records: bigint only if every non-empty value is an integer."""
    with_names = blocks.withColumn(
        "names", F.transform(header_fields(separator), lambda field: F.lower(field))
    )
    first_occurrences = F.transform(
        "names", lambda name, i: F.when(F.array_position("names", name) == i + 1, name)
    )
    values = (
        with_names.withColumn("names", first_occurrences)
        .select("names", F.explode_outer(body_lines()).alias("line"))
        .withColumn("fields", split_fields(F.col("line"), separator))
        .select("fields", F.posexplode_outer("names").alias("at", "column_name"))
        .dropna(subset="column_name")
        .withColumn("value", F.get("fields", "at"))
    )
    counts = values.groupBy("column_name").agg(
        F.count_if(F.col("value") != "").alias("filled_values"),
        F.count(whole_number("value")).alias("whole_values"),
    )
    is_integer = (F.col("whole_values") == F.col("filled_values")) & (
        F.col("filled_values") > 0
    )
    return counts.withColumn(
        "data_type", F.when(is_integer, "bigint").otherwise("string")
    )


def _aggregate_file_audits(summaries: DataFrame) -> DataFrame:
    """Aggregate block summaries per file and detect duplicate files.

    Identical files have identical blocks, so the XOR of the block hashes fingerprints a file of any size.
    """
    short_line_count = F.size(
        F.filter("malformed", lambda line: line["fields"] < F.col("header_fields"))
    )
    digest_words = (
        F.substring("digest", i * WORD_DIGITS + 1, WORD_DIGITS)
        for i in range(DIGEST_WORDS)
    )
    files = summaries.groupBy("file_path", "header_fields").agg(
        F.sum("records").alias("records"),
        F.sum(short_line_count).alias("short_lines"),
        F.sum(F.size("malformed") - short_line_count).alias("long_lines"),
        F.array(
            *(F.bit_xor(F.conv(word, 16, 10).cast("bigint")) for word in digest_words)
        ).alias("content"),
    )
    originals = (
        files.filter(F.col("header_fields") > 0)
        .groupBy("content")
        .agg(F.min("file_path").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    copy_of = F.nullif("original", "file_path").alias("copy_of")
    return files.join(originals, "content", "left").select(
        *files.drop("content").columns, copy_of
    )


def _find_malformed_lines(summaries: DataFrame) -> DataFrame:
    file_window = Window.partitionBy("file_path").orderBy("block_no")
    first_line = 2 + F.sum("line_ends").over(file_window) - F.col("line_ends")
    offsets = summaries.select("file_path", "block_no", first_line.alias("first_line"))
    return (
        summaries.select(
            "file_path", "block_no", "header_fields", F.inline("malformed")
        )
        .join(offsets.hint("merge"), ["file_path", "block_no"])
        .select(
            "file_path",
            (F.col("first_line") + F.col("at")).alias("line_no"),
            F.when(F.col("fields") < F.col("header_fields"), "short")
            .otherwise("long")
            .alias("problem"),
            "line_text",
        )
    )
