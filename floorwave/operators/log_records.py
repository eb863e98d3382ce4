"""Parse the lines of CSV sample logs, whose layout varies by file, into typed samples.

The input has one row per line: ``file_id``, ``part``, ``row_no`` and ``line``. A file may be read in several
parts, each with consecutive row numbers. One aggregation computes each part's line offset and its file's
layout, and the result is joined back once, so neither a whole file nor the list of layouts has to fit in a
single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    expr,
    inline,
    lit,
    posexplode,
    regexp_replace,
    split,
    struct,
    substr,
    when,
)

from floorwave.functions.numbers import parse_decimal, bigint_or_null
from floorwave.functions.text import parse_csv_line, null_if_empty
from floorwave.operators.cleaning import REQUIRED_COLUMNS, is_complete
from floorwave.runtime import (
    join_hot,
    alias_columns,
    repartition_if_small,
    with_columns_no_pushdown,
)
from floorwave.sources.tables import LOG_COLUMNS

# Legacy layouts without a header row, identified by field count.
HEADERLESS_LAYOUTS = {
    "old11": list(LOG_COLUMNS),
    "old10": [name for name in LOG_COLUMNS if name != "signal_std"],
}
READABLE_LAYOUTS = ["header", *HEADERLESS_LAYOUTS]

_PARSERS = {"double": parse_decimal, "bigint": parse_decimal, "string": null_if_empty}


def explode_upload_lines(uploads: DataFrame) -> DataFrame:
    """Explode each upload's ``csv_text`` to one row per line, stripping any leading byte-order mark."""
    texts = repartition_if_small(uploads.select("file_id", "csv_text"), "file_id")
    text_without_bom = substr(
        "csv_text", col("csv_text").startswith("\N{BOM}").cast("int") + 1
    )
    lines = posexplode(split(text_without_bom, "\n")).alias("row_no", "line")
    return texts.select("file_id", lit(0).alias("part"), lines)


def split_records(lines: DataFrame) -> DataFrame:
    """Replace each line's text with its parsed CSV ``fields``, or null for a blank line."""
    fields = when(col("line").rlike(r"(?U)\S"), parse_csv_line(col("line")))
    trimmed = with_columns_no_pushdown(lines, line=regexp_replace("line", r"\r\z", ""))
    return trimmed.select("file_id", "part", "row_no", fields.alias("fields"))


def summarize_file_parts(records: DataFrame) -> DataFrame:
    """Return each part's first record, size and ``shift``, the offset from row numbers to file line numbers."""
    parts = records.groupBy("file_id", "part").agg(
        *alias_columns(
            lines="count(*)",
            first_row="min(row_no)",
            opening="min(struct(row_no, fields)) FILTER (WHERE fields IS NOT NULL)",
            widest="max(array_size(fields))",
            records="count(fields)",
        )
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("part")
    ) - col("lines")
    return parts.withColumn("shift", lines_before + 1 - col("first_row"))


def detect_file_layouts(files: DataFrame, parts: DataFrame) -> DataFrame:
    """Add each file's ``layout``, ``width``, column ``names``, ``header_line`` (0 if headerless) and ``parts``.

    A file is unreadable if its layout is ``empty``, ``bad_width`` (no header and an unknown field count)
    or ``ragged`` (some record has more fields than the first).
    """
    file_stats = parts.groupBy("file_id").agg(
        *alias_columns(
            first="min_by(opening.fields, opening.row_no + shift)",
            first_line="min(opening.row_no + shift)",
        ),
        *alias_columns(
            widest="max(widest)",
            records="sum(records)",
            parts="collect_list(struct(part, shift))",
        ),
    )
    width = array_size("first")
    has_header = array_size(array_except(lit(list(REQUIRED_COLUMNS)), "first")) == 0
    matched_layout = coalesce(
        when(has_header, "header"),
        *(
            when(width == len(columns), name)
            for name, columns in HEADERLESS_LAYOUTS.items()
        ),
    )
    layout = (
        when(width.isNull(), "empty")
        .when(matched_layout.isNull(), "bad_width")
        .when(col("widest") > width, "ragged")
        .otherwise(matched_layout)
    )
    column_names = coalesce(
        expr("if(layout = 'header', first, NULL)"),
        *(
            when(col("layout") == name, lit(columns))
            for name, columns in HEADERLESS_LAYOUTS.items()
        ),
    )
    classified = files.join(file_stats, "file_id", "full").withColumn("layout", layout)
    return classified.select(
        *files.columns,
        "layout",
        "parts",
        *alias_columns(
            width=width,
            names=column_names,
            header_line="if(layout = 'header', first_line, 0)",
            data_records=when(
                is_readable(), expr("records - int(layout = 'header')")
            ).otherwise(0),
        ),
    )


def is_readable() -> Column:
    """Return whether a file's ``layout`` is supported."""
    return col("layout").isin(READABLE_LAYOUTS)


def summarize_uploads_by_path(layouts: DataFrame) -> DataFrame:
    """Return the number of ``uploads`` and the latest readable ``file_id`` per site and ``file_path``."""
    latest_readable_id = F.max(when(is_readable(), struct("received_at", "file_id")))[
        "file_id"
    ]
    return layouts.groupBy("site_id", "file_path").agg(
        *alias_columns(uploads="count(*)", file_id=latest_readable_id)
    )


def parse_log_samples(
    records: DataFrame, layouts: DataFrame, na_values: Sequence[str] = ()
) -> DataFrame:
    """Return the complete samples of all readable files: ``file_id``, ``line_no`` and the typed log columns.

    A field is null if it is empty, missing, one of ``na_values`` or an invalid number in a numeric column.
    ``signal_std`` defaults to 0 for files without that column.
    """
    field_indexes = {
        f"{name}_at": f"int(array_position(names, '{name}')) - 1"
        for name in LOG_COLUMNS
    }
    readable_parts = layouts.where(is_readable()).select(
        "file_id", inline("parts"), "header_line", *alias_columns(**field_indexes)
    )
    parsed_cols = {
        name: _PARSERS[dtype](expr(f"get(fields, {name}_at)"))
        for name, dtype in LOG_COLUMNS.items()
    }
    parsed_cols["signal_std"] = when(col("signal_std_at") < 0, 0.0).otherwise(
        parsed_cols["signal_std"]
    )
    # Spark estimates the records' size from the compressed text and would pick them as the build side without the hint.
    joined = join_hot(
        records.dropna(subset="fields"),
        readable_parts.hint("shuffle_hash"),
        ["file_id", "part"],
    )
    numbered = joined.withColumn("line_no", col("row_no") + col("shift"))
    typed = with_columns_no_pushdown(
        numbered.where("line_no > header_line"), **parsed_cols
    )
    if na_values:
        typed = typed.replace(list(na_values), None, list(LOG_COLUMNS))
    complete = typed.where(is_complete()).withColumn(
        "scan_count", bigint_or_null("scan_count")
    )
    return complete.select("file_id", "line_no", *LOG_COLUMNS)
