"""String expressions for trimming, CSV parsing and label formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    expr,
    format_string,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

from floorwave.functions.numbers import format_integer

# The characters with Unicode's White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)

# Patterns and templates for heatmap file names and titles.
UNSAFE_FILENAME_PATTERN = "[^A-Za-z0-9._-]+"
AP_LAYER_KEY = "heatmap_%s_%s"
AP_LAYER_TITLE = "Wi-Fi Signal Heatmap\nSSID: %s\nBSSID: %s"
COMBINED_LAYER_KEY = "heatmap_%s_combined_%s"
COMBINED_LAYER_TITLE = "Wi-Fi Signal Heatmap\nSSID: %s\nCombined mode: %s"

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'


def trim_white_space(col_name: str) -> Column:
    """Strip leading and trailing Unicode whitespace from a string column.

    Trimming by a character set is slow, so a fast path handles the common case where the value starts and
    ends with visible ASCII once plain spaces are trimmed.
    """
    fast_path_condition = f"trim({col_name}) BETWEEN '!' AND '~' AND substr(binary(trim({col_name})), -1) BETWEEN X'21' AND X'7E'"
    return when(expr(fast_path_condition), trim(col_name)).otherwise(
        btrim(col_name, lit(WHITE_SPACE))
    )


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def parse_csv_line(line: Column) -> Column:
    """Parse a CSV line with any number of fields into an array.

    A quote is special only at the start of a field. Embedded quotes are escaped by doubling, an unclosed
    quote runs to the end of the line, and backslashes are literal.
    """

    def unquote(field: Column) -> Column:
        pattern = f'(?s)"({_QUOTED_CONTENT_PATTERN})"?(.*)'
        unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
        return when(
            field.startswith('"'), concat(unescaped, regexp_extract(field, pattern, 2))
        ).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(lit(","), line), lit(f',((?:"{_QUOTED_CONTENT_PATTERN})?+[^,]*+)')
    )
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, ",")
    )


def sanitise_filename(text: Column | str) -> Column:
    """Replace each run of characters that are unsafe in a file name with a single dash."""
    return regexp_replace(text, UNSAFE_FILENAME_PATTERN, "-")


def ap_layer_names(ssid: Column | str, bssid: Column | str) -> dict[str, Column]:
    """Build the file name and title for a single access point's heatmap."""
    return {
        "layer_key": format_string(
            AP_LAYER_KEY, sanitise_filename(ssid), sanitise_filename(bssid)
        ),
        "title": format_string(AP_LAYER_TITLE, ssid, bssid),
    }


def combined_layer_names(ssid: Column | str, mode: Column | str) -> dict[str, Column]:
    """Build the file name and title for a heatmap that combines a network's access points."""
    return {
        "layer_key": format_string(COMBINED_LAYER_KEY, sanitise_filename(ssid), mode),
        "title": format_string(COMBINED_LAYER_TITLE, ssid, mode),
    }


def point_label(x: Column, y: Column, separator: str = ",") -> Column:
    """Format a position as ``(x,y)``, truncating both coordinates toward zero."""
    return concat(
        lit("("), format_integer(x), lit(separator), format_integer(y), lit(")")
    )
