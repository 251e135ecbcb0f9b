"""Column expressions for parsing CSV text.

Spark's CSV reader binds columns by position and requires the same schema for all files. Uploaded files can
reorder, add and rename columns, so fields are split here and then resolved against each file's own header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA_PATTERN = rf',((?:"{_QUOTED_CONTENT_PATTERN}"?)?+[^,]*+)'
_QUOTED_PREFIX_PATTERN = rf'\A"({_QUOTED_CONTENT_PATTERN})"?'


def split_lines(content: Column) -> Column:
    """Split file content on LF or CRLF, dropping the byte order mark and empty lines."""
    return F.array_remove(
        F.split(F.regexp_replace(content, r"\A\uFEFF", ""), r"\r?\n"), ""
    )


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Lines without quotes skip the regex extraction."""
    regex_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA_PATTERN), 1
    )
    return F.when(line.contains('"'), regex_fields).otherwise(F.split(line, ","))


def unquoted(cell: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    unescaped = F.replace(
        F.regexp_replace(cell, _QUOTED_PREFIX_PATTERN, "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), unescaped).otherwise(cell)


def column_names(header: Column) -> Column:
    """Parse the column names from a header line."""
    return F.transform(split_raw_fields(header), unquoted)


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer, or return null. Accepts the `.0` spreadsheets append when a column has empty cells."""
    return F.when(
        text.rlike(r"\A-?[0-9]+(\.0)?\z"),
        F.substring_index(text, ".", 1).try_cast("int"),
    )


def is_integer(text: Column) -> Column:
    """Check whether the text is an integer of any size."""
    return text.rlike(r"\A-?[0-9]+\z")


def is_number(text: Column) -> Column:
    """Check whether the text is an integer or a plain decimal."""
    return text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z")
