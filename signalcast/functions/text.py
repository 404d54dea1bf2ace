"""Text expressions for headline matching, file names and CSV cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An uppercase letter, so it cannot occur in lowercased text.
WORD_BOUNDARY_MARKER = "E"

# The directory name that Spark writes for an empty partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def mark_word_boundaries(lower_text: Column) -> Column:
    """Insert a boundary marker at both ends of the text and around every non-alphanumeric character.

    A marked text contains a marked term if and only if the term occurs in the original with no adjacent letter
    or digit. This reduces whole-word matching to substring search, with no regex to compile per term.
    """
    marked = F.regexp_replace(
        lower_text, r"[^\p{L}\p{Nd}]", f"{WORD_BOUNDARY_MARKER}$0{WORD_BOUNDARY_MARKER}"
    )
    return F.concat(F.lit(WORD_BOUNDARY_MARKER), marked, F.lit(WORD_BOUNDARY_MARKER))


def distinct_words(lower_text: Column, min_letters: int = 3) -> Column:
    """Extract the distinct words (maximal runs of letters) with at least ``min_letters`` letters."""
    return F.array_distinct(
        F.regexp_extract_all(lower_text, F.lit(rf"\p{{L}}{{{min_letters},}}"), 0)
    )


def path_part(path: Column, from_end: int = 1) -> Column:
    """Return a path segment counted from the end: 1 is the file name, 2 its parent directory, and so on."""
    return F.substring_index(F.substring_index(path, "/", -from_end), "/", 1)


def percent_decode(text: Column) -> Column:
    """Decode a percent-encoded path without converting plus signs to spaces."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def extract_partition_value(path: Column, column: str) -> Column:
    """Return the value of a path's last ``<column>=<value>`` partition directory, or null if there is none."""
    value = F.regexp_extract(path, f"(?s).*/{column}=([^/]+)/", 1)
    return F.when(value == HIVE_DEFAULT_PARTITION, "").when(
        value != "", percent_decode(value)
    )


def csv_cell(text: Column) -> Column:
    """Quote and escape a CSV cell if needed."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line that may have quoted cells."""
    cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(r'((?:"[^"]*")+|[^,]*),'), 1
    )

    def unquote(cell: Column) -> Column:
        inner = F.substring(cell, F.lit(2), F.length(cell) - 2)
        return F.when(
            cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(cell)

    return F.transform(cells, unquote)
