"""Strictly parse CSV text stored in a column, without raising on malformed input.

Spark's CSV parser tolerates stray quotes and cannot distinguish null from the empty string in a
column. All regex quantifiers here are possessive, so records of any length match without recursion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match up to the next unquoted line ending. An unclosed quote consumes the rest of the text.
_RECORD_PATTERN = r'(?:[^"\r\n]++|\r(?!\n)|"[^"]*+"?)++'
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'


def split_records(text: Column) -> Column:
    """Split CSV text into records, dropping line endings and skipping empty records."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def values(record: Column) -> Column:
    """Parse a record into fields, or null if malformed. Unquoted empty fields become null."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).when(field != "", field)

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(
        record.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        F.transform(fields, unquote),
    )
