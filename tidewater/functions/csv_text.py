"""Split CSV text held in a string column into records and fields, on the JVM.

Landed files often arrive as rows of a table (file id, landing time, whole
content).  These functions tokenise such content with Java regular expressions
inside Spark's generated code, so no Python worker touches the rows.

Rules (RFC 4180 with common leniency): records end at CR, LF or CRLF outside
quotes; blank lines are not records; a field is either quoted - ``"`` ... ``"``
with ``""`` standing for one quote, and any characters, including commas and
line breaks, inside - or unquoted text up to the next comma.  An empty field
(quoted or not) is null; every other value is kept exactly, blanks included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One record: starts at a non-line-break character; runs of unquoted characters and
# complete quoted sections, so line breaks inside quotes stay in the record.
RECORD_PATTERN = r'(?=[^\r\n])[^"\r\n]*+(?:"[^"]*+"[^"\r\n]*+)*+'
# One field of a record that has a comma prepended: a fully quoted field (quoted
# sections only, ending at a comma or the end) or unquoted text up to the next comma.
FIELD_PATTERN = r',((?:"[^"]*+")++(?=,|\z)|[^,]*+)'
QUOTED_PATTERN = r'^(?:"[^"]*+")++$'


def csv_records(content: Column) -> Column:
    """Array of the content's non-blank records, in file order."""
    found = F.regexp_extract_all(content, F.lit(RECORD_PATTERN), F.lit(0))
    return F.filter(found, lambda r: r != F.lit(""))


def unquote(field: Column) -> Column:
    """Strip the quotes of a quoted field and undouble inner quotes; empty -> null."""
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    value = F.when(field.rlike(QUOTED_PATTERN), inner).otherwise(field)
    return F.when(value == F.lit(""), F.lit(None).cast("string")).otherwise(value)


def csv_fields(record: Column) -> Column:
    """Array of the record's field values (null for empty fields)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), F.lit(1))
    return F.transform(raw, unquote)


def field_by_name(header: Column, fields: Column, name: str) -> Column:
    """Value of column ``name`` of a record, located through the file's header; null
    when the header lacks it or the record is shorter."""
    return F.get(fields, F.array_position(header, F.lit(name)).cast("int") - 1)
