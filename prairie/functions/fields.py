"""Column expressions that cut delimited text lines into fields.

``split_fields`` is plain: every separator splits, quotes are not honoured and empty
fields are kept, so a quoted comma shifts the later fields of a storm line.
Out-of-range positions give NULL, which is how a line cut short reads.
``quoted_fields`` honours quotes and refuses lines that do not keep to them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(line: Column | str, sep: str, limit: int = -1) -> Column:
    """Array of the fields of ``line`` split on every ``sep``, empty ones kept.

    With ``limit`` > 0 the array holds at most ``limit`` elements, the last
    one being the unsplit rest of the line; positions below ``limit - 1`` are
    the same as with a full split, and the array size still tells whether the
    line has at least ``limit - 1`` fields. Storm scans use it so that long
    narratives at the end of a line are not cut into pieces nobody reads.
    """
    col = F.col(line) if isinstance(line, str) else line
    return F.split(col, re.escape(sep), limit)


def field(fields: Column, position: int) -> Column:
    """Field ``position`` (0-based) of a split array; NULL past the end."""
    return F.get(fields, position)


def strip_quotes(value: Column) -> Column:
    """Remove leading and trailing double quotes; spaces and case stay."""
    return F.btrim(value, F.lit('"'))


# A field is quoted as a whole, with "" for a quote inside, or holds no quote at all. The
# quantifiers are possessive, so a long narrative is read in one go and never retried.
_QUOTED_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def quoted_fields(line: Column, count: int) -> Column:
    """The ``count`` comma-separated fields of a line whose quotes are honoured.

    Commas inside a quoted field are text, and quotes around a field are taken off. NULL
    where the line does not read as exactly ``count`` fields. Spaces and backslashes are
    ordinary, and an empty field is ''.
    """
    readable = line.rlike(rf"\A(?:{_QUOTED_FIELD},){{{count - 1}}}{_QUOTED_FIELD}\z")
    # With a comma before the first field too, no match is ever empty.
    written = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_QUOTED_FIELD})"), F.lit(1))
    bare = F.transform(written, lambda f: F.when(
        f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    ).otherwise(f))
    return F.when(readable, bare)


def claims_year(source_file: Column) -> Column:
    """The year in a claims file's name, between its first two underscores; NULL without one."""
    return F.regexp_extract(source_file, r"\A[^_]*_([0-9]{4})_", 1).try_cast("int")


def trailing_text(columns: list[str]) -> list[Column]:
    """Columns for writing a record as delimited text.

    A record that was cut short has NULL in every column after its last
    field. Each column becomes '' when it is NULL but a later column holds a
    value, and stays NULL when nothing follows, so ``concat_ws`` rebuilds the
    short line exactly instead of padding or shifting it.
    """
    out = []
    for i, name in enumerate(columns):
        later = [F.col(c) for c in columns[i + 1:]]
        if later:
            filler = F.when(F.coalesce(*later).isNotNull(), F.lit(""))
            out.append(F.coalesce(F.col(name), filler))
        else:
            out.append(F.col(name))
    return out
