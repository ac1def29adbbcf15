"""The zone dictionary in its hand-kept CSV form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.schemas import ZONE_LOOKUP

#: A quoted field, in which two quotes stand for one, or a plain one.
_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^",][^,]*|)'
_LINE = "(?s)^" + ",".join([_FIELD] * 4) + r"\z"
_WHOLE_NUMBER = r'^("?)-?[0-9]{1,18}\1\z'


def is_zone_line(line: str = "line") -> Column:
    """Whether a line has four fields and a whole number as its first."""
    first = F.regexp_extract(line, _LINE, 1)
    return F.coalesce(F.rlike(F.col(line), F.lit(_LINE)) & F.rlike(first, F.lit(_WHOLE_NUMBER)), F.lit(False))


def zone_rows(lines: DataFrame, line: str = "line", keep_quotes: bool = False) -> DataFrame:
    """The zones that a table of CSV lines lists.

    Commas and doubled quotes inside a quoted field are text.  The quotes
    around a field are removed unless ``keep_quotes``; a field without any
    characters is NULL.  Headers, empty and unfinished lines give no row.
    """

    def value(n: int) -> Column:
        field = F.regexp_extract(line, _LINE, n)
        inner = F.replace(F.regexp_extract(field, r'(?s)^"(.*)"\z', 1), F.lit('""'), F.lit('"'))
        if keep_quotes:
            inner = F.concat(F.lit('"'), inner, F.lit('"'))
        return F.when(F.startswith(field, F.lit('"')), inner).when(field != "", field)

    number = F.replace(F.regexp_extract(line, _LINE, 1), F.lit('"'), F.lit("")).cast("long")
    texts = [value(n).alias(name) for n, name in enumerate(ZONE_LOOKUP.fieldNames()[1:], start=2)]
    return lines.where(is_zone_line(line)).select(number.alias("locationid"), *texts)
