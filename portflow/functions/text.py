"""Text column functions: key cleaning, labels and category rules.

Every function returns a ``Column`` built from Spark SQL built-ins, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from portflow.functions.common import as_col

# Characters removed from both ends of a key: everything Python calls white
# space in the Basic Multilingual Plane up to U+3000 (tabs, line breaks, the
# no-break space and the Unicode space separators).
WHITESPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def strip_outer(col: str | Column) -> Column:
    """Removes outer white space of any kind (spaces, tabs, Unicode spaces).

    Most values have none or only plain spaces, so plain ``trim`` is tried
    first and the full white-space set is applied only when the result still
    starts or ends with white space.
    """
    c = as_col(col)
    spaces = F.trim(c)
    ws = list(WHITESPACE)
    rest = F.substring(spaces, 1, 1).isin(ws) | F.substring(spaces, -1, 1).isin(ws)
    return F.when(rest, F.btrim(c, F.lit(WHITESPACE))).otherwise(spaces)


def normalize_key(col: str | Column, upper: bool = True) -> Column:
    """Cleans a join key: outer white space removed and, by default, upper-cased.

    Null stays null, so a null key never matches anything in an equi-join.
    """
    out = strip_outer(col)
    return F.upper(out) if upper else out


def is_alpha3(col: str | Column) -> Column:
    """True when the text is exactly three letters A to Z."""
    c = as_col(col)
    return F.coalesce((F.length(c) == 3) & c.rlike("^[A-Z]{3}$"), F.lit(False))


def short_name(col: str | Column) -> Column:
    """Text before the first comma, with outer white space removed."""
    return strip_outer(F.substring_index(as_col(col), ",", 1))


def clean_label(col: str | Column) -> Column:
    """Replaces only the first underscore with a space; null becomes ''."""
    return F.coalesce(F.regexp_replace(as_col(col), "^([^_]*)_", "$1 "), F.lit(""))


def truncate_label(col: str | Column, n: int) -> Column:
    """First ``n`` characters (code points) of a label."""
    return F.substring(as_col(col), 1, n)


def title_word(col: str | Column) -> Column:
    """Outer white space removed, first letter upper-case and the rest lower."""
    c = strip_outer(col)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def classify_codes(
    col: str | Column, classes: Sequence[tuple[str, Iterable[str]]], default: str
) -> Column:
    """The first class whose code list holds the value exactly, else ``default``."""
    c = as_col(col)
    out: Column | None = None
    for label, codes in classes:
        cond = c.isin(list(codes))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def super_region(col: str | Column) -> Column:
    """Groups a region name: 'Asia' when it contains 'Asia' or is 'ASEAN',
    'Europe' when it is 'Europe', else 'Others'. Case-sensitive; null is 'Others'."""
    c = as_col(col)
    return (
        F.when(c.contains("Asia") | (c == "ASEAN"), F.lit("Asia"))
        .when(c == "Europe", F.lit("Europe"))
        .otherwise(F.lit("Others"))
    )


def conditional_label(cond: Column, yes: str | Column, no: str | Column) -> Column:
    """Two-way label; a null condition takes the second branch."""
    return F.when(F.coalesce(cond, F.lit(False)), yes).otherwise(no)
