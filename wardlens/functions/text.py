"""Text repair expressions for delivered fields.

Spark's one-argument ``trim`` only removes ASCII spaces; delivered text also
carries newlines and no-break spaces, so trimming names the Unicode white-space
characters explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property): tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, en quad through hair
# space, line separator, paragraph separator, narrow no-break space, medium mathematical
# space, ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; NULL stays NULL."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def is_missing_text(c: Column | str) -> Column:
    """True when the value is NULL, or empty or the token ``nan`` (any case) once trimmed."""
    t = utrim(c)
    return _col(c).isNull() | (t == "") | (F.lower(t) == "nan")


def null_tokens(c: Column | str) -> Column:
    """NULL for missing stand-ins (blank or ``nan`` in any case), else the value as delivered."""
    return F.when(~is_missing_text(c), _col(c))


def clean_text(c: Column | str) -> Column:
    """Trimmed value, with blank and ``nan`` turned into NULL."""
    t = utrim(c)
    return F.when((t != "") & (F.lower(t) != "nan"), t)


def normalize_gender(c: Column | str) -> Column:
    """'M' for m/male, 'F' for f/female (any case); other values trimmed; NULL stays NULL."""
    t = utrim(c)
    low = F.lower(t)
    return F.when(low.isin("m", "male"), F.lit("M")).when(low.isin("f", "female"), F.lit("F")).otherwise(t)


# Standard age-group labels, youngest first; each accepts its dashed spelling too.
AGE_GROUPS = ["0 to 17", "18 to 29", "30 to 49", "50 to 69", "70 or Older"]
AGE_GROUP_DASHED = ["0-17", "18-29", "30-49", "50-69"]


def _age_group_index(c: Column | str) -> Column:
    low = F.lower(utrim(c))
    expr = F.lit(None).cast("int")
    for i, label in enumerate(AGE_GROUPS):
        spellings = [label.lower()]
        if i < len(AGE_GROUP_DASHED):
            spellings.append(AGE_GROUP_DASHED[i])
        expr = F.when(low.isin(*spellings), F.lit(i + 1)).otherwise(expr)
    return expr


def normalize_age_group(c: Column | str) -> Column:
    """Both spellings of the five age groups ('0-17' / '0 to 17', ...) to the 'x to y' form."""
    idx = _age_group_index(c)
    labels = F.array(*[F.lit(a) for a in AGE_GROUPS])
    return F.when(idx.isNotNull(), F.element_at(labels, idx)).otherwise(utrim(c))


def age_group_order(c: Column | str) -> Column:
    """Sortable order 1..5 of an age group in either spelling, NULL for anything else."""
    return _age_group_index(c)
