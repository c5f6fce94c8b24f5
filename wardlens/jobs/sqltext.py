"""SQL text fragments (DuckDB dialect) shared by the check SQL of the jobs."""

from __future__ import annotations

from wardlens.sources.delivery import DELIVERY_FIELDS

# Unicode white space (the same set Java's (?U)\s matches), as an RE2 character class.
WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def missing(x: str) -> str:
    return f"({x} IS NULL OR {trim(x)} = '' OR lower({trim(x)}) = 'nan')"


def clean(x: str) -> str:
    return f"CASE WHEN NOT {missing(x)} THEN {trim(x)} END"


def money(x: str, strip: str = "$,") -> str:
    t = f"regexp_replace({trim(x)}, '[{strip}]', '', 'g')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({t} AS DECIMAL(12,2)) END"


def trunc_int(x: str) -> str:
    t = f"replace({trim(x)}, ',', '')"
    num = f"TRY_CAST({t} AS DOUBLE)"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+\\.?[0-9]*([eE][+-]?[0-9]+)?') AND isfinite({num}) "
        f"THEN TRY_CAST(trunc({num}) AS INTEGER) END"
    )


def strict_int(x: str) -> str:
    t = trim(x)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


DISTINCT_LINES = "(SELECT DISTINCT * FROM discharge_delivery)"

FIELDS = DELIVERY_FIELDS
