"""Text cleaning and naming functions, all native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it: ASCII space and
# controls, the separator categories (NBSP included) and the few control
# characters Python also treats as space.
_WS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"
_EDGE_WS = rf"^{_WS}+|{_WS}+$"

# Precomposed Spanish acute vowels and their plain letters; the enye pair is
# folded separately because some callers keep it.
ACUTE_VOWELS = "áéíóúÁÉÍÓÚ"
PLAIN_VOWELS = "aeiouAEIOU"
ENYE = "ñÑ"
PLAIN_ENYE = "nN"

# Cell values that stand for "no value" in the exported reports.
NULL_TOKENS = ("nan", "none", "null")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_cast(c, dtype: str) -> Column:
    """Cast that gives NULL instead of failing on text that does not convert."""
    return _col(c).try_cast(dtype)


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space (NBSP included)."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def remove_ws(c) -> Column:
    """Remove every white space character, inner ones included."""
    return F.regexp_replace(_col(c), _WS, "")


def is_blank(c) -> Column:
    """True for NULL or text that is empty after stripping white space."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == "")


def clean_cell(c, tokens=NULL_TOKENS) -> Column:
    """Stripped text; NULL when empty or one of ``tokens`` ignoring case."""
    s = strip_ws(c)
    return F.when((s == "") | F.lower(s).isin(list(tokens)), F.lit(None).cast("string")).otherwise(s)


def is_valid_text(c, tokens=("nan",)) -> Column:
    """Not NULL, not blank and not a null-like token after stripping."""
    s = strip_ws(c)
    return s.isNotNull() & (s != "") & ~F.lower(s).isin(list(tokens))


def fold_accents(c, enye: bool = True) -> Column:
    """Replace the precomposed acute vowels (and optionally the enye) by plain letters.

    Every other character is left alone, so u with diaeresis keeps its mark.
    """
    src, dst = ACUTE_VOWELS, PLAIN_VOWELS
    if enye:
        src, dst = src + ENYE, dst + PLAIN_ENYE
    return F.translate(_col(c), src, dst)


def normalize_key_text(c) -> Column:
    """Text compared ignoring case, accents and edge white space."""
    return F.upper(fold_accents(strip_ws(c)))


# Vehicle text (after normalize_key_text) to the two-letter rate-card code.
VEHICLE_CODES = {"CAMION": "CM", "VAN": "VN", "MOTO": "MT"}
# Vehicle text to the prefix used by productivity bands.
BAND_VEHICLE_PREFIX = {"CAMION": "CM", "VAN": "VAN", "MOTO": "MOTO"}


def map_codes(c, mapping: dict, default=None) -> Column:
    """Exact code lookup through a literal map; unknown keys give ``default``."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    looked = F.try_element_at(F.create_map(*pairs), _col(c))
    return looked if default is None else F.coalesce(looked, F.lit(default))


def vehicle_code(c) -> Column:
    """CM, VN or MT for the vehicle text, NULL for anything else."""
    return map_codes(normalize_key_text(c), VEHICLE_CODES)


def full_name(parts, style: str = "skip_nulls") -> Column:
    """Join name parts.

    ``skip_nulls``: NULL parts are left out. ``skip_empty``: NULL and empty
    parts are left out. ``fixed``: parts joined with single spaces as they
    are, NULL parts treated as empty text, so a missing middle name leaves a
    double space.
    """
    cols = [_col(p) for p in parts]
    if style == "skip_nulls":
        return F.concat_ws(" ", *cols)
    if style == "skip_empty":
        return F.concat_ws(" ", *[F.nullif(c, F.lit("")) for c in cols])
    if style == "fixed":
        return F.concat_ws(" ", *[F.coalesce(c, F.lit("")) for c in cols])
    raise ValueError(f"unknown name style {style!r}")


def login_name(first_name, surname) -> Column:
    """Lower-case, accent-free surname followed by the first name's initial."""
    return F.lower(fold_accents(F.concat(_col(surname), F.substring(_col(first_name), 1, 1))))
