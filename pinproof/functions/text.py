"""String expressions for code extraction, labels, file names and fuzzy matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1-based start position and length of each area code within a neighbourhood id (``idsls``).
_CODE_SPANS = {
    "idkab": (1, 4),
    "idkec": (1, 7),
    "iddesa": (1, 10),
    "kdkab": (3, 2),
    "kdkec": (5, 3),
    "kddesa": (8, 3),
}


def area_code_sql(code: str, area_id: str = "idsls") -> str:
    """Extract ``code`` from an area id: a full id (idkec) or a single-level code (kdkec)."""
    start, length = _CODE_SPANS[code]
    return f"substring({area_id}, {start}, {length})"


def village_id(area_id: str = "idsls") -> Column:
    """Extract the village id from a neighbourhood id, aliased as ``iddesa``."""
    return F.expr(f"{area_code_sql('iddesa', area_id)} AS iddesa")


def industry_code(activity: str = "kegiatan_usaha") -> Column:
    """Extract the token after the first ``KBLI:``, stripping trailing ']' and then trailing ','.

    The token need not be numeric. A single dash means the business has no code and becomes null.
    """
    token = rf"regexp_extract({activity}, r'(?U)KBLI:\s*+(\S*+)', 1)"
    code = f"TRIM(TRAILING ',' FROM TRIM(TRAILING ']' FROM {token}))"
    return F.expr(f"nullif(nullif({code}, ''), '-')")


def default_if_blank(text: str, default: str) -> Column:
    """Replace nulls and empty strings with ``default``. Whitespace-only strings are preserved."""
    return F.coalesce(F.expr(f"nullif({text}, '')"), F.lit(default))


def sanitize_label(text: str) -> Column:
    """Sanitize a label for file names, keeping letters, digits, '_', '-' and inner whitespace."""
    sanitized = rf"regexp_replace({text}, r'(?U)[^\p{{L}}\p{{N}}_\s-]', '')"
    return F.expr(rf"regexp_replace({sanitized}, r'(?U)\A\s++|(?<!\s)\s++\z', '')")


def build_export_file_name(template: str, *parts: str) -> Column:
    """Fill each ``%s`` in the template, percent-encoding separators to prevent path traversal."""
    escaped = (
        F.expr(
            rf"replace(replace(replace({part}, '%', '%25'), '/', '%2F'), '\\', '%5C')"
        )
        for part in parts
    )
    return F.format_string(template, *escaped)


def normalise_business_name(name: str) -> Column:
    """Convert a business name to upper case, keeping only ASCII letters and digits."""
    return F.expr(f"upper(regexp_replace({name}, '[^A-Za-z0-9]+', ''))")


def one_edit_apart_sql(first: str, second: str) -> str:
    """Check whether the Levenshtein distance between two strings is at most 1."""
    return f"({first} = {second} OR levenshtein({first}, {second}, 1) >= 0)"


def one_edit_signatures_sql(text: str, max_pieces: int = 48) -> str:
    """Generate hashed blocking keys; non-empty strings within edit distance 1 share at least one.

    If the shorter string is split into pieces, the edit falls in one piece and both strings share
    the prefix and suffix around it. Either string may be the shorter one, so keys are generated
    for both ``length`` and ``length - 1``.
    """
    num_pieces = f"least(span, {max_pieces})"
    return f"""
        array_distinct(flatten(transform(
            sequence(greatest(length({text}) - 1, 1), length({text})),
            span -> transform(sequence(1L, {num_pieces}), piece -> xxhash64(
                span, piece,
                left({text}, int((piece - 1) * span DIV {num_pieces})),
                right({text}, int(span - piece * span DIV {num_pieces})))))))
    """
