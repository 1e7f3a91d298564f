"""Column name normalization and string matching helpers for name search."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# (pattern, replacement) pairs, applied in order to convert a lowercased header to a column name.
_NAME_RULES = ((r"^\s+|\s+$", ""), (r"\s+", "_"), (r"[^a-z0-9_]", ""))


def normalize_name(header: str) -> str:
    """Convert a header to a column name, e.g. 'Tempo (BPM)' to 'tempo_bpm' and 'AlbumName' to 'albumname'."""
    name = header.lower()
    for pattern, replacement in _NAME_RULES:
        name = re.sub(pattern, replacement, name)
    return name


def normalized_name(header: Column) -> Column:
    """Apply the `normalize_name` rules to a column of header strings."""
    name = F.lower(header)
    for pattern, replacement in _NAME_RULES:
        name = F.regexp_replace(name, f"(?U){pattern}", replacement)
    return name


def lower_ascii(text: Column) -> Column:
    """Lowercase only the letters A-Z. Pure ASCII strings use `lower`, which is much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def contains_pattern(text: Column) -> Column:
    """Build a LIKE pattern that matches `text` anywhere. '%' and '_' remain wildcards; backslashes are literal."""
    return F.concat(F.lit("%"), F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("%"))
