"""String expressions. Only U+0020 counts as a space; tabs and no-break spaces do not."""

import unicodedata
from functools import cache
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from mendwork.functions import ColumnOrName, as_column

# Unicode has no cased letters beyond its first two planes.
_CASED_CODE_POINTS = 0x20000


def concat_strict(*parts: ColumnOrName, separator: str = "") -> Column:
    """Concatenate the parts, returning null if any part is null."""
    first, *rest = parts
    return F.concat(
        first, *(expr for part in rest for expr in (F.lit(separator), part))
    )


def concat_lenient(*parts: ColumnOrName, separator: str = "") -> Column:
    """Concatenate the parts, treating null as ''. Unlike `concat_ws`, keep every separator."""
    return F.concat_ws(separator, *(null_to_empty(part) for part in parts))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def strip_spaces(text: ColumnOrName) -> Column:
    """Remove all spaces, including embedded ones."""
    return F.replace(text, F.lit(" "), F.lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or all spaces. Never returns null."""
    return as_column(text).isNull() | (F.rtrim(text) == "")


def is_non_blank(text: ColumnOrName) -> Column:
    """Check whether the text contains a non-space character. Returns null for null input."""
    return F.rtrim(text) != ""


def split_non_empty(text: ColumnOrName, separator_pattern: str) -> Column:
    """Split the text on a regular expression and drop empty strings."""
    return F.array_remove(F.split(text, separator_pattern), "")


def ascii_upper(code: ColumnOrName) -> Column:
    """Uppercase ASCII letters only. Unlike `upper`, this avoids loading Unicode tables."""
    return F.translate(code, ascii_lowercase, ascii_uppercase)


def fold_case_and_accents(text: ColumnOrName) -> Column:
    """Lowercase the text and strip accents, whether composed or decomposed."""
    return F.regexp_replace(F.translate(text, *_build_folding_table()), r"\p{Mn}", "")


def words(text: ColumnOrName) -> Column:
    """Fold case and accents, then extract alphanumeric tokens, preserving order and duplicates."""
    return F.regexp_extract_all(fold_case_and_accents(text), F.lit(r"[\p{L}\p{N}]+"), 0)


@cache
def _build_folding_table() -> tuple[str, str]:
    """Build `translate` arguments that map uppercase or accented letters to plain lowercase."""
    replacements = {}
    for letter in filter(str.isalnum, map(chr, range(_CASED_CODE_POINTS))):
        base, *marks = unicodedata.normalize("NFD", letter.lower())
        if base != letter and all(unicodedata.category(mark) == "Mn" for mark in marks):
            replacements[letter] = base
    return "".join(replacements), "".join(replacements.values())
