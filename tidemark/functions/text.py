"""Text tests as Java regular expressions, evaluated inside Spark.

Java's ``\\s`` and ``\\d`` are ASCII-only unless ``(?U)`` is given, and
Spark's ``trim`` removes only the ASCII space, so every test here spells out
its character classes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Some character that is not Unicode white space (tab and U+3000 are white space).
NOT_WHITESPACE = r"(?U)[^\s]"
# Some character outside Unicode white space and the separators U+001C..U+001F.
NOT_BLANK_TEXT = r"(?U)[^\s\x{1C}-\x{1F}]"
# A line that is empty or white space only (a trailing carriage return included).
BLANK_LINE = r"(?U)^[\s\x{1C}-\x{1F}]*$"
# JSON's own white space around a value (RFC 8259: space, tab, LF, CR).
STARTS_WITH_OBJECT = r"^[ \t\r\n]*\{"
ENDS_WITH_OBJECT = r"\}[ \t\r\n]*$"
# Hiragana U+3041..U+3096 and the prolonged sound mark U+30FC, optionally one final line feed.
HIRAGANA_ONLY = r"^[ぁ-ゖー]+\n?\z"
# The same with katakana U+30A1..U+30FA.
KANA_ONLY = r"^[ぁ-ゖァ-ヺー]+\n?\z"
# A plus sign and one to three Unicode decimal digits, optionally one final line feed.
COUNTRY_CODE = r"^\+\p{Nd}{1,3}\n?\z"
# A decimal integer with optional sign and optional surrounding white space.
DECIMAL_INTEGER = r"(?U)^\s*([+-]?[0-9]+)\s*$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Lineage processed_at: a date, or a date-time with 'T' or space, optional fraction and zone.
LINEAGE_DATETIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?\z"
)

# Email grammar: one '@', no white space; a local part of 1-64 characters from
# letters and digits of any script and !#$%&'*+/=?^_`{|}~.- , not starting or
# ending with '.', no '..'; a domain of at most 253 characters, two or more
# labels of 1-63 letters, digits or '-', not starting or ending with '-', the
# last label not all digits.
_LOCAL_CHAR = r"[\p{L}\p{Nd}!#$%&'*+/=?^_`{|}~-]"
EMAIL_LOCAL = rf"^{_LOCAL_CHAR}+(\.{_LOCAL_CHAR}+)*$"
_LABEL = r"[\p{L}\p{Nd}]([\p{L}\p{Nd}-]{0,61}[\p{L}\p{Nd}])?"
EMAIL_DOMAIN = rf"^({_LABEL}\.)+{_LABEL}$"
ALL_DIGITS = r"^\p{Nd}+$"


def has_text(col: Column) -> Column:
    """True when a non-null string holds a character that is not white space."""
    return col.rlike(NOT_WHITESPACE)


def not_blank(col: Column) -> Column:
    """Contract test: the value has a character outside white space and U+001C..U+001F."""
    return col.rlike(NOT_BLANK_TEXT)


def is_valid_email(col: Column) -> Column:
    """True for a syntactically valid address under the grammar above; null for null."""
    at = F.instr(col, "@")
    local = F.substring_index(col, "@", 1)
    domain = F.substring_index(col, "@", -1)
    last_label = F.substring_index(domain, ".", -1)
    return (
        (F.size(F.split(col, "@", -1)) == 2)
        & ~col.rlike(r"(?U)\s")
        & (at > 1)
        & (F.length(local) <= 64)
        & local.rlike(EMAIL_LOCAL)
        & (F.length(domain) <= 253)
        & domain.rlike(EMAIL_DOMAIN)
        & ~last_label.rlike(ALL_DIGITS)
    )
