"""Text normalisation rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starlayer.functions._col import as_col

# The Portuguese accented letters folded by the city rule, and their plain letters, position by position.
# Other marks (à, ü, ñ, ...) are deliberately left alone.
ACCENTED_LETTERS = "áéíóúÁÉÍÓÚãõÃÕâêîôûÂÊÎÔÛçÇ"
PLAIN_LETTERS = "aeiouAEIOUaoAOaeiouAEIOUcC"

# White space for message normalisation: space, tab, carriage return, line feed.
MESSAGE_SPACE = "[ \t\r\n]+"

# A word is a maximal run of Unicode letters.
WORD_PATTERN = r"\p{L}+"


def fold_accents(c: "Column | str", accented: str = ACCENTED_LETTERS, plain: str = PLAIN_LETTERS) -> Column:
    """Replace each accented letter by its plain letter."""
    return F.translate(as_col(c), accented, plain)


def trim_spaces(c: "Column | str") -> Column:
    """Strip leading and trailing spaces; tabs and line breaks stay."""
    return F.trim(as_col(c))


def lower_text(c: "Column | str") -> Column:
    return F.lower(as_col(c))


def normalize_city(c: "Column | str") -> Column:
    """Fold accents, then trim spaces, then lower-case. NULL stays NULL."""
    return lower_text(trim_spaces(fold_accents(c)))


def normalize_message(c: "Column | str") -> Column:
    """Lower-case, collapse every run of white space to one space and strip both ends."""
    return F.trim(F.regexp_replace(F.lower(as_col(c)), MESSAGE_SPACE, " "))


def words(c: "Column | str") -> Column:
    """Array of the lower-cased words of a text; accents are kept, so 'não' and 'nao' differ."""
    return F.regexp_extract_all(F.lower(as_col(c)), F.lit(WORD_PATTERN), 0)
