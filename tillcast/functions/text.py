"""String expressions for identifiers, labels and directory names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.columns import ColumnOrName, as_column

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\N{NO-BREAK SPACE}\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)

SHORT_DESCRIPTION_LENGTH = 30

# Matches characters that are not allowed in directory names.
UNSAFE_CHARACTER = "[^A-Za-z0-9_-]"
FOLDER_LABEL_LENGTH = 100
FOLDER_DIGEST_LENGTH = 12


def trim_space(column: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace.

    Most identifiers start and end with a visible ASCII character, so a fast path skips the slower general trim.
    """
    text = as_column(column)
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def normalise_code(column: ColumnOrName) -> Column:
    """Normalise an invoice number or stock code to a trimmed, uppercase string for comparison."""
    return F.upper(trim_space(as_column(column).cast("string")))


def short_description(column: ColumnOrName) -> Column:
    """Truncate a product description for display in selectors and chart labels."""
    return F.substring(column, 1, SHORT_DESCRIPTION_LENGTH)


def sanitise_name(column: ColumnOrName) -> Column:
    """Replace characters that are unsafe in directory names with underscores."""
    return F.regexp_replace(column, UNSAFE_CHARACTER, "_")


def safe_partition_value(column: ColumnOrName) -> Column:
    """Build a readable partition value. A hash suffix avoids collisions, even on case-insensitive file systems."""
    label = F.substring(sanitise_name(column), 1, FOLDER_LABEL_LENGTH)
    return F.concat(
        label, F.lit("-"), F.substring(F.sha2(column, 256), 1, FOLDER_DIGEST_LENGTH)
    )
