"""Text clean-up expressions for typed-in export values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

# The Unicode White_Space characters, as a regex character class body:
# tab, line feed, vertical tab, form feed, carriage return, space, next line,
# no-break space, ogham space mark, en quad .. hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space,
# ideographic space.  Java and RE2 read this class the same way.
WHITE_SPACE = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
STRIP_PATTERN = f"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$"
# The same characters, listed one by one for character-set trimming.
WHITE_SPACE_CHARS = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
                     + "".join(chr(c) for c in range(0x2000, 0x200B))
                     + "\u2028\u2029\u202f\u205f\u3000")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    Character-set trimming, with no regex, keeps this cheap on every text
    column of every line.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE_CHARS))


def clean_text(c) -> Column:
    """Strip surrounding white space; empty text becomes null."""
    return F.nullif(strip_ws(c), F.lit(""))


def lower_email(c) -> Column:
    """Lower-case an e-mail without validating it; blank gives null."""
    return F.lower(clean_text(c))


def pad_department(c) -> Column:
    """Left-pad an area code with '0' to two characters, never shortening it."""
    s = clean_text(c)
    return F.when(F.length(s) < 2, F.lpad(s, 2, "0")).otherwise(s)


def number_to_text(c) -> Column:
    """Render a double as id/code text: its shortest decimal, without exponent; whole values without '.0'."""
    x = _col(c)
    whole = (x == F.floor(x)) & (F.abs(x) < F.lit(9.2e18))
    # Spark prints very large and very small values as d.dddE<n>: move the point by hand.
    shown = F.abs(x).cast("string")
    digits = F.rtrim(F.replace(F.substring_index(shown, "E", 1), F.lit("."), F.lit("")), F.lit("0"))
    point = F.substring_index(shown, "E", -1).cast("int") + 1
    moved = (F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
             .when(point >= F.length(digits), F.rpad(digits, point, "0"))
             .otherwise(F.concat(F.left(digits, point), F.lit("."), F.substr(digits, point + 1))))
    return (F.when(x.isNull() | F.isnan(x), F.lit(None).cast("string"))
            .when(whole, x.cast("bigint").cast("string"))
            .when(shown.contains("E"), F.concat(F.when(x < 0, "-").otherwise(""), moved))
            .otherwise(x.cast("string")))


def to_text(df_or_type, c) -> Column:
    """Text form of an id or code column, whatever its stored type.

    Numeric columns print whole values as integers (a blank cell turned an
    integer id column into doubles upstream); text columns are cleaned.
    """
    data_type = df_or_type.schema[c].dataType if hasattr(df_or_type, "schema") else df_or_type
    if isinstance(data_type, NumericType):
        return number_to_text(F.col(c).cast("double"))
    return clean_text(F.col(c).cast("string"))
