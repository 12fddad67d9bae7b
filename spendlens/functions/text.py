"""Description text rules as native Spark regular-expression expressions.

Statement descriptions carry bank boilerplate ("PURCHASE AT", dates, trailing
amounts, card separators).  Cleaning removes it so that the same merchant
printed in different ways matches one known-merchant name, and extraction
derives a merchant name for descriptions no listed merchant matches.

Java regular expressions differ from other dialects in what ``\\s`` and
``\\d`` match, so the classes used here are spelled out: white space is every
Unicode white-space character (including no-break space and the C0 file and
record separators), and digits are Unicode decimal digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: ASCII controls, C0 separators, NEL, no-break space,
# Ogham space, the en/em space block, line/paragraph separators, narrow
# no-break space, medium mathematical space and the ideographic space.
WHITESPACE = (
    r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# The same characters as a literal set, for trimming without a regular expression.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
DIGIT = r"\p{Nd}"

# Parts of a split description that are never a merchant name on their own.
NON_MERCHANT_PARTS = ("online", "web", "pos", "debit", "credit", "purchase", "payment")

# The first part between separators (',', backslash, '|') that, with outer
# spaces removed, is at least three characters long and is not one of the
# generic words above.  One regular expression keeps the work inside
# whole-stage code generation; parts are scanned left to right.
_SEP = r"[,\\|]"
_PART_CHAR = r"[^,\\|]"
_PART_EDGE = r"[^,\\| ]"
FIRST_MERCHANT_PART = (
    f"(?:^|{_SEP}) *"
    f"(?!(?:{'|'.join(NON_MERCHANT_PARTS)}) *(?:{_SEP}|$))"
    f"({_PART_EDGE}{_PART_CHAR}+{_PART_EDGE}) *(?={_SEP}|$)"
)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def clean_description(description: Column) -> Column:
    """Cleaned text on which known merchants are matched.

    Null for a null or empty description.  Otherwise, in order: strip and
    lower-case; collapse white-space runs to one space; delete every
    "purchase on NN/NN/NNNN"; delete every "purchase at" (also inside words);
    delete the first "payment" and everything after it; delete a trailing
    amount (digits, a dot, two digits); turn each '-', '_', '.' and ','
    into a space.  The result is not trimmed again.
    """
    s = F.lower(strip_ws(description))
    s = F.regexp_replace(s, f"{WHITESPACE}+", " ")
    s = F.regexp_replace(
        s,
        f"purchase{WHITESPACE}*on{WHITESPACE}*{DIGIT}{{2}}/{DIGIT}{{2}}/{DIGIT}{{4}}",
        "",
    )
    s = F.regexp_replace(s, f"purchase{WHITESPACE}*at", "")
    s = F.regexp_replace(s, "(?s)payment.*", "")
    s = F.regexp_replace(s, f"{DIGIT}+\\.{DIGIT}{{2}}$", "")
    s = F.regexp_replace(s, "[-_.,]", " ")
    empty = description.isNull() | (description == F.lit(""))
    return F.when(empty, F.lit(None).cast("string")).otherwise(s)


def extract_merchant(cleaned: Column) -> Column:
    """Merchant name derived from cleaned text when no known merchant matches.

    Deletes one leading '*' and a trailing white space plus '*', collapses
    and trims white space, splits on ',', backslash and '|', and returns the
    first trimmed part longer than two characters that is not a generic word
    (online, web, pos, debit, credit, purchase, payment); 'Other' if none.
    Null when ``cleaned`` is null.
    """
    s = F.regexp_replace(cleaned, f"^\\*|{WHITESPACE}\\*$", "")
    s = F.regexp_replace(s, f"{WHITESPACE}+", " ")
    s = F.regexp_replace(s, "^ | $", "")
    first = F.regexp_extract(s, FIRST_MERCHANT_PART, 1)
    return F.when(cleaned.isNull(), F.lit(None).cast("string")).otherwise(
        F.when(first == F.lit(""), F.lit("Other")).otherwise(first)
    )
