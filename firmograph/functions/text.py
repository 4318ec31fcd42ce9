"""Column functions for registry text: identifiers, addresses and matching form.

All functions map Columns to Columns and run inside the JVM, so they stay in
whole-stage code generation. The only non-built-in step is canonical decomposition,
reached with ``reflect`` on the ICU library that ships with Spark.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.split() sees it: Unicode separators (Zs, Zl, Zp), tab
# through carriage return, the four information separators U+001C-U+001F and U+0085.
WHITESPACE = r"[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]"

# The 19 punctuation characters that matching form turns into spaces.
PUNCTUATION_TO_SPACE = "'\"()/,.;:+!?[]{}|\\-"
SPACE_OR_PUNCTUATION = WHITESPACE[:-1] + re.escape(PUNCTUATION_TO_SPACE) + "]"

# Nonspacing marks. None is below U+0300, which spares most letters a look at their category.
MARKS = r"[^\x{0}-\x{2FF}\P{Mn}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_decompose(c) -> Column:
    """NFD of a non-null string, computed by ICU inside the JVM."""
    return F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"),
                     _col(c), F.lit(False))


def normalize_text(c) -> Column:
    """Fold accents, case, punctuation and white space into matching form.

    Steps: null becomes ''; canonical decomposition and removal of nonspacing marks
    (category Mn); lower case; '&' becomes ' and '; the 19 characters of
    PUNCTUATION_TO_SPACE become spaces; white-space runs collapse to one space and the
    ends are trimmed. Letters without a decomposition (ß, ł, ø) stay as they are.
    """
    s = F.coalesce(_col(c).cast("string"), F.lit(""))
    s = F.regexp_replace(canonical_decompose(s), MARKS + "+", "")
    s = F.lower(s)
    s = F.replace(s, F.lit("&"), F.lit(" and "))
    s = F.regexp_replace(s, SPACE_OR_PUNCTUATION + "+", " ")
    return F.trim(s)


def normalize_keyword(c) -> Column:
    """Matching form with every space replaced by an underscore ('Food & Drink' -> 'food_and_drink')."""
    return F.translate(normalize_text(c), " ", "_")


def strip_whitespace(c) -> Column:
    """Remove leading and trailing white space (the full Unicode set, not only spaces)."""
    return F.regexp_replace(_col(c), f"^{WHITESPACE}+|{WHITESPACE}+$", "")


def unique_strings(arr) -> Column:
    """Strip each element, drop nulls and blanks, keep first occurrences in order.

    Case-sensitive and not normalised. Null elements count as ''.
    """
    stripped = F.transform(_col(arr), lambda x: strip_whitespace(F.coalesce(x, F.lit(""))))
    return F.array_distinct(F.filter(stripped, lambda x: x != F.lit("")))


def search_text(name, activity, sector) -> Column:
    """The one haystack classification matches against.

    The three fields are normalised; empty results and repeats of an earlier field are
    dropped and the rest joined by one space ('' when nothing is left).
    """
    parts = F.array(normalize_text(name), normalize_text(activity), normalize_text(sector))
    return F.array_join(F.array_distinct(F.array_remove(parts, "")), " ")


def pad_identifier(c) -> Column:
    """Company number as 8-character text: zero-padded on the left, longer text cut to 8."""
    return F.lpad(_col(c).cast("string"), 8, "0")


def _nullif_empty(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def format_address(formatted_address="formatted_address", street="street",
                   reg_number="reg_number", building_number="building_number",
                   postal_code="postal_code", municipality="municipality",
                   district="district", country="country") -> Column:
    """Display text of one address row.

    ``formatted_address`` wins when it is not null, even when it is ''. Otherwise the
    non-empty of four parts are joined by ', ': street with house ('reg/building',
    outer slashes removed), postal code with municipality, district, country. Only
    spaces are trimmed, and only in the first two parts; no parts give ''.
    """
    house = F.trim(F.concat_ws("/", _nullif_empty(_col(reg_number).cast("string")),
                               _nullif_empty(_col(building_number))), F.lit("/"))
    street_part = _nullif_empty(F.trim(F.concat_ws(" ", _col(street), _nullif_empty(house))))
    town_part = _nullif_empty(F.trim(F.concat_ws(" ", _col(postal_code), _col(municipality))))
    built = F.concat_ws(", ", street_part, town_part, _nullif_empty(_col(district)),
                        _nullif_empty(_col(country)))
    return F.coalesce(_col(formatted_address), built)
