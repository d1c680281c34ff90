"""JSON text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON escape \n or \r whose backslash is not itself escaped: an even run of
# backslashes (group 1, kept) followed by the two-character escape.
LINE_BREAK_ESCAPE = r"(?<!\\)((?:\\\\)*)\\[nr]"


def scrub_line_breaks(source) -> Column:
    """Replace each escaped line break of raw JSON text with one space.

    ``\\r\\n`` therefore becomes two spaces; ``\\\\n`` (an escaped backslash, then n),
    other escapes and malformed text are left as they are. Idempotent.
    """
    col = source if isinstance(source, Column) else F.col(source)
    return F.regexp_replace(col, LINE_BREAK_ESCAPE, "$1 ")


# Strict parsing: only standard JSON counts as a valid document.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowNumericLeadingZeros": "false",
    # No limit on the size of a document's parts but what a string can hold.
    "maxStringLen": str(2 ** 31 - 1),
    "maxNestingDepth": str(2 ** 31 - 1),
}


def json_object(source) -> Column:
    """The text as a variant if it is exactly one valid JSON object, else null.

    A parser stops at the end of the first value, so the text is parsed as the first of two
    array elements: text after the object, or a second object, then shows. An object that
    repeats a field name counts as invalid, since its value is ambiguous.
    """
    col = source if isinstance(source, Column) else F.col(source)
    pair = F.from_json(F.concat(F.lit("["), col, F.lit(',"end"]')), "variant", STRICT_JSON_OPTIONS)
    alone = ((F.try_variant_get(pair, "$[1]", "string") == "end")
             & F.try_variant_get(pair, "$[2]", "variant").isNull() & col.rlike(r"^[ \t\r\n]*\{"))
    return F.when(alone, F.try_variant_get(pair, "$[0]", "variant"))


def is_json_object(source) -> Column:
    """True when the text is exactly one valid JSON object (not an array, scalar or fragment)."""
    return json_object(source).isNotNull()
