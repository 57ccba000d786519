"""JSON validation, the indexed document envelope, and reading documents back.

Validation stays on the JVM.  ``try_parse_json`` is strict about syntax, duplicate
member names, NaN/Infinity, single quotes, control characters and byte-order marks,
but it ignores text after the first value.  The payload is parsed strictly once, as
``{"d":p}``; text that closes that object early (``0}}``, ``{"k":1}},"x":{``) or adds
a sibling (``1,"x":2``) would slip through, so a streaming token scan of ``[p]``
(``json_array_length``, no value built) must also see exactly one element: there any
early ``}`` is a mismatched bracket, and a sibling or second value is a syntax error or
a second element.  Each check closes the other's escape.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space allowed around the value (RFC 8259): space, tab, LF, CR.
JSON_WHITESPACE = " \t\n\r"

# Jackson options that make ``from_json`` reject what RFC 8259 rejects.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowComments": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
}

# Envelope text around the stamp and the payload.
ENVELOPE_HEAD = '{"timestamp":"'
ENVELOPE_MIDDLE = '","index":{"data":'
ENVELOPE_TAIL = "}}"
DATA_MARKER = '"data":'


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def single_json_value(text) -> Column:
    """A variant object holding the text's value at ``$.d`` when the text is exactly one
    JSON value (white space around it allowed); null otherwise, and for null text."""
    t = _col(text)
    wrapped = F.try_parse_json(F.concat(F.lit('{"d":'), t, F.lit("}")))
    one = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    return F.when(one, wrapped)


def payload_accepted(payload) -> Column:
    """True when the payload is null (a tombstone) or exactly one JSON value that can be
    spliced safely into a document."""
    p = _col(payload)
    return p.isNull() | single_json_value(p).isNotNull()


def _single_value_ignoring_duplicates(p: Column) -> Column:
    """Exactly one strictly well-formed JSON value, repeated member names allowed: the
    object form parses without a corrupt record and the array form holds one element."""
    wrapped = F.from_json(F.concat(F.lit('{"d":'), p, F.lit("}")), "d string, _corrupt string", _STRICT_JSON_OPTIONS)
    one = F.json_array_length(F.concat(F.lit("["), p, F.lit("]"))) == 1
    return F.coalesce(wrapped["_corrupt"].isNull() & one, F.lit(False))


def payload_reason(payload, accepted=None) -> Column:
    """Null when accepted; else ``empty`` (no characters or white space only),
    ``duplicate_key`` (well-formed apart from a repeated member name) or ``not_json``.
    Pass an already computed ``accepted`` column to avoid parsing twice."""
    p = _col(payload)
    ok = payload_accepted(p) if accepted is None else _col(accepted)
    return (
        F.when(ok, F.lit(None).cast("string"))
        .when(F.btrim(p, F.lit(JSON_WHITESPACE)) == "", F.lit("empty"))
        .when(_single_value_ignoring_duplicates(p), F.lit("duplicate_key"))
        .otherwise(F.lit("not_json"))
    )


def envelope(stamp_text, payload) -> Column:
    """``{"timestamp":"<stamp>","index":{"data":<payload>}}`` with the payload spliced
    verbatim.  A null payload becomes ``null``; a bare ``concat`` would null the whole
    document."""
    return F.concat(
        F.lit(ENVELOPE_HEAD),
        _col(stamp_text),
        F.lit(ENVELOPE_MIDDLE),
        F.coalesce(_col(payload), F.lit("null")),
        F.lit(ENVELOPE_TAIL),
    )


def single_line(text) -> Column:
    """Replace each CR and LF with one space, for newline-delimited output."""
    return F.translate(_col(text), "\r\n", "  ")


def data_text(doc) -> Column:
    """The payload text of a document: everything after the first ``"data":`` with the
    final two characters removed.  Null when the marker is missing."""
    d = _col(doc)
    pos = F.instr(d, DATA_MARKER)
    start = pos + F.lit(len(DATA_MARKER))
    length = F.greatest(F.length(d) - start - F.lit(1), F.lit(0))
    return F.when(pos > 0, d.substr(start, length))


def stamp_text_of(doc) -> Column:
    """Top-level ``timestamp`` string of a document (null when the document is not
    exactly one JSON value or has no such string)."""
    return F.try_variant_get(single_json_value(doc), "$.d.timestamp", "string")
