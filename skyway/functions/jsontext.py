"""JSON helpers for documents whose nodes may be one object or an array."""

from __future__ import annotations

import json
import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_json_array(node: Column) -> Column:
    """Wrap a lone JSON value in ``[...]`` so it parses like a one-element array."""
    text = F.ltrim(node)
    return F.when(text.startswith("["), node).otherwise(F.concat(F.lit("["), node, F.lit("]")))


def json_node_array(node: Column) -> Column:
    """Array of the raw JSON texts of a node's text (one object or an array), NULL otherwise.

    Pass a column that already holds the node's text (for example the output
    of ``get_json_object`` in an earlier ``select``): the node is referenced
    several times here, and a plain column is cheap to reference.
    """
    return F.when(node.isNotNull() & F.ltrim(node).rlike(r"^[\[{]"), F.from_json(as_json_array(node), "array<string>"))


def unwrap_json_node(body: Column, path: str) -> Column:
    """Array of the raw JSON texts found at ``path`` (object or array), NULL if absent.

    ``get_json_object`` returns the node's text, ``from_json`` with
    ``array<string>`` keeps each element's raw text, so a page costs two
    streaming parses and no schema inference.
    """
    node = F.get_json_object(body, path)
    return F.when(node.isNotNull() & F.ltrim(node).rlike(r"^[\[{]"),
                  F.from_json(as_json_array(node), "array<string>"))


def canonical_json(text: Column) -> Column:
    """Text of the JSON value with keys sorted, white space removed and numbers normalised.

    ``try_parse_json`` returns NULL on invalid JSON and on duplicate keys; the
    caller decides how to treat those (see :func:`json_value_key`).  Numbers
    written with an exponent lose it where 20 digits before and 18 after the
    point can hold them, so that ``1e2`` equals ``100``.
    """
    # An array of one, so that the text is computed once though several expressions read it.
    return F.transform(F.array(F.to_json(F.try_parse_json(text))),
                       lambda t: F.when(t.rlike(_FLOATING), _plain_numbers(t)).otherwise(t))[0]


#: What only numbers with an exponent become in the text of a parsed value: a zero after the point, or an exponent.
_FLOATING = r"\d\.0(?!\d)|\dE"
#: Strings, numbers and what stands between them.
_TOKENS = r'"(?:[^"\\]|\\.)*+"|[-\d][-+.\dE]*+|[^"\d-]++'


def _plain_numbers(text: Column) -> Column:
    """JSON text whose numbers have neither exponents nor needless zeros, strings unchanged."""
    def plain(token: Column) -> Column:
        exact = token.try_cast("decimal(38,18)")
        same = token.rlike(r"^-?\d.*(\.0$|E)") & (exact.cast("double") == token.try_cast("double"))  # not rounded
        return F.when(same, F.regexp_replace(exact.cast("string"), r"\.?0+$", "")).otherwise(token)
    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(_TOKENS), F.lit(0)), plain), "")


def _whole_text(text: Column, parsed: Column) -> Column:
    """``to_json(parsed)`` where it is ``text`` but for the order of keys, else NULL.

    Fields missing from ``parsed`` make its text shorter, and each value that only became a string there makes it
    two characters longer but adds a ``":"``; so if length and number of ``":"`` agree, nothing was lost or changed.
    Lengths are in bytes, which are known; characters would have to be counted.
    """
    def strings(t: Column) -> Column:
        return F.octet_length(F.replace(t, F.lit('":"'), F.lit('"')))
    same = lambda t: (F.octet_length(t) == F.octet_length(text)) & (strings(t) == strings(text)) & ~t.contains("\\")
    # An array of one, so that the text is computed once though several expressions read it.
    return F.transform(F.array(F.to_json(parsed)), lambda t: F.when(same(t), t))[0]


def json_value_key(text: Column, parsed: Column | None = None) -> Column:
    """A 256-bit key that is equal for texts holding the same JSON value.

    Texts that do not parse fall back to their own bytes (in a separate key
    space), so they only match identical text.  ``parsed`` may give the text as
    a struct of strings and structs with fields in alphabetical order: it saves
    most of the work for texts that hold nothing else, and changes no key.
    """
    canon = canonical_json(text)
    if parsed is not None:
        canon = F.coalesce(_whole_text(text, parsed), canon)
    # ``concat`` is NULL when the canonical text is, so ``coalesce`` falls back to the raw text while the
    # canonical text appears once in the plan and is computed once per record.
    keyed = F.coalesce(F.concat(F.lit("v"), canon), F.concat(F.lit("t"), text))
    return F.sha2(keyed, 256)


_SPACE = re.compile(r"[ \t\r\n]*")


def element_text(document: str, path: list[str], position: int) -> str | None:
    """The text, as it stands in ``document``, of an element of the array (or lone value) at ``path``."""
    decoder = json.JSONDecoder()

    def after(at: int) -> int:
        """The next place from ``at`` on that isn't white space."""
        return _SPACE.match(document, at).end()

    try:
        at = after(0)
        for wanted in path:
            at, key = after(at + 1), None  # past the brace
            while key != wanted:
                if key is not None:  # past the value and the comma
                    at = after(after(decoder.raw_decode(document, at)[1]) + 1)
                key, at = decoder.raw_decode(document, at)
                at = after(after(at) + 1)  # past the colon
        if document[at] != "[":
            return document[at:decoder.raw_decode(document, at)[1]] if position == 0 else None
        at = after(at + 1)
        for _ in range(position):
            at = after(after(decoder.raw_decode(document, at)[1]) + 1)
        return document[at:decoder.raw_decode(document, at)[1]]
    except (ValueError, IndexError):
        return None


def original_text(document: Column, path: str, position: Column) -> Column:
    """Text of the record at ``position`` of ``path`` with its own spelling and white space, which Spark's JSON functions drop.

    Reads each document in Python: for the few records that need it.  Documents can be large, so they are handed over
    in the small batches of plain functions instead of Arrow's, which hold thousands.
    """
    keys = path.split(".")[1:]
    return F.udf(lambda text, at: element_text(text, keys, at), "string", useArrow=False)(document, position)
