"""JSON documents as Spark variants: parsing, record arrays and whole-number members."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON insignificant white space before the first token of a document.
_OBJECT_START = r"^[ \t\r\n]*\{"
_ARRAY_START = r"^[ \t\r\n]*\["


def parse(text: Column | str) -> Column:
    """Variant of a JSON text, null when it is not one JSON value from start to end.

    Spark's parser stops after the first value and ignores what follows. The text is
    therefore parsed as the first item of an array whose second item is the text's hash:
    the hash is found there only if the text is exactly one value.
    """
    t = F.col(text) if isinstance(text, str) else text
    mark = F.xxhash64(t)
    both = F.try_parse_json(F.concat(F.lit("["), t, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.when(get(both, "$[1]", "bigint") == mark, get(both, "$[0]", "variant"))


def is_object_text(text: Column | str, doc: Column) -> Column:
    """True when ``text`` parsed (``doc`` not null) and is a JSON object."""
    t = F.col(text) if isinstance(text, str) else text
    return doc.isNotNull() & t.rlike(_OBJECT_START)


def is_array_text(text: Column | str, doc: Column) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    return doc.isNotNull() & t.rlike(_ARRAY_START)


def get(doc: Column, path: str, type_: str = "string") -> Column:
    """A member of a variant by JSON path, cast to ``type_``; null when absent or not castable."""
    return F.try_variant_get(doc, path, type_)


def records_array(doc: Column) -> Column:
    """The records of a population document: the array at ``data.data``, else at
    ``data``, else the document itself when it is an array; null when none."""
    return F.coalesce(
        get(doc, "$.data.data", "array<variant>"),
        get(doc, "$.data", "array<variant>"),
        get(doc, "$", "array<variant>"),
    )


def is_object(v: Column) -> Column:
    """True when a variant value is a JSON object."""
    return get(v, "$", "map<string,variant>").isNotNull()


def whole_number(v: Column, path: str, type_: str) -> Column:
    """A member read as an integer type when it is a whole number, or text of one
    (2014, '2014', 2014.0, '316128839.0'); null for fractions, other text, true, false or null."""
    d = get(v, path, "decimal(38,10)")
    return F.when((d == F.floor(d)) & ~get(v, path).isin("true", "false"), d.try_cast(type_))
