"""Reading fields of JSON text while keeping an absent key apart from a JSON null.

A line is parsed once into a VARIANT. For each field the *kind* tells what the JSON held:

* ``absent``  the key is not in the object
* ``null``    the key holds JSON null
* ``string``, ``boolean``, ``number``, ``other`` (array or object)

and the *text* holds the value as text: a string as itself, any other value as compact JSON,
null or absent as SQL null.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

ABSENT, NULL, STRING, BOOLEAN, NUMBER, OTHER = "absent", "null", "string", "boolean", "number", "other"


def blank(line: Column) -> Column:
    """True for an empty or white-space line."""
    return F.coalesce(line.rlike(r"^\s*$"), F.lit(True))


def parse_object(line: Column) -> Column:
    """The line as a VARIANT when it is one whole JSON object, else SQL null.

    ``try_parse_json`` accepts text after the first value, so the line is parsed as the only item of an
    array, which anything after the object breaks or turns into a second item.
    """
    items = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    alone = line.rlike(r"^\s*\{") & line.rlike(r"\}\s*$") & F.variant_get(items, "$[1]", "variant").isNull()
    return F.when(alone, F.variant_get(items, "$[0]", "variant"))


def plain_strings(line: Column, names: tuple[str, ...]) -> Column:
    """The values of an object that has just the fields ``names``, all of them strings without escapes; else null.

    As many pairs as names, and a value for every name, mean that no key repeats and none is another.
    """
    gap = r"[ \t\r\n]*+"
    text = r'"[^"\\\x00-\x1F]*+"'
    pair = f"{gap}{text}{gap}:{gap}{text}{gap}"
    shape = rf"\A{gap}\{{{','.join([pair] * len(names))}\}}{gap}\z"
    return F.when(line.rlike(shape), F.from_json(line, ", ".join(f"{name} string" for name in names)))


def field_variant(v: Column, name: str) -> Column:
    """The field's value as a VARIANT: SQL null when absent, a variant null for JSON null."""
    return F.variant_get(v, f"$.{name}", "variant")


def kind(fv: Column) -> Column:
    """JSON kind of a field variant made by ``field_variant``."""
    t = F.schema_of_variant(fv)
    return (F.when(fv.isNull(), F.lit(ABSENT))
            .when(F.is_variant_null(fv), F.lit(NULL))
            .when(t == "STRING", F.lit(STRING))
            .when(t == "BOOLEAN", F.lit(BOOLEAN))
            .when(t.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | t.startswith("DECIMAL"),
                  F.lit(NUMBER))
            .otherwise(F.lit(OTHER)))


def text(fv: Column, k: Column, line: Column | None = None, name: str | None = None) -> Column:
    """Field value as text: strings as themselves, other values as compact JSON.

    A VARIANT keeps object keys sorted, so objects and arrays are taken from the raw ``line``
    when it is given, which keeps their keys in the order written.
    """
    nested = F.to_json(fv) if line is None else F.get_json_object(line, f"$.{name}")
    return (F.when(k == STRING, F.variant_get(fv, "$", "string"))
            .when(k.isin(ABSENT, NULL), F.lit(None).cast("string"))
            .when(k == OTHER, nested)
            .otherwise(F.to_json(fv)))
