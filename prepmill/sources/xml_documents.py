"""Extract selected tags from XML documents as typed values."""

from collections.abc import Sequence
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, posexplode, when

from prepmill.functions.columns import literal, named
from prepmill.functions.text import strip

_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _parse(document: str) -> Element | None:
    # Namespace processing is disabled, so a default namespace does not change tag names.
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(document, True)
    except expat.ExpatError:
        return None
    return builder.close()


def _extract_content(element: Element) -> str:
    if element.text and element.text.strip():
        return element.text + ","
    return "".join(
        value + "|"
        for name, value in element.items()
        if name.partition(":")[0] != "xmlns"
    )


def extract_tags(df: DataFrame, xml_col: str, tags: Sequence[str]) -> DataFrame:
    """Explode `xml_col` into one row per child of the root (`child_no`) and `tag`, dropping malformed documents.

    `value` is the comma-separated text of the child's elements with that tag; elements without text contribute their
    pipe-separated attribute values. `kind` is the inferred type (int, float or string) and `number` the numeric value.
    Spark's built-in XML functions are avoided because they lose attribute order and fail on malformed documents.
    """

    def parse_records(document: str | None) -> list[list[str]]:
        root = _parse(document or "")
        children = [] if root is None else root
        return [
            ["".join(map(_extract_content, child.iter(tag)))[:-1] for tag in tags]
            for child in children
        ]

    @arrow_udf("array<array<string>>")
    def extract(documents: pa.Array) -> pa.Array:
        return pa.array(
            map(parse_records, documents.to_pylist()), pa.list_(pa.list_(pa.string()))
        )

    passthrough_cols = [named(name) for name in df.columns if name != xml_col]
    children_df = df.select(
        *passthrough_cols,
        posexplode(extract(named(xml_col))).alias("child_no", "_values"),
    )
    values_df = children_df.select(
        *passthrough_cols, "child_no", posexplode("_values").alias("_tag", "value")
    )
    trimmed = strip(col("value"))
    return values_df.select(
        *passthrough_cols,
        "child_no",
        expr(f"{literal(tags)}[_tag] AS tag"),
        "value",
        when(trimmed.rlike(_INTEGER), "int")
        .when(trimmed.rlike(_DECIMAL), "float")
        .otherwise("string")
        .alias("kind"),
        when(trimmed.rlike(_DECIMAL), trimmed.cast("double")).alias("number"),
    )
