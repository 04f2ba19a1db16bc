"""Strict parsing of JSON and XML documents stored in a column.

Spark's parsers stop after the first value and ignore trailing content. Wrapping the text in an
envelope forces them to consume all of it, so a malformed document is rejected as a whole.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerloom.functions.columns import ColumnLike, as_column, evaluate_once

# Accept only standard JSON, of any size: by default Spark rejects long strings and deep nesting.
_JSON_OPTIONS = {
    **dict.fromkeys(["allowSingleQuotes", "allowNonNumericNumbers"], "false"),
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
}
# Captures the text up to the next unquoted number, then that number. Assumes valid JSON.
_JSON_NEXT_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'

_XML_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_XML_COMMENT_OR_PI = r"<!--.*?-->|<\?(?!xml\s).*?\?>"
# Whitespace, comments and processing instructions, which may surround the root element.
_XML_MISC = rf"(?>\s+|{_XML_COMMENT_OR_PI})*+"
# The BOM, XML declaration and DOCTYPE must start the document, so they cannot go in the envelope.
_XML_PROLOG = rf"""(?sx) \A \uFEFF?
    ( <\?xml \s+ version \s*=\s* (["']) [\w.-]* \2
      ( \s+ (?:encoding|standalone) \s*=\s* (["']) [\w.-]+ \4 )* \s* \?> )?
    ( {_XML_MISC} <!DOCTYPE (?> {_XML_QUOTED} | [^>\["'] )*+
      ( \[ (?> {_XML_COMMENT_OR_PI} | {_XML_QUOTED} | [^\]"'] )*+ \] \s* )? > )?
"""
_XML_NAME = r"[\p{L}\p{M}\p{N}_.:-]++"
# Captures an internal entity's name and value, skipping comments, PIs and quoted strings.
_XML_ENTITY_DECLARATION = rf"""(?sx) <!ENTITY \s+ (?! (?:amp|lt|gt|quot|apos) \s ) ({_XML_NAME}) \s+
    ( "[^"%]*+" | '[^'%]*+' ) \s* > | {_XML_COMMENT_OR_PI} | {_XML_QUOTED}
"""
# Matches an entity reference, a CDATA section, comment or PI (never expanded), or other text.
_XML_TOKEN = rf"""(?sx) &{_XML_NAME};
    | <!\[CDATA\[ .*? (?: \]\]> | \z ) | <!-- .*? (?: --> | \z ) | <\? .*? (?: \?> | \z )
    | . [^&<]*+
"""
# Entity expansion limits: characters added to a document, and nesting depth.
MAX_EXPANSION_CHARS = 1 << 20
MAX_ENTITY_DEPTH = 32
_XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def _is_valid_json(text: ColumnLike) -> Column:
    """Check for exactly one JSON value. The sentinel is the text's hash, so it cannot be forged."""
    sentinel = F.sha2(text, 256)
    envelope = F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    return F.get(F.from_json(envelope, "array<string>", _JSON_OPTIONS), 1) == sentinel


def parse_json_object(text: ColumnLike, schema: str) -> Column:
    """Parse JSON into `schema`, or return null if invalid. Duplicate keys keep the last value."""
    return F.when(_is_valid_json(text), F.from_json(text, schema, _JSON_OPTIONS))


def parse_json_records(text: ColumnLike, path: str, record_schema: str) -> Column:
    """Parse the array at a dotted path, returning null if it is missing or the JSON is invalid.

    Elements are parsed independently, so a schema mismatch in one does not affect the others.
    Unquoted numbers are read as strings, so `1.50` does not become `1.5`.
    """
    names = path.split(".")
    schema = (
        "".join(f"struct<{name} " for name in names)
        + "array<string>"
        + ">" * len(names)
    )
    numbers_quoted = F.regexp_replace(text, _JSON_NEXT_NUMBER, '$1"$2"')
    elements = F.when(
        _is_valid_json(text), F.from_json(numbers_quoted, schema, _JSON_OPTIONS)
    )
    for name in names:
        elements = elements[name]
    return F.transform(
        elements, lambda element: F.from_json(element, record_schema, _JSON_OPTIONS)
    )


def _entity_replacement_text(quoted_value: Column) -> Column:
    """Return an entity's replacement text. Numeric references to `<` or `&` become markup."""
    value = F.substring(quoted_value, 2, F.length(quoted_value) - 2)
    value = F.regexp_replace(value, "&#(?:0*60|x0*3[cC]);", "<")
    value = F.regexp_replace(value, "&#(?:0*38|x0*26);", "&")
    escaped = value
    for char, name in (('"', "quot"), ("'", "apos"), (">", "gt")):
        escaped = F.replace(escaped, F.lit(char), F.lit(f"&{name};"))
    return F.when(value.contains("<"), value).otherwise(escaped)


def _parse_entity_declarations(prolog: Column) -> Column:
    """Map each `&name;` to its replacement text. The first declaration of a name is used."""

    def build_map(matches: Column) -> Column:
        names, values = matches[0], matches[1]

        def build_entry(name: Column) -> Column:
            first_value = F.element_at(
                values, F.array_position(names, name).cast("int")
            )
            return F.struct(
                F.format_string("&%s;", name),
                evaluate_once(first_value, _entity_replacement_text),
            )

        return F.map_from_entries(
            F.transform(F.array_remove(F.array_distinct(names), ""), build_entry)
        )

    groups = [
        F.regexp_extract_all(prolog, F.lit(_XML_ENTITY_DECLARATION), group)
        for group in (1, 2)
    ]
    return evaluate_once(F.array(*groups), build_map)


def _expand_entities(body: Column, entities: Column) -> Column:
    """Expand entity references level by level, returning null if the size limit is exceeded."""
    max_length = F.length(body) + MAX_EXPANSION_CHARS

    def expand_token(token: Column) -> Column:
        return F.coalesce(
            F.when(token.startswith("&"), F.try_element_at(entities, token)), token
        )

    def expand_and_join(tokens: Column) -> Column:
        length = F.aggregate(
            tokens, F.expr("0L"), lambda acc, token: acc + F.length(expand_token(token))
        )
        return F.when(
            length <= max_length, F.concat_ws("", F.transform(tokens, expand_token))
        )

    def expand_one_level(text: Column, _: Column) -> Column:
        has_references = F.exists(F.map_keys(entities), text.contains)
        tokens = F.regexp_extract_all(text, F.lit(_XML_TOKEN), 0)
        return F.when(has_references, evaluate_once(tokens, expand_and_join)).otherwise(
            text
        )

    return F.aggregate(
        F.slice(F.map_keys(entities), 1, MAX_ENTITY_DEPTH), body, expand_one_level
    )


def _extract_xml_body(text: Column) -> Column:
    """Strip the prolog and expand the entities it declares.

    External resources are never fetched. References to external or recursive entities are left
    unresolved, which makes the parser reject the document.
    """

    def expand_body(prolog: Column) -> Column:
        body = F.substr(text, F.length(prolog) + 1)
        entities = _parse_entity_declarations(prolog)
        return evaluate_once(
            entities, lambda entity_map: _expand_entities(body, entity_map)
        )

    return evaluate_once(F.regexp_extract(text, _XML_PROLOG, 0), expand_body)


def parse_xml_records(
    text: ColumnLike, root: str, record: str, record_schema: str
) -> Column:
    """Parse the `record` elements under `root` into an array, or null if the XML is malformed."""
    root_pattern = rf"(?s)\A{_XML_MISC}<{root}\b([^>]*/>|.*</{root}\s*>){_XML_MISC}\z"
    schema = (
        f"{root} array<struct<{record} array<struct<{record_schema}>>>>, damaged string"
    )

    def wrap_in_envelope(body: Column) -> Column:
        return F.when(
            body.rlike(root_pattern), F.concat(F.lit("<page>"), body, F.lit("</page>"))
        )

    def extract_records(page: Column) -> Column:
        is_valid = page["damaged"].isNull() & (F.array_size(page[root]) == 1)
        return F.when(is_valid, F.coalesce(F.get(page[root], 0)[record], F.array()))

    envelope = evaluate_once(_extract_xml_body(as_column(text)), wrap_in_envelope)
    return evaluate_once(F.from_xml(envelope, schema, _XML_OPTIONS), extract_records)
