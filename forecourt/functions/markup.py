"""Extract links from HTML.

The patterns use possessive quantifiers, so pages of any length are scanned in a single pass without recursion.
"""

import html
import html.entities
import json

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a tag body. A quote only starts a value after "=", and a ">" inside a quoted value does not close the tag.
_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+"""
_MARKUP_PATTERN = "(?is)" + "|".join(
    [
        r"<!--.*?(?:-->|\z)",
        rf"<(script|style)(?=[\s/>]){_TAG_BODY_PATTERN}.*?(?:</\1(?=[\s/>])|\z)",
        rf"<a([\s/]{_TAG_BODY_PATTERN})>",
        rf"<[a-z]{_TAG_BODY_PATTERN}",
    ]
)
_ANCHOR_GROUP = 2

# Scans the attributes of one tag. The group captures the last href, including the attribute name and quotes.
_ATTRIBUTE_VALUE_PATTERN = r"""(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|\S*+))?+"""
_HREF_PATTERN = rf"(?i)\A(?:[\s/]++|(href(?![^\s/=]){_ATTRIBUTE_VALUE_PATTERN})|[^\s/][^\s/=]*+{_ATTRIBUTE_VALUE_PATTERN})*+"
_HREF_VALUE_PATTERN = r"""(?is)\Ahref\s*+=?+\s*+(?:"(.*)"|'(.*)'|(.*))\z"""

# In attribute values, a legacy entity with no semicolon is literal text when followed by "=", as in "?a=1&copy=2".
_ENTITY_PATTERN = r"\A&(#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[A-Za-z0-9]++(?:;|(?!=)))"

# HTML decodes numeric entities 128 to 159 as Windows-1252 characters.
_WINDOWS_1252_CHARACTERS = "".join(
    html.unescape(f"&#{code_point};") for code_point in range(128, 160)
)


def extract_anchor_tags(page: Column | str) -> Column:
    """Extract the attribute string of each ``<a>`` tag in document order, skipping comments, scripts and styles."""
    return F.array_remove(
        F.regexp_extract_all(page, F.lit(_MARKUP_PATTERN), _ANCHOR_GROUP), ""
    )


def anchor_hrefs(page: Column | str) -> Column:
    """Extract the ``href`` of each anchor that has one. Entities are decoded, but URLs are not trimmed or resolved."""
    attributes = F.array_remove(
        F.transform(
            extract_anchor_tags(page),
            lambda tag: F.regexp_extract(tag, _HREF_PATTERN, 1),
        ),
        "",
    )
    values = F.transform(
        attributes,
        lambda attribute: F.regexp_replace(attribute, _HREF_VALUE_PATTERN, "$1$2$3"),
    )
    return F.transform(values, decode_entities)


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML entities in an attribute value."""
    decoded_parts = F.transform(F.split(text, "(?=&)"), _decode_leading_entity)
    return F.when(text.contains("&"), F.array_join(decoded_parts, "")).otherwise(text)


def _decode_leading_entity(piece: Column) -> Column:
    entity = F.regexp_extract(piece, _ENTITY_PATTERN, 1)
    named_entities = F.from_json(
        F.lit(json.dumps(html.entities.html5)), "map<string,string>"
    )
    character = (
        F.when(entity == "amp;", "&")
        .when(entity.startswith("#"), _decode_numeric_entity(entity))
        .otherwise(F.try_element_at(named_entities, entity))
    )
    return F.coalesce(F.concat(character, F.substr(piece, F.length(entity) + 2)), piece)


def _decode_numeric_entity(entity: Column) -> Column:
    digits = F.regexp_extract(entity, r"#[xX]?0*+(\w{0,7}+)(?!\w)", 1)
    code_point = (
        F.when(entity.rlike("[xX]"), F.conv(digits, 16, 10))
        .otherwise(digits)
        .try_cast("int")
    )
    is_encodable = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    return (
        F.when(
            code_point.between(128, 159),
            F.substr(F.lit(_WINDOWS_1252_CHARACTERS), code_point - 127, F.lit(1)),
        )
        .when(
            is_encodable, F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
        )
        .otherwise("\N{REPLACEMENT CHARACTER}")
    )
