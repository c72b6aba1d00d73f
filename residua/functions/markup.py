"""HTML link extraction with a single linear-time regex, so that pages are processed entirely in the JVM."""

import html
import html.entities
import re
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    get,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    try_element_at,
    unhex,
    when,
    zip_with,
)

from residua.functions.values import typed_literal
from residua.policy import LINK_CLASS

# Regex fragments for HTML tag syntax. Every quantifier is possessive or inside an atomic group, so
# the pattern neither backtracks nor recurses, even on very long or malformed pages.
_SPACE = r"\t\n\f\r "
_ATTRIBUTE_SEPARATOR = rf"[{_SPACE}/]*+"
_EQUALS = rf"[{_SPACE}]*+=[{_SPACE}]*+"
_VALUE = rf"""(?>"[^"]*"?|'[^']*'?|[^{_SPACE}>]*)"""
_ATTRIBUTE = rf"(?>[^{_SPACE}/>][^{_SPACE}/>=]*)(?:{_EQUALS}{_VALUE})?+"
_REST_OF_TAG = rf"(?>[^>=]*)(?:=[{_SPACE}]*{_VALUE}[^>=]*)*+"
_COMMENT = r"!--(?:-?>|(?:[^-]+|-(?!-!?>))*+)"
_CHARACTER_DATA = r"!\[CDATA\[(?:[^\]]+|\](?!\]>))*+"
_END_TAG_OR_DECLARATION = rf"/[a-zA-Z]{_REST_OF_TAG}|[/!?][^>]*+"
_RAW_TEXT = "|".join(
    rf"(?i:{tag})(?=[{_SPACE}/>]){_REST_OF_TAG}(?:[^<]+|<(?!/(?i:{tag})[{_SPACE}/>]))*+"
    for tag in ("script", "style")
)

# Characters that must be escaped in attribute values or text, paired with their HTML entities.
_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"))


def _skip_to_attribute_pattern(name: str) -> str:
    target_attr = rf"(?i:{name})(?=[{_SPACE}/>=])"
    return rf"{_ATTRIBUTE_SEPARATOR}(?:(?!{target_attr}){_ATTRIBUTE}{_ATTRIBUTE_SEPARATOR})*+{target_attr}"


def _char_reference_pattern(characters: str) -> str:
    """Build a regex that matches an HTML character reference for any of ``characters``."""
    decimal, hexadecimal = (
        "|".join(format(ord(character), base) for character in characters)
        for base in "dx"
    )
    named_refs = sorted(
        (name for name, text in html.entities.html5.items() if text in set(characters)),
        reverse=True,
    )
    numeric_refs = [
        rf"#0*+(?:{decimal})(?![0-9]);?",
        rf"#[xX]0*+(?i:{hexadecimal})(?![0-9a-fA-F]);?",
    ]
    return f"&(?>{'|'.join(numeric_refs + named_refs)})"


def _class_list_pattern(css_class: str) -> str:
    """Build a regex that matches an attribute value through ``css_class``. Any character may be entity-encoded."""
    target_class = "".join(
        f"(?:{_char_reference_pattern(character)}|{re.escape(character)})"
        for character in css_class
    )
    encoded_space = _char_reference_pattern("\t\n\f\r ")

    def skip_to_class_pattern(separator: str, end: str) -> str:
        other_class = rf"(?:[^{_SPACE}&{end}]++|(?!{encoded_space})&)++"
        return rf"(?:(?!{target_class}(?:[{_SPACE}{end}]|{encoded_space}))(?:{separator}|{other_class}))*+{target_class}"

    quoted_patterns = [
        quote + skip_to_class_pattern(f"[{_SPACE}]|{encoded_space}", quote)
        for quote in "\"'"
    ]
    return "|".join(
        [*quoted_patterns, "(?![\"'])" + skip_to_class_pattern(encoded_space, ">")]
    )


@cache
def _link_pattern(css_class: str) -> str:
    """Build a regex that skips to the next anchor with ``css_class`` and captures its ``href``.

    Each match starts where the previous one ended, so no match can begin inside a comment or a script.
    """
    if not re.fullmatch(r"""[^\s"'>]+""", css_class):
        raise ValueError(f"Not a single CSS class: {css_class!r}")
    has_class = rf"{_skip_to_attribute_pattern('class')}{_EQUALS}(?:{_class_list_pattern(css_class)})"
    skip_to_href = _skip_to_attribute_pattern("href")
    target_anchor = rf"[aA](?=[{_SPACE}/])(?={has_class}){skip_to_href}"
    other_tag = rf"(?!{target_anchor})(?:[a-zA-Z]{_REST_OF_TAG})?+"
    non_element = (
        rf"(?=[/!?])(?:{_COMMENT}|{_CHARACTER_DATA}|{_END_TAG_OR_DECLARATION})"
    )
    skipped_markup = (
        rf"(?>[^<]*)(?:<(?:{non_element}|(?=[sS])(?:{_RAW_TEXT})|{other_tag})[^<]*)*+"
    )
    href_value = (
        rf"""(?:{_EQUALS}["']?((?<=")[^"]*|(?<=')[^']*|[^{_SPACE}>]*)["']?)?+"""
    )
    return rf"\G{skipped_markup}<[aA]{skip_to_href}{href_value}{_REST_OF_TAG}>"


def _decode_numeric_reference(reference: Column) -> Column:
    digits = regexp_extract(reference, "([0-9a-fA-F]+)", 1)
    is_hex = reference.substr(3, 1).isin("x", "X")
    parsed_hex = when(digits.rlike(r"\A0*+.{0,6}\z"), conv(digits, 16, 10))
    code_point = when(is_hex, parsed_hex).otherwise(digits).try_cast("int")
    # Browsers interpret the control range 128 to 159 as Windows-1252.
    cp1252_chars = typed_literal(
        [html.unescape(f"&#{code};") for code in range(128, 160)], "array<string>"
    )
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    return (
        when(code_point.between(128, 159), get(cp1252_chars, code_point - 128))
        .when(
            is_valid,
            F.decode(
                unhex(concat(lit("0000FEFF"), lpad(F.hex(code_point), 8, "0"))),
                "UTF-32",
            ),
        )
        .otherwise("\N{REPLACEMENT CHARACTER}")
    )


def decode_references(text: Column) -> Column:
    """Decode the HTML character references in an attribute value, as a browser does.

    A named reference without a semicolon is not decoded before ``=``, so ``?a=1&copy=2`` is preserved.
    """
    # Spark map lookups are linear scans, so put the entities for ASCII characters first.
    entity_names = sorted(
        html.entities.html5, key=lambda name: (html.entities.html5[name], name)
    )
    entity_map = typed_literal(
        {f"&{name}": html.entities.html5[name] for name in entity_names},
        "map<string,string>",
    )

    def decode(reference: Column) -> Column:
        decoded_entity = coalesce(try_element_at(entity_map, reference), reference)
        return when(
            reference.startswith("&#"), _decode_numeric_reference(reference)
        ).otherwise(decoded_entity)

    pattern = r"&(?:#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[a-zA-Z0-9]++(?:;|(?!=)))"
    segments = zip_with(
        split(text, pattern),
        regexp_extract_all(text, lit(pattern), 0),
        lambda plain_text, reference: concat_ws("", plain_text, decode(reference)),
    )
    return when(text.contains("&"), array_join(segments, "")).otherwise(text)


def page_links(page: Column, css_class: str = LINK_CLASS) -> Column:
    """Extract the ``href`` of every ``<a>`` element with ``css_class``, preserving page order and duplicates.

    Comments, declarations, scripts, styles and anchors without ``href`` are skipped. A null page yields
    an empty array. Character references are decoded, but links are otherwise unchanged.
    """
    raw_hrefs = regexp_extract_all(
        coalesce(page, lit("")), lit(_link_pattern(css_class)), 1
    )
    return transform(raw_hrefs, decode_references)


def shows_links(page: Column, css_class: str = LINK_CLASS) -> Column:
    """Return whether ``page_links`` would find any link, stopping at the first match."""
    return coalesce(page, lit("")).rlike(_link_pattern(css_class))


def escape_html(text: Column) -> Column:
    """Escape text for use in an HTML element or a double-quoted attribute."""
    for character, entity in _ESCAPES:
        text = replace(text, lit(character), lit(entity))
    return text
