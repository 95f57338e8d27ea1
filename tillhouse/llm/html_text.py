"""Column expressions that extract the visible text, title and links from HTML.

The patterns tolerate unclosed tags, scripts and comments, and run in linear time on any input.
"""

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    conv,
    decode,
    length,
    lit,
    lpad,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    str_to_map,
    substring,
    transform,
    trim,
    try_element_at,
    unhex,
    when,
)

from tillhouse.llm.expressions import let

# Elements whose content is never rendered, and elements that start a new line.
HIDDEN_ELEMENTS = "noscript script style template title".split()
BLOCK_ELEMENTS = (
    "address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hr li main nav ol p pre section table td th tr ul"
).split()

TAG_END_PATTERN = r"""(?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+>"""
HIDDEN_CONTENT_PATTERN = (
    rf"!--.*?(?:-->|\z)|({'|'.join(HIDDEN_ELEMENTS)})(?![\w-]).*?(?:</\1\s*+>|\z)"
)
BLOCK_TAG_PATTERN = rf"/?(?:{'|'.join(BLOCK_ELEMENTS)})(?![\w-])"
ENTITY_PATTERN = r"^(#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z0-9]{2,8});"
LINK_PATTERN = r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?+((?<=")[^"<]++|(?<=')[^'<]++|[^\s"'<>]++)"""


def extract_visible_text(html: Column) -> Column:
    """Extract the visible text, breaking lines at block elements and source newlines."""
    stripped_html = regexp_replace(
        html,
        rf"(?is)<(?:{HIDDEN_CONTENT_PATTERN}|(?!{BLOCK_TAG_PATTERN})[a-z/!?]{TAG_END_PATTERN})",
        "",
    )
    # A single split on tags or newlines would try both alternatives at every character, which is slow.
    lines = split(
        regexp_replace(stripped_html, rf"<[A-Za-z/]{TAG_END_PATTERN}", "\n"), "\n"
    )
    normalized_lines = transform(array_remove(lines, ""), _collapse_whitespace)
    return unescape(array_join(array_remove(normalized_lines, ""), "\n"))


def extract_title(html: Column) -> Column:
    """Return the text of the first title element, or null if it is missing or empty."""
    title = regexp_extract(html, r"(?i)<title[^<>]*+>([^<]*+)", 1)
    return let(
        unescape(let(title, _collapse_whitespace)), lambda text: when(text != "", text)
    )


def extract_links(html: Column) -> Column:
    """Return the ``href`` of every anchor, without resolving or normalizing the URLs."""
    return transform(
        regexp_extract_all(html, lit(LINK_PATTERN), 1), lambda link: unescape(link)
    )


def unescape(text: Column) -> Column:
    """Decode numeric character references and HTML 4 named entities, leaving others unchanged."""

    def decode_part(part: Column, i: Column) -> Column:
        def replace_entity(entity: Column) -> Column:
            suffix = substring(part, length(entity) + 2, octet_length(part))
            character = let(_entity_to_code_point(entity), _code_point_to_char)
            return coalesce(concat(character, suffix), concat(lit("&"), part))

        entity = regexp_extract(part, ENTITY_PATTERN, 1)
        return when(i > 0, let(entity, replace_entity)).otherwise(part)

    def decode_text(value: Column) -> Column:
        parts = transform(split(value, "&"), decode_part)
        return when(value.contains("&"), array_join(parts, "")).otherwise(value)

    return let(text, decode_text)


def _collapse_whitespace(line: Column) -> Column:
    needs_collapse = line.contains("  ") | line.contains("\t") | line.contains("\r")
    return trim(when(needs_collapse, regexp_replace(line, r"\s+", " ")).otherwise(line))


def _entity_to_code_point(entity: Column) -> Column:
    named_entities = ",".join(
        f"{name}:{code}" for name, code in {**name2codepoint, "apos": 39}.items()
    )
    return (
        when(entity.rlike("^#[xX]"), conv(substring(entity, 3, 6), 16, 10))
        .when(entity.startswith("#"), substring(entity, 2, 7))
        .otherwise(try_element_at(str_to_map(lit(named_entities)), entity))
        .cast("int")
    )


def _code_point_to_char(code: Column) -> Column:
    is_valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    return when(is_valid, decode(unhex(lpad(F.hex(code), 8, "0")), "UTF-32"))
