"""Tokenize possibly malformed HTML in a single linear pass, without building a DOM tree."""

import re
from collections.abc import Iterator
from html import unescape

# Block elements start a new line of text; void elements have no content.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}(?<!/)>(.*?)(?:</\1\s*>|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


def iter_tags(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield the unescaped preceding text, lowercase tag name and raw attribute string for each markup token.

    End tag names include the slash. Comments, declarations and the end of the page have an empty name. A raw text
    element, such as a script, is a single token named ``#script``, with its content in place of the attributes.
    """
    parts = [*_MARKUP.split(html), None, None, None, None]
    for text, raw_text_tag, content, tag, raw_attrs in zip(
        *(parts[offset::5] for offset in range(5))
    ):
        if raw_text_tag:
            yield unescape(text), "#" + raw_text_tag.lower(), content
        else:
            yield unescape(text), (tag or "").lower(), raw_attrs or ""


def parse_attributes(raw_attrs: str) -> dict[str, str]:
    """Map lowercase attribute names to unescaped values. As in browsers, duplicates keep their first value."""
    return {
        name.lower(): unescape("".join(value))
        for name, *value in reversed(_ATTRIBUTE.findall(raw_attrs))
    }


def collapse_space(text: str) -> str:
    return " ".join(text.split())
