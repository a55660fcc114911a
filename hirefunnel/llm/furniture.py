"""Heuristics for detecting web page boilerplate, such as menus, ads, notices and reader comments."""

import re

# Tags and class/id/role words that indicate boilerplate, plus the prefixes and suffixes those words may have.
_BOILERPLATE_TAGS = frozenset(
    "aside button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_ROOTS = (
    "ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer "
    "gdpr masthead menu modal nav navigation newsletter notice pager pagination popup promo related replies reply "
    "search share sharing side sidebar social sponsor sponsored subscribe toolbar topbar widget"
).split()
_PREFIXES = ("", "main", "site", "sub", "top", "user")
_SUFFIXES = ("", "area", "bar", "box", "form", "links", "list", "slot")
_BOILERPLATE_WORDS = frozenset(
    prefix + root + suffix
    for prefix in _PREFIXES
    for root in _BOILERPLATE_ROOTS
    for suffix in _SUFFIXES
)
_CONTENT_WORDS = frozenset("article entry post story".split())

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Letters after digits indicate an auto-generated name, where any word match would be accidental.
_GENERATED_NAME = re.compile(r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9]++[A-Za-z][A-Za-z0-9]*+")
# Modifier classes describe an element's features or topic rather than its role.
_MODIFIER_CLASS = re.compile(
    r"(?<!\S)(?:tag|category|topic)-\S*+|(?<![A-Za-z0-9])(?:has|with|without|no)[-_]\S*+"
)
_LAYOUT_NAME = re.compile(r"(?<!\S)(?:content|layout)[-_]++sidebar")

# Headings of comment sections and other boilerplate, in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"[\d\W]*+(?:(?:reader |user )?comments|leave a (?:comment|reply)|kommentare|commentaires|comentarios"
    r"|(?<=\d )(?:comment|reply|replies|responses?))[\d\W]*+",
    re.IGNORECASE,
)
_BOILERPLATE_HEADING = re.compile(
    r"[\d\W]*+(?:comment|replies|responses|related(?: articles| links| posts| stories)?|advertisement|sponsored"
    r"|newsletter|subscribe|share(?: this)?|anzeige|publicité|publicidad)[\d\W]*+",
    re.IGNORECASE,
)


def is_furniture(tag: str, attrs: dict[str, str], in_content: bool) -> bool:
    """Return whether a tag with these attributes starts boilerplate. A header inside the content counts as content."""
    if tag in _BOILERPLATE_TAGS or not attrs:
        return tag in _BOILERPLATE_TAGS or (tag == "header" and not in_content)
    style = attrs.get("style", "").replace(" ", "")
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or "display:none" in style
    ):
        return True
    if tag in ("html", "body", "main"):
        return False
    names = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    words = _split_name_words(_GENERATED_NAME.sub("", _MODIFIER_CLASS.sub("", names)))
    is_page_header = (
        (tag == "header" or "header" in words)
        and not in_content
        and words.isdisjoint(_CONTENT_WORDS)
    )
    return is_page_header or not words.isdisjoint(_BOILERPLATE_WORDS)


def is_layout_wrapper(attrs: dict[str, str]) -> bool:
    """Return whether the element's class names a column layout that wraps both the content and a sidebar."""
    return bool(_LAYOUT_NAME.search(attrs.get("class", "")))


def is_heading_anchor(attrs: dict[str, str], heading: str) -> bool:
    """Return whether a section resembles boilerplate only because its id matches its heading, e.g. "Side effects"."""
    other_attrs = {key: value for key, value in attrs.items() if key != "id"}
    return _split_name_words(attrs.get("id", "")) == _split_name_words(
        heading
    ) and not is_furniture("section", other_attrs, True)


def is_comments_heading(heading: str) -> bool:
    return bool(_COMMENTS_HEADING.fullmatch(heading))


def is_boilerplate_heading(heading: str) -> bool:
    return is_comments_heading(heading) or bool(_BOILERPLATE_HEADING.fullmatch(heading))


def _split_name_words(name: str) -> set[str]:
    return set(map(str.lower, _NAME_WORD.findall(name)))
