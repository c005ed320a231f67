"""Parse HTML into a flat list of text blocks, tolerating the malformed markup of crawled pages."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# Elements that start and end a block of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav "
    "ol p pre section summary table td th tr ul".split()
)
# Elements that are implicitly closed by a following sibling with the same tag.
_SIBLING_TAGS = frozenset("dd dt li td th tr".split())
# Elements without content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is never rendered as text. Raw text content is not parsed as markup either.
_RAW_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
# Elements and class, id or role keywords that indicate boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related share sidebar social sponsor "
    "sponsored subscribe widget".split()
)

# Every alternative can also terminate at end of input, so malformed markup is scanned only once.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<closes>/?)(?P<tag>[a-zA-Z][^\s/>]*)
        (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_LONG_REFERENCE = re.compile(r"&#(\d{8,})")


class Context(NamedTuple):
    """Flags that a text fragment inherits from its enclosing elements.

    ``in_furniture`` marks boilerplate, and ``unseen`` marks hidden content.
    """

    in_article: bool = False
    in_furniture: bool = False
    in_heading: bool = False
    in_link: bool = False
    unseen: bool = False


class Block(NamedTuple):
    """Text between block-level tags, with its link density and its longest fragment's context."""

    text: str
    link_density: float
    context: Context


def extract_text_blocks(page: str) -> list[Block]:
    """Return visible text blocks in page order, with entities decoded and whitespace collapsed."""
    blocks, fragments = [], []
    for fragment in _iter_text_fragments(page):
        if fragment:
            fragments.append(fragment)
            continue
        spans = [
            (len(text.strip()), context) for text, context in fragments if text.strip()
        ]
        if spans:
            link_chars = sum(length for length, context in spans if context.in_link)
            text = " ".join("".join(text for text, _ in fragments).split())
            blocks.append(
                Block(
                    text, link_chars / sum(length for length, _ in spans), max(spans)[1]
                )
            )
        fragments = []
    return blocks


def _iter_text_fragments(page: str) -> Iterator[tuple[str, Context] | None]:
    """Yield each visible text fragment with its context, and ``None`` at each block boundary."""
    stack = [("", Context())]
    open_tags = Counter()
    position = 0

    def close_tag(target_tag: str) -> None:
        closed_tag = None
        while open_tags[target_tag] and closed_tag != target_tag:
            closed_tag = stack.pop()[0]
            open_tags[closed_tag] -= 1

    while True:
        markup = _MARKUP.search(page, position)
        text = page[position : markup.start() if markup else None]
        context = stack[-1][1]
        if text and not context.unseen:
            yield _unescape_html(text), context
        if not markup:
            break
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag in _BLOCK_TAGS:
            yield None
        elif tag == "br":
            yield " ", context

        if tag in _BLOCK_TAGS:
            close_tag("p")
        if (
            markup["closes"]
            or tag == "a"
            or tag in _SIBLING_TAGS
            and tag == stack[-1][0]
        ):
            close_tag(tag)
        if not tag or markup["closes"] or tag in _VOID_TAGS or _is_self_closing(markup):
            continue
        if tag in _RAW_TAGS:
            end_tag = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(
                page, position
            )
            position = end_tag.start() if end_tag else len(page)
        else:
            stack.append(
                (tag, _derive_child_context(stack[-1][1], tag, markup["attributes"]))
            )
            open_tags[tag] += 1
    yield None


def _is_self_closing(markup: re.Match) -> bool:
    return markup["attributes"][-2:] in ("/", " /", '"/', "'/")


def _derive_child_context(parent: Context, tag: str, attribute_text: str) -> Context:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attribute_text)
    }
    identifiers = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    keywords = {
        word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", identifiers)
    }
    is_article = tag in ("article", "main") or attributes.get("role") == "main"
    # Ignore keywords on outer containers, whose classes describe page layout (e.g. "has-sidebar").
    use_keywords = not (
        is_article or tag in ("body", "html") or keywords & {"has", "no", "with"}
    )
    is_page_header = not parent.in_article and (
        tag == "header" or use_keywords and "header" in keywords
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or use_keywords
        and bool(keywords & _BOILERPLATE_KEYWORDS)
    )
    style = attributes.get("style", "").replace(" ", "").lower()
    is_hidden = tag in _HIDDEN_TAGS or "hidden" in attributes or "display:none" in style
    return Context(
        in_article=parent.in_article or is_article,
        in_furniture=tag != "main"
        and parent.in_furniture
        or is_boilerplate
        or is_page_header,
        in_heading=parent.in_heading or tag in ("h1", "h2", "h3", "h4", "h5", "h6"),
        in_link=parent.in_link or tag == "a" and "href" in attributes,
        unseen=parent.unseen or is_hidden,
    )


def _unescape_html(text: str) -> str:
    """Decode HTML entities, truncating overlong numeric references first.

    ``html.unescape`` fails on references with thousands of digits.
    """
    return html.unescape(
        _LONG_REFERENCE.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )
