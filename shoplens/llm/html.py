"""Elements of a web page, their hashes, and the text that is left once boilerplate is cut out."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import xxhash

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.DOTALL
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[a-z0-9]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title noframes xmp iframe noembed".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Blocks that hold running text; one inside an article is never part of a template by itself.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th tr tbody figcaption".split())
#: Elements that never hold an article's text.
NOT_TEXT = frozenset(
    "script style head title template noscript nav footer aside menu form button select option textarea input label iframe "
    "object svg math canvas audio video dialog noframes noembed".split()
)
#: Words in an element's class, id or role that mark it as no part of the article.
NOT_TEXT_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer menu modal nav navbar navigation newsletter notice notices pagination popup promo related replies "
    "respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that say where a part of the page stands, not what an article is about.
PLACE_WORDS = frozenset("area bar block bottom box container content inner left list main page right section site top wrap wrapper".split())
#: An open element that the start of another one closes, up to the element that keeps it open.
_CLOSES = {"li": (("li",), ("ul", "ol", "menu", "dir")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)), "option": (("option",), ("select",))}
_CLOSES |= {"tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table"))}


@dataclass(slots=True)
class Element:
    """An element with its children in order; texts are decoded strings."""

    tag: str
    names: frozenset[str] = frozenset()
    children: list = field(default_factory=list)
    letters: int = 0
    key: int = 0


def _names(tag: str, attributes: str) -> frozenset[str]:
    """Words in the class and role of an element, and in an id that consists of boilerplate names alone.

    Sites often make ids from headings (``related-work``), so a single word
    in one says nothing, and the ids of headings and paragraphs never count.
    """
    found: set[str] = set()
    for m in _NAMES.finditer(attributes) if "=" in attributes else ():
        words = set(_WORD.findall((m[2] or m[3] or m[4] or "").lower()))
        if m[1].lower() != "id" or tag not in PROSE and words <= NOT_TEXT_NAMES | PLACE_WORDS:
            found |= words
    return frozenset(found)


def _close(open_: list[Element], tags: tuple[str, ...], limits: tuple[str, ...] = ()) -> None:
    """Close the innermost open element with one of these tags, unless a limit lies further in."""
    for k in range(len(open_) - 1, 0, -1):
        if open_[k].tag in tags:
            del open_[k:]
            return
        if open_[k].tag in limits:
            return


def parse(page: str) -> Element:
    """The tree of a page, forgiving missing and stray end tags.

    A block inside an open paragraph ends the paragraph.  Markup that is cut
    off at the end of the page is dropped.
    """
    root = Element("html")
    open_, at = [root], 0
    while True:
        token = _TOKEN.search(page, at)
        text = page[at : token.start() if token else len(page)]
        if text:
            open_[-1].children.append(html.unescape(text) if "&" in text else text)
        if not token:
            return root
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if token[1]:
            _close(open_, (tag,), ("article", "main") if tag in ("p", "b", "i", "span", "a", "div") else ())
            continue
        if tag in BLOCKS:
            _close(open_, ("p",), ("article", "main", "section", "div", "td", "th", "li", "blockquote", "table"))
        if tag in _CLOSES:
            _close(open_, *_CLOSES[tag])
        element = Element(tag, _names(tag, token[3]))
        open_[-1].children.append(element)
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}[\\s/>]", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
            closing = page.find(">", at)
            at = closing + 1 if end and closing >= 0 else len(page)
        elif tag not in VOID and not token[3].endswith("/") or tag in BLOCKS and tag != "hr":
            open_.append(element)


def _in_order(root: Element) -> Iterator[Element]:
    """Every element after its children; deep nesting needs no deep stack."""
    waiting = [(root, False)]
    while waiting:
        element, done = waiting.pop()
        if done:
            yield element
        else:
            waiting.append((element, True))
            waiting += [(c, False) for c in element.children if isinstance(c, Element)]


def measure(root: Element) -> None:
    """Give every element its number of visible characters and a hash of its tag, names, texts and children."""
    for element in _in_order(root):
        parts = [element.tag, *sorted(element.names)]
        for child in element.children:
            if isinstance(child, str):
                words = " ".join(child.split())
                element.letters += len(words)
                parts.append(words)
            else:
                element.letters += child.letters
                parts.append(f"\0{child.key}")
        element.key = xxhash.xxh3_64_intdigest("\1".join(parts).encode("utf-8", "surrogatepass")) - (1 << 63)


def _is_text(element: Element, in_article: bool) -> bool:
    if element.tag in ("article", "main", "body", "html"):
        return element.tag != "article" or not element.names & {"comment", "comments"}
    if element.tag == "header" and not in_article:
        return False
    return element.tag not in NOT_TEXT and not element.names & NOT_TEXT_NAMES


def _articles(root: Element) -> list[Element]:
    """The outermost articles of a page, or the whole page if it marks none."""
    for tags in (("article",), ("main",)):
        found, waiting = [], [root]
        while waiting:
            element = waiting.pop()
            if element.tag in tags and _is_text(element, True):
                found.append(element)
            elif _is_text(element, False):
                waiting += [c for c in reversed(element.children) if isinstance(c, Element)]
        if any(element.letters for element in found):
            return found
    return [root]


def content_and_candidates(page: str) -> tuple[int, set[int]]:
    """A hash of the page's text, which copies of a page share whatever surrounds it, and its ``template_candidates``."""
    root = parse(page)
    measure(root)
    text = _text_of(root, frozenset())
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63), _candidates_of(root)


def template_candidates(page: str) -> set[int]:
    """Hashes of the subtrees that may belong to the site's template.

    These are all blocks with visible text, except those with half or more of
    the page's text, and an article's own paragraphs and articles themselves:
    a site may well publish the same text on several pages.
    """
    return content_and_candidates(page)[1]


def _candidates_of(root: Element) -> set[int]:
    found: set[int] = set()
    waiting = [(root, False)]
    while waiting:
        element, inside = waiting.pop()
        article = element.tag in ("article", "main")
        if element.letters and 2 * element.letters < root.letters and not article and not (inside and element.tag in PROSE) and element.tag in BLOCKS:
            found.add(element.key)
        waiting += [(c, inside or article) for c in element.children if isinstance(c, Element)]
    return found


def main_text(page: str, template: frozenset[int] | set[int] = frozenset()) -> str:
    """The article's text, one line for each block, without subtrees of the template and other boilerplate."""
    root = parse(page)
    measure(root)
    return _text_of(root, template)


def _text_of(root: Element, template: frozenset[int] | set[int]) -> str:
    lines: list[str] = []
    parts: list[str] = []

    def end_line() -> None:
        words = " ".join("".join(parts).split())
        if words:
            lines.append(words)
        parts.clear()

    for article in _articles(root):
        waiting: list = [article]
        while waiting:
            node = waiting.pop()
            if node is None:
                end_line()
            elif isinstance(node, str):
                parts.append(node)
            elif node.tag == "br":
                parts.append(" ")
            elif node is article or (_is_text(node, article is not root) and not (node.key in template and node.tag in BLOCKS)):
                if node.tag in BLOCKS:
                    end_line()
                    waiting.append(None)
                waiting += reversed(node.children)
        end_line()
    return "\n".join(lines)
