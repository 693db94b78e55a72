"""The main text of web pages, by rules over their blocks in two passes.

A page is cut into blocks of text at its block-level tags. The first pass decides each block:
parts that are marked as navigation, adverts, comments and the like are out, as are blocks made
of links; blocks with many stop words are in. Short blocks tell too little and stay open. The
second pass gives every open block the label of the nearest decided one. Where stop words can't
tell, on pages in other languages or of short lines only, all that is not out is in.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Frequent function words of English, German, French, Spanish, Italian, Portuguese, Dutch, Swedish, Danish and Norwegian,
#: Polish, Czech, Turkish, Russian, Ukrainian and Greek.
STOP_WORDS = frozenset(
    "a an and are as at be by for from in is it of on or that the this to was with "
    "auf das dem den der des die ein eine ist mit nicht sich und von zu "
    "au avec dans de du en est et la le les pas pour que qui sur un une "
    "con del el los las no para por se su y "
    "che di il per non sono una della dei delle nel più come si gli "
    "com da do dos das em não o os uma ao mais foi "
    "het een van niet dat zijn met voor aan ook er maar "
    "och att det som av är på för med inte jag har "
    "og af til ikke de er på som å "
    "w i z na nie się że jest to do jak od po przez oraz ale był "
    "a v ve se že je na s z o pro jako ale by "
    "ve bir bu için ile da de olarak çok gibi daha "
    "и в во не на что с со как по из к но он она они это за от а его для у же был было о "
    "і й та у що не на з до як це за від але є "
    "και το η ο της του να με για από στην στο δεν που είναι τα τη την".split()
)

MOST_LINKS = 0.4  # share of characters in links
SHORT = 60  # characters
STOP_SHARE = 0.15  # share of stop words in a block of running text

#: Elements whose content is no text to read, or never part of the article.
_SILENT = "script|style|noscript|template|svg|textarea|select|iframe|object|title"
_APART = frozenset("nav footer aside form button dialog menu header".split())
_MAIN = frozenset(["article", "main"])
_BLOCKS = frozenset(
    "address article aside blockquote body br center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 head header hr html legend li main nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
_NEVER_APART = frozenset("html body h1 h2 h3 h4 h5 h6 a b i em strong span".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Names in class, id or role that mark a part as apart from the article, also beside words for its place or shape.
_MARKS = (
    r"ads?|advert\w*|sponsor(?:s|ed)?|banner|promo\w*|menu|nav|navbar|navigation|sidebar|breadcrumbs?|cookies?|consent|notice|popup|modal|"
    r"newsletter|subscribe|comments?|replies|share|social|related|footer|header|masthead|pagination|search|complementary|contentinfo"
)
_PLACES = "site|page|main|global|top|bottom|left|right|primary|secondary|box|bar|block|section|area|list|links|form|widget|wrapper|container|inner|outer"
_MARKED = re.compile(rf"(?:(?:{_PLACES})[-_])*(?:{_MARKS})(?:[-_](?:{_PLACES}|{_MARKS}))*", re.IGNORECASE)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)|'([^']*)|([^\s"']+))""", re.IGNORECASE)

#: A tag, quote or comment without an end runs to the end of the page.
_ATTRIBUTES = r"""(?:[^>"']|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*+"""
_PARTS = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({_SILENT})\b{_ATTRIBUTES}(?:>|\Z).*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"""
    rf"""|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)|([^<]+|<)""",
    re.IGNORECASE | re.DOTALL,
)

_OUT, _OPEN, _IN = 0, 1, 2


@dataclass
class _Part:
    """A part of the page that may be apart from the article, within ``around``."""

    around: _Part | None
    named: bool  # by its class, id or role, or a form: such a part may also wrap the whole page
    has_main: bool = False
    running: int = 0  # characters of running text
    apart: bool = False


@dataclass
class Block:
    text: str
    links: float  # share of the text in links
    in_main: bool
    paragraph: bool
    part: _Part | None
    apart: bool = False


def _is_marked(attributes: str, in_main: bool) -> bool:
    """Whether one of an element's names says that it is apart; in the article an id is only a place to link to."""
    return any(
        _MARKED.fullmatch(word)
        for kind, *values in _NAMES.findall(attributes)
        if not (in_main and kind.lower() == "id")
        for word in "".join(values).split()
    )


def page_blocks(page: str) -> list[Block]:
    """Blocks of a page in order.

    A paragraph ends where the next block starts, a list item where the next item does, and other elements
    at the latest with the one around them.
    """
    blocks, parts, texts, linked = [], [], [], 0
    stack: list[tuple[str, _Part | None]] = []
    count: Counter[str] = Counter()
    link = False

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(texts).split())
        if text:
            part = stack[-1][1] if stack else None
            in_main = count["article"] + count["main"] > 0
            blocks.append(Block(text, min(1.0, linked / len(text)), in_main, count["p"] > 0, part))
        texts.clear()
        linked = 0

    def close(name: str) -> None:
        while count[name]:
            top, _ = stack.pop()
            count[top] -= 1
            if top == name:
                break

    for found in _PARTS.finditer(page):
        closing, name, attributes, text = found.group(2, 3, 4, 5)
        if text is not None:
            text = html.unescape(text)
            texts.append(text)
            linked += len(text) if link else 0
            continue
        if name is None:
            continue
        name = name.lower()
        if name in _BLOCKS:
            end_block()
        if name == "a":
            link = not closing
        if closing:
            close(name)
            continue
        if name in _VOID or attributes.endswith("/"):
            continue
        if name in _BLOCKS:
            close("p")
        if name == "li" and next((top for top, _ in reversed(stack) if top in ("li", "ul", "ol")), "") == "li":
            close("li")
        part = stack[-1][1] if stack else None
        in_main = count["article"] + count["main"] > 0
        named = name == "form" or name not in _NEVER_APART and _is_marked(attributes, in_main)
        if named or name in _APART and not (name == "header" and in_main):
            part = _Part(part, named)
            parts.append(part)
        if name in _MAIN and not in_main:
            around = part
            while around and not around.has_main:
                around.has_main, around = True, around.around
        stack.append((name, part))
        count[name] += 1
    end_block()
    _set_apart(blocks, parts)
    return blocks


def _set_apart(blocks: list[Block], parts: list[_Part]) -> None:
    """Decide which parts are apart: never one that holds the article and most of the page's running text."""
    total = 0
    for block in blocks:
        if len(block.text) >= SHORT and block.links <= MOST_LINKS:
            total += len(block.text)
            if block.part:
                block.part.running += len(block.text)
    for part in reversed(parts):  # inner parts come after those around them
        if part.around:
            part.around.running += part.running
    anywhere = any(block.in_main for block in blocks)
    for part in parts:
        wraps = 2 * part.running > total and (part.has_main or part.named and not anywhere)
        part.apart = not wraps or bool(part.around and part.around.apart)
    for block in blocks:
        block.apart = bool(block.part and block.part.apart)


def main_text(page: str) -> str:
    """The article of a page as one line of text; empty if it has none.

    Pages may be broken and of any length: the time needed grows in proportion to it.
    """
    blocks = page_blocks(page)
    labels = []
    for block in blocks:
        words = block.text.lower().split()
        stops = sum(word in STOP_WORDS for word in words) / len(words)
        if block.apart or block.links > MOST_LINKS and not (block.in_main and block.paragraph):
            labels.append(_OUT)
        elif len(block.text) >= SHORT and (stops >= STOP_SHARE or block.in_main):
            labels.append(_IN)
        else:
            labels.append(_OPEN)
    has_main = any(label != _OUT and block.in_main for label, block in zip(labels, blocks))
    sizes = [len(block.text) if len(block.text) >= SHORT else 0 for block in blocks]
    if not has_main and sum(n for n, label in zip(sizes, labels) if label == _OPEN) > sum(n for n, label in zip(sizes, labels) if label == _IN):
        # Most of the running text is in a language whose stop words aren't known, so they can't refuse it.
        labels = [_IN if label == _OPEN and n else label for n, label in zip(sizes, labels)]
    if _IN not in labels:
        # Only short blocks: the article is what is neither set apart nor links, in the main part if that has any text.
        labels = [_IN if label == _OPEN and block.in_main == has_main else label for label, block in zip(labels, blocks)]

    kept = []
    before = _nearest(blocks, labels, range(len(blocks)))
    after = _nearest(blocks, labels, range(len(blocks) - 1, -1, -1))[::-1]
    for block, label, one, other in zip(blocks, labels, before, after):
        if label == _OPEN:
            # Equally near neighbours that differ: in the main part the block belongs to it.
            label = min([one, other], key=lambda found: (found[0], found[1] != (_IN if block.in_main else _OUT)))[1]
            if label == _OPEN:
                label = _IN if block.in_main else _OUT
        if label == _IN:
            kept.append(block.text)
    return " ".join(kept)


def _nearest(blocks: list, labels: list[int], order: range) -> list[tuple[float, int]]:
    """For each block in ``order``, distance and label of the last decided one around it; parts set apart don't count."""
    out, last = [], {}
    for i in order:
        if labels[i] != _OPEN and not blocks[i].apart:
            last[blocks[i].in_main] = i
        at = last.get(blocks[i].in_main)
        out.append((abs(i - at), labels[at]) if at is not None else (float("inf"), _OPEN))
    return out


@F.arrow_udf(StringType())
def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py() or "") for page in pages], pa.string())


def main_text_column(page: Column) -> Column:
    """Main text of a column of HTML pages; empty for null, empty and text-free pages."""
    return _main_texts(page)
