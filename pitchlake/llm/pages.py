"""Main text of web pages, with the template that pages of one host share taken out.

Tokens are elements, told apart by their path, and the texts in them.  Tokens
that occur equally often on each of a host's pages form an equivalence class.
Classes whose tokens keep their order on every page, inside the same other
class, are valid and nest into the host's template.  What the template leaves
are slots, and a page's text is what its slots hold, menus and the like left out.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.common import saved

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>?"
    r"|<[A-Za-z][^>]*\Z",
    re.S,
)
ATTRIBUTE = re.compile(r"(?i)\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")

# Elements whose content is not text of the page.
RAW = frozenset("script style noscript template textarea title iframe svg math object canvas".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that don't end a block of text.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
# Elements and names of elements that hold no article text.
ASIDE = frozenset("nav footer aside form button select dialog menu head".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent footer header "
    "masthead menu nav navbar navigation newsletter notice popup promo promoted related search share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget contentinfo complementary".split()
)
ARTICLE = frozenset("article main".split())
HEADINGS = frozenset("header hgroup h1 h2 h3 h4 h5 h6".split())
# Names of inline elements that hold no article text.
INLINE_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement newsletter promo promoted share sharing social sponsor sponsored subscribe".split()
)
#: Marks the page itself among the tokens seen on it.
PAGE = 0


@dataclass(slots=True)
class Block:
    """A stretch of text in one block element, whose place is the number of its path."""

    place: int
    article: bool
    aside: bool
    #: Whether the element starts here; if not, its text goes on after an inner element.
    opens: bool = False
    parts: list[str] = field(default_factory=list)

    @property
    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def names_of(rest: str) -> set[str]:
    """The lower-case classes, ids and roles among an element's attributes."""
    return {name for _, *value in ATTRIBUTE.findall(rest) for name in "".join(value).lower().split()}


def named_aside(tag: str, names: set[str], article: bool, nested: bool) -> bool:
    """Whether an element is a menu, notice, advert or the like by its kind or names.

    Outside an article any word of a name tells.  Inside, where headlines and
    sections have names like ``entry-header`` or ``related-work``, only a whole
    name does.  An article ``nested`` in another one is a comment if it is called so.
    """
    if tag in ASIDE or (tag == "header" and not article):
        return True
    words = {word for name in names for word in re.split(r"[^a-z]+", name)}
    if tag in ARTICLE:
        return "comment" in (words if nested else names)
    if tag in ("html", "body"):
        return False
    if article:
        return tag not in HEADINGS and bool((ASIDE_NAMES - {"header"}) & names)
    return bool(ASIDE_NAMES & words)


def number(*parts: object) -> int:
    """A number for a token, from what tells it apart."""
    return xxhash.xxh64_intdigest("\n".join(map(str, parts)).encode("utf-8", "surrogatepass")) - 2**63


def blocks(page: str | None) -> list[Block]:
    """The blocks of a page in page order; unclosed and cut elements are allowed, however deeply they nest."""
    page = page or ""
    # Tag, place, in an article, in an aside, in an article element.
    stack: list[tuple[str, int, bool, bool, bool]] = [("", 0, False, False, False)]
    still_open: Counter[str] = Counter()
    found = [Block(0, False, False)]
    muted, muted_at, inner = "", 0, 0  # an inline advert or the like, the stack's height there, and equal tags in it
    at = 0
    while at < len(page):
        match = MARKUP.search(page, at)
        if not muted:
            found[-1].parts.append(page[at : match.start() if match else len(page)])
        if not match:
            break
        at = match.end()
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                found[-1].parts.append(" ")
            elif muted:
                inner += (-1 if match["close"] else 1) if tag == muted else 0
                muted = muted if inner else ""
            elif not match["close"] and tag != "wbr" and INLINE_ASIDE_NAMES & names_of(match["rest"]):
                muted, muted_at, inner = tag, len(stack), 1
            continue
        opens = False
        if match["close"]:
            if still_open[tag]:
                while (closed := stack.pop()[0]) != tag:
                    still_open[closed] -= 1
                still_open[tag] -= 1
        elif tag in RAW:
            end = re.compile(rf"(?i)</{re.escape(tag)}\s*>").search(page, at)
            at = end.end() if end else len(page)
            continue
        elif tag not in VOID:
            if tag in ("p", "li", "tr", "td", "dt", "dd", "option") and stack[-1][0] == tag:
                still_open[stack.pop()[0]] -= 1
            _, place, article, aside, nested = stack[-1]
            names = names_of(match["rest"])
            aside = aside or named_aside(tag, names, article or tag in ARTICLE, nested)
            place = number(place, tag, *sorted(names))
            stack.append((tag, place, article or tag in ARTICLE, aside, nested or tag == "article"))
            still_open[tag] += 1
            opens = True
        if muted and len(stack) < muted_at:
            muted = ""
        if not muted:
            found.append(Block(*stack[-1][1:4], opens))
    return found


def host_of(url: str | None) -> str:
    """The host of an address, without its port; empty for null or odd ones."""
    found = re.match(r"(?i)[a-z][a-z0-9+.-]*://([^/?#:]*)", url or "")
    return found[1].lower() if found else ""


def page_tokens(page: str | None) -> tuple[list[int], list[str | None], bool]:
    """A page's tokens in order, the texts of those that may be main text, and whether they are an article's.

    Asides never are main text, and nothing outside the article is where a page has one.
    """
    found = [(b, b.text) for b in blocks(page)]
    article = any(text and b.article and not b.aside for b, text in found)
    tokens, texts = [], []
    for block, text in found:
        if block.opens:
            tokens.append(block.place)
            texts.append(None)
        if text:
            tokens.append(number(block.place, "text", text))
            texts.append(None if block.aside or (article and not block.article) else text)
    return tokens, texts, article


def main_text(page: str | None) -> str:
    """The main text of a page whose host is unknown: its blocks, one a line, without asides."""
    return "\n".join(text for text in page_tokens(page)[1] if text is not None)


def tokenized_pages(pages: DataFrame) -> DataFrame:
    """``(page_id, url, host, article, tokens, texts, seen)`` of every page.

    ``seen`` holds each token once with a mark, a hash of the page and of how
    often the token is on it.
    """

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for key, url, page in zip(frame["page_id"], frame["url"], frame["html"], strict=True):
                tokens, texts, article = page_tokens(page)
                own = xxhash.xxh64_intdigest((page or "").encode("utf-8", "surrogatepass"))
                marks = {n: xxhash.xxh32_intdigest(f"{own} {n}") for n in set(Counter(tokens).values()) | {1}}
                seen = [{"token": t, "mark": marks[n]} for t, n in [(PAGE, 1), *Counter(tokens).items()]]
                rows.append((key, url, host_of(url), article, tokens, texts, seen))
                if len(rows) == 500:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            yield pd.DataFrame(rows, columns=columns)

    columns = ["page_id", "url", "host", "article", "tokens", "texts", "seen"]
    rows = pages.select(*(F.col(c).cast(kind).alias(c) for c, kind in (("page_id", "long"), ("url", "string"), ("html", "string"))))
    return rows.mapInPandas(
        split,
        "page_id long, url string, host string, article boolean, tokens array<long>, texts array<string>, "
        "seen array<struct<token: long, mark: long>>",
    )


def equivalence_classes(tokenized: DataFrame, share: float, min_pages: int) -> DataFrame:
    """``(host, tokens, classes, sizes)``: tokens on enough of a host's pages, each with its class and the class's size.

    A token's occurrences over the pages are summed up in one number, the
    total of its marks, so that a host's pages never have to meet in one task.
    """
    seen = (
        tokenized.select("host", F.explode("seen").alias("seen"))
        .groupBy("host", "seen.token")
        .agg(F.count("*").alias("pages"), F.sum("seen.mark").alias("class"))
    )
    hosts = seen.where(F.col("token") == PAGE).select("host", F.col("pages").alias("all"))
    frequent = seen.where((F.col("token") != PAGE) & (F.col("pages") >= min_pages)).join(hosts, "host")
    return (
        frequent.where(F.col("pages") > share * F.col("all"))
        .groupBy("host", "class")
        .agg(F.collect_list("token").alias("members"))
        .select("host", "class", F.size("members").alias("size"), F.explode("members").alias("token"))
        .groupBy("host")
        .agg(F.collect_list(F.struct("token", "class", "size")).alias("rows"))
        .select("host", *(F.col(f"rows.{c}").alias(name) for c, name in (("token", "members"), ("class", "classes"), ("size", "sizes"))))
    )


def nesting(tokens: list[int], classes: dict[int, tuple[int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """``(position, class, rank, parent)`` of each token that has a class and size in ``classes``.

    ``rank`` is the token's place within one round of its class, and ``parent``
    the class in whose slot this round began, 0 for none.  A round that another
    class cuts across is given up, so that its later tokens get other ranks.
    """
    begun: list[list[int]] = []  # class, tokens so far, parent
    inside: Counter[int] = Counter()
    for position, token in enumerate(tokens):
        if token not in classes:
            continue
        own, size = classes[token]
        if inside[own]:
            while begun[-1][0] != own:
                inside[begun.pop()[0]] -= 1
        else:
            begun.append([own, 0, begun[-1][0] if begun else 0])
            inside[own] += 1
        yield position, own, begun[-1][1], begun[-1][2]
        begun[-1][1] += 1
        if begun[-1][1] == size:
            begun.pop()
            inside[own] -= 1


def host_templates(tokenized: DataFrame, share: float = 0.5, min_pages: int = 3) -> DataFrame:
    """``(host, token, class, rank, parent)``: the texts of each host's template and where they are in it.

    A class counts when it is on more than ``share`` of the host's pages and on
    ``min_pages``.  Its tokens are valid when they have one rank and one parent
    on all pages.  Pages whose article consists mostly of frequent texts are
    copies of each other rather than a filled template, so a text inside
    articles also needs ``min_pages`` pages where other text prevails.
    """

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for page in frame.itertuples(index=False):
                classes = dict(zip(page.members, zip(page.classes, page.sizes, strict=True), strict=True))
                common = sum(n for t, n in zip(page.tokens, page.lengths, strict=True) if t in classes)
                filled = not page.article or 2 * common < sum(page.lengths)
                once = {}
                for position, own, rank, parent in nesting(page.tokens, classes):
                    if page.lengths[position]:
                        low, high = once.get((page.tokens[position], own), ((rank, parent),) * 2)
                        once[page.tokens[position], own] = min(low, (rank, parent)), max(high, (rank, parent))
                rows += [(page.host, t, own, *low, *high, int(filled)) for (t, own), (low, high) in once.items()]
            yield pd.DataFrame(rows, columns=["host", "token", "class", "rank", "parent", "last_rank", "last_parent", "filled"])

    lengths = F.transform("texts", lambda t: F.coalesce(F.length(t), F.lit(0))).alias("lengths")
    # Stored, their size is known, so that pages are dealt by host only where the classes are too large to send around.
    classes = saved(equivalence_classes(tokenized, share, min_pages), "classes")
    placed = tokenized.select("host", "article", "tokens", lengths).join(classes, "host")
    return (
        placed.mapInPandas(
            place,
            "host string, token long, class long, rank int, parent long, last_rank int, last_parent long, filled int",
        )
        .groupBy("host", "token", "class")
        .agg(
            F.min(F.struct("rank", "parent")).alias("first"),
            F.max(F.struct(F.col("last_rank").alias("rank"), F.col("last_parent").alias("parent"))).alias("last"),
            F.sum("filled").alias("filled"),
        )
        .where((F.col("first") == F.col("last")) & (F.col("filled") >= min_pages))
        .select("host", "token", "class", "first.rank", "first.parent")
    )


def extract_main_text(pages: DataFrame, share: float = 0.5, min_pages: int = 3) -> DataFrame:
    """``(page_id, url, text)`` of every page; null and empty pages have an empty text.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line ends.  Repeated rows are extracted
    each; copies of a page are pages of their host like any other.  A host with
    fewer than ``min_pages`` pages shows no template, so only elements' kinds
    and names tell its asides.
    """
    tokenized = saved(tokenized_pages(pages), "page-tokens")
    templates = saved(host_templates(tokenized, share, min_pages), "templates")
    fixed = templates.groupBy("host").agg(F.collect_set("token").alias("fixed"))
    slots = F.filter(
        F.arrays_zip("tokens", "texts"),
        lambda slot: slot["texts"].isNotNull() & ~F.coalesce(F.array_contains("fixed", slot["tokens"]), F.lit(False)),
    )
    return (
        tokenized.select("page_id", "url", "host", "tokens", "texts")
        .join(fixed, "host", "left")
        .select("page_id", "url", F.array_join(F.transform(slots, lambda slot: slot["texts"]), "\n").alias("text"))
    )
