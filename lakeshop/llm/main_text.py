"""The main text of web pages.

A page becomes a flat row of text blocks.  Each is described by its number of
words and its share of linked words, by those of its neighbours, and by whether
it stands inside an article or a part set aside.  A decision tree, trained on
the blocks of a few labelled pages, tells main text from the rest.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Elements that run on within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose content is never text of the page.
HIDDEN = "script style title noscript template textarea select button svg math iframe object canvas audio video"
#: Elements, and words in class, id or role, that set a part of the page aside.
ASIDE = frozenset("nav header footer aside form menu dialog fieldset".split())
ASIDE_NAMES = frozenset(
    "nav navbar navigation menu header masthead footer sidebar aside ad ads advert advertisement advertising sponsored promo banner cookie cookies consent notice alert popup modal "
    "newsletter subscribe signup login form search share sharing social related recommended breadcrumb breadcrumbs pagination pager comment comments reply replies disqus widget toolbar".split()
)
ARTICLE = frozenset(["article", "main"])
ARTICLE_NAMES = frozenset("article main content post entry story".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN.replace(' ', '|')})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>|</?[a-zA-Z][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


@dataclass
class Block:
    """A run of text between block elements."""

    text: str
    words: int
    linked: int
    aside: bool
    article: bool


def _part(tag: str, attributes: str) -> str | None:
    """'aside' or 'article' if an element starts such a part."""
    names = {w for value in _NAMES.findall(attributes) for w in re.split(r"[^a-z]+", value.lower())} if attributes else frozenset()
    if tag in ASIDE or names & ASIDE_NAMES and tag not in ("html", "body", *ARTICLE):
        return "aside"
    return "article" if tag in ARTICLE or names & ARTICLE_NAMES else None


def wrappers(found: list[Block], paths: list[list[tuple[int, str]]]) -> set[int]:
    """Elements that look set aside but contain the page's article.

    `paths` has the parts around each block, outermost first.  The article is
    the part with the most words of its own, not counting what is set aside
    within it; if more words stand outside all parts set aside, there is no
    wrapper.
    """
    own: Counter[int] = Counter()
    around: dict[int, set[int]] = {-1: set()}
    for block, path in zip(found, paths):
        asides = [i for i, (_, part) in enumerate(path) if part == "aside"]
        inner = asides[-1] + 1 if asides else 0
        if not asides:
            own[-1] += block.words
        for i in range(inner, len(path)):
            own[path[i][0]] += block.words
            around[path[i][0]] = {number for number, part in path[:i] if part == "aside"}
    return around[max(own, key=lambda number: (own[number], -number))] if own else set()


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, character references decoded and white space evened out."""
    out: list[Block] = []
    open_: list[tuple[str, str | None, int]] = []
    paths: list[list[tuple[int, str]]] = []
    text: list[str] = []
    links: list[str] = []
    in_link = False

    def close() -> None:
        words = html.unescape("".join(text)).split()
        if words:
            paths.append([(number, part) for _, part, number in open_ if part])
            linked = len(html.unescape(" ".join(links)).split())
            out.append(Block(" ".join(words), len(words), linked, False, False))
        text.clear()
        links.clear()

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            text.append(page[at : token.start()])
            if in_link:
                links.append(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = not token[2]
        elif tag in ("br", "img"):
            text.append(" ")
        elif tag not in INLINE:
            close()
            in_link = False
            if token[2]:
                depth = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == tag), None)
                if depth is not None:
                    del open_[depth:]
                continue
            if open_ and open_[-1][0] == "p":  # a paragraph ends where the next block starts
                open_.pop()
            if tag == "li":  # an item ends where the next one of its list starts
                depth = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] in ("li", "ul", "ol", "menu")), None)
                if depth is not None and open_[depth][0] == "li":
                    del open_[depth:]
            if tag not in VOID:
                part = _part(tag, token[4])
                open_.append((tag, None if tag in ("p", "li") and part == "article" else part, token.start()))
    text.append(page[at:])
    close()
    ignored = wrappers(out, paths)
    for block, path in zip(out, paths):
        block.aside = any(part == "aside" and number not in ignored for number, part in path)
        block.article = any(part == "article" for _, part in path)
    return out


def features(found: list[Block]) -> np.ndarray:
    """One row per block: words and link density of the block before, of itself and of the next; aside; article."""
    own = np.array([(b.words, b.linked / b.words) for b in found], "f8").reshape(-1, 2)
    around = np.concatenate([np.zeros((1, 2)), own, np.zeros((1, 2))])
    where = np.array([(b.aside, b.article) for b in found], "f8").reshape(-1, 2)
    return np.concatenate([around[:-2], own, around[2:], where], axis=1)


def grown_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 5):
    """A decision tree by smallest Gini impurity: a label, or (feature, limit, tree up to it, tree above)."""
    majority = bool(labels.mean() >= 0.5)
    if depth == 0 or labels.all() or not labels.any():
        return majority
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[:-1] + values[1:]) / 2:
            left = rows[:, feature] <= limit
            impurity = sum(part.sum() * labels[part].mean() * (1 - labels[part].mean()) for part in (left, ~left))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, feature, limit, left)
    if best is None:
        return majority
    _, feature, limit, left = best
    return feature, limit, grown_tree(rows[left], labels[left], depth - 1), grown_tree(rows[~left], labels[~left], depth - 1)


def decided(tree, row: np.ndarray) -> bool:
    while not isinstance(tree, bool):
        feature, limit, low, high = tree
        tree = low if row[feature] <= limit else high
    return tree


#: Labelled pages, made up for training: blocks of main text start with +, all others with -.
LABELLED_PAGES = (
    """<body><header><h2>-Harbour Post</h2><p>-News from the coast since 1951</p></header><nav><ul><li><a href=/>-Home</a><li><a href=/t>-Tides</a><li><a href=/w>-Weather</a></ul></nav>
    <div class=ad>-Fresh paint for your boat, this week only at half the usual price.</div>
    <article><h1>+Ferry returns after storm</h1><p>+The ferry ran again on Monday morning after four days in harbour, and the first crossing was full.</p><p>+Nobody complained.</p>
    <p>+Repairs to the pier will go on until the end of the month, the port said in a short statement.</p><ul><li>+Bring a coat</li><li>+Come early</li></ul><p>+See <a href=/x>the timetable</a>.</p></article>
    <section class=comments><p>-I was on that crossing and it was rough, but the crew did very well indeed.</p><p>-Same here.</p></section>
    <aside><h3>-More stories</h3><p><a href=/1>-Lighthouse opens to visitors</a></p></aside><footer>-Copyright Harbour Post. All rights reserved.</footer></body>""",
    """<body><div id=menu><a href=/>-Start</a> <a href=/r>Recipes</a></div><div class=cookie-notice>-We use cookies to make this site better. By going on you agree to that.</div>
    <main><h1>+Bread with rye</h1><p>+Mix the flour with warm water and leave it under a cloth for one night.</p><p>+Bake.</p><form><p>-Your e-mail address</p></form>
    <div class=related><p><a href=/b>-Oat biscuits</a></p><p>-Try these next time you have an hour to spare.</p></div><p>+Let it cool before you cut it, or the crumb will stick to the knife.</p></main>
    <div class=footer><p>-Written with flour on our hands in a small kitchen.</p></div></body>""",
    """<body><p><a href=/a>-Home</a> | <a href=/b>-Archive</a> | <a href=/c>About</a></p><h1>+The slow train north</h1>
    <p>+We left the city before sunrise, when the platforms were still wet and the coffee stand had not yet opened its shutters.</p>
    <p>+By noon there was only forest, and now and then a lake with a single red house on the far shore.</p>
    <p>+At the last station an old man sold maps, and he would not take money for the one that I needed most.</p>
    <p><a href=/d>-Next story</a></p><p><a href=/e>-Back to the top of this page</a></p><p>-Contact</p></body>""",
    """<body><ul><li><a href=/1>-Products</a></li><li><a href=/2>-Support</a></li><li><a href=/3>-Jobs</a></li></ul>
    <div><p>+The pump moves forty litres of water a minute and runs on a battery that lasts for a whole working day in the field.</p>
    <p>+To clean the filter, open the side cover, lift out the mesh and rinse it under running water for a minute.</p></div>
    <p><a href=/4>-Terms</a></p><p><a href=/5>-Privacy</a></p><p>-Imprint</p></body>""",
    """<body><article><h1>+Frost</h1><p>+Cover the young plants.</p><p>+Water them in the morning, never at night.</p><p>+Good luck.</p></article></body>""",
    """<body><article><p>+Closed on Sunday.</p></article></body>""",
    """<body><div class="promo banner"><p>-Members read every story without waiting, get two free tickets a year, and can hand on five articles a month to friends who have no account.</p></div>
    <div id=story><h1>+Owls in the belfry</h1><p>+Two owls have moved in above the bells, and the sexton now rings them by hand so as not to wake the young in their nest.</p><p>+They sleep well.</p></div>
    <div id=sidebar><p>-Our weekly letter brings the best of the village to your kitchen table every Friday, with recipes, dates and the weather for the days to come.</p></div>
    <div id=comments><p>-My grandmother told me that there were owls in that tower when she was a child, and that nobody in the village minded them at all back then.</p></div></body>""",
    """<body><p>-Menu</p><article><p>+Snow.</p><p>+The pass is closed.</p></article><p>-Top</p></body>""",
    """<body><form id=all><nav><a href=/>-Start</a></nav><div class="has-sidebar"><article><h1>+New bridge</h1><p>+The bridge over the mill stream opens on Saturday, and the mayor will be the first to cross it.</p><p>+Come along.</p></article>
    <div class=sidebar><p>-Sign up for our letter.</p></div></div></form></body>""",
    """<body><article><h1>+Plums</h1><p class=ad>-Jars at half price.<p>+Pick the plums when they come off the branch with a light touch.<p>+Wash them.<ul><li class=promo>-Our own sugar<li>+Two pounds of sugar<li>+A lemon</ul></article></body>""",
    """<body><p>+The library stays open until nine on weekdays, and the reading room has new lamps on every table.</p></body>""",
)


@lru_cache(maxsize=1)
def trained_tree():
    """The decision tree for the labelled pages."""
    found = [blocks(page) for page in LABELLED_PAGES]
    labels = np.array([b.text.startswith("+") for page in found for b in page])
    return grown_tree(np.concatenate([features(page) for page in found]), labels)


def main_text(page: str | None) -> str:
    """The main text of one page, its blocks joined by a space; empty if there is none."""
    found = blocks(page or "")
    tree = trained_tree()
    return " ".join(b.text for b, row in zip(found, features(found)) if decided(tree, row))


def extracted_text(pages: DataFrame) -> DataFrame:
    """Main text of every page from its whole HTML: `page_id`, `url`, `text`, `n_chars` (its code points).

    One row per input row.  A null page, or one without main text, has an
    empty text.  Unclosed and cut-off markup is read as far as it goes.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    schema = T.StructType([pages.schema["page_id"], pages.schema["url"], T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
    return pages.select("page_id", "url", "html").mapInArrow(extract, schema)
