"""Main text of web pages: a linear-chain conditional random field over text blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.llm.shared import each_text, map_batches, text_or_empty

# Tags within a line of text. Every other tag starts and ends a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A new one of these ends an open one that was not closed.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

# Example pages that the field is trained on, made up for it. A block's text is written as
# "+" (main text) or "-" (anything else) and its number of words; "." ends a sentence.
EXAMPLES = """
<body><nav><ul><li><a>-1</a><li><a>-1</a><li><a>-2</a></ul></nav><div class=ad>-9.</div><article><h1>+8.</h1><p><b>+9.<br><p>+40.</p><p>+3.</p><p>+25.</p></article><footer>-12.</footer></body>
<body><header><h1>-2</h1><p>-6.</p></header><nav><a>-1</a></nav><main><h2>+6</h2><p>+60.</p><ul><li>+5<li>+9.</ul><p>+30.</p></main><aside><h3>-2</h3><p>-20.</p></aside><footer><p>-9.</p></footer></body>
<body><div id=cookie-notice>-18.<button>-1</button></div><div class=menu><a>-1</a></div><div class=content><h1>+5</h1><p>+35.</p><p>+50.</p><blockquote>+12.</blockquote></div><div class=comments><h3>-1</h3><p>-15.</p><p>-30.</p></div><div class=footer>-8</div></body>
<body><div id=header><div>-3</div></div><div id=sidebar><p>-25.</p><ul><li><a>-3</a></ul></div><div id=main><h1>+7</h1><div>+45.</div><div>+22.</div></div><div id=footer>-7.</div></body>
<body><nav><li><a>-1</a><li><a>-1</a></nav><article><h1>+4</h1><p>+2.</p><p>+5.</p><div class=advert>-14.</div><p>+33.</p><table><tr><td>+2<td>+3</table></article><section class=comments><p>-12.</p><p>-40.</p></section><footer>-15.</footer></body>
<body><form><label>-2</label><p>-8.</p></form><article><header><h1>+6</h1></header><section><h2>+3</h2><p>+28.</p></section><section><h2>+2</h2><p>+41.</p><pre>+10</pre></section><footer>-6</footer></article><aside>-30.</aside></body>
<body><div class=banner>-7.</div><div class=navigation><ul><li><a>-2</a></ul></div><div class=post><h2>+5</h2><p>+20.</p><p>+38.</p><p>+4.</p></div><div class=related><h4>-2</h4><a>-6</a></div><div class=newsletter><p>-11.</p></div></body>
<body><h1>+6</h1><p>+30.</p><p>+12.</p><p>+44.</p><hr><p><a>-2</a></p><div class=copyright>-5.</div></body>
<body><header><nav><a>-1</a></nav></header><div class=notice>-22.</div><article><p>+18.</p><p>+6.</p><aside class=promo><p>-16.</p></aside><p>+27.</p><ol><li>+7.<li>+8.</ol></article><div id=reader-comments><article><p>-21.</p></article><article><p>-9.</p></article></div><footer><p>-4</p><p>-26.</p></footer></body>
<body><div class=ad>-30.</div><article><h1>+9.</h1><p>+7.</p></article><footer>-3.</footer></body>
"""
KNOWN_TAGS = frozenset(re.findall(r"<([a-z]\w*)", EXAMPLES))
# Words in class and id names that say what a part of a page is for.
PART_WORDS = re.compile(
    r"(?<![a-z])(ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|notice|consent|alert|comments?|repl(?:y|ies)|menu|nav\w*|breadcrumbs?"
    r"|side|sidebar|footer|header|related|share|social|newsletter|subscribe|login|search|copyright|legal|widget|popup|modal"
    r"|content|main|article|post|story|entry|body)(?![a-z])"
)
CONTENT_WORDS = frozenset("content main article post story entry body".split())
STEPS, STEP_SIZE, DECAY = 300, 0.5, 0.002


# A comment; an element that shows no text, to its end; a tag; a declaration; text. A quoted
# attribute value may hold ">". What is not closed lasts to the end of the page, so no part of
# a page is scanned again for each tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<hidden>script|style|noscript|template|title|svg|iframe)\b.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|(?P<text>[^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# A new list item, cell or paragraph doesn't end one that holds the list or part it stands in.
HOLDERS = frozenset("ul ol table dl div article section".split())


@lru_cache(maxsize=10_000)
def place_within(outer: tuple[str, ...], tag: str, names: str) -> tuple[str, ...]:
    """Features of a place inside ``tag``: its ancestor tags, and what their names say."""
    found = set(outer)
    if tag not in INLINE:
        found = {f for f in found if not f.startswith("tag ")} | {f"tag {tag}"}
        if tag in KNOWN_TAGS:
            found.add(f"in {tag}")
    found |= {"part content" if word in CONTENT_WORDS else "part other" for word in PART_WORDS.findall(names)}
    return tuple(sorted(found))


def text_blocks(html: str) -> list[tuple[str, int, tuple[str, ...]]]:
    """The text blocks of a page: ``(text, words in links, features of its place)``."""
    tags: list[str] = []
    places: list[tuple[str, ...]] = [("tag ",)]
    open_: Counter[str] = Counter()
    parts: list[str] = []
    found, linked = [], 0

    def leave(tag: str, holders: frozenset[str] = frozenset()) -> None:
        if not open_[tag]:
            return
        for at in range(len(tags) - 1, -1, -1):
            if tags[at] == tag:
                open_.subtract(tags[at:])
                del tags[at:], places[at + 1 :]
                return
            if tags[at] in holders:
                return

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                found.append((text, linked, places[-1]))
            parts.clear()
        linked = 0

    for piece in MARKUP.finditer(html):
        text = piece["text"]
        if text:
            parts.append(text)
            if open_["a"]:
                linked += len(text.split())
            continue
        tag = piece["tag"]
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            parts.append(" ")
        if tag not in INLINE:
            end_block()
        if piece["end"]:
            leave(tag)
        elif tag not in VOID:
            if tag in SELF_CLOSING:
                leave(tag, HOLDERS)
            attributes = piece["attributes"]
            names = " ".join("".join(x) for x in NAMES.findall(attributes)).lower() if attributes else ""
            tags.append(tag)
            open_[tag] += 1
            places.append(place_within(places[-1], tag, names))
    end_block()
    return found


def block_features(block: tuple[str, int, tuple[str, ...]]) -> tuple[str, ...]:
    """Features of a block: its place and the shape of its text."""
    text, linked, place = block
    words = text.count(" ") + 1
    return place + (
        f"words {min(words.bit_length(), 6)}",
        "linked" if linked * 2 > words else "unlinked",
        "sentence" if text[-1] in ".!?…:" else "no sentence",
        "copyright" if "©" in text else "any",
    )


class Field:
    """Linear-chain conditional random field with the labels 0 (other) and 1 (main text)."""

    def __init__(self, pages: list[tuple[list[tuple[str, ...]], list[int]]]):
        names = sorted({f for rows, _ in pages for row in rows for f in row})
        self.index = {name: k for k, name in enumerate(names)}
        self.weights, self.moves = np.zeros((len(names), 2)), np.zeros((2, 2))
        self.known: dict[tuple[str, ...], list[float]] = {}
        for _ in range(STEPS):
            slope, turns = -DECAY * self.weights, -DECAY * self.moves
            for rows, labels in pages:
                scores = self.scores(rows)
                single, double = self.marginals(scores)
                for row, p, label in zip(rows, single, labels, strict=True):
                    at = [self.index[f] for f in row]
                    slope[at] -= p / len(pages)
                    slope[at, label] += 1 / len(pages)
                turns = turns - double / len(pages)
                for a, b in zip(labels, labels[1:]):
                    turns[a, b] += 1 / len(pages)
            self.weights, self.moves = self.weights + STEP_SIZE * slope / 4, self.moves + STEP_SIZE * turns / 4

    def scores(self, rows: list[tuple[str, ...]]) -> np.ndarray:
        return np.array([self.weights[[self.index[f] for f in row if f in self.index]].sum(axis=0) for row in rows])

    def marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each label at each block, and expected count of each label pair."""
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for k in range(1, len(scores)):
            ahead[k] += np.logaddexp.reduce(ahead[k - 1][:, None] + self.moves, axis=0)
            back = len(scores) - 1 - k
            behind[back] = np.logaddexp.reduce(self.moves + scores[back + 1] + behind[back + 1], axis=1)
        total = np.logaddexp.reduce(ahead[-1])
        double = np.zeros((2, 2))
        for k in range(1, len(scores)):
            double += np.exp(ahead[k - 1][:, None] + self.moves + scores[k] + behind[k] - total)
        return np.exp(ahead + behind - total), double

    def labels(self, rows: list[tuple[str, ...]]) -> list[int]:
        """The most likely labels together, by Viterbi's algorithm."""
        new = [row for row in set(rows) if row not in self.known]
        if new:
            if len(self.known) > 100_000:
                self.known, new = {}, list(set(rows))
            self.known.update(zip(new, self.scores(new).tolist(), strict=True))
        scores, moves = [self.known[row] for row in rows], self.moves.tolist()
        best, came = scores[0], []
        for score in scores[1:]:
            step = [int(best[1] + moves[1][b] > best[0] + moves[0][b]) for b in (0, 1)]
            best = [best[a] + moves[a][b] + score[b] for b, a in enumerate(step)]
            came.append(step)
        path = [int(best[1] > best[0])]
        for step in reversed(came):
            path.append(step[path[-1]])
        return path[::-1]


def example_pages(text: str = EXAMPLES) -> list[tuple[list[tuple[str, ...]], list[int]]]:
    """Features and labels of the blocks of each example page."""

    def filled(match: re.Match) -> str:
        return match[1] + " ".join(["word"] * int(match[2])) + match[3]

    pages = []
    for html in text.strip().split("\n"):
        blocks = text_blocks(re.sub(r"([+-])(\d+)(\.?)", filled, html))
        pages.append(([block_features((b[0][1:], *b[1:])) for b in blocks], [int(b[0][0] == "+") for b in blocks]))
    return pages


def main_text(html: str, field: Field) -> str:
    """The blocks that the field takes for main text, in page order, joined by single spaces."""
    blocks = text_blocks(html)
    if not blocks:
        return ""
    labels = field.labels([block_features(block) for block in blocks])
    return " ".join(block[0] for block, label in zip(blocks, labels, strict=True) if label)


def page_texts(pages: DataFrame, field: Field | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page: its article without menus, headers,
    footers, side bars, notices, adverts, forms and comments.

    The whole page is parsed into blocks of text; a conditional random field labels them
    together from their ancestors and the shape of their text. Character references are
    decoded and white space in a block becomes one space. A null or empty page has an empty
    text. ``field`` defaults to one trained on the example pages.
    """
    field = field or Field(example_pages())

    def extracted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = [main_text(html, field) for html in each_text(part["html"])]
            sizes = pa.array([len(x) for x in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), text_or_empty("html").alias("html"))
    return map_batches(rows, extracted, "page_id long, url string, text string, n_chars long")
