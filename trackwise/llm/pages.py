"""The main text of web pages, found as the best-scoring stretch of words and tags.

A page is read as one sequence. Each word scores one point, each tag costs as
much as it speaks against main text, and one scan finds the stretch with the
highest sum: the article. What the tags cost is learned from pages that mark
their article themselves (one ``<article>`` or ``<main>`` element). A tag
costs the more, the more often it stands outside of articles. Where the best
stretch still differs from the marked one, the tags in between become dearer or
cheaper until both agree, even if each block of the article had only one word.

Elements that say they are something else (menus, footers, forms, adverts,
comments, by their name, class, id or role) score nothing and are left out,
also inside the article. An element without an end ends with its parent, or
before the next block if nothing encloses it.

Each block of the page (paragraph, heading, list item, cell) is one line, with
every run of white space as one blank. Null and empty pages and pages without
words give an empty text. Repeated rows are treated like any other rows.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackwise.llm.common import free_name, map_batches, read_table

#: Comments, declarations and tags; a quoted attribute value may hold ">".
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|[^>])*+)>", re.S)
_NAMED = re.compile(r"(?:class|id|role)\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s\"'>]++))", re.I)

#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template iframe svg".split())
#: Elements that never have content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that begin a new line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol "
    "optgroup option p pre section select summary table tbody td tfoot th thead tr ul".split())
#: Elements that are not part of an article.
OTHER = frozenset("aside button dialog fieldset footer form head menu nav select".split())
#: Words in a class, id or role that name something beside the article.
OTHER_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer gdpr masthead menu modal nav "
    "navbar navigation newsletter notice popup promo promoted related reply replies search share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Words that turn such a name around, as in "has-sidebar".
AROUND = frozenset("has no with without".split())
#: Costs of tags not learned: of those that mark an article, begin a new line or stand within one.
MARK_COST, BLOCK_COST, INLINE_COST, LEAST_COST = 1000.0, 0.3, 0.02, 0.01


class Part(NamedTuple):
    """A tag and the text behind it; ``other`` is true for text outside any article."""
    tag: str
    closes: bool
    text: str
    other: bool


def _is_other(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element says that it is not article text; a header may belong to an article."""
    if name in OTHER or name in RAW or (name == "header" and not in_article):
        return True
    if name in ("html", "body", "main"):
        return False
    for found in _NAMED.finditer(attributes):
        for label in re.sub(r"([a-z])([A-Z])", r"\1-\2", found[found.lastindex]).lower().split():
            words = re.split(r"[^a-z]+", label)
            if AROUND.isdisjoint(words) and not OTHER_NAMES.isdisjoint(words):
                return True
    return False


def page_parts(html: str) -> list[Part]:
    """The page as tags, each with the text up to the next one."""
    tags, closes, texts, spans = [""], [False], [], []
    # Open elements: name, whether it is something else, and the part it begins with.
    stack: list[tuple[str, bool, int]] = []
    number: dict[str, int] = defaultdict(int)
    at = 0

    def close(name: str) -> None:
        while number[name]:
            top, other, first = stack.pop()
            number[top] -= 1
            if other:
                spans.append((first, len(tags)))
            if top == name:
                return

    last = html.rfind(">") + 1
    while found := _MARKUP.search(html, at, last):
        texts.append(html[at:found.start()])
        at = found.end()
        name = (found[2] or "").lower()
        if not name:
            if found[0].startswith("<!--") and not found[0].endswith("-->"):
                at = len(html)
            tags.append("")
            closes.append(False)
            continue
        if found[1]:
            close(name)
        else:
            if name in BLOCKS and number["p"]:
                close("p")
            other = _is_other(name, found[3], number["article"] + number["main"] > 0)
            if name in RAW:
                end = re.compile(rf"</{name}", re.I).search(html, at)
                at = end.start() if end else len(html)
            if name not in VOID:
                stack.append((name, other, len(tags)))
                number[name] += 1
        tags.append(name)
        closes.append(bool(found[1]))
    texts.append(html[at:].partition("<!--")[0])
    end = len(tags)
    for i in range(len(tags) - 1, -1, -1):
        if stack and stack[-1][2] == i and stack.pop()[1]:
            spans.append((i, end))
        if tags[i] in BLOCKS:
            end = i
    depth = [0] * (len(tags) + 1)
    for first, end in spans:
        depth[first] += 1
        depth[end] -= 1
    parts, inside = [], 0
    for i, tag in enumerate(tags):
        inside += depth[i]
        parts.append(Part(tag, closes[i], texts[i], inside > 0))
    return parts


def best_stretch(costs: list[float], words: list[int]) -> tuple[int, int]:
    """First and last part of the stretch of highest sum; (0, -1) if there are no words.

    Part i costs ``costs[i]`` for its tag and brings ``words[i]`` points. The
    tag before the first words is not part of the stretch. Of equal sums the
    first one is taken.
    """
    best, found, total, first = 0.0, (0, -1), 0.0, 0
    for i, (cost, gain) in enumerate(zip(costs, words)):
        total -= cost
        if total <= 0:
            total, first = 0.0, i
        total += gain
        if total > best:
            best, found = total, (first, i)
    return found


def _cost(tag: str) -> float:
    name = tag.lstrip("/")
    if not tag or name in OTHER or name in RAW:
        return 0.0
    return (MARK_COST if name in ("article", "main") else BLOCK_COST if name in BLOCKS
            else INLINE_COST)


def _sequence(parts: list[Part]) -> tuple[list[str], list[int]]:
    """Tags and word counts of what may belong to an article."""
    return ([("/" if p.closes else "") + p.tag if p.tag else "" for p in parts if not p.other],
            [len(p.text.split()) for p in parts if not p.other])


def marked_article(tags: list[str]) -> tuple[int, int] | None:
    """First and last part of the page's only ``article``, or else its only ``main``."""
    for name in ("article", "main"):
        if tags.count(name) == 1 and tags.count("/" + name) == 1:
            first, end = tags.index(name), tags.index("/" + name)
            return (first, end - 1) if first < end else None
    return None


def learn_costs(pages: list[str], passes: int = 20) -> dict[str, float]:
    """What each tag costs, from pages that mark their article."""
    seen, outside, examples = Counter(), Counter(), []
    for tags, words in map(_sequence, map(page_parts, pages)):
        if marked := marked_article(tags):
            first, last = marked
            seen.update(tags)
            outside.update(tags[:first + 1] + tags[last + 1:])
            examples.append((tags, [min(n, 1) if first <= i <= last else n
                                    for i, n in enumerate(words)], first, last))
    # A rare tag keeps most of the cost it has without learning.
    costs = {t: max(LEAST_COST, (outside[t] + 10 * _cost(t)) / (seen[t] + 10))
             if 0 < _cost(t) < MARK_COST else _cost(t) for t in seen}
    for _ in range(passes):
        wrong = 0
        for tags, words, first, last in examples:
            low, high = best_stretch([costs[t] for t in tags], words)
            if not any(n and (low <= i <= high) != (first <= i <= last)
                       for i, n in enumerate(words)):
                continue
            wrong += 1
            for i, tag in enumerate(tags):
                if not tag:
                    continue
                # The tag of the first part lies before the stretch.
                found, wanted = low < i <= high, first < i <= last
                if wanted and not found:
                    costs[tag] = max(LEAST_COST, costs[tag] * 0.7)
                elif found and not wanted:
                    costs[tag] += 1
        if not wrong:
            break
    return costs


def article_text(html: str | None, costs: dict[str, float]) -> str:
    """The page's main text, one line for each block."""
    parts = [p for p in page_parts(html or "") if not p.other or p.tag in BLOCKS]
    tags, words = _sequence(parts)
    own = [i for i, p in enumerate(parts) if not p.other]
    low, high = best_stretch([costs.get(t, _cost(t)) for t in tags], words)
    if high < low:
        return ""
    lines, line = [], []
    for i in range(own[low], own[high] + 1):
        tag, _, text, other = parts[i]
        if tag in BLOCKS or other:
            lines.append("".join(line))
            line = []
        elif tag == "br":
            line.append(" ")
        if not other:
            line.append(text)
    lines.append("".join(line))
    return "\n".join(filter(None, (" ".join(unescape(x).split()) for x in lines)))


def page_costs(pages: DataFrame, sample: int = 400, longest: int = 200_000) -> dict[str, float]:
    """Tag costs learned from at most ``sample`` pages of at most ``longest`` characters.

    Pages are picked by a hash of their html among those that hold an
    ``article`` or ``main`` tag.
    """
    marked = pages.select("html").where(
        F.col("html").rlike("(?i)<(article|main)[\\s>]") & (F.length("html") <= longest))
    total = marked.count()
    draw = F.pmod(F.xxhash64("html"), F.lit(1 << 30)) / F.lit(1 << 30)
    rows = marked.where(draw < min(1.0, 2 * sample / max(1, total))).orderBy(
        F.xxhash64("html"), "html").limit(sample).collect()
    return learn_costs([r.html for r in rows])


def with_main_text(pages: DataFrame, costs: dict[str, float], text: str = "text") -> DataFrame:
    """Every row of ``pages`` with all its columns and its main text as column ``text``."""
    def extract(batches):
        for b in batches:
            found = [article_text(html, costs) for html in b.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(found, pa.string())],
                                             [*b.schema.names, text])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema)
    return map_batches(pages, extract, f"{fields}, `{text}` string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every row of the ``pages`` table."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages, page_costs(pages)).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
