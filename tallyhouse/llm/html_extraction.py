"""Main-content extraction from web pages using tag-path ratios (Wu, Li, Hu and Wu, 2013).

1. Each text block has a *tag path*: the tags and classes from the root down to the block.
2. Non-link text length and punctuation are summed per path. The per-block means are its *ratios*.
3. Totals and ratios are combined, and the path with the highest weighted score is the page *body*.
4. Each path's ratios are smoothed with those of its container and of the body, then scaled by its
   proximity to the body. The more distant a path is, the higher its ratios must be to qualify.
5. Paths whose score reaches a threshold are classified as content.

Tags and names that mark boilerplate, such as menus and adverts, only lower a path's weight.
"""

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.html_blocks import HEADINGS, LAYOUT_TAGS, Block, Element, Page

# The body's weight in a path's smoothed ratios. The body scores 1; content must reach THRESHOLD.
SMOOTHING = 0.5
THRESHOLD = 0.45
# Proximity multipliers for entering a container: one without a class, one with a class within the
# body text, any other with a class, and a thread entry after the body text.
PLAIN_BOX = 0.95
INSET_BOX = 0.7
SEPARATE_BOX = 0.52
THREAD_ENTRY = 0.2
# Multipliers for exiting a container of the body, exiting a content landmark, and link lists.
OUTSIDE_BOX = 0.5
OUTSIDE_STORY = 0.2
LINK_LIST = 0.4
MAX_LINK_DENSITY = 0.6
# Weights for an element marked as boilerplate and for each main-content landmark.
CHROME_WEIGHT, LANDMARK_WEIGHT = 0.1, 8.0
# An unpunctuated block of up to this length is a label, such as a name or a date.
LABEL_CHARS = 40

# Tags, ARIA roles and class/id keywords that mark boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs "
    "byline comment commentlist comments consent cookie cookies copyright disclaimer discussion "
    "disqus foot footer gdpr header login masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo recommended related replies reply respond share sharing "
    "side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Classes and ids on these tags only style them or repeat their text.
_STYLED_TAGS = HEADINGS | {"body", "thead", "tbody", "tfoot", "tr", "th"}
# These tags hold lists, tables, code and similar content, whose ratios do not resemble prose.
_DISPLAY_TAGS = frozenset("blockquote dl figure ol pre table ul".split())
# A class such as "has-sidebar" or "tag-social" describes the element's content, not its purpose.
_MODIFIER_CLASS_RE = re.compile(r"(?:has|with|no|tag|category)[-_]")
_NAME_PART_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PUNCTUATION_RE = re.compile("[.,;:!?…。，、；：！？،؟।]")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main content of ``html``, and ``n_chars``, its length in code points.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments are
    removed. Character references are decoded, whitespace within a block is collapsed, and blocks
    are separated by a blank line. Pages are never truncated. A null page, or one without main
    content, yields an empty string. Rows are processed independently, existing columns with the
    same names are overwritten, and empty input returns no rows.
    """

    @F.arrow_udf("string")
    def extract_text_udf(html: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(page.as_py() or "") for page in html), pa.string()
        )

    extracted = pages.withColumn("text", extract_text_udf(F.make_valid_utf8("html")))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


class _PathStep(NamedTuple):
    """One segment of a tag path. ``own`` keeps articles and classless containers distinct."""

    tag: str
    classes: str = ""
    trust: float = 1.0
    landmarks: int = 0
    is_box: bool = False
    is_chapter: bool = False
    is_single: bool = False
    thread_size: int = 0
    own: Element | None = None


@dataclass(eq=False)
class TagPath:
    """Statistics for a path's direct blocks, and its subtree's ``first`` and ``last`` block."""

    parent: "TagPath | None"
    step: _PathStep
    weight: float = 1.0
    in_story: bool = False
    in_article: bool = False
    first: int = 0
    last: int = 0
    length: int = 0
    punctuation: int = 0
    linked: int = 0
    blocks: int = 0

    @property
    def ratio(self) -> float:
        """The geometric mean of the length and the punctuation per block."""
        num_blocks = max(self.blocks, 1)
        return math.sqrt(self.length / num_blocks * (1 + self.punctuation / num_blocks))

    @property
    def fused(self) -> float:
        """The combined score of the per-block ratios and the path totals."""
        return self.ratio * math.sqrt(self.length * (1 + self.punctuation))

    @property
    def is_links(self) -> bool:
        """Whether the link density exceeds ``MAX_LINK_DENSITY``."""
        return self.linked > MAX_LINK_DENSITY * (self.linked + self.length)


@dataclass
class _SubtreeSummary:
    """The block range of an element's subtree, and whether it has prose or its own title."""

    first: int
    last: int
    has_prose: bool = False
    has_title: bool = False


def extract_page_text(html: str) -> str:
    """Return the text of a page's content blocks, separated by blank lines."""
    return "\n\n".join(
        block.text for block, score in score_blocks(html) if score >= THRESHOLD
    )


def score_blocks(html: str) -> list[tuple[Block, float]]:
    """Return a page's blocks, each with the score of its tag path."""
    page = Page(html, _is_inline_boilerplate)
    summaries = _summarize_subtrees(page)
    paths = _build_tag_paths(page, summaries)
    block_paths = [paths[block.element] for block in page.blocks]
    for block, path in zip(page.blocks, block_paths, strict=True):
        path.length += len(block.text) - block.linked
        path.punctuation += len(_PUNCTUATION_RE.findall(block.text))
        path.linked, path.blocks = path.linked + block.linked, path.blocks + 1

    prose_paths = [path for path in dict.fromkeys(block_paths) if not path.is_links]
    body = max(prose_paths, key=lambda path: path.weight * path.fused, default=None)
    # If the whole page is marked as boilerplate, it takes several blocks to offset the penalty.
    if body is None or body.weight * math.sqrt(body.blocks) < THRESHOLD:
        return [(block, 0.0) for block in page.blocks]
    proximity, containers = _compute_path_proximity(
        body, list(dict.fromkeys(paths.values()))
    )
    max_ratio = defaultdict(float)
    for path in prose_paths:
        if path.step.tag not in HEADINGS:
            max_ratio[containers[path]] = max(
                max_ratio[containers[path]], path.ratio / body.ratio
            )

    def score_path(path: TagPath) -> float:
        if path.step.tag in HEADINGS:
            return proximity[path]
        is_citation = proximity[path] == 1 and path.in_story and path.first > body.first
        factor = LINK_LIST if path.is_links and not is_citation else 1
        return (
            proximity[path]
            * factor
            * (SMOOTHING + (1 - SMOOTHING) * max_ratio[containers[path]])
        )

    scores = _propagate_heading_scores(
        page.blocks, summaries, list(map(score_path, block_paths))
    )
    return list(zip(page.blocks, scores, strict=True))


def _summarize_subtrees(page: Page) -> dict[Element, _SubtreeSummary]:
    """Return a subtree summary for each element that contains text."""
    summaries = {}
    for index, block in enumerate(page.blocks):
        summary = summaries.setdefault(block.element, _SubtreeSummary(index, index))
        summary.last, summary.has_prose = index, block.element.tag not in HEADINGS
    for element in reversed(page.elements[1:]):
        if child := summaries.get(element):
            parent = summaries.setdefault(
                element.parent.block, _SubtreeSummary(child.first, child.last)
            )
            parent.first, parent.last = min(parent.first, child.first), max(
                parent.last, child.last
            )
            parent.has_prose |= child.has_prose and element.tag not in _DISPLAY_TAGS
            first_block = page.blocks[child.first]
            is_title = first_block.element.tag == "h1" and first_block.linked < len(
                first_block.text
            )
            parent.has_title |= is_title and child.first == child.last
    return summaries


def _build_tag_paths(
    page: Page, summaries: dict[Element, _SubtreeSummary]
) -> dict[Element, TagPath]:
    """Return the tag path of each element that contains text, parents first."""
    root = page.elements[0]
    elements = [e for e in page.elements[1:] if e in summaries]

    def get_sibling_key(element: Element) -> tuple:
        has_byline = _has_byline(element, summaries[element], page.blocks)
        return (
            element.parent.block,
            element.tag,
            element.attributes.get("class"),
            has_byline,
        )

    sibling_keys = {element: get_sibling_key(element) for element in elements}
    sibling_counts = Counter(sibling_keys.values())
    path_cache = {}
    paths = {root: TagPath(None, _PathStep("html"), last=len(page.blocks))}
    for element in elements:
        parent = paths[element.parent.block]
        summary = summaries[element]
        key = sibling_keys[element]
        is_single_div = element.tag == "div" and summary.first == summary.last
        is_entry = key[-1] or (
            is_single_div and parent.step.is_chapter and not parent.step.landmarks
        )
        step = _build_path_step(
            element, summary, page.blocks, parent, sibling_counts[key] * is_entry
        )
        if (parent, step) not in path_cache:
            path_cache[parent, step] = _extend_path(parent, step, summary.first)
        paths[element] = path_cache[parent, step]
        paths[element].last = summary.last
    return paths


def _has_byline(
    element: Element, summary: _SubtreeSummary, blocks: list[Block]
) -> bool:
    """Return whether a container has prose and starts or ends with a label, such as an author."""
    if element.tag not in ("article", "div", "li") or summary.first == summary.last:
        return False
    return summary.has_prose and any(
        len(block.text) <= LABEL_CHARS
        and block.text[-1] not in ".!?"
        and block.element.tag not in ("h1", "h2", "h3", "pre")
        and (block.element is element or block.element.tag != "li")
        for block in (blocks[summary.first], blocks[summary.last])
    )


def _build_path_step(
    element: Element,
    summary: _SubtreeSummary,
    blocks: list[Block],
    above: TagPath,
    entries: int,
) -> _PathStep:
    tag = element.tag
    role = element.attributes.get("role")
    classes = element.attributes.get("class", "")
    is_single = summary.first == summary.last
    is_layout = tag in LAYOUT_TAGS and tag != "body"
    is_chapter = (
        is_layout and not is_single and blocks[summary.first].element.tag in HEADINGS
    )
    # Treat an untitled nested article as a comment on the enclosing article.
    is_reply = tag == "article" and above.in_article and not summary.has_title
    thread_size = entries if entries > 1 else int(is_reply)
    landmark_flags = (
        tag == "article",
        "main" in (tag, role),
        is_layout and summary.has_title,
    )
    landmarks = (
        0 if thread_size or (is_single and summary.has_title) else sum(landmark_flags)
    )

    if tag == "header" and above.in_story:
        boilerplate_ratio, classes = 0.0, tag
    elif tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
        boilerplate_ratio = 1.0
    else:
        boilerplate_ratio = _boilerplate_ratio(element, is_chapter or tag == "article")
    is_cell = tag in ("td", "th") and is_single
    is_box = (
        is_layout
        and not is_cell
        and (summary.has_prose or blocks[summary.last].linked > 0)
    )
    needs_own_path = tag == "article" or (
        is_box and not (classes or is_single or tag == "section")
    )
    owner = element if needs_own_path and not thread_size else None
    weight = CHROME_WEIGHT**boilerplate_ratio
    return _PathStep(
        tag,
        classes,
        weight,
        landmarks,
        is_box,
        is_chapter,
        is_single,
        thread_size,
        owner,
    )


def _boilerplate_ratio(element: Element, has_topic: bool = False) -> float:
    """Return the highest fraction of boilerplate keywords in any class name or id of an element.

    A section's id or class may be a topic slug, so it only counts if every word is a keyword.
    """
    max_ratio = 0.0
    for attribute in ("class", "id") if element.tag not in _STYLED_TAGS else ():
        may_be_slug = has_topic and (attribute == "id" or element.tag != "div")
        for name in element.attributes.get(attribute, "").split():
            words = (
                [] if _MODIFIER_CLASS_RE.match(name) else _NAME_PART_RE.findall(name)
            )
            ratio = sum(word.lower() in _BOILERPLATE_WORDS for word in words) / max(
                len(words), 1
            )
            max_ratio = max(max_ratio, math.floor(ratio) if may_be_slug else ratio)
    return max_ratio


def _is_inline_boilerplate(element: Element) -> bool:
    return element.block.tag not in HEADINGS and _boilerplate_ratio(element) == 1


def _extend_path(above: TagPath, step: _PathStep, first: int) -> TagPath:
    """Create a child path, normalizing a thread's weight so it ranks like a single entry."""
    weight = above.weight * step.trust * LANDMARK_WEIGHT**step.landmarks
    weight *= THREAD_ENTRY / math.sqrt(step.thread_size) if step.thread_size else 1
    in_story = above.in_story or step.landmarks > 0
    in_article = above.in_article or step.tag == "article"
    return TagPath(
        above, step, min(weight, LANDMARK_WEIGHT**3), in_story, in_article, first
    )


def _compute_path_proximity(
    body: TagPath, paths: list[TagPath]
) -> tuple[dict[TagPath, float], dict[TagPath, TagPath]]:
    """Return each path's proximity (the product of step factors from the body) and container."""
    proximity, containers, path = {body: 1.0}, {body: body}, body
    while path.parent:
        proximity[path.parent] = proximity[path] * _exit_factor(path)
        containers[path.parent] = path = path.parent
    body_step_keys = {
        (path.parent, path.step.tag, path.step.is_single) for path in proximity
    }
    for path in paths:
        if path not in proximity:
            step = path.step
            is_similar_sibling = (
                path.parent,
                step.tag,
                step.is_single,
            ) in body_step_keys
            is_similar_sibling &= step.is_single or step.tag == "section"
            factor = step.trust * _entry_factor(path, body, is_similar_sibling)
            proximity[path] = proximity[path.parent] * factor
            containers[path] = path if factor < 1 else containers[path.parent]
    return proximity, containers


def _exit_factor(path: TagPath) -> float:
    step = path.step
    if path.parent.in_article:
        return 1.0
    if step.landmarks:
        return OUTSIDE_STORY
    is_fragment = step.is_single or (
        path.in_story and (step.is_chapter or step.tag == "section")
    )
    return OUTSIDE_BOX if step.is_box and not is_fragment else 1.0


def _entry_factor(path: TagPath, body: TagPath, is_similar_sibling: bool) -> float:
    step = path.step
    is_after_body = path.first > body.last
    if step.thread_size and (is_after_body or step.tag == "article"):
        return THREAD_ENTRY
    if is_similar_sibling or not step.is_box or (step.is_chapter and not step.classes):
        return 1.0
    if not step.classes:
        return PLAIN_BOX
    is_inset = body.first < path.first and not is_after_body and not step.is_single
    return INSET_BOX if is_inset else SEPARATE_BOX


def _propagate_heading_scores(
    blocks: list[Block], summaries: dict[Element, _SubtreeSummary], scores: list[float]
) -> list[float]:
    """Cap each heading's score at its section's maximum, as headings lack meaningful ratios."""
    tags = [block.element.tag for block in blocks]
    for index in reversed([i for i, tag in enumerate(tags) if tag in HEADINGS]):
        stop = index + 1
        last = summaries[blocks[index].element.parent.block].last
        while stop <= last and not (
            tags[stop] in HEADINGS and tags[stop] <= tags[index]
        ):
            stop += 1
        scores[index] = min(scores[index], max(scores[index + 1 : stop], default=1.0))

    # The title may be in a separate wrapper just before the content.
    first = next((i for i, score in enumerate(scores) if score >= THRESHOLD), 0)
    title_indices = [i for i in range(max(0, first - 3), first) if tags[i] == "h1"]
    if (
        title_indices
        and tags[first] != "h1"
        and not _is_masthead(blocks[title_indices[-1]].element)
    ):
        scores[title_indices[-1]] = scores[first]
    return scores


def _is_masthead(heading: Element) -> bool:
    """Return whether a heading is the site title, i.e. is in a top-level boilerplate element."""
    ancestor = heading
    while ancestor.parent.block.tag not in ("html", "body"):
        ancestor = ancestor.parent.block
    return (
        ancestor.tag in _BOILERPLATE_TAGS - {"form"}
        or _boilerplate_ratio(ancestor) == 1
    )
