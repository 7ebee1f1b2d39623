"""Main-text extraction from HTML using two-pass block classification (after Pomikálek, 2011).

A page is split into text blocks at block-level tags. The first pass classifies each block by its
link density, length, stop-word density and position in the markup. The second pass classifies the
blocks that were too short to label, using their nearest good or bad neighbours.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from steadyfit.llm.frames import null_to_empty, apply_text_kernel, with_struct_fields

# The most common function words in English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he her his i if in is it its not of on or
    she that the their they this to was we were which will with would you
    aber als auch auf aus bei das dass dem den der des die ein eine er es für im ist mit nach nicht
    sich sie sind und von war wie wird zu
    au avec ce dans de du elle est et il la le les mais ne nous ou par pas pour que qui sont sur un
    une
    al como con del el en las lo los más no para pero por se su una y
    che da della di e gli non per sono
    ao com do dos em não o os um uma
    dat een het met niet op te van voor zijn
    """.split())

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCKS = _HEADINGS | frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul
    """.split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset("""
    audio button canvas datalist iframe noscript object script select style svg template textarea
    title video
    """.split())
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "a": ("a",),
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Boilerplate indicators: tags, ARIA roles, and keywords in a class or id attribute.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset("""
    ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    commentlist comments consent cookie cookies copyright disclaimer disqus footer gdpr header login
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply share sharing sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget
    """.split())
# A matching heading marks the rest of its container as boilerplate.
_BOILERPLATE_HEADING = re.compile(
    r"(?:\d+ |readers?'? )?(?:comments|kommentare|commentaires|comentarios)(?: \(\d+\))?"
    r"|\d+ (?:comment|replies|responses)|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)",
    re.IGNORECASE,
)
# Classes with these prefixes, such as `has-sidebar`, describe the page rather than the element.
_STATE_WORDS = frozenset("category has is no tag with without".split())
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME = re.compile(r"\d[A-Za-z]")
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_LETTERS = re.compile(r"[^\W\d_]+")

GOOD = "good"
BAD = "bad"
LIKELY = "likely"
SHORT = "short"
NO_PROSE = "no prose"


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds. Lengths are in characters and densities are fractions."""

    short: int = 70
    long: int = 200
    few_stop_words: float = 0.08
    many_stop_words: float = 0.16
    many_links: float = 0.35
    many_links_in_article: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS


class ElementContext(NamedTuple):
    """Parser state for an open element, including properties inherited from its ancestors.

    `article` is the ID of the nearest element marked up as an article or as main content, and
    `outer_article` is the ID of the next such ancestor.
    """

    tag: str = ""
    boxes: tuple[int, int] = (0, 0)
    box_depth: int = 0
    box_tag: str = ""
    is_unshown: bool = False
    furniture: str = ""
    article: int = 0
    outer_article: int = 0
    in_link: bool = False
    in_heading: bool = False

    @property
    def in_article(self) -> bool:
        """Whether the element belongs to an article or to the main content."""
        return self.article > 0


class Block(NamedTuple):
    """A text block with its link density and element context."""

    text: str
    link_density: float
    place: ElementContext

    @property
    def is_named(self) -> bool:
        """Whether the block is inside an article and not marked as boilerplate."""
        return self.place.in_article and not self.place.furniture

    @property
    def is_headline(self) -> bool:
        """Whether the block is an `h1` heading with no link text."""
        return self.place.box_tag == "h1" and not self.link_density


def extract_main_text(
    pages_df: DataFrame, rules: BlockRules = BlockRules()
) -> DataFrame:
    """Add `text`, the main text extracted from the full `html` column, and its length `n_chars`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. Menus, headers, footers, sidebars, notices, ads, forms, scripts and user
    comments are removed. Malformed HTML is parsed on a best-effort basis. Pages that are null,
    empty or have no main text produce an empty string.
    """

    def extract_batch(html_batch: pa.Array) -> dict:
        raw_pages = html_batch.cast(pa.large_binary()).to_pylist()
        texts = [
            extract_page_text(html.decode(errors="replace"), rules)
            for html in raw_pages
        ]
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    return with_struct_fields(
        pages_df,
        apply_text_kernel(
            null_to_empty("html"), extract_batch, "text STRING, n_chars BIGINT"
        ),
    )


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text of a single page.

    Both passes run on all blocks. Reclassifying the main article can only add blocks to the result.
    """
    blocks = _demote_teaser_cards(_BlockParser().read(html), rules)
    labels = _assign_initial_labels(blocks, rules)
    keep_mask = _classify_by_neighbours(blocks, labels, edge=BAD)
    article_idx = _find_main_article(blocks)
    article_keep_mask = _classify_by_neighbours(
        [blocks[i] for i in article_idx], [labels[i] for i in article_idx], GOOD
    )
    for i, is_kept in zip(article_idx, article_keep_mask):
        keep_mask[i] |= is_kept
    return "\n\n".join(
        block.text for block, is_kept in zip(blocks, keep_mask) if is_kept
    )


def _demote_teaser_cards(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Demote cards from articles to plain containers if the page has prose elsewhere.

    A card is marked up as an article but has little text of its own: a teaser linking to another
    page, a reply nested in a longer article, or a wrapper around another article.
    """
    sizes = _article_sizes(blocks)
    article_blocks = [block for block in blocks if block.is_named]
    teaser_ids = {
        ctx.article
        for _, link_density, ctx in article_blocks
        if link_density > rules.many_links_in_article
    }
    teaser_ids -= {block.place.article for block in article_blocks if block.is_headline}
    reply_ids = {
        ctx.article
        for _, _, ctx in article_blocks
        if sizes[ctx.outer_article] >= rules.long
    }
    wrapper_ids = {
        ctx.outer_article
        for _, _, ctx in article_blocks
        if sizes[ctx.article] >= rules.long
    }
    card_ids = {
        article_id
        for article_id in teaser_ids | reply_ids | wrapper_ids
        if 0 < sizes[article_id] < rules.long
    }
    other_blocks = (block for block in blocks if block.place.article not in card_ids)
    if not card_ids or not any(
        _classify_block(block, rules) in (GOOD, LIKELY) for block in other_blocks
    ):
        return blocks

    def demote_block(block: Block) -> Block:
        ctx = block.place
        if ctx.article not in card_ids or block.is_headline:
            return block
        box_ids = ctx.article, ctx.boxes[1]
        return block._replace(place=ctx._replace(article=0, boxes=box_ids))

    return list(map(demote_block, blocks))


def _find_main_article(blocks: list[Block]) -> list[int]:
    """Return the block indices of the headline and the article with over half of all article text."""
    sizes = _article_sizes(blocks)
    dominant_ids = [
        article_id
        for article_id, size in sizes.most_common(1)
        if 2 * size > sizes.total()
    ]
    return dominant_ids and [
        i
        for i, block in enumerate(blocks)
        if block.is_named and (block.place.article in dominant_ids or block.is_headline)
    ]


def _article_sizes(blocks: list[Block]) -> Counter:
    sizes = Counter()
    for block in blocks:
        if block.is_named:
            sizes[block.place.article] += len(block.text)
    return sizes


def _assign_initial_labels(blocks: list[Block], rules: BlockRules) -> list[str]:
    """Run the first pass. Non-prose paragraphs stay undecided if their container also has prose."""
    labels = [_classify_block(block, rules) for block in blocks]
    if GOOD not in labels:
        labels = [GOOD if label == LIKELY else label for label in labels]
    prose_containers = {
        block.place.boxes[0] for block, label in zip(blocks, labels) if label == GOOD
    }
    for i, (_, _, ctx) in enumerate(blocks):
        if labels[i] == NO_PROSE:
            is_among_prose = (
                ctx.box_tag in ("p", "pre") and ctx.boxes[0] in prose_containers
            )
            labels[i] = SHORT if is_among_prose else BAD
    return labels


def _classify_block(block: Block, rules: BlockRules) -> str:
    ctx = block.place
    if block.is_named and ctx.in_heading:
        return SHORT
    max_link_density = (
        rules.many_links_in_article if ctx.in_article else rules.many_links
    )
    if ctx.furniture or block.link_density > max_link_density:
        return BAD
    if "©" in block.text and len(block.text) < rules.long and not ctx.in_article:
        return BAD
    if len(block.text) < rules.short:
        return SHORT
    words = _LETTERS.findall(block.text.lower())
    stop_word_density = sum(map(rules.stop_words.__contains__, words)) / max(
        len(words), 1
    )
    if stop_word_density >= rules.many_stop_words and len(block.text) >= rules.long:
        return GOOD
    return (
        LIKELY
        if stop_word_density >= rules.few_stop_words or ctx.in_article
        else NO_PROSE
    )


def _classify_by_neighbours(
    blocks: list[Block], labels: list[str], edge: str
) -> list[bool]:
    """Run the second pass and return a keep mask. Both ends are padded with the label `edge`.

    A LIKELY block is kept if it has a GOOD neighbour or is in an article. A SHORT block between a
    GOOD and a BAD block is kept if it is in an article, is a heading before the GOOD block, or
    shares that block's container.
    """
    labels = [edge, *labels, edge]
    contexts = [ElementContext(), *(block.place for block in blocks), ElementContext()]
    for pending_label in (LIKELY, SHORT):
        decided_idx = [i for i, label in enumerate(labels) if label in (GOOD, BAD)]
        for prev_idx, next_idx in zip(decided_idx, decided_idx[1:]):
            good_containers = [
                contexts[i].boxes[0] for i in (prev_idx, next_idx) if labels[i] == GOOD
            ]
            for i in range(prev_idx + 1, next_idx):
                if labels[i] != pending_label:
                    continue
                ctx = contexts[i]
                if pending_label == LIKELY:
                    is_kept = good_containers or ctx.in_article
                else:
                    is_content_heading = ctx.in_heading and labels[next_idx] == GOOD
                    belongs_to_content = (
                        ctx.in_article
                        or is_content_heading
                        or ctx.boxes[0] in good_containers
                    )
                    is_kept = (
                        len(good_containers) == 2
                        or good_containers
                        and belongs_to_content
                    )
                labels[i] = GOOD if is_kept else BAD
    return [label == GOOD for label in labels[1:-1]]


class _BlockParser(HTMLParser):
    """HTML parser that splits a page into text blocks.

    `ElementContext.boxes` holds the IDs of a block's container and of its own element.
    """

    def __init__(self):
        super().__init__()
        self.places = [ElementContext()]
        self.n_open = Counter()
        self.n_elements = 0
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.start: ElementContext | None = None
        self.link_chars, self.after_break = 0, False

    def read(self, html: str) -> list[Block]:
        self.feed(_OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
        # close() would emit a truncated tag or comment at the end of the page as text.
        if not _MARKUP_START.match(self.rawdata):
            self.close()
        self._end_block()
        return self.blocks

    def parse_marked_section(self, i, report=True):
        """Skip `<![...>` sections as browsers do; the base class raises on most of them."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCKS:
            self._end_block()
            self._close_box(("p",))
            while self._close_box(_IMPLIED_END_TAGS.get(tag, ())):
                pass
        elif tag in _IMPLIED_END_TAGS:
            self.handle_endtag(tag)
        elif tag == "br":
            if self.after_break:
                self._end_block()
            self.parts.append(" ")
            self.after_break = True
        if tag not in _VOID_TAGS:
            self.places.append(
                self._enter(tag, {name: value or "" for name, value in attrs})
            )
            self.n_open[tag] += 1

    def handle_endtag(self, tag):
        if tag in _BLOCKS:
            self._end_block()
        closed_tag = None
        while self.n_open[tag] and closed_tag != tag:
            if (
                tag not in _BLOCKS
                and tag not in _NON_TEXT_TAGS
                and self.places[-1].tag in _BLOCKS
            ):
                return
            closed_tag = self.places.pop().tag
            self.n_open[closed_tag] -= 1

    def handle_data(self, data):
        ctx = self.places[-1]
        is_inline_boilerplate = (
            ctx.furniture and not self.places[ctx.box_depth].furniture
        )
        if ctx.is_unshown or is_inline_boilerplate:
            return
        self.parts.append(data)
        if n_visible_chars := len(data.strip()):
            self.start, self.after_break = self.start or ctx, False
            self.link_chars += n_visible_chars * ctx.in_link

    def _enter(self, tag: str, attributes: dict[str, str]) -> ElementContext:
        parent = self.places[-1]
        self.n_elements += 1
        role = attributes.get("role", "").lower()
        is_main = "main" in (tag, role) or attributes.get("itemprop") == "articleBody"
        opens_article = tag == "article" or is_main and not parent.in_article
        box_fields = parent.boxes, parent.box_depth, parent.box_tag
        if tag in _BLOCKS:
            box_fields = (parent.boxes[1], self.n_elements), len(self.places), tag
        return ElementContext(
            tag,
            *box_fields,
            parent.is_unshown or tag in _NON_TEXT_TAGS or _is_hidden(attributes),
            "" if is_main else _get_boilerplate_type(tag, role, attributes, parent),
            self.n_elements if opens_article else parent.article,
            parent.article if opens_article else parent.outer_article,
            parent.in_link or tag == "a" and "href" in attributes,
            parent.in_heading or tag in _HEADINGS,
        )

    def _close_box(self, tags: tuple[str, ...]) -> bool:
        """Close the innermost block element if its tag is in `tags`, and return whether it was."""
        tag = self.places[self.places[-1].box_depth].tag
        if tag in tags:
            self.handle_endtag(tag)
        return tag in tags

    def _end_block(self):
        if self.start:
            text = " ".join("".join(self.parts).split())
            if self.start.in_heading and _BOILERPLATE_HEADING.fullmatch(text):
                self.start = self.start._replace(furniture="heading")
                container_idx = min(
                    max(self.start.box_depth - 1, 0), len(self.places) - 1
                )
                self.places[container_idx] = self.places[container_idx]._replace(
                    furniture="heading"
                )
            self.blocks.append(Block(text, self.link_chars / len(text), self.start))
        self.parts, self.start, self.link_chars = [], None, 0


def _get_boilerplate_type(
    tag: str, role: str, attributes: dict[str, str], parent: ElementContext
) -> str:
    """Return the element's own or inherited boilerplate type, or an empty string if it has none."""
    # Some sites wrap the whole page in a form, and an article's header contains its headline.
    is_exempt = (parent.furniture, tag) in (
        ("form", "article"),
        ("article header", "h1"),
    )
    inherited_type = "" if is_exempt else parent.furniture
    if inherited_type not in ("", "form", "article header"):
        return inherited_type
    if tag == "header" and parent.in_article:
        return "article header"
    has_keyword = tag not in ("html", "body", "h1") and _has_boilerplate_name(
        attributes
    )
    return (
        tag
        if has_keyword or tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES
        else inherited_type
    )


def _has_boilerplate_name(attributes: dict[str, str]) -> bool:
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = [word.lower() for word in _NAME_PART.findall(name)]
        if _BOILERPLATE_WORDS.intersection(words):
            if words[0] not in _STATE_WORDS and not _GENERATED_NAME.search(name):
                return True
    return False


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    is_hidden_by_css = "display:none" in style or "visibility:hidden" in style
    return (
        is_hidden_by_css
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )
