"""Binary features of each block's ancestors, page position and text, packed into one integer bitmask."""

import re
from bisect import bisect_left
from functools import lru_cache

from boomgate.llm.maintext.blocks import HEADINGS, Block, Page

_TAG_FEATURES = {
    "article": ["article"],
    "main": ["main"],
    "nav": ["nav", "menu", "search"],
    "header": ["header"],
    "footer": ["footer", "address"],
    "aside": ["aside", "dialog"],
    "form": ["form", "fieldset", "button", "label"],
    "headline": ["h1"],
    "heading": HEADINGS - {"h1"},
    "paragraph": ["p"],
    "list": ["ul", "ol", "dl"],
    "table": ["table"],
    "quote": ["blockquote", "pre", "figure"],
}
# Keywords in class, id and role attributes that indicate an element's purpose.
_NAME_FEATURES = {
    "named_content": "article body content entry hentry main post prose story text",
    "named_menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination skip toolbar",
    "named_header": "hdr head header masthead topbar",
    "named_footer": "colophon contentinfo copyright foot footer ftr imprint legal",
    "named_sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widget widgets",
    "named_notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "named_advert": "ad adbox ads adsbygoogle adslot adv advert advertisement adverts banner promo sponsor sponsored",
    "named_form": "form login newsletter search signup subscribe",
    "named_comment": "comment commentlist comments discussion disqus feedback replies reply respond responses",
    "named_extra": "byline meta share sharing social tags",
}
_CONTAINER_TAGS = {"article", "div", "main", "section", "td"}
_WORD_LIMITS = (1, 3, 6, 12, 25, 50, 100)
_LINK_LIMITS = (0, 0.3, 0.7)
_SHORT_BLOCK_CHARS = 300
_BOILERPLATE_PHRASES = re.compile(
    r"©|copyright|rights reserved|cookie|privacy|terms of|subscribe|newsletter|sign (?:in|up)|log ?in|advertis|sponsor"
    r"|read more|related|share|comment|reply|wrote:|says:"
)

FEATURES = (
    *_TAG_FEATURES,
    *_NAME_FEATURES,
    *(f"words_{bucket}" for bucket in range(len(_WORD_LIMITS) + 1)),
    *(f"links_{bucket}" for bucket in range(len(_LINK_LIMITS) + 1)),
    *"ends_sentence stock_phrase unmarked article_title in_article beside_article in_main beside_main".split(),
    *"in_core near_core before_core after_core left_unmarked under_headline small_section section_with_links".split(),
    "directly_in_core",
)
FEATURE_BITS = {name: 1 << index for index, name in enumerate(FEATURES)}
_HEADER_MASK = FEATURE_BITS["header"] | FEATURE_BITS["named_header"]
_CONTENT_MASK = (
    FEATURE_BITS["article"] | FEATURE_BITS["main"] | FEATURE_BITS["named_content"]
)
# Boilerplate markers. A block that inherits none of them is "unmarked".
_BOILERPLATE_MASK = (
    sum(
        FEATURE_BITS[name]
        for name in ("nav", "header", "footer", "aside", "form", *_NAME_FEATURES)
    )
    - FEATURE_BITS["named_content"]
)
_TAG_BITS = {
    tag: FEATURE_BITS[feature]
    for feature, tags in _TAG_FEATURES.items()
    for tag in tags
}
_NAME_BITS = {
    name: FEATURE_BITS[feature]
    for feature, names in _NAME_FEATURES.items()
    for name in names.split()
}


@lru_cache(maxsize=1024)
def _element_bits(tag: str, names: frozenset[str]) -> int:
    return _TAG_BITS.get(tag, 0) | sum({_NAME_BITS.get(name, 0) for name in names})


def _prose(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _inherited_bits(page: Page) -> list[int]:
    """Return each element's feature bits combined with those of its ancestors.

    An element that contains most of the text along with the headline or a content marker is treated as a wrapper
    rather than boilerplate, regardless of its name.
    """
    bits = [
        _element_bits(element.tag, element.attributes.names)
        for element in page.elements
    ]
    descendant_bits = [0] * len(bits)
    prose_chars = [0.0] * len(bits)
    for block in page.blocks:
        prose_chars[block.element.number] += _prose(block)
    for element in page.elements[:0:-1]:
        prose_chars[element.parent.number] += prose_chars[element.number]
        descendant_bits[element.parent.number] |= (
            descendant_bits[element.number] | bits[element.number]
        )
    for element in page.elements[1:]:
        index = element.number
        prose_ratio = prose_chars[index] / (prose_chars[0] or 1)
        subtree_bits = descendant_bits[index] | bits[index]
        wraps_headline = subtree_bits & (
            FEATURE_BITS["headline"] | FEATURE_BITS["main"]
        ) and (prose_ratio > 0.5 or element.tag == "article")
        wraps_content = (
            subtree_bits & _CONTENT_MASK
            and prose_ratio > 0.85
            and not subtree_bits & FEATURE_BITS["named_comment"]
        )
        if wraps_headline or wraps_content:
            bits[index] &= ~_BOILERPLATE_MASK | _HEADER_MASK
        bits[index] |= bits[element.parent.number]
    return bits


def _content_proximity_bits(page: Page, unmarked_blocks: list[Block]) -> list[int]:
    """Return bits for each element's position relative to the core, the container with the most unmarked prose."""
    scores = [0.0] * len(page.elements)
    for block in unmarked_blocks:
        box = block.element.box
        scores[box.container.number] += _prose(block) + 200 * (box.tag == "h1")
        # A box that holds text directly can be the core itself if its siblings contribute little.
        scores[box.number] += 1.5 * _prose(block) * (box.tag in _CONTAINER_TAGS)
    core = page.elements[scores.index(max(scores))]
    proximity_bits = [0] * len(scores)
    proximity_bits[core.container.number] = FEATURE_BITS["near_core"]
    proximity_bits[core.number] = FEATURE_BITS["in_core"]
    for element in page.elements[1:]:
        proximity_bits[element.number] = (
            proximity_bits[element.number] or proximity_bits[element.parent.number]
        )
    for index, element in enumerate(page.elements):
        if proximity_bits[index] != FEATURE_BITS["in_core"]:
            proximity_bits[index] |= FEATURE_BITS[
                "after_core" if index > core.number else "before_core"
            ]
        elif core in (element.box, element.box.container):
            proximity_bits[index] |= FEATURE_BITS["directly_in_core"]
    return proximity_bits


def _section_bits(page: Page, unmarked_blocks: list[Block]) -> list[int]:
    """Return bits describing each element's section, the nearest element containing more than one paragraph."""
    block_counts, link_block_counts, bits = ([0] * len(page.elements) for _ in range(3))
    for block in page.blocks:
        block_counts[block.element.number] += 1
        link_block_counts[block.element.number] += (
            block.link_share > _LINK_LIMITS[1] or block.element.tag == "button"
        )
    for element in page.elements[:0:-1]:
        block_counts[element.parent.number] += block_counts[element.number]
        link_block_counts[element.parent.number] += link_block_counts[element.number]
    for block in unmarked_blocks:
        section = block.element.box.container
        if (
            block.element.box.tag == "h1"
            and block_counts[section.number] - link_block_counts[section.number] > 1
        ):
            bits[section.number] = FEATURE_BITS["under_headline"]
    for index, element in enumerate(page.elements):
        inherited = bits[element.parent.number] if element.parent else 0
        if (
            block_counts[index] > 1
            and element.box is element
            or element.tag in _CONTAINER_TAGS
        ):
            inherited &= FEATURE_BITS["under_headline"]
            inherited |= FEATURE_BITS["small_section"] * (
                block_counts[index] < 3 and not bits[index]
            )
            inherited |= FEATURE_BITS["section_with_links"] * (
                3 * link_block_counts[index] >= block_counts[index] and not bits[index]
            )
        bits[index] |= inherited
    return bits


def _text_bits(block: Block) -> int:
    bits = FEATURE_BITS["words_0"] << bisect_left(
        _WORD_LIMITS, max(block.text.count(" ") + 1, len(block.text) // 12)
    )
    bits |= FEATURE_BITS["links_0"] << bisect_left(_LINK_LIMITS, block.link_share)
    if block.text[-1] in '.!?…。"”':
        bits |= FEATURE_BITS["ends_sentence"]
    if len(block.text) <= _SHORT_BLOCK_CHARS and _BOILERPLATE_PHRASES.search(
        block.text.lower()
    ):
        bits |= FEATURE_BITS["stock_phrase"]
    return bits


def block_features(page: Page) -> list[int]:
    """Return a bitmask of the ``FEATURES`` that apply to each block."""
    ancestor_bits = _inherited_bits(page)
    unmarked_blocks = [
        block
        for block in page.blocks
        if not ancestor_bits[block.element.number] & _BOILERPLATE_MASK
    ]
    position_bits = [
        proximity | section
        for proximity, section in zip(
            _content_proximity_bits(page, unmarked_blocks),
            _section_bits(page, unmarked_blocks),
        )
    ]
    unmarked_bits = FEATURE_BITS["unmarked"]
    landmark_bits = 0
    features = []
    if any(
        ancestor_bits[block.element.number] & _BOILERPLATE_MASK & ~FEATURE_BITS["form"]
        for block in page.blocks
    ):
        unmarked_bits |= FEATURE_BITS["left_unmarked"]
    for block in unmarked_blocks:
        landmark_bits |= ancestor_bits[block.element.number]
    for block in page.blocks:
        bits = ancestor_bits[block.element.number]
        is_unmarked = not bits & _BOILERPLATE_MASK
        for landmark in ("article", "main"):
            if bits & FEATURE_BITS[landmark]:
                bits |= FEATURE_BITS[f"in_{landmark}"] * is_unmarked
            elif landmark_bits & FEATURE_BITS[landmark]:
                bits |= FEATURE_BITS[f"beside_{landmark}"]
        if (
            bits & _CONTENT_MASK
            and bits & FEATURE_BITS["headline"]
            and not bits & _BOILERPLATE_MASK & ~_HEADER_MASK
        ):
            bits |= FEATURE_BITS["article_title"]
        features.append(
            bits
            | unmarked_bits * is_unmarked
            | position_bits[block.element.number]
            | _text_bits(block)
        )
    return features
