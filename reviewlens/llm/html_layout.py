"""Detect page regions from tags, class names, headings and repeated structure."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

from reviewlens.llm.html_blocks import Block, Element, Page

# Tags, and words in class names, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORD = re.compile(
    r"ad(?:s|box|slot|unit|vert\w*)?|alert\w*|aside|banner|(?:bread)?crumbs?|comment(?:s|list)?"
    r"|complementary|consent|contentinfo|cookie\w*|copyright|dialog|disclaimer|discussion|feedback"
    r"|foot(?:er)?|gdpr|header|legal|login|masthead|\w*menu\w*|modal|nav|navbar|navigation"
    r"|newsletter|notice|pager|pagination|popular|popup|promo\w*|rail|recommended|related"
    r"|repl(?:y|ies)|respon(?:d|ses)|search|share|sharing|side|sidebar|signup|social|sponsor\w*"
    r"|subscribe|toolbar|topbar|trending|widget"
)
_CONTENT_WORDS = frozenset(
    "article body content entry main post prose story text".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-social" do not identify the element's own role.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S+")
# Headings of boilerplate sections in English, German, French and Spanish.
_BOILERPLATE_HEADING = re.compile(
    r"[\W\d]*(?:(?:reader |user )?comments?|responses|replies|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|advertisement|sponsored|kommentare|anzeige|werbung"
    r"|commentaires|publicité|comentarios|publicidad)[\W\d]*",
    re.IGNORECASE,
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maximum length of a label or byline, in characters.
_SHORT_TEXT_LENGTH = 80
# An article must start within this many blocks of its headline.
_LEAD_IN = 4


@dataclass(frozen=True)
class Layout:
    """A page's `headline` and the elements in each of its regions, which may overlap.

    `core` is the main prose following the headline, and `inserts` are containers embedded in it.
    `articles` holds the elements marked up as content, and `furniture` holds the boilerplate.
    """

    headline: Block | None
    core: set[Element]
    inserts: set[Element]
    articles: set[Element]
    furniture: set[Element]

    @classmethod
    def of(cls, page: Page) -> "Layout":
        opening_blocks = _get_opening_blocks(page)
        boilerplate = _find_boilerplate(page, opening_blocks)
        headline = _find_headline(page.title, _get_blocks_outside(page, boilerplate))
        headline_ancestors = set(_ancestors(headline.element if headline else None))
        boilerplate |= _collect_subtrees(
            page,
            (
                _find_user_posts(page, opening_blocks, headline_ancestors)
                if headline
                else []
            ),
        )
        candidate_blocks = _get_blocks_outside(page, boilerplate)

        articles = _collect_subtrees(page, filter(_is_article, page.elements))
        if headline_ancestors & articles:
            candidate_blocks = [
                block for block in candidate_blocks if block.element in articles
            ]
        main_container = _find_main_container(candidate_blocks, headline, articles)
        if article := _find_enclosing_article(main_container):
            core = articles = _collect_subtrees(page, [article])
        else:
            core = _collect_subtrees(
                page,
                (
                    _parts(
                        page,
                        main_container,
                        opening_blocks,
                        headline_ancestors,
                        boilerplate,
                    )
                    if main_container
                    else []
                ),
            )
            articles = articles if core & articles else set()
        return cls(
            headline, core, _find_inserts(page, main_container), articles, boilerplate
        )


def _is_article(element: Element) -> bool:
    return element.tag in ("article", "main") or "articleBody" in element.names


def _tokenize_element_names(element: Element) -> set[str]:
    return set(
        map(str.lower, _NAME_WORD.findall(_MODIFIER_CLASS.sub("", element.names)))
    )


def _get_opening_blocks(page: Page) -> dict[Element, list[Block]]:
    """Map each element that contains blocks to its first two blocks."""
    opening_blocks: dict[Element, list[Block]] = {}
    for block in page.blocks:
        for element in _ancestors(block.element):
            if len(first_blocks := opening_blocks.setdefault(element, [])) == 2:
                break
            first_blocks.append(block)
    return opening_blocks


def _find_boilerplate(
    page: Page, opening_blocks: dict[Element, list[Block]]
) -> set[Element]:
    """Return the elements in subtrees whose tag, name or heading indicates boilerplate.

    Markers are ignored on wrapper elements that contain the headline and most of the page's prose.
    """
    articles = _collect_subtrees(page, filter(_is_article, page.elements))
    prose_lengths: Counter[Element] = Counter()
    for block in page.blocks:
        prose_lengths[block.element] += _prose_length(block)
    h1_or_main_ancestors = {
        element for element in page.elements if element.tag in ("h1", "main")
    }
    for element in reversed(page.elements[1:]):
        prose_lengths[element.box] += prose_lengths[element]
        if element in h1_or_main_ancestors:
            h1_or_main_ancestors.add(element.box)

    def has_boilerplate_marker(element: Element) -> bool:
        if not element.names and element.tag not in _BOILERPLATE_TAGS:
            return False
        words = _tokenize_element_names(element)
        markers = {
            *filter(_BOILERPLATE_WORD.fullmatch, words),
            *({element.tag} & _BOILERPLATE_TAGS),
        }
        if element in articles or (
            element in h1_or_main_ancestors and words & {"article", "entry", "post"}
        ):
            markers.discard("header")
        is_wrapper = (
            element in h1_or_main_ancestors
            and 2 * prose_lengths[element] > prose_lengths[page.elements[0]]
        )
        is_page = element.tag in ("html", "body", "main") or (
            is_wrapper and "header" not in markers
        )
        return bool(markers) and not is_page

    def has_boilerplate_heading(element: Element) -> bool:
        if (
            element in h1_or_main_ancestors
            or element not in opening_blocks
            or element.tag in ("html", "body")
        ):
            return False
        first = opening_blocks[element][0]
        is_heading = first.element.tag in _HEADINGS and first.element.box is element
        return is_heading and bool(_BOILERPLATE_HEADING.fullmatch(first.text))

    return _collect_subtrees(
        page,
        (
            e
            for e in page.elements
            if has_boilerplate_marker(e) or has_boilerplate_heading(e)
        ),
    )


def _find_headline(title: str, blocks: list[Block]) -> Block | None:
    """Return the best heading, ranked by whether prose follows, then title match, then level."""

    def is_followed_by_prose(index: int) -> bool:
        for block in blocks[index + 1 : index + 1 + _LEAD_IN]:
            if _is_prose(block) or block.element.tag in (
                "h1",
                blocks[index].element.tag,
            ):
                return _is_prose(block)
        return False

    def score_heading(index: int) -> tuple[bool, int, int]:
        text = blocks[index].text
        level = int(blocks[index].element.tag[1])
        return is_followed_by_prose(index), len(text) * (text in title), -level

    heading_indices = [
        index for index, block in enumerate(blocks) if block.element.tag in _HEADINGS
    ]
    return blocks[max(heading_indices, key=score_heading)] if heading_indices else None


def _find_user_posts(
    page: Page,
    opening_blocks: dict[Element, list[Block]],
    headline_ancestors: set[Element],
) -> Iterator[Element]:
    """Yield unlabeled user posts: siblings with the same signature that start with a byline or are
    nested articles. They must follow some prose, with no article paragraphs after them.
    """
    posts_by_signature: dict[tuple, list[Element]] = defaultdict(list)
    last_paragraph_by_parent: dict[Element | None, int] = {}
    first_prose = next(filter(_is_prose, page.blocks), None)
    first_prose_ancestors = set(
        _ancestors(first_prose.element if first_prose else None)
    )
    for index, element in enumerate(page.elements):
        if element.tag == "p":
            last_paragraph_by_parent[element.box] = index
        elif (
            element in opening_blocks
            and element not in headline_ancestors
            and _is_post(element, opening_blocks[element])
        ):
            posts_by_signature[_element_signature(element)].append(element)

    index_by_element = {element: index for index, element in enumerate(page.elements)}
    for (parent, _, _), posts in posts_by_signature.items():
        last_paragraph_index = max(
            last_paragraph_by_parent.get(parent, 0),
            last_paragraph_by_parent.get(parent.box, 0),
        )
        if (
            len(posts) > 1
            and posts[0] not in first_prose_ancestors
            and last_paragraph_index < index_by_element[posts[-1]]
        ):
            yield from posts


def _is_post(element: Element, first_blocks: list[Block]) -> bool:
    ancestor_tags = (ancestor.tag for ancestor in islice(_ancestors(element.box), 2))
    if element.tag == "article" and "article" in ancestor_tags:
        return True
    first, last = first_blocks[0], first_blocks[-1]
    is_short_label = len(first.text) <= _SHORT_TEXT_LENGTH and not first.is_sentence
    has_byline = (
        is_short_label and first.element.tag not in _HEADINGS and first is not last
    )
    return element.tag in ("article", "div", "li") and has_byline and _is_prose(last)


def _find_main_container(
    blocks: list[Block], headline: Block | None, articles: set[Element]
) -> Element | None:
    """Return the element with the most prose in its children and, at half weight, grandchildren.

    Containers are boosted if they are marked as content or hold the first prose after the headline.
    """
    prose_scores: Counter[Element] = Counter()
    lead_container, after_headline = None, False
    for block in blocks:
        block_element = block.element
        container = (
            block_element
            if _is_article(block_element)
            else block_element.box or block_element
        )
        prose_scores[container] += _prose_length(block)
        if container.box and not _is_article(container):
            prose_scores[container.box] += _prose_length(block) / 2
        if block is headline:
            after_headline = True
        elif after_headline and _is_prose(block):
            lead_container, after_headline = container, False

    def score_container(element: Element) -> tuple[bool, float]:
        has_content_name = not _CONTENT_WORDS.isdisjoint(
            _tokenize_element_names(element)
        )
        is_lead = element is lead_container
        in_article = element in articles
        weight = (1 + has_content_name) * (1 + 4 * is_lead) * (1 + 4 * in_article)
        return is_lead or in_article or not articles, prose_scores[element] * weight

    return max(prose_scores, key=score_container, default=None)


def _parts(
    page: Page,
    main_container: Element,
    opening_blocks: dict[Element, list[Block]],
    headline_ancestors: set[Element],
    boilerplate: set[Element],
) -> Iterator[Element]:
    """Yield the main container and the siblings that share its signature or continue its prose.

    Continuations are included only if they fall under a shared headline, or if the main container
    holds just a headline and a lead paragraph.
    """
    yield main_container
    if main_container.names or main_container.tag == "section":
        yield from (
            element
            for element in page.elements
            if _element_signature(element) == _element_signature(main_container)
        )
    paragraph_count = sum(
        element.box is main_container and element.tag == "p"
        for element in page.elements
    )
    if main_container.box not in headline_ancestors or main_container.box.tag in (
        "html",
        "body",
    ):
        return
    if main_container in headline_ancestors and paragraph_count > 1:
        return
    for element in page.elements[page.elements.index(main_container) + 1 :]:
        if (
            element.box is main_container.box
            and element in opening_blocks
            and element not in boilerplate
        ):
            first = opening_blocks[element][0]
            if not (_is_prose(first) and element in (first.element, first.element.box)):
                return
            yield element


def _find_inserts(page: Page, main_container: Element | None) -> set[Element]:
    """Return the subtrees of the main container's child divs if its paragraphs outnumber them."""
    children = [element for element in page.elements if element.box is main_container]
    divs = [element for element in children if element.tag == "div"]
    return _collect_subtrees(
        page, divs if sum(e.tag == "p" for e in children) > len(divs) else []
    )


def _find_enclosing_article(element: Element | None) -> Element | None:
    return next(
        (ancestor for ancestor in _ancestors(element) if ancestor.tag == "article"),
        None,
    )


def _element_signature(element: Element) -> tuple[Element | None, str, str]:
    return element.box, element.tag, element.names


def _is_prose(block: Block) -> bool:
    is_paragraph = block.element.tag == "p" or len(block.text) > _SHORT_TEXT_LENGTH
    return (
        is_paragraph and block.link_share < 0.5 and block.element.tag not in _HEADINGS
    )


def _prose_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _get_blocks_outside(page: Page, elements: set[Element]) -> list[Block]:
    return [block for block in page.blocks if block.element not in elements]


def _ancestors(element: Element | None) -> Iterator[Element]:
    """Yield the element itself, then its ancestors up to the root."""
    while element:
        yield element
        element = element.box


def _collect_subtrees(page: Page, roots: Iterable[Element]) -> set[Element]:
    """Return `roots` and all their descendants."""
    subtree_elements = set(roots)
    for element in page.elements:
        if element.box in subtree_elements:
            subtree_elements.add(element)
    return subtree_elements
