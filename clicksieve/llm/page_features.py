"""Per-node feature extraction for HTML pages. Feature weights are learned by a fitted model."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache

from clicksieve.llm.dom import HEADINGS, Node, Page

# Tags, heading text, and class/id/role keywords that sites commonly use to mark page sections.
_BOILERPLATE_TAGS = {
    "aside",
    "dialog",
    "fieldset",
    "footer",
    "form",
    "menu",
    "nav",
    "search",
}
_BOILERPLATE_WORDS = re.compile(
    r"\b(?:ads?|ad(?:box|slot|sense|unit|sbygoogle)|advert\w*|alert\w*|author|banner|bio|breadcrumbs?|byline|comments?"
    r"|commentlist|complementary|consent|contentinfo|cookies?\w*|copyright|cta|dialog|disclaimer|discussion|disqus"
    r"|foot|footer|gdpr|legal|login|menus?|menubar|meta|modal|nav|navbar|navigation|newsletter|notice|notification"
    r"|overlay|pager|pagination|paywall|popular|popup|promo\w*|rail|recommend\w*|related|repl(?:y|ies)|respon(?:d|ses?)"
    r"|search|shar(?:e|ing)|side|sidebar|signup|skip|social|sponsor\w*|subscri\w+|tags|teasers?|toolbar|topbar"
    r"|trending|widgets?"
    r"|anuncios?|anzeigen?|comentarios?|commentaires?|kommentare?|publicidad|publicite|werbung)\b"
)
_BOILERPLATE_TITLE = re.compile(
    r"(?:\d+ |reader |user )?(?:[ck]omm?ent(?:s|are|aires|arios)?|replies|responses|leave a (?:comment|reply)"
    r"|advertisement|sponsored|most (?:popular|read)|(?:more|related|recommended)(?: articles| news| posts| stories)?)"
    r"(?: \(\d+\)|:)?",
    re.IGNORECASE,
)
_WRAPPER_TAGS = {"article", "div", "form", "section", "table", "td"}
_HEADER_WORDS = re.compile(r"\b(?:head|header|masthead)\b")
_ARTICLE_WORDS = re.compile(r"\b(?:article|entry|post|story)\b")
_MAIN_WORDS = re.compile(r"\b(?:content|main)\b")
# Modifier classes such as "has-sidebar" or "tag-social" do not identify the element's own role.
_QUALIFIER = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_WORD_BREAK = re.compile(r"[^A-Za-z]+|(?<=[a-z])(?=[A-Z])")

# Blocks that appear within body text, as opposed to containers around it.
_FLOW_TAGS = HEADINGS | {
    "blockquote",
    "dd",
    "dl",
    "dt",
    "figcaption",
    "figure",
    "li",
    "ol",
    "p",
    "pre",
    "text",
    "ul",
}
_FLOW_AND_TABLE_TAGS = _FLOW_TAGS | {"table", "tbody", "td", "th", "thead", "tr"}

# A block containing an input field is treated as a form if it has fewer characters than this.
_MAX_FORM_CHARS = 400

NUM_EDGE_KINDS = 4


def extract_node_features(page: Page) -> tuple[list[list[str]], list[int]]:
    """Return each node's features and its parent edge kind (text or element, same or different zone)."""
    nodes = page.nodes
    char_counts = _totals(nodes, [len(node.text) for node in nodes])
    link_char_counts = _totals(nodes, [node.link_chars for node in nodes])
    roles = [
        (
            "margin"
            if _has_boilerplate_title(node) or _is_form_like(node, length)
            else _classify_role(node.tag, node.names)
        )
        for node, length in zip(nodes, char_counts)
    ]
    headline = _find_headline(page, _assign_zones(nodes, roles))
    zones = _assign_zones(nodes, _refine_roles(headline, nodes, roles))

    in_item = _subtree_mask(
        nodes, _find_repeated_items(nodes, char_counts) - set(_get_ancestors(headline))
    )
    prose_lengths = [
        (
            0
            if zone in ("margin", "head")
            or is_item
            or 2 * node.link_chars > len(node.text)
            else len(node.text)
        )
        for node, zone, is_item in zip(nodes, zones, in_item)
    ]
    paragraphs = _find_enclosing_paragraphs(nodes)
    body = _find_densest_element(paragraphs, prose_lengths)
    lead = _find_lead_paragraph(nodes, headline or body, prose_lengths)
    container = _find_common_ancestor(headline, lead)
    in_body, in_container, in_headline = (
        _subtree_mask(nodes, {node}) for node in (body, container, headline)
    )
    total_prose = sum(prose_lengths)
    zones_with_prose = {zone for zone, length in zip(zones, prose_lengths) if length}
    content_zone = next(
        (zone for zone in ("story", "main") if zone in zones_with_prose), ""
    )
    container_fit = (
        _headline_container_feature(
            nodes,
            container,
            headline,
            char_counts[container.number] - link_char_counts[container.number],
        )
        if container
        else "none"
    )

    features, edge_kinds = [], []
    for i, node in enumerate(nodes):
        block, zone = node.parent if node.text else node, zones[i]
        position = (
            "headline"
            if in_headline[i]
            else "before" if i < (headline or body).number else "after"
        )
        location = f"{position}/{container_fit}/{in_container[i]:d}"
        link_density_bin = 3 * link_char_counts[i] // (char_counts[i] + 1)
        if node.text:
            is_unrelated = (
                not lead
                or zone == "margin"
                or container_fit == "tight"
                and not in_container[i]
            )
            lead_proximity = (
                "none"
                if is_unrelated
                else _lead_proximity_feature(paragraphs[i], paragraphs[lead.number])
            )
            parent_idx = (block.parent or block).number
            node_features = [
                f"text in {block.tag}/{lead is not None and block.tag == lead.parent.tag:d}",
                f"text zone={zone}",
                f"text zone={zone}/{content_zone}",
                f"text zone={zone}/{position}/{block.tag in HEADINGS:d}",
                f"text size={min(char_counts[i].bit_length() // 2, 4)}/{zone == 'story':d}{in_container[i] or in_body[i]:d}",
                f"text links={link_density_bin}{3 * link_char_counts[parent_idx] // (char_counts[parent_idx] + 1)}/{block.tag == 'p':d}",
                f"text item={in_item[i]:d}/{zone == 'story':d}{in_container[i]:d}",
                f"text where={location}/{in_body[i]:d}{in_container[body.number]:d}",
                f"text where={location}/{zone}",
                f"text alone={0 < prose_lengths[i] == total_prose:d}",
                f"text leads={node is lead:d}/{container_fit}/{in_body[i]:d}",
                f"text where={location}/{lead_proximity}",
                f"text kinship={lead_proximity}/{position}/{i == len(nodes) - 1:d}",
            ]
        else:
            node_features = [
                f"block role={roles[i]}",
                f"block links={link_density_bin}/{len(node.children) > 1:d}{char_counts[i] > 0:d}",
            ]
        features.append(node_features)
        edge_kinds.append(
            2 * bool(node.text)
            + (node.parent is not None and zone != zones[node.parent.number])
        )
    return features, edge_kinds


@lru_cache(maxsize=4096)
def _classify_role(tag: str, names: str) -> str:
    words = (
        _WORD_BREAK.sub(" ", _QUALIFIER.sub("", names)).lower()
        if tag not in HEADINGS
        else ""
    )
    if tag == "body":
        return ""
    if tag in _BOILERPLATE_TAGS or tag != "main" and _BOILERPLATE_WORDS.search(words):
        return "margin"
    if tag == "header" or _HEADER_WORDS.search(words):
        return "head"
    if tag == "article" or _ARTICLE_WORDS.search(words):
        return "story"
    return "main" if tag == "main" or _MAIN_WORDS.search(words) else ""


def _find_leading_heading(node: Node) -> Node | None:
    """Return the text node of the heading that an element starts with, if any."""
    first_child = (
        node.children[0] if node.children and node.tag not in ("root", "body") else None
    )
    return (
        first_child.children[0]
        if first_child and first_child.tag in HEADINGS and first_child.children
        else None
    )


def _has_boilerplate_title(node: Node) -> bool:
    title = _find_leading_heading(node)
    return bool(title and _BOILERPLATE_TITLE.fullmatch(title.text))


def _is_form_like(node: Node, char_count: int) -> bool:
    return (
        node.has_input
        and node.tag in ("div", "section")
        and char_count < _MAX_FORM_CHARS
    )


def _find_teasers(articles: set[Node]) -> set[Node]:
    """Return the articles whose titles are mostly link text, provided there are at least two."""
    teasers = {
        node
        for node in articles
        if (title := _find_leading_heading(node))
        and 2 * title.link_chars > len(title.text)
    }
    return teasers if len(teasers) > 1 else set()


def _assign_zones(nodes: list[Node], roles: list[str]) -> list[str]:
    """Propagate roles down the tree to assign each node a zone.

    Boilerplate ("margin") applies to all descendants. Article headers get a different zone from the site header.
    """
    zones = [""]
    for node in nodes[1:]:
        parent_zone = zones[node.parent.number]
        role = roles[node.number]
        if "margin" in (parent_zone, role):
            zones.append("margin")
        elif role == "head" and parent_zone in ("story", "main"):
            zones.append("story head")
        else:
            zones.append(
                role or parent_zone if parent_zone in ("", "main") else parent_zone
            )
    return zones


def _totals(nodes: list[Node], values: list[int]) -> list[int]:
    for node in reversed(nodes[1:]):
        values[node.parent.number] += values[node.number]
    return values


def _subtree_mask(nodes: list[Node], roots: set[Node | None]) -> list[bool]:
    mask = [nodes[0] in roots]
    for node in nodes[1:]:
        mask.append(mask[node.parent.number] or node in roots)
    return mask


def _get_ancestors(node: Node | None) -> list[Node]:
    path = []
    while node:
        path.append(node)
        node = node.parent
    return path


def _find_headline(page: Page, zones: list[str]) -> Node | None:
    """Return the heading most likely to be the article's headline, or None if none scores high enough."""

    def score_heading(leaf: Node) -> int:
        prefix, title = leaf.text[:40], page.title[:400]
        similarity = (prefix in title) * (
            2 + title.startswith(prefix) + (2 * len(leaf.text) > len(title))
        )
        return (
            3 * (leaf.parent.tag == "h1")
            + similarity
            + {"margin": -4, "head": -2, "": 0}.get(zones[leaf.number], 1)
        )

    best = max(
        (node for node in page.nodes if node.text and node.parent.tag in HEADINGS),
        key=score_heading,
        default=None,
    )
    return (
        best.parent
        if best and score_heading(best) > 1 + 2 * (best.link_chars > 0)
        else None
    )


def _refine_roles(
    headline: Node | None, nodes: list[Node], roles: list[str]
) -> list[str]:
    """Return the roles adjusted for the detected headline.

    A wrapper containing the headline and most of the non-boilerplate text is not boilerplate, regardless of its
    markup (e.g. a form around the whole page). If the headline is inside an ``article`` element, the other
    ``article`` elements are treated as teasers or comments.
    """
    roles, ancestors, contains_article = list(roles), _get_ancestors(headline), False
    wrappers = _get_ancestors(
        next((node for node in nodes if node.tag == "main"), None)
    )
    in_boilerplate = _subtree_mask(
        nodes,
        {node for node, role in zip(nodes, roles) if role == "margin"}.difference(
            ancestors
        ),
    )
    char_counts = _totals(
        nodes,
        [
            0 if is_boilerplate else len(node.text)
            for node, is_boilerplate in zip(nodes, in_boilerplate)
        ],
    )
    for node in ancestors:
        contains_article |= node.tag == "article"
        if contains_article or 2 * char_counts[node.number] > char_counts[0]:
            wrappers.append(node)
    for node in wrappers:
        if roles[node.number] in ("margin", "head") and node.tag in _WRAPPER_TAGS:
            roles[node.number] = "story" if node.tag == "article" else ""
    other_articles = {
        node for node in nodes if headline and node.tag == "article"
    }.difference(ancestors)
    for node in other_articles if contains_article else _find_teasers(other_articles):
        roles[node.number] = "margin"
    return roles


def _find_repeated_items(nodes: list[Node], char_counts: list[int]) -> set[Node]:
    """Find blocks that share a sibling's structure and include a short line, as comments and teasers do."""
    items = set()
    for parent in (node for node in nodes if len(node.children) > 1):
        signatures = {
            child: (
                child.tag,
                tuple(grandchild.tag for grandchild in child.children[:2]),
            )
            for child in parent.children
            if len(child.children) > 1
            and (
                child.tag not in _FLOW_AND_TABLE_TAGS
                or child.tag == "li"
                and child.children[1].tag in ("div", "p")
            )
            and child.children[0].tag not in ("h1", "h2", "h3")
            and any(
                0 < char_counts[grandchild.number] < 50 and grandchild.tag != "p"
                for grandchild in child.children
            )
        }
        signature_counts = Counter(signatures.values())
        items.update(
            child
            for child, signature in signatures.items()
            if signature_counts[signature] > 1
        )
    return items


def _find_enclosing_paragraphs(nodes: list[Node]) -> list[Node]:
    """Return the outermost paragraph, list or single-child wrapper enclosing each node."""
    paragraphs = [nodes[0]]
    for node in nodes[1:]:
        parent = node.parent
        is_inside_text = (
            parent.tag in _FLOW_TAGS
            or len(parent.children) == 1
            and parent.tag not in _FLOW_AND_TABLE_TAGS
        )
        paragraphs.append(
            paragraphs[parent.number] if is_inside_text and parent.parent else node
        )
    return paragraphs


def _find_densest_element(paragraphs: list[Node], prose_lengths: list[int]) -> Node:
    """Return the element whose direct child paragraphs contain the most prose."""
    totals = Counter({paragraphs[0]: 0})
    for paragraph, length in zip(paragraphs, prose_lengths):
        if length:
            totals[paragraph.parent] += length
    return totals.most_common(1)[0][0]


def _find_lead_paragraph(
    nodes: list[Node], start: Node, prose_lengths: list[int]
) -> Node | None:
    """Return the first prose paragraph at or after ``start``."""
    for node in nodes[start.number :]:
        if (
            prose_lengths[node.number]
            and node.parent.tag not in HEADINGS
            and (node.parent.tag == "p" or len(node.text) >= 50)
        ):
            return node
    return None


def _find_common_ancestor(first: Node | None, second: Node | None) -> Node | None:
    first_ancestors = set(_get_ancestors(first))
    return next(
        (node for node in _get_ancestors(second) if node in first_ancestors), None
    )


def _headline_container_feature(
    nodes: list[Node], container: Node, headline: Node, non_link_chars: int
) -> str:
    """Classify how tightly the headline's container fits the article.

    A container that starts with the headline likely ends with the article, unless it holds only a tagline.
    """
    if any(node.text for node in nodes[container.number : headline.number]):
        return "loose"
    return "tight" if non_link_chars > 120 else "thin"


def _lead_proximity_feature(paragraph: Node, lead: Node) -> str:
    """Encode a paragraph's DOM proximity to the lead paragraph and whether it has prose-like markup."""
    parent = paragraph.parent
    lead_parent = lead.parent
    parents_match = parent.parent is lead_parent.parent and (
        parent.tag,
        parent.names,
    ) == (lead_parent.tag, lead_parent.names)
    is_prose_like = paragraph.tag in _FLOW_TAGS or (paragraph.tag, paragraph.names) == (
        lead.tag,
        lead.names,
    )
    return f"{'beside' if parent is lead_parent else 'in twin' if parents_match else 'elsewhere'}/{is_prose_like:d}"
