"""Per-node feature and label extraction from HTML pages for the content model."""

import re
from collections.abc import Iterable
from operator import attrgetter

import numpy as np

from ledgermill.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from ledgermill.llm.html_tree import ROOT, TEXT, Node, parse_page
from ledgermill.llm.tree_model import Forest

# A frame is a container that holds both the article and other elements.
FRAME, CONTENT, BOILERPLATE = STATES = range(3)
LABEL_ATTRIBUTE = "data-content"

# Element roles by tag name.
TAG_ROLES = {
    "page": ROOT,
    "text": TEXT,
    "box": "center details div hgroup section",
    "paragraph": "blockquote caption figcaption figure p pre summary",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "dl ol table tr ul",
    "item": "dd dt li td th",
    "article": "article",
    "main": "main",
    "header": "header",
    "furniture": "address aside dialog fieldset footer form legend menu nav",
}
# Element roles by common keywords in the class, id, role or itemprop attribute.
NAMED_ROLES = {
    "article": "article articlebody body content entry main post prose story text",
    "header": "head header hd masthead top topbar",
    "furniture": """banner bottom breadcrumb complementary contentinfo copyright crumb foot footer
        ft legal menu nav navbar navigation pager pagination rail side sidebar toolbar widget
        alert consent cookie dialog disclaimer gdpr modal notice notification overlay popup
        ad adsbygoogle advert advertisement advertising promo sponsor sponsored
        byline form login meta more newsletter popular recommended related search share sharing
        signup social subscribe tag teaser trending""",
    "comments": "comment commentlist discussion disqus feedback replies reply respond response",
}
# Element roles by common phrases in the leading heading or aria-label.
CAPTIONED_ROLES = {
    "furniture": "ads?|advertisements?|sponsored( content| links)?|share this|newsletter"
    "|(related|recent|popular|more) (articles|posts|stories)|anzeige|publicité|publicidad",
    "comments": "(reader |user )?comments?|replies|leave a (comment|reply)"
    "|kommentare?|commentaires?|comentarios?",
}
NOTICE_PATTERN = (
    "©|cookie|rights reserved|privacy|advertis|sponsored|subscribe|newsletter|sign in"
)

_ROLES = list(TAG_ROLES)
_TAG_TO_ROLE = {
    tag: _ROLES.index(role) for role, tags in TAG_ROLES.items() for tag in tags.split()
}
_WORD_TO_BIT = {
    word: 1 << bit
    for bit, words in enumerate(NAMED_ROLES.values())
    for word in words.split()
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_NOTICE = re.compile(NOTICE_PATTERN)
_NAME_WORD = re.compile("[a-z]+")
# Modifier classes describe an element's contents or category rather than its role.
_MODIFIER_RE = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_CAMEL_CASE_BOUNDARY_RE = re.compile("(?<=[a-z]{2})(?=[A-Z][a-z]{2})")
_CAPTION_PATTERNS = {
    1
    << list(NAMED_ROLES).index(role): re.compile(
        rf"[\W\d]*+({pattern})[\W\d]*", re.IGNORECASE
    )
    for role, pattern in CAPTIONED_ROLES.items()
}
_MAX_NOTICE_CHARS = 300
# Headline weight when choosing the core: the element with the most prose in its child paragraphs.
_HEADLINE_CHARS = 200


class PageNodes:
    """Flattened nodes of one or more pages. Page i spans nodes `bounds[i]:bounds[i + 1]`."""

    def __init__(self, pages: Iterable[str | None]):
        trees = [parse_page(html) for html in pages]
        self.nodes = [node for tree in trees for node in tree]
        self.bounds = lengths_to_offsets([len(tree) for tree in trees])
        self.page = offsets_to_row_indices(self.bounds)
        root = self.bounds[self.page]
        self.forest = Forest(
            np.maximum(self._column("parent"), 0) + root, self._column("depth")
        )

        role_ids = np.array([_TAG_TO_ROLE[node.tag] for node in self.nodes])
        role_masks = np.array(
            [_name_role_mask(node) if node.attributes else 0 for node in self.nodes]
        )
        self.tagged = {name: role_ids == role_id for role_id, name in enumerate(_ROLES)}
        self._name_by_headings(role_masks)
        self.named = {
            name: role_masks >> bit & 1 > 0 for bit, name in enumerate(NAMED_ROLES)
        }
        has_boilerplate_name = self.named["furniture"] | self.named["comments"]
        self.is_furniture = self.tagged["furniture"] | has_boilerplate_name
        self.is_header = self.tagged["header"] | self.named["header"]

        own_chars = np.array([len(node.text) for node in self.nodes])
        self.chars = self.forest.sum_below(own_chars)
        self.prose = self.chars - self.forest.sum_below(self._column("link_chars"))
        self.link_share = 1 - (self.prose + 1) / (self.chars + 1)
        self.say = own_chars / np.maximum(self.chars[root], 1)

    def features(self) -> np.ndarray:
        """Return per-node features: role, subtree text statistics and position in the page."""
        subtree_sum = self.forest.sum_below
        inherit = self.forest.inherit
        root = self.bounds[self.page]
        is_semantic = (self.tagged["article"] | self.tagged["main"]) & (self.prose > 0)
        is_article = (is_semantic | self.named["article"]) & ~self.is_furniture
        # Downweight text inside likely boilerplate and upweight text inside an article.
        weight = 0.1 ** inherit(self.is_furniture) * 0.1 ** inherit(
            self.named["comments"]
        )
        weight *= 4.0 ** inherit(is_article) * 0.5 ** inherit(self.is_header)
        headline = self._best_of_page(
            self.tagged["headline"] * weight * (1.1 - self.link_share)
        )
        # Treat a headline immediately before its article as a title, unless it is the site name.
        is_site_name = (inherit(self.is_header) & ~inherit(is_article)) | (
            self.link_share > 0.5
        )
        title = self._just_before(headline & ~is_site_name, is_article)
        headline &= ~title
        is_paragraph = self.tagged["text"] | self.tagged["paragraph"]
        text_scores = self.prose * is_paragraph + _HEADLINE_CHARS * headline
        container_scores = np.bincount(self.forest.parent, text_scores, len(root))
        core = self._best_of_page(container_scores * weight * ~is_paragraph)

        notice_chars = [len(n.text) if _is_notice(n.text) else 0 for n in self.nodes]
        lacks_article = (subtree_sum(is_semantic)[root] > 0) & (
            subtree_sum(is_semantic) == 0
        )
        has_headline = subtree_sum(headline) > 0
        has_core = subtree_sum(core) > 0
        headline_cumsum = np.cumsum(headline)
        columns = [
            np.ones(len(root)),
            *self.tagged.values(),
            self.is_furniture,
            self.is_header,
            self.named["comments"],
            is_article,
            inherit(is_article),
            inherit(self.is_header),
            lacks_article & ~inherit(is_semantic),
            self.link_share,
            self.link_share > 0.6,
            np.minimum(np.log1p(self.prose) / 6, 1),
            self.prose / np.maximum(self.prose[root], 1),
            subtree_sum(np.array(notice_chars)) / np.maximum(self.chars, 1),
            np.minimum(
                100 * subtree_sum(self._column("controls")) / (self.chars + 1), 1
            ),
            has_headline,
            inherit(headline),
            inherit(np.bincount(self.forest.parent, headline, len(root)) > 0),
            (headline_cumsum == headline_cumsum[root])
            & has_headline[root]
            & ~has_headline,
            inherit(title),
            subtree_sum(title * self.chars) / np.maximum(self.chars, 1),
            has_core,
            has_core & has_headline,
            inherit(core),
        ]
        return np.array(columns, float).T

    def allowed_states(self) -> np.ndarray:
        """Return a mask of allowed states per node: one if its label is known, otherwise all.

        A `data-content="yes"` or `"no"` attribute labels an element and its descendants, and the
        rest of that page is boilerplate. A page without these attributes is weakly labelled if it
        has exactly one `article` element and that element contains the headline. In that case,
        only the article's plain paragraphs and headings are labelled as content.
        """
        subtree_sum = self.forest.sum_below
        inherit = self.forest.inherit
        root = self.bounds[self.page]
        state_map = {"yes": CONTENT, "no": BOILERPLATE}
        labels = np.array(
            [state_map.get(n.attributes.get(LABEL_ATTRIBUTE), 0) for n in self.nodes]
        )
        is_labelled = subtree_sum(labels)[root] > 0

        article = self.tagged["article"] & (
            subtree_sum(self.tagged["article"])[root] == 1
        )
        article &= (subtree_sum(self.tagged["headline"]) > 0) & ~is_labelled
        is_plain = sum(
            self.tagged[role] for role in ("text", "paragraph", "headline", "heading")
        )
        is_plain = (
            (is_plain > 0)
            & (self.link_share < 0.3)
            & [not n.attributes for n in self.nodes]
        )
        is_ambiguous = inherit(inherit(article) & ~article & ~is_plain)

        labels[article] = CONTENT
        state = inherit(labels)
        state[(state == FRAME) & (subtree_sum(labels == CONTENT) == 0)] = BOILERPLATE
        is_known = (subtree_sum(labels)[root] > 0) & ~is_ambiguous & (self.chars > 0)
        return (state[:, None] == np.array(STATES)) | ~is_known[:, None]

    def _name_by_headings(self, role_masks: np.ndarray) -> None:
        """Add the roles implied by each container's leading heading to `role_masks` in place."""
        containers = np.flatnonzero(
            self.tagged["box"][:-2]
            & self.tagged["heading"][1:-1]
            & self.tagged["text"][2:]
        )
        for idx in containers[
            self.forest.parent[containers + 1] == containers
        ].tolist():
            role_masks[idx] |= _caption_role_mask(self.nodes[idx + 2].text)

    def _just_before(self, mask: np.ndarray, is_target: np.ndarray) -> np.ndarray:
        """Filter `mask` to nodes whose text immediately precedes a target on the same page."""
        offsets = np.cumsum(self.chars * self.tagged["text"] + self.tagged["page"])
        return mask & np.isin(
            offsets + self.chars, offsets[is_target & (self.chars > 0)]
        )

    def _column(self, name: str) -> np.ndarray:
        return np.fromiter(map(attrgetter(name), self.nodes), np.int64, len(self.nodes))

    def _best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """Return a mask of each page's first top-scoring node, if its score is positive."""
        best = np.lexsort([-scores, self.page])[self.bounds[:-1]]
        return (np.bincount(best, minlength=len(scores)) > 0) & (scores > 0)


def _name_role_mask(node: Node) -> int:
    mask = (
        _caption_role_mask(label) if (label := node.attributes.get("aria-label")) else 0
    )
    names = " ".join(
        node.attributes.get(attribute, "") for attribute in _NAMING_ATTRIBUTES
    )
    for word in _NAME_WORD.findall(
        _CAMEL_CASE_BOUNDARY_RE.sub(" ", _MODIFIER_RE.sub("", names)).lower()
    ):
        mask |= _WORD_TO_BIT.get(word) or _WORD_TO_BIT.get(word.removesuffix("s"), 0)
    return mask


def _caption_role_mask(caption: str) -> int:
    return sum(
        bit for bit, pattern in _CAPTION_PATTERNS.items() if pattern.fullmatch(caption)
    )


def _is_notice(text: str) -> bool:
    return 0 < len(text) <= _MAX_NOTICE_CHARS and bool(_NOTICE.search(text.lower()))
