"""Compute text, layout and class-name features for the blocks of a page.

Layout features are relative to the page's *body*, the element that holds most of the content score, a weighted
measure of non-link text. This module only extracts features. The classifier, which weighs them, and the minimum cut
decide which blocks are content.
"""

from collections import Counter
from collections.abc import Callable, Container, Iterable
from functools import cached_property
from itertools import islice
from math import log1p
from typing import NamedTuple

from quaybook.llm.html_blocks import HEADING_TAGS, Block, Element

# Class names with log-odds below this threshold mark an element as likely boilerplate.
_BOILERPLATE_LOG_ODDS = -2.0
# Strength that class names retain when their element has most of the content score but no other content signal.
_OVERRIDE_SHARE = 0.55

# Tags that are part of a text, as opposed to containers of one.
_TEXT_TAGS = {
    *"p li ul ol dl dd dt pre blockquote figure figcaption".split(),
    *HEADING_TAGS,
}
# Lengths in characters: a short line such as a byline, a paragraph, and the cap on the length feature.
_LINE, _PARAGRAPH, _LONG = 50, 150, 320
_MAX_INHERITED_NAMES = 64


class BlockFeatures(NamedTuple):
    """A block's feature vector, excluding class names. Also used for the classifier's per-feature weights."""

    constant: float
    log_words: float
    ends_sentence: float
    link_share: float
    is_heading: float
    is_headline: float
    in_body: float
    outside_body: float
    in_furniture: float
    in_titled_section: float
    in_signed_record: float
    in_box_of_its_own: float


class _InheritedContext(NamedTuple):
    """Context that an element propagates to its descendants."""

    names: dict[str, float]
    in_body: bool = False
    furniture: float = 0.0
    titled: float = 0.0
    signed: float = 0.0


class PageLayout:
    """A page's blocks and their layout. ``score_names`` maps an element's class-name tokens to content log-odds."""

    def __init__(
        self,
        elements: list[Element],
        blocks: list[Block],
        score_names: Callable[[Iterable[str]], float],
    ):
        self.elements, self.blocks = elements, blocks
        self._odds = [
            score_names(element.names) if element.names else 0.0 for element in elements
        ]
        self._is_vouched = [
            element.tag in ("article", "main", "form")
            or any(score_names({name}) > 0 for name in element.names)
            for element in elements
        ]
        self._counts = self._totals((block.element, 1) for block in blocks)
        self._prose = self._totals((block.element, _prose(block)) for block in blocks)
        sibling_counts = Counter(
            element[:3] for element, count in zip(elements, self._counts) if count > 1
        )
        self._repeats = [
            (
                sibling_counts[element[:3]]
                if count > 1 and (element.classes or element.tag == "article")
                else 1
            )
            for element, count in zip(elements, self._counts)
        ]

    def described(
        self, known_names: Container[str] | None = None
    ) -> list[tuple[BlockFeatures, dict[str, float]]]:
        """Return each block's features and its nearest inherited class-name tokens, with strengths up to 1.

        If ``known_names`` is given, only those tokens are included.
        """
        contexts = self._settings(known_names)
        results = []
        for idx, block in enumerate(self.blocks):
            element = self.elements[block.element]
            context = contexts[block.element]
            lookahead_in_body = (
                contexts[other.element].in_body for other in self.blocks[idx : idx + 4]
            )
            is_standalone = (
                element.names
                and self._counts[block.element] == 1
                and element.tag not in (*_TEXT_TAGS, "td", "th")
            )
            features = BlockFeatures(
                constant=1.0,
                log_words=log1p(min(len(block.text), _LONG) / 6),
                ends_sentence=float(_ends_sentence(block)),
                link_share=block.link_share,
                is_heading=float(element.tag in HEADING_TAGS),
                is_headline=float(
                    idx == self._headline
                    and self._has_h1
                    and (any(lookahead_in_body) or not self._body)
                ),
                in_body=float(context.in_body),
                outside_body=float(self._body > 0 and not context.in_body),
                in_furniture=context.furniture,
                in_titled_section=context.titled,
                in_signed_record=context.signed,
                in_box_of_its_own=float(bool(is_standalone)),
            )
            results.append((features, context.names))
        return results

    def containers(self) -> list[int]:
        """Return, for each block, the index of the nearest enclosing element that contains multiple blocks."""
        nearest = [0]
        for idx, element in enumerate(self.elements[1:], 1):
            nearest.append(
                idx
                if self._counts[idx] > 1 and element.tag != "p"
                else nearest[element.parent]
            )
        return [nearest[block.element] for block in self.blocks]

    def _settings(self, known_names: Container[str] | None) -> list[_InheritedContext]:
        body = self.elements[self._body]
        contexts = [_InheritedContext({})]
        metadata_counts = self._totals(
            (block.element, 1) for block in self.blocks if _is_post_metadata(block)
        )
        for idx, element in enumerate(self.elements[1:], 1):
            # An article interrupted by an advert continues in a sibling with the same class.
            in_body = idx == self._body or (
                element.classes and element.tag != "article" and element[:3] == body[:3]
            )
            parent_context, strength = contexts[element.parent], self._strength(
                self._body if in_body else idx
            )
            names = parent_context.names
            if own_names := sorted(
                name
                for name in element.names
                if known_names is None or name in known_names
            ):
                own_strengths = {
                    name: max(strength, names.get(name, 0)) for name in own_names
                }
                names = dict(
                    islice(
                        (own_strengths | names | own_strengths).items(),
                        _MAX_INHERITED_NAMES,
                    )
                )
            is_likely_boilerplate = (
                element.is_furniture or self._odds[idx] < _BOILERPLATE_LOG_ODDS
            )
            section_score = 0.0 if is_likely_boilerplate else parent_context.titled
            post_score = parent_context.signed
            if self._counts[idx] > 1 and not element.is_furniture:
                first_block = self.blocks[self._firsts[idx]]
                if self.elements[first_block.element].tag in HEADING_TAGS:
                    is_section = parent_context.in_body and not parent_context.furniture
                    section_score = (
                        is_section
                        * min(1.0, self._prose[idx] / _PARAGRAPH)
                        / (2 if element.classes else 1)
                    )
                elif (
                    self._repeats[idx] > 1
                    and metadata_counts[idx]
                    and len(first_block.text) < _LINE
                    and element.tag != "tr"
                ):
                    post_score = max(
                        post_score, float(not self._holds_lead[element.parent])
                    )
            boilerplate_score = max(
                parent_context.furniture, element.is_furniture * strength
            )
            contexts.append(
                _InheritedContext(
                    names,
                    parent_context.in_body or bool(in_body),
                    boilerplate_score,
                    section_score,
                    post_score,
                )
            )
        return contexts

    def _strength(self, idx: int) -> float:
        """Return the weight given to an element's class names and tag.

        An element with most of the content score may be discounted, since it could just be the article's wrapper.
        """
        if self._shares[idx] <= 0.5:
            return 1.0
        if self._is_led_to(idx):
            return 0.0
        if self._is_vouched[idx] and not self._holds_lead[0]:
            return _PARAGRAPH / (_PARAGRAPH + self._prose[idx])
        return (
            _OVERRIDE_SHARE
            if self._counts[idx] > 1
            or (self._holds_lead[idx] and self._shares[idx] > 0.8)
            else 1.0
        )

    def _is_led_to(self, idx: int) -> bool:
        """Return whether an element has the lead paragraph, plus either the headline or a content tag or class."""
        return bool(
            self._holds_lead[idx]
            and (self._is_vouched[idx] or self._firsts[idx] <= self._headline)
        )

    @cached_property
    def _body(self) -> int:
        """The index of the element that contains the article, or 0 if no container qualifies.

        Among elements with over half of the content score, prefer an ``<article>``, then one that contains the
        headline, then one with content-like class names, then the innermost.
        """
        contains_headline = self._holding(self._headline if self._has_h1 else None)
        candidates = (
            (
                element.tag == "article",
                2 if contains_headline[idx] else self._odds[idx] > 0,
                idx,
            )
            for idx, element in enumerate(self.elements)
            if self._shares[idx] > 0.5
            and element.tag not in (*_TEXT_TAGS, "html", "body", "")
            and (self._counts[idx] > 1 or element.tag == "article" or element.names)
        )
        return max(candidates, default=(0,))[-1]

    @cached_property
    def _shares(self) -> list[float]:
        """Each element's share of the page's content score.

        Text in an article is upweighted, and repeated records count as one. Text under boilerplate class names is
        scored sublinearly, unless it leads on from the headline. Text in boilerplate elements counts only if the
        element could wrap the whole page, such as a form or an unclosed element.
        """
        subtree_scores = [0.0] * len(self.elements)
        propagated_scores = [0.0] * len(self.elements)
        for block in self.blocks:
            subtree_scores[block.element] += _prose(block)
        contains_headline = self._holding(self._headline if self._has_h1 else None)
        for idx in range(len(self.elements) - 1, 0, -1):
            element = self.elements[idx]
            score = subtree_scores[idx] / self._repeats[idx]
            if self._is_mute[idx]:
                score = 0.0
            elif element.tag in ("article", "main"):
                score *= 100 if contains_headline[idx] else 4
            elif element.is_furniture or self._odds[idx] < _BOILERPLATE_LOG_ODDS:
                score = (
                    score if self._is_led_to(idx) else min(score, 20 * score ** (1 / 3))
                ) / 2
            elif self._odds[idx] > 0:
                score *= 2
            propagated_scores[idx] = score
            subtree_scores[element.parent] += score
        shares = [1.0]
        for element, score in zip(self.elements[1:], propagated_scores[1:]):
            shares.append(
                score
                and shares[element.parent] * score / subtree_scores[element.parent]
            )
        return shares

    @cached_property
    def _is_mute(self) -> list[bool]:
        landmark_counts = self._totals(
            (idx, 1)
            for idx, element in enumerate(self.elements)
            if element.tag in ("h1", "main")
        )
        is_excluded = [False]
        for idx, element in enumerate(self.elements[1:], 1):
            may_wrap_page = element.tag == "form" or (
                landmark_counts[idx] and element.tag != "header"
            )
            is_excluded.append(
                is_excluded[element.parent]
                or (element.is_furniture and not may_wrap_page)
            )
        return is_excluded

    @cached_property
    def _headline(self) -> int | None:
        """The block index of the first highest-level heading outside boilerplate elements."""
        tags = (
            (self.elements[block.element].tag, idx, block.element)
            for idx, block in enumerate(self.blocks)
        )
        headings = (
            (tag, idx)
            for tag, idx, element_idx in tags
            if tag in HEADING_TAGS and not self._is_mute[element_idx]
        )
        return min(headings, default=(None, None))[1]

    @property
    def _has_h1(self) -> bool:
        return (
            self._headline is not None
            and self.elements[self.blocks[self._headline].element].tag == "h1"
        )

    @cached_property
    def _holds_lead(self) -> list[float]:
        """Whether each element contains the lead paragraph, the first prose block after the headline."""
        after_headline = (
            range(0)
            if self._headline is None
            else range(self._headline + 1, len(self.blocks))
        )
        candidates = (
            (idx, self.blocks[idx])
            for idx in after_headline
            if not self._is_mute[self.blocks[idx].element]
        )
        return self._holding(
            next(
                (
                    idx
                    for idx, block in candidates
                    if _prose(block) >= _LINE or _ends_sentence(block)
                ),
                None,
            )
        )

    @cached_property
    def _firsts(self) -> list[int]:
        first_blocks = [len(self.blocks)] * len(self.elements)
        for idx, block in enumerate(self.blocks):
            first_blocks[block.element] = min(first_blocks[block.element], idx)
        for idx in range(len(self.elements) - 1, 0, -1):
            first_blocks[self.elements[idx].parent] = min(
                first_blocks[self.elements[idx].parent], first_blocks[idx]
            )
        return first_blocks

    def _holding(self, block_idx: int | None) -> list[float]:
        return self._totals(
            [] if block_idx is None else [(self.blocks[block_idx].element, 1)]
        )

    def _totals(self, values: Iterable[tuple[int, float]]) -> list[float]:
        """Sum ``(element index, value)`` pairs over each element's subtree."""
        totals = [0.0] * len(self.elements)
        for idx, value in values:
            totals[idx] += value
        for idx in range(len(self.elements) - 1, 0, -1):
            totals[self.elements[idx].parent] += totals[idx]
        return totals


def _prose(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _ends_sentence(block: Block) -> bool:
    return block.text[-1] in ".!?。！？"


def _is_post_metadata(block: Block) -> bool:
    """Return whether a block looks like a post's date or reply link."""
    return len(block.text) < _LINE and (
        block.link_share > 0 or sum(map(str.isdigit, block.text)) > 2
    )
