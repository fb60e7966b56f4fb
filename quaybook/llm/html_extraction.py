"""Extract the main text of web pages by minimum-cut labelling.

Each block of a page is a graph node. A logistic classifier estimates its log-odds of being content from text
features, layout features and the tokens in its elements' class names. Positive log-odds become capacity from the
source, and negative log-odds become capacity to the sink. Smoothness edges penalise different labels on blocks that
are consecutive or close in the DOM tree. Maximum flow then finds the minimum-cost labelling, so a short heading is
kept with its paragraphs and a long notice is dropped with its menu.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from math import exp, sumprod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quaybook.llm.batches import decode_texts, with_computed_columns
from quaybook.llm.html_blocks import parse_blocks, extract_stems
from quaybook.llm.html_layout import BlockFeatures, PageLayout
from quaybook.llm.logistic import fit_logistic
from quaybook.llm.min_cut import source_side
from quaybook.llm.tables import bounded_stratified_sample, store, deterministic_uniform

SAMPLE_PAGES = 1000
SAMPLE_BLOCKS_PER_CLASS = 5000
MAX_LEARNED_NAMES = 300

# Prior content log-odds for each feature and for common class-name tokens. Fitting starts from these values.
PRIOR_WEIGHTS = BlockFeatures(
    constant=-2.0,
    log_words=1.2,
    ends_sentence=0.7,
    link_share=-3.5,
    is_heading=1.5,
    is_headline=6.0,
    in_body=2.0,
    outside_body=-4.5,
    in_furniture=-10.0,
    in_titled_section=4.0,
    in_signed_record=-6.0,
    in_box_of_its_own=-1.5,
)
_PRIOR_WORDS_BY_LOG_ODDS = {
    -11.0: "comment disqus replies reply respond",
    -7.5: """ad ads adsbygoogle advert breadcrumb consent cookie footer gdpr masthead menu menubar modal nav navbar
        navigation newsletter pager pagination popup promo sidebar signup sponsor subscribe toolbar topbar""",
    -4.5: """alert aside banner copyright dialog discussion form header login notice recommended related search share
        sharing social widget""",
    1.0: "article content entry main post prose story",
}
PRIOR_NAME_WEIGHTS = {
    stem: log_odds
    for log_odds, words in _PRIOR_WORDS_BY_LOG_ODDS.items()
    for stem in sorted(extract_stems(words))
}

# The combined log-odds of a block's class-name tokens are clipped to this range.
_NAME_WEIGHT_BOUNDS = (-11.0, 1.0)
_INLINE_LOG_ODDS = -6.0
# Regularisation strength towards the priors, and the feature scale that relaxes it for class-name weights.
_PRIOR_STRENGTH, _NAME_FREEDOM = 50, 20
# Text that appears alongside at least this many distinct articles is treated as part of a site template.
_TEMPLATE_ARTICLES = 3
# Cut costs between consecutive blocks, and between blocks that are close in the DOM tree.
_ADJACENT = 0.2
_SAME_CONTAINER = 1.5
_SIBLING_CONTAINERS = 0.3
# Boundaries are likely where the markup changes: a markup log-odds difference of this size divides the cut cost by e.
_CONTRAST_LOG_ODDS = 2.5
_MARKUP_FEATURES = slice(BlockFeatures._fields.index("in_body"), None)
_CAPACITY_SCALE = 100

_EXAMPLES_SCHEMA = """blocks array<struct<
    text: string, is_content: boolean, features: array<double>, names: array<struct<stem: string, strength: double>>
>>, article string"""


@dataclass(frozen=True)
class BlockClassifier:
    """Content classifier with log-odds weights for block features and stemmed class-name tokens."""

    weights: BlockFeatures = PRIOR_WEIGHTS
    names: Mapping[str, float] = field(default_factory=PRIOR_NAME_WEIGHTS.copy)

    def layout(self, html: str) -> PageLayout:
        """Parse a page into blocks, splitting out inline elements whose class names strongly indicate boilerplate."""
        return PageLayout(
            *parse_blocks(
                html, lambda names: self._name_odds(names) < _INLINE_LOG_ODDS
            ),
            self._name_odds,
        )

    def labels(self, page: PageLayout) -> list[bool]:
        """Return whether each block is content, according to the minimum cut."""
        unary_scores, markup_scores = [], []
        for features, names in page.described(self.names):
            name_score = self._name_odds(names, names.values())
            unary_scores.append(
                round(_CAPACITY_SCALE * (sumprod(self.weights, features) + name_score))
            )
            markup_scores.append(
                sumprod(self.weights[_MARKUP_FEATURES], features[_MARKUP_FEATURES])
                + name_score
            )
        edges = (
            (
                left,
                right,
                round(
                    _CAPACITY_SCALE
                    * cost
                    * exp(
                        -abs(markup_scores[left] - markup_scores[right])
                        / _CONTRAST_LOG_ODDS
                    )
                ),
            )
            for left, right, cost in _build_smoothness_edges(page)
        )
        return source_side(unary_scores, edges)

    def main_text(self, html: str, separator: str = " ") -> str:
        """Return the text of a page's content blocks, joined in document order."""
        page = self.layout(html)
        parts = []
        delimiter = None
        for block, is_content in zip(page.blocks, self.labels(page)):
            delimiter = (
                None if None in (delimiter, block.glue) else delimiter or block.glue
            )
            if is_content:
                parts += [separator if delimiter is None else delimiter, block.text]
                delimiter = ""
        return "".join(parts[1:])

    def _name_odds(
        self, names: Iterable[str], strengths: Iterable[float] | None = None
    ) -> float:
        log_odds = [self.names.get(name, 0.0) for name in names]
        total = sum(log_odds) if strengths is None else sumprod(log_odds, strengths)
        return min(max(total, _NAME_WEIGHT_BOUNDS[0]), _NAME_WEIGHT_BOUNDS[1])


def fit_block_classifier(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    blocks_per_class: int = SAMPLE_BLOCKS_PER_CLASS,
    max_learned_names: int = MAX_LEARNED_NAMES,
) -> BlockClassifier:
    """Fit the feature weights to a crawl, along with weights for its ``max_learned_names`` most common class tokens.

    No labelled pages are needed. Blocks are pseudo-labelled by the minimum cut under the prior weights, except that
    text in an element with class names is labelled boilerplate if it recurs alongside several distinct articles.
    This lets the model learn a site's adverts in any language. The sample is limited to twice ``blocks_per_class``
    blocks from about ``sample_pages`` pages. If it contains no blocks, the priors are returned unchanged.
    """
    prior = BlockClassifier()

    def build_examples(htmls: pa.Array) -> list[tuple]:
        results = []
        for page in map(prior.layout, decode_texts(htmls)):
            labelled = list(zip(page.blocks, prior.labels(page), page.described()))
            blocks = [
                (block.text, label, list(features), list(names.items()))
                for block, label, (features, names) in labelled
            ]
            article_texts = (
                text
                for text, label, _, names in blocks
                if label and all(strength < 1 for _, strength in names)
            )
            results.append((blocks, max(article_texts, key=len, default="")))
        return results

    sampled_pages = (
        pages.select("html")
        .filter(deterministic_uniform("html") * pages.count() <= sample_pages)
        .distinct()
    )
    blocks = with_computed_columns(
        sampled_pages, build_examples, _EXAMPLES_SCHEMA, "html"
    ).select(F.xxhash64("article").alias("article"), "blocks")
    blocks = store(
        blocks.select("article", F.inline("blocks")).withColumn(
            "text", F.xxhash64("text")
        )
    )
    article_counts = blocks.groupBy("text").agg(
        F.count_distinct("article").alias("articles")
    )
    is_template = (
        f"articles >= {_TEMPLATE_ARTICLES} AND exists(names, name -> name.strength = 1)"
    )
    labelled = blocks.join(article_counts, "text").withColumn(
        "is_content", F.expr(f"is_content AND NOT ({is_template})")
    )
    sample = sorted(
        bounded_stratified_sample(labelled, "is_content", blocks_per_class).collect()
    )
    return _fit_on_sample(sample, max_learned_names) if sample else prior


def extract_main_text(
    pages: DataFrame,
    classifier: BlockClassifier = BlockClassifier(),
    separator: str = " ",
) -> DataFrame:
    """Add a ``text`` column with the content blocks of each page's ``html``, joined in order by ``separator``.

    Character references are decoded, and whitespace within a block is collapsed to one space. Null, empty and
    boilerplate-only pages produce an empty string. Malformed markup is parsed best-effort, at any nesting depth.
    """

    def extract_batch(htmls: pa.Array) -> list[tuple]:
        return [
            (classifier.main_text(html, separator),) for html in decode_texts(htmls)
        ]

    return with_computed_columns(pages, extract_batch, "text string", "html")


def _fit_on_sample(sample: list[Row], max_learned_names: int) -> BlockClassifier:
    name_strengths = [dict(row["names"]) for row in sample]
    names = [
        name
        for name, _ in Counter(
            name for strengths in name_strengths for name in strengths
        ).most_common(max_learned_names)
    ]
    name_features = np.array(
        [[strengths.get(name, 0.0) for name in names] for strengths in name_strengths]
    )
    features = np.hstack(
        [[row["features"] for row in sample], _NAME_FREEDOM * name_features]
    )
    labels = np.array([row["is_content"] for row in sample], float)
    priors = np.array(
        [
            *PRIOR_WEIGHTS,
            *(PRIOR_NAME_WEIGHTS.get(name, 0.0) / _NAME_FREEDOM for name in names),
        ]
    )
    coefficients = fit_logistic(
        features, labels, np.ones(len(labels)), priors, _PRIOR_STRENGTH
    )
    weights, name_coefficients = np.split(coefficients, [len(PRIOR_WEIGHTS)])
    name_weights = dict(
        zip(
            names,
            np.clip(_NAME_FREEDOM * name_coefficients, *_NAME_WEIGHT_BOUNDS)
            .round(4)
            .tolist(),
        )
    )
    return BlockClassifier(
        BlockFeatures(*weights.round(4).tolist()), PRIOR_NAME_WEIGHTS | name_weights
    )


def _build_smoothness_edges(page: PageLayout) -> Iterator[tuple[int, int, float]]:
    """Yield edges to each block from the previous block on the page, in its container and in a sibling container."""
    last_position: dict[tuple[float, int], int] = {}
    for position, container in enumerate(page.containers()):
        if position:
            yield position - 1, position, _ADJACENT
        for cost, ancestor in (
            (_SAME_CONTAINER, container),
            (_SIBLING_CONTAINERS, page.elements[container].parent),
        ):
            if (cost, ancestor) in last_position:
                yield last_position[cost, ancestor], position, cost
            last_position[cost, ancestor] = position
