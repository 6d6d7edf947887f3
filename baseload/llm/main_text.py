"""Main text extraction from web pages, using a decision tree to classify flat text blocks.

Features are the word counts and link densities of a block and its neighbours, plus the block's
position in the page structure.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from functools import cache
from itertools import compress
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from baseload.llm.decision_tree import Tree, fit_tree
from baseload.llm.html_blocks import HEADING_TAGS, PROSE_TAGS, Element, Page
from baseload.llm.labelled_pages import generate_labelled_pages
from baseload.llm.tasks import derive_columns
from baseload.llm.texts import prefix_sums, decode_strings

MAX_TRAINING_PAGES = 2_000

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_title",
    "is_heading",
    "is_paragraph",
    "is_prose",
    "in_furniture",
    "in_body",
    "body_is_page",
    "before_title",
    "link_blocks_since_title",
)

_TITLE_BONUS = 3
_MIN_MARKED_SHARE = 1 / 3


def extract_main_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Replace `html` with `text`, the article's blocks in page order, one per line. No shuffle.

    Removes menus, headers, footers, sidebars, notices, ads, forms, comments and hidden content.
    Character references are decoded, and whitespace within a block is collapsed to a single space.

    Null or empty pages, and pages without an article, produce an empty string. Pages are never
    truncated, and malformed HTML never raises. Returns one row per input row, including duplicates,
    so empty input produces an empty result. Other columns pass through, nulls included, except that
    an existing `text` column is overwritten.
    """
    tree = tree or default_block_tree()

    def extract_batch(column: pa.Array) -> list[list[str]]:
        return [
            extract_page_texts([Page(html) for html in decode_strings(column)], tree)
        ]

    return derive_columns(
        pages, extract_batch, "text string", ["html"], keep_sources=False
    )


def train_block_tree(labelled: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> Tree:
    """Collect up to `max_pages` rows of `html` and `main_text` and fit the block classifier.

    A block is labelled as content if it matches a line of the main text. Rows with nulls are
    dropped and the rest are sampled by hash. If no rows remain, the tree keeps every block.
    """
    pairs = labelled.select("html", "main_text").dropna()
    return _fit_block_tree(
        pairs.orderBy(xxhash64("html", "main_text")).limit(max_pages).collect()
    )


@cache
def default_block_tree() -> Tree:
    """Return the block classifier trained on the library's built-in labelled pages."""
    return _fit_block_tree(generate_labelled_pages())


def extract_page_texts(pages: list[Page], tree: Tree) -> list[str]:
    """Return the blocks classified as content for each page, joined by newlines."""
    predictions = tree.predict(
        np.vstack([compute_block_features(page) for page in pages])
    )
    page_masks = np.split(
        predictions, prefix_sums([len(page.blocks) for page in pages])[1:-1]
    )
    return [
        "\n".join(block.text for block in compress(page.blocks, is_content))
        for page, is_content in zip(pages, page_masks, strict=True)
    ]


def compute_block_features(page: Page) -> np.ndarray:
    """Return a feature matrix with one row per block and columns in `FEATURES` order."""
    if not page.blocks:
        return np.empty((0, len(FEATURES)))
    is_boilerplate = _flag_boilerplate(page)
    body = _find_article_element(page, is_boilerplate)
    has_semantic_markup = body.is_article or body.tag == "main" or any(is_boilerplate)
    body_is_page = (
        body.last - body.first == len(page.blocks) and not has_semantic_markup
    )
    stats = [
        (0, 0.0),
        *((block.words, block.link_density) for block in page.blocks),
        (0, 0.0),
    ]
    # An h1 that contains a link or is part of the boilerplate is usually the site name.
    headlines = (
        i for i, b in enumerate(page.blocks) if b.tag == "h1" and not b.link_density
    )
    title_indices = {i for i in headlines if not is_boilerplate[i]}
    first_title = min(title_indices, default=0)
    cum_links = prefix_sums(
        [block.link_density > 0.5 for block in page.blocks]
    ).tolist()
    return np.array(
        [
            (*stats[i + 1], *stats[i], *stats[i + 2])
            + (
                i in title_indices,
                block.tag in HEADING_TAGS,
                block.tag == "p",
                block.tag in PROSE_TAGS,
            )
            + (
                is_boilerplate[i],
                body.first <= i < body.last and not is_boilerplate[i],
                body_is_page,
            )
            + (i < first_title, cum_links[i] - cum_links[first_title])
            for i, block in enumerate(page.blocks)
        ]
    )


def _flag_boilerplate(page: Page) -> list[bool]:
    """Flag blocks marked up as boilerplate, ignoring markers on elements that wrap the article."""
    is_boilerplate = [block.inline_furniture for block in page.blocks]
    cum_words = prefix_sums([block.words for block in page.blocks]).tolist()
    cum_titles = prefix_sums([block.tag == "h1" for block in page.blocks]).tolist()
    flagged_until = 0
    for element in page.elements:
        start, stop = element.first, element.last
        if element.is_furniture and stop > flagged_until:
            has_most_words = 2 * (cum_words[stop] - cum_words[start]) > cum_words[-1]
            if (
                element.tag not in ("div", "form")
                or not has_most_words
                or cum_titles[stop] == cum_titles[start]
            ):
                is_boilerplate[start:stop], flagged_until = [True] * (
                    stop - start
                ), stop
    return is_boilerplate


def _find_article_element(page: Page, is_boilerplate: list[bool]) -> Element:
    """Return the most likely article element, scored by content words with a bonus for a title.

    Elements marked up as articles take precedence unless they contain little of the page's text.
    """
    content_words = [
        0.0 if flagged else block.words * (1 - block.link_density)
        for block, flagged in zip(page.blocks, is_boilerplate, strict=True)
    ]
    cum_words = np.r_[0, np.cumsum(content_words)].tolist()
    is_title = [
        b.tag == "h1" and words > 0
        for b, words in zip(page.blocks, content_words, strict=True)
    ]
    cum_titles = prefix_sums(is_title).tolist()

    def apply_title_bonus(element: Element, words: float) -> float:
        return words * _TITLE_BONUS ** (
            cum_titles[element.last] > cum_titles[element.first]
        )

    articles = (e for e in page.elements if e.is_article and e.tag not in PROSE_TAGS)
    scores = Counter(
        {
            element: cum_words[element.last] - cum_words[element.first]
            for element in articles
        }
    )
    if all(
        apply_title_bonus(*item) <= _MIN_MARKED_SHARE * cum_words[-1]
        for item in scores.items()
    ):
        scores, child_scores = Counter(), Counter()
        for block, words in zip(page.blocks, content_words, strict=True):
            scores[block.container] += words
        # A parent gains half its best child's score, or half their sum if the page has no title.
        # Elements spanning the whole page gain nothing if it has links not flagged as boilerplate.
        combine = max if cum_titles[-1] else add
        has_menu = any(
            not (words or flagged)
            for words, flagged in zip(content_words, is_boilerplate, strict=True)
        )
        for element in reversed(page.elements):
            if not has_menu or element.last - element.first < len(page.blocks):
                scores[element] += child_scores[element] / 2
            child_scores[element.container] = combine(
                child_scores[element.container], scores[element]
            )
    return max(scores, key=lambda element: apply_title_bonus(element, scores[element]))


def _fit_block_tree(labelled: Iterable[tuple[str, str]]) -> Tree:
    features = [np.empty((0, len(FEATURES)))]
    labels = []
    for html, main_text in labelled:
        page, content_lines = Page(html), set(main_text.split("\n"))
        features.append(compute_block_features(page))
        labels += [block.text in content_lines for block in page.blocks]
    return fit_tree(np.vstack(features), np.array(labels, bool))
