"""Train the block classifier on labelled pages and use it to extract main text at scale."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boomgate.llm.maintext.blocks import Page
from boomgate.llm.maintext.crf import LinearChainCRF, fit_crf
from boomgate.llm.maintext.features import FEATURE_BITS, FEATURES, block_features
from boomgate.llm.maintext.primer import generate_synthetic_pages
from boomgate.llm.tasks import Columns, with_computed_columns
from boomgate.storage.scratch import Scratch

# Boilerplate has three states so that the CRF can learn that an article starts once and ends once.
STATES = BEFORE, MAIN, BETWEEN, AFTER = range(4)
# Limit the training sample because its features are collected to the driver.
MAX_TRAINING_PAGES = 200
MAX_TRAINING_PAGE_CHARS = 200_000


def _to_feature_matrix(features: list[int]) -> np.ndarray:
    packed = np.array(features, "<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(packed, axis=1, count=len(FEATURES), bitorder="little").astype(
        np.float64
    )


def get_main_text_labels(page: Page, features: list[int]) -> list[bool] | None:
    """Return whether the page's markup labels each block as main text, or None if the page is unlabelled.

    Hand-labelled pages mark main text with ``data-label="main"`` and nested boilerplate with any other value.
    Without explicit labels, the ``article`` element is treated as main text if the page has exactly one.
    """
    labels = [element.attributes.label for element in page.elements]
    if any(labels):
        for element in page.elements[1:]:
            labels[element.number] = (
                labels[element.number] or labels[element.parent.number]
            )
        return [labels[block.element.number] == "main" for block in page.blocks]
    in_article = [
        bool(bits & (FEATURE_BITS["in_article"] | FEATURE_BITS["article_title"]))
        for bits in features
    ]
    return (
        in_article
        if any(in_article)
        and sum(element.tag == "article" for element in page.elements) == 1
        else None
    )


def _labels_to_states(is_main: list[bool]) -> list[int]:
    running_count = np.cumsum(is_main)
    return np.select(
        [is_main, running_count == 0, running_count < sum(is_main)],
        [MAIN, BEFORE, BETWEEN],
        AFTER,
    ).tolist()


def _build_training_examples(sources: list[bytes]) -> Columns:
    examples = []
    for source in sources:
        page = Page(source.decode(errors="replace"))
        features = block_features(page)
        is_main = get_main_text_labels(page, features)
        examples.append(
            list(zip(features, _labels_to_states(is_main))) if is_main else []
        )
    return {"blocks": examples}


def train_extractor(
    pages: DataFrame,
    *,
    max_pages: int = MAX_TRAINING_PAGES,
    max_page_chars: int = MAX_TRAINING_PAGE_CHARS,
    with_primer: bool = True,
    html: str = "html",
) -> LinearChainCRF:
    """Fit the model on a sample of up to ``max_pages`` pages, each at most ``max_page_chars`` characters long.

    Synthetic pages are added if ``with_primer`` is set. Labels are read from each page's markup (see
    ``get_main_text_labels``), and unlabelled pages are skipped.
    """
    eligible_pages = pages.select(F.col(html).cast("string").alias("html")).filter(
        F.length("html") <= max_page_chars
    )
    # Materialise the sample first so it runs as a top-k scan. With parsing in the same plan, Spark would sort the whole table.
    with Scratch(pages.sparkSession) as scratch:
        sample = scratch.materialize(
            eligible_pages.orderBy(F.xxhash64("html")).limit(max_pages)
        )
        if with_primer:
            sample = sample.union(generate_synthetic_pages(pages.sparkSession))
        examples = with_computed_columns(
            sample,
            "html",
            _build_training_examples,
            "blocks array<struct<features long, state int>>",
        )
        blocks = examples.select("blocks").toArrow()["blocks"].combine_chunks()
    features, states = (column.to_numpy() for column in blocks.flatten().flatten())
    if not len(states):
        raise ValueError("None of the pages is labelled.")
    return fit_crf(
        _to_feature_matrix(features),
        states,
        blocks.value_lengths().to_numpy(),
        len(STATES),
    )


def main_texts(model: LinearChainCRF, sources: list[bytes]) -> Columns:
    """Extract ``main_text`` from a batch of HTML pages."""
    texts, features = [], []
    for source in sources:
        page = Page(source.decode(errors="replace"))
        texts.append([block.text for block in page.blocks])
        features += block_features(page)
    is_main = iter(
        model.decode(
            _to_feature_matrix(features), np.array([len(blocks) for blocks in texts])
        )
        == MAIN
    )
    return {
        "main_text": [
            " ".join([text for text in blocks if next(is_main)]) for blocks in texts
        ]
    }


def with_main_text(
    pages: DataFrame, model: LinearChainCRF, *, html: str = "html"
) -> DataFrame:
    """Add ``main_text``: the main text blocks in document order, joined by spaces. Requires no shuffle.

    Character references are decoded and whitespace is collapsed. Null pages and pages without main text yield "".
    """
    return with_computed_columns(
        pages, html, partial(main_texts, model), "main_text string"
    )
