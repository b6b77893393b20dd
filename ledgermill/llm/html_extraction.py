"""Extract the main text of web pages using a tree-structured graphical model over DOM nodes.

Each node is classified as frame, content or boilerplate. The model is fitted once on a bounded
sample of labelled pages and shipped to the tasks, which keep the text nodes likely to be content.
Pages are never shuffled.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermill.llm.batches import Columns, make_text_udf
from ledgermill.llm.page_features import CONTENT, LABEL_ATTRIBUTE, PageNodes
from ledgermill.llm.page_layouts import generate_layout_examples
from ledgermill.llm.rows import settle, unpack_rows
from ledgermill.llm.tree_model import TreeModel

# Larger pages are excluded from training but still extracted normally.
MAX_EXAMPLE_BYTES = 300_000


def fit_content_model(pages: DataFrame, max_examples: int = 100) -> TreeModel:
    """Fit the model on common layouts plus up to `max_examples` pages, sampled by hash.

    A page is eligible if its `html` is labelled, either manually or by its own semantic markup, as
    described in `PageNodes.allowed_states`. The input need not contain any eligible pages.
    """
    html = F.col("html")
    is_labelled = html.contains(LABEL_ATTRIBUTE) | html.contains("<article")
    sample = (
        pages.where(is_labelled & (F.octet_length(html) <= MAX_EXAMPLE_BYTES))
        .select(F.xxhash64(html).alias("order"), html)
        .orderBy("order")
        .limit(max_examples)
    )
    # Materialize the sample so per-partition results are merged in a task, not on the driver.
    sampled_html = sorted({row.html for row in settle(sample).collect()})
    examples = PageNodes([*generate_layout_examples(), *sampled_html])
    features = examples.features()
    allowed_states = examples.allowed_states()
    return TreeModel.fit(examples.forest, features, examples.say, allowed_states)


def extract_main_text(
    pages: DataFrame, model: TreeModel, least_chance: float = 0.5
) -> DataFrame:
    """Add a `text` column with the main text of `html`, replacing any existing `text` column.

    Keeps the text nodes whose marginal probability of being content is at least `least_chance`, one
    per line in document order, with character references decoded and whitespace collapsed.

    Pages are parsed in full regardless of length or depth, and malformed markup is tolerated. Null,
    empty and boilerplate-only pages produce an empty string. Rows are processed independently, so
    duplicates and nulls in other columns are allowed. Empty input produces empty output.
    """
    extract_udf = make_text_udf(partial(main_texts, model, least_chance), "text string")
    return unpack_rows(
        pages.select(F.struct("*").alias("row")), text=extract_udf("row.html")["text"]
    )


def main_texts(model: TreeModel, least_chance: float, html: pa.Array) -> Columns:
    """Return a single column containing the main text of each page."""
    pages = PageNodes(html.to_pylist())
    content_probs = model.marginals(pages.forest, pages.features(), pages.say)[
        :, CONTENT
    ]
    content_nodes = np.flatnonzero(
        pages.tagged["text"] & (content_probs >= least_chance)
    )
    lines = [pages.nodes[node].text for node in content_nodes.tolist()]
    return [
        [
            "\n".join(lines[start:stop])
            for start, stop in pairwise(np.searchsorted(content_nodes, pages.bounds))
        ]
    ]
