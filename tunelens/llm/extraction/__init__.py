"""Extracting the main text of web pages with gradient-boosted trees over their DOM nodes.

:mod:`.dom` parses pages into trees of blocks, :mod:`.features` computes features for each node,
:mod:`.boosting` scores it, and :mod:`.extractor` selects the best set of nodes in which no selected
node has a dropped ancestor. :mod:`.annotation` generates training pages when none are labelled.
"""

from tunelens.llm.extraction.annotation import annotate_pages
from tunelens.llm.extraction.extractor import extract_main_text, fit_extractor

__all__ = ["annotate_pages", "extract_main_text", "fit_extractor"]
