"""An exact Jaccard self-join on word n-grams, computed as a blocked sparse matrix product.

The incidence matrix ``A`` has a row per document and a column per shingle, so ``A @ A.T`` holds
all pairwise intersection sizes. :mod:`.incidence` builds the rows, :mod:`.tiles` uses set size
bounds to find the few blocks that can contain a matching pair, and :mod:`.product` multiplies them.
"""

from tunelens.llm.jaccard.join import drop_near_duplicates, jaccard_join

__all__ = ["drop_near_duplicates", "jaccard_join"]
