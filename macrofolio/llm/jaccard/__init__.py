"""An exact self-join of documents on the Jaccard similarity of their word shingles."""

from macrofolio.llm.jaccard.join import drop_near_copies, link_near_copies
from macrofolio.llm.jaccard.shingles import Similarity

__all__ = ["Similarity", "drop_near_copies", "link_near_copies"]
