"""Words of many texts at once, as Arrow arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts one after another, and how many each text has.

    ASCII white space separates words; A-Z are put in lower case. NULL has none.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words, owner = split.flatten(), pc.list_parent_indices(split)
    held = pc.not_equal(words, "")  # white space around a text leaves empty words
    return words.filter(held), np.bincount(owner.filter(held).to_numpy(), minlength=len(texts))
