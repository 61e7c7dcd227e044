"""Split a batch of texts into dictionary-encoded words, so Python processes each distinct word only once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Larger slices have a lower ratio of distinct words to total words.
WORD_SLICE_BYTES = 4 * 2**20


class Words(NamedTuple):
    """Dictionary-encoded words: `places[offsets[t]:offsets[t + 1]]` holds the indices into `distinct` for text `t`."""

    distinct: pa.Array
    places: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Split binary texts on ASCII whitespace, first lowercasing ASCII letters if `lower` is set."""
        strings = texts.view(pa.string())
        word_lists = pc.ascii_split_whitespace(
            pc.ascii_lower(strings) if lower else strings
        )
        encoded = word_lists.values.view(pa.binary()).dictionary_encode()
        # Drop the empty strings produced by leading or trailing whitespace.
        is_word = pc.binary_length(encoded.dictionary).to_numpy() > 0
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_lists.offsets.to_numpy(),
        ).only(is_word)

    def only(self, mask: np.ndarray) -> "Words":
        """Filter each text's words using a boolean `mask` over the distinct words."""
        positions = np.flatnonzero(mask.take(self.places))
        return Words(
            self.distinct,
            self.places.take(positions),
            positions.searchsorted(self.offsets),
        )

    def listed(self, values: pa.Array) -> pa.Array:
        """Map each text to a list of its words' values, given one value per distinct word."""
        return pa.ListArray.from_arrays(self.offsets, values.take(self.places))

    def summed(self, values: np.ndarray) -> np.ndarray:
        """Sum the values of each text's words, given one value per distinct word."""
        sums = np.add.reduceat(
            np.append(values.take(self.places), 0), self.offsets[:-1]
        )
        return sums * (np.diff(self.offsets) > 0)


def find_word_indices(
    vocabulary: pa.Array | pa.ChunkedArray, distinct_words: pa.Array
) -> np.ndarray:
    """Return the index of each distinct word in a larger `vocabulary` of unique words, or -1 if it is missing."""
    positions = (
        pc.index_in(vocabulary, distinct_words)
        .fill_null(len(distinct_words))
        .to_numpy()
    )
    indices = np.full(len(distinct_words) + 1, -1)
    indices[positions] = np.arange(len(vocabulary))
    return indices[:-1]
