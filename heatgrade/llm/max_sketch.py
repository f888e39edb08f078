"""Hashed max-sketches that store upper bounds on a document's impacts in a few bytes per term.

Each term is hashed to several cells of its document's sketch, and each cell stores the maximum
impact hashed to it. The minimum over a term's cells therefore never underestimates its impact, and
is almost always 0 for a term absent from the document (Bruch et al., "An approximate algorithm for
maximum inner product search over streaming sparse vectors", 2023).
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from heatgrade.llm.buffers import lengths_to_offsets, pack_strings, unpack_strings

# Quantization step. Impacts are rounded up to fit a one-byte cell, whose maximum is 1,044,480.
CELL_UNIT = 4096

# This many cells per distinct term keeps the false positive rate at or below 6%.
_CELLS_PER_TERM = 6
_NUM_PROBES = 3


def hash_terms(terms: Sequence[bytes]) -> np.ndarray:
    """Return a hash per probe and term, whose low bits index a cell in a sketch of any width."""
    hashes = np.fromiter(map(xxh3_64_intdigest, terms), np.uint64, len(terms))
    base = (hashes >> 32).astype(np.int64)
    stride = (hashes & 0xFFFFFFFF).astype(np.int64) | 1
    return base + np.arange(_NUM_PROBES)[:, None] * stride


def build_sketches(
    term_counts: np.ndarray, term_hashes: np.ndarray, impacts: np.ndarray
) -> pa.Array:
    """Build one sketch per document from `term_hashes` and `impacts`, concatenated by document.

    `term_counts` holds the number of terms in each document. Sketch width is a power of two that
    grows with that count, so long documents do not saturate their sketches.
    """
    widths = 1 << np.ceil(np.log2(_CELLS_PER_TERM * term_counts + 1)).astype(np.int64)
    offsets = lengths_to_offsets(widths)
    starts = offsets[:-1].repeat(term_counts)
    masks = (widths - 1).repeat(term_counts)
    quantized_impacts = (-(-impacts // CELL_UNIT)).astype(np.uint8)
    cells = np.zeros(offsets[-1], np.uint8)
    for probe in term_hashes:
        np.maximum.at(cells, starts + (probe & masks), quantized_impacts)
    return pack_strings(cells, offsets)


def lookup_upper_bounds(sketches: pa.Array, term_hashes: np.ndarray) -> np.ndarray:
    """Return an upper bound on the impact for each term and document, in units of `CELL_UNIT`."""
    widths = np.diff(unpack_strings(sketches)[1])
    upper_bounds = np.empty((term_hashes.shape[1], len(sketches)), np.uint8)
    for width in np.unique(widths):
        doc_indices = np.flatnonzero(widths == width)
        cells = np.ascontiguousarray(
            unpack_strings(sketches.take(doc_indices))[0].reshape(-1, width).T
        )
        upper_bounds[:, doc_indices] = cells[term_hashes & (width - 1)].min(axis=0)
    return upper_bounds
