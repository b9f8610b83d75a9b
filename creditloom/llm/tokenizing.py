"""Running a ``tokenizers`` vocabulary over each distinct stretch of text once.

Subword merges never cross a pre-token boundary, and pre-tokenizers put one wherever white space or
a sentence mark follows a word. Texts can thus be cut there into *chunks* that are tokenized on
their own, and most chunks of a corpus are repeats.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from creditloom.llm.arrays import (
    from_byte_buffer,
    lengths_to_bounds,
    to_byte_buffer,
    iter_bounded_slices,
    flatten_lists,
)
from creditloom.llm.texts import in_range

_BYTES_PER_CALL = 1 << 13
_CACHE_BYTES = 32 << 20
_PROBE_TEXT = " It's  done, isn't it?.. Café\tcosts 1,250.50.\n\n Yes   a.b,'s end.  "


def read_tokenizer(path: str) -> Tokenizer:
    """The tokenizer in a JSON file. A relative path is looked up in the folder ``$TOKENIZER_DIR``.

    Raises ``ValueError`` for a tokenizer that merges across chunks, since its ids would differ.
    """
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ.get("TOKENIZER_DIR", ""), path))
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    probe = _PROBE_TEXT.join(["", *added, ""])
    ids, _ = ChunkEncoder(tokenizer).encode(pa.array([probe]))
    if ids.tolist() != tokenizer.encode(probe, add_special_tokens=False).ids:
        raise ValueError(f"The tokens of {path} cross white space or sentence marks.")
    return tokenizer


def split_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The chunks of texts, dictionary-encoded, and the bounds that group them by text."""
    data, bounds = to_byte_buffer(texts)
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[bounds] = True

    marks = 1 + np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_cut[marks[in_range(data[marks - 1] | 0x20, "a", "z")]] = True

    # A run of white space must stay whole. Beyond ASCII its characters start with C2 or E1 to E3.
    spaces = 3 + np.flatnonzero((data[3:] == ord(" ")) | (data[3:] == ord("\n")))
    last = data[spaces - 1]
    is_cut[spaces[in_range(last, "!", "~")]] = True
    wide = spaces[last >= 0x80]
    is_cut[
        wide[(data[wide - 2] != 0xC2) & ~in_range(data[wide - 3], "\xe1", "\xe3")]
    ] = True

    cuts = np.flatnonzero(is_cut)
    return from_byte_buffer(
        data, cuts, pa.string()
    ).dictionary_encode(), np.searchsorted(cuts, bounds)


def find_indices(many: pa.Array, few: pa.Array) -> np.ndarray:
    """Where each of a few distinct strings stands among many distinct ones, or -1."""
    # Hashing the few and scanning the many is several times faster than the reverse.
    found = pc.index_in(many, few).fill_null(len(few)).to_numpy()
    places = np.full(len(few) + 1, -1)
    places[found] = np.arange(len(many))
    return places[:-1]


def encode_each(tokenizer: Tokenizer, strings: pa.Array) -> Iterator[pa.ListArray]:
    """The library's ids of each string, a few strings at a time as encoding takes much memory."""
    # A task has one core, and each of the library's threads would keep a cache of its own.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for rows in iter_bounded_slices(to_byte_buffer(strings)[1], _BYTES_PER_CALL):
        yield _encode_concatenated(tokenizer, strings[rows].to_pylist())


class ChunkEncoder:
    """Encodes texts, and remembers the ids of a bounded number of the chunks that it has met."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._chunks = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, without added special tokens, and their bounds."""
        chunks, chunk_bounds = split_chunks(texts)
        places = self._learn(chunks.dictionary)
        ids, id_bounds = flatten_lists(self._ids.take(places).take(chunks.indices))
        return ids.to_numpy(), id_bounds[chunk_bounds]

    def _learn(self, distinct: pa.Array) -> np.ndarray:
        if self._chunks.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # Frequent chunks tend to be met first.
            half = len(self._chunks) // 2
            self._chunks, self._ids = self._chunks[:half], self._ids[:half]
        places = find_indices(self._chunks, distinct)
        unknown = np.flatnonzero(places < 0)
        places[unknown] = len(self._chunks) + np.arange(len(unknown))
        new = distinct.take(unknown)
        self._chunks = pa.concat_arrays([self._chunks, new])
        self._ids = pa.concat_arrays([self._ids, *encode_each(self._tokenizer, new)])
        return places


def _encode_concatenated(tokenizer: Tokenizer, strings: list[str]) -> pa.ListArray:
    """One call costs far less than many, and an added token that they lack keeps strings apart."""
    for separator, token in tokenizer.get_added_tokens_decoder().items():
        if token.lstrip or token.rstrip:
            continue
        joined = [token.content.join(strings)]
        ids = np.uint32(
            tokenizer.encode_batch_fast(joined, add_special_tokens=False)[0].ids
        )
        cuts = np.flatnonzero(ids == separator)
        if len(cuts) == len(strings) - 1:
            bounds = lengths_to_bounds(np.diff(cuts, prepend=-1, append=len(ids)) - 1)
            return pa.ListArray.from_arrays(
                bounds.astype(np.int32), np.delete(ids, cuts)
            )
    apart = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    return pa.array([encoding.ids for encoding in apart], pa.list_(pa.uint32()))
