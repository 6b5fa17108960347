"""Load tokenizer files and split texts into words that can be encoded independently."""

from __future__ import annotations

import os
import re
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from visitflow.llm.ragged import to_list_array, to_string_array, get_string_buffers

# Non-ASCII Unicode whitespace code points.
_UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_PROBE_TEXT = "It's  a TeSt, isn't it?\nYes.\n\n  No\t1,234.5 é  x　\n中文 Σ.  "
# The Latin, Greek and Cyrillic letters lie below this code point.
_ALPHABETS_END = 0x530


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """Validate a ``tokenizers`` file and return its JSON. The file is only needed on the driver.

    Raises ``ValueError`` if splitting a probe text with :func:`split_words` changes its token ids.
    """
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    encoder = WordEncoder(tokenizer_json)
    added_tokens = [
        token.content for token in encoder.tokenizer.get_added_tokens_decoder().values()
    ]
    probe = " ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
    per_word_ids = (
        encoder.encode(split_words(pa.array([probe]))[0]).flatten().to_pylist()
    )
    if per_word_ids != encoder.tokenizer.encode(probe, add_special_tokens=False).ids:
        raise ValueError(
            f"{path} does not encode words independently of their neighbours"
        )
    return tokenizer_json


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly and return the words and each text's offsets into them.

    Texts are split where a space or line feed follows a visible character, and where a full stop or
    comma follows an ASCII letter. Byte-level BPE tokenizers split there too, regardless of Unicode
    version, so encoding word by word gives the same ids. Finer splitting is left to the tokenizer.
    """
    data, offsets = get_string_buffers(texts)
    previous, current = data[:-1], data[1:]
    after_letter = (previous | 0x20) - ord("a") < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((current == 0x20) | (current == 0x0A)) & (previous > 0x20)
    is_boundary[1:-1] |= ((current == ord(".")) | (current == ord(","))) & after_letter
    # Skipping a split is harmless, so the last two bytes suffice to detect multi-byte whitespace.
    space_suffixes = [
        int.from_bytes(chr(space).encode()[-2:]) for space in _UNICODE_SPACES
    ]
    multibyte_ends = np.flatnonzero(is_boundary[1:-1] & (previous >= 0x80)) + 1
    is_boundary[
        multibyte_ends[
            np.isin(
                data[multibyte_ends - 2].astype(np.int32) << 8
                | data[multibyte_ends - 1],
                space_suffixes,
            )
        ]
    ] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_string_array(data, boundaries), np.searchsorted(boundaries, offsets)


class WordEncoder:
    """Encodes individual words with a tokenizer, without adding special tokens.

    Normalisation and pre-tokenization dominate the library's runtime. A purely alphabetic word
    needs no splitting and normalises letter by letter, so it is passed directly to the BPE model.
    The letters eligible for this fast path, and their normalised forms, are probed from the tokenizer.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = load_tokenizer(tokenizer_json)
        letters = filter(str.isalpha, map(chr, range(_ALPHABETS_END)))
        letter_map = {letter: self._pre_tokens(f"a{letter}a") for letter in letters}
        prefix_map = {space: self._pre_tokens(f"{space}a") for space in " \n"}
        letter_map = {
            letter: parts[0][1:-1]
            for letter, parts in letter_map.items()
            if len(parts) == 1
        }
        prefix_map = {
            space: parts[0][:-1]
            for space, parts in prefix_map.items()
            if len(parts) == 1
        }
        self._spelling = str.maketrans(letter_map | prefix_map)
        self._is_plain = re.compile(
            f"(?:{'|'.join(prefix_map)})?[{''.join(letter_map)}]+"
        ).fullmatch

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _ids(self, word: str) -> list[int]:
        if self._is_plain(word):
            tokens = self.tokenizer.model.tokenize(word.translate(self._spelling))
            return [token.id for token in tokens]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def encode(self, words: pa.Array) -> pa.ListArray:
        ids, offsets = array("i"), array("i", [0])
        for word in words.to_numpy(zero_copy_only=False):
            ids.extend(self._ids(word))
            offsets.append(len(ids))
        return to_list_array(np.asarray(ids), np.asarray(offsets))
