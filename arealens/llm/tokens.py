"""Byte-level BPE tokenization of many texts, one call for each distinct word."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: How this kind of tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space before and after a space: there a word may not start at the space.
RUN_OF_BLANKS = r"[\s\v\pZ\x{85}\x{1c}-\x{1f}] (?:[\s\v\pZ\x{85}\x{1c}-\x{1f}]|$)"
BLANK_START = r"^ (?:$|[\s\v\pZ\x{85}\x{1c}-\x{1f}])"
#: Texts are worked on in slices of about this many bytes.
SLICE_BYTES = 16_000_000


def _byte_of_char() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WordTokenizer:
    """Token ids as the `tokenizers` library gives them for a byte-level BPE file.

    No token of such a tokenizer spans the start of a space-separated word, so texts are cut
    there and each distinct word of a slice is encoded once. Texts where that does not hold
    (runs of blanks, special tokens) are encoded whole by the library.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_file(path)
        special = {t.content for t in self.exact.get_added_tokens_decoder().values()}
        byte = _byte_of_char()
        ranks = {bytes(byte[c] for c in w): i for w, i in self.exact.get_vocab(False).items() if w not in special}
        self.fast = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.special = list(special)
        self.widths = np.zeros(max(ranks.values()) + 1, np.int64)
        for word, i in ranks.items():
            self.widths[i] = len(word)

    def whole(self, texts: pa.Array) -> np.ndarray:
        """Which texts can't be cut into words."""
        out = pc.match_substring_regex(texts, RUN_OF_BLANKS)
        for s in self.special:
            out = pc.or_(out, pc.match_substring(texts, s))
        return out.to_numpy(zero_copy_only=False)

    def encode_whole(self, text: str) -> np.ndarray:
        return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and where each word's ids end."""
        alone = pc.or_(pc.match_substring_regex(words, BLANK_START), pc.invert(pc.starts_with(words, " "))).to_numpy(
            zero_copy_only=False
        )
        joined = words.filter(pa.array(~alone))
        ids = self.fast.encode_to_numpy(_joined(joined), disallowed_special=())
        ends = np.cumsum(pc.binary_length(joined).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.searchsorted(np.cumsum(self.widths[ids]), ends, side="right")
        counts = np.zeros(len(words), np.int64)
        counts[~alone] = np.diff(cuts, prepend=0)
        others = [self.fast.encode_ordinary(w) for w in words.filter(pa.array(alone)).to_pylist()]
        counts[alone] = [len(x) for x in others]
        ends = np.cumsum(counts)
        out = np.empty(int(counts.sum()), np.uint32)
        where = np.repeat(alone, counts)
        out[~where] = ids
        out[where] = np.array([i for x in others for i in x], np.uint32)
        return out, ends


def _joined(words: pa.Array) -> str:
    """All words as one string, without a Python object for each."""
    row = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)
    return pc.binary_join(row, "")[0].as_py()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of `texts`, the number of each word in turn, and where each text's
    words end. A word has the space before it; a text's first word has none."""
    lists = pc.split_pattern(texts, " ")
    words = lists.flatten()
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64))
    starts = np.concatenate(([0], ends[:-1])).astype(np.int64)
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    first = words.take(pa.array(starts)).dictionary_encode()
    codes[starts] = len(coded.dictionary) + first.indices.to_numpy(zero_copy_only=False)
    spaced = pc.binary_join_element_wise(pa.scalar(" ", coded.dictionary.type), coded.dictionary, "")
    return pa.concat_arrays([spaced, first.dictionary]), codes, ends


def slices(texts: pa.Array):
    """Ranges of rows with about SLICE_BYTES of text each."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + SLICE_BYTES, side="right"))
        stop = min(max(stop, start + 1), len(texts))
        yield start, stop
        start = stop


def token_ids(tokenizer: WordTokenizer, texts: pa.Array):
    """Yields the ids of each text, in order."""
    whole = tokenizer.whole(texts)
    plain = pc.if_else(pa.array(whole), pa.scalar("", texts.type), texts)
    for start, stop in slices(plain):
        words, codes, ends = split_words(plain.slice(start, stop - start))
        ids, word_ends = tokenizer.encode_words(words)
        counts = np.diff(word_ends, prepend=0)[codes]
        token_ends = np.cumsum(counts)
        # Where each token of the slice lies in `ids`: a word's place there, less its place here.
        shifts = np.repeat(word_ends[codes] - token_ends, counts)
        gathered = ids[shifts + np.arange(len(shifts))]
        first = 0
        for row, end in zip(range(start, stop), token_ends[ends - 1].tolist()):
            yield tokenizer.encode_whole(texts[row].as_py()) if whole[row] else gathered[first:end]
            first = end
