"""Token ids of Arrow text columns, encoding each distinct word of a batch once."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Characters of text handled at once; bounds the working memory of a task.
SLICE_BYTES = 12 << 20
# Distinct words remembered between slices; the memory is emptied when it is full.
REMEMBERED_WORDS = 600_000

# White space next to a space: there, splitting at every space may cut a token in two.
_SPACE_RUN = re.compile(r"\s \s|\s \Z")
# A word of plain letters and the marks behind it.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of text (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


@dataclass
class Words:
    """Texts as runs of references to words.

    Word w has the ids ``pool[starts[w]:starts[w + 1]]``; text t is made of the words
    ``index[bounds[t]:bounds[t + 1]]``.
    """

    pool: np.ndarray
    starts: np.ndarray
    index: np.ndarray
    bounds: np.ndarray

    def expand(self) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each text begins among them, with the end added."""
        ends = np.concatenate(([0], np.cumsum(np.diff(self.starts)[self.index])))
        return gather(self.pool, self.starts, self.index), ends[self.bounds]


class WordEncoder:
    """Encodes text columns with a ``tokenizers`` file.

    Byte-level tokenizers never join text across a space that follows a word, so a text is the
    sequence of its space-separated words, and a word that occurs a thousand times needs encoding
    only once.  Texts with runs of white space around a space, and all texts of other kinds of
    tokenizers, are encoded whole.  Special strings in a text are handled as the file says.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self._words: dict[str, bytes] = {}
        self._marks: dict[str, bytes] = {}
        shown = str(self.tokenizer.pre_tokenizer)
        self._by_word = (
            shown.startswith("ByteLevel(add_prefix_space=False") and "use_regex=True" in shown
            and self.tokenizer.normalizer is None
        )
        self._letters = _byte_letters() if self._by_word else {}

    def forget(self) -> None:
        """Give back the memory of the words; an idle worker would keep it from other stages."""
        self._words, self._marks = {}, {}
        pa.default_memory_pool().release_unused()

    def _whole(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype=np.uint32).tobytes() for e in encoded]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space before it."""
        known, marked, tokenize, plain, letters = self._words, self._marks, self.tokenizer.model.tokenize, _PLAIN_WORD.fullmatch, self._letters
        if len(known) + len(marked) > REMEMBERED_WORDS:
            known.clear()
            marked.clear()
        found = [known.get(w) for w in words]
        rest = []
        for i, ids in enumerate(found):
            if ids is not None:
                continue
            if not (parts := plain(words[i])):
                rest.append(i)
                continue
            # Marks never join the letters before them, so both are looked up on their own.
            stem, marks = parts.groups()
            if (ids := known.get(stem)) is None:
                tokens = tokenize("Ġ" + (stem if stem.isascii() else stem.translate(letters)))
                ids = known[stem] = array("I", [t.id for t in tokens]).tobytes()
            if marks:
                if marks not in marked:
                    marked[marks] = array("I", [t.id for t in tokenize(marks)]).tobytes()
                ids += marked[marks]
            found[i] = ids
        for i, ids in zip(rest, self._whole([" " + words[i] for i in rest]), strict=True):
            found[i] = known[words[i]] = ids
        return found

    def words(self, texts: pa.Array) -> Words:
        """The texts as references to distinct words with their ids; a null text counts as empty."""
        texts = pc.fill_null(texts, "")
        if not self._by_word or not len(texts):
            pool, starts = _joined(self._whole(texts.to_pylist()))
            return Words(pool, starts, np.arange(len(texts)), np.arange(len(texts) + 1))
        split = pc.split_pattern(texts, " ")
        bounds = split.offsets.to_numpy().astype(np.int64)
        bounds -= bounds[0]
        coded = split.flatten().dictionary_encode()
        index = coded.indices.to_numpy().astype(np.int64)
        distinct = coded.dictionary.to_pylist()
        blank = pc.not_equal(pc.utf8_trim_whitespace(coded.dictionary), coded.dictionary).to_numpy(zero_copy_only=False)
        blank |= pc.utf8_length(coded.dictionary).to_numpy() == 0
        near = np.unique(np.searchsorted(bounds, np.flatnonzero(blank[index]), side="right") - 1)
        # The first word of a text has no space before it; such words get entries of their own.
        first = bounds[:-1]
        alone = [distinct[i] for i in index[first]]
        index[first] = len(distinct) + np.arange(len(first))
        spaced = np.flatnonzero(np.bincount(index, minlength=len(distinct))[: len(distinct)]).tolist()
        ids: list[bytes] = [b""] * len(distinct)
        for i, found in zip(spaced, self._encode_words([distinct[i] for i in spaced]), strict=True):
            ids[i] = found
        ids += self._whole(alone)
        runs = [i for i in near.tolist() if _SPACE_RUN.search(texts[i].as_py())]
        if runs:
            # Such a text becomes one entry: its first reference leads to all its ids, the rest go.
            keep = np.ones(len(index), dtype=bool)
            for i, whole in zip(runs, self._whole([texts[i].as_py() for i in runs]), strict=True):
                ids[int(index[bounds[i]])] = whole
                keep[bounds[i] + 1 : bounds[i + 1]] = False
            index = index[keep]
            bounds = np.concatenate(([0], np.cumsum(keep)))[bounds]
        return Words(*_joined(ids), index, bounds)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order (uint32), and where each text begins, with the end added."""
        return self.words(texts).expand()


class LowerCaseEncoder(WordEncoder):
    """Encodes with a tokenizer that lowers letters, drops white space and never joins words.

    There a text is the sequence of its words, whatever stands between them.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__(tokenizer_file)
        self._letters = _byte_letters()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        known, tokenize, plain, letters = self._words, self.tokenizer.model.tokenize, _PLAIN_WORD.fullmatch, self._letters
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        found = list(map(known.get, words))
        rest = []
        for i in [i for i, ids in enumerate(found) if ids is None]:
            word = words[i]
            if word.isascii() and word.isalpha():
                tokens = tokenize(word.lower())
            elif parts := plain(word):
                stem, marks = parts.groups()
                tokens = tokenize(stem.lower().translate(letters))
                if marks:
                    tokens += tokenize(marks)
            else:
                rest.append(i)
                continue
            found[i] = known[word] = array("I", [t.id for t in tokens]).tobytes()
        for i, ids in zip(rest, self._whole([words[i] for i in rest]), strict=True):
            found[i] = known[words[i]] = ids
        return found

    def words(self, texts: pa.Array) -> Words:
        texts = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        # Capitals and marks behind a word would only make more distinct words.  Special strings of
        # the tokenizer count as such in small letters only, so texts that may hold some stay as they are.
        texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        split = pc.split_pattern(pc.replace_substring_regex(texts, "([a-zß-öø-ÿ])([,.]) ", r"\1 \2 "), " ")
        bounds = split.offsets.to_numpy().astype(np.int64)
        coded = split.flatten().dictionary_encode()
        return Words(*_joined(self._encode_words(coded.dictionary.to_pylist())), coded.indices.to_numpy().astype(np.int64), bounds - bounds[0])


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies spell the UTF-8 bytes of Latin-1 letters."""
    spelled = {}
    for code in range(0xC0, 0x100):
        spelled[code] = "".join(chr(b) if b > 0xA0 and b != 0xAD else chr(_shifted(b)) for b in chr(code).encode())
    return spelled


def _shifted(byte: int) -> int:
    """Bytes without a visible character are written as the characters from 256 on, in order."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return 256 + sum(b not in visible for b in range(byte))


def _joined(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)) // 4
    return np.frombuffer(b"".join(parts), dtype=np.uint32), np.concatenate(([0], np.cumsum(sizes)))


def gather(pool: np.ndarray, starts: np.ndarray, index: np.ndarray) -> np.ndarray:
    """The runs ``pool[starts[i]:starts[i + 1]]`` for every i of ``index``, one after another."""
    counts = np.diff(starts)[index]
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return pool[np.arange(total) + np.repeat(starts[index] - (ends - counts), counts)]


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(tokenizer_file: str, kind: type[WordEncoder] = WordEncoder) -> WordEncoder:
    """The encoder of a tokenizer file, loaded once per Python worker."""
    if tokenizer_file not in _ENCODERS:
        _ENCODERS[tokenizer_file] = kind(tokenizer_file)
    return _ENCODERS[tokenizer_file]
