"""Token ids of texts, with one look-up for each word.

A byte-level vocabulary never joins two words, so that a text's ids are those
of its words in turn. Each Python worker keeps the ids of the words it has met.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from codecs import charmap_decode
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, pre_tokenizers

from pitchreview.llm.rows import packed, unpacked
from pitchreview.session import ship_package

#: Words of which a worker keeps the ids, and characters of texts that it encodes together.
_KEPT_WORDS, _TOGETHER = 1 << 20, 1 << 18
#: New words are encoded in runs of this many.
_RUN = 256
#: Characters of plain words, by kind. The pre-tokeniser cuts between kinds, and before an apostrophe in its own way.
_KINDS = {"n": "\n", "0": string.digits, ".": "".join(set(string.punctuation) - set("'<")),
          "a": string.ascii_letters + "".join(chr(c) for c in range(0xC0, 0x100) if c not in (0xD7, 0xF7))}
_PLAIN = bytes(set("".join(_KINDS.values()).encode()))


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class WordIds(dict):
    """The ids (4 bytes each, in this machine's order) of each word after a space, and of texts by their words.

    New words are encoded in runs with spaces between them. Only a word's first
    id stands for a space, which tells where each word's ids begin. Runs of plain
    words go to the model without pre-tokenising, if no entry of the vocabulary
    joins characters of two kinds: then the result is the same.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer, self.bare = tokenizer, Tokenizer(tokenizer.model)
        vocabulary = tokenizer.get_vocab()
        self.begins = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins[[i for entry, i in vocabulary.items() if entry.startswith("Ġ")]] = True
        split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        mapped = {b: m for c in map(chr, (10, *range(32, 256))) for b, m in zip(c.encode(), split(c)[0][0])}
        self.mapped = "".join(mapped.get(b, "\ufffe") for b in range(256))
        kinds = {ord("Ġ"): " "} | {ord(mapped[b]): kind for kind, chars in _KINDS.items() for b in "".join(chars).encode()}
        apart = re.compile(r" *(a*|0*|\.*|n*)|.*[^a0.n ].*", re.DOTALL)
        self.plain = all(apart.fullmatch(entry.translate(kinds)) for entry in vocabulary)
        self.new_plain: list[str] = []
        self.new_others: list[str] = []

    def encode(self, text: str) -> bytes:
        """The ids of one text."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text. Many at once take less time than one by one."""
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size >= _TOGETHER:
                yield from self._encoded(held)
                held, size = [], 0
        yield from self._encoded(held)

    def _encoded(self, texts: list[str]) -> Iterator[bytes]:
        if len(self) >= _KEPT_WORDS:
            self.clear()
        found = [self._found(*text.split(" ")) for text in texts]
        self._keep(self.new_plain, self.bare)
        self._keep(self.new_others, self.tokenizer)
        self.new_plain, self.new_others = [], []
        for text, parts in zip(texts, found):
            yield _packed(self.tokenizer.encode(text, add_special_tokens=False).ids) if parts is None else b"".join(parts)

    def _found(self, first: str, *words: str) -> list[bytes | bytearray] | None:
        """The ids of a text's words, those of new words to be filled in; None if some have no ids of their own."""
        if first != first.strip():
            return None
        try:
            return [_packed(self.tokenizer.encode(first, add_special_tokens=False).ids), *map(self.__getitem__, words)]
        except ValueError:
            return None

    def __missing__(self, word: str) -> bytearray:
        if not word or word != word.strip():
            raise ValueError("white space beside white space belongs together")
        plain = self.plain and not word.encode().translate(None, _PLAIN) and "\n\n" not in word
        (self.new_plain if plain else self.new_others).append(word)
        self[word] = found = bytearray()
        return found

    def _keep(self, words: list[str], tokenizer: Tokenizer) -> None:
        runs = [words[k:k + _RUN] for k in range(0, len(words), _RUN)]
        texts = [" " + " ".join(run) for run in runs]
        if tokenizer is self.bare:
            texts = [charmap_decode(text.encode(), "strict", self.mapped)[0] for text in texts]
        for run, found in zip(runs, tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, np.uint32)
            at, data = (4 * np.flatnonzero(self.begins[ids])).tolist(), ids.tobytes()
            for word, start, end in zip(run, at, [*at[1:], len(data)], strict=True):
                ids = data[start:end]
                self[word].extend(ids)
                self[word] = ids


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


@lru_cache(maxsize=2)
def word_ids(vocabulary: str) -> WordIds:
    """The encoder of a vocabulary file, one for each worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
    return WordIds(Tokenizer.from_file(vocabulary))


def with_token_counts(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, the number of ids of each text; a null text has none."""
    ship_package(docs.sparkSession)
    rows = packed(docs, None, text_col)
    schema = T.StructType([*rows.schema, T.StructField("n_tokens", T.LongType())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = word_ids(vocabulary).encode_all
        for batch in batches:
            sizes = [len(ids) // 4 for ids in encode_all(text.as_py() or "" for text in batch.column("text"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes, pa.int64())], [*batch.schema.names, "n_tokens"])

    return unpacked(rows.mapInArrow(counted, schema), docs.columns,
                    {text_col: F.col("text"), "n_tokens": F.col("n_tokens")})
