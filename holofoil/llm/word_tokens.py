"""Fast token ids for tokenizers that mark word ends and drop white space.

Such a tokenizer splits lower-cased text at white space and between letters and
punctuation, and merges pairs within each part only.  So every distinct part of
a batch is encoded once.  Parts of plain Latin letters, nearly all of them, take
their merges from a faster library with the same merge table; all others, and
texts that hold control tokens, go through the tokenizer itself.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PLAIN_WORD = "^[a-zß-öø-ÿ]+$"
# Where the tokenizer always splits. Apostrophes may start a contraction, and other letters can change when texts are normalised.
LETTER_THEN_MARK = r"([a-zß-öø-ÿ])([!-&(-/:-@\[-`{-~])"


def byte_of_char() -> dict[str, int]:
    """The byte that each character stands for in byte-level vocabularies: printable ones stand for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


def vocabulary_size(path: str) -> int:
    """How many ids a tokenizer file has, control tokens included."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path).get_vocab_size()


class WordEncoder:
    """Token ids of whole texts, the same as ``encode(text, add_special_tokens=False)`` gives."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        settings = json.loads(self.tokenizer.to_str())
        self.control = [t["content"] for t in settings["added_tokens"]]
        self.by_word = settings["model"].get("end_of_word_suffix") == "</w>"
        if not self.by_word:
            return
        chars = byte_of_char()
        ranks = {}
        for token, number in settings["model"]["vocab"].items():
            if token not in self.control:
                last = token.endswith("</w>") and token != "</w>"
                ranks[bytes(chars[c] for c in (token[:-4] if last else token)) + b" " * last] = number
        # A blank plays the part of the word end, so one long text of words gives back their limits.
        self.merges = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.ends_word = np.zeros(max(ranks.values()) + 1, bool)
        self.ends_word[[n for token, n in ranks.items() if token.endswith(b" ")]] = True

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _vocabulary(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct words one after another, with each word's start and number of ids."""
        plain = pc.match_substring_regex(words, PLAIN_WORD).to_numpy(zero_copy_only=False)
        text = "".join(w + " " for w in words.filter(pa.array(plain)).to_pylist())
        ids = self.merges.encode_to_numpy(text).astype(np.uint32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        rest = self._plain(words.filter(pa.array(~plain)).to_pylist())
        sizes = np.zeros(len(words), np.int64)
        sizes[plain] = np.diff(ends, prepend=0)
        sizes[~plain] = [len(r) for r in rest]
        starts = np.zeros(len(words), np.int64)
        starts[plain] = ends - sizes[plain]
        starts[~plain] = len(ids) + np.cumsum(sizes[~plain]) - sizes[~plain]
        return np.concatenate([ids, *rest]), starts, sizes

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text (no nulls)."""
        if not self.by_word:
            return self._plain(texts.to_pylist())
        controlled = np.zeros(len(texts), bool)
        for token in self.control:
            controlled |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        parts = pc.replace_substring_regex(pc.ascii_lower(texts), LETTER_THEN_MARK, r"\1 \2")
        words = pc.ascii_split_whitespace(parts)
        coded = words.flatten().dictionary_encode()
        flat, starts, sizes = self._vocabulary(coded.dictionary)
        uses = coded.indices.to_numpy()
        lengths = sizes[uses]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = flat[np.repeat(starts[uses] - ends[:-1], lengths) + np.arange(ends[-1])]
        limits = ends[words.offsets.to_numpy() - words.offsets[0].as_py()]
        found = [ids[low:high] for low, high in zip(limits, limits[1:], strict=False)]
        for i in np.flatnonzero(controlled):
            found[i] = self._plain([texts[i].as_py()])[0]
        return found
