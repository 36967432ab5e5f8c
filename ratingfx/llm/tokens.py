"""Token ids of many texts, by looking up words that were encoded before.

This fits tokenizers that drop white space and never join what stands on
different sides of it: a text's ids are then those of its words, one after the
other. They must not join letters with ASCII digits or signs either, but for
apostrophes as in ``don't``: the ids of ``word.`` are those of ``word`` and ``.``."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np

TOKENIZER_FILE = "word_bpe_49k.json"

# A text with one of these keeps its capitals until the tokenizer sees it: the
# start of a special token, and the first bytes of marks that join a letter.
_CASE_MATTERS = (b"<|", b"\xcc", b"\xcd")
_SIGNS = b"0123456789!\"#$%&()*+,-./:;=?@[]_{}~"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordTokens:
    """Encodes texts with the tokenizer in a file; every id takes four bytes,
    the lowest first. Keeps the ids of short words, and forgets them all when
    there are ``MOST``."""

    MOST = 1_000_000
    LONGEST = 64
    TOGETHER = 200

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        suffix = self.tokenizer.model.end_of_word_suffix
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {}
        self.long: set[bytes] = set()

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text, without special tokens; null counts as empty."""
        raw = [(t or "").encode("utf-8", "replace") for t in texts]
        words = [(r if any(b in r for b in _CASE_MATTERS) else r.lower()).split() for r in raw]
        if len(self.known) > self.MOST:
            self.known = {}
        self._learn([w for w in set(chain.from_iterable(words)) if w not in self.known])
        for own in words:
            yield b"".join(map(self.known.__getitem__, own))
        for word in self.long:
            self.known.pop(word, None)
        self.long.clear()

    def _learn(self, words: list[bytes]) -> None:
        known, ended = self.known, []
        letters, others = set(), set()
        for word in words:
            core = word.rstrip(_SIGNS)
            if len(word) > self.LONGEST:
                self.long |= {word, core, word[len(core):]}
            # In lower case, the capital letter left out here ends with a mark.
            if core.isalpha() or core and core.decode().isalpha() and b"\xc4\xb0" not in core:
                letters.add(core)
                if len(core) < len(word):
                    others.add(word[len(core):])
                    ended.append((word, core))
            else:
                others.add(word)
        self._learn_letters([w for w in letters if w not in known])
        rest = [w for w in letters | others if w not in known]
        for word, coded in zip(rest, self.tokenizer.encode_batch_fast(
                [w.decode() for w in rest], add_special_tokens=False)):
            known[word] = np.array(coded.ids, "<u4").tobytes()
        for word, core in ended:
            known[word] = known[core] + known[word[len(core):]]

    def _learn_letters(self, words: list[bytes]) -> None:
        """Words of letters only. Many are encoded as one text, which is much
        faster; the last id of a word tells that it ends there. Leaves out
        groups where the tokenizer sees other words."""
        groups = [words[a:a + self.TOGETHER] for a in range(0, len(words), self.TOGETHER)]
        for group, coded in zip(groups, self.tokenizer.encode_batch_fast(
                [b" ".join(g).decode() for g in groups], add_special_tokens=False)):
            flat = np.array(coded.ids, "<u4")
            ends = (4 * (np.flatnonzero(self.ends_word[flat]) + 1)).tolist()
            if len(ends) == len(group):
                ids = flat.tobytes()
                self.known.update((w, ids[a:b]) for w, a, b in zip(group, [0, *ends], ends))
