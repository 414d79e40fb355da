"""Token ids of texts, for tokenizers that never join words across spaces."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Words whose ids an encoder remembers before it starts anew.
_REMEMBERED = 200_000


def tokenizer_file(path: str | None = None) -> str:
    """The content of a tokenizer file, small enough to travel with the tasks.
    By default the word tokenizer in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER), encoding="utf-8") as f:
        return f.read()


class _KnownWords(dict):
    """Ids of words as bytes; a word that is met first is encoded then."""

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype):
        super().__init__()
        self.tokenizer, self.model, self.dtype = tokenizer, tokenizer.model, dtype

    def __missing__(self, word: str) -> bytes:
        # Beyond Latin-1, a letter may turn into several characters, the last of which is none.
        if len(word) > 1 and word[-1] in ".," and word[-2].isalpha() and word[-2] < "\u0100":
            found = self[word[:-1]] + self[word[-1]]
        else:
            if word.isascii() and word.isalpha() and word.islower():  # nothing to normalise or split
                ids = [token.id for token in self.model.tokenize(word)]
            else:
                ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            found = np.array(ids, self.dtype).tobytes()
        self[word] = found
        return found


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words.

    The tokenizer ignores case, drops white space and splits there and between
    a letter and a full stop or comma, so the ids of a text are those of its
    parts in turn; each part is encoded once instead of at every use. Ids are
    returned as the bytes of ``dtype``, the smallest unsigned type that holds
    the vocabulary."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        self.dtype = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known = _KnownWords(tokenizer, self.dtype)
        self.special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def encode(self, text: str | None) -> bytes:
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        text = text or ""
        # Only A-Z, as the case of other letters can depend on their place. A special token counts only as it is written.
        lowered = text.encode().lower().decode()
        if not any(token in lowered for token in self.special):
            text = lowered
        return b"".join(map(self.known.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def encoder(definition: str) -> WordEncoder:
    """The encoder of this Python process, which later tasks use again."""
    return WordEncoder(definition)
