"""Token ids of whole texts, with every distinct word encoded once per worker."""

from __future__ import annotations

import itertools
import os
import re
from array import array
from collections.abc import Iterable

import numpy as np

from shelflife.llm.worker_memory import kept

# New words that go to the merge model at once.
TOGETHER = 50
# Characters for which the split rules below are known to cut where the tokenizers cut.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_SIGNS = r"!\"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~"
_WORD = re.compile(rf"([{LETTERS}]+)([{_SIGNS}]*)")
_PLAIN = re.compile(rf"[{LETTERS}{_SIGNS}]+(?:\n[{LETTERS}{_SIGNS}]+)*")
_PARTS = re.compile(rf"[{LETTERS}]+|[{_SIGNS}]+|\n")
_OTHER_SPACE = re.compile(r"[^\S \n]")
_GAP = re.compile(r"(?<=\S) (?=\S)")


def byte_characters() -> dict[int, str]:
    """The character by which byte-level vocabularies write each byte: itself if it prints, else the next free one from 256."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return {b: chr(b) if b in prints else chr(next(free)) for b in range(256)}


def _kind(character: str) -> str:
    """What a byte, as byte-level vocabularies write it, stands for in texts of the characters above."""
    return {"Ġ": "space", "Ċ": "line"}.get(character) or ("sign" if character.isascii() and not character.isalpha() else "letter")


class _Words(dict):
    """Number of each word, with the ids of all words in that order.

    A word asked for the first time is encoded at once; without ``encode``, whoever asks adds its ids.
    """

    def __init__(self, encode=None):
        super().__init__()
        self.encode = encode
        self.ids, self.ends = array("I"), array("q", [0])

    def __missing__(self, word: str) -> int:
        if self.encode:
            self.add(self.encode(word))
        self[word] = place = len(self)
        return place

    def add(self, ids: Iterable[int]) -> None:
        self.ids.extend(ids)
        self.ends.append(len(self.ids))

    def add_all(self, ids: np.ndarray, ends: np.ndarray) -> None:
        """Add the ids of many words, each up to its end."""
        self.ends.frombytes((ends + len(self.ids)).astype(np.int64).tobytes())
        self.ids.frombytes(ids.astype(np.uint32).tobytes())

    def ids_of(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words with these numbers behind each other, and the number of ids of each."""
        ids, bounds = np.array(self.ids, np.uint32), np.array(self.ends, np.int64)
        start = bounds[places]
        size = bounds[places + 1] - start
        return ids[np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())], size


class WordEncoder:
    """Encodes texts with a vocabulary file of the tokenizers library, exactly as the library does.

    Both supported kinds of vocabulary cut a text at white space and between letters and
    other signs before they merge bytes, so the ids of a text are the ids of its parts in
    order. A run of letters goes straight to the library's merge model, anything else through
    its whole encoder, each once; then it is looked up. In byte-level vocabularies (``spaced``)
    a space belongs to the word behind it; in the others white space and case carry no ids.
    There, new words go to the merge model many at a time, if no token reaches from one kind of
    character into another: then no merge does either, and a token with a space begins a word.
    A text that holds the string of a special token goes through the library whole, since there
    the library cuts before it looks at words. ``limit`` bounds the words remembered.
    """

    def __init__(self, path: str, limit: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        vocabulary = self.tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self.spaced = self._encoded(" a") != self._encoded("a")
        self.begins = np.zeros(self.largest_id + 1, bool)
        self.begins[[i for token, i in vocabulary.items() if token[0] == "Ġ"]] = True
        self.characters = byte_characters()
        plain = {self.characters[b] for i in range(256) if chr(i) in " \n" or _PLAIN.fullmatch(chr(i)) for b in chr(i).encode()}
        self.together = self.spaced and not any(len({_kind(c) for c in token[token[0] == "Ġ":]}) > 1 for token in vocabulary if plain.issuperset(token) and token not in self.special)
        self.limit = limit
        self.words, self.uses = self._no_words(), np.empty(0, np.int64)
        self.signs: dict[str, list[int]] = {}

    def _encoded(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _no_words(self) -> _Words:
        return _Words(None if self.spaced else self._word)

    def _forget(self) -> None:
        """Keep only words that were used again, the most used ones, up to half the limit."""
        most = np.argsort(-self.uses, kind="stable")[: self.limit // 2]
        kept = np.sort(most[self.uses[most] > 1])
        old, names = self.words, list(self.words)
        ids, sizes = old.ids_of(kept)
        self.words, self.uses, self.signs = self._no_words(), np.zeros(len(kept), np.int64), {}
        self.words.update(zip([names[i] for i in kept.tolist()], range(len(kept))))
        self.words.add_all(ids, np.cumsum(sizes))

    def _merged(self, text: str) -> list[int]:
        """Ids that the merge model alone gives to a text, whose bytes it takes as characters."""
        return [t.id for t in self.model.tokenize(text.encode().decode("latin-1").translate(self.characters))]

    def _letters(self, letters: str) -> array:
        """Ids of a run of letters, kept as those of the word that holds nothing else."""
        place = self.words[letters.lower()]
        return self.words.ids[self.words.ends[place]: self.words.ends[place + 1]]

    def _signs(self, signs: str) -> list[int]:
        ids = self.signs.get(signs)
        if ids is None:
            ids = self.signs[signs] = self._encoded(signs)
        return ids

    def _word(self, word: str) -> list[int]:
        """Ids of a word in a vocabulary without spaces."""
        if word.isascii() and word.isalpha() and word.islower():
            # Such letters stand for their own bytes.
            return [t.id for t in self.model.tokenize(word)]
        found = _WORD.fullmatch(word)
        if found and not found[2] and word == word.lower():
            return self._merged(word)
        if not found and not _PLAIN.fullmatch(word):
            return self._encoded(word)
        ids = []
        for part in _PARTS.findall(word):
            ids.extend(self._letters(part) if part[0].isalpha() else self._signs(part))
        return ids

    def _learn(self, first: int) -> None:
        """Add the ids of the words from number ``first`` on. A line feed in front marks a text's first word, which has no space."""
        words = self.words
        new = list(itertools.islice(reversed(words), len(words) - first))[::-1]
        for plain, run in itertools.groupby(new, lambda word: self.together and _PLAIN.fullmatch(word) is not None):
            if not plain:
                for word in run:
                    words.add(self._encoded(word[1:] if word[0] == "\n" else " " + word))
                continue
            while part := list(itertools.islice(run, TOGETHER)):
                ids = np.array(self._merged(" " + " ".join(part)), np.uint32)
                words.add_all(ids, np.append(np.flatnonzero(self.begins[ids])[1:], len(ids)))

    def _cut(self, text: str) -> list[str]:
        if not self.spaced:
            return [w for w in text.replace("\n", " ").split(" ") if w]
        if not text:
            return []
        uneven = text[0].isspace() or text[-1].isspace() or any(x in text for x in ("  ", " \n", "\n ", "\n\n")) or _OTHER_SPACE.search(text)
        words = _GAP.split(text) if uneven else text.split(" ")
        words[0] = "\n" + words[0]
        return words

    def _has_special(self, text: str) -> bool:
        return any(s in text for s in self.special)

    def _encoded_whole(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.array(self._encoded(t), np.uint32) for t in texts]
        return np.concatenate(ids), np.fromiter(map(len, ids), np.int64, len(ids))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts behind each other, and the number of ids of each text."""
        if any(map(self._has_special, texts)):
            runs = [self._encoded_whole(run) if special else self.encode(list(run)) for special, run in itertools.groupby(texts, self._has_special)]
            return np.concatenate([ids for ids, _ in runs]), np.concatenate([sizes for _, sizes in runs])
        if len(self.words) > self.limit:
            self._forget()
        cut = list(map(self._cut, texts))
        words = [w for part in cut for w in part]
        known = len(self.words)
        place = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        if self.spaced:
            self._learn(known)
        uses = np.bincount(place, minlength=len(self.words))
        uses[: len(self.uses)] += self.uses
        self.uses = uses
        flat, size = self.words.ids_of(place)
        ends = np.concatenate([[0], np.cumsum(size)])
        return flat, np.diff(ends[np.concatenate([[0], np.cumsum(np.fromiter(map(len, cut), np.int64, len(cut)))])])


def encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file. The worker keeps it until it does other work."""
    return kept(("encoder", path), lambda: WordEncoder(path))
