"""Public tokenizers inside Spark tasks, with work done once per distinct piece of text.

A tokenizer never joins characters across the pieces cut here, so a text's tokens are
the tokens of its pieces. Each Python worker remembers the pieces it has seen.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np

# The characters that Unicode calls white space.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A word with the one space before it, or white space not followed by a word, or the rest of it.
SPACED_PIECES = re.compile(f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")
# Pieces remembered by a worker before it starts afresh; bounds its memory.
REMEMBERED = 200_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer of a JSON file, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=4)
def special_strings(path: str) -> tuple[str, ...]:
    return tuple(t.content for t in load_tokenizer(path).get_added_tokens_decoder().values())


def encode(path: str, texts: list[str]) -> list[list[int]]:
    return [e.ids for e in load_tokenizer(path).encode_batch_fast(texts, add_special_tokens=False)]


class Memory(dict):
    """What ``work`` returns for each distinct piece, computed in batches and remembered."""

    def __init__(self, work: Callable[[list[str]], Iterable]):
        super().__init__()
        self.work = work

    def learn(self, pieces: set[str]) -> None:
        if len(self) > REMEMBERED:
            self.clear()
        new = [p for p in pieces if p not in self]
        for at in range(0, len(new), 20_000):
            part = new[at : at + 20_000]
            self.update(zip(part, self.work(part)))

    def of_all(self, pieces: list[str]) -> list:
        """The values of ``pieces``, in order."""
        if len(self) > REMEMBERED:
            self.clear()
        found = list(map(self.get, pieces))
        missing = [at for at, value in enumerate(found) if value is None]
        if missing:
            new = list(dict.fromkeys(pieces[at] for at in missing))
            self.update(zip(new, self.work(new)))
            for at in missing:
                found[at] = self[pieces[at]]
        return found


@lru_cache(maxsize=4)
def token_counts(path: str) -> Memory:
    """Number of tokens of each piece."""
    return Memory(lambda pieces: map(len, encode(path, pieces)))


# What the word tokenizer takes as one piece, for lower-case text below U+0250.
LATIN_PIECES = re.compile(
    "'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-\u024f]+|[0-9²³¹¼½¾]|[^\t-\r \x85\xa00-9²³¹¼½¾a-zªµºß-öø-\u024f]+"
)
BEYOND_LATIN = re.compile("[\u0250-\U0010ffff]")
# Ends every word in the merge table; UTF-8 never holds this byte.
WORD_END = b"\xff"


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordIds(dict):
    """Ids of each word as little-endian unsigned 32-bit numbers, for a tokenizer with word ends.

    Words are the parts of a lower-case text between spaces. The tokenizer's merges run
    in tiktoken, several times as fast for single words. Words with letters beyond Latin, kept
    as (word,) in their own case, and texts with a special token's string go to the tokenizer
    itself. Both give the same ids.
    """

    def __init__(self, path: str):
        super().__init__()
        import tiktoken

        self.path = path
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        letters, end = byte_letters(), model["end_of_word_suffix"]
        tokens = [letter + end for letter in letters]
        tokens += ["".join(pair if isinstance(pair, list) else pair.split(" ")) for pair in model["merges"]]
        tokens += letters
        ranks: dict[bytes, int] = {}
        ids = []
        for token in tokens:
            body = token.removesuffix(end)
            ranks[bytes(map(letters.__getitem__, body)) + WORD_END * (body != token)] = len(ids)
            ids.append(model["vocab"][token])
        ranks[WORD_END] = len(ids)  # only ever seen merged with the byte before it
        self.ids = [i.to_bytes(4, "little") for i in ids]
        merges = tiktoken.Encoding("words", pat_str=".", mergeable_ranks=ranks, special_tokens={})
        self.merge = merges._encode_single_piece

    def __missing__(self, word: str | tuple[str]) -> bytes:
        if isinstance(word, tuple):
            ids = as_bytes(encode(self.path, list(word))[0])
        else:
            pieces = LATIN_PIECES.findall(word)
            if len(pieces) == 1:
                ids = b"".join(map(self.ids.__getitem__, self.merge(pieces[0].encode() + WORD_END)))
            else:
                ids = b"".join(map(self.__getitem__, pieces))
        self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        if len(self) > 2 * REMEMBERED:
            self.clear()
        if any(s in text for s in special_strings(self.path)) or "Σ" in text:  # its lower case depends on its place
            return as_bytes(encode(self.path, [text])[0])
        text = text.replace("\n", " ")
        lowered = text.lower()
        words: Iterable = lowered.split(" ")
        if not lowered.isascii() and BEYOND_LATIN.search(lowered):
            # In lower case a word could turn into a special string, or its marks join its letters.
            words = [(own,) if BEYOND_LATIN.search(low) else low for low, own in zip(words, text.split(" "))]
        return b"".join(map(self.__getitem__, words))


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def slices(texts: list[str], chars: int = 2_000_000) -> Iterable[list[str]]:
    """Consecutive runs of texts of about ``chars`` characters; bounds what is held at once."""
    run: list[str] = []
    held = 0
    for text in texts:
        run.append(text)
        held += len(text)
        if held >= chars:
            yield run
            run, held = [], 0
    if run:
        yield run
