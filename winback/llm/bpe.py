"""Byte-pair encoding and decoding of whole texts with a vocabulary of words with word ends.

The merge loop keeps, for every word, a contiguous array of its parts and of the rank of each
pair of neighbours.  Each turn scans for the word's lowest rank, deletes the boundary inside
that pair and refreshes the ranks beside it.  All words a batch meets for the first time go
through the loop together, as flat numpy arrays.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from itertools import chain

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from winback.llm.texts import map_texts, read_documents

#: Unicode white space, which separates words
_BLANKS = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
#: the pieces of a word, as the vocabulary's pre-tokenizer cuts them
_PIECE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: letters about which Unicode's versions, and so Python and the vocabulary's library, may disagree
_UNSETTLED = regex.compile(r"[\u0530-\U0010ffff]")
_NO_PAIR = np.iinfo(np.int64).max
#: words a task remembers; a full memory is emptied, which costs time and changes no result
_REMEMBERED = 500_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the others take the letters from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def load_vocabulary(path: str) -> dict:
    """Read a tokenizer file into arrays and lists that can be broadcast (its size is fixed)."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model = content["model"]
    vocab, end = model["vocab"], model["end_of_word_suffix"]
    letters = byte_letters()
    tokens = [""] * (max([*vocab.values(), *(t["id"] for t in content["added_tokens"])]) + 1)
    for token, number in vocab.items():
        tokens[number] = token
    for added in content["added_tokens"]:
        tokens[added["id"]] = added["content"]
    pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    keys = np.array([vocab[a] * len(tokens) + vocab[b] for a, b in pairs], np.int64)
    order = np.argsort(keys, kind="stable")
    model = {"type": "BPE", "vocab": {}, "merges": []}
    return {
        "rules": json.dumps({**content, "added_tokens": [], "model": model}),  # how texts become words
        "tokens": tokens,
        "special": {t["content"]: t["id"] for t in content["added_tokens"]},
        "inner": np.array([vocab[x] for x in letters], np.int64),
        "last": np.array([vocab[x + end] for x in letters], np.int64),
        "keys": keys[order],
        "ranks": order.astype(np.int64),
        "merged": np.array([vocab[a + b] for a, b in pairs], np.int64),
    }


def pair_ranks(vocabulary: dict, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge rank of each pair of tokens; pairs that never merge get the largest integer."""
    keys = vocabulary["keys"]
    wanted = left * len(vocabulary["tokens"]) + right
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, vocabulary["ranks"][at], _NO_PAIR)


def encode_words(vocabulary: dict, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all non-empty words, one word after the other, and where each word's ids end."""
    sizes = np.array([len(w) for w in words], np.int64)
    ends = np.cumsum(sizes)
    raw = np.frombuffer(b"".join(words), np.uint8)
    parts = vocabulary["inner"][raw]
    parts[ends - 1] = vocabulary["last"][raw[ends - 1]]
    owner = np.repeat(np.arange(len(words)), sizes)
    done: list[tuple[np.ndarray, np.ndarray]] = []

    ranks = np.full(len(parts), _NO_PAIR)  # ranks[i]: of parts i and i + 1
    inside = np.flatnonzero(owner[:-1] == owner[1:])
    ranks[inside] = pair_ranks(vocabulary, parts[inside], parts[inside + 1])
    while len(parts):
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        counts = np.diff(np.r_[first, len(parts)])
        lowest = np.minimum.reduceat(ranks, first)
        if (over := lowest == _NO_PAIR).any():
            gone = np.repeat(over, counts)
            done.append((owner[gone], parts[gone]))
            parts, owner, ranks = parts[~gone], owner[~gone], ranks[~gone]
            counts, lowest = counts[~over], lowest[~over]
            if not len(parts):
                break
        hits = np.flatnonzero(ranks == np.repeat(lowest, counts))
        # of overlapping pairs, as in "aaa", every second one merges, from the left
        run = np.flatnonzero(np.r_[True, np.diff(hits) != 1])
        hits = hits[(np.arange(len(hits)) - np.repeat(run, np.diff(np.r_[run, len(hits)]))) % 2 == 0]
        parts[hits] = vocabulary["merged"][ranks[hits]]
        stay = np.ones(len(parts), bool)
        stay[hits + 1] = False
        ranks[hits] = ranks[hits + 1]  # marks word ends; the others are refreshed below
        place = np.cumsum(stay) - 1
        parts, owner, ranks = parts[stay], owner[stay], ranks[stay]
        beside = np.zeros(len(parts) + 1, bool)
        beside[place[hits]] = True
        beside[place[hits] - 1] = True
        near = np.flatnonzero(beside[: len(parts) - 1])
        same = owner[near] == owner[near + 1]
        ranks[near] = np.where(same, pair_ranks(vocabulary, parts[near], parts[near + 1]), _NO_PAIR)
    owner = np.concatenate([o for o, _ in done])
    parts = np.concatenate([p for _, p in done])[np.argsort(owner, kind="stable")]
    return parts, np.cumsum(np.bincount(owner, minlength=len(words)))


class WordCoder:
    """Encodes texts word by word and remembers the words it has met."""

    def __init__(self, vocabulary: dict):
        self.vocabulary = vocabulary
        self.known: dict[str, tuple[bytes, bytes]] = vocabulary.setdefault("known", {})
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary["special"])) + ")")
        self.piece = regex.compile(_PIECE)
        self.blanks = regex.compile(_BLANKS)
        self.rules = Tokenizer.from_str(vocabulary["rules"])

    def _learn(self, words: list[str]) -> None:
        pieces = [
            [w[a:b] for _, (a, b) in self.rules.pre_tokenizer.pre_tokenize_str(w)] if _UNSETTLED.search(w)
            else self.piece.findall(w) for w in words
        ]
        distinct = list(dict.fromkeys(chain.from_iterable(pieces)))
        coded = {}
        if distinct:
            parts, ends = encode_words(self.vocabulary, [p.encode() for p in distinct])
            ids = parts.astype("<u4").tobytes()
            spelled = [self.vocabulary["tokens"][i] for i in parts.tolist()]
            start = 0
            for piece, end in zip(distinct, ends.tolist(), strict=True):
                coded[piece] = (ids[4 * start : 4 * end], " ".join(spelled[start:end]).encode())
                start = end
        for word, found in zip(words, pieces, strict=True):
            self.known[word] = (
                coded[found[0]] if len(found) == 1
                else (b"".join([coded[p][0] for p in found]), b" ".join([coded[p][1] for p in found]))
            )

    def _split(self, text: str) -> list[str]:
        if text.isascii():
            text = text.lower()
        elif _UNSETTLED.search(text):
            text = self.rules.normalizer.normalize_str(text)
        else:
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # blanks to str.split(), not to Unicode
            return [w for w in self.blanks.split(text) if w]
        return text.split()

    def encode(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """For each text its ids, as little-endian unsigned 32-bit integers, and its decoded UTF-8."""
        special, known = self.vocabulary["special"], self.known
        if len(known) > _REMEMBERED:
            known.clear()
        for token, number in special.items():
            known[token] = (number.to_bytes(4, "little"), token.encode())
        split = []
        for text in texts:
            parts = self.special.split(text) if "<|" in text else [text]
            # a special token's name can't come out of a split text: its pieces would be cut there
            split.append([w for i, part in enumerate(parts) for w in ([part] if i % 2 else self._split(part))])
        if fresh := set(chain.from_iterable(split)).difference(known):
            self._learn(list(fresh))
        out = []
        for words in split:
            found = [known[w] for w in words]
            out.append((b"".join([ids for ids, _ in found]), b" ".join([text for _, text in found])))
        return out


def decode(vocabulary: dict, ids: np.ndarray) -> str:
    """The text of token ids: the tokens' own spelling, joined by blanks."""
    return " ".join([vocabulary["tokens"][i] for i in ids])


def encode_documents(docs: DataFrame, vocabulary_path: str, with_ids: bool = False) -> DataFrame:
    """Encode and decode every whole text.

    Returns ``doc_id``, ``n_tokens`` and the SHA-256 of the ids and of the decoded text; ``with_ids`` adds
    the ``ids`` themselves, as little-endian unsigned 32-bit integers.
    A null text counts as empty and has no tokens; repeated rows stay repeated; other columns
    of ``docs`` are ignored.  Each text is worked on by itself, so nothing is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary_path))

    def make():
        coder = WordCoder(shared.value)  # what it remembers lives as long as the Python worker

        def coded(texts: list[bytes]) -> list[tuple]:
            return [
                (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest(), *[ids] * with_ids)
                for ids, decoded in coder.encode([t.decode("utf-8", "replace") for t in texts])
            ]

        return coded

    return map_texts(
        docs, make, "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary" * with_ids
    )


def default_vocabulary() -> str:
    """The word vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and decoded text of every document."""
    return encode_documents(read_documents(spark, folder), default_vocabulary())
