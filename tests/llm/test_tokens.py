"""Byte-pair coding equals the tokenizers library."""

import hashlib
import os
import random

import numpy as np
from tokenizers import Tokenizer

from tests.llm.rows import odd_rows, ordered, table
from winback.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [
    "", "aaaaaaa", "it's I'LL <|endoftext|>don't <|startoftext|><|endoftext|> x", "ΑΣ ΣΑΣ İstanbul", "a\x1cb\x1fc",
    "12³½ ٣٤", "日本語 😀😀", "ab" * 20_000, "<|endoftext|", "ǅ ŉ ẞ", " x y　", "é ́",
]


def test_same_ids_and_text_as_library():
    library, vocabulary = Tokenizer.from_file(PATH), bpe.load_vocabulary(PATH)
    draw = random.Random(1)
    letters = [chr(draw.randrange(0x20, 0x3000)) for _ in range(300)] + list("abc '<|>.")
    texts = ODD + [f"a{chr(c)}1{chr(c)} " for c in [*range(0x80, 0x3000, 7), 0x558, 0x1C89, 0xA7CB, 0x10D50]]
    texts += ["".join(draw.choices(letters, k=60)) for _ in range(300)]
    for text, (ids, decoded) in zip(texts, bpe.WordCoder(vocabulary).encode(texts), strict=True):
        want = library.encode(text, add_special_tokens=False).ids
        ids = np.frombuffer(ids, "<u4")
        assert ids.tolist() == want, text[:60]
        assert decoded.decode() == bpe.decode(vocabulary, ids) == library.decode(want, skip_special_tokens=False)


def test_documents(spark):
    rows, library = odd_rows(), Tokenizer.from_file(PATH)
    want = []
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        want.append((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
    assert ordered(bpe.encode_documents(table(spark, rows), PATH).collect()) == ordered(want)
    assert bpe.encode_documents(table(spark, []), PATH).count() == 0
