"""Token ids and decoded texts against the tokenizers library."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from seriesops.llm import bpe


def test_mixed_texts_get_the_ids_of_the_tokenizers_library(spark):
    """Invented chat markers, special tokens, signs and words of many scripts, with and without space between them."""
    rng = random.Random(2)
    parts = ["<|user|>", "<|im_start|>", "<|system|>", "<|endoftext|>", "<|startoftext|>", "<|", "|>", "<", ">", "!", "(", ")", ":", "...", "'s", "'LL", "it", "The", "ÉTÉ", "straße", "x²", "42", "٣", "日本", "Σας", "é", "̸", "🙂", "\x1c", " ", "\n"]
    texts = ["<|user|>!", "(<|im_start|>)", "<|system|>: hi"] + ["".join(rng.choice(parts) + rng.choice(["", "", " "]) for _ in range(rng.randint(1, 12))) for _ in range(20_000)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    for r in bpe.encode_texts(rows, path).collect():
        want = library.encode(texts[r["id"]], add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == want, texts[r["id"]]
        assert r["decoded"] == library.decode(want, skip_special_tokens=False)


def test_long_words_of_two_letters_stay_apart(spark):
    """Two different words in Thue-Morse order, which sums of powers of an odd number can't tell apart."""
    order = [bin(i).count("1") % 2 for i in range(2048)]
    texts = ["".join("ab"[x] for x in order), "".join("ba"[x] for x in order)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    ids = {r["id"]: r["ids"] for r in bpe.encode_texts(rows, path).collect()}
    library = Tokenizer.from_file(path)
    assert all(np.frombuffer(ids[i], "<u4").tolist() == library.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts))
