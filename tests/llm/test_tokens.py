"""BPE ids against an independent encoder, and back to text."""

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tickloom.llm import byte_pairs
from tickloom.llm.queries import RANK_FILE


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def test_ids_and_round_trip(spark, ranks):
    rng = random.Random(2)
    letters = ["a", "e", "th", "in", " ", "\n", "é", "ß", "1", "!", "漢", "🙂", "\x00", "'s", "　"]
    texts = ["", "<|endoftext|>", "a" * 3000, "ab" * 400, " " * 700, "the quick brown fox"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 90))) for _ in range(300)]
    texts += ["".join(rng.choice("abcdefgh") for _ in range(n)) for n in (500, 513, 2000)]
    coder = byte_pairs.BytePairs(ranks)
    other = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT, mergeable_ranks=coder.ranks, special_tokens={})
    docs = spark.createDataFrame(list(enumerate([*texts, None])), "doc_id long, text string")
    ids = docs.select("doc_id", byte_pairs.token_ids(F.col("text"), ranks).alias("ids"))
    got = {r.doc_id: r for r in ids.select("*", byte_pairs.decoded(F.col("ids"), ranks).alias("back")).collect()}
    for i, text in enumerate([*texts, ""]):
        assert np.frombuffer(bytes(got[i].ids), "<u4").tolist() == other.encode_ordinary(text)
        assert bytes(got[i].back) == text.encode()
