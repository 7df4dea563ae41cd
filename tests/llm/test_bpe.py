import functools
import hashlib
import os
import random

import numpy as np
from tokenizers import Tokenizer

from orderpulse.llm.bpe import Encoder, encode_documents, read_vocabulary


@functools.cache
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def assert_same(texts):
    own = list(Encoder(read_vocabulary()).encode(texts))
    for text, (ids, decoded), want in zip(texts, own, library().encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == want.ids, text[:80]
        assert decoded.decode() == library().decode(want.ids, skip_special_tokens=False)


def test_texts_encode_and_decode_as_the_tokenizers_library_does():
    assert_same([
        "", " \n\t", "Hello, world! It's 2026 -- we'll see.", "aaaaaaaaaaaaaaa aaaa a", "%" * 5000, "ha" * 3000,
        "<|startoftext|>Hi<|endoftext|><|endoftext|> there <|other|>", "ΟΔΥΣΣΕΥΣ İstanbul ǅ ß ẞ", "é Å ẛ̣ 한국어 中文 😀👍🏽",
        "a\x1cb\x85c d e​f　g\x00h", "ñandú çédille größer"])


def test_random_characters_encode_as_the_tokenizers_library_does():
    rng = random.Random(7)
    pools = [range(32, 127), range(32, 0x250), range(0x370, 0x530), range(0x1E00, 0x2100), range(97, 101)]
    assert_same(["".join(chr(rng.choice(rng.choice(pools))) for _ in range(rng.randrange(400))) for _ in range(300)])


def test_rows_with_nulls_and_repeats(spark):
    rows = [(1, "The cat", "x"), (1, "The cat", "x"), (None, None, None), (3, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    got = sorted(encode_documents(spark, docs, read_vocabulary()).collect(), key=lambda r: (r.doc_id or 0, r.n_tokens))
    ids = library().encode("The cat", add_special_tokens=False).ids
    assert [r.ids for r in got] == [[], ids, ids, []]
    assert got[0].decoded_sha256 == hashlib.sha256(b"").hexdigest()
    assert encode_documents(spark, docs.limit(0), read_vocabulary()).count() == 0
