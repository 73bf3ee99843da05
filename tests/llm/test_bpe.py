"""Token ids of halved and joined texts against those of whole texts."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderflow.llm import bpe

SIGNS = ["ab ", "abc\n  é", "hello wrd ", "日本語 x", "aaaab", "=", "=-", "'s 're'''", "  \n\t", "0123 9", "😀é", "theingand", "'relve", "<|endoftext|>"]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def made_up_text(rng):
    """Runs of odd signs, with the special token's string here and there."""
    runs = ["".join(rng.choice(signs) for _ in range(rng.randrange(200))) for signs in rng.choices(SIGNS, k=rng.randrange(1, 6))]
    return rng.choice(["", "<|endoftext|>"]).join(runs)


def test_joined_halves_equal_whole_texts(definition):
    whole, halved = Tokenizer.from_str(definition), bpe.TreeEncoder(definition, part=40, window=8)
    rng = random.Random(2)
    for _ in range(1500):
        text = made_up_text(rng)
        ids = halved.encode(text)
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids
        assert halved.decode(ids) == text


@pytest.mark.parametrize("text", ["ab1, " * 4000, "theingand" * 2000, "日本語" * 3000])
def test_only_windows_are_encoded_again(definition, monkeypatch, text):
    encoder, lengths = bpe.TreeEncoder(definition, part=1000, window=64), []
    plain = encoder.encode_part
    monkeypatch.setattr(encoder, "encode_part", lambda raw, a, b: lengths.append(b - a) or plain(raw, a, b))
    assert encoder.encode(text).tolist() == Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    assert max(lengths) <= 1003


def test_long_texts_decode_in_steps(definition, monkeypatch):
    monkeypatch.setattr(bpe, "TOKENS_PER_DECODE", 3)
    encoder, text = bpe.TreeEncoder(definition), "日本語 é😀 plain <|endoftext|> \u0080ÿ" * 5
    assert encoder.decode(encoder.encode(text)) == text


def test_short_texts_give_the_same_ids_either_way(definition):
    encoder, whole = bpe.TreeEncoder(definition), Tokenizer.from_str(definition)
    assert encoder.quick
    rng = random.Random(6)
    texts = [made_up_text(rng) for _ in range(500)] + [sign * bpe.PART_BYTES for sign in " a=\n1"]
    texts += ["".join(f"a{chr(c)}b 1{chr(c)}2 {chr(c)} x" for c in range(i, i + 256) if not 0xD800 <= c < 0xE000) for i in range(0, 0x20000, 256)]
    expected = [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in encoder.encode_short(texts)] == expected
    encoder.quick = None
    assert [ids.tolist() for ids in encoder.encode_short(texts)] == expected


def test_other_tokenizers_keep_their_own_encoder(definition):
    assert bpe.rank_encoding(definition.replace('"add_prefix_space":false', '"add_prefix_space":true', 1)) is None


def test_every_row_is_encoded_whole(spark, definition):
    rng = random.Random(3)
    texts = [None, "", " \n", "x" * 900, "<|endoftext|>"] + [made_up_text(rng) for _ in range(40)]
    rows = [(i, t, "a", b"") for i, t in enumerate(texts)] + [(None, texts[9], None, None), (7, texts[9], None, None), (7, texts[7], "a", b"")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, raw binary").repartition(3)
    whole = Tokenizer.from_str(definition)
    encoded = bpe.encoded_texts(docs, definition, part=100, decode=True)
    got = encoded.collect()
    expected = Counter((i, tuple(whole.encode(t or "", add_special_tokens=False).ids), t or "") for i, t, *_ in rows)
    assert Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist()), r["text"]) for r in got) == expected
    assert Counter(tuple(r) for r in bpe.decoded_texts(encoded, definition).collect()) == Counter((i, t or "") for i, t, *_ in rows)
    assert bpe.encoded_texts(docs.limit(0), definition).count() == 0


def test_digests_of_documents(spark, tmp_path):
    spark.createDataFrame([(1, "Hello world"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: tuple(r)[1:] for r in bpe.document_token_ids(spark, str(tmp_path)).collect()}
    sha = lambda raw: hashlib.sha256(raw).hexdigest()
    assert got == {1: (2, sha(np.array([15496, 995], "<u4").tobytes()), sha(b"Hello world")), 2: (0, sha(b""), sha(b""))}
