"""Token counts, packing and URL rules against the plain library and brute force."""

import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.packing import pack, packed
from tessera.llm.token_counts import read_cache, token_counts
from tessera.llm.tokens import Encoder, TokenizerFile
from tessera.llm.url_rules import RuleTrie, judged_urls
from tessera.llm.words import WordHasher

ODD = [None, "", " ", "a", "A  b\tc", "it's 1234 o'clock!!", "İstanbul ΑΣ ς e\u0301 ﬁ", "<|endoftext|>x<|endoftext|> y <|startoftext|>",
       "no\u00a0break\u2003space \x1c x", "日本語 テキスト", "x" * 5000, "\x00 nul", "a\u0301 \u0301b"]


@pytest.fixture(scope="module")
def word_file():
    return TokenizerFile.read(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), words_apart=True)


def library_ids(file, text):
    from tokenizers import Tokenizer
    return Tokenizer.from_str(file.data.decode()).encode(text or "", add_special_tokens=False).ids


def rows_of(prose):
    return [(i, t) for i, t in enumerate([*ODD, prose(40), prose(40), prose(4000), *(prose(n) for n in range(1, 60))])]


def test_counts_equal_the_library_and_are_reused(spark, frame, prose, word_file, tmp_path):
    rows, cache = rows_of(prose), str(tmp_path / "cache")
    want = {i: (len((t or "").encode()), len(library_ids(word_file, t))) for i, t in rows}
    out = token_counts(frame(rows + [(None, "a")]), word_file, cache, limit=50).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in out if r.doc_id is not None} == want and len(out) == len(rows) + 1
    assert all(r.over_limit == (r.n_tokens > 50) for r in out)
    stored = read_cache(spark, cache).count()
    assert stored == read_cache(spark, cache).select("digest").distinct().count()
    assert token_counts(frame(rows + [(999, "new")]), word_file, cache, limit=50).count() == len(rows) + 1
    assert read_cache(spark, cache).count() == stored + 1
    assert token_counts(frame([]), word_file, cache, limit=50).count() == 0


def test_sentencepiece_counts(frame, tmp_path):
    from sentencepiece import SentencePieceProcessor
    file = TokenizerFile.read(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    plain = SentencePieceProcessor(model_proto=file.data)
    rows = [(i, t) for i, t in enumerate(ODD)]
    out = token_counts(frame(rows), file, str(tmp_path / "cache"), limit=50).collect()
    assert {r.doc_id: r.n_tokens for r in out} == {i: len(plain.encode(t or "")) for i, t in rows}


def test_words_encoded_apart_equal_whole_texts(word_file):
    own = Encoder(word_file)
    for text in ODD:
        assert own.ids([(text or "").encode()])[0].tolist() == library_ids(word_file, text)


def test_pack_uses_every_token_once():
    rng = random.Random(1)
    for sizes in ([], [1], [5, 3], [2047] * 9, [rng.randrange(1, 2048) for _ in range(400)]):
        out = pack(sizes, 2048)
        used = sorted(p for s in out for p in s)
        for i, size in enumerate(sizes):
            own = [(a, n) for k, a, n in used if k == i]
            assert [a for a, _ in own] == np.cumsum([0] + [n for _, n in own])[:-1].tolist() and sum(n for _, n in own) == size
        assert all((n := sum(p[2] for p in s)) <= 2048 and n & (n - 1) == 0 for s in out)


def test_packed_pieces_rebuild_the_documents(frame, prose, word_file):
    rows = rows_of(prose)
    out = packed(frame(rows), word_file).collect()
    ids = {i: [*library_ids(word_file, t), 1] for i, t in rows}
    at = {}
    for r in sorted(out, key=lambda r: (r.doc_id, r.start)):
        assert r.start == at.get(r.doc_id, 0) and r.doc_tokens == len(ids[r.doc_id])
        at[r.doc_id] = r.start + r.length
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start:at[r.doc_id]], "<u4").tobytes())
    assert at == {i: len(x) for i, x in ids.items()}
    end = {}
    for r in sorted(out, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= 2048 and packed(frame([]), word_file).count() == 0


def fitting(rules, host, path):
    fits = [(h.count(".") + bool(h), len(p), h + p, v) for v, h, p in rules if (not h or ("." + host).endswith("." + h)) and path.startswith(p)]
    return max(fits)[2:] if fits else (None, None)


def test_longest_rule_wins():
    rng = random.Random(2)
    hosts, paths = ["", "net", "a.net", "b.a.net", "org", "a"], ["", "/", "/x", "/x/", "/x/y", "/x/yz", "/xy/"]
    for _ in range(300):
        rules = [(rng.choice(["allow", "block"]), h, p) for h in hosts for p in paths if rng.random() < 0.2]
        trie = RuleTrie(rules)
        for h in [*hosts, "c.b.a.net", "xnet"]:
            for p in [*paths, "/x/yzz/q", "//"]:
                assert trie.match(h, p) == fitting(rules, h, p)


def test_urls_are_judged(spark):
    urls = [(1, "HTTP://Www.Example.NET/en/A?b#c"), (2, "http://x.net"), (3, None), (4, "no scheme"), (5, "a://b.net?x/y://"), (6, "a\n://É.net/\n/z")]
    out = judged_urls(spark.createDataFrame(urls, "page_id long, url string").withColumn("rule", F.lit(1)),
                      [("block", "net", "/"), ("allow", "example.net", "/en/")]).collect()
    assert [tuple(r) for r in sorted(out)] == [
        (1, "www.example.net", "/en/A", "example.net/en/", "allow"), (2, "x.net", "", None, "allow"), (3, "", "", None, "allow"),
        (4, "", "", None, "allow"), (5, "b.net", "", None, "allow"), (6, "É.net", "/\n/z", "net/", "block")]


def test_hashing_a_long_text_takes_little_room():
    texts = [(b"a" * 99 + b" ") * 40_000]
    tracemalloc.start()
    words, bounds = WordHasher()(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(words) == bounds[1] == 40_000 and len(set(words.tolist())) == 1
    assert peak < 24 << 20
