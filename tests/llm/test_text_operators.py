"""Operators on document texts against brute-force versions."""

from __future__ import annotations

import hashlib
import json
import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from cilex.llm import bpe, mixing, pii, quality, secrets, simhash, substrings
from tests.conftest import data_dir
from tests.llm.helpers import TEXTS, documents


def test_token_ids_equal_those_of_the_tokenizer_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(bpe.default_tokenizer_file())
    texts = [*TEXTS, "It's 12 o'clock, NAÏVE ΑΣ İx é 각 👍🏽", "x" * 300 + "y", "<|endoftext|>a <|endoftext |>",
             "a\x1cb c d", "!!!???" * 40]
    got = {r.doc_id: r for r in bpe.token_digests(documents(spark, texts)).collect()}
    encoded = bpe.encode_documents(documents(spark, texts))
    ids = {r.doc_id: r.token_ids for r in encoded.collect()}
    decoded = {r.doc_id: r.text for r in bpe.decode_documents(encoded).collect()}
    for i, text in enumerate(texts):
        expected = library.encode(text or "", add_special_tokens=False).ids
        back = library.decode(expected, skip_special_tokens=False)
        assert (ids[i], decoded[i]) == (expected, back)
        assert got[i].n_tokens == len(expected)
        assert got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, expected)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(back.encode()).hexdigest()


def test_merges_take_the_leftmost_of_the_lowest_rank():
    rng = random.Random(1)
    merges, symbols = {}, list(range(4))
    for rank in range(40):
        pair = rng.choice(symbols), rng.choice(symbols)
        if pair not in merges:
            merges[pair] = rank, 4 + rank
            symbols.append(4 + rank)
    table = bpe._MergeTable(merges)
    for _ in range(200):
        piece = [rng.randrange(4) for _ in range(rng.randint(2, 16))]
        plain = list(piece)
        while True:
            found = [(merges[p][0], i) for i, p in enumerate(zip(plain, plain[1:])) if p in merges]
            if not found:
                break
            i = min(found)[1]
            plain[i:i + 2] = [merges[plain[i], plain[i + 1]][1]]
        many = bpe.merge_pieces(np.array(piece)[:, None], table)[:, 0]
        assert bpe.merge_symbols(piece, merges) == plain == many[many >= 0].tolist()


def _groups(values: dict, near) -> dict:
    """The smallest key reachable from each key by ``near``."""
    label = {k: k for k in values}
    for a in values:
        for b in values:
            if near(values[a], values[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


def test_near_duplicate_groups_equal_all_pairs(spark):
    def plain(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    base = TEXTS[0].split()
    texts = [*TEXTS, *(" ".join(base[:i] + ["other"] + base[i + 1:]) for i in range(25))]
    docs = documents(spark, texts)
    prints = {i: plain(t) for i, t in enumerate(texts)}
    expected = _groups(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    rows = simhash.group_table(docs).collect()
    assert {r.doc_id: int(r.fingerprint, 16) for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == expected
    kept = simhash.keep_one_per_group(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_crowded_keys_are_compared_in_blocks(spark, monkeypatch):
    rng = random.Random(2)
    values = list({(1 << 40) ^ (1 << rng.randrange(60)) ^ (1 << rng.randrange(60)) for _ in range(300)})
    monkeypatch.setattr(simhash, "BLOCK", 20)
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    linked = {(r.a, r.b) for r in links}
    assert all((a ^ b).bit_count() <= 3 for a, b in linked)
    expected = _groups({v: v for v in values}, lambda a, b: (a ^ b).bit_count() <= 3)
    assert _groups({v: v for v in values}, lambda a, b: (a, b) in linked or (b, a) in linked) == expected


def check_removal(spark, texts):
    words = [(t or "").split() for t in texts]
    first = {}
    for i, w in enumerate(words):
        for j in range(len(w) - 12):
            first.setdefault(tuple(w[j:j + 13]), i)
    rows = {r.doc_id: r for r in substrings.remove_repeated_passages(documents(spark, texts)).collect()}
    for i, w in enumerate(words):
        keep = [True] * len(w)
        for j in range(len(w) - 12):
            if first[tuple(w[j:j + 13])] < i:
                keep[j:j + 13] = [False] * 13
        kept = [x for x, k in zip(w, keep) if k]
        assert (rows[i].n_words, rows[i].n_removed, rows[i].text) == (len(w), len(w) - len(kept), " ".join(kept))


def test_repeated_windows_are_removed(spark):
    check_removal(spark, [*TEXTS, " ".join(["new"] * 5 + TEXTS[2].split()[10:40] + ["end"])])


def test_a_very_common_run_of_words_is_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(substrings, "CROWDED_BYTES", 0)
    # Five words that come again and again between others; every tenth text repeats an earlier one's middle.
    texts = [" ".join(f"a{i * 31 + k} b{i + k} c{k * i} of the said first part" for k in range(12)) for i in range(200)]
    texts = [t if i % 10 else f"x{i} " + texts[i // 2][40:400] for i, t in enumerate(texts)]
    docs = documents(spark, texts)
    crowded = substrings.crowded_buckets(docs, 512)
    assert 0 < crowded.sum() < 64
    rows = [(i, 0, t.encode()) for i, t in enumerate(texts)]

    def fullest(crowded):
        _, bucket, strings = substrings._strings(list(rows), crowded)
        return max(np.bincount(bucket[bucket >= 0], [len(t) for t, b in zip(strings, bucket) if b >= 0]))

    assert fullest(crowded) < fullest(np.zeros(512, bool)) / 5
    check_removal(spark, texts)


def test_documents_without_an_id_keep_their_own_words(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    # Among so many texts, short hashes of two would coincide.
    texts = [f"{passage} own{i}" if i % 2 else f"own{i} short" for i in range(3000)]
    rows = [(0, passage), *((None, t) for t in texts)]
    out = substrings.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = [passage, *(f"own{i}" if i % 2 else t for i, t in enumerate(texts))]
    assert sorted(r.text for r in out.collect()) == sorted(expected)


@pytest.mark.parametrize(("text", "found"), [  # all made up
    ("mail ann@example.com, now", {"email": "ann@example.com"}),
    ("ann (at) example (dot) com", {"email": "ann (at) example (dot) com"}),
    ("ann at example dot com", {"email": "ann at example dot com"}),
    ("look at example.com", {}),
    ("аnn@exаmple.com", {"email": "аnn@exаmple.com"}),
    ("10.0.0.256 and 10.0.0.25", {"ip": "10.0.0.25"}),
    ("４１１１ １１１１ １１１１ １１１１", {"card": "４１１１ １１１１ １１１１ １１１１"}),
    ("plus 1 415 555 0100", {"phone": "plus 1 415 555 0100"}),
    ("𝟒𝟏𝟏𝟏 𝟏𝟏𝟏𝟏 𝟏𝟏𝟏𝟏 𝟏𝟏𝟏𝟏", {"card": "𝟒𝟏𝟏𝟏 𝟏𝟏𝟏𝟏 𝟏𝟏𝟏𝟏 𝟏𝟏𝟏𝟏"}),
    ("4111 1111 1111 111 one", {"card": "4111 1111 1111 111 one"}),
    ("(four 111 1111 1111 1111)", {"card": "four 111 1111 1111 1111"}),
    ("ann@example\tdot\tcom", {"email": "ann@example\tdot\tcom"}),
    ("five five five one two three four five six seven", {"phone": "five five five one two three four five six seven"}),
])
def test_personal_data_is_found_in_the_source_characters(text, found):
    plain = pii.plain_spans(text)
    assert {k: text[a:b] for a, b, k in plain + pii.disguised_spans(text, plain)} == found


def test_secrets_and_their_mask(spark):
    # Made-up credentials.
    secret = "qX7Zk2Vw9LmT4rJ8sHd3Yb6N"
    texts = [f"see {secret} here", "PassWord: hunter22 x", "d41d8cd98f00b204e9800998ecf8427e", None, "a_long_name_of_plain_words"]
    rows = {r.doc_id: r for r in secrets.secret_spans(documents(spark, texts)).collect()}
    assert rows[0].spans == f"random:4:{4 + len(secret)}"
    assert (rows[1].n_assign, rows[1].spans) == (1, "assign:0:18")
    assert (rows[2].n_hex, rows[3].spans, rows[4].spans) == (1, "", "")
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(documents(spark, texts)).collect()}
    assert masked[0] == "see [SECRET] here" and masked[3] is None and masked[4] == texts[4]


@pytest.mark.parametrize(("before", "secret", "after"), [  # made-up credentials
    ("international_customer_information_department_session_description_value=", "qX7Zk2Vw9LmT4rJ8sHd3Yb6N", ""),
    ("/international/documentation/description/configuration/information/download/", "qX7Zk2Vw9LmT4rJ8sHd3Yb6N", "/description"),
    ("/international/documentation/description/configuration/information/download/signature=", "qX7Zk2Vw9L+T4rJ8sHd3/b6N", ""),
    ("", "kqzvxwjhbtrmplgdfnsy", ""),
    ("", "KQZVXWJHBTRMPLGDFNSY", ""),
    ("/international/documentation/description/configuration/information/download/", "kqzv-xwjh-btrm-plgd-fnsy", ""),
    ("a-b-c-d-e-f-g-h-i-j-k-l-m", "", "-de-en-fr-it-es-2024-01-02"),
    ("/download/attachments/documentation/description/", "", "123e4567-e89b-12d3-a456-426614174000"),
])
def test_readable_words_do_not_hide_a_random_string(before, secret, after):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        vocabulary = secrets._vocabulary(f.read())
    text = f"see {before}{secret}{after} here"
    found = [text[a:b] for a, b, _ in secrets.random_strings(text, [], vocabulary)]
    assert found == ([secret] if secret else [])


def test_mixture_meets_the_targets(spark):
    rng = random.Random(3)
    sources = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in range(300)]
    docs = documents(spark, ["w " * rng.randint(0, 50) for _ in sources], sources)
    rows = mixing.mixture_table(docs).collect()
    assert rows and sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mixture_table(docs.repartition(5)).collect()))
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    total, weights = sum(r.size for r in rows), {"a": 5, "b": 2, "c": 1, None: 5}
    own = {s: sum(r.size for r in rows if sources[r.doc_id] == s) for s in weights}
    level, full = 0.0, set()
    for _ in weights:
        level = (total - sum(3 * own[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
        full |= {s for s, w in weights.items() if level * w > 3 * own[s]}
    for s, w in weights.items():
        target = next(r.target for r in rows if sources[r.doc_id] == s)
        assert target == pytest.approx(3 * own[s] if s in full else level * w)
        assert abs(sum(r.taken for r in rows if sources[r.doc_id] == s) - target) <= 1


def test_documents_without_an_id_are_ordered_in_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_DOCUMENTS", 5)
    docs = spark.createDataFrame([(None, f"w{i} a b", "s" if i % 3 else "t") for i in range(1000)],
                                 "doc_id long, text string, source string")
    assert mixing.bucket_count(docs) == 200
    rows = mixing.mix(docs, keep=("text",)).collect()
    assert len({r.row.text for r in rows}) == len(rows) == 1000
    taken = {s: sum(r.taken for r in rows if r.source_size == s) for s in (1998, 1002)}
    assert abs(taken[1998] - 3000 * 5 / 7) <= 1 and abs(taken[1002] - 3000 * 2 / 7) <= 1


def test_quotas_are_split_exactly(spark):
    quotas = spark.createDataFrame([([1000, 37, 0, 1],)], "blocks array<long>")
    rows = mixing.split_quotas(quotas, shards=8).collect()
    assert sorted(r.shard for r in rows) == list(range(8))
    assert [sum(c) for c in zip(*(r.blocks for r in rows))] == [1000, 37, 0, 1]
    assert all(min(r.blocks) >= 0 and 127 <= sum(r.blocks) <= 132 for r in rows)


def test_quality_of_held_out_documents(spark):
    folder = data_dir("sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    table = quality.quality_table(docs, labels)
    judged = table.where("held_out").join(labels.where("quality is not null"), "doc_id")
    right, n = judged.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert n > 50 and right > 0.9
    assert table.where("score is null or score < 0 or score > 1").count() == 0


def test_every_stage_takes_odd_documents(spark):
    folder = data_dir("sf0.001")
    docs = documents(spark, TEXTS).union(documents(spark, TEXTS[:5]))
    docs = docs.union(docs.limit(2).withColumn("doc_id", F.lit(None).cast("long")).withColumn("source", F.lit(None).cast("string")))
    for name, stage in corpus_pipeline.STAGES:
        for rows in (docs, docs.where("false")):
            out = stage(spark, rows, folder)
            assert name == "tokens" or json.loads(out.schema.json())["fields"] and out.columns == docs.columns
            assert out.count() <= 3 * rows.count()
