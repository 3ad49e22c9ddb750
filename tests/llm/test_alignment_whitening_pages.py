"""Token alignment, whitening and main text against plain versions, on made-up rows."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from cilex.llm import main_text as MT
from cilex.llm import token_alignment as TA
from cilex.llm import whitening as W

LINKED = {
    "bytes": lambda a, b: min(a[1], b[1]) > max(a[0], b[0]),
    "ends": lambda a, b: a[1] == b[1],
}


@pytest.fixture(scope="module")
def tokenizers():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def plain_tokens(tokenizers, text):
    """Both sides as (start, end, id) over the bytes of a space and the text; None if a side gives other bytes."""
    a, b = tokenizers
    byte_of = TA.byte_of_character()
    sides = ([(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids],
             [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
              for i in b.encode(text)])
    out = []
    for side in sides:
        if b"".join(t for _, t in side) != (" " + text).encode():
            return None
        end, spans = 0, []
        for i, t in side:
            spans.append((end, end + len(t), i))
            end += len(t)
        out.append(spans)
    return out


TEXTS = ["Hello world, naïve façade!", "", None, "a", "  two  spaces \n\ttabs ", "x▁y", "<|endoftext|> and <s> are text",
         "🙂🙂 ﬁne 構築 é", "Hello world, naïve façade!", "the the the thereof", "end ", " "]


def test_alignment_table_equals_a_plain_one(spark, tokenizers):
    rows = [(i if i != 5 else None, t, "x") for i, t in enumerate(TEXTS)] + [(0, "again", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a string")
    aligned = [plain_tokens(tokenizers, t) if t else None for _, t, _ in rows]
    links = [[(a[2], b[2]) for a in t[0] for b in t[1] if LINKED["ends"](a, b)] if t else [] for t in aligned]
    count = Counter(p for x in links for p in x)
    best = defaultdict(int)
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    want = []
    for (i, _, _), t, ls in zip(rows, aligned, links):
        if not t:
            want.append((i, 0, 0, 0, 0, 0, 0, ""))
            continue
        cuts = sorted({a[1] for a in t[0]} & {b[1] for b in t[1]})
        text = ";".join("|".join(",".join(str(x[2]) for x in side if lo < x[1] <= hi) for side in t)
                        for lo, hi in zip([0, *cuts], cuts))
        want.append((i, len(t[0]), len(t[1]), len(cuts), len(ls), sum(count[p] == best[p[1]] for p in ls),
                     sum(count[p] for p in ls), hashlib.sha256(text.encode()).hexdigest()))
    got = [tuple(r) for r in TA.alignment_table(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_links_by_bytes_and_groups(spark, tokenizers):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for kind in TA.KINDS:
        for r in TA.align_tokens(docs, kind).collect():
            sides = plain_tokens(tokenizers, TEXTS[r.doc_id]) if TEXTS[r.doc_id] else None
            if not sides:
                assert not r.a_ids and not r.link_a
                continue
            cuts = sorted({a[1] for a in sides[0]} & {b[1] for b in sides[1]})
            linked = LINKED.get(kind, lambda a, b: np.searchsorted(cuts, a[1]) == np.searchsorted(cuts, b[1]))
            want = [(i, j, min(a[1], b[1]) - max(a[0], b[0]) if kind == "bytes" else 1)
                    for i, a in enumerate(sides[0]) for j, b in enumerate(sides[1]) if linked(a, b)]
            assert list(zip(r.link_a, r.link_b, r.weight)) == want, (kind, TEXTS[r.doc_id])


def test_long_texts_are_cut_where_no_token_crosses(spark, monkeypatch):
    rng = np.random.default_rng(1)
    words = ["don't", "wörld", "12", "  ", "\n", "!?", "構築", "a", "the", ""]
    texts = [" ".join(rng.choice(words, size=300)) for _ in range(20)] + ["x" * 500, "y " * 90]
    models = TA._models(spark.range(1), None, None).value
    aligner = TA.Aligner(*models)
    whole = [TA._summary(p) for _, p in sorted(TA._aligned_texts(aligner, texts, "ends"), key=lambda x: x[0])]
    monkeypatch.setattr(TA, "PIECE_CHARS", 40)
    assert len(TA._pieces(texts[0])) > 10
    cut = [TA._summary(p) for _, p in sorted(TA._aligned_texts(aligner, texts, "ends"), key=lambda x: x[0])]
    for a, b in zip(whole, cut):
        assert a[:5] == b[:5] and np.array_equal(a[5], b[5]) and np.array_equal(a[6], b[6])


def test_alignment_of_an_empty_table(spark):
    assert TA.alignment_table(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def embeddings_df(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 1)
                                  for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, n int")


def test_whitening_equals_a_library_decomposition(spark):
    rng = np.random.default_rng(4)
    vectors = np.float32(rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)))
    odd = [None, [float("nan")] * 12, [None] * 12, [float("inf")] + [0.0] * 11, [1.0, 2.0], []]
    rows = W.whiten(embeddings_df(spark, [*vectors, *odd, vectors[0]]), k=5).collect()
    x = np.floor(np.r_[vectors, vectors[:1]].astype(float) * 64).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    got = np.zeros((n, 5))
    place = {i: i for i in range(300)} | {306: 300}
    assert len(rows) == n * 5
    for r in rows:
        got[place[r.vec_id], r.component - 1] = r.whitened
        assert r.n == n and r.deviation == int(((n * x[place[r.vec_id]] - sums) ** 2).sum())
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-9 and r.identity_error < 1e-8
    want = (x - sums / n) @ axes[:, :5] / np.sqrt(values[:5])
    assert np.allclose(got * np.sign(got[0]), want * np.sign(want[0]), atol=1e-7)


def test_components_of_close_equal_and_missing_variances():
    rng = np.random.default_rng(5)
    q, _ = np.linalg.qr(rng.normal(size=(40, 40)))
    for values in ([9.0] * 20 + [1.0] * 20, [1 + 1e-12 * i for i in range(40)], [3.0, 2.0] + [0.0] * 38, [0.0] * 40,
                   list(np.geomspace(1e-9, 1e9, 40))):
        m = (q * np.array(values)) @ q.T
        m = (m + m.T) / 2
        got, vectors = W.leading_components(m, 32)
        scale = max(values) or 1
        assert np.allclose(got, sorted(values, reverse=True)[:32], atol=1e-13 * 40 * scale)
        assert np.abs(vectors.T @ vectors - np.eye(32)).max() < 1e-12
        assert np.abs(m @ vectors - vectors * got).max() < 1e-12 * scale
    assert W.leading_components(np.array([[2.0]]), 3)[0].tolist() == [2.0]


def test_whitening_without_variance_gives_no_rows(spark):
    for vectors in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3):
        assert W.whiten(embeddings_df(spark, vectors)).count() == 0


# Pages below are made up for the tests.
PLAIN = """<html><body class="has-sidebar"><div class="site-header"><a href=/>Home</a> <a href=/n>News</a></div>
<div id="cookie-notice">We use cookies to give you the best experience on our site, and you agree to that.</div>
<form><input name=q><button>Search</button><label>Search this site</label></form>
<div class="post"><h2>A bridge &amp; a river</h2><p>The bridge <b>crosses</b> the
river &mdash; at its   <a href=x>narrowest</a> point.<br>It was built long ago.
<p>Short one.<ul><li>First<li>Second item</ul><script>document.write("<p>never</p>")</script>
<div class="ad">Buy a boat today, cheaper than ever before in this town!</div>
<p>People still use it every day, 3 &lt; 4 of them on foot.</p>
<div class="share-buttons"><a href=t>Tweet</a></div></div>
<div id="comments"><article class="comment"><p>I crossed this bridge once, and it was very nice indeed.</p></article></div>
<aside><p>More about rivers, lakes and seas in our large archive of water.</p></aside>
<footer>All rights reserved</footer></body></html>"""
UNTOLD = """<body><table><tr><td><a href=a>Home</a><td><a href=b>World</a><td><a href=c>Sport</a></table>
<div><div>Storm hits the coast</div><div>A storm hit the coast on Monday night and left many houses without power, the
<a href=z>weather service</a> said in a statement that was sent to all papers of the region.</div>
<div>Nobody was hurt, but it will take several days until all lines are repaired again.</div></div>
<div><a href=d>Older stories</a></div><div><a href=e>Contact us</a></div></body>"""


def test_main_text_of_pages_with_and_without_telling_markup(spark):
    pages = spark.createDataFrame([(1, "u", PLAIN, "x"), (2, None, UNTOLD, "x"), (3, "u", None, "x"), (4, "u", "", "x"),
                                   (4, "u", "<p>un<b>closed</p> & <![x", "x")],
                                  "page_id long, url string, html string, text string")
    got = [(r.page_id, r.text, r.n_chars) for r in MT.page_texts(pages).collect()]
    assert got[0][1].split("\n\n") == [
        "A bridge & a river", "The bridge crosses the river — at its narrowest point. It was built long ago.", "Short one.",
        "First", "Second item", "People still use it every day, 3 < 4 of them on foot."]
    assert got[0][2] == len(got[0][1])
    assert [t[:5] for t in got[1][1].split("\n\n")] == ["Storm", "A sto", "Nobod"]
    assert got[2] == (3, "", 0) and got[3] == (4, "", 0)


def test_tree_on_pages_it_has_not_seen():
    pages = [p for p in MT.LABELLED_PAGES.split("\n") if p]
    right = total = 0
    for i in range(len(pages)):
        tree = MT.grow_tree(*MT.labelled_blocks("\n".join(pages[:i] + pages[i + 1:])))
        x, y = MT.labelled_blocks(pages[i])
        right, total = right + int((MT.classify(tree, x) == y).sum()), total + len(y)
    assert right / total > 0.9


def test_very_long_page():
    html = "<article>" + "<p>word &amp; word</p>" * 50_000 + "</article>"
    assert MT.main_text(html).count("\n\n") == 49_999
