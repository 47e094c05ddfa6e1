"""Token files, lattices and page texts."""

import itertools
import math
import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidelog.llm.lattice import Lattice, shared_vocabulary
from tidelog.llm.lattice_likelihood import document_likelihood
from tidelog.llm.main_text import extract_main_text, main_text
from tidelog.llm.segment_sampling import decode_pieces, sample_segmentations
from tidelog.llm.token_files import PieceEncoder, Sequences, read_documents, write_token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = "long text " * 20 + "end"


@pytest.fixture(scope="module")
def pieces():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_token_files_round_trip(spark, docs, no_docs, scratch):

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    files = write_token_files(docs, f"{scratch}/tokens", path, length=16).cache()
    rows = sorted(((r["doc_id"] if r["doc_id"] is not None else -1, r["text"]) for r in docs.collect()), key=lambda r: r[0])
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for _, t in rows]
    starts = itertools.accumulate([0] + [len(i) for i in ids])
    want = sorted((k, s, len(i), zlib.crc32(np.array(i, "<u4").tobytes())) for (k, _), s, i in zip(rows, starts, ids))
    got = sorted((-1 if r[0] is None else r[0], *r[1:]) for r in read_documents(files, "doc_id", "bigint").collect())
    assert got == want
    first = files.orderBy("start").first()
    view, mask = Sequences(pa.memory_map(first["path"]))[0]
    assert view.tolist() == list(itertools.chain(*ids))[:16] and mask.all()
    assert write_token_files(no_docs, f"{scratch}/none", path).count() == 0


def test_lattice_sums_all_segmentations(pieces):
    vocabulary = shared_vocabulary(pieces)
    known = {v: i for i, v in vocabulary.text.items()}
    texts = [b"there", "é漢".encode(), b"a"]
    lattice = Lattice(vocabulary, texts)
    total = lattice.sums(lattice.scores(vocabulary.log_weight, vocabulary.log_byte))[lattice.last_node]

    def weight(rest: str) -> float:
        if not rest:
            return 1.0
        found = sum(math.exp(vocabulary.log_weight[known[rest[:n].encode()]]) * weight(rest[n:])
                    for n in range(1, len(rest) + 1) if rest[:n].encode() in known)
        bare = rest[0].encode() not in known
        return found + bare * math.exp(vocabulary.log_byte * len(rest[0].encode())) * weight(rest[1:])

    assert np.allclose(total, [math.log(weight("▁" + t.decode())) for t in texts])


def test_likelihood(docs, no_docs, pieces):
    train = F.coalesce(F.col("doc_id") % 2 == 0, F.lit(False))
    rows = document_likelihood(docs, train, pieces).collect()
    split = lambda t: [*WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")), None]
    texts = [(r["doc_id"], split(r["text"])) for r in docs.collect()]
    count = Counter(w for k, t in texts if k is not None and k % 2 == 0 for w in t)
    n = count.total()
    base = {k: sum(math.log10((count[w] + 0.1) / (n + 0.1 * (len(count) + 1))) for w in t) for k, t in texts}
    assert len(rows) == len(texts)
    for r in rows:
        assert r["train_tokens"] == n and r["score"] < 0
        assert r["base_score"] == pytest.approx(base[r["doc_id"]], rel=1e-6)
    assert document_likelihood(no_docs, train, pieces).count() == 0


def test_segmentations_are_distinct_and_decode(docs, no_docs, pieces):
    found = sample_segmentations(docs, pieces, samples=3)
    rows = found.collect()
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert all(r["text"] == texts[r["doc_id"]] for r in found.withColumn("text", decode_pieces("ids", pieces)).collect())
    seen = Counter((r["doc_id"], tuple(r["ids"])) for r in rows)
    assert set(seen.values()) == {1, 2} and {k for (k, _), n in seen.items() if n == 2} == {0}  # the repeated row
    again = sample_segmentations(docs.repartition(5), pieces, samples=3).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, rows))
    assert sample_segmentations(no_docs, pieces).count() == 0


def test_segmentations_keep_white_space(spark, pieces):
    texts = ["a b\n\nc d\te ", "  two\n    indented;\r\n", " ", "\n", "\t\t x\v\f", "a\u3000b\u00a0c", "a ▁b▁ \x00", "no space"]
    found = sample_segmentations(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), pieces, decoded="same")
    rows = found.withColumn("text", decode_pieces("ids", pieces)).collect()
    model = SentencePieceProcessor(model_file=pieces)
    assert {r["doc_id"] for r in rows} == set(range(len(texts)))
    for r in rows:
        assert r["text"] == r["same"] == model.decode(r["ids"]) == texts[r["doc_id"]]


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<script>x</script>", ""), ("just &lt;text&gt;", "just <text>"),
    ("<nav>menu</nav><article><h1>T</h1><p>a<br>b  c<div class='ad'>buy</div><p>d&amp</article><footer>f</footer>",
     "T\n\na b c\n\nd&"),
    ("<header>site</header><p>" + "long text " * 20 + "</p><div class='comments'><p>me too</p></div>", "long text " * 19 + "long text"),
    ("<article><p>x</p><aside>y</aside><form>z</form><p>w</p></article>", "x\n\nw"),
    # the text in a div, teasers in article elements
    (f"<article><p>Teaser</p></article><div><p>{LONG}</p></div><article><p>Teaser</p></article>", LONG),
    # a headline and a short paragraph cut off by boxes
    (f"<h1>Title</h1><div class='share'>x</div><p>Lead</p><div class='ad'>x</div><p>{LONG}</p><div class='ad'>x</div><p>Short</p>"
     f"<div class='ad'>x</div><p>{LONG}</p>", f"Title\n\nLead\n\n{LONG}\n\nShort\n\n{LONG}"),
    (f"<article><h1>Title</h1><div class='ad'>x</div><p>{LONG}</p><div class='ad'>x</div><p>End</p></article><p>Else</p>",
     f"Title\n\n{LONG}\n\nEnd"),
    # wrappers named after what they hold or lack
    (f"<div class='has-sidebar'><div id=no-ads><p>{LONG}</p></div><div class='left sidebar'>x</div></div>", LONG),
    (f"<div class='widget'><article><p>{LONG}</p></article></div>", LONG),
    (f"<form><div class='widget'><p>{LONG}</p></div></form><div class='widget'>x</div>", LONG),
    (f"<article><p>{LONG}</p></article><div id='comments'><p>{LONG * 3}</p></div>", LONG),
    (f"<article><p>{LONG}</p></article><div id='comments'><article><p>{LONG}</p></article></div>", LONG),
])
def test_main_text(page, text):
    assert main_text(page) == text


def test_page_table(spark):
    pages = spark.createDataFrame([(1, "<p>é🙂</p>", "old"), (2, None, "old"), (2, None, "old")], "page_id long, html string, text string")
    rows = extract_main_text(pages).collect()
    assert sorted(map(tuple, rows)) == [(1, "é🙂", 2), (2, "", 0), (2, "", 0)]


def every_way(model, text):
    """All ways to spell a text that begins with a mark, as lists of piece ids."""
    usable = {model.id_to_piece(i): i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}

    def ways(rest):
        if not rest:
            return [()]
        return [(usable[rest[:n]], *w) for n in range(1, len(rest) + 1) if rest[:n] in usable for w in ways(rest[n:])]

    return set(ways(text))


def test_samples_are_all_segmentations_where_there_are_few(spark, pieces):
    model = SentencePieceProcessor(model_file=pieces)
    texts = ["was", "is", "a", "I", "token", "there"]
    rows = sample_segmentations(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), pieces, samples=12).collect()
    for i, text in enumerate(texts):
        possible = every_way(model, "▁" + text)
        found = [r for r in rows if r["doc_id"] == i]
        assert len({tuple(r["ids"]) for r in found}) == len(found) == min(12, len(possible)), text
        assert {tuple(r["ids"]) for r in found} <= possible
        total = sum(math.exp(r["log_prob"]) for r in found)
        assert total < 1 + 1e-5 and (len(possible) > 12 or total > 1 - 1e-5)


ARTICLE = "<article><h1>Title</h1><p>One sentence only.</p></article>"
STORY = "<div><h1>Title</h1><p>" + LONG + "</p></div>"


@pytest.mark.parametrize("page,text", [
    (f'{ARTICLE}<div class="related"><p>{LONG}</p><p>{LONG}</p></div>', "Title\n\nOne sentence only."),
    (f'{STORY}<div class="sidebar"><p>{LONG}</p><p>{LONG}</p></div>', "Title\n\n" + LONG),
    (f'<div class="cookie-notice"><p>{LONG}</p></div>{STORY}<div id="ad-slot"><p>{LONG}</p></div>', "Title\n\n" + LONG),
    (f'<div class="has-sidebar">{STORY}</div>', "Title\n\n" + LONG),
    (f'<form class="widget">{STORY}</form>', "Title\n\n" + LONG),
    (f'<p title="x"">{LONG}</p>', LONG)])
def test_boxes_beside_the_article(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("part", ["<a ", '<a "', "<a b='", "<!", "<!--", "<script>", "<", "</", "<p>"])
def test_broken_markup_takes_linear_time(part):
    began = time.process_time()
    main_text(part * (1_000_000 // len(part)))
    assert time.process_time() - began < 30


def test_special_tokens_as_the_library_reads_them(spark, scratch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["<|endoftext|>", "a<|endoftext|>b c", "one\n<|endoftext|>\n two", "plain < |endoftext|>", ""]
    encoder = PieceEncoder(file)
    ids, length = encoder.encode(pa.array(texts))
    found = [x[:-1].tolist() for x in np.split(ids, np.cumsum(length)[:-1])]
    assert found == [Tokenizer.from_file(file).encode(t, add_special_tokens=False).ids for t in texts]
