"""Every query of the package over a folder of small tables, beside plain versions."""

import hashlib
import itertools
import json
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.conftest import sentence
from tidelog.llm import (
    lattice_likelihood,
    main_text,
    near_lines,
    passage_attention,
    personal_data,
    repeated_passages,
    rule_forest,
    segment_sampling,
    simhash,
    template_leaks,
    token_files,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, _score string, n_removed string"
TABLES = {"labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string",
          "pages": "page_id long, url string, html string"}
QUERIES = [rule_forest.document_rules, lattice_likelihood.document_scores, template_leaks.leaked_documents,
           passage_attention.document_quality, token_files.document_tokens, simhash.document_groups,
           segment_sampling.document_segmentations, repeated_passages.passage_deduplicated_documents,
           near_lines.line_deduplicated_documents, main_text.page_texts, personal_data.personal_data_report]


def write(spark, folder, **rows):
    for name, schema in {"documents": DOCUMENTS, **TABLES}.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def item():
    return sentence(random.Random(6), 40)


@pytest.fixture(scope="module")
def rows(texts, item):
    """Made-up documents: the odd texts, clean ones, junk (ids that end in 5), a leaked
    item (id 900), a repeated row and one without id."""
    rng = random.Random(5)
    found = [(i, t) for i, t in enumerate(texts)]
    for i in range(100, 300):
        words = sentence(rng, rng.randint(60, 120)).split()
        found.append((i, " ".join(w + "$#" * (i % 10 == 5) for w in words)))
    found += [(900, f"{sentence(rng, 30)}\n{item}\n{sentence(rng, 30)}"), found[0], (None, "a text without id")]
    return [(i, t, "en", None, len(t or ""), "own", "own") for i, t in found]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, rows, item):
    return write(spark, tmp_path_factory.mktemp("tables"), documents=rows,
                 labels=[(i, int(i % 10 != 5), 0) for i in range(100, 300)] + [(None, 1, None), (3, None, None)],
                 benchmark=[(1, item), (2, None), (3, "")],
                 pages=[(1, "u", "<nav>Menu</nav><article><p>One &amp; two.</p></article>"), (2, None, None)])


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("empty"))


def ordered(found):
    return sorted(found, key=lambda r: [(x is not None, x) for x in r])


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_empty_tables(spark, empty, query):
    assert query(spark, empty).collect() == []


def test_rules(spark, folder, rows):
    def counts(text):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[i: i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        again = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(again), len(words) < 20 or 100 * len(again) > 30 * len(words))

    found = rule_forest.document_rules(spark, folder).collect()
    assert ordered(r[:7] for r in found) == ordered((r[0], *counts(r[1])) for r in rows)
    assert not any(r["kept"] and r["base_failed"] for r in found)


def test_scores(spark, folder, rows):
    def tokens(text):
        return [*WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")), None]

    def held_out(key):
        return key is not None and zlib.crc32(str(key).encode()) % 10 == 0

    known = Counter(t for r in rows if not held_out(r[0]) for t in tokens(r[1]))
    total = known.total()
    want = ordered((r[0], held_out(r[0]), len(t := tokens(r[1])), sum(known[x] > 0 for x in t), total, sum(
        math.log10((known[x] + 0.1) / (total + 0.1 * (len(known) + 1))) for x in t)) for r in rows)
    found = ordered(tuple(r[c] for c in ("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score"))
                    for r in lattice_likelihood.document_scores(spark, folder).collect())
    assert [r[:5] for r in found] == [r[:5] for r in want]
    assert [r[5] for r in found] == pytest.approx([r[5] for r in want], rel=1e-5)


def test_quality(spark, folder, rows):
    found = passage_attention.document_quality(spark, folder).collect()
    assert len(found) == len(rows) and all(r["predicted"] == (r["score"] >= 0.7) for r in found)
    judged = [r for r in found if r["doc_id"] in range(100, 300) and r["held_out"]]
    assert judged and all(zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2 for r in judged)
    assert sum(r["predicted"] == (r["doc_id"] % 10 != 5) for r in judged) >= 0.95 * len(judged)


def test_tokens(spark, folder, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want, start = [], 0
    for key, text, *_ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((key, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    found = token_files.document_tokens(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert ordered(found) == ordered(want)


def test_passages(spark, folder, rows):
    first, want = {}, []
    split = [(r[0], WORD.findall(r[1] or "")) for r in rows]
    for key, words in split:
        for i in range(len(words) - 49) if key is not None else ():
            window = tuple(words[i: i + 50])
            first[window] = min(key, first.get(window, key))
    for key, words in split:
        gone = {i + k for i in range(len(words) - 49) if key is not None and first[tuple(words[i: i + 50])] < key
                for k in range(50)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        want.append((key, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert ordered(repeated_passages.passage_deduplicated_documents(spark, folder).collect()) == ordered(want)


def test_leaks_pages_and_segmentations(spark, folder, rows):
    assert [(r["doc_id"], r["item_id"]) for r in template_leaks.leaked_documents(spark, folder).collect()] == [(900, 1)]
    pages = main_text.page_texts(spark, folder).collect()
    assert ordered(tuple(r[:4]) for r in pages) == [(1, "u", "One & two.", 10), (2, None, "", 0)]
    drawn = segment_sampling.document_segmentations(spark, folder).where("sample = 0").select("doc_id", "text").collect()
    assert ordered((r[0], r[1] or "") for r in drawn) == ordered((r[0], r[1] or "") for r in rows)


def test_pipeline(spark, folder, empty, rows):
    """Each stage returns the columns of documents; junk, copies and leaks go, clean documents stay."""
    docs, ids = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.checkpoint_table(stage(spark, docs, folder), spark, "stage")
        assert left.schema.jsonValue()["fields"] == json.loads(docs.schema.json())["fields"]
        docs = left
        ids.append({r[0] for r in docs.select("doc_id").collect()})
    good = {i for i in range(100, 300) if i % 10 != 5}
    assert len(good & ids[0]) >= 0.97 * len(good) and not {i for i in ids[0] if i in range(100, 300) and i % 10 == 5}
    assert all(good & ids[0] <= later for later in ids)
    assert all(later <= earlier for earlier, later in itertools.pairwise(ids))
    assert 900 in ids[2] and 900 not in ids[3]
    assert not {12, 14} & ids[1]  # exact copies of 0 and 1 have no line of their own
    assert {r["_score"] for r in docs.collect()} == {"own"}
    assert {r[0] for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()} == ids[3]
    assert corpus_pipeline.run(spark, empty).count() == 0
