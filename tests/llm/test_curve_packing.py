import itertools
import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from casascope.llm.curve_packing import hilbert_index, pack_documents


def test_hilbert_curve_visits_every_cell_in_unit_steps():
    for dims, bits in ((2, 4), (3, 3)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
        place = hilbert_index(cells, bits)
        assert sorted(place) == list(range(len(cells)))
        walk = cells[np.argsort(place)]
        assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def check(rows, texts):
    """``texts`` lists (id, text); every id must be packed exactly, in sequences with no hole."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = sorted([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for _, t in texts)
    sequences, docs = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == r.length and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
        docs[r.doc_id].append(r)
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048 and end & (end - 1) == 0
    got = []
    for pieces in docs.values():
        pieces.sort(key=lambda r: (r.sequence_id, r.offset))
        for r in pieces:
            if r.start == 0:
                got.append([])
            assert len(got[-1]) == r.start
            got[-1] += r.ids
            assert len(got[-1]) <= r.doc_tokens
    assert sorted(got) == want


def test_corpus_is_packed_exactly(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    rows = pack_documents(docs, os.environ["TOKENIZER_DIR"], with_tokens=True).collect()
    check(rows, [(r.doc_id, r.text) for r in docs.collect()])


def test_odd_texts(spark):
    texts = [(1, None), (2, ""), (3, "<|endoftext|> a"), (4, "tail  \n "), (5, "it's" * 30_000), (6, "same"), (6, "same"), (None, "no id é")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, key int")
    check(pack_documents(docs, os.environ["TOKENIZER_DIR"], with_tokens=True).collect(), texts)
    assert pack_documents(docs.limit(0), os.environ["TOKENIZER_DIR"]).count() == 0


def test_special_tokens_and_very_long_runs_of_space(spark):
    # Made-up texts: one spells out the special token, two hold a million spaces or line breaks.
    texts = [(1, "end <|endoftext|> start"), (2, "a" + " " * 1_000_000 + "b <|endoftext|>"), (3, "\n" * 1_000_000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    check(pack_documents(docs, os.environ["TOKENIZER_DIR"], with_tokens=True).collect(), texts)
