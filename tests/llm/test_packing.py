import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from catalog_search.llm.packing import ChunkEncoder, hilbert_index, pack


def _json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_chunks_encode_like_whole_texts():
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "a", "The", "it's", "12", "é", "<|endoftext|>", "!?", " ", "\r\n", "日本", "\x1c"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(2000)]
    whole = Tokenizer.from_str(_json())
    found = ChunkEncoder(_json()).encode(texts)
    for text, ids in zip(texts, found):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    order = np.argsort(hilbert_index(cells, 3))
    assert sorted(hilbert_index(cells, 3)) == list(range(512))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def test_every_id_lies_in_one_piece(spark):
    texts = {1: "one two three " * 900, 2: None, 3: "", 4: "short", 5: "short", 6: "x" * 5000}
    docs = spark.createDataFrame([(k, t, "extra") for k, t in texts.items()], "doc_id long, text string, curve string")
    rows = pack(docs, _json()).collect()
    whole = Tokenizer.from_str(_json())
    for k, text in texts.items():
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        at = 0
        for p in sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for s in {r.sequence_id for r in rows}:
        at = 0
        for p in sorted((r for r in rows if r.sequence_id == s), key=lambda r: r.offset):
            assert p.offset == at
            at += p.length
        assert at <= 1024 and at & (at - 1) == 0
    assert pack(docs.limit(0), _json()).count() == 0
