"""Pieces of packed documents hold the ids that the tokenizer gives."""

from __future__ import annotations

import os
import struct
import zlib

from tokenizers import Tokenizer

from platewise.llm.packing import pack_documents


def test_pieces_hold_the_ids_of_their_documents(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "one word", "été \U0001f600 über", "many words follow each other " * 1500, "one word"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(file)
    expected = {}
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start : start + 2048]
            expected[i, piece] = (start, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part)))
    found = pack_documents(docs, file).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in found} == expected
