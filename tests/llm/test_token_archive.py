import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from repopulse.llm import token_archive

DEFINITION = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
TEXTS = [
    "", "One two, three.", "don't <|endoftext|> STOP a<|startoftext|>b", "É é Å Å ß 😀 nul\0byte\x85next", "x\x1cy 　z",
    "word " * 3000, "ΟΔΟΣ Οδός", "a\tb\nc  d", "...!!! $$$ 3,000 m²",
]


def test_tokens_equal_those_of_whole_texts():
    plain = Tokenizer.from_str(DEFINITION)
    found = token_archive.WordTokenizer(DEFINITION).encode(TEXTS)
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [plain.encode(t, add_special_tokens=False).ids for t in TEXTS]


@pytest.mark.parametrize("n", [1, 255, 256, 257, 70_000, 200_001])
def test_blocks_round_trip(n):
    tokens = (np.random.default_rng(n).zipf(1.4, n) % 60_000).astype("<u4")
    coded = token_archive.encode_blocks(tokens)
    assert (token_archive.decode_blocks(**{"symbols": coded["symbols"], "freqs": coded["frequencies"], "blocks": coded["blocks"]}) == tokens).all()
    last = token_archive.decode_blocks(coded["symbols"], coded["frequencies"], coded["blocks"][-1:])
    assert (last == tokens[-len(last) :]).all()


def test_damaged_block_is_noticed():
    coded = token_archive.encode_blocks(np.arange(5000, dtype="<u4"))
    coded["blocks"][0]["words"] = coded["blocks"][0]["words"][:-4] + b"\1\2\3\4"
    with pytest.raises(ValueError):
        token_archive.decode_blocks(coded["symbols"], coded["frequencies"], coded["blocks"])


def test_files_give_back_every_document_in_order(documents, clashing, workdir, monkeypatch):
    rows = [(i * 7 % 40, t) for i, t in enumerate(TEXTS * 4)] + [(50, None), (None, "no id"), (3, "again"), (3, "again")]
    got = token_archive.token_digest(clashing(documents(rows)), f"{workdir}/tokens", DEFINITION, 1).collect()
    plain, start, want = Tokenizer.from_str(DEFINITION), 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, (r[1] or "").encode())):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted((tuple(r) for r in got), key=lambda r: r[1]) == want


def test_empty_table(documents, workdir):
    assert token_archive.token_digest(documents([]), f"{workdir}/tokens", DEFINITION, 1).count() == 0
