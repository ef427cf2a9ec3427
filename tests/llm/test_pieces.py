import os

import pytest
from sentencepiece import SentencePieceProcessor

from feedloom.llm.pieces import decoded, encoded
from tests.llm.samples import documents, texts

ODD = ["  two  spaces ", "a\nb\tc  ", " ", "   ", "<s> </s> <unk> <0x41>", "🙂漢字 é  x", "1234 5.6 ... !!", "▁mark ▁"]


@pytest.mark.parametrize("threads", [1, 2])
def test_ids_and_texts_equal_the_original_library(spark, threads):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    original = SentencePieceProcessor(model_file=path)
    rows = [*texts(), *ODD]
    got = {r.doc_id: r for r in decoded(encoded(documents(spark, rows), path, threads)).collect()}
    assert len(got) == len(rows)
    for i, text in enumerate(rows):
        assert list(got[7 * i].ids) == original.encode(text or ""), text
        assert got[7 * i].text == original.decode(original.encode(text or ""))
        assert got[7 * i].parity
    assert decoded(encoded(documents(spark).limit(0))).count() == 0
