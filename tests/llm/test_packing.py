import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from feedloom.llm.packing import attention_cost, pack, packed_sequences
from tests.llm.samples import documents, texts


def test_pieces_hold_each_id_once(spark):
    rows = [*texts(), "The <|endoftext|> it's DON'T a b é ñ İ ΣΑΣ 12345 ..,,", "word " * 9000]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(dict), defaultdict(dict)
    for r in packed_sequences(documents(spark, rows)).collect():
        ids = np.frombuffer(bytes(r.ids), "<u4").tolist()
        assert len(ids) == r.length > 0
        pieces[r.doc_id][r.start] = (ids, r.doc_tokens)
        sequences[r.sequence_id][r.offset] = r.length
    for i, text in enumerate(rows):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert sum((pieces[7 * i][s][0] for s in sorted(pieces[7 * i])), []) == expected
        assert {n for _, n in pieces[7 * i].values()} == {len(expected)}
    for parts in sequences.values():
        at = 0
        for offset in sorted(parts):
            assert offset == at
            at += parts[offset]
        assert at <= 2048
    assert packed_sequences(documents(spark).limit(0)).count() == 0


def test_sequences_are_full_and_balanced():
    sizes = np.random.default_rng(1).geometric(1 / 500, 4000)
    length, cost = defaultdict(int), defaultdict(float)
    for _, _, part, sequence, _ in pack(sizes, 2048):
        length[sequence] += part
        cost[sequence] += attention_cost(part)
    assert sum(length.values()) == sizes.sum()
    assert sum(n < 2048 for n in length.values()) <= 1
    shared = [c for s, c in cost.items() if length[s] == 2048]
    assert np.std(shared) < 0.2 * np.mean(shared)
