import collections
import hashlib
import os

import pytest

from feedloom.llm import alignment
from feedloom.llm.alignment import aligned, byte_characters, with_pair_counts
from feedloom.llm.common import stored
from feedloom.llm.queries import tokenizer_alignment
from tests.llm.samples import documents, texts

ODD = [
    "  two  spaces\n\n\tand a tab \n", " ", "\n", "a\xa0 b　\nc\x1c d\x85\n", "ends.\r\nwith returns.\r\n x", "<|endoftext|> <s> <0x0A>",
    "▁ a mark that comes back as a space", "it's 12345 we'll see, 漢字 🙂 é", "one  two\x0b\x0c three",
]


def plain_alignment(rows):
    """Every document's groups and links, from whole texts by the two libraries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    codes = byte_characters()
    out = []
    for text in rows:
        groups = []
        if text:
            a = [(i, len(bytes(codes[c] for c in first.id_to_token(i)))) for i in first.encode(" " + text, add_special_tokens=False).ids]
            b = []
            for i in second.encode(text):
                piece = second.id_to_piece(i)
                b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
            if b"".join(p for _, p in b) == (" " + text).encode():
                b = [(i, len(p)) for i, p in b]
                ends = [set(), set()]
                for side, tokens in enumerate((a, b)):
                    at = 0
                    for _, n in tokens:
                        at += n
                        ends[side].add(at)
                cuts = sorted(ends[0] & ends[1])
                groups = [([], []) for _ in cuts]
                for side, tokens in enumerate((a, b)):
                    at = 0
                    for i, n in tokens:
                        at += n
                        groups[next(k for k, c in enumerate(cuts) if at <= c)][side].append(i)
        out.append(groups)
    links = [collections.Counter((i, j) for a, b in groups for i in a for j in b) for groups in out]
    docs = collections.Counter(pair for each in links for pair in each)
    best = collections.defaultdict(int)
    for (a, _), n in docs.items():
        best[a] = max(best[a], n)
    result = []
    for groups, each in zip(out, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        result.append((
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), each.total(),
            sum(n for p, n in each.items() if docs[p] == best[p[0]]), sum(n * docs[p] for p, n in each.items()),
            hashlib.sha256(text.encode()).hexdigest() if text else "",
        ))
    return result


@pytest.mark.parametrize("frequent", [1 << 20, 40, 0])
def test_alignment_equals_the_libraries_on_whole_texts(spark, tmp_path, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    rows = texts() + ODD
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r[0]: tuple(r)[1:] for r in tokenizer_alignment(spark, str(tmp_path)).collect()}
    assert got == {7 * i: expected for i, expected in enumerate(plain_alignment(rows))}


def test_small_batches_and_groups_as_text(spark):
    found = aligned(documents(spark, ["low low", None]))
    row = {r.doc_id: r for r in found.collect()}
    assert row[7].groups == "" and row[7].links == [] and row[0].n_groups == row[0].groups.count("|") == 2
    assert sum(link.n for link in row[0].links) >= 2


def test_no_documents(spark):
    assert with_pair_counts(stored(aligned(documents(spark, [])).drop("groups"), "test")).count() == 0
