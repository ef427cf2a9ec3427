import os

import pyarrow as pa

from feedloom.llm.encoding import WordEncoder


class Watched:
    """A tokenizer that notes how many texts it is given."""

    def __init__(self, tokenizer, given):
        self.tokenizer, self.given = tokenizer, given

    def encode_batch_fast(self, texts, **options):
        self.given.append(len(texts))
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_new_words_are_encoded_together_with_the_ids_of_whole_texts():
    coder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole, given = coder.tokenizer, []
    coder.tokenizer, coder.merger = Watched(whole, given), Watched(coder.merger, given)
    # Made-up words; the last text holds letters that fall apart when they are normalised or lower-cased.
    texts = [
        " ".join(f"{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]}{'uvwxyzéßñø'[i // 100]}" for i in range(1000)),
        "Élan,&&& don't I'LL x'y a1b2 é, ,̧ naïve!! 漢字。",
        "",
    ]
    for some in (texts, [*texts, "क़क İstanbul 한 ΣΑΣ", "The <|endoftext|> end"]):
        ids, counts = coder.encode(pa.array(some))
        assert counts.sum() == len(ids)
        for text, n in zip(some, counts):
            assert ids[:n].tolist() == whole.encode(text, add_special_tokens=False).ids
            ids = ids[n:]
        assert sum(given) < 50
