import pyarrow as pa

from feedloom.operators import tokens as T


def test_few_texts_are_encoded_at_once(monkeypatch):
    monkeypatch.setattr(T, "ENCODED_BYTES", 4)
    assert list(T._pieces(pa.array(["ab", None, "cd", "e", "longer", "", "f"]))) == [(0, 3), (3, 4), (4, 5), (5, 7)]
    assert list(T._pieces(pa.array([], pa.string()))) == []
