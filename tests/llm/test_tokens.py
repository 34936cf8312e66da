import os
from collections import defaultdict

import numpy as np
import pytest

from cadence.llm.packing import byte_level_encoder, pack_documents, token_ids
from cadence.llm.subword import Encoder, decode, encode_documents, vocabulary
from tests.llm.made_up import prose

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
ODD = ["", " ", "  a  b ", "▁ mark ▁", "漢字 😀 \n\n\t x", "a<|endoftext|>b", "'s 12½ ²_x", "e\u0301", "\0", "a" * 3000, " " * 3000, "</s><s>"]


def test_ids_equal_those_of_the_tokenizer_file():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(BYTES)
    for text in [*ODD, prose(500, 1)]:
        assert byte_level_encoder(BYTES).encode(text, allowed_special="all") == whole.encode(text, add_special_tokens=False).ids


def test_very_long_white_space_has_the_ids_of_the_tokenizer_file():
    from tokenizers import Tokenizer

    text = "a" + " " * 1_500_000 + "b"
    assert token_ids(text, BYTES) == Tokenizer.from_file(BYTES).encode(text, add_special_tokens=False).ids


def test_packing_is_gapless_and_complete(documents):
    texts = [None, *ODD, *[prose(10 + 37 * i, i) for i in range(60)], prose(9000, 99)]
    pieces = pack_documents(documents(texts).repartition(3), BYTES, size=256).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        docs[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4")))
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(texts):
        ids = np.concatenate([x for _, x in sorted(docs[i], key=lambda x: x[0])])
        assert ids.tolist() == [*byte_level_encoder(BYTES).encode(text or "", allowed_special="all"), 1]
    for parts in sequences.values():
        ends = np.cumsum([0, *(size for _, size in sorted(parts))])
        assert [offset for offset, _ in sorted(parts)] == ends[:-1].tolist()
        assert ends[-1] <= 256 and ends[-1] & (ends[-1] - 1) == 0


def test_without_dropout_pieces_equal_sentencepiece():
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    encoder = Encoder(vocabulary(PIECES), dropout=0)
    for text in [t for t in ODD if "▁" not in t] + [prose(300, 2)]:
        assert encoder.encode(text).tolist() == model.encode(text)


@pytest.mark.parametrize("dropout", [0.1, 1.0])
def test_dropout_varies_and_decodes(dropout):
    known = vocabulary(PIECES)
    for text in [*ODD, prose(300, 3)]:
        assert decode(known, Encoder(known, dropout).encode(text)) == text
    text = prose(300, 3)
    one, again, other = (Encoder(known, dropout, seed).encode(text).tolist() for seed in (1, 1, 2))
    assert one == again
    assert (one != other) == (dropout < 1)


def test_every_occurrence_draws_its_own_merges():
    known = vocabulary(PIECES)
    encoder = Encoder(known, dropout=0.1)
    whole, merges = encoder.segment(" a")
    found = [encoder.encode("a " * 1000, document).tolist() for document in range(20)]
    assert len(whole) == merges == 1
    assert abs(sum(ids.count(whole[0]) for ids in found) / 20_000 - 0.9) < 0.01
    assert len(set(map(tuple, found))) == 20
    varied = encoder.segment(" something")[0]
    assert len({tuple(encoder.encode("something", document)) for document in range(300)} - {tuple(varied)}) > 5


def test_encode_documents_handles_nulls(documents):
    found = encode_documents(documents([None, "", "a b"]), PIECES, dropout=0).orderBy("doc_id").collect()
    assert [r.n_ids for r in found] == [None, 0, 2]
    assert [r.lossless for r in found] == [None, True, True]
