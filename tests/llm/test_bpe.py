import random

import pytest
from tokenizers import Tokenizer

from glint.llm import bpe

ODD_TEXTS = [
    None,
    "",
    " \t\n ",
    "It's THE 'S endΣ ΣΣ. é İ ﬁ \x1c \x85 a\x1db ᠎ ​　x",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|endof",
    "don't we'll I'd 12345 ٣½ #!?&&& \U0001f600\U0001f44d\U0001f3fd 漢字 \x00\x01",
    "the and of to in " * 50,
]


@pytest.fixture(scope="module")
def file():
    return bpe.read_tokenizer(bpe.default_tokenizer())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_tokenizer())


def test_ids_equal_the_library(file, library):
    encoder = bpe.Encoder(file)
    pick = random.Random(5)
    tokens = [t.replace("</w>", "") for t in file.ids]
    made = ["".join(pick.choices(tokens, k=pick.randint(1, 5))) for _ in range(3000)]
    made += ["".join(pick.choices("aeinrst", k=pick.randint(1, 40))) for _ in range(3000)]
    made += [c * n for c in "aeno=-.0h" for n in range(1, 40)]
    for text in [*made, *(t or "" for t in ODD_TEXTS)]:
        assert encoder.encode(text) == library.encode(text, add_special_tokens=False).ids, text


def test_a_very_long_word_leaves_the_buffer_early(file, library):
    encoder = bpe.Encoder(file)
    pick = random.Random(6)
    for letters in ("ab", "the", "aeinrst", "a"):
        word = "".join(pick.choices(letters, k=20_000))
        taken = 0

        def symbols():
            nonlocal taken
            for c in word:
                taken += 1
                yield c

        stream = encoder.stream_word(symbols())
        first = next(stream)
        assert taken < 3 * bpe.BUFFERED_SYMBOLS
        assert [first, *stream] == library.encode(word, add_special_tokens=False).ids


def test_decoding_spells_the_words_again(file, library):
    encoder, decoder = bpe.Encoder(file), bpe.Decoder(file)
    for text in ODD_TEXTS:
        ids = encoder.encode(text or "")
        assert decoder.vocabulary_text(ids) == library.decode(ids, skip_special_tokens=False)
    assert "".join(decoder.stream(encoder.encode("Café 漢字 42 \U0001f600"))) == "café 漢字 4 2 \U0001f600 "


def test_documents_keep_their_rows(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD_TEXTS)] * 2, "doc_id long, text string, token_ids int")
    rows = bpe.encode_documents(docs).collect()
    assert len(rows) == 2 * len(ODD_TEXTS) and all(not r.token_ids for r in rows if not (r.text or "").strip())
    digests = bpe.digest_round_trip(docs).collect()
    assert {(r.doc_id, len(r.token_ids)) for r in rows} == {(r.doc_id, r.n_tokens) for r in digests}
    assert bpe.digest_round_trip(docs.limit(0)).count() == 0
